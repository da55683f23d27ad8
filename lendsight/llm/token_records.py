"""Token ids as length-delimited binary records in sharded files.

A record is framed as

    length of the data   uint32
    its checksum         uint32
    data
    its checksum         uint32

all little-endian. Checksums are CRC-32, rotated and offset ("masked") so that
data which itself holds checksums does not weaken them. The data are the
document's id (a flag byte, 0 for a null id, and an int64), the width of a
token id in bytes (2 or 4) and the ids. Beside each file of records lies an
index with the uint64 offset of every record and of the end, so a training
loader can read records in any order.

Shards hold ascending ranges of ``doc_id``. Files get unique names and count
only once the manifest lists them, so a task that is run again leaves nothing
that a reader would see twice.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.llm.tokens import text_encoder

FRAME = struct.Struct("<II")
CHECKSUM = struct.Struct("<I")
HEAD = struct.Struct("<?qB")
MANIFEST = "shard int, path string, records long, tokens long"
ROWS_PER_BATCH = 1000


def masked_checksum(data: bytes) -> int:
    value = zlib.crc32(data)
    return ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = CHECKSUM.pack(len(data))
    return b"".join((length, CHECKSUM.pack(masked_checksum(length)), data, CHECKSUM.pack(masked_checksum(data))))


def serialize(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    return HEAD.pack(doc_id is not None, doc_id or 0, width) + ids.astype(f"<u{width}").tobytes()


def deserialize(data: bytes) -> tuple[int | None, np.ndarray]:
    known, doc_id, width = HEAD.unpack_from(data)
    return doc_id if known else None, np.frombuffer(data, f"<u{width}", offset=HEAD.size).astype("<u4")


def read_frame(stream) -> bytes | None:
    """The next record's data, or None at the end; damaged or cut records raise ValueError."""
    head = stream.read(FRAME.size)
    if not head:
        return None
    if len(head) < FRAME.size or masked_checksum(head[:4]) != FRAME.unpack(head)[1]:
        raise ValueError("damaged record length")
    length = FRAME.unpack(head)[0]
    data, check = stream.read(length), stream.read(CHECKSUM.size)
    if len(check) < CHECKSUM.size or masked_checksum(data) != CHECKSUM.unpack(check)[0]:
        raise ValueError("damaged record data")
    return data


def read_record(path: str, number: int) -> tuple[int | None, np.ndarray]:
    """One record by its number in the shard, found through the index."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_file(f"{name}.index") as index:
        index.seek(8 * number)
        offset = int.from_bytes(index.read(8), "little")
    with files.open_input_file(name) as records:
        records.seek(offset)
        return deserialize(read_frame(records))


def _shard_writer(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.records"
        files, name = fs.FileSystem.from_uri(path)
        files.create_dir(name.rpartition("/")[0], recursive=True)
        end = np.array([end_id], "<u4")
        offsets, tokens, position = [], 0, 0
        with files.open_output_stream(name) as out:
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = np.concatenate((np.frombuffer(encoder.encode(text.as_py()), "<u4"), end))
                    record = frame(serialize(doc_id.as_py(), ids))
                    out.write(record)
                    offsets.append(position)
                    position += len(record)
                    tokens += len(ids)
        with files.open_output_stream(f"{name}.index") as out:
            out.write(np.array([*offsets, position], "<u8").tobytes())
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard], pa.int32()), pa.array([path]), pa.array([len(offsets)]), pa.array([tokens])],
            ["shard", "path", "records", "tokens"])

    return write


def write_token_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text, append ``end_id`` and write the records in ``doc_id`` order.

    Null and empty texts become records with the end id alone; null ids come
    first; rows that repeat a ``doc_id`` stay, ordered by text. ``tokenizer`` is
    a tokenizer file that every executor can read at that path.
    """
    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(_shard_writer(folder, tokenizer, end_id), MANIFEST).write.parquet(f"{folder}/manifest")


def _shard_reader(with_ids: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                files, name = fs.FileSystem.from_uri(shard["path"])
                start, rows = shard["start"], []
                with files.open_input_stream(name, buffer_size=1 << 20) as stream:
                    while (data := read_frame(stream)) is not None:
                        doc_id, ids = deserialize(data)
                        rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), ids if with_ids else None))
                        start += len(ids)
                        if len(rows) == ROWS_PER_BATCH:
                            yield _batch(rows, with_ids)
                            rows = []
                if rows:
                    yield _batch(rows, with_ids)

    return read


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(c, pa.int64()) for c in columns[:4]]
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    if with_ids:
        arrays.append(pa.array(columns[4], pa.list_(pa.int64())))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names)


def read_token_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per record: ``doc_id``, ``start`` (ids of all records before it),
    ``n_tokens``, ``ids_crc32`` and, if asked for, the ``ids`` themselves.

    Each shard is read by one task. An empty table gives no rows.
    """
    shards = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").where("records > 0")
    # One row per shard, so this window is small.
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("path", F.coalesce(before, F.lit(0)).alias("start"))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return shards.repartition(max(1, shards.count())).mapInArrow(_shard_reader(with_ids), schema)
