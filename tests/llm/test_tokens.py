import random
import zlib

import numpy as np
import pytest
from corpus_rows import clashing, documents
from tokenizers import Tokenizer

from lendsight.llm import packing, token_records
from lendsight.llm.tokens import TextEncoder


def ids_of(tokenizer, text):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids


def test_encoding_by_word_equals_encoding_whole_texts(tokenizer):
    encoder, whole = TextEncoder(tokenizer), Tokenizer.from_file(tokenizer)
    assert encoder.by_word
    rng = random.Random(2)
    # Made-up text of characters that tokenizers treat in special ways.
    pieces = [*" \n\t\x0b\x1c\x85 .,!'\"#0٣aBzÉéßΣσςİıﬁ漢", "é", "it's", "Über", "<|endoftext|>", "word"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(20)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_records_read_back_in_order(spark, tokenizer, scratch):
    docs = clashing(documents(spark), "shard", "start")
    token_records.write_token_records(docs, f"{scratch}/records", tokenizer)
    got = {r.doc_id: r for r in token_records.read_token_records(spark, f"{scratch}/records").collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = [*ids_of(tokenizer, row.text), 1]
        record = got.pop(row.doc_id)
        assert (record.start, record.n_tokens, list(record.ids)) == (start, len(ids), ids)
        assert record.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not got


def test_single_records_are_found_through_the_index_and_damage_is_noticed(spark, tokenizer, scratch):
    docs = spark.createDataFrame([(1, "one"), (2, "two words"), (None, "no id"), (3, None)], "doc_id long, text string")
    token_records.write_token_records(docs.coalesce(1), f"{scratch}/few", tokenizer)
    found = []
    for shard in spark.read.parquet(f"{scratch}/few/manifest").collect():
        found += [token_records.read_record(shard.path, i) for i in range(shard.records)]
        if shard.records:
            data = bytearray(open(shard.path, "rb").read())
            data[-6] ^= 1
            with open(f"{shard.path}.damaged", "wb") as out:
                out.write(data)
            with open(f"{shard.path}.damaged", "rb") as stream, pytest.raises(ValueError):
                while token_records.read_frame(stream) is not None:
                    pass
    assert sorted(((i or 0, ids.tolist()) for i, ids in found)) == sorted(
        (i, [*ids_of(tokenizer, t), 1]) for i, t in ((1, "one"), (2, "two words"), (0, "no id"), (3, None)))


def test_wide_ids_survive_a_round_trip():
    ids = np.array([1, 70_000, 3], "<u4")
    assert token_records.deserialize(token_records.serialize(-5, ids))[1].tolist() == ids.tolist()


def test_packed_pieces_fill_sequences_without_gaps(spark, tokenizer):
    docs = documents(spark)
    docs = docs.unionByName(docs.where("doc_id < 20"))  # documents that a mix repeats
    rows = packing.pack_documents(clashing(docs, "length", "count"), tokenizer, capacity=256).collect()
    pieces, sequences = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        pieces.setdefault(row.doc_id, set()).add((row.start, row.length, row.ids_crc32))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for row in docs.collect():
        ids = np.array([*ids_of(tokenizer, row.text), 0], "<u4")
        parts = [ids[i:i + 256] for i in range(0, len(ids), 256)]
        assert pieces[row.doc_id] == {(i * 256, len(p), zlib.crc32(p.tobytes())) for i, p in enumerate(parts)}
    least = -(-sum(r.length for r in rows) // 256)
    assert least <= len(sequences) <= least + 2
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_a_shortest_piece_makes_way_for_two_that_fit_better():
    # 6 + 3 leaves one free; 2 + 2 in place of 3 fills the sequence.
    plan = packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(plan[0][1]) == [2, 2, 6]


def test_plans_place_every_piece_once():
    rng = random.Random(1)
    for _ in range(30):
        counts = {rng.randrange(1, 65): rng.randrange(1, 500) for _ in range(rng.randrange(1, 40))}
        placed = {}
        for times, lengths in packing.best_two_fit(counts, 64):
            assert sum(lengths) <= 64
            for length in lengths:
                placed[length] = placed.get(length, 0) + times
        assert placed == counts
