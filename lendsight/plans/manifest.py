"""Which stored tables make up a lakehouse.

Every refresh writes its tables to a folder of its own and then appends one
small file to ``<root>/manifest`` that lists all tables with their folders. The
newest list counts, so readers and later sessions switch to the new tables in
one step, and a refresh that stops half-way changes nothing. Folders that no list
names any more are left to the storage's own clean-up rules.
"""

from __future__ import annotations

import dataclasses
import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight import config
from lendsight.operators.cleaning import FillPlan
from lendsight.plans.silver import SilverModel
from lendsight.sources.tables import raw_path

# ``inputs`` is a digest of what the table was built from, ``buckets`` their
# number if it lies in buckets by customer (else 0), ``cleaning`` what its
# cleaning learned, as JSON.
FIELDS = {"version": "long", "layer": "string", "table_name": "string", "path": "string", "inputs": "string",
          "buckets": "int", "row_count": "long", "cleaning": "string"}
ENTRY = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())


def read_manifest(spark: SparkSession, root: str) -> dict[tuple[str, str], dict]:
    """The entry of each (layer, table) in the newest list; none if nothing was refreshed yet."""
    try:
        entries = spark.read.schema(ENTRY).json(f"{root}/manifest").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = max((entry.version for entry in entries), default=None)
    return {(entry.layer, entry.table_name): entry.asDict() for entry in entries if entry.version == newest}


def write_manifest(spark: SparkSession, root: str, entries: list[dict]) -> None:
    """Put these tables into use, all at once."""
    version = time.time_ns()
    rows = [tuple({**entry, "version": version}[name] for name in FIELDS) for entry in entries]
    spark.createDataFrame(rows, ENTRY).coalesce(1).write.mode("append").json(f"{root}/manifest")


def raw_versions(spark: SparkSession, raw_dir: str) -> dict[str, str]:
    """Per raw extract, a digest of its files' names, sizes and times of change."""
    listings = []
    for table in config.RAW_TABLES:
        for path in (raw_path(raw_dir, table), f"{raw_dir.rstrip('/')}/{table}.csv"):
            try:
                files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                continue
            listings.append(files.select(F.lit(table).alias("table"), "path", "length", "modificationTime"))
            break
    every = listings[0] if listings else None
    for listing in listings[1:]:
        every = every.unionByName(listing)
    return digests(every) if every is not None else {}


def digests(files: DataFrame) -> dict[str, str]:
    of_file = F.xxhash64("path", "length", "modificationTime")
    found = files.groupBy("table").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("size"), F.bit_xor(of_file).alias("x"))
    return {row["table"]: f"{row.n}-{row['size']}-{row.x}" for row in found.collect()}


def cleaning_to_json(model: SilverModel | None) -> str | None:
    return model and json.dumps({"raw_rows": model.raw_rows, "fill": dataclasses.asdict(model.fill)})


def cleaning_from_json(table: str, stored: str | None) -> SilverModel | None:
    if stored is None:
        return None
    fields = json.loads(stored)
    fill = fields["fill"]
    plan = FillPlan(**{**fill, "dropped": tuple(fill["dropped"]), "keys": tuple(fill["keys"])})
    return SilverModel(table=table, fill=plan, raw_rows=fields["raw_rows"])
