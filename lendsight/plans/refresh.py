"""Layer builds: bronze ingestion, the refresh of all layers from bronze to gold,
CSV deliveries and the customer-table export."""

from __future__ import annotations

import functools
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight import __version__, config
from lendsight.operators import checks
from lendsight.plans.lake import GOLD_TABLES, CreditRiskLake, adopt_lake, lake_for
from lendsight.plans.manifest import cleaning_from_json, cleaning_to_json, raw_versions, read_manifest, write_manifest
from lendsight.session import shared_work_dir
from lendsight.sources import sinks
from lendsight.sources.tables import ingest_csv, read_raw

LAYERS = ("bronze", "silver", "gold")
SUMMARY_TABLES = (
    "bureau_summary",
    "bureau_balance_summary",
    "previous_application_summary",
    "installments_summary",
    "pos_cash_summary",
    "credit_card_summary",
)


# Written by the model job and kept by a refresh.
MODEL_TABLES = ("credit_risk_predictions", "credit_risk_feature_importance")


def _dataset(raw_dir: str) -> str:
    """A folder name that differs between raw folders."""
    return hashlib.sha256(raw_dir.rstrip("/").encode()).hexdigest()[:12]


def default_lakehouse(spark: SparkSession, raw_dir: str) -> str:
    """Where the layers of a dataset live unless the caller names a root."""
    return f"{shared_work_dir(spark)}/lendsight-lakehouse/{_dataset(raw_dir)}"


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def ingest_bronze(spark: SparkSession, raw_dir: str, root: str) -> list[tuple[str, int]]:
    """Write each raw extract unchanged, with its declared schema, to
    ``root/bronze/<table>``; returns (table, rows written)."""
    out = []
    for t in config.RAW_TABLES:
        written = sinks.replace_table(read_raw(spark, raw_dir, t), root, "bronze", t)
        out.append((t, written.count()))
    return out


def bronze_ingest(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Load the seven raw extracts into the bronze layer and report row counts."""
    root = root or default_lakehouse(spark, raw_dir)
    sinks.manage_layer(spark, root, "bronze")
    counts = ingest_bronze(spark, raw_dir, root)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _fail_on(report: DataFrame, what: str, status_col: str = "status") -> None:
    failed = report.where(F.col(status_col) != "PASS").collect()  # one row per check
    if failed:
        raise RuntimeError(f"{what} failed: {[r.asDict() for r in failed]}")


# The tables that each layer table draws on; bronze ones draw on their raw extract.
SOURCES = {
    **{("silver", t): [("bronze", t)] for t in config.RAW_TABLES},
    ("silver", "bureau_summary"): [("silver", "bureau")],
    ("silver", "bureau_balance_summary"): [("silver", "bureau_balance"), ("silver", "bureau")],
    ("silver", "previous_application_summary"): [("silver", "previous_application")],
    ("silver", "installments_summary"): [("silver", "installments_payments")],
    ("silver", "pos_cash_summary"): [("silver", "pos_cash_balance")],
    ("silver", "credit_card_summary"): [("silver", "credit_card_balance")],
    ("silver", "customer_credit_risk"): [("silver", "application"), *[("silver", name) for name in SUMMARY_TABLES]],
    **{("gold", t): [("silver", "customer_credit_risk")] for t in GOLD_TABLES},
}


def _inputs(versions: dict[str, str]) -> dict[tuple[str, str], str]:
    """Per layer table, a digest of all raw extracts that it draws on and of the library's version."""
    found = {("bronze", t): versions[t] for t in config.RAW_TABLES}
    for table, sources in SOURCES.items():
        found[table] = hashlib.sha256("|".join([__version__, *(found[s] for s in sources)]).encode()).hexdigest()
    return found


def refresh_layers(spark: SparkSession, raw_dir: str, root: str | None = None, resume: bool = True) -> DataFrame:
    """Bring every layer up to date with the raw extracts and report each table:
    whether it was ``rebuilt`` and its rows.

    With ``resume``, tables whose inputs have not changed since an earlier
    refresh, in this or another session, stay as they are. New tables go to a
    folder of this run and come into use together at the end, so a stop at any
    point leaves the earlier ones in use. The summary key check runs before
    gold; a repeated application key is reported by the join grain check but
    does not stop the build, since the gold tables are defined for it too.
    """
    root = (root or default_lakehouse(spark, raw_dir)).rstrip("/")
    versions = raw_versions(spark, raw_dir)
    inputs = _inputs(versions)
    kept = read_manifest(spark, root) if resume else {}
    kept = {table: entry for table, entry in kept.items() if inputs.get(table) == entry["inputs"]}

    run = f"{root}/runs/{uuid.uuid4().hex[:12]}"
    paths = {("bronze", t): kept["bronze", t]["path"] if ("bronze", t) in kept else f"{run}/bronze/{t}" for t in config.RAW_TABLES}
    lake = CreditRiskLake(spark, raw_dir, work_dir=run, raw_reader=lambda t: spark.read.parquet(paths["bronze", t]))
    lake.raw_versions = versions
    for (layer, name), entry in kept.items():
        lake.reuse(layer, name, entry["path"], entry["buckets"], cleaning_from_json(name, entry["cleaning"]))

    for t in config.RAW_TABLES:
        if ("bronze", t) not in kept:
            read_raw(spark, raw_dir, t).write.parquet(paths["bronze", t])
            lake.reuse("bronze", t, paths["bronze", t])
    lake.silver_tables()
    lake.summaries()
    fresh = [name for name in SUMMARY_TABLES if ("silver", name) not in kept]
    reports = [checks.check_unique_key(lake.summary(name), name) for name in fresh]
    if reports:
        _fail_on(functools.reduce(DataFrame.unionByName, reports), "summary key check")
    lake.customer_credit_risk()
    for name in GOLD_TABLES:
        lake.gold_table(name)

    entries = []
    for (layer, name), digest in inputs.items():
        if (layer, name) in kept:
            entries.append(kept[layer, name])
            continue
        path = lake.path(layer, name)
        cleaning = lake.silver_models.get(name) if layer == "silver" else None
        entries.append({"layer": layer, "table_name": name, "path": path, "inputs": digest, "buckets": lake.buckets_of(layer, name),
                        "row_count": _count(spark, path), "cleaning": cleaning_to_json(cleaning)})
    write_manifest(spark, root, entries)
    _list_tables(spark, root, entries)
    # Later jobs of this session read these tables.
    adopt_lake(spark, raw_dir, lake)
    rows = [(e["layer"], e["table_name"], (e["layer"], e["table_name"]) not in kept, e["row_count"]) for e in entries]
    return spark.createDataFrame(rows, "layer string, table_name string, rebuilt boolean, row_count bigint")


def _list_tables(spark: SparkSession, root: str, entries: list[dict]) -> None:
    """Make the layers' databases list these tables and the model job's, and no others."""
    expected = {(e["layer"], e["table_name"]) for e in entries} | {("gold", n) for n in MODEL_TABLES}
    for layer in LAYERS:
        listed = sinks.manage_layer(spark, root, layer)
        sinks.manage_layer(spark, root, layer, [name for name in listed if (layer, name) not in expected])
    for entry in entries:
        sinks.register_table(spark, root, entry["layer"], entry["table_name"], entry["path"])


def full_refresh(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold in dependency order, replacing every
    table, and report each table's row count."""
    return refresh_layers(spark, raw_dir, root, resume=False).drop("rebuilt")


def customer_table_export(
    spark: SparkSession, raw_dir: str, destination: str | None = None, fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Overwrite an external destination with the integrated customer table and
    return the destination's contents read back."""
    destination = destination or f"{shared_work_dir(spark)}/lendsight-exports/{_dataset(raw_dir)}/customer_credit_risk"
    sinks.export_table(lake_for(spark, raw_dir).customer_credit_risk(), destination, fmt, options)
    return sinks.read_export(spark, destination, fmt, options)



def column_report(table: DataFrame, name: str) -> DataFrame:
    """Per column of a table: its rows, its NULLs and its exact number of distinct values.

    All columns are counted in one pass as (position, value) pairs, which are
    pre-aggregated before they are shuffled.
    """
    def as_text(field):
        value = F.col(field.name)
        # 0 and -0 are one value.
        return (value + F.lit(0.0) if field.dataType.simpleString() == "double" else value).cast("string")

    fields = list(enumerate(table.schema, 1))
    pairs = table.select(F.explode(F.array(*[
        F.struct(F.lit(position).alias("position"), as_text(field).alias("value")) for position, field in fields])).alias("pair"))
    values = pairs.groupBy("pair.position", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("position").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"))
    columns = table.sparkSession.createDataFrame(
        [(name, field.name, position, field.dataType.simpleString()) for position, field in fields],
        "table_name string, column_name string, position int, data_type string")
    return columns.join(counts, "position", "left").select(
        *columns.columns, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("row_count", "null_count", "distinct_count")])


def load_csv_extracts(spark: SparkSession, csv_dir: str, root: str | None = None) -> DataFrame:
    """Replace the bronze tables by the CSV extracts in ``csv_dir`` (``application.csv``, ...)
    and report what arrived per column."""
    root = root or default_lakehouse(spark, csv_dir)
    parts = []
    for name in config.RAW_TABLES:
        arrived = ingest_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name)
        parts.append(column_report(sinks.replace_table(arrived, root, "bronze", name), name))
    return functools.reduce(DataFrame.unionByName, parts)
