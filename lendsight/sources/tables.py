"""Reading the raw lending extracts and the layer tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendsight import config
from lendsight.sources.csv_files import read_csv_extract


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw extract, from ``<table>.parquet`` or else ``<table>.csv``.

    An extract whose columns aren't those declared for it is refused: reading it
    by the declared names would turn a renamed column into NULLs.
    """
    try:
        stored = spark.read.parquet(raw_path(raw_dir, table))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return ingest_csv(spark, f"{raw_dir.rstrip('/')}/{table}.csv", table)
    check_columns(stored.schema, table)
    return stored.select(*config.RAW_SCHEMAS[table].names)


def check_columns(stored: StructType, table: str) -> None:
    """Raise ValueError that names every missing, unknown and retyped column."""
    declared = {field.name: field.dataType.simpleString() for field in config.RAW_SCHEMAS[table]}
    found = {field.name: field.dataType.simpleString() for field in stored}
    faults = [f"{name} is missing" for name in declared if name not in found]
    faults += [f"{name} is not declared" for name in found if name not in declared]
    faults += [f"{name} is {found[name]}, not {kind}" for name, kind in declared.items() if found.get(name, kind) != kind]
    if faults:
        raise ValueError(f"{table}: {'; '.join(faults)}")


def read_raw_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, raw_dir, t) for t in config.RAW_TABLES}


def ingest_csv(spark: SparkSession, path: str, table: str | None = None, schema=None) -> DataFrame:
    """Load a CSV extract with header rows.

    With a table name (or explicit schema) columns are found by their names, get
    the declared types, and a missing, unknown or misfit one is an error that
    names it; otherwise Spark infers them, which costs an extra pass over the file.
    """
    if schema is None and table is not None:
        schema = config.RAW_SCHEMAS[table]
    if schema is not None:
        return read_csv_extract(spark, path, schema, table or "extract")
    return spark.read.option("header", True).option("mode", "FAILFAST").option("inferSchema", True).csv(path)


def scan_table(spark: SparkSession, layer_root: str, name: str) -> DataFrame:
    """Read a table that a job wrote into a layer folder."""
    return spark.read.parquet(f"{layer_root.rstrip('/')}/{name.lower()}")
