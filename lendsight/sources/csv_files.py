"""CSV extracts whose columns are found by name in each file's own header.

A delivery may cut a table into any number of files, and their headers may name
the columns in any order. One short task per file reads its first line; files
with equal headers are then read together. Files are UTF-8, quoted by ``"``
(doubled inside a value), so values may hold commas, quotes and line breaks. An
empty field is NULL, ``""`` is empty text.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Stands for an empty field while a file is read, so that "" stays text. It ends
# in a private-use character, which no extract holds.
NULL_FIELD = "NULL\ue000"
FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
HEADERS_AT_ONCE = 16


def file_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each header. Files without any line are left out."""
    def header(file: str) -> tuple[str, ...] | None:
        line = spark.read.text(file).head()
        return tuple(next(csv.reader([line.value.removeprefix("\ufeff")]), ())) if line else None

    files: dict[tuple[str, ...], list[str]] = {}
    found = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in zip(found, pool.map(header, found)):
            if names is not None:
                files.setdefault(names, []).append(file)
    return files


def check_header(header: tuple[str, ...], schema: StructType, table: str) -> None:
    """Raise ValueError that names each column that is missing, unknown or repeated."""
    faults = [f"{name} is missing" for name in schema.names if name not in header]
    faults += [f"{name} is not declared" for name in header if name not in schema.names]
    faults += [f"{name} stands there twice" for name in schema.names if header.count(name) > 1]
    if faults:
        raise ValueError(f"{table}: {'; '.join(faults)}")


def _typed(field: StructField, table: str) -> Column:
    """The text as a value of the field's type; one that does not fit stops the job."""
    text = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return text
    kind = field.dataType.simpleString()
    value = text.try_cast(field.dataType)
    misfit = F.raise_error(F.concat(F.lit(f"{table}: {field.name} is not {kind}: "), text))
    return F.when(text.isNotNull() & value.isNull(), misfit).otherwise(value).alias(field.name)


def read_csv_extract(spark: SparkSession, path: str, schema: StructType, table: str = "extract") -> DataFrame:
    """All rows of the CSV files under ``path`` with the columns and types of ``schema``."""
    parts = []
    for header, files in file_headers(spark, path).items():
        check_header(header, schema, table)
        fields = StructType([StructField(name, StringType()) for name in header])
        # Values may hold line breaks, so a file can't be cut at one.
        rows = spark.read.schema(fields).options(**FORMAT, multiLine=True, mode="FAILFAST", nullValue=NULL_FIELD).csv(files)
        parts.append(rows.select(*[_typed(field, table) for field in schema]))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write a table as CSV files that ``read_csv_extract`` gives back row for row."""
    df.write.options(**FORMAT, quoteAll=False, nullValue="", emptyValue='""').csv(path)
