"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight.session import new_run_dir

# A word is a run of characters other than the space and the controls tab to
# carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Names for working columns that no column of ``df`` carries yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def with_results(df: DataFrame, docs: DataFrame, results: dict[str, str]) -> DataFrame:
    """The columns of ``docs`` and the working columns under their result names.

    An input column named like a result gives way to it.
    """
    taken = {name.lower() for name in results.values()}
    return df.select(*[c for c in docs.columns if c.lower() not in taken],
                     *[F.col(column).alias(name) for column, name in results.items()])


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps start from the written files, so a lost executor never costs a
    recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")
