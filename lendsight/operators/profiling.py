"""Profiling reports over one table each; the jobs union them across tables.

Every report is one aggregate pass over its table (at most two where a
cut-off must be known first), reshaped from wide to long after aggregation,
so the reshaping touches one row per column rather than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendsight import config
from lendsight.functions.expressions import percent, short_type_name

# Column-name families a profile groups columns by; NFLAG_ precedes FLAG_ so a
# name is matched by its longest family prefix.
NAME_FAMILIES = ("AMT_", "DAYS_", "MONTHS_", "CNT_", "NFLAG_", "FLAG_", "RATE_")
DATE_LIKE_MARKERS = ("DATE", "YEAR")
# Rank accuracy of the profile quantiles: 1e-5 of the non-NULL count, inside
# the 0.01% the amount profile allows.
PROFILE_QUANTILE_ACCURACY = config.FILL_QUANTILE_ACCURACY


def _long(row_df: DataFrame, entries: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry: (column_name, fields...)."""
    structs = [F.struct(F.lit(name).alias("column_name"), *[c.alias(k) for k, c in fields.items()])
               for name, fields in entries]
    return row_df.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return _union(parts)


def dedup_reconciliation(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows before and after removing repeats, and how many went."""
    counts = row_counts(before).withColumnRenamed("row_count", "rows_before").join(
        row_counts(after).withColumnRenamed("row_count", "rows_after"), "table_name")
    return counts.select("table_name", "rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Columns holding NULLs, with type, rows, NULL count and share; a NaN is
    not a NULL."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    types = {f.name: short_type_name(f.dataType) for f in df.schema.fields}
    long = _long(agg, [(c, {"data_type": F.lit(types[c]), "total_rows": F.col("rows"),
                            "null_count": F.col(f"c{i}")}) for i, c in enumerate(cols)])
    return long.where(F.col("null_count") > 0).select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "total_rows", "null_count",
        percent("null_count", "total_rows").alias("null_percentage"),
    )


def _values_long(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every non-NULL value of the given columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                for c in columns]))
    return df.select(pairs.alias("kv")).select("kv.*").where(F.col("value").isNotNull())


def category_frequencies(df: DataFrame, table: str) -> DataFrame:
    cols = string_columns(df)
    if not cols:
        return None
    return (_values_long(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "frequency"))


def whitespace_variants(df: DataFrame, table: str) -> DataFrame:
    """Values with leading or trailing U+0020 spaces (tabs and no-break spaces
    are not trimmed by ``trim``)."""
    cols = string_columns(df)
    if not cols:
        return None
    long = _values_long(df, cols).where(F.col("value") != F.trim("value"))
    return (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table).alias("table_name"), "column_name", "value",
                    F.trim("value").alias("trimmed_value"), "occurrences"))


def case_variants(df: DataFrame, table: str) -> DataFrame:
    cols = string_columns(df)
    if not cols:
        return None
    long = _values_long(df, cols).select("column_name", F.trim("value").alias("trimmed"))
    grouped = long.groupBy("column_name", F.lower("trimmed").alias("normalized_value")).agg(
        F.countDistinct("trimmed").alias("different_forms"))
    return grouped.where(F.col("different_forms") > 1).select(
        F.lit(table).alias("table_name"), "column_name", "normalized_value", "different_forms")


def offset_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
            and f.name.startswith(("DAYS_", "MONTHS_"))]


def offset_ranges(df: DataFrame, table: str) -> DataFrame:
    cols = offset_columns(df)
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"), F.avg(c).alias(f"av{i}")]
    row = df.agg(*aggs)
    long = _long(row, [(c, {"min_value": F.col(f"mn{i}").cast("int"), "max_value": F.col(f"mx{i}").cast("int"),
                            "mean_value": F.col(f"av{i}")}) for i, c in enumerate(cols)])
    return long.select(F.lit(table).alias("table_name"), "column_name", "min_value", "max_value", "mean_value")


def amount_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name.startswith("AMT_")]


def amount_cutoffs(df: DataFrame, columns, quantile: float = 0.999) -> dict[str, float | None]:
    """The approximate ``quantile`` of each amount column, in one pass."""
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(c, quantile, PROFILE_QUANTILE_ACCURACY).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: row[f"q{i}"] for i, c in enumerate(columns)}


def _cutoff_lookup(cutoffs: dict[str, float | None], column: Column) -> Column:
    items = [x for c, v in cutoffs.items() for x in (F.lit(c), F.lit(v).cast("double"))]
    return F.create_map(*items)[column]


def financial_profile(df: DataFrame, table: str) -> DataFrame:
    """Range, mean, median, negatives, zeros, 99.9th percentile and the count
    strictly above it, for every AMT_ column.

    Pass one sketches the 99.9th percentiles; pass two takes the exact
    statistics, the median sketch and the count above each cut-off, which it
    reads as a literal.
    """
    cols = amount_columns(df)
    if not cols:
        return None
    cutoffs = amount_cutoffs(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        cut = F.lit(cutoffs[c]).cast("double")
        aggs += [
            F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}"),
            F.percentile_approx(x, 0.5, PROFILE_QUANTILE_ACCURACY).alias(f"md{i}"),
            F.count_if(x < 0).alias(f"ng{i}"), F.count_if(x == 0).alias(f"zr{i}"),
            F.count_if(x > cut).alias(f"ab{i}"),
        ]
    row = df.agg(*aggs)
    long = _long(row, [(c, {
        "min_value": F.col(f"mn{i}"), "max_value": F.col(f"mx{i}"), "mean_value": F.col(f"av{i}"),
        "median_value": F.col(f"md{i}").cast("double"), "negative_count": F.col(f"ng{i}"),
        "zero_count": F.col(f"zr{i}"), "p999_value": F.lit(cutoffs[c]).cast("double"),
        "above_p999_count": F.col(f"ab{i}"),
    }) for i, c in enumerate(cols)])
    return long.select(F.lit(table).alias("table_name"), "column_name", "min_value", "max_value",
                       "mean_value", "median_value", "negative_count", "zero_count", "p999_value",
                       "above_p999_count")


def amount_outlier_rows(df: DataFrame, table: str, key: str = "SK_ID_CURR") -> DataFrame:
    """Rows whose amount lies strictly above its column's 99.9th percentile,
    one row per (row, column); flagged for review, never removed."""
    cols = amount_columns(df)
    if not cols or key not in df.columns:
        return None
    cutoffs = amount_cutoffs(df, cols)
    long = df.select(key, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("amount"))
                                               for c in cols])).alias("kv")).select(key, "kv.*")
    return long.where(F.col("amount") > _cutoff_lookup(cutoffs, F.col("column_name"))).select(
        F.lit(table).alias("table_name"), "column_name", F.col(key).alias("SK_ID_CURR"), "amount")


def feature_summary(df: DataFrame, table: str, columns) -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"),
                 F.avg(x).alias(f"av{i}")]
    long = _long(df.agg(*aggs), [(c, {"non_null_count": F.col(f"n{i}"), "min_value": F.col(f"mn{i}"),
                                      "max_value": F.col(f"mx{i}"), "mean_value": F.col(f"av{i}")})
                                 for i, c in enumerate(cols)])
    return long.select(F.lit(table).alias("table_name"), "column_name", "non_null_count", "min_value",
                       "max_value", "mean_value")


def history_cardinality(df: DataFrame, table: str, id_column: str) -> DataFrame:
    """Rows, distinct ids (NULL counting as one id), mean rows per id and ids on
    several rows. The per-id count is partially aggregated before its shuffle."""
    per_id = df.groupBy(id_column).agg(F.count(F.lit(1)).alias("n"))
    agg = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("unique_ids"),
        F.count_if(F.col("n") > 1).alias("ids_with_multiple_rows"),
    )
    return agg.select(
        F.lit(table).alias("table_name"), F.lit(id_column).alias("id_column"), "total_records", "unique_ids",
        F.when(F.col("unique_ids") > 0, F.col("total_records") / F.col("unique_ids")).otherwise(F.lit(0.0))
        .alias("avg_records_per_id"),
        "ids_with_multiple_rows",
    )


def name_family(name: str) -> str | None:
    for prefix in NAME_FAMILIES:
        if name.startswith(prefix):
            return prefix[:-1]
    return None


def schema_report(spark: SparkSession, tables: dict[str, DataFrame], prefixes=(), contains=()) -> DataFrame:
    """Every column of every table with type, position and naming family.

    ``prefixes`` and ``contains`` narrow the report to names starting with, or
    containing, one of the given strings. Built from the tables' schemas, so it
    reads only file metadata.
    """
    rows = []
    for table, df in tables.items():
        for pos, f in enumerate(df.schema.fields, start=1):
            if prefixes and not f.name.startswith(tuple(prefixes)):
                continue
            if contains and not any(m in f.name for m in contains):
                continue
            rows.append((table, f.name, pos, short_type_name(f.dataType), name_family(f.name),
                         any(m in f.name for m in DATE_LIKE_MARKERS)))
    schema = "table_name string, column_name string, position int, data_type string, name_family string, date_like boolean"
    return spark.createDataFrame(rows, schema)


def table_preview(df: DataFrame, key_column: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by key: a top-k, so each task keeps only its own n
    best rows before the final merge."""
    return df.orderBy(key_column).limit(n)


def table_overview(df: DataFrame, table: str, key_column: str) -> DataFrame:
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(key_column).alias("distinct_keys"))
    return agg.select(F.lit(table).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"),
                      F.lit(key_column).alias("key_column"), "distinct_keys")


def union_all(parts) -> DataFrame:
    return _union([p for p in parts if p is not None])
