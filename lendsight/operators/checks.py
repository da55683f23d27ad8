"""Data-quality checks. Each returns rows with the observed counts and a
status instead of printing, so a pipeline can stop on a failure; none raises
on a failed condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight import config
from lendsight.functions.expressions import REPEATED_WHITESPACE, percent, short_type_name
from lendsight.operators.profiling import _long, string_columns


def status(condition: Column) -> Column:
    return F.when(condition, "PASS").otherwise("FAIL")


def null_counts_long(df: DataFrame) -> DataFrame:
    """(column_name, rows, null_count) for every column, from one aggregate."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    return _long(agg, [(c, {"rows": F.col("rows"), "null_count": F.col(f"c{i}")}) for i, c in enumerate(cols)])


def check_remaining_nulls(df: DataFrame, table: str, threshold: float = config.SPARSE_THRESHOLD) -> DataFrame:
    """Columns still holding NULLs, as highly missing or needing review."""
    long = null_counts_long(df).where(F.col("null_count") > 0)
    share = 100.0 * F.col("null_count") / F.col("rows")
    return long.select(
        F.lit(table).alias("table_name"), "column_name", "null_count",
        percent("null_count", "rows").alias("null_percentage"),
        F.when(share >= threshold, "HIGHLY_MISSING").otherwise("NEEDS_REVIEW").alias("category"),
    )


def check_no_sparse_columns(df: DataFrame, table: str, threshold: float = config.SPARSE_THRESHOLD) -> DataFrame:
    long = null_counts_long(df)
    sparse = F.count_if((F.col("rows") > 0) & (100.0 * F.col("null_count") / F.col("rows") >= threshold))
    agg = long.agg(sparse.alias("sparse_column_count"))
    return agg.select(F.lit(table).alias("table_name"), "sparse_column_count",
                      status(F.col("sparse_column_count") == 0).alias("status"))


def check_no_nulls(df: DataFrame, table: str) -> DataFrame:
    total = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).cast("bigint")
    agg = df.agg(total.alias("total_nulls"))
    return agg.select(F.lit(table).alias("table_name"), "total_nulls", status(F.col("total_nulls") == 0).alias("status"))


def check_types(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, tuple[str, ...]],
                expected_type: str = "int") -> DataFrame:
    """One row per expected column: its short type (NULL if absent) and status."""
    rows = []
    for table, cols in expected.items():
        types = {f.name: short_type_name(f.dataType) for f in tables[table].schema.fields}
        for c in cols:
            t = types.get(c)
            rows.append((table, c, t, "PASS" if t == expected_type else "FAIL"))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, status string")


def check_whitespace(df: DataFrame, table: str) -> DataFrame:
    cols = string_columns(df)
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count_if(x != F.trim(x)).alias(f"u{i}"), F.count_if(x.rlike(REPEATED_WHITESPACE)).alias(f"r{i}")]
    long = _long(df.agg(*aggs), [(c, {"untrimmed_count": F.col(f"u{i}"), "repeated_whitespace_count": F.col(f"r{i}")})
                                 for i, c in enumerate(cols)])
    return long.select(F.lit(table).alias("table_name"), "column_name", "untrimmed_count", "repeated_whitespace_count",
                       status((F.col("untrimmed_count") == 0) & (F.col("repeated_whitespace_count") == 0)).alias("status"))


def check_offsets(df: DataFrame, table: str, columns, placeholder: int = config.DAY_PLACEHOLDER) -> DataFrame:
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return None
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c) == placeholder).alias(f"s{i}"), F.count_if(F.col(c) < 0).alias(f"n{i}")]
    long = _long(df.agg(*aggs), [(c, {"sentinel_count": F.col(f"s{i}"), "negative_count": F.col(f"n{i}")})
                                 for i, c in enumerate(cols)])
    return long.select(F.lit(table).alias("table_name"), "column_name", "sentinel_count", "negative_count",
                       status((F.col("sentinel_count") == 0) & (F.col("negative_count") == 0)).alias("status"))


def check_financials(bureau: DataFrame, card: DataFrame) -> DataFrame:
    """The five amount validity rules on cleaned bureau and card rows."""
    b = bureau.agg(
        F.count_if(F.col("AMT_CREDIT_SUM_DEBT") < 0).alias("debt"),
        F.count_if(F.col("AMT_CREDIT_SUM_LIMIT") < 0).alias("limit"),
        F.count_if(F.col("AMT_CREDIT_SUM") == config.CREDIT_SUM_PLACEHOLDER).alias("placeholder"),
    )
    c = card.agg(
        F.count_if(F.col("AMT_DRAWINGS_ATM_CURRENT") < 0).alias("atm"),
        F.count_if(F.col("AMT_DRAWINGS_CURRENT") < 0).alias("drawings"),
    )

    def rows(agg, entries):
        long = _long(agg, [(col, {"table_name": F.lit(t), "violation_count": F.col(k)}) for t, col, k in entries])
        return long.select("table_name", "column_name", "violation_count",
                           status(F.col("violation_count") == 0).alias("status"))

    return rows(b, [("bureau", "AMT_CREDIT_SUM_DEBT", "debt"), ("bureau", "AMT_CREDIT_SUM_LIMIT", "limit")]).unionByName(
        rows(c, [("credit_card_balance", "AMT_DRAWINGS_ATM_CURRENT", "atm"),
                 ("credit_card_balance", "AMT_DRAWINGS_CURRENT", "drawings")])).unionByName(
        rows(b, [("bureau", "AMT_CREDIT_SUM", "placeholder")]))


def check_columns_present(spark: SparkSession, tables: dict[str, DataFrame], expected: dict[str, tuple[str, ...]]) -> DataFrame:
    rows = []
    for table, cols in expected.items():
        present = set(tables[table].columns)
        for c in cols:
            rows.append((table, c, c in present, "PASS" if c in present else "FAIL"))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean, status string")


def check_unique_key(df: DataFrame, name: str, key: str = "SK_ID_CURR") -> DataFrame:
    """Rows against distinct keys; no key repeated or NULL. The per-key count
    is partially aggregated, so a hot key costs one row per task."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("duplicate_keys"),
    )
    ok = (F.col("total_rows") == F.col("distinct_keys")) & (F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)
    return agg.select(F.lit(name).alias("summary_name"), "total_rows", "distinct_keys", "null_keys", "duplicate_keys",
                      status(ok).alias("status"))


def check_utilization_nulls(card_summary: DataFrame) -> DataFrame:
    return card_summary.agg(
        F.count(F.lit(1)).alias("TOTAL_ROWS"),
        F.count_if(F.col("CC_AVG_UTILIZATION").isNull()).alias("AVG_UTILIZATION_NULLS"),
        F.count_if(F.col("CC_MAX_UTILIZATION").isNull()).alias("MAX_UTILIZATION_NULLS"),
    )


def check_join_grain(joined: DataFrame, base: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """The integrated table keeps one row per application and per key."""
    names = ("APPLICATION_ROWS", "CUSTOMER_ROWS", "DISTINCT_CUSTOMERS", "DUPLICATE_KEYS", "NULL_KEYS")
    base_rows = base.agg(F.count(F.lit(1)).alias("APPLICATION_ROWS")).select(
        "APPLICATION_ROWS", *[F.lit(None).cast("bigint").alias(n) for n in names[1:]])
    keyed = check_unique_key(joined, "joined", key).select(
        F.lit(None).cast("bigint").alias("APPLICATION_ROWS"),
        F.col("total_rows").alias("CUSTOMER_ROWS"), F.col("distinct_keys").alias("DISTINCT_CUSTOMERS"),
        F.col("duplicate_keys").alias("DUPLICATE_KEYS"), F.col("null_keys").alias("NULL_KEYS"))
    # Two single-row aggregates folded into one row.
    both = base_rows.unionByName(keyed).agg(*[F.max(n).alias(n) for n in names])
    ok = ((F.col("CUSTOMER_ROWS") == F.col("APPLICATION_ROWS"))
          & (F.col("CUSTOMER_ROWS") == F.col("DISTINCT_CUSTOMERS")) & (F.col("NULL_KEYS") == 0))
    return both.select("APPLICATION_ROWS", "CUSTOMER_ROWS", "DISTINCT_CUSTOMERS", "DUPLICATE_KEYS", "NULL_KEYS",
                       status(ok).alias("STATUS"))


def grain(df: DataFrame, name: str, key: str = "SK_ID_CURR", with_target: bool = False) -> DataFrame:
    null_target = (F.count_if(F.col("TARGET").isNull()) if with_target else F.lit(None)).cast("bigint")
    return df.agg(F.count(F.lit(1)).alias("TOTAL_ROWS"), F.countDistinct(key).alias("UNIQUE_CUSTOMERS"),
                  null_target.alias("NULL_TARGET")).select(F.lit(name).alias("TABLE_NAME"), "TOTAL_ROWS",
                                                            "UNIQUE_CUSTOMERS", "NULL_TARGET")


def check_gold_grain(dim: DataFrame, fact: DataFrame, features: DataFrame) -> DataFrame:
    return grain(dim, "DIM_CUSTOMER").unionByName(grain(fact, "FACT_CREDIT_RISK")).unionByName(
        grain(features, "ML_FEATURES", with_target=True))
