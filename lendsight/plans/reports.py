"""Profiling, reconciliation and data-quality jobs over all seven tables.

Each job takes a session and the raw-extract folder and returns one report
DataFrame, built as a union of per-table aggregates; Spark runs the branches
of the union as one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight import config
from lendsight.operators import checks, gold, profiling
from lendsight.operators.features import DAYS_PER_YEAR
from lendsight.plans.lake import GOLD_TABLES, lake_for
from lendsight.sources.tables import raw_path

HISTORY_IDS = {
    "bureau": "SK_ID_CURR",
    "bureau_balance": "SK_ID_BUREAU",
    "previous_application": "SK_ID_CURR",
    "pos_cash_balance": "SK_ID_CURR",
    "credit_card_balance": "SK_ID_CURR",
    "installments_payments": "SK_ID_CURR",
}
# Count and flag columns stored as doubles that cleaning turns into ints.
COUNT_COLUMNS = {t: r.count_columns for t, r in config.CLEANING_RULES.items() if r.count_columns}


def _per_table(spark: SparkSession, raw_dir: str, build, distinct: bool = True) -> DataFrame:
    lake = lake_for(spark, raw_dir)
    parts = []
    for t in config.RAW_TABLES:
        df = lake.deduped(t) if distinct else lake.raw(t)
        parts.append(build(df, t))
    return profiling.union_all(parts)


# -- raw-table profiles -------------------------------------------------------
def dedup_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows before and after removing exact repeats, per raw table."""
    lake = lake_for(spark, raw_dir)
    return profiling.dedup_reconciliation({t: lake.raw(t) for t in config.RAW_TABLES},
                                          {t: lake.deduped(t) for t in config.RAW_TABLES})


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns holding NULLs in each raw table (over distinct rows), with type, rows,
    NULL count and share."""
    return _per_table(spark, raw_dir, profiling.null_profile)


def category_frequencies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Frequency of every exact value of every text column, to spot rare, misspelt or
    padded categories."""
    return _per_table(spark, raw_dir, profiling.category_frequencies)


def whitespace_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Text values with leading or trailing spaces, with their trimmed form and
    frequency."""
    return _per_table(spark, raw_dir, profiling.whitespace_variants)


def case_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories written in several ways once case and outer spaces are ignored."""
    return _per_table(spark, raw_dir, profiling.case_variants)


def offset_ranges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Minimum, maximum and mean of every day and month offset, placeholders included."""
    return _per_table(spark, raw_dir, profiling.offset_ranges)


def financial_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Range, mean, median, negatives, zeros, 99.9th percentile and count above it for
    every amount column."""
    return _per_table(spark, raw_dir, profiling.financial_profile)


def amount_outlier_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows whose amount lies above its column's 99.9th percentile, listed for review,
    not removed."""
    return _per_table(spark, raw_dir, profiling.amount_outlier_rows)


def history_cardinality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How history rows spread over their ids: rows, distinct ids, mean rows per id, ids
    on several rows."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(
        profiling.history_cardinality(lake.deduped(t), t, key) for t, key in HISTORY_IDS.items())


def schema_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every column of every raw table with position, type, naming family and a date-
    like flag."""
    return profiling.schema_report(spark, {t: spark.read.parquet(raw_path(raw_dir, t)) for t in config.RAW_TABLES})


def table_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, columns and distinct keys of each raw table as stored."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(
        profiling.table_overview(lake.raw(t), t, "SK_ID_BUREAU" if t == "bureau_balance" else "SK_ID_CURR")
        for t in config.RAW_TABLES)


def feature_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Non-NULL count, minimum, maximum and mean of the 13 derived feature columns."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(
        profiling.feature_summary(lake.silver(t), t, cols) for t, cols in config.DERIVED_COLUMNS.items())


def segment_default_rates_from_applications(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default rate by segment straight from the distinct raw applications,
    without histories or filling."""
    apps = lake_for(spark, raw_dir).deduped("application")
    birth = F.nullif(F.col("DAYS_BIRTH"), F.lit(config.DAY_PLACEHOLDER))
    apps = apps.withColumn("AGE_YEARS", F.round(F.abs(birth) / DAYS_PER_YEAR, 0))
    return gold.segment_risk(gold.with_segments(apps))


# -- checks -------------------------------------------------------------------
def remaining_nulls_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns still holding NULLs after the first fill pass, as highly missing or
    needing review."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(checks.check_remaining_nulls(lake.first_fill_pass(t), t) for t in config.RAW_TABLES)


def sparse_columns_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per table, columns at least half NULL after the sparse drop; passes when there
    are none."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(checks.check_no_sparse_columns(lake.filled(t), t) for t in config.RAW_TABLES)


def no_nulls_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per table, NULL cells left right after both fill passes; passes when there are
    none."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(checks.check_no_nulls(lake.filled(t), t) for t in config.RAW_TABLES)


def count_type_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the nine counts stored as doubles are ints in the cleaned tables."""
    lake = lake_for(spark, raw_dir)
    return checks.check_types(spark, {t: lake.silver(t) for t in COUNT_COLUMNS}, COUNT_COLUMNS)


def whitespace_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per cleaned text column, values with outer spaces or whitespace runs; passes when
    there are none."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(checks.check_whitespace(lake.silver(t), t) for t in config.RAW_TABLES)


def offset_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per cleaned offset column, placeholders and negative values left; passes when
    there are none."""
    lake = lake_for(spark, raw_dir)
    return profiling.union_all(
        checks.check_offsets(lake.silver(t), t, config.CLEANING_RULES[t].offset_columns) for t in config.RAW_TABLES)


def financial_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations of the five amount validity rules in cleaned bureau and card rows."""
    lake = lake_for(spark, raw_dir)
    return checks.check_financials(lake.silver("bureau"), lake.silver("credit_card_balance"))


def derived_columns_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each of the 13 derived feature columns exists in its cleaned table."""
    lake = lake_for(spark, raw_dir)
    return checks.check_columns_present(spark, lake.silver_tables(config.DERIVED_COLUMNS),
                                        config.DERIVED_COLUMNS)


def summary_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each history summary has one row per customer and no NULL customer."""
    lake = lake_for(spark, raw_dir)
    order = ("bureau_summary", "bureau_balance_summary", "credit_card_summary", "installments_summary",
             "pos_cash_summary", "previous_application_summary")
    return profiling.union_all(checks.check_unique_key(lake.summary(n), n) for n in order)


def utilization_null_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Card summary rows with missing average or maximum utilisation (expected none)."""
    return checks.check_utilization_nulls(lake_for(spark, raw_dir).summary("credit_card_summary"))


def join_grain_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the integrated customer table keeps one row per application and per key."""
    lake = lake_for(spark, raw_dir)
    return checks.check_join_grain(lake.customer_credit_risk(), lake.silver("application"))


def gold_grain_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows, distinct customers and missing labels in the customer dimension, fact and
    feature table."""
    lake = lake_for(spark, raw_dir)
    return checks.check_gold_grain(lake.dim_customer(), lake.fact(), lake.ml_features())


def gold_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts of the integrated customer table and the eight gold tables, for
    reconciliation."""
    lake = lake_for(spark, raw_dir)
    tables = {"CUSTOMER_CREDIT_RISK": lake.customer_credit_risk()}
    tables.update({name.upper(): lake.gold_table(name) for name in GOLD_TABLES})
    return profiling.row_counts(tables).select(F.col("table_name").alias("TABLE_NAME"),
                                               F.col("row_count").alias("ROW_COUNT"))


def data_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One scorecard per raw table: repeats, fills, dropped columns,
    placeholders and invalid amounts turned NULL, NULLs left in silver."""
    lake = lake_for(spark, raw_dir)
    parts = []
    for t in config.RAW_TABLES:
        rules = config.CLEANING_RULES[t]
        model = lake.silver_model(t)
        filled = lake.filled(t)
        offsets = [c for c in rules.offset_columns if c in filled.columns]
        negatives = [c for c in rules.non_negative_amounts if c in filled.columns]
        placeholders = [c for c in rules.placeholder_amounts if c in filled.columns]
        zero = F.lit(0).cast("bigint")
        stage = filled.agg(
            sum((F.count_if(F.col(c) == config.DAY_PLACEHOLDER) for c in offsets), zero).alias("placeholder_cells"),
            (sum((F.count_if(F.col(c) < 0) for c in negatives), zero)
             + sum((F.count_if(F.col(c) == config.CREDIT_SUM_PLACEHOLDER) for c in placeholders), zero))
            .alias("invalid_amount_cells"),
        )
        silver = lake.silver(t)
        base_cols = [c for c in silver.columns if c not in config.DERIVED_COLUMNS.get(t, ())]
        final = silver.agg(sum((F.count_if(F.col(c).isNull()) for c in base_cols), zero).alias("final_null_cells"))
        raw = lake.raw(t).agg(F.count(F.lit(1)).alias("raw_rows"))
        row = (raw.withColumn("k", F.lit(1)).join(stage.withColumn("k", F.lit(1)), "k")
               .join(final.withColumn("k", F.lit(1)), "k").drop("k"))
        parts.append(row.select(
            F.lit(t).alias("table_name"), "raw_rows",
            (F.col("raw_rows") - F.lit(model.fill.rows)).alias("duplicate_rows"),
            F.lit(len(model.fill.dropped)).alias("dropped_columns"),
            F.lit(model.fill.filled_cells).cast("bigint").alias("filled_cells"),
            "placeholder_cells", "invalid_amount_cells", "final_null_cells",
            checks.status(F.col("final_null_cells") == F.col("placeholder_cells") + F.col("invalid_amount_cells"))
            .alias("status"),
        ))
    return profiling.union_all(parts)

