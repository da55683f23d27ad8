"""Gold layer: dimensions, the credit risk fact, the model feature table and
the risk marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendsight import config
from lendsight.functions.expressions import (
    age_segment,
    exposure_segment,
    flag,
    income_segment,
    percent,
    zero_if_null,
)

KEY = "SK_ID_CURR"
SEGMENTS = ("INCOME_SEGMENT", "AGE_SEGMENT", "CREDIT_EXPOSURE_SEGMENT")
MEASURES = (
    "TOTAL_CREDIT_EXPOSURE",
    "TOTAL_DEBT_EXPOSURE",
    "GOLD_DEBT_CREDIT_RATIO",
    "GOLD_OVERDUE_CREDIT_RATIO",
    "GOLD_MAX_CREDIT_UTILIZATION",
    "GOLD_MAX_PAYMENT_DIFFERENCE",
    "GOLD_PREVIOUS_CREDIT_EXPOSURE",
)
FLAGS = ("OVERDUE_FLAG", "PAYMENT_DELAY_FLAG", "HIGH_CREDIT_UTILIZATION_FLAG", "HIGH_DEBT_FLAG")

# Model input columns taken from the fact, after the key, contract type and
# the customer attributes; TARGET closes the table.
FACT_FEATURES = (
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
    "AGE_YEARS", "EMPLOYMENT_YEARS", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
    "EXT_SOURCE_2", "EXT_SOURCE_3",
    "BUREAU_ACCOUNT_COUNT", "BUREAU_TOTAL_CREDIT", "BUREAU_TOTAL_DEBT", "BUREAU_TOTAL_OVERDUE",
    "BUREAU_AVG_CREDIT", "BUREAU_AVG_DEBT", "BUREAU_MAX_CREDIT", "BUREAU_MAX_DAYS_OVERDUE",
    "BUREAU_BALANCE_RECORD_COUNT", "BUREAU_BALANCE_ACCOUNT_COUNT", "BUREAU_BALANCE_MONTH_COUNT",
    "BUREAU_BALANCE_STATUS_COUNT",
    "PREVIOUS_APPLICATION_COUNT", "PREVIOUS_TOTAL_APPLICATION", "PREVIOUS_TOTAL_CREDIT",
    "PREVIOUS_AVG_CREDIT", "PREVIOUS_MAX_CREDIT", "PREVIOUS_AVG_CREDIT_APPLICATION_RATIO",
    "PREVIOUS_AVG_CREDIT_GOODS_RATIO",
    "INSTALLMENT_RECORD_COUNT", "TOTAL_INSTALLMENT_AMOUNT", "TOTAL_PAYMENT_AMOUNT",
    "AVG_PAYMENT_AMOUNT", "AVG_PAYMENT_RATIO", "MIN_PAYMENT_DIFFERENCE", "MAX_PAYMENT_DIFFERENCE",
    "POS_RECORD_COUNT", "POS_AVG_INSTALLMENTS", "POS_MAX_INSTALLMENTS",
    "POS_AVG_FUTURE_INSTALLMENTS", "POS_MAX_DPD", "POS_MAX_DPD_DEF", "POS_MAX_INSTALLMENT_REMAINING",
    "CREDIT_CARD_RECORD_COUNT", "CC_AVG_BALANCE", "CC_MAX_BALANCE", "CC_AVG_CREDIT_LIMIT",
    "CC_MAX_CREDIT_LIMIT", "CC_AVG_UTILIZATION", "CC_MAX_UTILIZATION", "CC_TOTAL_PAYMENT",
) + MEASURES + SEGMENTS + FLAGS
# Customer attributes the feature table takes from the customer dimension.
DIMENSION_FEATURES = config.CUSTOMER_ATTRIBUTES[:11]
# Feature-table columns computed row by row from the application itself. Sums
# and means over histories can differ in the last bit with the order rows are
# added in, so anything that must be bit-for-bit repeatable (a row hash) uses
# only these.
ROW_LEVEL_COLUMNS = (
    "SK_ID_CURR", "NAME_CONTRACT_TYPE", *DIMENSION_FEATURES,
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
    "AGE_YEARS", "EMPLOYMENT_YEARS", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO",
    "EXT_SOURCE_2", "EXT_SOURCE_3", *SEGMENTS, "TARGET",
)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct key and demographic and regional attributes."""
    return customers.select(KEY, *config.CUSTOMER_ATTRIBUTES).distinct()


def dim_contract_type(application: DataFrame) -> DataFrame:
    return (
        application.select(F.col("NAME_CONTRACT_TYPE").alias("CONTRACT_TYPE"))
        .where(F.col("CONTRACT_TYPE").isNotNull())
        .distinct()
    )


def with_segments(customers: DataFrame) -> DataFrame:
    return customers.withColumns(
        {
            "INCOME_SEGMENT": income_segment("AMT_INCOME_TOTAL"),
            "AGE_SEGMENT": age_segment("AGE_YEARS"),
            "CREDIT_EXPOSURE_SEGMENT": exposure_segment("AMT_INCOME_TOTAL", "AMT_CREDIT"),
        }
    )


def dim_customer_segment(customers: DataFrame) -> DataFrame:
    """Distinct (key, income, age and exposure segment)."""
    return with_segments(customers).select(KEY, *SEGMENTS).distinct()


def with_measures(df: DataFrame) -> DataFrame:
    """Exposure and history measures; a missing history counts as 0."""
    credit = F.col("BUREAU_TOTAL_CREDIT")
    positive_credit = F.coalesce(credit > 0, F.lit(False))
    return df.withColumns(
        {
            "TOTAL_CREDIT_EXPOSURE": zero_if_null("AMT_CREDIT") + zero_if_null("BUREAU_TOTAL_CREDIT"),
            "TOTAL_DEBT_EXPOSURE": zero_if_null("BUREAU_TOTAL_DEBT").cast("double"),
            "GOLD_DEBT_CREDIT_RATIO": F.when(
                positive_credit, zero_if_null("BUREAU_TOTAL_DEBT") / credit
            ).otherwise(F.lit(0.0)),
            "GOLD_OVERDUE_CREDIT_RATIO": F.when(
                positive_credit, zero_if_null("BUREAU_TOTAL_OVERDUE") / credit
            ).otherwise(F.lit(0.0)),
            "GOLD_MAX_CREDIT_UTILIZATION": zero_if_null("CC_MAX_UTILIZATION").cast("double"),
            "GOLD_MAX_PAYMENT_DIFFERENCE": zero_if_null("MAX_PAYMENT_DIFFERENCE").cast("double"),
            "GOLD_PREVIOUS_CREDIT_EXPOSURE": zero_if_null("PREVIOUS_TOTAL_CREDIT").cast("double"),
        }
    )


def with_flags(df: DataFrame) -> DataFrame:
    """The four 0/1 risk flags. The delay flag fires on an overpayment (paid
    minus due above 0) and ignores underpayment, as the payment difference is
    defined."""
    positive_credit = F.coalesce(F.col("BUREAU_TOTAL_CREDIT") > 0, F.lit(False))
    return df.withColumns(
        {
            "OVERDUE_FLAG": flag(zero_if_null("BUREAU_TOTAL_OVERDUE") > 0),
            "PAYMENT_DELAY_FLAG": flag(
                (zero_if_null("POS_MAX_DPD") > 0)
                | (zero_if_null("POS_MAX_DPD_DEF") > 0)
                | (zero_if_null("MAX_PAYMENT_DIFFERENCE") > 0)
            ),
            "HIGH_CREDIT_UTILIZATION_FLAG": flag(
                zero_if_null("CC_MAX_UTILIZATION") >= config.HIGH_UTILIZATION
            ),
            "HIGH_DEBT_FLAG": flag(
                positive_credit & (F.col("GOLD_DEBT_CREDIT_RATIO") >= config.HIGH_DEBT_RATIO)
            ),
        }
    )


def fact_credit_risk(customers: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Every customer row with its segments, measures and flags.

    A row appears once per distinct segment triple of its key, as the join to
    the segment dimension defines. Both sides are keyed by SK_ID_CURR and
    derive from the same customer table, so the join is co-partitioned.
    """
    if segments is None:
        segments = dim_customer_segment(customers)
    joined = customers.join(segments, KEY, "left")
    return with_flags(with_measures(joined))


def ml_features(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """The model input table: key, contract type, 11 customer attributes from
    the dimension, 60 fact columns and TARGET (79 columns)."""
    dim = customers_dim.select(KEY, *[F.col(c).alias(f"__dim_{c}") for c in DIMENSION_FEATURES])
    joined = fact.join(dim, KEY, "left")
    return joined.select(
        KEY,
        "NAME_CONTRACT_TYPE",
        *[F.col(f"__dim_{c}").alias(c) for c in DIMENSION_FEATURES],
        *FACT_FEATURES,
        "TARGET",
    )


def application_metrics(fact: DataFrame) -> DataFrame:
    """One row for the whole portfolio; a NULL label counts in the rate's
    denominator but not as a default."""
    agg = fact.agg(
        F.count(F.lit(1)).alias("APPLICATION_COUNT"),
        F.sum("TARGET").cast("bigint").alias("DEFAULT_COUNT"),
        F.sum("AMT_CREDIT").alias("TOTAL_CREDIT"),
        F.avg("AMT_CREDIT").alias("AVERAGE_CREDIT"),
        F.avg("AMT_INCOME_TOTAL").alias("AVERAGE_INCOME"),
    )
    return agg.select(
        "APPLICATION_COUNT",
        "DEFAULT_COUNT",
        percent("DEFAULT_COUNT", "APPLICATION_COUNT").alias("DEFAULT_RATE_PERCENT"),
        "TOTAL_CREDIT",
        "AVERAGE_CREDIT",
        "AVERAGE_INCOME",
    )


def _segments_long(fact: DataFrame, values=("TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT")) -> DataFrame:
    """One row per fact row and segment type: a single scan feeds all three
    groupings, instead of one scan per segment type unioned together."""
    names = {col: seg_type for seg_type, col in config.SEGMENT_COLUMNS}
    long = fact.select(*values, *names).unpivot(list(values), list(names), "SEGMENT_COLUMN", "SEGMENT")
    mapping = F.create_map(*[x for kv in names.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return long.withColumn("SEGMENT_TYPE", mapping[F.col("SEGMENT_COLUMN")]).drop("SEGMENT_COLUMN")


def segment_risk(fact: DataFrame) -> DataFrame:
    grouped = _segments_long(fact).groupBy("SEGMENT_TYPE", "SEGMENT").agg(
        F.count(F.lit(1)).alias("CUSTOMER_COUNT"),
        F.sum("TARGET").cast("bigint").alias("DEFAULT_COUNT"),
        F.avg("AMT_INCOME_TOTAL").alias("AVERAGE_INCOME"),
        F.avg("AMT_CREDIT").alias("AVERAGE_CREDIT"),
    )
    return grouped.select(
        "SEGMENT_TYPE",
        "SEGMENT",
        "CUSTOMER_COUNT",
        "DEFAULT_COUNT",
        percent("DEFAULT_COUNT", "CUSTOMER_COUNT").alias("DEFAULT_RATE_PERCENT"),
        "AVERAGE_INCOME",
        "AVERAGE_CREDIT",
    )


def contract_type_risk(fact: DataFrame) -> DataFrame:
    grouped = fact.groupBy(F.col("NAME_CONTRACT_TYPE").alias("CONTRACT_TYPE")).agg(
        F.count(F.lit(1)).alias("CUSTOMER_COUNT"),
        F.sum("TARGET").cast("bigint").alias("DEFAULT_COUNT"),
        F.avg("AMT_CREDIT").alias("AVERAGE_CREDIT"),
    )
    return grouped.select(
        "CONTRACT_TYPE",
        "CUSTOMER_COUNT",
        "DEFAULT_COUNT",
        percent("DEFAULT_COUNT", "CUSTOMER_COUNT").alias("DEFAULT_RATE_PERCENT"),
        "AVERAGE_CREDIT",
    )


def target_distribution(features: DataFrame) -> DataFrame:
    """Count and share of each label value. The window runs over the grouped
    rows (one per label value), never over the table."""
    counts = features.groupBy("TARGET").agg(F.count(F.lit(1)).alias("CUSTOMER_COUNT"))
    total = F.sum("CUSTOMER_COUNT").over(Window.partitionBy())
    return counts.select("TARGET", "CUSTOMER_COUNT", percent("CUSTOMER_COUNT", total).alias("PERCENTAGE"))


def risk_flag_summary(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.coalesce(F.sum("OVERDUE_FLAG"), F.lit(0)).cast("bigint").alias("OVERDUE_CUSTOMERS"),
        F.coalesce(F.sum("PAYMENT_DELAY_FLAG"), F.lit(0)).cast("bigint").alias("PAYMENT_DELAY_CUSTOMERS"),
        F.coalesce(F.sum("HIGH_CREDIT_UTILIZATION_FLAG"), F.lit(0)).cast("bigint").alias("HIGH_UTILIZATION_CUSTOMERS"),
        F.coalesce(F.sum("HIGH_DEBT_FLAG"), F.lit(0)).cast("bigint").alias("HIGH_DEBT_CUSTOMERS"),
    )


def portfolio_kpis(fact: DataFrame) -> DataFrame:
    agg = fact.agg(
        F.countDistinct(KEY).alias("DISTINCT_CUSTOMERS"),
        F.count(F.lit(1)).alias("APPLICATIONS"),
        F.sum("TARGET").alias("__defaults"),
        F.sum("TOTAL_CREDIT_EXPOSURE").alias("TOTAL_CREDIT_EXPOSURE"),
        F.sum("TOTAL_DEBT_EXPOSURE").alias("TOTAL_DEBT_EXPOSURE"),
    )
    return agg.select(
        "DISTINCT_CUSTOMERS",
        "APPLICATIONS",
        percent("__defaults", "APPLICATIONS").alias("DEFAULT_RATE_PERCENT"),
        "TOTAL_CREDIT_EXPOSURE",
        "TOTAL_DEBT_EXPOSURE",
    )
