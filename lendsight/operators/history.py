"""Customer-level history summaries and the integrated customer table.

Each summary is one ``groupBy("SK_ID_CURR")``. Spark aggregates partially in
every map task before the shuffle, so a customer holding a large share of a
table (the placeholder account holds about a tenth of all instalments) sends
one partial row per task, not its rows. The summaries come out hash-
partitioned by ``SK_ID_CURR``, which the integration joins reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "SK_ID_CURR"


def bureau_summary(bureau: DataFrame) -> DataFrame:
    return bureau.groupBy(KEY).agg(
        F.count("SK_ID_BUREAU").alias("BUREAU_ACCOUNT_COUNT"),
        F.sum("AMT_CREDIT_SUM").alias("BUREAU_TOTAL_CREDIT"),
        F.avg("AMT_CREDIT_SUM").alias("BUREAU_AVG_CREDIT"),
        F.max("AMT_CREDIT_SUM").alias("BUREAU_MAX_CREDIT"),
        F.sum("AMT_CREDIT_SUM_DEBT").alias("BUREAU_TOTAL_DEBT"),
        F.avg("AMT_CREDIT_SUM_DEBT").alias("BUREAU_AVG_DEBT"),
        F.sum("AMT_CREDIT_SUM_OVERDUE").alias("BUREAU_TOTAL_OVERDUE"),
        F.max("CREDIT_DAY_OVERDUE").alias("BUREAU_MAX_DAYS_OVERDUE"),
    )


def attach_customer(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Give each monthly balance row the customer(s) of its bureau account.

    Inner join to the distinct (account, customer) pairs: rows of accounts
    unknown to the bureau table drop out, and an account shared by two customers
    counts under both. Both sides grow with the data, so this is a shuffle join
    (AQE may still switch to broadcast when the pairs turn out small at run time,
    and splits a skewed account's partition).
    """
    pairs = bureau.select("SK_ID_BUREAU", KEY).where(F.col("SK_ID_BUREAU").isNotNull()).distinct()
    return balance.join(pairs, "SK_ID_BUREAU", "inner")


def bureau_balance_summary(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    matched = attach_customer(balance, bureau)
    return matched.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("BUREAU_BALANCE_RECORD_COUNT"),
        F.countDistinct("SK_ID_BUREAU").alias("BUREAU_BALANCE_ACCOUNT_COUNT"),
        F.countDistinct("MONTHS_BALANCE").alias("BUREAU_BALANCE_MONTH_COUNT"),
        F.countDistinct("STATUS").alias("BUREAU_BALANCE_STATUS_COUNT"),
    )


def credit_card_summary(card: DataFrame) -> DataFrame:
    return card.groupBy(KEY).agg(
        F.count("SK_ID_PREV").alias("CREDIT_CARD_RECORD_COUNT"),
        F.avg("AMT_BALANCE").alias("CC_AVG_BALANCE"),
        F.max("AMT_BALANCE").alias("CC_MAX_BALANCE"),
        F.avg("AMT_CREDIT_LIMIT_ACTUAL").alias("CC_AVG_CREDIT_LIMIT"),
        F.max("AMT_CREDIT_LIMIT_ACTUAL").alias("CC_MAX_CREDIT_LIMIT"),
        F.avg("CREDIT_UTILIZATION_RATIO").alias("CC_AVG_UTILIZATION"),
        F.max("CREDIT_UTILIZATION_RATIO").alias("CC_MAX_UTILIZATION"),
        F.sum("AMT_PAYMENT_TOTAL_CURRENT").alias("CC_TOTAL_PAYMENT"),
    )


def installments_summary(installments: DataFrame) -> DataFrame:
    return installments.groupBy(KEY).agg(
        F.count("SK_ID_PREV").alias("INSTALLMENT_RECORD_COUNT"),
        F.sum("AMT_INSTALMENT").alias("TOTAL_INSTALLMENT_AMOUNT"),
        F.sum("AMT_PAYMENT").alias("TOTAL_PAYMENT_AMOUNT"),
        F.avg("AMT_PAYMENT").alias("AVG_PAYMENT_AMOUNT"),
        F.avg("PAYMENT_RATIO").alias("AVG_PAYMENT_RATIO"),
        F.min("PAYMENT_DIFFERENCE").alias("MIN_PAYMENT_DIFFERENCE"),
        F.max("PAYMENT_DIFFERENCE").alias("MAX_PAYMENT_DIFFERENCE"),
    )


def pos_cash_summary(pos: DataFrame) -> DataFrame:
    return pos.groupBy(KEY).agg(
        F.count("SK_ID_PREV").alias("POS_RECORD_COUNT"),
        F.avg("CNT_INSTALMENT").alias("POS_AVG_INSTALLMENTS"),
        F.max("CNT_INSTALMENT").alias("POS_MAX_INSTALLMENTS"),
        F.avg("CNT_INSTALMENT_FUTURE").alias("POS_AVG_FUTURE_INSTALLMENTS"),
        F.max("SK_DPD").alias("POS_MAX_DPD"),
        F.max("SK_DPD_DEF").alias("POS_MAX_DPD_DEF"),
        F.max("INSTALLMENT_REMAINING").alias("POS_MAX_INSTALLMENT_REMAINING"),
    )


def previous_application_summary(previous: DataFrame) -> DataFrame:
    return previous.groupBy(KEY).agg(
        F.count("SK_ID_PREV").alias("PREVIOUS_APPLICATION_COUNT"),
        F.sum("AMT_APPLICATION").alias("PREVIOUS_TOTAL_APPLICATION"),
        F.sum("AMT_CREDIT").alias("PREVIOUS_TOTAL_CREDIT"),
        F.avg("AMT_CREDIT").alias("PREVIOUS_AVG_CREDIT"),
        F.max("AMT_CREDIT").alias("PREVIOUS_MAX_CREDIT"),
        F.avg("CREDIT_APPLICATION_RATIO").alias("PREVIOUS_AVG_CREDIT_APPLICATION_RATIO"),
        F.avg("CREDIT_GOODS_RATIO").alias("PREVIOUS_AVG_CREDIT_GOODS_RATIO"),
    )


# Summary names in the order their columns join the customer table.
SUMMARY_ORDER = (
    "bureau_summary",
    "bureau_balance_summary",
    "previous_application_summary",
    "installments_summary",
    "pos_cash_summary",
    "credit_card_summary",
)


def build_summaries(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six customer summaries from the cleaned history tables."""
    return {
        "bureau_summary": bureau_summary(silver["bureau"]),
        "bureau_balance_summary": bureau_balance_summary(silver["bureau_balance"], silver["bureau"]),
        "previous_application_summary": previous_application_summary(silver["previous_application"]),
        "installments_summary": installments_summary(silver["installments_payments"]),
        "pos_cash_summary": pos_cash_summary(silver["pos_cash_balance"]),
        "credit_card_summary": credit_card_summary(silver["credit_card_balance"]),
    }


def customer_credit_risk(application: DataFrame, summaries: dict[str, DataFrame]) -> DataFrame:
    """Left-join the six summaries to the applications on SK_ID_CURR.

    Every application row is kept once (summaries are unique per key), and a
    customer without a history gets NULLs, counts included. No summary is
    broadcast by force: all of them grow with the number of customers.
    """
    out = application
    for name in SUMMARY_ORDER:
        out = out.join(summaries[name], KEY, "left")
    return out
