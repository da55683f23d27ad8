"""Derived row-level features added to the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight.functions.expressions import ratio

DAYS_PER_YEAR = 365.25


def applicant_years(application: DataFrame) -> DataFrame:
    """AGE_YEARS and EMPLOYMENT_YEARS from the (already absolute) day offsets."""
    return application.withColumns(
        {
            "AGE_YEARS": F.round(F.col("DAYS_BIRTH") / DAYS_PER_YEAR, 0),
            "EMPLOYMENT_YEARS": F.round(F.col("DAYS_EMPLOYED") / DAYS_PER_YEAR, 1),
        }
    )


def affordability_ratios(application: DataFrame) -> DataFrame:
    return application.withColumns(
        {
            "CREDIT_INCOME_RATIO": ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
            "ANNUITY_INCOME_RATIO": ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        }
    )


def bureau_ratios(bureau: DataFrame) -> DataFrame:
    return bureau.withColumns(
        {
            "DEBT_CREDIT_RATIO": ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM"),
            "OVERDUE_CREDIT_RATIO": ratio("AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM"),
        }
    )


def card_ratios(card: DataFrame) -> DataFrame:
    """Utilisation is 0.0 (never NULL) for a month with a non-positive limit, so
    such months pull the customer's average utilisation down."""
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    return card.withColumns(
        {
            "CREDIT_UTILIZATION_RATIO": F.when(limit > 0, F.col("AMT_BALANCE") / limit).otherwise(F.lit(0.0)),
            "PAYMENT_TO_BALANCE_RATIO": ratio("AMT_PAYMENT_TOTAL_CURRENT", "AMT_BALANCE"),
        }
    )


def installment_features(installments: DataFrame) -> DataFrame:
    """PAYMENT_DIFFERENCE is paid minus due: an overpayment is positive."""
    return installments.withColumns(
        {
            "PAYMENT_DIFFERENCE": F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT"),
            "PAYMENT_RATIO": ratio("AMT_PAYMENT", "AMT_INSTALMENT"),
        }
    )


def pos_features(pos: DataFrame) -> DataFrame:
    """INSTALLMENT_REMAINING = term minus instalments left, which counts the
    instalments already elapsed despite its name."""
    return pos.withColumn(
        "INSTALLMENT_REMAINING", F.col("CNT_INSTALMENT") - F.col("CNT_INSTALMENT_FUTURE")
    )


def previous_ratios(previous: DataFrame) -> DataFrame:
    return previous.withColumns(
        {
            "CREDIT_APPLICATION_RATIO": ratio("AMT_CREDIT", "AMT_APPLICATION"),
            "CREDIT_GOODS_RATIO": ratio("AMT_CREDIT", "AMT_GOODS_PRICE"),
        }
    )


def applicant_features(application: DataFrame) -> DataFrame:
    return affordability_ratios(applicant_years(application))


# Derivation applied to each cleaned table.
DERIVATIONS = {
    "application": applicant_features,
    "bureau": bureau_ratios,
    "credit_card_balance": card_ratios,
    "installments_payments": installment_features,
    "pos_cash_balance": pos_features,
    "previous_application": previous_ratios,
}
