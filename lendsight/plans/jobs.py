"""Job entry points: each takes a session and the folder of raw extracts and
returns the job's result as a DataFrame.

Jobs in one session share a ``CreditRiskLake`` run, so the cleaning is fitted
and each layer table written once, however many jobs read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendsight.operators import gold
from lendsight.plans.lake import lake_for


# -- silver: cleaned tables -------------------------------------------------
def silver_application(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Applications without exact repeats, filled, typed, trimmed, with the
    placeholder dates removed and the applicant ratios added."""
    return lake_for(spark, raw_dir).silver("application")


def silver_bureau(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bureau accounts without exact repeats, filled, trimmed, with placeholder dates,
    negative debt and limit and the one-billion placeholder credit removed, plus debt
    and overdue ratios."""
    return lake_for(spark, raw_dir).silver("bureau")


def silver_bureau_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly bureau statuses without exact repeats, with missing statuses filled,
    whitespace collapsed and month offsets as magnitudes."""
    return lake_for(spark, raw_dir).silver("bureau_balance")


def silver_previous_application(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Earlier applications, filled, with counts as ints, placeholder dates removed and
    credit-to-application and credit-to-goods ratios."""
    return lake_for(spark, raw_dir).silver("previous_application")


def silver_pos_cash_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Point-of-sale and cash loan months, filled, with instalment counts as ints and
    the instalments already elapsed."""
    return lake_for(spark, raw_dir).silver("pos_cash_balance")


def silver_credit_card_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Card months, filled, with counts as ints, negative drawings removed and
    utilisation (0 for a non-positive limit) and payment ratios."""
    return lake_for(spark, raw_dir).silver("credit_card_balance")


def silver_installments_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Instalment payments without exact repeats, filled, with day offsets as magnitudes
    and the paid-minus-due difference and paid-to-due ratio."""
    return lake_for(spark, raw_dir).silver("installments_payments")


# -- silver: customer summaries ---------------------------------------------
def bureau_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: bureau account count, credit sum, mean and maximum, debt sum and
    mean, overdue sum and worst days overdue."""
    return lake_for(spark, raw_dir).summary("bureau_summary")


def bureau_balance_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: monthly status rows of their bureau accounts, and distinct
    accounts, months and statuses among them."""
    return lake_for(spark, raw_dir).summary("bureau_balance_summary")


def credit_card_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: card months, balance and limit means and maxima, utilisation mean
    and maximum, and total payments."""
    return lake_for(spark, raw_dir).summary("credit_card_summary")


def installments_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: payment rows, totals due and paid, mean payment and payment ratio,
    and the payment-difference range."""
    return lake_for(spark, raw_dir).summary("installments_summary")


def pos_cash_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: loan months, instalment means and maximum, and worst days past due
    and instalments elapsed."""
    return lake_for(spark, raw_dir).summary("pos_cash_summary")


def previous_application_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: earlier applications, requested and granted credit totals and the
    mean credit ratios."""
    return lake_for(spark, raw_dir).summary("previous_application_summary")


def customer_credit_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The integrated customer table: cleaned applications with their six
    history summaries."""
    return lake_for(spark, raw_dir).customer_credit_risk()


# -- gold ---------------------------------------------------------------------
def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension: distinct key with demographic and regional attributes."""
    return lake_for(spark, raw_dir).dim_customer()


def dim_contract_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contract type dimension: distinct non-NULL cleaned contract types."""
    return lake_for(spark, raw_dir).dim_contract_type()


def dim_customer_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Segment dimension: each customer's income, age and credit exposure segment."""
    return lake_for(spark, raw_dir).dim_customer_segment()


def fact_credit_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Credit risk fact: every customer row with segments, exposure and history measures
    and four risk flags."""
    return lake_for(spark, raw_dir).fact()


def ml_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Model input table: key, contract type, customer attributes, history and gold
    measures, segments, flags and the label."""
    return lake_for(spark, raw_dir).ml_features()


def application_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-row portfolio summary: applications, defaults, default rate, total and
    average credit, average income."""
    return lake_for(spark, raw_dir).gold_table("application_metrics")


def segment_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default rate, counts and averages per income, age and exposure segment."""
    return lake_for(spark, raw_dir).gold_table("segment_risk")


def contract_type_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Default rate, counts and average credit per contract type."""
    return lake_for(spark, raw_dir).gold_table("contract_type_risk")


def target_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count and share of each label value in the model input table."""
    return gold.target_distribution(lake_for(spark, raw_dir).ml_features())


def risk_flag_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How many fact rows carry each of the four risk flags."""
    return gold.risk_flag_summary(lake_for(spark, raw_dir).fact())


def portfolio_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline figures: distinct customers, applications, default rate, total credit
    and debt exposure."""
    return gold.portfolio_kpis(lake_for(spark, raw_dir).fact())
