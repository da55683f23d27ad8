"""How loans and credit accounts perform over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight.plans.lake import lake_for

NO_DAY = 365243
# From best to worst: closed, unknown, on time, then days past due in five steps.
STATUSES = ("C", "X", "0", "1", "2", "3", "4", "5")

# The same results as DuckDB statements over the raw tables.
LOAN_PERFORMANCE_SQL = """
WITH payments AS (
    SELECT SK_ID_PREV, count(*) AS PAYMENT_COUNT, sum(AMT_INSTALMENT) AS TOTAL_DUE, sum(AMT_PAYMENT) AS TOTAL_PAID,
           count(*) FILTER (late > 0) AS LATE_PAYMENT_COUNT, greatest(max(late), 0) AS MAX_DAYS_LATE,
           count(late) AS known_days
    FROM (SELECT *, nullif(DAYS_ENTRY_PAYMENT, 365243) - nullif(DAYS_INSTALMENT, 365243) AS late
          FROM (SELECT DISTINCT * FROM installments_payments))
    GROUP BY SK_ID_PREV),
months AS (
    SELECT SK_ID_PREV, count(DISTINCT MONTHS_BALANCE) AS MONTHS_OBSERVED, max(SK_DPD) AS MAX_DAYS_PAST_DUE
    FROM (SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance
          UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance)
    GROUP BY SK_ID_PREV)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.AMT_CREDIT, coalesce(PAYMENT_COUNT, 0) AS PAYMENT_COUNT, TOTAL_DUE, TOTAL_PAID,
       coalesce(LATE_PAYMENT_COUNT, 0) AS LATE_PAYMENT_COUNT,
       CASE WHEN known_days > 0 THEN MAX_DAYS_LATE END AS MAX_DAYS_LATE,
       coalesce(MONTHS_OBSERVED, 0) AS MONTHS_OBSERVED, MAX_DAYS_PAST_DUE
FROM (SELECT DISTINCT * FROM previous_application) p
LEFT JOIN payments USING (SK_ID_PREV) LEFT JOIN months USING (SK_ID_PREV)
"""

DELINQUENCY_ROLL_RATES_SQL = r"""
WITH statuses AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE,
           max(strpos('CX012345', upper(regexp_replace(STATUS, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')))) AS place
    FROM bureau_balance
    WHERE length(regexp_replace(STATUS, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 1
      AND strpos('CX012345', upper(regexp_replace(STATUS, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))) > 0
    GROUP BY 1, 2),
moves AS (
    SELECT substr('CX012345', a.place, 1) AS FROM_STATUS, substr('CX012345', b.place, 1) AS TO_STATUS, count(*) AS MOVE_COUNT
    FROM statuses a JOIN statuses b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
    GROUP BY 1, 2)
SELECT *, MOVE_COUNT / sum(MOVE_COUNT) OVER (PARTITION BY FROM_STATUS) AS MOVE_SHARE FROM moves
"""


def loan_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per earlier loan: amounts due and paid, late payments and worst days past due.

    Repeated rows count once; the "no date" placeholder counts as no day.
    """
    lake = lake_for(spark, raw_dir)

    def day(column: str):
        return F.when(F.col(column) != NO_DAY, F.col(column))

    payments = (lake.deduped("installments_payments")
                .withColumn("late", day("DAYS_ENTRY_PAYMENT") - day("DAYS_INSTALMENT"))
                .groupBy("SK_ID_PREV")
                .agg(F.count(F.lit(1)).alias("PAYMENT_COUNT"), F.sum("AMT_INSTALMENT").alias("TOTAL_DUE"),
                     F.sum("AMT_PAYMENT").alias("TOTAL_PAID"), F.count_if(F.col("late") > 0).alias("LATE_PAYMENT_COUNT"),
                     F.max(F.greatest("late", F.when(F.col("late").isNotNull(), 0))).alias("MAX_DAYS_LATE")))
    balances = [lake.raw(t).select("SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD") for t in ("pos_cash_balance", "credit_card_balance")]
    months = (balances[0].unionByName(balances[1])
              .groupBy("SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("worst"))
              .groupBy("SK_ID_PREV").agg(F.count("MONTHS_BALANCE").alias("MONTHS_OBSERVED"),
                                         F.max("worst").alias("MAX_DAYS_PAST_DUE")))
    loans = lake.deduped("previous_application").select("SK_ID_PREV", "SK_ID_CURR", "AMT_CREDIT")
    return (loans.join(payments, "SK_ID_PREV", "left").join(months, "SK_ID_PREV", "left")
            .fillna(0, ["PAYMENT_COUNT", "LATE_PAYMENT_COUNT", "MONTHS_OBSERVED"]))


def delinquency_roll_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often accounts move from one payment status to another within a month.

    An account has the worst status reported for a month; months without a known
    status break the chain.
    """
    status = F.upper(F.regexp_replace("STATUS", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    places = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), status)
    months = (lake_for(spark, raw_dir).raw("bureau_balance")
              .select("SK_ID_BUREAU", "MONTHS_BALANCE", places.cast("int").alias("place")).where("place > 0")
              .groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.max("place").alias("place")))
    # An account has one row per month here, so its window stays short.
    following = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = months.select("place", F.lead("place").over(following).alias("next"),
                          (F.lead("MONTHS_BALANCE").over(following) - F.col("MONTHS_BALANCE")).alias("gap")).where("gap = 1")
    name = lambda place: F.element_at(F.array(*[F.lit(s) for s in STATUSES]), F.col(place))
    counts = moves.groupBy(name("place").alias("FROM_STATUS"), name("next").alias("TO_STATUS")).agg(
        F.count(F.lit(1)).alias("MOVE_COUNT"))
    share = F.col("MOVE_COUNT") / F.sum("MOVE_COUNT").over(Window.partitionBy("FROM_STATUS"))
    return counts.withColumn("MOVE_SHARE", share)
