"""Earlier loans along their timeline: arrears, vintages and what was known at each decision.

Each job first adds up its rows per loan or customer and day (or month), then
runs along these sums. So a window holds one row per day at most, however many
rows a customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendsight import config
from lendsight.functions.expressions import collapse_whitespace
from lendsight.plans.lake import lake_for

# The same results as DuckDB statements over the raw tables.
ARREARS_EPISODES_SQL = """
WITH payments AS (SELECT DISTINCT * FROM installments_payments),
changes AS (
    SELECT SK_ID_PREV, DAYS_INSTALMENT AS day, CAST(round(AMT_INSTALMENT * 100) AS BIGINT) AS cents
    FROM (SELECT DISTINCT SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT FROM payments)
    UNION ALL SELECT SK_ID_PREV, DAYS_ENTRY_PAYMENT, -CAST(round(AMT_PAYMENT * 100) AS BIGINT) FROM payments),
days AS (SELECT SK_ID_PREV, day, sum(cents) AS cents FROM changes WHERE day != 365243 AND cents IS NOT NULL GROUP BY ALL),
states AS (SELECT SK_ID_PREV, day, sum(cents) OVER (PARTITION BY SK_ID_PREV ORDER BY day) AS owed FROM days),
clear AS (SELECT SK_ID_PREV, day FROM states WHERE owed <= 0),
late AS (
    SELECT s.SK_ID_PREV, s.day, s.owed, (SELECT min(day) FROM clear c WHERE c.SK_ID_PREV = s.SK_ID_PREV AND c.day > s.day) AS cured
    FROM states s WHERE s.owed > 0)
SELECT SK_ID_PREV, min(day) AS START_DAY, cured AS END_DAY, max(owed) / 100 AS PEAK_OWED FROM late GROUP BY SK_ID_PREV, cured
"""

VINTAGE_CURVES_SQL = r"""
WITH months AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance
    UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance),
loans AS (
    SELECT SK_ID_PREV, min(MONTHS_BALANCE) AS origin, max(MONTHS_BALANCE) - min(MONTHS_BALANCE) AS oldest,
           min(MONTHS_BALANCE) FILTER (SK_DPD >= 30) - min(MONTHS_BALANCE) AS bad_age
    FROM months GROUP BY SK_ID_PREV),
typed AS (
    SELECT l.*, trim(regexp_replace(NAME_CONTRACT_TYPE, '[ \t\n\r\f\x0B]+', ' ', 'g')) AS CONTRACT_TYPE, -origin // 12 AS VINTAGE_YEAR
    FROM loans l JOIN (SELECT DISTINCT SK_ID_PREV, NAME_CONTRACT_TYPE FROM previous_application) USING (SK_ID_PREV)),
ages AS (
    SELECT DISTINCT CONTRACT_TYPE, VINTAGE_YEAR, MONTHS_BALANCE - origin AS age FROM months JOIN typed USING (SK_ID_PREV))
SELECT a.CONTRACT_TYPE, CAST(a.VINTAGE_YEAR AS INT) AS VINTAGE_YEAR, CAST(age AS INT) AS MONTHS_ON_BOOK, count(*) AS LOAN_COUNT,
       count(*) FILTER (bad_age <= age) AS BAD_COUNT, count(*) FILTER (bad_age <= age) / count(*) AS BAD_SHARE
FROM ages a JOIN typed t ON a.CONTRACT_TYPE IS NOT DISTINCT FROM t.CONTRACT_TYPE AND a.VINTAGE_YEAR = t.VINTAGE_YEAR AND oldest >= age
GROUP BY a.CONTRACT_TYPE, a.VINTAGE_YEAR, age
"""

HISTORY_AT_DECISION_SQL = r"""
WITH loans AS (SELECT DISTINCT *, nullif(DAYS_DECISION, 365243) AS d FROM previous_application),
accounts AS (SELECT DISTINCT * REPLACE (nullif(DAYS_CREDIT, 365243) AS DAYS_CREDIT, nullif(DAYS_ENDDATE_FACT, 365243) AS DAYS_ENDDATE_FACT)
             FROM (SELECT DISTINCT * FROM bureau)),
payments AS (SELECT *, nullif(DAYS_ENTRY_PAYMENT, 365243) AS paid, nullif(DAYS_INSTALMENT, 365243) AS due
             FROM (SELECT DISTINCT * FROM installments_payments)),
earlier AS (
    SELECT l.SK_ID_PREV, count(e.SK_ID_PREV) AS n,
           count(*) FILTER (upper(regexp_replace(e.NAME_CONTRACT_STATUS, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'REFUSED') AS refused
    FROM loans l LEFT JOIN loans e ON e.SK_ID_CURR = l.SK_ID_CURR AND e.d < l.d GROUP BY l.SK_ID_PREV),
open AS (
    SELECT l.SK_ID_PREV, count(a.SK_ID_BUREAU) AS n
    FROM loans l LEFT JOIN accounts a ON a.SK_ID_CURR = l.SK_ID_CURR AND a.DAYS_CREDIT < l.d AND coalesce(a.DAYS_ENDDATE_FACT >= l.d, true)
    GROUP BY l.SK_ID_PREV),
paid AS (
    SELECT l.SK_ID_PREV, count(p.SK_ID_PREV) AS n, sum(p.AMT_PAYMENT) AS total, count(*) FILTER (p.paid > p.due) AS late
    FROM loans l LEFT JOIN payments p ON p.SK_ID_CURR = l.SK_ID_CURR AND p.paid < l.d GROUP BY l.SK_ID_PREV)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_DECISION, CASE WHEN d IS NOT NULL THEN e.n END AS EARLIER_APPLICATION_COUNT,
       CASE WHEN d IS NOT NULL THEN refused END AS EARLIER_REFUSED_COUNT, CASE WHEN d IS NOT NULL THEN o.n END AS OPEN_ACCOUNT_COUNT,
       CASE WHEN d IS NOT NULL THEN p.n END AS PAYMENT_COUNT, total AS TOTAL_PAID, CASE WHEN d IS NOT NULL THEN late END AS LATE_PAYMENT_COUNT
FROM loans JOIN earlier e USING (SK_ID_PREV) JOIN open o USING (SK_ID_PREV) JOIN paid p USING (SK_ID_PREV)
"""


def _day(column: str) -> Column:
    """A day offset; the "no date" placeholder is no day."""
    return F.when(F.col(column) != config.DAY_PLACEHOLDER, F.col(column))


def _cents(column: str) -> Column:
    return F.round(F.col(column) * 100).cast("long")


# -- arrears ----------------------------------------------------------------------
def find_arrears(payments: DataFrame) -> DataFrame:
    """Per loan every unbroken run of days on which money was owed.

    ``payments`` holds distinct payment rows. Part payments repeat their
    instalment, which falls due once. What is overpaid counts towards later
    instalments. ``END_DAY`` is NULL while a debt isn't cured.
    """
    instalment = ["SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT"]
    due = payments.select(*instalment).distinct().select("SK_ID_PREV", _day("DAYS_INSTALMENT").alias("day"), _cents("AMT_INSTALMENT").alias("cents"))
    paid = payments.select("SK_ID_PREV", _day("DAYS_ENTRY_PAYMENT").alias("day"), (-_cents("AMT_PAYMENT")).alias("cents"))
    days = due.unionByName(paid).dropna().groupBy("SK_ID_PREV", "day").agg(F.sum("cents").alias("cents"))

    in_order = Window.partitionBy("SK_ID_PREV").orderBy("day")
    states = days.withColumn("owed", F.sum("cents").over(in_order))
    begins = (F.col("owed") > 0) & (F.coalesce(F.lag("owed").over(in_order), F.lit(0)) <= 0)
    episodes = states.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    return (episodes.where("episode > 0").groupBy("SK_ID_PREV", "episode")
            .agg(F.min("day").alias("START_DAY"), F.min(F.when(F.col("owed") <= 0, F.col("day"))).alias("END_DAY"),
                 (F.max("owed") / 100).alias("PEAK_OWED")).drop("episode"))


def arrears_episodes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every period in which a loan was in arrears: its days and the most that was owed."""
    return find_arrears(lake_for(spark, raw_dir).deduped("installments_payments"))


# -- vintages ---------------------------------------------------------------------
def loan_vintages(months: DataFrame, loans: DataFrame, bad_days: int = 30) -> DataFrame:
    """How many loans of a contract type and year of origin were bad by each age in months.

    ``months`` holds ``SK_ID_PREV``, ``MONTHS_BALANCE`` and ``SK_DPD``. A loan is
    bad for good from the first month with ``bad_days`` days past due.
    """
    months = months.groupBy("SK_ID_PREV", "MONTHS_BALANCE").agg(F.max("SK_DPD").alias("dpd"))
    loan = Window.partitionBy("SK_ID_PREV")
    month = F.col("MONTHS_BALANCE")
    months = months.withColumns({
        "origin": F.min(month).over(loan), "last": F.max(month).over(loan),
        "turned": F.min(F.when(F.col("dpd") >= bad_days, month)).over(loan)})
    types = loans.select("SK_ID_PREV", collapse_whitespace("NAME_CONTRACT_TYPE").alias("CONTRACT_TYPE")).distinct()
    ages = months.join(types, "SK_ID_PREV").groupBy(
        "CONTRACT_TYPE", F.floor(-F.col("origin") / 12).cast("int").alias("VINTAGE_YEAR"),
        (month - F.col("origin")).alias("MONTHS_ON_BOOK")).agg(
            F.count_if(month == F.col("last")).alias("ended"), F.count_if(month == F.col("turned")).alias("turned"),
            F.count_if((month == F.col("last")) & F.col("turned").isNotNull()).alias("bad_ended"))

    # Loans still observed at an age end there or later; bad ones turned by then and haven't ended before.
    by_age = Window.partitionBy("CONTRACT_TYPE", "VINTAGE_YEAR").orderBy("MONTHS_ON_BOOK")
    observed = F.sum("ended").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    gone = F.coalesce(F.sum("bad_ended").over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = ages.select("CONTRACT_TYPE", "VINTAGE_YEAR", "MONTHS_ON_BOOK", observed.alias("LOAN_COUNT"),
                         (F.sum("turned").over(by_age) - gone).alias("BAD_COUNT"))
    return counts.withColumn("BAD_SHARE", F.col("BAD_COUNT") / F.col("LOAN_COUNT"))


def vintage_curves(spark: SparkSession, raw_dir: str, bad_days: int = 30) -> DataFrame:
    """How fast earlier loans go bad as they age, by contract type and year of origin."""
    lake = lake_for(spark, raw_dir)
    balances = [lake.raw(t).select("SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD") for t in ("pos_cash_balance", "credit_card_balance")]
    return loan_vintages(balances[0].unionByName(balances[1]), lake.raw("previous_application"), bad_days)


# -- what was known at a decision ---------------------------------------------------
def known_before(loans: DataFrame, accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """For each earlier application what was known about the customer before its decision day.

    The tables hold distinct rows. Everything that happened to a customer is
    added up per day; a decision then takes the sums of the days before its own.
    """
    refused = F.upper(F.regexp_replace("NAME_CONTRACT_STATUS", r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")) == "REFUSED"
    opened = accounts.withColumns({"opened": _day("DAYS_CREDIT"), "closed": _day("DAYS_ENDDATE_FACT")}).where("opened IS NOT NULL")
    late = _day("DAYS_ENTRY_PAYMENT") > _day("DAYS_INSTALMENT")
    one = F.lit(1)
    happened = [
        loans.select("SK_ID_CURR", _day("DAYS_DECISION").alias("day"), one.alias("applications"), refused.cast("int").alias("refused")),
        opened.select("SK_ID_CURR", F.col("opened").alias("day"), one.alias("accounts")),
        # An account that closes before it opens is open on no day.
        opened.where("closed IS NOT NULL").select("SK_ID_CURR", F.greatest("opened", "closed").alias("day"), (-one).alias("accounts")),
        payments.select("SK_ID_CURR", _day("DAYS_ENTRY_PAYMENT").alias("day"), one.alias("payments"),
                        F.col("AMT_PAYMENT").alias("paid"), late.cast("int").alias("late")),
    ]
    events = happened[0]
    for more in happened[1:]:
        events = events.unionByName(more, allowMissingColumns=True)
    counts = {"applications": "EARLIER_APPLICATION_COUNT", "refused": "EARLIER_REFUSED_COUNT", "accounts": "OPEN_ACCOUNT_COUNT",
              "payments": "PAYMENT_COUNT", "paid": "TOTAL_PAID", "late": "LATE_PAYMENT_COUNT"}
    days = events.where("day IS NOT NULL").groupBy("SK_ID_CURR", "day").agg(*[F.sum(c).alias(c) for c in counts])
    before = Window.partitionBy("SK_ID_CURR").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = {c: F.sum(c).over(before) for c in counts}
    known = days.select("SK_ID_CURR", F.col("day").alias("DAYS_DECISION"), *[
        (total if c == "paid" else F.coalesce(total, F.lit(0))).alias(counts[c]) for c, total in sums.items()])
    return loans.select("SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION").join(known, ["SK_ID_CURR", "DAYS_DECISION"], "left").select(
        "SK_ID_PREV", "SK_ID_CURR", "DAYS_DECISION", *counts.values())


def history_at_decision(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was known about the customer before each earlier application was decided."""
    lake = lake_for(spark, raw_dir)
    return known_before(*[lake.deduped(t) for t in ("previous_application", "bureau", "installments_payments")])
