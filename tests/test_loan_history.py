import random

import pytest

from compare import diff_frames, duck_connection
from lendsight import config
from lendsight.plans import loan_history


@pytest.mark.parametrize("job, sql", [
    (loan_history.arrears_episodes, loan_history.ARREARS_EPISODES_SQL),
    (loan_history.vintage_curves, loan_history.VINTAGE_CURVES_SQL),
    (loan_history.history_at_decision, loan_history.HISTORY_AT_DECISION_SQL)])
def test_loan_histories_match_the_reference_sql(spark, sf001, job, sql):
    assert diff_frames(job(spark, sf001).toPandas(), duck_connection(sf001).execute(sql).df()) == []


def test_arrears_match_a_walk_over_all_days(spark):
    rng = random.Random(5)
    rows = set()
    for loan in range(80):
        for number in range(rng.randrange(1, 6)):
            due, amount = rng.choice([None, 365243, *range(-30, -5)]), rng.choice([None, 0.0, 10.0, 33.33])
            for _ in range(rng.randrange(1, 4)):  # part payments of one instalment
                rows.add((loan, 1, 1.0, number, due, rng.choice([None, 365243, *range(-30, 0)]), amount,
                          rng.choice([None, 0.0, 5.0, 11.11, 40.0])))
    want = []
    for loan in range(80):
        own = [r for r in rows if r[0] == loan]
        due = {r[2:5] + (r[6],) for r in own}
        start, peak = None, 0
        for day in range(-31, 2):
            owed = sum(round(100 * a) for _, _, d, a in due if a is not None and d is not None and d <= day)
            owed -= sum(round(100 * r[7]) for r in own if r[7] is not None and r[5] is not None and r[5] <= day)
            if owed > 0:
                start, peak = (day, owed) if start is None else (start, max(peak, owed))
            elif start is not None:
                want.append((loan, start, day, peak / 100))
                start = None
        if start is not None:
            want.append((loan, start, None, peak / 100))
    payments = spark.createDataFrame(sorted(rows, key=str), config.RAW_SCHEMAS["installments_payments"])
    got = [tuple(r) for r in loan_history.find_arrears(payments).collect()]
    assert len(want) > 30 and sorted(got, key=str) == sorted(want, key=str)


def test_a_later_month_or_repeat_changes_no_earlier_share(spark):
    loans = spark.createDataFrame([(1, " Cash  loans"), (2, "Cash loans"), (3, None)], "SK_ID_PREV long, NAME_CONTRACT_TYPE string")
    months = [(1, -14, 0), (1, -13, 40), (1, -12, 0), (2, -13, None), (2, -11, 0), (2, -11, 0), (3, -5, 30), (4, -5, 90)]
    rows = spark.createDataFrame(months, "SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")
    got = {tuple(r) for r in loan_history.loan_vintages(rows.union(rows), loans).collect()}
    assert got == {("Cash loans", 1, 0, 2, 0, 0.0), ("Cash loans", 1, 1, 2, 1, 0.5), ("Cash loans", 1, 2, 2, 1, 0.5), (None, 0, 0, 1, 1, 1.0)}


def test_nothing_dated_on_or_after_a_decision_is_known(spark):
    def table(name, *rows):
        schema = config.RAW_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)

    loan = lambda prev, day, status=None: {"SK_ID_PREV": prev, "SK_ID_CURR": 7, "DAYS_DECISION": day, "NAME_CONTRACT_STATUS": status}
    account = lambda key, start, end: {"SK_ID_CURR": 7, "SK_ID_BUREAU": key, "DAYS_CREDIT": start, "DAYS_ENDDATE_FACT": end}
    paid = lambda day, due, amount: {"SK_ID_PREV": 1, "SK_ID_CURR": 7, "DAYS_ENTRY_PAYMENT": day, "DAYS_INSTALMENT": due, "AMT_PAYMENT": amount}
    got = loan_history.known_before(
        table("previous_application", loan(1, -90, " refused "), loan(2, -50), loan(3, -50, "Refused"), loan(4, 365243), loan(5, None)),
        table("bureau", account(1, -80, None), account(2, -80, -50), account(3, -80, -51), account(4, -50, None), account(5, -60, -70), account(6, None, None)),
        table("installments_payments", paid(-51, -60, 10.0), paid(-52, 365243, None), paid(-50, -60, 99.0), paid(365243, -90, 99.0)))
    unknown = (None,) * 6
    assert {r.SK_ID_PREV: tuple(r)[3:] for r in got.collect()} == {
        1: (0, 0, 0, 0, None, 0), 2: (1, 1, 2, 2, 10.0, 1), 3: (1, 1, 2, 2, 10.0, 1), 4: unknown, 5: unknown}
