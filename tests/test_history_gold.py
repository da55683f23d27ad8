import pytest
from pyspark.sql import functions as F

from lendsight.operators import features, gold, history


def test_card_utilization_counts_zero_limit_as_zero(spark):
    card = spark.createDataFrame([(1, 10, 50.0, 100.0, 5.0), (1, 11, 50.0, 0.0, None)],
                                 "SK_ID_CURR long, SK_ID_PREV long, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL double,"
                                 " AMT_PAYMENT_TOTAL_CURRENT double")
    out = history.credit_card_summary(features.card_ratios(card)).first()
    assert out.CC_AVG_UTILIZATION == pytest.approx(0.25) and out.CC_MAX_UTILIZATION == pytest.approx(0.5)
    assert out.CC_TOTAL_PAYMENT == 5.0 and out.CREDIT_CARD_RECORD_COUNT == 2


def test_balance_rows_without_bureau_account_are_left_out(spark):
    balance = spark.createDataFrame([(1, 0, "C"), (1, 1, "C"), (2, 0, "X"), (99, 0, "0")],
                                    "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    bureau = spark.createDataFrame([(10, 1), (10, 1), (10, 2), (20, 2)], "SK_ID_CURR long, SK_ID_BUREAU long")
    out = {r.SK_ID_CURR: r for r in history.bureau_balance_summary(balance, bureau).collect()}
    assert set(out) == {10, 20}
    assert (out[10].BUREAU_BALANCE_RECORD_COUNT, out[10].BUREAU_BALANCE_ACCOUNT_COUNT,
            out[10].BUREAU_BALANCE_MONTH_COUNT, out[10].BUREAU_BALANCE_STATUS_COUNT) == (3, 2, 2, 2)
    assert out[20].BUREAU_BALANCE_RECORD_COUNT == 1


def _customers(spark, rows):
    schema = ("SK_ID_CURR long, TARGET int, NAME_CONTRACT_TYPE string, AMT_INCOME_TOTAL double, AMT_CREDIT double,"
              " AGE_YEARS double, BUREAU_TOTAL_CREDIT double, BUREAU_TOTAL_DEBT double, BUREAU_TOTAL_OVERDUE double,"
              " CC_MAX_UTILIZATION double, MAX_PAYMENT_DIFFERENCE double, POS_MAX_DPD int, POS_MAX_DPD_DEF int,"
              " PREVIOUS_TOTAL_CREDIT double")
    return spark.createDataFrame(rows, schema)


def test_segments_first_matching_rule_wins(spark):
    df = _customers(spark, [
        (1, 0, "a", 99999.0, 199998.0, 24.0, None, None, None, None, None, None, None, None),
        (2, 0, "a", 100000.0, 500000.0, 25.0, None, None, None, None, None, None, None, None),
        (3, 0, "a", 300000.0, 1.0, None, None, None, None, None, None, None, None, None),
        (4, 0, "a", None, 1.0, 50.0, None, None, None, None, None, None, None, None),
        (5, 0, "a", 0.0, 1.0, 49.0, None, None, None, None, None, None, None, None),
        (6, 0, "a", -10.0, 1.0, 49.0, None, None, None, None, None, None, None, None),
    ])
    got = {r.SK_ID_CURR: (r.INCOME_SEGMENT, r.AGE_SEGMENT, r.CREDIT_EXPOSURE_SEGMENT)
           for r in gold.dim_customer_segment(df).collect()}
    assert got[1] == ("LOW_INCOME", "YOUNG", "MEDIUM_EXPOSURE")
    assert got[2] == ("MEDIUM_INCOME", "ADULT", "HIGH_EXPOSURE")
    assert got[3] == ("HIGH_INCOME", "SENIOR", "LOW_EXPOSURE")
    assert got[4] == ("HIGH_INCOME", "SENIOR", "UNKNOWN")
    assert got[5][2] == "UNKNOWN" and got[6][2] == "LOW_EXPOSURE"


def test_flags_and_measures(spark):
    df = _customers(spark, [
        # overpayment fires the delay flag; utilisation 0.80 and debt 70 on 100 fire theirs
        (1, 1, "a", 1.0, 1.0, 30.0, 100.0, 70.0, 5.0, 0.80, 20.0, 0, 0, 7.0),
        # underpayment does not fire the delay flag
        (2, 0, "a", 1.0, 1.0, 30.0, None, None, None, None, -20.0, None, None, None),
        # no history at all
        (3, None, "a", 1.0, None, 30.0, None, None, None, None, None, None, None, None),
    ])
    got = {r.SK_ID_CURR: r for r in gold.fact_credit_risk(df).collect()}
    r1, r2, r3 = got[1], got[2], got[3]
    assert (r1.OVERDUE_FLAG, r1.PAYMENT_DELAY_FLAG, r1.HIGH_CREDIT_UTILIZATION_FLAG, r1.HIGH_DEBT_FLAG) == (1, 1, 1, 1)
    assert r1.TOTAL_CREDIT_EXPOSURE == 101.0 and r1.GOLD_DEBT_CREDIT_RATIO == pytest.approx(0.7)
    assert r2.PAYMENT_DELAY_FLAG == 0
    assert (r3.OVERDUE_FLAG, r3.PAYMENT_DELAY_FLAG, r3.HIGH_CREDIT_UTILIZATION_FLAG, r3.HIGH_DEBT_FLAG) == (0, 0, 0, 0)
    assert (r3.TOTAL_CREDIT_EXPOSURE, r3.GOLD_DEBT_CREDIT_RATIO, r3.GOLD_PREVIOUS_CREDIT_EXPOSURE) == (0.0, 0.0, 0.0)


def test_repeated_key_with_two_segments_fans_out(spark):
    df = _customers(spark, [
        (1, 0, "a", 50000.0, 1.0, 30.0, None, None, None, None, None, None, None, None),
        (1, 0, "a", 500000.0, 1.0, 30.0, None, None, None, None, None, None, None, None),
    ])
    assert gold.fact_credit_risk(df).count() == 4


def test_default_rate_counts_null_label_in_denominator(spark):
    df = _customers(spark, [(i, t, "a", 1.0, 2.0, 30.0, None, None, None, None, None, None, None, None)
                            for i, t in ((1, 1), (2, 0), (3, None))])
    m = gold.application_metrics(gold.fact_credit_risk(df)).first()
    assert (m.APPLICATION_COUNT, m.DEFAULT_COUNT, m.DEFAULT_RATE_PERCENT) == (3, 1, 33.33)


def test_empty_fact_gives_one_row_with_null_rate(spark):
    df = gold.fact_credit_risk(_customers(spark, []))
    m = gold.application_metrics(df).collect()
    assert len(m) == 1 and m[0].APPLICATION_COUNT == 0 and m[0].DEFAULT_RATE_PERCENT is None


def test_segment_counts_add_up_per_type(spark):
    rows = [(i, i % 2, "a", float(50000 * i), float(100000 * (i % 7)), float(20 + i), None, None, None, None, None,
             None, None, None) for i in range(1, 40)]
    fact = gold.fact_credit_risk(_customers(spark, rows))
    seg = gold.segment_risk(fact).groupBy("SEGMENT_TYPE").agg(F.sum("CUSTOMER_COUNT").alias("n"),
                                                               F.sum("DEFAULT_COUNT").alias("d")).collect()
    assert {r.SEGMENT_TYPE: (r.n, r.d) for r in seg} == {t: (39, 20) for t in ("INCOME", "AGE", "CREDIT_EXPOSURE")}


def test_customer_without_history_gets_null_summaries(spark):
    apps = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    summaries = {name: spark.createDataFrame([(1, 5)], f"SK_ID_CURR long, {name}_N long")
                 for name in history.SUMMARY_ORDER}
    out = {r.SK_ID_CURR: r for r in history.customer_credit_risk(apps, summaries).collect()}
    assert all(out[2][f"{n}_N"] is None for n in history.SUMMARY_ORDER)
    assert all(out[1][f"{n}_N"] == 5 for n in history.SUMMARY_ORDER)
