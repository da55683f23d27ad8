import pytest
from pyspark.sql import functions as F

from lendsight.operators import cleaning
from lendsight.operators.ranking import stratified_buckets
from lendsight.plans import silver as silver_plan


def test_exact_repeats_collapse_padding_survives(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, " b")], "k long, s string")
    assert sorted(map(tuple, cleaning.drop_duplicate_rows(df).collect())) == [(1, "a"), (2, " b"), (2, "b")]


def test_median_and_mode_fill(spark):
    df = spark.createDataFrame([(1, 1, "a"), (2, 2, "a"), (3, 9, "b"), (4, None, None)], "SK_ID_CURR long, x int, s string")
    plan = cleaning.fit_fill_plan(df, keys=("SK_ID_CURR",))
    assert plan.fill_values == {"x": 2, "s": "a"}
    out = cleaning.apply_fill_plan(df, plan).where("SK_ID_CURR = 4").first()
    assert (out.x, out.s) == (2, "a")


def test_fills_of_large_columns_are_exact_and_give_one_split(spark):
    rows = 250_000
    # Pseudo-random values, a tenth of them missing; the middle pair is far from whole.
    value = F.when(F.col("id") % 10 != 3, F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1000)
    df = spark.range(rows).select("id", value.alias("x"), F.pmod(F.hash("id"), F.lit(10**6)).alias("whole"), (F.col("id") % 9 == 0).cast("int").alias("y"))
    df = df.withColumn("whole", F.when(F.col("id") % 4 != 1, F.col("whole")))
    known = df.toPandas()
    want = {c: known[c].quantile(0.5, interpolation="lower") for c in ("x", "whole")}
    splits = []
    for parts in (3, 17):
        dealt = df.repartition(parts)
        plan = cleaning.fit_fill_plan(dealt, keys=("id",))
        assert plan.fill_values == want
        split = stratified_buckets(cleaning.apply_fill_plan(dealt, plan), "y", [0.2])
        splits.append(split.agg(F.sum(F.when(F.col("bucket") == 0, F.col("id") * F.col("id")))).first()[0])
    assert splits[0] == splits[1]


def test_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert cleaning.most_frequent_values(df, ["s"]) == {"s": "a"}


def test_half_null_column_is_dropped_not_filled_and_keys_are_kept(spark):
    df = spark.createDataFrame(
        [(None, 1.0, 1), (None, None, 2), (None, 3.0, 3), (7, None, 4)], "SK_ID_CURR long, half double, ok int")
    plan = cleaning.fit_fill_plan(df, keys=("SK_ID_CURR",))
    assert plan.dropped == ("half",)
    out = cleaning.apply_fill_plan(df, plan)
    assert out.columns == ["SK_ID_CURR", "ok"]
    assert out.where(F.col("SK_ID_CURR").isNull()).count() == 3


def test_required_sparse_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 1.0)], "SK_ID_CURR long, EXT_SOURCE_3 double")
    plan = cleaning.fit_fill_plan(df, keys=("SK_ID_CURR",))
    with pytest.raises(ValueError, match="EXT_SOURCE_3"):
        cleaning.check_required_columns(plan, ("EXT_SOURCE_3",), "application")


def test_empty_table_passes_through(spark):
    df = spark.createDataFrame([], "SK_ID_CURR long, x double")
    plan = cleaning.fit_fill_plan(df, keys=("SK_ID_CURR",))
    assert plan.rows == 0 and plan.dropped == () and plan.fill_values == {}
    assert cleaning.apply_fill_plan(df, plan).columns == ["SK_ID_CURR", "x"]


def test_count_cast_truncates(spark):
    df = spark.createDataFrame([(2.7,), (-1.5,), (None,)], "CNT_FAM_MEMBERS double")
    out = cleaning.cast_counts(df, ["CNT_FAM_MEMBERS", "ABSENT"])
    assert dict(out.dtypes)["CNT_FAM_MEMBERS"] == "int"
    assert [r[0] for r in out.collect()] == [2, -1, None]


def test_whitespace_runs_collapse_and_case_and_nbsp_stay(spark):
    df = spark.createDataFrame([("  Cash \t loans ",), ("a\n\r\x0b\fb",), ("Cash loans ",), ("CASH",)], "s string")
    out = [r[0] for r in cleaning.normalize_whitespace(df).collect()]
    assert out == ["Cash loans", "a b", "Cash loans ", "CASH"]


def test_placeholder_offsets_become_null_then_absolute(spark):
    df = spark.createDataFrame([(365243,), (-10,), (10,), (None,)], "DAYS_BIRTH int")
    out = [r[0] for r in cleaning.null_placeholder_offsets(df, ["DAYS_BIRTH"]).collect()]
    assert out == [None, 10, 10, None]


def test_fill_runs_before_placeholder_removal(spark):
    # The median of [365243, 365243, -5] is the placeholder itself, so the
    # filled cell ends NULL too.
    df = spark.createDataFrame([(1, 365243), (2, 365243), (3, -5), (4, None)], "SK_ID_CURR long, DAYS_DECISION int")
    plan = cleaning.fit_fill_plan(df, keys=("SK_ID_CURR",))
    out = cleaning.null_placeholder_offsets(cleaning.apply_fill_plan(df, plan), ["DAYS_DECISION"])
    assert [r[0] for r in out.orderBy("SK_ID_CURR").select("DAYS_DECISION").collect()] == [None, None, 5, None]


def test_invalid_amounts(spark):
    df = spark.createDataFrame([(1e9, -1.0), (2e9, 0.0), (5.0, 3.0)], "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double")
    out = cleaning.null_placeholder_amounts(cleaning.null_negative_amounts(df, ["AMT_CREDIT_SUM_DEBT"]), ["AMT_CREDIT_SUM"])
    assert [tuple(r) for r in out.collect()] == [(None, None), (2e9, 0.0), (5.0, 3.0)]


def test_cleaning_steps_are_idempotent(spark):
    df = spark.createDataFrame([(" a  b ", -3, -1.0)], "s string, DAYS_X int, AMT_X double")

    def fix(d):
        d = cleaning.normalize_whitespace(d)
        d = cleaning.null_placeholder_offsets(d, ["DAYS_X"])
        return cleaning.null_negative_amounts(d, ["AMT_X"])

    once = fix(df).collect()
    assert fix(fix(df)).collect() == once


def test_silver_plan_on_application_edge_rows(spark):
    from lendsight import config

    schema = config.RAW_SCHEMAS["application"]
    base = {f.name: None for f in schema.fields}
    rows = []
    for i, (birth, income, credit) in enumerate([(-8948, 99999.0, 199998.0), (-8949, 100000.0, 500000.0),
                                                 (-20000, 300000.0, 100.0), (-15000, 0.0, 5.0)]):
        r = dict(base, SK_ID_CURR=100 + i, TARGET=i % 2, DAYS_BIRTH=birth, AMT_INCOME_TOTAL=income, AMT_CREDIT=credit,
                 NAME_CONTRACT_TYPE="  Cash   loans", CODE_GENDER="F", CNT_FAM_MEMBERS=2.7, EXT_SOURCE_2=0.5,
                 EXT_SOURCE_3=0.5, DAYS_EMPLOYED=365243 if i == 0 else -100)
        rows.append(tuple(r[f.name] for f in schema.fields))
    df = spark.createDataFrame(rows, schema)
    deduped = cleaning.drop_duplicate_rows(df)
    model = silver_plan.SilverModel("application", cleaning.fit_fill_plan(deduped, keys=("SK_ID_CURR",), drop_sparse=False))
    got = {r.SK_ID_CURR: r for r in silver_plan.apply_silver(deduped, model).collect()}
    assert got[100].AGE_YEARS == 24.0 and got[101].AGE_YEARS == 25.0
    assert got[100].EMPLOYMENT_YEARS is None and got[101].EMPLOYMENT_YEARS == 0.3
    assert got[100].NAME_CONTRACT_TYPE == "Cash loans" and got[100].CNT_FAM_MEMBERS == 2
    assert got[103].CREDIT_INCOME_RATIO is None
    assert got[100].CREDIT_INCOME_RATIO == pytest.approx(2.0)


def test_second_fill_pass_fills_any_share_and_skips_keys(spark):
    df = spark.createDataFrame([(None, None, "a"), (2, None, None), (3, 4.0, None)], "SK_ID_CURR long, x double, s string")
    out, plan = cleaning.impute_remaining(df, keys=("SK_ID_CURR",))
    assert plan.dropped == () and plan.fill_values == {"x": 4.0, "s": "a"}
    rows = sorted(map(tuple, out.collect()), key=str)
    assert rows == sorted([(None, 4.0, "a"), (2, 4.0, "a"), (3, 4.0, "a")], key=str)


def test_sentinel_and_magnitude_steps_compose(spark):
    df = spark.createDataFrame([(365243,), (-7,)], "DAYS_X int")
    assert [r[0] for r in cleaning.null_sentinel(df, ["DAYS_X"]).collect()] == [None, -7]
    assert [r[0] for r in cleaning.absolute_offsets(df, ["DAYS_X"]).collect()] == [365243, 7]
