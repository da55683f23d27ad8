from pyspark.sql import functions as F

from lendsight.operators import checks, profiling


def test_null_profile_lists_only_columns_with_nulls(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (2, "a", 1.0), (3, None, None)], "k long, s string, x double")
    got = {r.column_name: (r.data_type, r.total_rows, r.null_count, r.null_percentage)
           for r in profiling.null_profile(df, "t").collect()}
    # NaN is not NULL
    assert got == {"s": ("string", 3, 2, 66.67), "x": ("double", 3, 1, 33.33)}


def test_whitespace_and_case_variants(spark):
    df = spark.createDataFrame([(" Cash",), ("Cash",), ("cash ",), ("\tCash",), ("Cash ",), ("Cash",)], "s string")
    ws = {r.value: (r.trimmed_value, r.occurrences) for r in profiling.whitespace_variants(df, "t").collect()}
    assert ws == {" Cash": ("Cash", 1), "cash ": ("cash", 1)}
    cv = {r.normalized_value: r.different_forms for r in profiling.case_variants(df, "t").collect()}
    assert cv == {"cash": 2}


def test_category_frequencies_add_up(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "s string")
    got = {r.value: r.frequency for r in profiling.category_frequencies(df, "t").collect()}
    assert got == {"a": 2, "b": 1}


def test_history_cardinality_counts_null_id_once(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "SK_ID_CURR long")
    r = profiling.history_cardinality(df, "t", "SK_ID_CURR").first()
    assert (r.total_records, r.unique_ids, r.ids_with_multiple_rows, r.avg_records_per_id) == (5, 3, 2, 5 / 3)


def test_financial_profile_and_outliers(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(-2, 1001)], "SK_ID_CURR long, AMT_X double")
    r = profiling.financial_profile(df, "t").first()
    assert (r.min_value, r.max_value, r.negative_count, r.zero_count) == (-2.0, 1000.0, 2, 1)
    assert r.above_p999_count == df.where(F.col("AMT_X") > r.p999_value).count()
    outliers = profiling.amount_outlier_rows(df, "t")
    assert outliers.count() == r.above_p999_count


def test_schema_report_families(spark):
    df = spark.createDataFrame([], "NFLAG_A int, FLAG_B int, AMT_C double, YEARS_BUILD_AVG double, DAYS_X int")
    got = {r.column_name: (r.position, r.name_family, r.date_like)
           for r in profiling.schema_report(spark, {"t": df}).collect()}
    assert got == {"NFLAG_A": (1, "NFLAG", False), "FLAG_B": (2, "FLAG", False), "AMT_C": (3, "AMT", False),
                   "YEARS_BUILD_AVG": (4, None, True), "DAYS_X": (5, "DAYS", False)}


def test_checks_fail_on_dirty_input(spark):
    dirty = spark.createDataFrame([(" a", -1, 365243, None), ("b  c", 5, 1, 2.0)], "s string, DAYS_A int, DAYS_B int, v double")
    ws = {r.column_name: r.status for r in checks.check_whitespace(dirty, "t").collect()}
    assert ws == {"s": "FAIL"}
    offs = {r.column_name: (r.sentinel_count, r.negative_count, r.status)
            for r in checks.check_offsets(dirty, "t", ["DAYS_A", "DAYS_B"]).collect()}
    assert offs == {"DAYS_A": (0, 1, "FAIL"), "DAYS_B": (1, 0, "FAIL")}
    assert checks.check_no_nulls(dirty, "t").first().status == "FAIL"
    assert checks.check_no_sparse_columns(dirty, "t").first().sparse_column_count == 1


def test_checks_pass_on_clean_input(spark):
    clean = spark.createDataFrame([("a b", 1, 2.0)], "s string, DAYS_A int, v double")
    assert checks.check_whitespace(clean, "t").first().status == "PASS"
    assert checks.check_offsets(clean, "t", ["DAYS_A"]).first().status == "PASS"
    assert checks.check_no_nulls(clean, "t").first().status == "PASS"


def test_unique_key_and_join_grain(spark):
    s = spark.createDataFrame([(1,), (1,), (None,), (2,)], "SK_ID_CURR long")
    r = checks.check_unique_key(s, "s").first()
    assert (r.total_rows, r.distinct_keys, r.null_keys, r.duplicate_keys, r.status) == (4, 2, 1, 1, "FAIL")
    base = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    g = checks.check_join_grain(base, base).first()
    assert (g.APPLICATION_ROWS, g.CUSTOMER_ROWS, g.DISTINCT_CUSTOMERS, g.STATUS) == (2, 2, 2, "PASS")


def test_schema_report_filters_and_preview(spark):
    df = spark.createDataFrame([(3, 1.0, 5), (1, 2.0, 6), (2, None, 7)], "SK_ID_CURR long, AMT_X double, DAYS_Y int")
    got = [r.column_name for r in profiling.schema_report(spark, {"t": df}, prefixes=("AMT_", "DAYS_")).collect()]
    assert got == ["AMT_X", "DAYS_Y"]
    assert [r.column_name for r in profiling.schema_report(spark, {"t": df}, contains=("_Y",)).collect()] == ["DAYS_Y"]
    assert [r.SK_ID_CURR for r in profiling.table_preview(df, "SK_ID_CURR", 2).collect()] == [1, 2]
