"""The silver and gold jobs against independent DuckDB SQL on the sample extracts."""

import pytest

from compare import diff_frames, duck_connection
from lendsight.plans import jobs, reports, reference_sql as R

CASES = dict(R.SILVER_SQL)
CASES.update(R.SUMMARY_SQL)
CASES.update(
    customer_credit_risk=R.CUSTOMER_CREDIT_RISK_SQL, dim_customer=R.DIM_CUSTOMER_SQL,
    dim_customer_segment=R.DIM_CUSTOMER_SEGMENT_SQL, dim_contract_type=R.DIM_CONTRACT_TYPE_SQL,
    fact_credit_risk=R.FACT_CREDIT_RISK_SQL, ml_features=R.ML_FEATURES_SQL,
    application_metrics=R.APPLICATION_METRICS_SQL, segment_risk=R.SEGMENT_RISK_SQL,
    contract_type_risk=R.CONTRACT_TYPE_RISK_SQL, target_distribution=R.TARGET_DISTRIBUTION_SQL,
    risk_flag_summary=R.RISK_FLAG_SUMMARY_SQL, portfolio_kpis=R.PORTFOLIO_KPIS_SQL,
)


REPORTS = dict(
    gold_row_counts=R.GOLD_ROW_COUNTS_SQL,
    segment_default_rates_from_applications=R.SEGMENT_DEFAULT_RATES_FROM_APPLICATIONS_SQL,
    dedup_reconciliation=R.DEDUP_RECONCILIATION_SQL, null_profile=R.NULL_PROFILE_SQL,
    category_frequencies=R.CATEGORY_FREQUENCIES_SQL, whitespace_variants=R.WHITESPACE_VARIANTS_SQL,
    case_variants=R.CASE_VARIANTS_SQL, offset_ranges=R.OFFSET_RANGES_SQL,
    history_cardinality=R.HISTORY_CARDINALITY_SQL, table_overview=R.TABLE_OVERVIEW_SQL,
    summary_key_check=R.SUMMARY_KEY_CHECK_SQL, utilization_null_check=R.UTILIZATION_NULL_CHECK_SQL,
    join_grain_check=R.JOIN_GRAIN_CHECK_SQL, gold_grain_check=R.GOLD_GRAIN_CHECK_SQL,
    financial_profile=R.FINANCIAL_PROFILE_SQL,
    amount_outlier_rows=R.AMOUNT_OUTLIER_ROWS_SQL,
    feature_summary=R.FEATURE_SUMMARY_SQL,
    whitespace_check=R.WHITESPACE_CHECK_SQL,
    offset_check=R.OFFSET_CHECK_SQL,
    financial_check=R.FINANCIAL_CHECK_SQL,
    remaining_nulls_check=R.REMAINING_NULLS_CHECK_SQL,
    sparse_columns_check=R.SPARSE_COLUMNS_CHECK_SQL,
    no_nulls_check=R.NO_NULLS_CHECK_SQL,
    data_quality_report=R.DATA_QUALITY_REPORT_SQL,
)


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    want = duck.execute(CASES[name]).df()
    assert diff_frames(got, want) == []


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(reports, name)(spark, sf001).toPandas()
    want = duck.execute(REPORTS[name]).df()
    assert diff_frames(got, want) == []
