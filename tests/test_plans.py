"""Physical plans: no Python in the jobs, pruned scans, co-located joins."""

import contextlib
import io
import re
import threading

import pytest

from lendsight import config
from lendsight.operators import gold, history
from lendsight.plans import jobs, reports
from lendsight.plans import silver as silver_plan
from lendsight.plans.lake import CreditRiskLake, lake_for
from lendsight.sources.tables import read_raw


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    jobs.silver_application, jobs.customer_credit_risk, jobs.fact_credit_risk, jobs.segment_risk,
    jobs.ml_features, reports.null_profile, reports.financial_profile, reports.data_quality_report,
])
def test_jobs_run_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_segment_mart_reads_only_the_columns_it_needs(spark, sf0001):
    fact = jobs.fact_credit_risk(spark, sf0001)
    text = _plan(gold.segment_risk(fact))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {"TARGET", "AMT_INCOME_TOTAL", "AMT_CREDIT", "INCOME_SEGMENT", "AGE_SEGMENT",
                       "CREDIT_EXPOSURE_SEGMENT"}


def test_bucketed_integration_join_needs_no_exchange(spark, sf0001):
    lake = lake_for(spark, sf0001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = history.customer_credit_risk(lake.silver("application"), lake.summaries())
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_contract_types_need_only_the_applications(spark, sf0001):
    read = []

    def reader(table):
        read.append(table)
        return read_raw(spark, sf0001, table)

    lake = CreditRiskLake(spark, sf0001, raw_reader=reader)
    found = sorted(r.CONTRACT_TYPE for r in lake.dim_contract_type().collect())
    assert set(read) == {"application"}
    known = lake.silver("application").where("NAME_CONTRACT_TYPE IS NOT NULL").select("NAME_CONTRACT_TYPE").distinct()
    assert found == sorted(r[0] for r in known.collect())


def test_raw_tables_are_cleaned_side_by_side(spark, sf0001, monkeypatch):
    """No table is cleaned before the cleaning of all seven has begun."""
    all_begun, fit = threading.Barrier(len(config.RAW_TABLES), timeout=120), silver_plan.fit_silver

    def fit_together(*args):
        all_begun.wait()
        return fit(*args)

    monkeypatch.setattr(silver_plan, "fit_silver", fit_together)
    lake = CreditRiskLake(spark, sf0001)
    assert lake.customer_credit_risk().count() == lake.silver("application").count()
