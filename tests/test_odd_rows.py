"""Silver and gold jobs on the odd sample (NULLs, repeated rows and keys)
against the reference SQL, with the sparse columns decided by DuckDB from the
same data."""

import os

import pytest

from compare import diff_frames, duck_connection
from lendsight import config
from lendsight.plans import jobs, reference_sql as R


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck_and_sparse(odd):
    con = duck_connection(odd)
    sparse = {t: tuple(r[0] for r in con.execute(R.sparse_columns_sql(t)).fetchall()) for t in config.RAW_TABLES}
    return con, sparse


CASES = {
    **{f"silver_{t}": (lambda sp, t=t: R.silver_sql(t, sp.get(t))) for t in config.RAW_TABLES},
    **{name: (lambda sp, name=name: R.summary_sql(name, sp)) for name, _ in R.SUMMARY_CTES},
    "customer_credit_risk": lambda sp: R.gold_sql("SELECT * FROM customer_credit_risk", sp),
    "dim_customer_segment": lambda sp: R.gold_sql("SELECT * FROM dim_customer_segment", sp),
    "fact_credit_risk": lambda sp: R.gold_sql("SELECT * FROM fact_credit_risk", sp),
    "ml_features": lambda sp: R.gold_sql(R.ML_FEATURES_SELECT, sp),
    "segment_risk": lambda sp: R.gold_sql(R.SEGMENT_RISK_SELECT, sp),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows_match_reference_sql(spark, odd, duck_and_sparse, name):
    con, sparse = duck_and_sparse
    got = getattr(jobs, name)(spark, odd).toPandas()
    want = con.execute(CASES[name](sparse)).df()
    assert diff_frames(got, want) == []
