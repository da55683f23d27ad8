import os
import subprocess
import sys

import pytest

from compare import diff_frames
from lendsight import config
from lendsight.plans import  refresh
from lendsight.sources import read_raw


def refreshed(spark, raw, root):
    return {(r.layer, r.table_name): r for r in refresh.refresh_layers(spark, raw, root).collect()}


# What a session of its own does first; only the written tables outlive it.
FIRST_SESSION = """
import sys
from lendsight.plans.refresh import full_refresh
from lendsight.session import build_session
spark = build_session(master="local[4]", conf={"spark.sql.shuffle.partitions": "4"})
full_refresh(spark, *sys.argv[1:])
"""


def test_a_later_session_rebuilds_only_what_draws_on_a_grown_extract(spark, sf0001, scratch, monkeypatch):
    raw, root = f"{scratch}/raw", f"{scratch}/lakehouse"
    tables = {t: read_raw(spark, sf0001, t) for t in config.RAW_TABLES}
    for name, table in tables.items():
        table.write.parquet(f"{raw}/{name}.parquet")
    code = os.pathsep.join(filter(None, [os.path.dirname(os.path.dirname(__file__)), os.environ.get("PYTHONPATH")]))
    subprocess.run([sys.executable, "-c", FIRST_SESSION, raw, root], check=True, env={**os.environ, "PYTHONPATH": code})
    assert not any(row.rebuilt for row in refreshed(spark, raw, root).values())
    before = refresh.read_manifest(spark, root)

    # The made-up months belong to accounts that are there.
    more = tables["bureau_balance"].selectExpr("SK_ID_BUREAU", "MONTHS_BALANCE - 200 AS MONTHS_BALANCE", "'5' AS STATUS").limit(50)
    more.write.mode("append").parquet(f"{raw}/bureau_balance.parquet")
    with monkeypatch.context() as stop, pytest.raises(RuntimeError, match="stopped"):
        def stopped(*args):
            raise RuntimeError("stopped")
        stop.setattr(refresh, "write_manifest", stopped)
        refresh.refresh_layers(spark, raw, root)
    assert refresh.read_manifest(spark, root) == before

    got = refreshed(spark, raw, root)
    drawn = {("bronze", "bureau_balance"), ("silver", "bureau_balance"), ("silver", "bureau_balance_summary"), ("silver", "customer_credit_risk")}
    assert {table for table, row in got.items() if row.rebuilt} == drawn | {("gold", t) for t in refresh.GOLD_TABLES}
    now = refresh.read_manifest(spark, root)
    assert all(now[table]["path"] == before[table]["path"] for table, row in got.items() if not row.rebuilt)
    full = {(r.layer, r.table_name): r.row_count for r in refresh.full_refresh(spark, raw, f"{scratch}/other").collect()}
    assert full == {table: row.row_count for table, row in got.items()}
    other = refresh.read_manifest(spark, f"{scratch}/other")
    for table in (("silver", "customer_credit_risk"), ("gold", "segment_risk"), ("gold", "ml_features")):
        assert diff_frames(*[spark.read.parquet(m[table]["path"]).toPandas() for m in (now, other)]) == []
    assert not any(row.rebuilt for row in refreshed(spark, raw, root).values())
