from pyspark.sql import functions as F

from compare import diff_frames
from lendsight import config
from lendsight.operators import history
from lendsight.operators.cleaning import drop_duplicate_rows
from lendsight.plans import silver as silver_plan
from lendsight.plans.incremental import upsert_customers
from lendsight.plans.lake import CreditRiskLake
from lendsight.sources.tables import read_raw


def test_merge_equals_rebuild_with_the_same_cleaning(spark, sf0001, scratch):
    before, arrivals = {}, {}
    for t in config.RAW_TABLES:
        raw = read_raw(spark, sf0001, t)
        # Rows of every third key (by a hash of the whole row) arrive late.
        late = (F.abs(F.xxhash64(*raw.columns)) % 3) == 0
        before[t], arrivals[t] = raw.where(~late), raw.where(late)
    lake = CreditRiskLake(spark, sf0001, work_dir=f"{scratch}/lake", raw_reader=lambda t: before[t])
    models = {t: lake.silver_model(t) for t in config.RAW_TABLES}
    merged = upsert_customers(lake.customer_credit_risk(), before, arrivals, models)
    silver = {t: silver_plan.apply_silver(drop_duplicate_rows(before[t].unionByName(arrivals[t])), models[t])
              for t in config.RAW_TABLES}
    rebuilt = history.customer_credit_risk(silver["application"], history.build_summaries(silver))
    assert diff_frames(merged.toPandas(), rebuilt.select(*merged.columns).toPandas()) == []
