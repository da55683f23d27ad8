import random

from compare import diff_frames, duck_connection
from lendsight.plans import modeling, performance


def test_loans_and_roll_rates_match_the_reference_sql(spark, sf001):
    con = duck_connection(sf001)
    for job, sql in ((performance.loan_performance, performance.LOAN_PERFORMANCE_SQL),
                     (performance.delinquency_roll_rates, performance.DELINQUENCY_ROLL_RATES_SQL)):
        assert diff_frames(job(spark, sf001).toPandas(), con.execute(sql).df()) == []


def test_deciles_count_the_strictly_lower_probabilities(spark):
    rng = random.Random(1)
    rows = [(rng.choice([0.0, 0.25, 1.0, round(rng.random(), 5)]), int(rng.random() < 0.3)) for _ in range(500)]
    want = {}
    for p, y in rows:
        decile = 1 + 10 * sum(q < p for q, _ in rows) // len(rows)
        n, defaults = want.get(decile, (0, 0))
        want[decile] = n + 1, defaults + y
    got = modeling.calibration(spark.createDataFrame(rows, "DEFAULT_PROBABILITY double, ACTUAL_TARGET int")).collect()
    assert {r.DECILE: (r.APPLICATION_COUNT, r.DEFAULT_COUNT) for r in got} == want
