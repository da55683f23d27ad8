from compare import diff_frames, duck_connection
from lendsight import config
from lendsight.plans import intake


def test_intake_matches_the_reference_sql(spark, sf001):
    con = duck_connection(sf001, [*config.RAW_TABLES, *(f"new_{t}" for t in config.RAW_TABLES)])
    got = intake.delivery_intake(spark, sf001)
    assert diff_frames(got.toPandas(), con.execute(intake.DELIVERY_INTAKE_SQL).df()) == []


def test_rows_wait_for_their_parent_and_are_accepted_once(spark, scratch):
    def delivery(**tables):
        return {t: spark.createDataFrame([tuple(row.get(c) for c in config.RAW_SCHEMAS[t].names) for row in tables.get(t, [])],
                                         config.RAW_SCHEMAS[t]) for t in config.RAW_TABLES}

    account = {"SK_ID_CURR": 1, "SK_ID_BUREAU": 10}
    status = {"SK_ID_BUREAU": 10, "MONTHS_BALANCE": 0, "STATUS": "C"}
    taken = intake.Intake(spark, f"{scratch}/intake")
    taken.take(delivery(bureau_balance=[status, status, {**status, "STATUS": " c"}]), 0)
    assert taken.quarantine("bureau_balance", 0).count() == 2
    taken.take(delivery(bureau=[account], bureau_balance=[status]), 1)  # an account counts while it waits itself
    assert taken.quarantine("bureau_balance", 1).count() == 0 and taken.quarantine("bureau", 1).count() == 1
    taken.take(delivery(application=[{"SK_ID_CURR": 1}], bureau=[account], bureau_balance=[status]), 2)
    assert taken.quarantine("bureau", 2).count() == 0
    assert [tuple(r) for r in taken.accepted("bureau", 2).select("SK_ID_BUREAU", "since").collect()] == [(10, 1)]
    assert sorted(r.STATUS for r in taken.accepted("bureau_balance", 2).collect()) == [" c", "C"]
