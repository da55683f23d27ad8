"""Taking in later deliveries: which rows are new, and which must wait for their parent.

A history row is of use only once its application, or for monthly statuses its
bureau account, is there. Until then it waits in quarantine. Each delivery of
each table leaves one folder of rows in two parts, accepted and waiting; the
waiting part is the table's whole quarantine after that delivery.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight import config
from lendsight.session import new_run_dir
from lendsight.sources.tables import read_raw

DELIVERY = "DELIVERY"
# Parents come before the rows that wait for them.
PARENTS = {"application": None, "bureau": ("application", "SK_ID_CURR"), "bureau_balance": ("bureau", "SK_ID_BUREAU"),
           **{t: ("application", "SK_ID_CURR") for t in ("previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments")}}

# The same figures for deliveries 1 to 3 as a DuckDB statement over the raw tables.
DELIVERY_INTAKE_SQL = "WITH " + ",\n".join(
    f"""{t}_all AS (SELECT *, 0 AS DELIVERY FROM {t} UNION ALL SELECT * FROM new_{t}),
{t}_held AS (SELECT * EXCLUDE (DELIVERY), min(DELIVERY) AS since FROM {t}_all GROUP BY ALL)""" for t in PARENTS) + "\n" + "\nUNION ALL ".join(
    f"""SELECT CAST(d AS INT) AS DELIVERY, '{t}' AS table_name, (SELECT count(*) FROM new_{t} WHERE DELIVERY = d) AS ARRIVED_ROWS,
    count(*) FILTER (since = d) AS NEW_ROWS, count(*) FILTER (since < d AND ready = d) AS RELEASED_ROWS,
    count(*) FILTER (since <= d AND coalesce(ready > d, true)) AS WAITING_ROWS
FROM range(1, 4) deliveries(d), """ + (
        f"(SELECT since, ready FROM {t}_held LEFT JOIN (SELECT {parent[1]}, min(since) AS ready FROM {parent[0]}_held GROUP BY 1) USING ({parent[1]}))"
        if parent else f"(SELECT since, since AS ready FROM {t}_held)") + " GROUP BY d" for t, parent in PARENTS.items())


class Intake:
    """The accepted and the waiting rows of all tables, kept in the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def part(self, table: str, delivery: int) -> DataFrame:
        """What a delivery did to a table: the rows it accepted and all that wait after it.

        ``since`` is the delivery that first brought the row.
        """
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in config.RAW_SCHEMAS[table])}, since int, waits boolean"
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{delivery}")

    def accepted(self, table: str, delivery: int) -> DataFrame:
        """All rows accepted up to a delivery."""
        return functools.reduce(DataFrame.unionByName, [self.part(table, d).where("NOT waits") for d in range(delivery + 1)])

    def quarantine(self, table: str, delivery: int) -> DataFrame:
        """The rows that still wait after a delivery."""
        return self.part(table, delivery).where("waits")

    def held(self, table: str, delivery: int) -> DataFrame:
        return self.accepted(table, delivery).unionByName(self.quarantine(table, delivery))

    def take(self, arrivals: dict[str, DataFrame], delivery: int) -> None:
        """Take in one delivery; those before it, from 0 on, must have been taken.

        Rows that are held already are left out, and so are repeats.
        """
        for table, parent in PARENTS.items():
            columns = config.RAW_SCHEMAS[table].names
            rows = arrivals[table].select(*columns)
            if delivery:
                # Only held rows with an id that arrives again can be equal to an arriving row.
                same_id = self.held(table, delivery - 1).join(rows.select(columns[0]).distinct(), columns[0], "left_semi")
                rows = rows.subtract(same_id.select(*columns))
            rows = rows.distinct().withColumn("since", F.lit(delivery))
            if delivery:
                rows = rows.unionByName(self.quarantine(table, delivery - 1).drop("waits"))
            if parent is None:
                rows = rows.withColumn("waits", F.lit(False))
            else:
                name, key = parent
                there = self.held(name, delivery).select(key).distinct().withColumn("there", F.lit(True))
                rows = rows.join(there, key, "left").withColumn("waits", F.col("there").isNull()).drop("there")
            rows.write.partitionBy("waits").parquet(f"{self.root}/{table}/{delivery}")


def delivery_intake(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Take in the extracts and then each delivery, and report per delivery and table
    what arrived, what was new, what was released from quarantine and what waits.

    ``root`` is a new folder for the accepted and the waiting rows.
    """
    intake = Intake(spark, root or new_run_dir(spark, "intake"))
    new = {t: spark.read.parquet(f"{raw_dir.rstrip('/')}/new_{t}.parquet") for t in PARENTS}
    arrived = functools.reduce(DataFrame.unionByName, [
        new[t].groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("ARRIVED_ROWS")).withColumn("table_name", F.lit(t)) for t in PARENTS])
    last = arrived.agg(F.max(DELIVERY)).first()[0] or 0
    intake.take({t: read_raw(spark, raw_dir, t) for t in PARENTS}, 0)
    reports = []
    for delivery in range(1, last + 1):
        intake.take({t: new[t].where(F.col(DELIVERY) == delivery) for t in PARENTS}, delivery)
        reports += [intake.part(t, delivery).select("since", "waits").agg(
            F.count_if(F.col("since") == delivery).alias("NEW_ROWS"),
            F.count_if((F.col("since") < delivery) & ~F.col("waits")).alias("RELEASED_ROWS"),
            F.count_if("waits").alias("WAITING_ROWS")).select(F.lit(delivery).alias(DELIVERY), F.lit(t).alias("table_name"), "*") for t in PARENTS]
    if not reports:
        return spark.createDataFrame([], "DELIVERY int, table_name string, ARRIVED_ROWS bigint, NEW_ROWS bigint, RELEASED_ROWS bigint, WAITING_ROWS bigint")
    report = functools.reduce(DataFrame.unionByName, reports)
    return report.join(arrived, [DELIVERY, "table_name"], "left").select(
        DELIVERY, "table_name", F.coalesce("ARRIVED_ROWS", F.lit(0)).alias("ARRIVED_ROWS"), "NEW_ROWS", "RELEASED_ROWS", "WAITING_ROWS")
