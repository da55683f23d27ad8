"""One run of the credit risk pipeline over one snapshot of the raw extracts.

``CreditRiskLake`` builds each layer table at most once per run and writes it
to the run's folder in the shared work directory, then serves the written
table. Writing cuts the lineage between layers: a lost executor costs a stage
of the current table, never a recomputation from the raw files, and every job
downstream starts from a compact Parquet scan.
"""

from __future__ import annotations

import functools
import logging
import math
import os
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsight import config
from lendsight.operators import checks, cleaning, gold, history
from lendsight.plans import silver as silver_plan
from lendsight.plans.manifest import raw_versions
from lendsight.session import new_run_dir
from lendsight.sources.tables import read_raw


log = logging.getLogger("lendsight")

# Customer-grain rows per bucket file (the widest such table, the customer
# table, is on the order of a kilobyte per row).
ROWS_PER_BUCKET = 100_000
# Tables built side by side: the seven extracts, each a chain of small jobs and
# long last tasks that alone leave most cores idle.
PARALLEL_TABLES = 7


class CreditRiskLake:
    def __init__(self, spark: SparkSession, raw_dir: str, work_dir: str | None = None, raw_reader=None,
                 bucketed: bool = True):
        self.spark = spark
        self.raw_dir = raw_dir
        self.work_dir = work_dir or new_run_dir(spark, "lake")
        # How raw tables are read: the raw extracts by default, or for example
        # the bronze layer when the full refresh rebuilds silver from it.
        self._raw_reader = raw_reader
        self._tables: dict[tuple[str, str], DataFrame] = {}
        # Jobs may ask for tables from several threads; a table is built once.
        # Each has a lock of its own, so that different ones are built side by
        # side, and a table only waits for those that it reads.
        self._lock = threading.RLock()
        self._table_locks: dict[tuple[str, str], threading.RLock] = defaultdict(threading.RLock)
        self.silver_models: dict[str, silver_plan.SilverModel] = {}
        # Digests of the raw extracts' files when the run began, if they are known.
        self.raw_versions: dict[str, str] | None = None
        # Objects later jobs attach to this run, such as the fitted model job.
        self.extras: dict[str, object] = {}
        # Customer-grain tables are bucketed by SK_ID_CURR into the same number
        # of buckets, so every join and distinct on the key between them runs
        # without a shuffle. History tables are not bucketed: a customer with a
        # huge history would make one bucket huge. Bucketed joins bypass AQE's
        # skew splitting, so for applications where one key holds a large share
        # of the rows, pass ``bucketed=False`` and let AQE split it instead.
        self.bucketed = bucketed
        self._buckets: int | None = None
        self.database = f"lendsight_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.work_dir}/catalog'")

    # -- storage ----------------------------------------------------------
    def buckets_of(self, layer: str, name: str) -> int:
        """In how many buckets by customer a table of this run lies; 0 for none."""
        by_customer = layer != "bronze" and "SK_ID_CURR" in self._tables[layer, name].columns and (
            name not in config.RAW_TABLES or name == "application")
        return self.buckets if self.bucketed and by_customer else 0

    @property
    def buckets(self) -> int:
        """One bucket per ``ROWS_PER_BUCKET`` distinct applications; fixed for the
        run so all customer-grain tables share it."""
        if self._buckets is None:
            model = self.silver_models.get("application")
            rows = model.fill.rows if model is not None else self.deduped("application").count()
            self._buckets = max(1, math.ceil(rows / ROWS_PER_BUCKET))
        return self._buckets

    def path(self, layer: str, name: str) -> str:
        return f"{self.work_dir}/{layer}/{name}"

    def _materialize(self, layer: str, name: str, build, by_customer: bool = False) -> DataFrame:
        with self._lock_of(layer, name):
            return self._materialize_locked(layer, name, build, by_customer)

    def _lock_of(self, layer: str, name: str) -> threading.RLock:
        with self._lock:
            return self._table_locks[layer, name]

    @staticmethod
    def _side_by_side(builds: list[Callable[[], DataFrame]]) -> list[DataFrame]:
        with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
            return [table.result() for table in [pool.submit(build) for build in builds]]

    def _materialize_locked(self, layer: str, name: str, build, by_customer: bool) -> DataFrame:
        key = (layer, name)
        if key not in self._tables:
            df = build()
            path = self.path(layer, name)
            if by_customer and self.bucketed:
                table = f"{self.database}.{layer}_{name}"
                # One file per bucket: the rows are first hash-partitioned the
                # way the buckets are.
                (df.repartition(self.buckets, "SK_ID_CURR").write.mode("overwrite")
                 .bucketBy(self.buckets, "SK_ID_CURR").sortBy("SK_ID_CURR")
                 .option("path", path).saveAsTable(table))
                self._tables[key] = self.spark.table(table)
            else:
                df.write.mode("overwrite").parquet(path)
                self._tables[key] = self.spark.read.parquet(path)
        return self._tables[key]

    def reuse(self, layer: str, name: str, path: str, buckets: int = 0, cleaning: silver_plan.SilverModel | None = None) -> None:
        """Serve a table that an earlier run wrote, with what its cleaning learned."""
        if buckets:
            table, fields = f"{self.database}.{layer}_{name}", self.spark.read.parquet(path).schema
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (SK_ID_CURR)"
                           f" SORTED BY (SK_ID_CURR) INTO {buckets} BUCKETS LOCATION '{path}'")
            self._tables[layer, name] = self.spark.table(table)
        else:
            self._tables[layer, name] = self.spark.read.parquet(path)
        if cleaning is not None:
            self.silver_models[name] = cleaning

    # -- bronze / raw -----------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        if self._raw_reader is not None:
            return self._raw_reader(table)
        return read_raw(self.spark, self.raw_dir, table)

    def deduped(self, table: str) -> DataFrame:
        """The raw table's distinct rows, written once per run: the silver fit,
        its apply and every profile and check over distinct rows scan this
        instead of repeating the whole-row shuffle."""
        return self._materialize("distinct", table, lambda: cleaning.drop_duplicate_rows(self.raw(table)))

    # -- silver -----------------------------------------------------------
    def silver_model(self, table: str) -> silver_plan.SilverModel:
        self.silver(table)
        return self.silver_models[table]

    def silver(self, table: str) -> DataFrame:
        with self._lock_of("silver", table):
            return self._silver_locked(table)

    def _silver_locked(self, table: str) -> DataFrame:
        if ("silver", table) not in self._tables:
            deduped = self.deduped(table)
            model = silver_plan.fit_silver(deduped, table)
            self.silver_models[table] = model
            self._materialize("silver", table, lambda: silver_plan.apply_silver(deduped, model),
                              by_customer=table == "application")
            model.raw_rows = self.raw(table).count()
            log.info("%s: %d rows before repeat removal, %d after; filled %s; dropped %s", table,
                     model.raw_rows, model.fill.rows, sorted(model.fill.fill_values), list(model.fill.dropped))
        return self._tables[("silver", table)]

    def first_fill_pass(self, table: str) -> DataFrame:
        """De-duplicated rows after the first fill pass, before any column is
        dropped as sparse."""
        plan = self.silver_model(table).fill
        keep_all = cleaning.FillPlan(rows=plan.rows, null_counts=plan.null_counts,
                                     fill_values=plan.fill_values, dropped=(), keys=plan.keys)
        return cleaning.apply_fill_plan(self.deduped(table), keep_all)

    def filled(self, table: str) -> DataFrame:
        """De-duplicated rows after both fill passes and the sparse drop, before
        placeholders and invalid amounts become NULL."""
        return silver_plan.filled(self.deduped(table), self.silver_model(table))

    def silver_tables(self, tables=config.RAW_TABLES) -> dict[str, DataFrame]:
        tables = list(tables)
        return dict(zip(tables, self._side_by_side([functools.partial(self.silver, t) for t in tables])))

    def cleaning(self) -> dict[str, silver_plan.SilverModel]:
        """What the cleaning of each raw table learned."""
        return {t: self.silver_model(t) for t in self.silver_tables()}

    def summary(self, name: str) -> DataFrame:
        builders = {
            "bureau_summary": lambda: history.bureau_summary(self.silver("bureau")),
            "bureau_balance_summary": lambda: history.bureau_balance_summary(
                self.silver("bureau_balance"), self.silver("bureau")
            ),
            "previous_application_summary": lambda: history.previous_application_summary(
                self.silver("previous_application")
            ),
            "installments_summary": lambda: history.installments_summary(
                self.silver("installments_payments")
            ),
            "pos_cash_summary": lambda: history.pos_cash_summary(self.silver("pos_cash_balance")),
            "credit_card_summary": lambda: history.credit_card_summary(self.silver("credit_card_balance")),
        }
        fresh = ("silver", name) not in self._tables
        df = self._materialize("silver", name, builders[name], by_customer=True)
        if fresh:
            report = checks.check_unique_key(df, name).first()
            if report.status != "PASS":
                raise RuntimeError(f"{name} is not one row per customer: {report.asDict()}")
        return df

    def summaries(self) -> dict[str, DataFrame]:
        return dict(zip(history.SUMMARY_ORDER, self._side_by_side(
            [functools.partial(self.summary, n) for n in history.SUMMARY_ORDER])))

    def _integrated(self) -> DataFrame:
        application, *summaries = self._side_by_side(
            [functools.partial(self.silver, "application"), *[functools.partial(self.summary, n) for n in history.SUMMARY_ORDER]])
        return history.customer_credit_risk(application, dict(zip(history.SUMMARY_ORDER, summaries)))

    def customer_credit_risk(self) -> DataFrame:
        fresh = ("silver", "customer_credit_risk") not in self._tables
        df = self._materialize("silver", "customer_credit_risk", self._integrated, by_customer=True)
        if fresh:
            grain = checks.check_join_grain(df, self.silver("application")).first()
            if grain.CUSTOMER_ROWS != grain.APPLICATION_ROWS:
                raise RuntimeError(f"the integration added or lost rows: {grain.asDict()}")
            if grain.STATUS != "PASS":
                self._materialize("silver", "repeated_application_keys", lambda: (
                    df.groupBy("SK_ID_CURR").agg(F.count(F.lit(1)).alias("ROW_COUNT")).where("ROW_COUNT > 1")))
                log.warning("customer_credit_risk: %d keys repeat; %s lists them all", grain.DUPLICATE_KEYS,
                            self.path("silver", "repeated_application_keys"))
        return df

    # -- gold -------------------------------------------------------------
    def dim_customer(self) -> DataFrame:
        return self._materialize(
            "gold", "dim_customer", lambda: gold.dim_customer(self.customer_credit_risk()), by_customer=True
        )

    def dim_contract_type(self) -> DataFrame:
        # The customer table keeps every application row, so both hold the same
        # types; histories are not summarised for this table alone.
        integrated = ("silver", "customer_credit_risk") in self._tables
        return self._materialize("gold", "dim_contract_type", lambda: gold.dim_contract_type(
            self.customer_credit_risk() if integrated else self.silver("application")))

    def dim_customer_segment(self) -> DataFrame:
        return self._materialize(
            "gold", "dim_customer_segment", lambda: gold.dim_customer_segment(self.customer_credit_risk()),
            by_customer=True,
        )

    def fact(self) -> DataFrame:
        return self._materialize(
            "gold",
            "fact_credit_risk",
            lambda: gold.fact_credit_risk(self.customer_credit_risk(), self.dim_customer_segment()),
            by_customer=True,
        )

    def ml_features(self) -> DataFrame:
        return self._materialize(
            "gold", "ml_features", lambda: gold.ml_features(self.fact(), self.dim_customer()), by_customer=True
        )

    def _mart(self, name: str, build) -> DataFrame:
        return self._materialize("gold", name, lambda: build(self.fact()))

    def gold_table(self, name: str) -> DataFrame:
        builders = {
            "dim_customer": self.dim_customer,
            "dim_contract_type": self.dim_contract_type,
            "dim_customer_segment": self.dim_customer_segment,
            "fact_credit_risk": self.fact,
            "application_metrics": lambda: self._mart(name, gold.application_metrics),
            "segment_risk": lambda: self._mart(name, gold.segment_risk),
            "contract_type_risk": lambda: self._mart(name, gold.contract_type_risk),
            "ml_features": self.ml_features,
        }
        return builders[name]()


GOLD_TABLES = (
    "dim_customer",
    "dim_contract_type",
    "dim_customer_segment",
    "fact_credit_risk",
    "application_metrics",
    "segment_risk",
    "contract_type_risk",
    "ml_features",
)

_LAKES: dict[tuple[str, str], CreditRiskLake] = {}
_LAKES_LOCK = threading.Lock()


def _lake_key(spark: SparkSession, raw_dir: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, os.path.abspath(raw_dir) if "://" not in raw_dir else raw_dir


def adopt_lake(spark: SparkSession, raw_dir: str, lake: CreditRiskLake) -> None:
    """Make ``lake`` the run later jobs of this session use for ``raw_dir``
    (for example the one a full refresh just wrote)."""
    if lake.raw_versions is None:
        lake.raw_versions = raw_versions(spark, raw_dir)
    _LAKES[_lake_key(spark, raw_dir)] = lake


def lake_for(spark: SparkSession, raw_dir: str) -> CreditRiskLake:
    """The run shared by all jobs of this session over ``raw_dir``.

    Jobs asked for in the same session reuse the tables and fitted cleaning
    already built, until the files of a raw extract change.
    """
    key = _lake_key(spark, raw_dir)
    with _LAKES_LOCK:
        lake, versions = _LAKES.get(key), raw_versions(spark, raw_dir)
        if lake is None or lake.raw_versions != versions:
            lake = _LAKES[key] = CreditRiskLake(spark, raw_dir)
            lake.raw_versions = versions
    return lake


def forget_lakes() -> None:
    _LAKES.clear()
