"""Incremental merge of newly arrived rows into the integrated customer table.

Instead of rebuilding every customer, only customers touched by the new rows
are recomputed: their full raw history (old and new rows) is selected with
left-semi joins on the affected keys, cleaned with the fill values learned by
the last full run (nothing is refitted), summarised and joined; the other
customers' rows are kept as they are (left-anti join). The work shuffled
scales with the affected customers, not with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsight import config
from lendsight.operators import history
from lendsight.operators.cleaning import drop_duplicate_rows
from lendsight.plans import silver as silver_plan

KEY = "SK_ID_CURR"


def affected_customers(arrivals: dict[str, DataFrame], bureau_pairs: DataFrame) -> DataFrame:
    """Customers whose integrated row may change: those named by any new row,
    and the customers of accounts that received new monthly balances."""
    parts = [df.select(KEY) for t, df in arrivals.items() if KEY in df.columns]
    if "bureau_balance" in arrivals:
        accounts = arrivals["bureau_balance"].select("SK_ID_BUREAU").distinct()
        parts.append(accounts.join(bureau_pairs, "SK_ID_BUREAU", "inner").select(KEY))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(KEY).isNotNull()).distinct()


def upsert_customers(
    current: DataFrame, raw_before: dict[str, DataFrame], arrivals: dict[str, DataFrame],
    models: dict[str, silver_plan.SilverModel],
) -> DataFrame:
    """The customer table after merging ``arrivals`` (raw rows per table) into
    ``current``, given the raw tables it was built from and the cleaning it
    learned."""
    raw_after = {t: raw_before[t].unionByName(arrivals[t]) if t in arrivals else raw_before[t]
                 for t in config.RAW_TABLES}
    pairs = raw_after["bureau"].select("SK_ID_BUREAU", KEY).where(F.col("SK_ID_BUREAU").isNotNull()).distinct()
    affected = affected_customers(arrivals, pairs)
    accounts = pairs.join(affected, KEY, "left_semi").select("SK_ID_BUREAU").distinct()

    def cleaned(table: str) -> DataFrame:
        rows = raw_after[table]
        if table == "bureau_balance":
            rows = rows.join(accounts, "SK_ID_BUREAU", "left_semi")
        else:
            rows = rows.join(affected, KEY, "left_semi")
        return silver_plan.apply_silver(drop_duplicate_rows(rows), models[table])

    silver = {t: cleaned(t) for t in config.RAW_TABLES}
    fresh = history.customer_credit_risk(silver["application"], history.build_summaries(silver))
    kept = current.join(affected, KEY, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))
