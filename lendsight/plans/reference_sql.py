"""Reference SQL for the silver and gold jobs, written independently of the
DataFrame code, for checking it with DuckDB over the raw tables registered as
views under their own names.

The statements use exact medians (``quantile_disc``), as the jobs do. SQL cannot drop columns based on
the data, so each statement is built for a given set of sparse columns; the
constants below use the sets found in the sample extracts.
"""

from __future__ import annotations

from lendsight import config

_WS = r"'[ \t\n\r\f\x0B]+'"

# Columns at or above 50% NULL in the sample extracts, dropped by cleaning.
SAMPLE_SPARSE_COLUMNS = {
    "application": ("OWN_CAR_AGE", "EXT_SOURCE_1", "APARTMENTS_AVG", "YEARS_BUILD_AVG"),
    "bureau": ("AMT_CREDIT_MAX_OVERDUE", "AMT_ANNUITY"),
    "bureau_balance": (),
    "previous_application": ("AMT_DOWN_PAYMENT", "RATE_DOWN_PAYMENT", "RATE_INTEREST_PRIMARY"),
    "pos_cash_balance": (),
    "credit_card_balance": (),
    "installments_payments": (),
}

_DERIVED_SQL = {
    "application": (
        "round(DAYS_BIRTH / 365.25, 0) AS AGE_YEARS",
        "round(DAYS_EMPLOYED / 365.25, 1) AS EMPLOYMENT_YEARS",
        "CASE WHEN AMT_INCOME_TOTAL > 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_INCOME_RATIO",
        "CASE WHEN AMT_INCOME_TOTAL > 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_INCOME_RATIO",
    ),
    "bureau": (
        "CASE WHEN AMT_CREDIT_SUM > 0 THEN AMT_CREDIT_SUM_DEBT / AMT_CREDIT_SUM END AS DEBT_CREDIT_RATIO",
        "CASE WHEN AMT_CREDIT_SUM > 0 THEN AMT_CREDIT_SUM_OVERDUE / AMT_CREDIT_SUM END AS OVERDUE_CREDIT_RATIO",
    ),
    "credit_card_balance": (
        "CASE WHEN AMT_CREDIT_LIMIT_ACTUAL > 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL ELSE 0.0 END"
        " AS CREDIT_UTILIZATION_RATIO",
        "CASE WHEN AMT_BALANCE > 0 THEN AMT_PAYMENT_TOTAL_CURRENT / AMT_BALANCE END AS PAYMENT_TO_BALANCE_RATIO",
    ),
    "installments_payments": (
        "AMT_PAYMENT - AMT_INSTALMENT AS PAYMENT_DIFFERENCE",
        "CASE WHEN AMT_INSTALMENT > 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS PAYMENT_RATIO",
    ),
    "pos_cash_balance": ("CNT_INSTALMENT - CNT_INSTALMENT_FUTURE AS INSTALLMENT_REMAINING",),
    "previous_application": (
        "CASE WHEN AMT_APPLICATION > 0 THEN AMT_CREDIT / AMT_APPLICATION END AS CREDIT_APPLICATION_RATIO",
        "CASE WHEN AMT_GOODS_PRICE > 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS CREDIT_GOODS_RATIO",
    ),
}


def _q(name: str) -> str:
    return f'"{name}"'


def silver_ctes(table: str, sparse=None) -> list[tuple[str, str]]:
    """CTEs ending in ``silver_<table>``: repeats removed, filled, fixed, derived."""
    sparse = SAMPLE_SPARSE_COLUMNS[table] if sparse is None else tuple(sparse)
    rules = config.CLEANING_RULES[table]
    fields = config.RAW_SCHEMAS[table].fields
    keys = [f.name for f in fields if f.name in config.KEY_COLUMNS]
    others = [f for f in fields if f.name not in config.KEY_COLUMNS]
    numeric = [f.name for f in others if f.dataType.simpleString() != "string"]
    text = [f.name for f in others if f.dataType.simpleString() == "string"]
    d, s = f"{table}__dedup", f"{table}__stats"
    stats = ["count(*) AS n"]
    stats += [f"count(*) - count({_q(c)}) AS {_q(c + '__nulls')}" for c in numeric + text]
    stats += [f"quantile_disc({_q(c)}, 0.5) AS {_q(c + '__fill')}" for c in numeric]
    stats += [
        f"(SELECT v FROM (SELECT {_q(c)} AS v, count(*) AS k FROM {d} WHERE {_q(c)} IS NOT NULL"
        f" GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1) AS {_q(c + '__fill')}"
        for c in text
    ]
    filled = []
    for f in fields:
        c = f.name
        if c in sparse:
            continue
        if c in keys:
            filled.append(_q(c))
        else:
            filled.append(
                f"CASE WHEN {s}.n > 0 AND 100.0 * {s}.{_q(c + '__nulls')} / {s}.n < {config.SPARSE_THRESHOLD}"
                f" THEN coalesce({d}.{_q(c)}, {s}.{_q(c + '__fill')}) ELSE {d}.{_q(c)} END AS {_q(c)}"
            )
    fixed = []
    for f in fields:
        c = f.name
        if c in sparse:
            continue
        e = _q(c)
        if c in rules.count_columns:
            e = f"CAST(trunc({e}) AS INTEGER)"
        if f.dataType.simpleString() == "string" and rules.normalize_text:
            e = f"trim(regexp_replace({e}, {_WS}, ' ', 'g'), ' ')"
        if c in rules.offset_columns:
            e = f"abs(nullif({e}, {config.DAY_PLACEHOLDER}))"
        if c in rules.non_negative_amounts:
            e = f"CASE WHEN {e} >= 0 THEN {e} END"
        if c in rules.placeholder_amounts:
            e = f"nullif({e}, {config.CREDIT_SUM_PLACEHOLDER})"
        fixed.append(f"{e} AS {_q(c)}")
    derived = ", ".join(("*",) + _DERIVED_SQL.get(table, ()))
    return [
        (d, f"SELECT DISTINCT * FROM {table}"),
        (s, f"SELECT {', '.join(stats)} FROM {d}"),
        (f"{table}__filled", f"SELECT {', '.join(filled)} FROM {d}, {s}"),
        (f"{table}__fixed", f"SELECT {', '.join(fixed)} FROM {table}__filled"),
        (f"silver_{table}", f"SELECT {derived} FROM {table}__fixed"),
    ]


SUMMARY_CTES = [
    (
        "bureau_summary",
        "SELECT SK_ID_CURR, count(SK_ID_BUREAU) AS BUREAU_ACCOUNT_COUNT,"
        " sum(AMT_CREDIT_SUM) AS BUREAU_TOTAL_CREDIT, avg(AMT_CREDIT_SUM) AS BUREAU_AVG_CREDIT,"
        " max(AMT_CREDIT_SUM) AS BUREAU_MAX_CREDIT, sum(AMT_CREDIT_SUM_DEBT) AS BUREAU_TOTAL_DEBT,"
        " avg(AMT_CREDIT_SUM_DEBT) AS BUREAU_AVG_DEBT, sum(AMT_CREDIT_SUM_OVERDUE) AS BUREAU_TOTAL_OVERDUE,"
        " max(CREDIT_DAY_OVERDUE) AS BUREAU_MAX_DAYS_OVERDUE FROM silver_bureau GROUP BY SK_ID_CURR",
    ),
    (
        "bureau_balance_summary",
        "SELECT p.SK_ID_CURR, count(*) AS BUREAU_BALANCE_RECORD_COUNT,"
        " count(DISTINCT b.SK_ID_BUREAU) AS BUREAU_BALANCE_ACCOUNT_COUNT,"
        " count(DISTINCT b.MONTHS_BALANCE) AS BUREAU_BALANCE_MONTH_COUNT,"
        " count(DISTINCT b.STATUS) AS BUREAU_BALANCE_STATUS_COUNT"
        " FROM silver_bureau_balance b JOIN (SELECT DISTINCT SK_ID_BUREAU, SK_ID_CURR FROM silver_bureau) p"
        " ON b.SK_ID_BUREAU = p.SK_ID_BUREAU GROUP BY p.SK_ID_CURR",
    ),
    (
        "previous_application_summary",
        "SELECT SK_ID_CURR, count(SK_ID_PREV) AS PREVIOUS_APPLICATION_COUNT,"
        " sum(AMT_APPLICATION) AS PREVIOUS_TOTAL_APPLICATION, sum(AMT_CREDIT) AS PREVIOUS_TOTAL_CREDIT,"
        " avg(AMT_CREDIT) AS PREVIOUS_AVG_CREDIT, max(AMT_CREDIT) AS PREVIOUS_MAX_CREDIT,"
        " avg(CREDIT_APPLICATION_RATIO) AS PREVIOUS_AVG_CREDIT_APPLICATION_RATIO,"
        " avg(CREDIT_GOODS_RATIO) AS PREVIOUS_AVG_CREDIT_GOODS_RATIO"
        " FROM silver_previous_application GROUP BY SK_ID_CURR",
    ),
    (
        "installments_summary",
        "SELECT SK_ID_CURR, count(SK_ID_PREV) AS INSTALLMENT_RECORD_COUNT,"
        " sum(AMT_INSTALMENT) AS TOTAL_INSTALLMENT_AMOUNT, sum(AMT_PAYMENT) AS TOTAL_PAYMENT_AMOUNT,"
        " avg(AMT_PAYMENT) AS AVG_PAYMENT_AMOUNT, avg(PAYMENT_RATIO) AS AVG_PAYMENT_RATIO,"
        " min(PAYMENT_DIFFERENCE) AS MIN_PAYMENT_DIFFERENCE, max(PAYMENT_DIFFERENCE) AS MAX_PAYMENT_DIFFERENCE"
        " FROM silver_installments_payments GROUP BY SK_ID_CURR",
    ),
    (
        "pos_cash_summary",
        "SELECT SK_ID_CURR, count(SK_ID_PREV) AS POS_RECORD_COUNT,"
        " avg(CNT_INSTALMENT) AS POS_AVG_INSTALLMENTS, max(CNT_INSTALMENT) AS POS_MAX_INSTALLMENTS,"
        " avg(CNT_INSTALMENT_FUTURE) AS POS_AVG_FUTURE_INSTALLMENTS, max(SK_DPD) AS POS_MAX_DPD,"
        " max(SK_DPD_DEF) AS POS_MAX_DPD_DEF, max(INSTALLMENT_REMAINING) AS POS_MAX_INSTALLMENT_REMAINING"
        " FROM silver_pos_cash_balance GROUP BY SK_ID_CURR",
    ),
    (
        "credit_card_summary",
        "SELECT SK_ID_CURR, count(SK_ID_PREV) AS CREDIT_CARD_RECORD_COUNT,"
        " avg(AMT_BALANCE) AS CC_AVG_BALANCE, max(AMT_BALANCE) AS CC_MAX_BALANCE,"
        " avg(AMT_CREDIT_LIMIT_ACTUAL) AS CC_AVG_CREDIT_LIMIT, max(AMT_CREDIT_LIMIT_ACTUAL) AS CC_MAX_CREDIT_LIMIT,"
        " avg(CREDIT_UTILIZATION_RATIO) AS CC_AVG_UTILIZATION, max(CREDIT_UTILIZATION_RATIO) AS CC_MAX_UTILIZATION,"
        " sum(AMT_PAYMENT_TOTAL_CURRENT) AS CC_TOTAL_PAYMENT FROM silver_credit_card_balance GROUP BY SK_ID_CURR",
    ),
]

_SUMMARY_NEEDS = {
    "bureau_summary": ("bureau",),
    "bureau_balance_summary": ("bureau_balance", "bureau"),
    "previous_application_summary": ("previous_application",),
    "installments_summary": ("installments_payments",),
    "pos_cash_summary": ("pos_cash_balance",),
    "credit_card_summary": ("credit_card_balance",),
}

_PERCENT = "CAST(round(CAST(100.0 * ({n}) / nullif({d}, 0) AS DECIMAL(38, 12)), 2) AS DOUBLE)"

GOLD_CTES = [
    (
        "customer_credit_risk",
        "SELECT a.*, "
        + ", ".join(f"{name}.* EXCLUDE (SK_ID_CURR)" for name, _ in SUMMARY_CTES)
        + " FROM silver_application a "
        + " ".join(f"LEFT JOIN {name} ON a.SK_ID_CURR = {name}.SK_ID_CURR" for name, _ in SUMMARY_CTES),
    ),
    (
        "ccr_segments",
        "SELECT *, CASE WHEN AMT_INCOME_TOTAL < 100000 THEN 'LOW_INCOME'"
        " WHEN AMT_INCOME_TOTAL < 300000 THEN 'MEDIUM_INCOME' ELSE 'HIGH_INCOME' END AS INCOME_SEGMENT,"
        " CASE WHEN AGE_YEARS < 25 THEN 'YOUNG' WHEN AGE_YEARS < 50 THEN 'ADULT' ELSE 'SENIOR' END AS AGE_SEGMENT,"
        " CASE WHEN AMT_INCOME_TOTAL IS NULL OR AMT_INCOME_TOTAL = 0 OR AMT_CREDIT IS NULL THEN 'UNKNOWN'"
        " WHEN AMT_CREDIT / AMT_INCOME_TOTAL < 2 THEN 'LOW_EXPOSURE'"
        " WHEN AMT_CREDIT / AMT_INCOME_TOTAL < 5 THEN 'MEDIUM_EXPOSURE' ELSE 'HIGH_EXPOSURE' END"
        " AS CREDIT_EXPOSURE_SEGMENT FROM customer_credit_risk",
    ),
    (
        "dim_customer_segment",
        "SELECT DISTINCT SK_ID_CURR, INCOME_SEGMENT, AGE_SEGMENT, CREDIT_EXPOSURE_SEGMENT FROM ccr_segments",
    ),
    (
        "dim_customer",
        "SELECT DISTINCT SK_ID_CURR, " + ", ".join(config.CUSTOMER_ATTRIBUTES) + " FROM customer_credit_risk",
    ),
    (
        "fact_base",
        "SELECT c.*, s.INCOME_SEGMENT, s.AGE_SEGMENT, s.CREDIT_EXPOSURE_SEGMENT,"
        " coalesce(c.AMT_CREDIT, 0) + coalesce(c.BUREAU_TOTAL_CREDIT, 0) AS TOTAL_CREDIT_EXPOSURE,"
        " CAST(coalesce(c.BUREAU_TOTAL_DEBT, 0) AS DOUBLE) AS TOTAL_DEBT_EXPOSURE,"
        " CASE WHEN c.BUREAU_TOTAL_CREDIT > 0 THEN coalesce(c.BUREAU_TOTAL_DEBT, 0) / c.BUREAU_TOTAL_CREDIT"
        " ELSE 0.0 END AS GOLD_DEBT_CREDIT_RATIO,"
        " CASE WHEN c.BUREAU_TOTAL_CREDIT > 0 THEN coalesce(c.BUREAU_TOTAL_OVERDUE, 0) / c.BUREAU_TOTAL_CREDIT"
        " ELSE 0.0 END AS GOLD_OVERDUE_CREDIT_RATIO,"
        " CAST(coalesce(c.CC_MAX_UTILIZATION, 0) AS DOUBLE) AS GOLD_MAX_CREDIT_UTILIZATION,"
        " CAST(coalesce(c.MAX_PAYMENT_DIFFERENCE, 0) AS DOUBLE) AS GOLD_MAX_PAYMENT_DIFFERENCE,"
        " CAST(coalesce(c.PREVIOUS_TOTAL_CREDIT, 0) AS DOUBLE) AS GOLD_PREVIOUS_CREDIT_EXPOSURE"
        " FROM customer_credit_risk c LEFT JOIN dim_customer_segment s ON c.SK_ID_CURR = s.SK_ID_CURR",
    ),
    (
        "fact_credit_risk",
        "SELECT *,"
        " CAST(CASE WHEN coalesce(BUREAU_TOTAL_OVERDUE, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS OVERDUE_FLAG,"
        " CAST(CASE WHEN coalesce(POS_MAX_DPD, 0) > 0 OR coalesce(POS_MAX_DPD_DEF, 0) > 0"
        " OR coalesce(MAX_PAYMENT_DIFFERENCE, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS PAYMENT_DELAY_FLAG,"
        " CAST(CASE WHEN coalesce(CC_MAX_UTILIZATION, 0) >= 0.80 THEN 1 ELSE 0 END AS INTEGER)"
        " AS HIGH_CREDIT_UTILIZATION_FLAG,"
        " CAST(CASE WHEN BUREAU_TOTAL_CREDIT > 0 AND GOLD_DEBT_CREDIT_RATIO >= 0.70 THEN 1 ELSE 0 END AS INTEGER)"
        " AS HIGH_DEBT_FLAG FROM fact_base",
    ),
]


def _with(ctes, final: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes) + "\n" + final


def _silver_all(sparse_sets: dict | None = None) -> list[tuple[str, str]]:
    out = []
    for t in config.RAW_TABLES:
        out += silver_ctes(t, (sparse_sets or {}).get(t))
    return out


def silver_sql(table: str, sparse=None) -> str:
    return _with(silver_ctes(table, sparse), f"SELECT * FROM silver_{table}")


def summary_sql(name: str, sparse_sets: dict | None = None) -> str:
    ctes = []
    for t in _SUMMARY_NEEDS[name]:
        ctes += silver_ctes(t, (sparse_sets or {}).get(t))
    ctes.append(next(c for c in SUMMARY_CTES if c[0] == name))
    return _with(ctes, f"SELECT * FROM {name}")


def gold_sql(final: str, sparse_sets: dict | None = None) -> str:
    return _with(_silver_all(sparse_sets) + SUMMARY_CTES + GOLD_CTES, final)


def sparse_columns_sql(table: str) -> str:
    """The non-key columns of a raw table at or above the sparse threshold, over
    its distinct rows, one row per column."""
    cols = [c for c, _ in _fields(table) if c not in config.KEY_COLUMNS]
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name FROM {_distinct(table)}"
        f" HAVING count(*) > 0 AND 100.0 * (count(*) - count({_q(c)})) / count(*) >= {config.SPARSE_THRESHOLD}"
        for c in cols
    )


ML_FEATURES_SELECT = (
    "SELECT f.SK_ID_CURR, f.NAME_CONTRACT_TYPE, "
    + ", ".join(f"d.{c}" for c in config.CUSTOMER_ATTRIBUTES[:11])
    + ", "
    + ", ".join(
        f"f.{c}"
        for c in (
            "AMT_INCOME_TOTAL AMT_CREDIT AMT_ANNUITY AMT_GOODS_PRICE AGE_YEARS EMPLOYMENT_YEARS"
            " CREDIT_INCOME_RATIO ANNUITY_INCOME_RATIO EXT_SOURCE_2 EXT_SOURCE_3 BUREAU_ACCOUNT_COUNT"
            " BUREAU_TOTAL_CREDIT BUREAU_TOTAL_DEBT BUREAU_TOTAL_OVERDUE BUREAU_AVG_CREDIT BUREAU_AVG_DEBT"
            " BUREAU_MAX_CREDIT BUREAU_MAX_DAYS_OVERDUE BUREAU_BALANCE_RECORD_COUNT"
            " BUREAU_BALANCE_ACCOUNT_COUNT BUREAU_BALANCE_MONTH_COUNT BUREAU_BALANCE_STATUS_COUNT"
            " PREVIOUS_APPLICATION_COUNT PREVIOUS_TOTAL_APPLICATION PREVIOUS_TOTAL_CREDIT"
            " PREVIOUS_AVG_CREDIT PREVIOUS_MAX_CREDIT PREVIOUS_AVG_CREDIT_APPLICATION_RATIO"
            " PREVIOUS_AVG_CREDIT_GOODS_RATIO INSTALLMENT_RECORD_COUNT TOTAL_INSTALLMENT_AMOUNT"
            " TOTAL_PAYMENT_AMOUNT AVG_PAYMENT_AMOUNT AVG_PAYMENT_RATIO MIN_PAYMENT_DIFFERENCE"
            " MAX_PAYMENT_DIFFERENCE POS_RECORD_COUNT POS_AVG_INSTALLMENTS POS_MAX_INSTALLMENTS"
            " POS_AVG_FUTURE_INSTALLMENTS POS_MAX_DPD POS_MAX_DPD_DEF POS_MAX_INSTALLMENT_REMAINING"
            " CREDIT_CARD_RECORD_COUNT CC_AVG_BALANCE CC_MAX_BALANCE CC_AVG_CREDIT_LIMIT"
            " CC_MAX_CREDIT_LIMIT CC_AVG_UTILIZATION CC_MAX_UTILIZATION CC_TOTAL_PAYMENT"
            " TOTAL_CREDIT_EXPOSURE TOTAL_DEBT_EXPOSURE GOLD_DEBT_CREDIT_RATIO GOLD_OVERDUE_CREDIT_RATIO"
            " GOLD_MAX_CREDIT_UTILIZATION GOLD_MAX_PAYMENT_DIFFERENCE GOLD_PREVIOUS_CREDIT_EXPOSURE"
            " INCOME_SEGMENT AGE_SEGMENT CREDIT_EXPOSURE_SEGMENT OVERDUE_FLAG PAYMENT_DELAY_FLAG"
            " HIGH_CREDIT_UTILIZATION_FLAG HIGH_DEBT_FLAG TARGET"
        ).split()
    )
    + " FROM fact_credit_risk f LEFT JOIN dim_customer d ON f.SK_ID_CURR = d.SK_ID_CURR"
)

SEGMENT_RISK_SELECT = " UNION ALL ".join(
    f"SELECT '{seg_type}' AS SEGMENT_TYPE, {col} AS SEGMENT, count(*) AS CUSTOMER_COUNT,"
    f" CAST(sum(TARGET) AS BIGINT) AS DEFAULT_COUNT,"
    f" {_PERCENT.format(n='sum(TARGET)', d='count(*)')} AS DEFAULT_RATE_PERCENT,"
    f" avg(AMT_INCOME_TOTAL) AS AVERAGE_INCOME, avg(AMT_CREDIT) AS AVERAGE_CREDIT"
    f" FROM fact_credit_risk GROUP BY {col}"
    for seg_type, col in config.SEGMENT_COLUMNS
)

# One statement per job, keyed by the job's name.
SILVER_SQL = {f"silver_{t}": silver_sql(t) for t in config.RAW_TABLES}
SUMMARY_SQL = {name: summary_sql(name) for name, _ in SUMMARY_CTES}
CUSTOMER_CREDIT_RISK_SQL = gold_sql("SELECT * FROM customer_credit_risk")
DIM_CUSTOMER_SQL = gold_sql("SELECT * FROM dim_customer")
DIM_CUSTOMER_SEGMENT_SQL = gold_sql("SELECT * FROM dim_customer_segment")
DIM_CONTRACT_TYPE_SQL = _with(
    silver_ctes("application"),
    "SELECT DISTINCT NAME_CONTRACT_TYPE AS CONTRACT_TYPE FROM silver_application WHERE NAME_CONTRACT_TYPE IS NOT NULL",
)
FACT_CREDIT_RISK_SQL = gold_sql("SELECT * FROM fact_credit_risk")
ML_FEATURES_SQL = gold_sql(ML_FEATURES_SELECT)
APPLICATION_METRICS_SQL = gold_sql(
    "SELECT count(*) AS APPLICATION_COUNT, CAST(sum(TARGET) AS BIGINT) AS DEFAULT_COUNT, "
    + _PERCENT.format(n="sum(TARGET)", d="count(*)")
    + " AS DEFAULT_RATE_PERCENT, sum(AMT_CREDIT) AS TOTAL_CREDIT, avg(AMT_CREDIT) AS AVERAGE_CREDIT,"
    " avg(AMT_INCOME_TOTAL) AS AVERAGE_INCOME FROM fact_credit_risk"
)
SEGMENT_RISK_SQL = gold_sql(SEGMENT_RISK_SELECT)
CONTRACT_TYPE_RISK_SQL = gold_sql(
    "SELECT NAME_CONTRACT_TYPE AS CONTRACT_TYPE, count(*) AS CUSTOMER_COUNT,"
    " CAST(sum(TARGET) AS BIGINT) AS DEFAULT_COUNT, "
    + _PERCENT.format(n="sum(TARGET)", d="count(*)")
    + " AS DEFAULT_RATE_PERCENT, avg(AMT_CREDIT) AS AVERAGE_CREDIT FROM fact_credit_risk GROUP BY 1"
)
TARGET_DISTRIBUTION_SQL = gold_sql(
    "SELECT TARGET, count(*) AS CUSTOMER_COUNT, "
    + _PERCENT.format(n="count(*)", d="sum(count(*)) OVER ()")
    + f" AS PERCENTAGE FROM ({ML_FEATURES_SELECT}) GROUP BY TARGET"
)
RISK_FLAG_SUMMARY_SQL = gold_sql(
    "SELECT CAST(coalesce(sum(OVERDUE_FLAG), 0) AS BIGINT) AS OVERDUE_CUSTOMERS,"
    " CAST(coalesce(sum(PAYMENT_DELAY_FLAG), 0) AS BIGINT) AS PAYMENT_DELAY_CUSTOMERS,"
    " CAST(coalesce(sum(HIGH_CREDIT_UTILIZATION_FLAG), 0) AS BIGINT) AS HIGH_UTILIZATION_CUSTOMERS,"
    " CAST(coalesce(sum(HIGH_DEBT_FLAG), 0) AS BIGINT) AS HIGH_DEBT_CUSTOMERS FROM fact_credit_risk"
)
PORTFOLIO_KPIS_SQL = gold_sql(
    "SELECT count(DISTINCT SK_ID_CURR) AS DISTINCT_CUSTOMERS, count(*) AS APPLICATIONS, "
    + _PERCENT.format(n="sum(TARGET)", d="count(*)")
    + " AS DEFAULT_RATE_PERCENT, sum(TOTAL_CREDIT_EXPOSURE) AS TOTAL_CREDIT_EXPOSURE,"
    " sum(TOTAL_DEBT_EXPOSURE) AS TOTAL_DEBT_EXPOSURE FROM fact_credit_risk"
)


# -- profiling reports over the distinct raw rows ---------------------------------
def _fields(table: str, kind: str | None = None, prefix: tuple[str, ...] = ()):
    out = []
    for f in config.RAW_SCHEMAS[table].fields:
        t = f.dataType.simpleString()
        if kind is not None and t not in kind.split("|"):
            continue
        if prefix and not f.name.startswith(prefix):
            continue
        out.append((f.name, t))
    return out


def _distinct(table: str) -> str:
    return f"(SELECT DISTINCT * FROM {table})"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type,"
    f" count(*) AS total_rows, count(*) - count({_q(c)}) AS null_count,"
    f" {_PERCENT.format(n=f'count(*) - count({_q(c)})', d='count(*)')} AS null_percentage"
    f" FROM {_distinct(t)}) WHERE null_count > 0"
    for t in config.RAW_TABLES for c, ty in _fields(t)
)

DEDUP_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, b AS rows_before, a AS rows_after, b - a AS duplicates_removed FROM"
    f" (SELECT count(*) AS b FROM {t}), (SELECT count(*) AS a FROM {_distinct(t)})"
    for t in config.RAW_TABLES
)

TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(config.RAW_SCHEMAS[t].fields)} AS INTEGER)"
    f" AS column_count, '{k}' AS key_column, count(DISTINCT {k}) AS distinct_keys FROM {t}"
    for t in config.RAW_TABLES for k in ["SK_ID_BUREAU" if t == "bureau_balance" else "SK_ID_CURR"]
)

_HISTORY_IDS = (("bureau", "SK_ID_CURR"), ("bureau_balance", "SK_ID_BUREAU"), ("previous_application", "SK_ID_CURR"),
                ("pos_cash_balance", "SK_ID_CURR"), ("credit_card_balance", "SK_ID_CURR"),
                ("installments_payments", "SK_ID_CURR"))
HISTORY_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS id_column, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records,"
    f" count(*) AS unique_ids, CASE WHEN count(*) > 0 THEN sum(n) / count(*) ELSE 0.0 END AS avg_records_per_id,"
    f" count(*) FILTER (WHERE n > 1) AS ids_with_multiple_rows"
    f" FROM (SELECT {k}, count(*) AS n FROM {_distinct(t)} GROUP BY {k})"
    for t, k in _HISTORY_IDS
)

CATEGORY_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_q(c)} AS value, count(*) AS frequency"
    f" FROM {_distinct(t)} WHERE {_q(c)} IS NOT NULL GROUP BY {_q(c)}"
    for t in config.RAW_TABLES for c, _ in _fields(t, "string")
)

WHITESPACE_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_q(c)} AS value, trim({_q(c)}, ' ') AS trimmed_value,"
    f" count(*) AS occurrences FROM {_distinct(t)} WHERE {_q(c)} <> trim({_q(c)}, ' ') GROUP BY {_q(c)}"
    for t in config.RAW_TABLES for c, _ in _fields(t, "string")
)

CASE_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, lower(trim({_q(c)}, ' ')) AS normalized_value,"
    f" count(DISTINCT trim({_q(c)}, ' ')) AS different_forms FROM {_distinct(t)} WHERE {_q(c)} IS NOT NULL"
    f" GROUP BY 3 HAVING count(DISTINCT trim({_q(c)}, ' ')) > 1"
    for t in config.RAW_TABLES for c, _ in _fields(t, "string")
)

OFFSET_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({_q(c)}) AS min_value, max({_q(c)}) AS max_value,"
    f" avg({_q(c)}) AS mean_value FROM {_distinct(t)}"
    for t in config.RAW_TABLES for c, _ in _fields(t, "int|bigint", ("DAYS_", "MONTHS_"))
)

_RAW_SEGMENTS = (
    "SELECT *, CASE WHEN AMT_INCOME_TOTAL < 100000 THEN 'LOW_INCOME' WHEN AMT_INCOME_TOTAL < 300000 THEN"
    " 'MEDIUM_INCOME' ELSE 'HIGH_INCOME' END AS INCOME_SEGMENT,"
    " CASE WHEN AGE_YEARS < 25 THEN 'YOUNG' WHEN AGE_YEARS < 50 THEN 'ADULT' ELSE 'SENIOR' END AS AGE_SEGMENT,"
    " CASE WHEN AMT_INCOME_TOTAL IS NULL OR AMT_INCOME_TOTAL = 0 OR AMT_CREDIT IS NULL THEN 'UNKNOWN'"
    " WHEN AMT_CREDIT / AMT_INCOME_TOTAL < 2 THEN 'LOW_EXPOSURE' WHEN AMT_CREDIT / AMT_INCOME_TOTAL < 5"
    " THEN 'MEDIUM_EXPOSURE' ELSE 'HIGH_EXPOSURE' END AS CREDIT_EXPOSURE_SEGMENT"
    " FROM (SELECT *, round(abs(nullif(DAYS_BIRTH, 365243)) / 365.25, 0) AS AGE_YEARS FROM"
    " (SELECT DISTINCT * FROM application))"
)
SEGMENT_DEFAULT_RATES_FROM_APPLICATIONS_SQL = _with(
    [("fact_credit_risk", _RAW_SEGMENTS)], SEGMENT_RISK_SELECT)

GOLD_ROW_COUNTS_SQL = gold_sql(
    " UNION ALL ".join(
        f"SELECT '{name.upper()}' AS TABLE_NAME, count(*) AS ROW_COUNT FROM {src}"
        for name, src in (
            ("customer_credit_risk", "customer_credit_risk"), ("dim_customer", "dim_customer"),
            ("dim_contract_type", "(SELECT DISTINCT NAME_CONTRACT_TYPE FROM silver_application"
                                  " WHERE NAME_CONTRACT_TYPE IS NOT NULL)"),
            ("dim_customer_segment", "dim_customer_segment"), ("fact_credit_risk", "fact_credit_risk"),
            ("application_metrics", "(SELECT 1)"),
            ("segment_risk", f"({SEGMENT_RISK_SELECT})"),
            ("contract_type_risk", "(SELECT DISTINCT NAME_CONTRACT_TYPE FROM fact_credit_risk)"),
            ("ml_features", "fact_credit_risk f LEFT JOIN dim_customer d ON f.SK_ID_CURR = d.SK_ID_CURR"),
        )
    )
)

JOIN_GRAIN_CHECK_SQL = gold_sql(
    "SELECT a.n AS APPLICATION_ROWS, c.n AS CUSTOMER_ROWS, c.k AS DISTINCT_CUSTOMERS, c.dup AS DUPLICATE_KEYS,"
    " c.nk AS NULL_KEYS, CASE WHEN c.n = a.n AND c.n = c.k AND c.nk = 0 THEN 'PASS' ELSE 'FAIL' END AS STATUS"
    " FROM (SELECT count(*) AS n FROM silver_application) a,"
    " (SELECT sum(m) AS n, count(SK_ID_CURR) AS k, count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND m > 1) AS dup,"
    " coalesce(sum(m) FILTER (WHERE SK_ID_CURR IS NULL), 0) AS nk"
    " FROM (SELECT SK_ID_CURR, count(*) AS m FROM customer_credit_risk GROUP BY 1)) c"
)

SUMMARY_KEY_CHECK_SQL = gold_sql(
    " UNION ALL ".join(
        f"SELECT '{name}' AS summary_name, CAST(sum(m) AS BIGINT) AS total_rows, count(SK_ID_CURR) AS distinct_keys,"
        f" CAST(coalesce(sum(m) FILTER (WHERE SK_ID_CURR IS NULL), 0) AS BIGINT) AS null_keys,"
        f" count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND m > 1) AS duplicate_keys,"
        f" CASE WHEN sum(m) = count(SK_ID_CURR) AND coalesce(sum(m) FILTER (WHERE SK_ID_CURR IS NULL), 0) = 0"
        f" AND count(*) FILTER (WHERE SK_ID_CURR IS NOT NULL AND m > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status"
        f" FROM (SELECT SK_ID_CURR, count(*) AS m FROM {name} GROUP BY 1)"
        for name in ("bureau_summary", "bureau_balance_summary", "credit_card_summary", "installments_summary",
                     "pos_cash_summary", "previous_application_summary")
    )
)

UTILIZATION_NULL_CHECK_SQL = summary_sql("credit_card_summary").replace(
    "SELECT * FROM credit_card_summary",
    "SELECT count(*) AS TOTAL_ROWS, count(*) FILTER (WHERE CC_AVG_UTILIZATION IS NULL) AS AVG_UTILIZATION_NULLS,"
    " count(*) FILTER (WHERE CC_MAX_UTILIZATION IS NULL) AS MAX_UTILIZATION_NULLS FROM credit_card_summary")

GOLD_GRAIN_CHECK_SQL = gold_sql(
    "SELECT 'DIM_CUSTOMER' AS TABLE_NAME, count(*) AS TOTAL_ROWS, count(DISTINCT SK_ID_CURR) AS UNIQUE_CUSTOMERS,"
    " CAST(NULL AS BIGINT) AS NULL_TARGET FROM dim_customer UNION ALL"
    " SELECT 'FACT_CREDIT_RISK', count(*), count(DISTINCT SK_ID_CURR), CAST(NULL AS BIGINT) FROM fact_credit_risk"
    " UNION ALL SELECT 'ML_FEATURES', count(*), count(DISTINCT f.SK_ID_CURR), count(*) FILTER (WHERE f.TARGET IS NULL)"
    " FROM fact_credit_risk f LEFT JOIN dim_customer d ON f.SK_ID_CURR = d.SK_ID_CURR"
)


# -- amount profiles over the distinct raw rows -------------------------------------
def _amount_columns(table: str) -> list[str]:
    return [c for c, _ in _fields(table, "double", ("AMT_",))]


FINANCIAL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min(d.{_q(c)}) AS min_value, max(d.{_q(c)}) AS max_value,"
    f" avg(d.{_q(c)}) AS mean_value, quantile_disc(d.{_q(c)}, 0.5) AS median_value,"
    f" count(*) FILTER (WHERE d.{_q(c)} < 0) AS negative_count, count(*) FILTER (WHERE d.{_q(c)} = 0) AS zero_count,"
    f" q.p AS p999_value, count(*) FILTER (WHERE d.{_q(c)} > q.p) AS above_p999_count"
    f" FROM {_distinct(t)} d, (SELECT quantile_disc({_q(c)}, 0.999) AS p FROM {_distinct(t)}) q GROUP BY q.p"
    for t in config.RAW_TABLES for c in _amount_columns(t)
)

AMOUNT_OUTLIER_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, d.SK_ID_CURR, d.{_q(c)} AS amount"
    f" FROM {_distinct(t)} d, (SELECT quantile_disc({_q(c)}, 0.999) AS p FROM {_distinct(t)}) q"
    f" WHERE d.{_q(c)} > q.p"
    for t in config.RAW_TABLES for c in _amount_columns(t)
    if "SK_ID_CURR" in config.RAW_SCHEMAS[t].fieldNames()
)


# -- checks on the cleaning stages and the silver tables ---------------------------
def _kept(table: str) -> list[tuple[str, str]]:
    return [(c, ty) for c, ty in _fields(table) if c not in SAMPLE_SPARSE_COLUMNS[table]]


_DERIVED_TABLES = ("application", "bureau", "credit_card_balance", "installments_payments", "pos_cash_balance",
                   "previous_application")

FEATURE_SUMMARY_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_count,"
    f" CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value,"
    f" CAST(avg({c}) AS DOUBLE) AS mean_value FROM silver_{t}"
    for t in _DERIVED_TABLES for c in config.DERIVED_COLUMNS[t]
))

WHITESPACE_CHECK_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, u AS untrimmed_count, r AS repeated_whitespace_count,"
    f" CASE WHEN u = 0 AND r = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM"
    f" (SELECT count(*) FILTER (WHERE {_q(c)} <> trim({_q(c)}, ' ')) AS u,"
    f" count(*) FILTER (WHERE regexp_matches({_q(c)}, '[ \\t\\n\\r\\f\\x0B]{{2,}}')) AS r FROM silver_{t})"
    for t in config.RAW_TABLES for c, ty in _kept(t) if ty == "string"
))

OFFSET_CHECK_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, s AS sentinel_count, n AS negative_count,"
    f" CASE WHEN s = 0 AND n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM"
    f" (SELECT count(*) FILTER (WHERE {_q(c)} = {config.DAY_PLACEHOLDER}) AS s,"
    f" count(*) FILTER (WHERE {_q(c)} < 0) AS n FROM silver_{t})"
    for t in config.RAW_TABLES for c in config.CLEANING_RULES[t].offset_columns
    if c not in SAMPLE_SPARSE_COLUMNS[t]
))

FINANCIAL_CHECK_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, v AS violation_count,"
    f" CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT count(*) FILTER (WHERE {cond}) AS v"
    f" FROM silver_{t})"
    for t, c, cond in (
        ("bureau", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_DEBT < 0"),
        ("bureau", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_LIMIT < 0"),
        ("credit_card_balance", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_ATM_CURRENT < 0"),
        ("credit_card_balance", "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_CURRENT < 0"),
        ("bureau", "AMT_CREDIT_SUM", f"AMT_CREDIT_SUM = {config.CREDIT_SUM_PLACEHOLDER}"),
    )
))


def _after_first_fill(table: str, column: str) -> str:
    """NULLs left in a column by the first fill pass, from the table's stats CTE."""
    s = f"{table}__stats"
    nulls = f"{s}.{_q(column + '__nulls')}" if column not in config.KEY_COLUMNS else None
    if nulls is None:
        return f"(SELECT count(*) - count({_q(column)}) FROM {table}__dedup)"
    return f"CASE WHEN 100.0 * {nulls} / {s}.n < {config.SPARSE_THRESHOLD} THEN 0 ELSE {nulls} END"


REMAINING_NULLS_CHECK_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, {_after_first_fill(t, c)} AS null_count,"
    f" {_PERCENT.format(n=_after_first_fill(t, c), d=f'{t}__stats.n')} AS null_percentage,"
    f" CASE WHEN 100.0 * ({_after_first_fill(t, c)}) / {t}__stats.n >= {config.SPARSE_THRESHOLD}"
    f" THEN 'HIGHLY_MISSING' ELSE 'NEEDS_REVIEW' END AS category FROM {t}__stats) WHERE null_count > 0"
    for t in config.RAW_TABLES for c, _ in _fields(t)
))

SPARSE_COLUMNS_CHECK_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(" + " + ".join(
        f"(CASE WHEN count(*) > 0 AND 100.0 * (count(*) - count({_q(c)})) / count(*) >= {config.SPARSE_THRESHOLD}"
        f" THEN 1 ELSE 0 END)" for c, _ in _kept(t)
    ) + f" AS BIGINT) AS sparse_column_count, CASE WHEN " + " + ".join(
        f"(CASE WHEN count(*) > 0 AND 100.0 * (count(*) - count({_q(c)})) / count(*) >= {config.SPARSE_THRESHOLD}"
        f" THEN 1 ELSE 0 END)" for c, _ in _kept(t)
    ) + f" = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}__filled"
    for t in config.RAW_TABLES
))

NO_NULLS_CHECK_SQL = _with(_silver_all(), " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(" + " + ".join(f"(count(*) - count({_q(c)}))" for c, _ in _kept(t))
    + " AS BIGINT) AS total_nulls, CASE WHEN " + " + ".join(f"(count(*) - count({_q(c)}))" for c, _ in _kept(t))
    + f" = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM {t}__filled"
    for t in config.RAW_TABLES
))


def _sum_filter(table: str, conditions: list[str]) -> str:
    if not conditions:
        return "CAST(0 AS BIGINT)"
    return "CAST(" + " + ".join(f"count(*) FILTER (WHERE {c})" for c in conditions) + " AS BIGINT)"


def _quality_row(t: str) -> str:
    rules = config.CLEANING_RULES[t]
    s = f"{t}__stats"
    fillable = [c for c, _ in _fields(t) if c not in config.KEY_COLUMNS]
    filled_cells = " + ".join(
        f"(CASE WHEN 100.0 * {s}.{_q(c + '__nulls')} / {s}.n < {config.SPARSE_THRESHOLD}"
        f" THEN {s}.{_q(c + '__nulls')} ELSE 0 END)" for c in fillable)
    offsets = [f"{_q(c)} = {config.DAY_PLACEHOLDER}" for c in rules.offset_columns if c not in SAMPLE_SPARSE_COLUMNS[t]]
    invalid = [f"{_q(c)} < 0" for c in rules.non_negative_amounts if c not in SAMPLE_SPARSE_COLUMNS[t]]
    invalid += [f"{_q(c)} = {config.CREDIT_SUM_PLACEHOLDER}" for c in rules.placeholder_amounts
                if c not in SAMPLE_SPARSE_COLUMNS[t]]
    base = [c for c, _ in _kept(t)]
    final = "CAST(" + " + ".join(f"(count(*) - count({_q(c)}))" for c in base) + " AS BIGINT)"
    return (
        f"SELECT '{t}' AS table_name, r.n AS raw_rows, r.n - {s}.n AS duplicate_rows,"
        f" CAST({len(SAMPLE_SPARSE_COLUMNS[t])} AS INTEGER) AS dropped_columns,"
        f" CAST({filled_cells} AS BIGINT) AS filled_cells, f.p AS placeholder_cells, f.i AS invalid_amount_cells,"
        f" z.n AS final_null_cells, CASE WHEN z.n = f.p + f.i THEN 'PASS' ELSE 'FAIL' END AS status"
        f" FROM (SELECT count(*) AS n FROM {t}) r, {s},"
        f" (SELECT {_sum_filter(t, offsets)} AS p, {_sum_filter(t, invalid)} AS i FROM {t}__filled) f,"
        f" (SELECT {final} AS n FROM silver_{t}) z"
    )


DATA_QUALITY_REPORT_SQL = _with(_silver_all(), " UNION ALL ".join(_quality_row(t) for t in config.RAW_TABLES))
