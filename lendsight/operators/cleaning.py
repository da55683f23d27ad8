"""Cleaning operators: de-duplication, NULL filling, sparse-column removal and
row-level fixes (types, whitespace, placeholders, invalid amounts).

Learned steps are split into a *fit* that returns a small, driver-side plan
(fill values, dropped columns, the counts they were decided from) and an
*apply* that is a pure projection. The plan can be reused on new rows, for
example when scoring applications that arrive later.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendsight import config
from lendsight.functions.expressions import (
    collapse_whitespace,
    null_if_negative,
    null_if_placeholder,
    quoted,
    sql_double,
)
from lendsight.operators.ranking import middle_values

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, _NUMERIC)


def is_text(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.StringType)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equal to NULL).

    The shuffle hashes whole rows, so a customer that owns a large share of a
    table is spread over all reducers rather than landing on one.
    """
    return df.dropDuplicates()


@dataclass
class FillPlan:
    """What one fill pass learned from a table."""

    rows: int
    null_counts: dict[str, int]
    fill_values: dict[str, object] = field(default_factory=dict)
    dropped: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()

    def null_percentage(self, column: str) -> float | None:
        if self.rows == 0:
            return None
        return 100.0 * self.null_counts[column] / self.rows

    @property
    def filled_cells(self) -> int:
        return sum(self.null_counts[c] for c in self.fill_values)


def null_counts_and_medians(
    df: DataFrame, median_columns=(), accuracy: int = config.FILL_QUANTILE_ACCURACY
) -> tuple[int, dict[str, int], dict[str, object]]:
    """One aggregate pass: row count, NULL count of every column and an
    approximate median of each requested numeric column.

    ``percentile_approx`` keeps a bounded sketch per column and merges partial
    sketches map-side, so the pass scales with the data and never gathers a
    column in one place. Its rank error is ``1 / accuracy`` of the row count.
    """
    cols = df.columns
    row = df.selectExpr(
        "count(1) AS __rows", *[f"count_if({quoted(c)} IS NULL) AS n{i}" for i, c in enumerate(cols)],
        *[f"percentile_approx({quoted(c)}, 0.5D, {accuracy}) AS m{i}" for i, c in enumerate(median_columns)]).first()
    nulls = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
    medians = {c: row[f"m{i}"] for i, c in enumerate(median_columns)}
    return int(row["__rows"]), nulls, medians


def median_sketches(df: DataFrame, columns, accuracy: int = config.FILL_QUANTILE_ACCURACY) -> dict[str, object]:
    """Approximate median of each column from one aggregate of bounded sketches."""
    columns = list(columns)
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def fill_medians(df: DataFrame, counts: dict[str, int], accuracy: int = config.FILL_QUANTILE_ACCURACY) -> dict[str, object]:
    """The exact median of each column in ``counts`` (its number of non-NULL values),
    for an even number the lower of the two middle values, so it occurs in the column.

    Up to ``accuracy`` values a sketch holds them all and is exact. A larger
    column's sketch would depend on the order in which tasks merge theirs, so it
    only brackets the middle, and the values in the bracket are ranked.
    """
    medians = median_sketches(df, [c for c, n in counts.items() if n <= accuracy], accuracy)
    for column, pair in middle_values(df, [c for c, n in counts.items() if n > accuracy]).items():
        whole = not isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType, T.DecimalType))
        medians[column] = int(pair[0]) if whole else pair[0]
    return medians


def most_frequent_values(df: DataFrame, columns) -> dict[str, str]:
    """The most frequent non-NULL value of each string column; ties go to the
    smallest value.

    Runs as one distributed count per (column, value) with map-side combine,
    then a ``min(struct(-count, value))`` per column, which is also partially
    aggregated; no column's values are ever collected to one task.
    """
    columns = list(columns)
    if not columns:
        return {}
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])
        ).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("best")
    )
    return {r["column"]: r["best"]["value"] for r in best.collect()}


def fit_fill_plan(
    df: DataFrame,
    keys=config.KEY_COLUMNS,
    threshold: float = config.SPARSE_THRESHOLD,
    drop_sparse: bool = True,
    accuracy: int = config.FILL_QUANTILE_ACCURACY,
) -> FillPlan:
    """Decide the first fill pass and the sparse drop for a table.

    A non-key column whose NULL share is above 0% and below ``threshold`` gets
    its NULLs set to the median (numeric) or the most frequent value (string).
    A non-key column at or above ``threshold`` is dropped when ``drop_sparse``.
    Keys are never filled or dropped. An empty table passes through unchanged.
    """
    keys = tuple(k for k in keys if k in df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    candidates = [c for c in df.columns if c not in keys]
    # Pass one counts NULLs; only the columns that will be filled are then
    # sketched (pass two), so the sketch cost follows the fill columns, not
    # the table width. Callers pass a materialized table, so both passes are
    # plain scans.
    rows, nulls, _ = null_counts_and_medians(df, (), accuracy)
    if rows == 0:
        return FillPlan(rows=0, null_counts=nulls, keys=keys)
    share = {c: 100.0 * nulls[c] / rows for c in candidates}
    to_fill = [c for c in candidates if 0.0 < share[c] < threshold]
    dropped = tuple(c for c in candidates if share[c] >= threshold) if drop_sparse else ()
    numeric = [c for c in to_fill if is_numeric(types[c])]
    medians = fill_medians(df, {c: rows - nulls[c] for c in numeric}, accuracy)
    fills: dict[str, object] = {c: medians[c] for c in numeric}
    text = [c for c in to_fill if is_text(types[c])]
    fills.update(most_frequent_values(df, text))
    return FillPlan(rows=rows, null_counts=nulls, fill_values=fills, dropped=dropped, keys=keys)


def _filled(df: DataFrame, column: str, value) -> Column:
    data_type, c = df.schema[column].dataType, quoted(column)
    if not is_numeric(data_type):
        return F.coalesce(F.col(c), F.lit(value).cast(data_type))
    v = f"CAST({sql_double(value) if isinstance(value, float) else value} AS {data_type.simpleString()})"
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # Like fillna, a NaN is replaced too, although it is not counted as NULL.
        return F.expr(f"IF({c} IS NULL OR isnan({c}), {v}, {c})")
    return F.expr(f"coalesce({c}, {v})")


def apply_fill_plan(df: DataFrame, plan: FillPlan) -> DataFrame:
    """Fill NULLs with the plan's values and drop its sparse columns."""
    fills = {c: v for c, v in plan.fill_values.items() if c in df.columns and v is not None}
    out = df.withColumns({c: _filled(df, c, v) for c, v in fills.items()}) if fills else df
    return out.drop(*[c for c in plan.dropped if c in out.columns])


def impute_remaining(df: DataFrame, keys=config.KEY_COLUMNS) -> tuple[DataFrame, FillPlan]:
    """Second fill pass: every non-key column still holding NULLs gets a median
    or most-frequent value, whatever its NULL share. Nothing is dropped."""
    plan = fit_fill_plan(df, keys=keys, threshold=float("inf"), drop_sparse=False)
    return apply_fill_plan(df, plan), plan


def check_required_columns(plan: FillPlan, required, table: str) -> None:
    """Fail early, naming the column, when a column later steps need would be
    dropped as sparse."""
    lost = [c for c in required if c in plan.dropped]
    if lost:
        raise ValueError(
            f"{table}: required column(s) {', '.join(lost)} are at least "
            f"{config.SPARSE_THRESHOLD:g}% NULL and would be dropped as sparse"
        )


def cast_counts(df: DataFrame, columns) -> DataFrame:
    """Cast count and flag columns stored as doubles to int, truncating.

    ``try_cast`` turns a value that cannot be an int into NULL instead of failing
    the job under ANSI mode. Absent columns are skipped.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c).try_cast("int") for c in present}) if present else df


def normalize_whitespace(df: DataFrame, columns=None) -> DataFrame:
    """Collapse whitespace runs to one space and trim every string column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_text(f.dataType)]
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: collapse_whitespace(c) for c in present}) if present else df


def null_sentinel(df: DataFrame, columns, value: int = config.DAY_PLACEHOLDER) -> DataFrame:
    """Turn the "no date" placeholder into NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_placeholder(c, value) for c in present}) if present else df


def absolute_offsets(df: DataFrame, columns) -> DataFrame:
    """Keep each offset's magnitude (past and future offsets look alike after this)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.abs(F.col(c)) for c in present}) if present else df


def null_placeholder_offsets(df: DataFrame, columns, value: int = config.DAY_PLACEHOLDER) -> DataFrame:
    """Placeholder to NULL, then magnitude; Catalyst collapses the two projections."""
    return absolute_offsets(null_sentinel(df, columns, value), columns)


def null_negative_amounts(df: DataFrame, columns) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: null_if_negative(c) for c in present}) if present else df


def null_placeholder_amounts(
    df: DataFrame, columns, value: float = config.CREDIT_SUM_PLACEHOLDER
) -> DataFrame:
    """NULL an amount equal to the placeholder; larger values stay."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: null_if_placeholder(c, value) for c in present})
