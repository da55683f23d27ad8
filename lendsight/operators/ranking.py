"""Exact rank-based operators that never sort a whole column or class in one
task.

Both operators first bracket the wanted rank with ``percentile_approx``
(bounded sketch, partial aggregation), then count the rows below the bracket
and rank only the rows inside it. With sketch accuracy ``A`` the bracket holds
about ``6 / A`` of the rows, so the single-task window over it stays small
however large the table grows, and the result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsight.functions.expressions import quoted, sql_double

BAND_ACCURACY = 10_000
_BAND = 3.0 / BAND_ACCURACY
# Columns sketched per pass in ``exact_medians``.
SKETCH_BATCH = 32


def row_hashes(df: DataFrame, seed: int, columns=None) -> tuple[Column, Column]:
    """Two seeded 64-bit hashes of the row's content: a repeatable
    pseudo-random order that does not depend on partitioning."""
    cols = [F.col(c) for c in (columns or df.columns)]
    return F.xxhash64(F.lit(seed), *cols), F.xxhash64(F.lit(seed + 1), *cols)


def allocate(counts: dict, fraction: float) -> dict:
    """Per-class sizes: floor or ceil of ``fraction * n`` per class, summing to
    ``ceil(fraction * total)`` (largest remainders first, then smaller class
    value)."""
    total = sum(counts.values())
    target = math.ceil(round(fraction * total, 9))
    base = {c: math.floor(round(fraction * n, 9)) for c, n in counts.items()}
    extra = target - sum(base.values())
    order = sorted(counts, key=lambda c: (-(fraction * counts[c] - base[c]), c))
    for c in order[:max(extra, 0)]:
        if base[c] < counts[c]:
            base[c] += 1
    return base


def _lookup(mapping: dict, key: Column, value_type: str) -> Column:
    items = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v).cast(value_type))]
    return F.create_map(*items)[key] if items else F.lit(None).cast(value_type)


def stratified_buckets(
    df: DataFrame, label: str, boundaries, seed: int = 42, bucket_col: str = "bucket", hash_columns=None
) -> DataFrame:
    """Assign each row a bucket 0..len(boundaries) by its rank in a seeded hash
    order within its label class.

    ``boundaries`` are increasing cumulative fractions. For each boundary ``b``
    the rows before it number ``allocate(class counts, b)`` per class: floor or
    ceil of ``b * n`` per class, ``ceil(b * N)`` in total. The assignment is
    exact and repeatable; identical rows are interchangeable, so ties between
    them do not change the result as a multiset.
    """
    boundaries = list(boundaries)
    h1, h2 = row_hashes(df, seed, hash_columns)
    hashed = df.withColumns({"__h1": h1, "__h2": h2})
    counts = {r[label]: r["n"] for r in hashed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    cuts = [allocate(counts, b) for b in boundaries]
    # A class's bracket spans the sketch's error and two rows at least.
    sketches = []
    for i, (c, n) in enumerate(counts.items()):
        width = max(_BAND, 2.0 / n)
        probs = [p for b in boundaries for p in (max(b - width, 0.0), min(b + width, 1.0))]
        of_class = F.when(F.col(label).eqNullSafe(F.lit(c)), F.col("__h1"))
        sketches.append(F.percentile_approx(of_class, probs, BAND_ACCURACY).alias(f"q{i}"))
    lo_hi = dict(zip(counts, hashed.agg(*sketches).first())) if counts else {}
    # Band j of a class: lo_j <= h1 <= hi_j.
    band_expr = F.lit(-1)
    out_bucket = F.lit(0)
    for j in range(len(boundaries)):
        lo = _lookup({c: lo_hi[c][2 * j] for c in counts}, F.col(label), "bigint")
        hi = _lookup({c: lo_hi[c][2 * j + 1] for c in counts}, F.col(label), "bigint")
        band_expr = F.when((F.col("__h1") >= lo) & (F.col("__h1") <= hi), F.lit(j)).otherwise(band_expr)
        out_bucket = out_bucket + F.when(F.col("__h1") > hi, 1).otherwise(0)
    hashed = hashed.withColumn("__band", band_expr)
    # Rows below each band, per class and band, from one aggregate.
    below = {}
    aggs = []
    for j in range(len(boundaries)):
        lo = _lookup({c: lo_hi[c][2 * j] for c in counts}, F.col(label), "bigint")
        aggs.append(F.count_if(F.col("__h1") < lo).alias(f"b{j}"))
    for r in hashed.groupBy(label).agg(*aggs).collect():
        for j in range(len(boundaries)):
            below[(r[label], j)] = r[f"b{j}"]
    outside = hashed.where(F.col("__band") == -1).withColumn(bucket_col, out_bucket)
    ranked = hashed.where(F.col("__band") != -1).withColumn(
        "__rank", F.row_number().over(Window.partitionBy(label, "__band").orderBy("__h1", "__h2")))
    # A row's rank in its class: the rows below its bracket and its place in it.
    # Brackets of small classes may overlap, so every cut is compared.
    rank = F.lit(None).cast("bigint")
    for j in range(len(boundaries)):
        before = _lookup({c: below.get((c, j), 0) for c in counts}, F.col(label), "bigint")
        rank = F.when(F.col("__band") == j, F.col("__rank") + before).otherwise(rank)
    ranked = ranked.withColumn("__rank", rank)
    band_bucket = F.lit(0)
    for cut in cuts:
        band_bucket = band_bucket + F.when(F.col("__rank") > _lookup(cut, F.col(label), "bigint"), 1).otherwise(0)
    ranked = ranked.withColumn(bucket_col, band_bucket)
    cols = df.columns + [bucket_col]
    return outside.select(*cols).unionByName(ranked.select(*cols)).withColumn(bucket_col, F.col(bucket_col).cast("int"))


def middle_values(df: DataFrame, columns) -> dict[str, tuple[float, float] | None]:
    """The two middle values of each numeric column over its non-NULL values
    (the same one twice for an odd count), exact at any size.

    Only the values inside each column's bracket are grouped and ranked, one
    small window per column.
    """
    columns = list(columns)
    if not columns:
        return {}
    values = df.selectExpr(*[f"DOUBLE({quoted(c)}) AS v{i}" for i, c in enumerate(columns)])
    n, lo, hi = {}, {}, {}
    probs = f"array({max(0.5 - _BAND, 0.0)}D, {min(0.5 + _BAND, 1.0)}D)"
    # Sketches are built a batch of columns at a time, which bounds a task's
    # sketch memory whatever the number of features.
    for start in range(0, len(columns), SKETCH_BATCH):
        batch = range(start, min(start + SKETCH_BATCH, len(columns)))
        row = values.selectExpr(*[f"count(v{i}) AS n{i}" for i in batch],
                                *[f"percentile_approx(v{i}, {probs}, {BAND_ACCURACY}) AS q{i}" for i in batch]).first()
        n.update({i: row[f"n{i}"] for i in batch})
        lo.update({i: sql_double(row[f"q{i}"][0]) for i in batch if n[i]})
        hi.update({i: sql_double(row[f"q{i}"][1]) for i in batch if n[i]})
    if not lo:
        return dict.fromkeys(columns)
    # Each value meets its own column's bracket only, in the row it stands in.
    below = values.selectExpr(*[f"count_if(v{i} < {lo[i]}) AS b{i}" for i in lo]).first()
    inside = ", ".join(f"IF(v{i} BETWEEN {lo[i]} AND {hi[i]}, struct({i} AS k, v{i} AS v), NULL)" for i in lo)
    counts = values.selectExpr(f"explode(array({inside})) AS kv").where("kv IS NOT NULL").groupBy("kv.k", "kv.v").count()
    # The ranks of the two middle values inside each bracket, by the column's number.
    first, second = (", ".join(f"{middle(n[i]) - below[f'b{i}'] if i in lo else 0}L" for i in range(len(columns)))
                     for middle in (lambda count: (count + 1) // 2, lambda count: count // 2 + 1))
    ranked = counts.selectExpr("k", "v", "sum(count) OVER (PARTITION BY k ORDER BY v ROWS UNBOUNDED PRECEDING) AS upto")
    rows = ranked.groupBy("k").agg(F.expr(f"min(IF(upto >= array({first})[k], v, NULL)) AS a"),
                                   F.expr(f"min(IF(upto >= array({second})[k], v, NULL)) AS b")).collect()
    found = {columns[row.k]: (row.a, row.b) for row in rows}
    return {c: found.get(c) for c in columns}


def exact_medians(df: DataFrame, columns) -> dict[str, float | None]:
    """Exact median of each numeric column over its non-NULL values, the mean
    of the two middle values for an even count."""
    return {c: sum(pair) / 2.0 if pair else None for c, pair in middle_values(df, columns).items()}
