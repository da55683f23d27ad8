"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from lendsight import config


def duck_connection(raw_dir: str, tables=config.RAW_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        out = []
        for v in r:
            if v is None:
                out.append((2, 0.0, ""))
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                out.append((0, round(float(v), 6), ""))
            else:
                out.append((1, 0.0, str(v)))
        return tuple(out)

    return sorted(rows, key=key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def diff_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows; empty if equal."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}")
        return problems
    for i, (a, b) in enumerate(zip(_rows(spark_pdf), _rows(duck_pdf))):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: {a} != {b}")
            if len(problems) > 5:
                break
    return problems
