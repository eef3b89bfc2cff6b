"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("stat_feed", "owners", "league_seasons", "stat_catalog", "category_rules")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6e}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def assert_same_rows(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(duck_pdf.columns), (cols, list(duck_pdf.columns))
    a = sorted(rows_of(spark_pdf, cols), key=_key)
    b = sorted(rows_of(duck_pdf, cols), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x == y, (c, ra, rb)
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
