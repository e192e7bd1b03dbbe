"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "transfers",
    "dayend_balance",
    "kyc",
    "train_labels",
    "scoring_accounts",
    "model_predictions",
    "submitted_scores",
    "offer_catalog",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _canon(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in r) for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in r)

    return sorted(rows, key=key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = _rows(actual), _rows(expected)
    for i, (a, e) in enumerate(zip(a_rows, e_rows)):
        for col, x, y in zip(actual.columns, a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (i, col, a, e)
                elif math.isinf(x) or math.isinf(y):
                    assert x == y, (i, col, a, e)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (i, col, a, e)
            else:
                assert x == y, (i, col, a, e)
