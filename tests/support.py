"""Helpers shared by the tests: DuckDB runs of the expected-result SQL and tolerant frame comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("households", "persons", "vehicles", "trips",
          "energy_co2_electricity", "energy_co2_transport", "energy_generation")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def duckdb_tables_frame(sql: str, tables: dict[str, pd.DataFrame]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for name, frame in tables.items():
        con.register(f"_{name}", frame)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _rows(frame: pd.DataFrame, columns):
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns and the same multiset of rows, numbers compared with tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if va is None or ve is None:
                assert va is None and ve is None, (c, ra, re_)
            elif isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
