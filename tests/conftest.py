"""Shared fixtures: one local Spark session, the sample data folders and a DuckDB checker."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from slotwise.session import local_session

WAREHOUSE_TABLES = (
    "skus",
    "zones",
    "locations",
    "inventory",
    "outbound_orders",
    "order_lines",
    "layout_proposals",
    "inventory_uploads",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="slotwise-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotwise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per warehouse table in `folder`."""
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        return v.date()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Spark result equals the expected rows as a multiset, floats within tolerance."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    g = sorted(rows_of(got, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{c}: {x} vs {y} in {a} / {b}"
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} vs {y} in {a} / {b}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {a} / {b}"
