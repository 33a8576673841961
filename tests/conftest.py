"""Shared fixtures: one local Spark session, the test-data folder and a
DuckDB comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from touchline.session import build_session, checkpoint_root, use_checkpoint_dir

TABLES = ["match_results", "match_lines", "match_updates", "match_sheets", "record_lines", "orders"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = build_session("touchline-tests", master="local[4]", shuffle_partitions=8)
    if not checkpoint_root(s, required=False):
        use_checkpoint_dir(s, tempfile.mkdtemp(prefix="touchline-ckpt-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, data_dir: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with the
    same column names."""
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert df.columns == cols, (df.columns, cols)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    got = rows_of(df)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
