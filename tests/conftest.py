"""Shared fixtures: one local Spark session, the test data folders, and a DuckDB view set."""

from __future__ import annotations

import functools
import os
import tempfile

import duckdb
import pytest

from jobgrid.session import build_session

TABLES = ["postings", "posting_tags", "search_pages", "listing_pages", "detail_pages", "run_log",
          "skill_rules"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="jobgrid-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """A copy of the tables with nulls, repeated rows and repeated keys, beside the sf folders."""
    return os.path.join(data_root(), "odd")


@functools.lru_cache(maxsize=None)
def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """One DuckDB connection per data folder, with every table as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    import math

    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()),
                  key=lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r))


def sql_rows(con, sql) -> list:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()),
                  key=lambda r: tuple((0, "") if v is None else (1, str(v)) for v in r))
