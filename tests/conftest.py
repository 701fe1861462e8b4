"""Shared fixtures: one local Spark session and DuckDB runs of SQL statements.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("joinwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch(spark):
    """A fresh folder for files a test writes itself."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 12)
    return v


def rows_of(df) -> list:
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def oracle(sql: str, folder: str, tables: list[str]) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return sorted((_norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, sql: str, folder: str, tables: list[str]) -> None:
    got = rows_of(df)
    want = oracle(sql, folder, tables)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
