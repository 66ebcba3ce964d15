"""Shared fixtures: one local Spark session and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR, such as 'sf0.01' or 'odd'."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("comptoir-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="comptoir-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for the files one test writes."""
    return tempfile.mkdtemp(prefix="comptoir-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows, columns=None) -> Counter:
    """Rows as a multiset of normalised tuples, optionally keeping only ``columns``."""
    bag = Counter()
    for row in rows:
        record = row.asDict() if hasattr(row, "asDict") else row
        values = [record[c] for c in columns] if columns else list(record.values())
        bag[tuple(normalise(v) for v in values)] += 1
    return bag


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[dict]:
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return [dict(zip(names, row)) for row in cursor.fetchall()]


def assert_same_rows(spark_df, con, sql, skip=()):
    """The Spark result and the SQL result hold the same rows, column names and order aside."""
    expected = duck_rows(con, sql)
    columns = [c for c in spark_df.columns if c not in skip]
    if expected:
        assert sorted(columns) == sorted(c for c in expected[0] if c not in skip)
    got = as_bag(spark_df.collect(), columns)
    want = as_bag(expected, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
