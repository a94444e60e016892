"""Shared fixtures: one local Spark session, the test tables folder and a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from eventflow.session import RECOMMENDED_CONF

TABLES = ["click_feed", "purchase_feed", "sensor_lines", "text_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="eventflow-test-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(hasattr(v, "year") and hasattr(v, "month") for v in s.dropna()[:5]):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else v)
    out = out.sort_values(list(out.columns), na_position="first", key=lambda col: col.map(repr) if col.dtype == object else col)
    return out.reset_index(drop=True)


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    a = normalise(spark_df.toPandas())
    b = normalise(duck_df[list(spark_df.columns)])
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    pd.testing.assert_frame_equal(a, b, check_dtype=False, rtol=rel, check_exact=False)
