"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import datetime, timezone

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from vigilo.session import build_session

    s = build_session("local[8]", app_name="vigilo-tests", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                      extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


TABLES = ("play_inference", "play_baseline", "model_versions", "monitors", "alert_rules", "feature_revisions", "distance_inference")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def norm(v, places: int = 7):
    """Comparable form of a value: timestamps as UTC epoch microseconds, floats rounded."""
    if v is None:
        return None
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return int(round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if hasattr(v, "item"):
        return norm(v.item(), places)
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def close(x, y, rel: float = 1e-9) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def rows_equal(got, want, places: int = 6, rel: float = 1e-9):
    """Same multiset of rows; floats equal within ``rel`` (rows sorted on rounded values)."""
    a = sorted(([norm(x, 15) for x in r] for r in got), key=lambda r: sort_key([norm(x, places) for x in r]))
    b = sorted(([norm(x, 15) for x in r] for r in want), key=lambda r: sort_key([norm(x, places) for x in r]))
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(close(u, v, rel) for u, v in zip(x, y)), f"{x} != {y}"


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
