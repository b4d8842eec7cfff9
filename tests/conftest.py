import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from userlens.session import build_session, shared_dir

TABLES = ["profile_messages", "api_responses", "profile_documents", "erasure_requests",
          "world_countries"]


def data_dir(scale: str = "sf0.01") -> str:
    """A folder of the test tables, under the TEST_DATA_DIR environment variable."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", "userlens-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture()
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="userlens-test-")


def duckdb_rows(sql: str, folder: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(df, sql: str, folder: str):
    got = as_bag(df.collect())
    want = as_bag(duckdb_rows(sql, folder))
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
