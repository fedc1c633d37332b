"""Shared fixtures: one local Spark session, a scratch checkpoint folder, the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from millrace.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="millrace-tests", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if hasattr(value, "as_tuple"):
        return round(float(value), 6)
    return value


def as_rows(rows, skip: set[str] | None = None, columns: list[str] | None = None):
    """Order-insensitive comparable form of rows (Spark Rows or tuples)."""
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict()
            keys = [k for k in (columns or list(d)) if k not in (skip or set())]
            out.append(tuple(normalise(d[k]) for k in keys))
        else:
            out.append(tuple(normalise(v) for v in r))
    return sorted(out, key=repr)


def duck_rows(folder: str, sql: str, skip: set[str] | None = None):
    import duckdb
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    keep = [i for i, c in enumerate(cols) if c not in (skip or set())]
    return [c for c in cols if c not in (skip or set())], sorted(
        (tuple(normalise(r[i]) for i in keep) for r in rel.fetchall()), key=repr)
