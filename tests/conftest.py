"""Shared fixtures: one local session per test run and the test-data folders."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lineflow-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("lineflow-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(sql: str, data_dir: str) -> list[tuple]:
    """Run SQL in DuckDB with every table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canon(value):
    import datetime as dt

    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def multiset(rows) -> list:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")


def has_python_nodes(df) -> bool:
    text = plan_text(df)
    return any(node in text for node in PYTHON_NODES)


def write_tables(folder: str, tables: dict[str, tuple[list[dict], dict]]) -> str:
    """Write small tables as ``folder/<name>.parquet`` files, each from rows and an Arrow schema."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    for name, (records, schema) in tables.items():
        table = pa.Table.from_pylist(records, schema=pa.schema(list(schema.items())))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def line_table(lines: list[tuple[str, str]]) -> tuple[list[dict], dict]:
    """A text-lines table from (path, line) pairs; line_no follows list order."""
    import pyarrow as pa

    records = [{"path": p, "line_no": i + 1, "line": s} for i, (p, s) in enumerate(lines)]
    return records, {"path": pa.string(), "line_no": pa.int64(), "line": pa.string()}
