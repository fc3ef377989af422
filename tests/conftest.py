"""Shared fixtures: one local Spark session and helpers that build landing tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from receiptlake import schemas
from receiptlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tests-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="receiptlake-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="case-", dir="/tmp")


def write_exports(spark, folder: str, users=(), brands=(), receipts=()) -> str:
    """Write three landing tables from lists of line bodies; one export file per collection.

    A body may also be given as (export_file, line_no, body) to control source order.
    """
    stamp = dt.datetime(2026, 12, 31, 2, 0, 0)
    next_id = [1000]
    for collection, bodies in (("users", users), ("brands", brands), ("receipts", receipts)):
        rows = []
        for i, b in enumerate(bodies, start=1):
            if isinstance(b, tuple):
                export_file, line_no, body = b
            else:
                export_file, line_no, body = f"exports/{collection}/2026-12-31/shard-0000.jsonl", i, b
            next_id[0] += 1
            rows.append((next_id[0], export_file, line_no, stamp, body))
        df = spark.createDataFrame(rows, schemas.EXPORT_LINE_SCHEMA)
        df.write.mode("overwrite").parquet(f"{folder}/{schemas.EXPORT_TABLES[collection]}.parquet")
    return folder


def export_rows(spark, source_dir: str, collection: str):
    """(line_id, export_file, line_no, body) tuples of one landing table."""
    df = spark.read.parquet(f"{source_dir}/{schemas.EXPORT_TABLES[collection]}.parquet")
    return [tuple(r) for r in df.select("line_id", "export_file", "line_no", "body").collect()]
