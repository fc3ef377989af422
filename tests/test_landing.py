"""Landing raw JSON-lines files: every line kept, numbered within its file."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.operators import normalize as N
from receiptlake.plans import load as L
from receiptlake.sources import land_jsonl, read_exports
from receiptlake.sources.exports import ExportLines, classify_lines
from receiptlake.sources.store import TableStore
from tests import rules_model as M
from tests.conftest import write_exports
from tests.test_normalize import USERS


def test_lines_keep_file_and_number_across_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "exports")
    os.makedirs(folder)
    # Made-up export files: member documents, a blank line and a cut-off line.
    files = {}
    for f in range(3):
        lines = [USERS[(i + f) % len(USERS)] for i in range(400)] + ["", '{"_id":{"$oid":"cut"']
        files[f"shard-{f:04d}.jsonl"] = lines
        with open(os.path.join(folder, f"shard-{f:04d}.jsonl"), "w") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        landed = land_jsonl(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(landed) == sum(len(v) for v in files.values())
    assert len({r.line_id for r in landed}) == len(landed)
    for r in landed:
        name = os.path.basename(r.export_file)
        assert r.body == files[name][r.line_no - 1]


def test_landed_lines_classify_like_the_model(spark, scratch_dir):
    path = os.path.join(scratch_dir, "users.jsonl")
    with open(path, "w") as out:
        out.write("\n".join(USERS) + "\n")
    lines = land_jsonl(spark, path)
    got = {r.line_no: r.parse_status for r in classify_lines(lines, "users").select("line_no", "parse_status").collect()}
    assert got == {i + 1: M.parse(b)[0] for i, b in enumerate(USERS)}
    empty = lines.where(F.lit(False))
    users = N.normalize_users(ExportLines(users=lines, brands=empty, receipts=empty))
    assert {r.user_id for r in users.collect()} == {"u1", "u2", "u3"}


@pytest.fixture()
def one_row_group(spark, scratch_dir):
    """Made-up receipts in a table whose only row group lies in one of many splits of its file."""
    bodies = [f'{{"_id":{{"$oid":"r{i}"}},"userId":"u{i % 7}"}}' for i in range(2000)]
    write_exports(spark, scratch_dir, receipts=bodies)
    for table in schemas.EXPORT_TABLES.values():
        spark.read.parquet(f"{scratch_dir}/{table}.parquet").coalesce(1).write.parquet(f"{scratch_dir}/one/{table}.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    yield f"{scratch_dir}/one"
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_one_row_group_are_dealt_to_many_tasks(spark, one_row_group):
    tasks = read_exports(spark, one_row_group).receipts.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2000
    assert max(r["count"] for r in tasks) < 500


def test_a_load_parses_one_row_group_in_many_tasks(spark, scratch_dir, one_row_group):
    store = TableStore(spark, f"{scratch_dir}/store")
    lines = L.write_lines(read_exports(spark, one_row_group), store, "run")["receipts"]
    written = lines.where("parse_status = 'ok'").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in written) == 2000
    assert max(r["count"] for r in written) < 500
