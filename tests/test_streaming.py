"""Streaming ingestion: files arriving in waves, restarts from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.operators import normalize as N
from receiptlake.plans import load as L
from receiptlake.plans import reports as R
from receiptlake.sources import read_exports
from receiptlake.sources.store import TableStore
from receiptlake.streaming import ingest as S


def _split_landing(spark, source, collection, folder):
    """Rewrite one landing table as one Parquet file per export file; returns the file names in order."""
    lines = spark.read.parquet(f"{source}/{schemas.EXPORT_TABLES[collection]}.parquet")
    files = [r.export_file for r in lines.select("export_file").distinct().orderBy("export_file").collect()]
    return lines, files


def _write_wave(lines, files, target):
    part = lines.where(F.col("export_file").isin(files))
    part.coalesce(1).write.mode("append").parquet(target)


@pytest.fixture(scope="module")
def waves(spark, data_dir, tmp_path_factory):
    source = f"{data_dir}/sf0.001"
    root = str(tmp_path_factory.mktemp("stream"))
    out = {}
    for collection in ("users", "receipts"):
        lines, files = _split_landing(spark, source, collection, root)
        half = len(files) // 2
        out[collection] = (lines, files[:half], files[half:], f"{root}/{collection}_landing")
    return source, root, out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_receipt_stream_restarts_without_loss_or_repeat(spark, waves):
    source, root, out = waves
    lines, first, second, landing = out["receipts"]
    sink = f"{root}/receipt_sink"
    _write_wave(lines, first, landing)
    S.ingest_receipts(spark, landing, sink, files_per_batch=1)
    _write_wave(lines, second, landing)
    S.ingest_receipts(spark, landing, sink, files_per_batch=1)
    S.ingest_receipts(spark, landing, sink, files_per_batch=1)
    expected = N.normalize_receipts(read_exports(spark, source))
    assert _rows(S.receipts_result(spark, sink)) == _rows(expected)


def test_user_stream_keeps_first_line_per_id(spark, waves):
    source, root, out = waves
    lines, first, second, landing = out["users"]
    sink = f"{root}/user_sink"
    _write_wave(lines, first, landing)
    S.ingest_users(spark, landing, sink, files_per_batch=2)
    _write_wave(lines, second, landing)
    S.ingest_users(spark, landing, sink, files_per_batch=2)
    expected = N.normalize_users(read_exports(spark, source))
    assert _rows(S.users_result(spark, sink)) == _rows(expected)


def test_lines_that_arrive_late_win_if_they_come_first(spark, waves, scratch_dir):
    source, root, out = waves
    exports = read_exports(spark, source)
    landings = {}
    for collection in ("users", "receipts"):
        lines, first, second, _ = out[collection]
        landings[collection] = [(lines, second), (lines, first)]
    brands = N.normalize_brands(exports)
    runs = {
        "users": lambda c: S.ingest_users(spark, f"{scratch_dir}/{c}", f"{scratch_dir}/out"),
        "receipts": lambda c: (
            S.ingest_bad_items(spark, f"{scratch_dir}/{c}", f"{scratch_dir}/out"),
            S.ingest_brand_receipts(spark, f"{scratch_dir}/{c}", brands, f"{scratch_dir}/out"),
        ),
    }
    for collection, waves_of in landings.items():
        for lines, files in waves_of:  # the later files come first
            _write_wave(lines, files, f"{scratch_dir}/{collection}")
            runs[collection](collection)
    store = TableStore(spark, f"{scratch_dir}/store")
    L.full_refresh_load(exports, store)
    t = R.LoadedTables(**{name: store.read(store.latest(), name) for name in schemas.TABLES})
    assert _rows(S.users_result(spark, f"{scratch_dir}/out")) == _rows(N.normalize_users(exports))
    assert _rows(S.bad_items_result(spark, f"{scratch_dir}/out")) == _rows(R.bad_items_per_receipt(t))
    assert _rows(S.brand_receipts_result(spark, f"{scratch_dir}/out")) == _rows(R.brand_monthly_receipts(t))


def test_receipt_quality_and_brand_streams_match_batch(spark, waves, scratch_dir):
    source, root, out = waves
    lines, first, second, landing = out["receipts"]
    exports = read_exports(spark, source)
    store = TableStore(spark, f"{scratch_dir}/store")
    L.full_refresh_load(exports, store)
    run = store.latest()
    t = R.LoadedTables(**{name: store.read(run, name) for name in schemas.TABLES})
    bad_sink, brand_sink = f"{scratch_dir}/bad", f"{scratch_dir}/brand"
    S.ingest_bad_items(spark, landing, bad_sink, files_per_batch=3)
    S.ingest_brand_receipts(spark, landing, t.brands, brand_sink, files_per_batch=3)
    assert _rows(S.bad_items_result(spark, bad_sink)) == _rows(R.bad_items_per_receipt(t))
    assert _rows(S.brand_receipts_result(spark, brand_sink)) == _rows(R.brand_monthly_receipts(t))


def test_user_stream_on_odd_tables_keeps_one_null_id(spark, data_dir, scratch_dir):
    source = f"{data_dir}/odd"
    sink = f"{scratch_dir}/odd_users"
    S.ingest_users(spark, f"{source}/user_exports.parquet", sink)
    got = _rows(S.users_result(spark, sink))
    assert got == _rows(N.normalize_users(read_exports(spark, source)))
    assert sum(1 for r in got if r[0] is None) <= 1


def test_a_batch_of_one_row_group_is_parsed_by_many_tasks(spark, waves, tmp_path):
    lines = waves[2]["receipts"][0]
    landing, sink = f"{tmp_path}/landing", f"{tmp_path}/sink"
    lines.coalesce(1).write.parquet(landing)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        S.ingest_receipts(spark, landing, sink)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    written = spark.read.parquet(f"{sink}/receipts").groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in written) < sum(r["count"] for r in written) / 2
