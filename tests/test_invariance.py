"""Results do not depend on partitioning, split size or the session time zone."""

from __future__ import annotations

from receiptlake.operators import normalize as N
from receiptlake.plans import reports as R
from receiptlake.sources import read_exports
from receiptlake.sources.store import TableStore
from receiptlake.plans import load as L
from receiptlake import schemas


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _snapshot(spark, source, store_root):
    exports = read_exports(spark, source)
    store = TableStore(spark, store_root)
    L.full_refresh_load(exports, store)
    run = store.latest()
    t = R.LoadedTables(**{name: store.read(run, name) for name in schemas.TABLES})
    return {
        "users": _rows(N.normalize_users(exports)),
        "items": _rows(N.normalize_items(exports)),
        "receipts_table": _rows(t.receipts),
        "top": _rows(R.top_brands_by_receipts(t)),
        "spend": _rows(R.brand_totals_known_users(t)),
        "status": _rows(R.status_summary(t)),
        "mom": _rows(R.brand_rank_month_over_month(t)),
    }


def test_results_ignore_partitioning_and_time_zone(spark, data_dir, scratch_dir):
    source = f"{data_dir}/odd"
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes", "spark.sql.session.timeZone"]
    before = {k: spark.conf.get(k) for k in keys}
    try:
        base = _snapshot(spark, source, f"{scratch_dir}/a")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        other = _snapshot(spark, source, f"{scratch_dir}/b")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for name in base:
        assert base[name] == other[name], name
