"""New export files cost what they hold; late ones still give the tables of a full refresh."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from receiptlake.operators import normalize as N
from receiptlake.plans import incremental as I
from receiptlake.plans import load as L
from receiptlake.sources import read_exports
from receiptlake.sources.store import TableStore
from tests.conftest import write_exports


def _line(day: int, number: int, oid: str | None, state: str = "TX", modified: int = 0):
    """A made-up line of the export of one day; it serves as member and as receipt."""
    doc = {"_id": {"$oid": oid}, "state": state, "rewardsReceiptStatus": state, "modifyDate": {"$date": modified},
           "rewardsReceiptItemList": [{"barcode": state, "finalPrice": "1"}]}
    return (f"exports/x/2026-01-0{day}/shard-0000.jsonl", number, json.dumps(doc))


FIRST = [_line(2, 1, "a", "A2"), _line(2, 2, "b", "B2"), _line(2, 3, None), (_line(2, 4, "x")[0], 4, "{cut")]
NEXT = [_line(3, 1, "a", "A3"), _line(3, 2, "c", "C3"), _line(3, 3, None, "N3")]
LATE = [_line(1, 1, "b", "B1"), _line(1, 2, "d", "D1")]


def _rows(df):
    """Rows without landing ids, which differ between the tables that a test writes."""
    if "body" in df.columns:
        df = df.withColumn("body", F.regexp_replace("body", '"item_id":"[0-9]+', '"item_id":"'))
    return sorted((tuple(r) for r in df.drop("line_id", "item_id").collect()), key=repr)


def test_runs_write_only_new_rows(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    lines, written = [], []
    for day, new in enumerate((FIRST, NEXT, [], LATE)):
        lines = lines + new
        exports = read_exports(spark, write_exports(spark, f"{scratch_dir}/{day}", users=lines, receipts=lines))
        counts = {r.table_name: r.row_count for r in I.incremental_load(exports, store, buckets=2).collect()}
        written.append(store.latest())
        full = TableStore(spark, f"{scratch_dir}/full{day}")
        if new:
            L.full_refresh_load(exports, full, buckets=2)
            for table in ("users", "receipts", "items", "rejects", "dropped_items"):
                assert _rows(store.read(written[-1], table)) == _rows(full.read(full.latest(), table)), (day, table)
            assert counts == {t: full.counts(full.latest())[t] for t in counts}
    assert written[1] == written[2]  # no new file, no new version
    assert store.segments(written[1]) == written[:2]
    assert [r.user_id for r in spark.read.parquet(store.table_path(written[1], "users")).collect()] == ["c"]
    assert store.segments(written[3]) == [written[3]]


def test_receipt_versions_merge_into_stored_tables(spark, scratch_dir):
    old = [_line(1, 1, "a", "OLD", 5), _line(1, 2, "b", "ONLY", 5)]
    new = [_line(2, 1, "a", "NEW", 9), _line(2, 2, "a", "OLDEST", 1)]
    results = []
    for k, batches in enumerate(((old, new), (new, old))):
        store, seen = TableStore(spark, f"{scratch_dir}/current{k}"), []
        for b, batch in enumerate(batches):
            seen = seen + batch
            exports = read_exports(spark, write_exports(spark, f"{scratch_dir}/in{k}{b}", receipts=seen))
            run = I.merge_receipts(N.classified(exports, "receipts").drop("doc"), store, 2)
        assert I.merge_receipts(N.classified(exports, "receipts").drop("doc"), store, 2) == run
        assert {(r.receipt_id, r.status, r.versions) for r in I.merged_receipts(store, run).collect()} == {("a", "NEW", 3), ("b", "ONLY", 1)}
        results.append((_rows(store.read(run, "receipts")), _rows(store.read(run, "items"))))
    assert results[0] == results[1]
    assert [r[1] for r in results[0][1]] == ["NEW", "ONLY"]
