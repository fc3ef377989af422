"""Full refresh, the table store, validation jobs and plan properties."""

from __future__ import annotations

import pytest

from receiptlake import jobs, schemas
from receiptlake.plans import load as L
from receiptlake.sources import read_exports
from receiptlake.sources.store import TableStore
from tests.conftest import write_exports
from tests.test_normalize import BRANDS, RECEIPTS, USERS


def _table_rows(store, run_id, table):
    return sorted((tuple(r) for r in store.read(run_id, table).collect()), key=repr)


def test_rerun_writes_identical_tables(spark, data_dir, scratch_dir):
    exports = read_exports(spark, f"{data_dir}/sf0.001")
    store = TableStore(spark, f"{scratch_dir}/store")
    first = {r.table_name: r.row_count for r in L.full_refresh_load(exports, store).collect()}
    run_a = store.latest()
    L.full_refresh_load(exports, store)
    run_b = store.latest()
    assert run_a != run_b
    for table in (*schemas.TABLES, "rejects"):
        assert _table_rows(store, run_a, table) == _table_rows(store, run_b, table)
    for table, n in first.items():
        assert store.read(run_a, table).count() == n
        assert store.read(run_a, table).columns == schemas.TABLES[table].fieldNames()
    items = store.read(run_a, "items")
    assert items.select("item_id").distinct().count() == items.count()
    receipts = store.read(run_a, "receipts")
    assert receipts.select("receipt_id").distinct().count() == receipts.count()


def test_fail_mode_keeps_previous_tables(spark, scratch_dir):
    good = write_exports(spark, f"{scratch_dir}/good", USERS[:3], BRANDS[:3], RECEIPTS[:2])
    store = TableStore(spark, f"{scratch_dir}/store")
    L.full_refresh_load(read_exports(spark, good), store, on_violation="fail")
    before = store.latest()
    # Made-up bad input: a blank line and a state longer than its limit.
    bad = write_exports(
        spark, f"{scratch_dir}/bad", ['{"_id":{"$oid":"x1"},"state":"Unknown-Region"}', ""], BRANDS, RECEIPTS
    )
    with pytest.raises(L.LoadFailed):
        L.full_refresh_load(read_exports(spark, bad), store, on_violation="fail")
    assert store.latest() == before
    L.full_refresh_load(read_exports(spark, bad), store, on_violation="quarantine")
    after = store.latest()
    assert after != before
    rejects = store.read(after, "rejects")
    assert rejects.where("reason = 'constraint' and collection = 'users'").count() == 1
    assert store.read(after, "users").count() == 0


def test_reconciliation_accounts_for_every_input(spark, data_dir):
    exports = read_exports(spark, f"{data_dir}/odd")
    recon = {r.table_name: r for r in L.load_reconciliation(exports).collect()}
    assert set(recon) == {"users", "brands", "receipts", "items"}
    for r in recon.values():
        assert r.input_count == r.rejected + r.duplicates + r.quarantined + r.loaded
    lines = {c: exports.of(c).count() for c in schemas.COLLECTIONS}
    for c in schemas.COLLECTIONS:
        assert recon[c].input_count == lines[c]


def test_validation_jobs(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    assert jobs.validate_columns(spark, source).count() == 0
    cols = jobs.list_table_columns(spark, source).collect()
    assert len(cols) == 35
    types = {(r.table_name, r.column_name): r.data_type for r in cols}
    assert types[("receipts", "total_spent")] == "double"
    assert types[("items", "quantity_purchased")] == "int"
    assert types[("users", "created_date")] == "date"
    status = {r.query: r.status for r in jobs.validate_queries(spark, source).collect()}
    assert status == {
        "top_brand_names_by_receipts": "rows",
        "monthly_brand_ranks": "rows",
        "avg_spend_by_status": "rows",
        "items_by_status": "rows",
        "top_brand_by_spend": "rows",
    }


def test_validate_columns_reports_missing(spark):
    users = spark.createDataFrame([("u1", "WI")], "user_id string, state string")
    missing = jobs.V.validate_columns(spark, {"users": users, "brands": None, "receipts": None, "items": None})
    got = {(r.table_name, r.column_name) for r in missing.collect()}
    assert ("users", "role") in got and ("users", "user_id") not in got
    assert sum(1 for t, _ in got if t == "brands") == 8


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "top_brands_by_receipts",
        "monthly_brand_ranks",
        "top_brand_by_spend",
        "brand_rank_month_over_month",
        "user_receipt_summary",
        "orphan_keys",
        "status_summary",
    ],
)
def test_report_plans_stay_in_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_brand_join_is_broadcast_after_size_check(spark, data_dir):
    plan = _plan(jobs.top_brands_by_receipts(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_jdbc_column_types_follow_declared_limits():
    from receiptlake.sources.jdbc import column_types

    from pyspark.sql.types import StructType

    assert column_types("users").startswith("user_id VARCHAR(50), state VARCHAR(10)")
    for table, schema in schemas.TABLES.items():
        # Spark parses this text itself and accepts only types it knows.
        parsed = StructType.fromDDL(column_types(table)).fieldNames() if column_types(table) else []
        assert set(parsed) == set(schemas.MAX_LENGTHS[table]) & set(schema.fieldNames())


def test_load_outputs_equal_direct_computation(spark, data_dir):
    from receiptlake.operators import normalize as N
    from receiptlake.operators import profiling as P

    source = f"{data_dir}/odd"
    exports = read_exports(spark, source)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(jobs.load_reconciliation(spark, source)) == rows(L.load_reconciliation(exports))
    assert rows(jobs.export_file_audit(spark, source)) == rows(P.export_file_audit(exports))
    assert rows(jobs.record_rejects(spark, source)) == rows(N.record_rejects(exports))
    assert rows(jobs.dropped_items(spark, source)) == rows(N.dropped_items(exports))
    assert rows(jobs.check_constraints(spark, source)) == rows(L.check_constraints(exports))
    assert rows(jobs.duplicate_ids(spark, source)) == rows(P.duplicate_ids(exports))
    assert rows(jobs.normalize_users(spark, source)) == rows(N.normalize_users(exports))
    assert rows(jobs.normalize_items(spark, source)) == rows(N.normalize_items(exports))

    from receiptlake.plans import incremental as I
    from receiptlake.sources import scan_export_lines

    assert rows(jobs.upsert_receipts_latest(spark, source)) == rows(I.latest_receipts(I.upsert_receipts_latest(exports)))
    assert rows(jobs.scan_export_lines(spark, source)) == rows(scan_export_lines(exports))


def test_empty_exports_give_empty_typed_tables(spark, scratch_dir):
    empty = write_exports(spark, f"{scratch_dir}/empty", [], [], [])
    store = TableStore(spark, f"{scratch_dir}/store")
    counts = {r.table_name: r.row_count for r in L.full_refresh_load(read_exports(spark, empty), store).collect()}
    assert counts == {"users": 0, "brands": 0, "receipts": 0, "items": 0}
    run = store.latest()
    for table, schema in schemas.TABLES.items():
        df = store.read(run, table)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_items_of_quarantined_receipts_are_rejected_with_them(spark, scratch_dir):
    # Made-up receipts: a status longer than its limit, and a good one.
    long_status = "X" * 400
    receipts = [
        '{"_id":{"$oid":"q1"},"rewardsReceiptStatus":"%s","userId":"%s","rewardsReceiptItemList":[{"barcode":"1"},{"barcode":"2"}]}' % (long_status, long_status),
        RECEIPTS[0],
    ]
    source = write_exports(spark, f"{scratch_dir}/in", USERS[:1], BRANDS[:1], receipts)
    store = TableStore(spark, f"{scratch_dir}/store")
    L.full_refresh_load(read_exports(spark, source), store)
    run = store.latest()
    quarantined = {r.table_name: r.quarantined for r in store.read(run, "reconciliation").collect()}
    rejected = store.read(run, "rejects").where("reason = 'constraint'").groupBy("collection").count()
    assert {r["collection"]: r["count"] for r in rejected.collect()} == {"receipts": 1, "items": 2}
    assert quarantined["receipts"] == 1 and quarantined["items"] == 2


def test_fail_mode_stops_at_repeated_receipt_ids_and_leaves_no_tables(spark, scratch_dir):
    import os

    source = write_exports(spark, f"{scratch_dir}/in", USERS[:1], BRANDS[:1], [RECEIPTS[0], RECEIPTS[0]])
    store = TableStore(spark, f"{scratch_dir}/store")
    with pytest.raises(L.LoadFailed, match="duplicate_key"):
        L.full_refresh_load(read_exports(spark, source), store, on_violation="fail")
    assert store.latest() is None
    assert not [f for _, _, files in os.walk(f"{scratch_dir}/store") for f in files]
