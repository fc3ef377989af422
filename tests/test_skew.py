"""Hot keys: one member with a third of all receipts, one id on a third of all member lines."""

from __future__ import annotations

import json
import re

from receiptlake import schemas
from receiptlake.operators import normalize as N
from receiptlake.plans import load as L
from receiptlake.plans import reports as R
from receiptlake.sources import read_exports
from receiptlake.sources.store import TableStore
from tests.conftest import write_exports


def _doc(**kw):
    return json.dumps(kw, separators=(",", ":"))


def _build(spark, folder):
    # Made-up members, brands and receipts; "hot" owns a third of the receipts and lines.
    users = [_doc(_id={"$oid": f"u{i}"}, state="WI", createdDate={"$date": 1700000000000 + i}) for i in range(60)]
    users += [_doc(_id={"$oid": "hot"}, state=f"S{i % 7}") for i in range(30)]
    brands = [_doc(_id={"$oid": f"b{i}"}, barcode=f"{i:012d}", name=f"Brand {i % 5}") for i in range(10)]
    receipts = []
    for r in range(300):
        owner = "hot" if r % 3 == 0 else f"u{r % 60}"
        items = [{"barcode": f"{(r + k) % 12:012d}", "finalPrice": "1.25", "quantityPurchased": 1 + k % 2} for k in range(3)]
        receipts.append(
            _doc(_id={"$oid": f"r{r}"}, userId=owner, rewardsReceiptStatus="FINISHED",
                 dateScanned={"$date": 1735700000000 + r * 86400000}, rewardsReceiptItemList=items)
        )
    return write_exports(spark, folder, users, brands, receipts)


def _exchange_inputs(plan: str, key: str) -> list[str]:
    """The operator right below each exchange that hashes on ``key`` alone."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if re.search(rf"Exchange hashpartitioning\({key}#\d+, ", line) and i + 1 < len(lines):
            found.append(lines[i + 1])
    return found


def test_hot_member_and_hot_id(spark, scratch_dir):
    source = _build(spark, f"{scratch_dir}/landing")
    exports = read_exports(spark, source)
    users = N.normalize_users(exports).collect()
    assert len(users) == 61
    assert [u.state for u in users if u.user_id == "hot"] == ["S0"]

    store = TableStore(spark, f"{scratch_dir}/store")
    L.full_refresh_load(exports, store)
    run = store.latest()
    t = R.LoadedTables(**{n: store.read(run, n) for n in schemas.TABLES})
    summary = {r.user_id: r for r in R.user_receipt_summary(t).collect()}
    assert summary["hot"].receipt_count == 100 and summary["hot"].item_units == 100 * (1 + 2 + 1)

    plan = R.user_receipt_summary(t)._jdf.queryExecution().executedPlan().toString()
    below = _exchange_inputs(plan, "user_id")
    assert any("partial_count" in line for line in below)
    assert all("partial_" in line for line in below if "Aggregate" in line)
    dedup = N.normalize_users(exports)._jdf.queryExecution().executedPlan().toString()
    assert any("partial_min" in line for line in _exchange_inputs(dedup, "user_id"))


def test_salted_brand_join_equals_broadcast(spark, scratch_dir):
    from receiptlake.operators.brand_lines import item_brands

    source = _build(spark, f"{scratch_dir}/landing2")
    store = TableStore(spark, f"{scratch_dir}/store2")
    L.full_refresh_load(read_exports(spark, source), store)
    run = store.latest()
    items, brands = store.read(run, "items"), store.read(run, "brands")
    cols = ("item_id", "receipt_id", "final_price")
    broadcast = item_brands(items, brands, cols)
    salted = item_brands(items, brands, cols, limit=0, salts=7)
    rows = lambda df: sorted(tuple(r) for r in df.select("item_id", "barcode", "name", "final_price").collect())
    assert rows(salted) == rows(broadcast)
    plan = salted._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, \(\(barcode#\d+ = barcode#\d+\) AND \(_salt#\d+ = _salt#\d+\)\)", plan)
    assert "CartesianProduct" not in plan and "Join Cross" not in plan
