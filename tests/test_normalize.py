"""Normalisers on hand-written documents and, whole-table, against the Python model."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from receiptlake.operators import normalize as N
from receiptlake.sources import read_exports, scan_export_lines
from tests import rules_model as M
from tests.conftest import export_rows, write_exports

# Made-up member, brand and receipt documents exercising absent/null/wrong-type rules.
USERS = [
    '{"_id":{"$oid":"u1"},"state":"WI","role":"consumer","active":true,"createdDate":{"$date":1609459200000},"lastLogin":{"$date":1612137599999}}',
    '{"_id":{"$oid":"u1"},"state":"IL","role":"staff"}',
    '{"_id":{"$oid":"u2"},"createdDate":{"$date":0}}',
    '{"_id":{"$oid":"u3"},"role":null}',
    '{"_id":{"$oid":"u3"},"role":"consumer","active":null,"createdDate":{"$date":1577836800000}}',
    '{"_id":{"$oid":"u4"},"lastLogin":null}',
    "",
    '{"_id":{"$oid":"u5"}',
]
BRANDS = [
    '{"_id":{"$oid":"b1"},"barcode":"111","name":"Alpha","brandCode":"ALPHA","category":"Snacks","categoryCode":"SNACKS","topBrand":true,"cpg":{"$id":{"$oid":"c1"},"$ref":"makers"}}',
    '{"_id":{"$oid":"b2"},"barcode":"222","name":"Beta"}',
    '{"_id":{"$oid":"b3"},"barcode":"222","name":"Gamma"}',
    '{"_id":{"$oid":"b1"},"barcode":"999","name":"Later copy"}',
    '{"_id":{"$oid":"b4"},"barcode":"444","name":"Delta","cpg":null}',
]
RECEIPTS = [
    '{"_id":{"$oid":"r1"},"userId":"u1","rewardsReceiptStatus":"Accepted","totalSpent":"10.00","bonusPointsEarned":5,"purchaseDate":{"$date":1609459200000},"rewardsReceiptItemList":[{"barcode":"111","finalPrice":"2.00","quantityPurchased":2},{"barcode":"111","finalPrice":1},{"barcode":"222","finalPrice":"3.00","quantityPurchased":2.9}]}',
    '{"_id":{"$oid":"r2"},"userId":"u9","rewardsReceiptStatus":"REJECTED","totalSpent":4,"purchaseDate":{"$date":1612137600000},"rewardsReceiptItemList":[{"barcode":"111","finalPrice":"4.00"},{"description":"ITEM NOT FOUND"}]}',
    '{"_id":{"$oid":"r3"},"userId":"u2","rewardsReceiptStatus":"accepted","rewardsReceiptItemList":[{"barcode":"222","finalPrice":"1.00"},{"barcode":"111","finalPrice":"n/a"},{"barcode":"111","finalPrice":"50.00"}]}',
    '{"_id":{"$oid":"r4"},"userId":"u1","rewardsReceiptStatus":"FINISHED","rewardsReceiptItemList":null}',
    '{"_id":{"$oid":"r5"},"userId":"u1","totalSpent":null,"rewardsReceiptItemList":[{"barcode":"111"}]}',
    '{"userId":"u1","totalSpent":"1.00"}',
]


@pytest.fixture(scope="module")
def handmade(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("handmade"))
    write_exports(spark, folder, USERS, BRANDS, RECEIPTS)
    return read_exports(spark, folder)


def test_users_first_valid_line_wins(handmade):
    rows = {r.user_id: tuple(r) for r in N.normalize_users(handmade).collect()}
    assert rows == {
        "u1": ("u1", "WI", dt.date(2021, 1, 1), dt.date(2021, 1, 31), "CONSUMER", True),
        "u2": ("u2", None, None, None, "", False),
        "u3": ("u3", None, dt.date(2020, 1, 1), None, "CONSUMER", None),
    }


def test_brands_keep_shared_barcodes(handmade):
    rows = {r.brand_id: r for r in N.normalize_brands(handmade).collect()}
    assert set(rows) == {"b1", "b2", "b3"}
    assert rows["b1"].name == "Alpha" and rows["b1"].cpg_id == "c1" and rows["b1"].top_brand is True
    assert rows["b2"].barcode == rows["b3"].barcode == "222"
    assert rows["b2"].top_brand is False


def test_receipts_and_cut_item_lists(handmade):
    receipts = {r.receipt_id: r for r in N.normalize_receipts(handmade).collect()}
    assert set(receipts) == {"r1", "r2", "r3", "r4"}
    assert receipts["r1"].total_spent == 10.0 and receipts["r1"].bonus_points_earned == 5
    assert receipts["r3"].total_spent == 0.0 and receipts["r4"].item_count == 0
    items = N.normalize_items(handmade).collect()
    per = {}
    for r in items:
        per.setdefault(r.receipt_id, []).append(r)
    assert {k: len(v) for k, v in per.items()} == {"r1": 3, "r2": 2, "r3": 1}
    r1 = sorted(per["r1"], key=lambda r: r.position)
    assert [r.quantity_purchased for r in r1] == [2, 1, 2]
    r2 = sorted(per["r2"], key=lambda r: r.position)
    assert r2[1].barcode is None and r2[1].description == "ITEM NOT FOUND" and r2[1].final_price == 0.0
    assert len({r.item_id for r in items}) == len(items)
    dropped = N.dropped_items(handmade).collect()
    assert sorted((r.receipt_id, r.position, r.first_bad) for r in dropped) == [("r3", 1, True), ("r3", 2, False)]
    assert json.loads([r.element for r in dropped if r.position == 1][0]) == {"barcode": "111", "finalPrice": "n/a"}


def test_rejects_account_for_every_line(handmade):
    rejects = N.record_rejects(handmade).collect()
    got = sorted((r.collection, r.reason) for r in rejects)
    assert got == sorted(
        [
            ("users", "invalid"),
            ("users", "invalid"),
            ("users", "malformed"),
            ("users", "malformed"),
            ("brands", "invalid"),
            ("receipts", "invalid"),
            ("receipts", "invalid"),
        ]
    )
    assert all(r.detail for r in rejects)


# ---------------------------------------------------------------- whole tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalisers_match_model(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    exports = read_exports(spark, source)
    for collection, fn, width in (
        ("users", N.normalize_users, 6),
        ("brands", N.normalize_brands, 8),
    ):
        model = M.first_per_key(M.normalise(export_rows(spark, source, collection), collection))
        expected = sorted((tuple(r[3]) for r in model), key=repr)
        got = sorted((tuple(r) for r in fn(exports).collect()), key=repr)
        assert got == expected, collection
        assert all(len(r) == width for r in got)

    model = M.normalise(export_rows(spark, source, "receipts"), "receipts")
    expected = sorted(((r[0], *r[3]) for r in model), key=repr)
    got = sorted((tuple(r) for r in N.normalize_receipts(exports).collect()), key=repr)
    assert got == expected

    expected_items, expected_dropped = [], []
    for line_id, _, _, row, doc in model:
        kept, dropped = M.item_rows(doc)
        expected_items += [(line_id, pos, row[0], *rest) for pos, *rest in kept]
        expected_dropped += [(line_id, row[0], pos, first, el) for pos, first, el in dropped]
    got_items = [
        (r.line_id, r.position, r.receipt_id, r.barcode, r.description, r.item_price, r.final_price, r.quantity_purchased)
        for r in N.normalize_items(exports).collect()
    ]
    assert sorted(got_items, key=repr) == sorted(expected_items, key=repr)
    got_dropped = [
        (r.line_id, r.receipt_id, r.position, r.first_bad, json.loads(r.element))
        for r in N.dropped_items(exports).collect()
    ]
    assert sorted(got_dropped, key=repr) == sorted(expected_dropped, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_and_rejects_cover_all_lines(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    exports = read_exports(spark, source)
    scanned = {(r.collection, r.line_id): r.parse_status for r in scan_export_lines(exports).collect()}
    rejects = {(r.collection, r.line_id): r.reason for r in N.record_rejects(exports).collect()}
    for collection in ("users", "brands", "receipts"):
        lines = export_rows(spark, source, collection)
        for line_id, _, _, body in lines:
            status, doc = M.parse(body)
            assert scanned[(collection, line_id)] == status
            survives = status == "ok" and M.ROW_OF[collection](doc) is not None
            reason = None if survives else ("malformed" if status != "ok" else "invalid")
            assert rejects.get((collection, line_id)) == reason
