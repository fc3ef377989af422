"""Business reports: hand-computed results and brute-force Python over loaded tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from receiptlake import jobs
from receiptlake.plans import reports as R
from tests.conftest import write_exports
from tests.test_normalize import BRANDS, RECEIPTS, USERS


@pytest.fixture(scope="module")
def handmade_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reports"))
    return write_exports(spark, folder, USERS, BRANDS, RECEIPTS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_business_queries_on_handmade_documents(spark, handmade_dir):
    t = jobs.loaded_tables(spark, handmade_dir)
    assert rows(R.top_brands_by_receipts(t)) == [("Alpha", 2), ("Beta", 2), ("Gamma", 2)]
    assert rows(R.top_brand_names_by_receipts(t)) == [("Alpha",), ("Beta",), ("Gamma",)]
    assert rows(R.monthly_brand_ranks(t)) == [
        ("Beta", None, 1, 1),
        ("Gamma", None, 1, 1),
        ("Alpha", "2021-01", 1, 1),
        ("Beta", "2021-01", 1, 1),
        ("Gamma", "2021-01", 1, 1),
        ("Alpha", "2021-02", 1, 1),
    ]
    assert sorted(rows(R.avg_spend_by_status(t))) == [("ACCEPTED", 5.0), ("REJECTED", 4.0)]
    assert sorted(rows(R.items_by_status(t))) == [("ACCEPTED", 6), ("REJECTED", 2)]
    assert rows(R.top_brand_by_spend(t)) == [("Beta", 7.0)]
    assert rows(R.top_brand_by_transactions(t)) == [("Beta", 2)]
    assert rows(R.bad_items_per_receipt(t)) == [("r2", 1)]
    assert rows(R.placeholder_items(t)) == [("r2", 1)]
    assert dict(rows(R.orphan_keys(t))) == {"receipts_users": 1, "items_receipts": 0, "items_brands": 0}


def test_stakeholder_report_sections(spark, handmade_dir):
    report = jobs.stakeholder_report(spark, handmade_dir).collect()
    assert [r.section for r in report] == sorted(r.section for r in report)
    assert {r.query for r in report} == {
        "top_brands_by_receipts", "monthly_brand_ranks", "avg_spend_by_status",
        "items_by_status", "top_brand_by_spend", "top_brand_by_transactions",
    }
    assert report[0].text == "Alpha — 2 receipts"


# ---------------------------------------------------------------- brute force on real tables


@pytest.fixture(scope="module")
def small(spark, data_dir):
    t = jobs.loaded_tables(spark, f"{data_dir}/sf0.001")
    data = {name: [r.asDict() for r in getattr(t, name).collect()] for name in ("users", "brands", "receipts", "items")}
    return t, data


def _lines(data):
    """Brute-force item × brand × receipt rows."""
    by_barcode = defaultdict(list)
    for b in data["brands"]:
        if b["barcode"] is not None:
            by_barcode[b["barcode"]].append(b)
    receipts = {}
    for r in data["receipts"]:
        receipts.setdefault(r["receipt_id"], []).append(r)
    out = []
    for i in data["items"]:
        for b in by_barcode.get(i["barcode"], []):
            for r in receipts.get(i["receipt_id"], []):
                out.append((i, b, r))
    return out


def _top(counts: dict, k: int):
    return sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:k]


def test_brand_counts_brute_force(small):
    t, data = small
    lines = _lines(data)
    per_name = defaultdict(set)
    per_month = defaultdict(set)
    for i, b, r in lines:
        per_name[b["name"]].add(r["receipt_id"])
        month = r["purchase_date"].strftime("%Y-%m") if r["purchase_date"] else None
        per_month[(b["name"], month)].add(r["receipt_id"])
    counts = {k: len(v) for k, v in per_name.items()}
    assert rows(R.top_brands_by_receipts(t)) == [(n, c) for n, c in _top(counts, 5)]
    monthly = {k: len(v) for k, v in per_month.items()}
    assert {(r[0], r[1]): r[2] for r in rows(R.brand_monthly_receipts(t))} == monthly
    ranked = {}
    for (name, month), c in monthly.items():
        rank = 1 + sum(1 for (n2, m2), c2 in monthly.items() if m2 == month and c2 > c)
        if rank <= 10:
            ranked[(name, month)] = (c, rank)
    assert {(r[0], r[1]): (r[2], r[3]) for r in rows(R.monthly_brand_ranks(t))} == ranked
    approx = rows(R.approx_top_brands_by_receipts(t))
    fifth = sorted(counts.values(), reverse=True)[min(4, len(counts) - 1)]
    for name, value in approx:
        assert abs(value - counts[name]) <= 0.02 * counts[name]
        assert counts[name] >= 0.96 * fifth


def test_spend_and_users_brute_force(small):
    t, data = small
    lines = _lines(data)
    known = {u["user_id"] for u in data["users"] if u["user_id"] is not None}
    spend, txns = defaultdict(float), defaultdict(set)
    for i, b, r in lines:
        if r["user_id"] in known:
            spend[b["name"]] += i["final_price"] * i["quantity_purchased"]
            txns[b["name"]].add(r["receipt_id"])
    got = {r[0]: (r[1], r[2]) for r in rows(R.brand_totals_known_users(t))}
    assert set(got) == set(spend)
    for name in spend:
        assert got[name][0] == pytest.approx(spend[name], rel=1e-9, abs=1e-6)
        assert got[name][1] == len(txns[name])
    top = rows(R.top_brand_by_transactions(t))
    assert top == [_top({k: len(v) for k, v in txns.items()}, 1)[0]]

    as_of = max(r["scanned_date"] for r in data["receipts"] if r["scanned_date"])
    start = dt.date(as_of.year - (1 if as_of.month <= 6 else 0), (as_of.month - 7) % 12 + 1, 1)
    import calendar

    start = start.replace(day=min(as_of.day, calendar.monthrange(start.year, start.month)[1]))
    new = {u["user_id"] for u in data["users"] if u["created_date"] and start <= u["created_date"] <= as_of}
    new_txn = defaultdict(set)
    for i, b, r in lines:
        if r["user_id"] in new:
            new_txn[b["name"]].add(r["receipt_id"])
    expected = _top({k: len(v) for k, v in new_txn.items()}, 1)
    assert rows(R.top_brand_by_transactions_new_users(t)) == [tuple(e) for e in expected]


def test_status_and_member_summaries_brute_force(small):
    t, data = small
    units = defaultdict(int)
    item_rows = defaultdict(int)
    for i in data["items"]:
        units[i["receipt_id"]] += i["quantity_purchased"]
        item_rows[i["receipt_id"]] += 1
    by_key = defaultdict(list)
    for r in data["receipts"]:
        key = r["status"].upper().rstrip(" ") if r["status"] is not None else None
        by_key[key].append(r)
    got = {r[0]: r[1:] for r in rows(R.status_summary(t))}
    assert set(got) == set(by_key)
    for key, rs in by_key.items():
        total = sum(r["total_spent"] for r in rs)
        assert got[key][0] == len(rs)
        assert got[key][1] == pytest.approx(total, abs=1e-6)
        assert got[key][2] == pytest.approx(total / len(rs), abs=1e-9)
        assert got[key][3] == sum(units[r["receipt_id"]] for r in rs)

    summary = {r[0]: r for r in rows(R.user_receipt_summary(t))}
    assert set(summary) == {u["user_id"] for u in data["users"]}
    for uid, row in summary.items():
        mine = [r for r in data["receipts"] if uid is not None and r["user_id"] == uid]
        assert row[1] == len(mine)
        assert row[3] == sum(units[r["receipt_id"]] for r in mine)
        scans = [r["scanned_date"] for r in mine if r["scanned_date"]]
        assert row[4] == (min(scans) if scans else None) and row[5] == (max(scans) if scans else None)

    mismatch = {r[0]: r[1:] for r in rows(R.item_count_mismatch(t))}
    expected = {
        r["receipt_id"]: (r["item_count"], units[r["receipt_id"]], item_rows[r["receipt_id"]])
        for r in data["receipts"]
        if r["item_count"] != units[r["receipt_id"]]
    }
    assert mismatch == expected


def test_month_over_month_brute_force(small):
    t, data = small
    lines = _lines(data)
    scans = defaultdict(set)
    for i, b, r in lines:
        if r["scanned_date"]:
            scans[(r["scanned_date"].replace(day=1), b["name"])].add(r["receipt_id"])
    counts = {k: len(v) for k, v in scans.items()}

    def month_rank(month):
        here = {n: c for (m, n), c in counts.items() if m == month}
        return {n: (c, 1 + sum(1 for c2 in here.values() if c2 > c)) for n, c in here.items()}

    backfill = rows(R.monthly_top_brands_by_scan(t))
    months = sorted({m for m, _ in counts})
    expected = []
    for m in months:
        here = month_rank(m)
        prev_month = (m - dt.timedelta(days=1)).replace(day=1)
        prev = month_rank(prev_month)
        for name, c in _top({n: v[0] for n, v in here.items()}, 5):
            p = prev.get(name)
            expected.append((m.strftime("%Y-%m"), name, c, here[name][1], p[0] if p else None, p[1] if p else None))
    assert backfill == expected
    latest = months[-1].strftime("%Y-%m")
    mom = rows(R.brand_rank_month_over_month(t))
    assert mom == [e[1:] for e in expected if e[0] == latest]


def test_amounts_of_any_size_count(spark, tmp_path):
    """Very large and very small prices, against sums worked out by hand."""
    def receipt(k, *prices, total):
        items = ",".join('{"barcode":"%s","finalPrice":%s,"quantityPurchased":2}' % p for p in prices)
        return '{"_id":{"$oid":"r%d"},"userId":"u1","rewardsReceiptStatus":"ACCEPTED","totalSpent":%s,"rewardsReceiptItemList":[%s]}' % (k, total, items)

    source = write_exports(
        spark, str(tmp_path), USERS, BRANDS,
        [receipt(1, ("222", "1e30"), ("111", "0.0000004"), total="1e30"), receipt(2, ("222", "0.1"), ("111", "0.2"), total="3.5")],
    )
    t = jobs.loaded_tables(spark, source)
    spend = {r.name: r.total_spend for r in R.brand_totals_known_users(t).collect()}
    assert spend == {"Alpha": 0.4000008, "Beta": 2e30, "Gamma": 2e30}
    assert {r.brand_name: r.total_spend for r in R.brand_monthly_spend(t).collect()} == spend
    assert rows(R.top_brand_by_spend(t)) == [("Beta", 2e30)]
    assert rows(R.avg_spend_by_status(t)) == [("ACCEPTED", 5e29)]
    assert [r.total_spend for r in R.status_summary(t).collect()] == [1e30]
    assert {r.user_id: r.total_spent for r in R.user_receipt_summary(t).collect()}["u1"] == 1e30


def test_cohorts_keep_members_who_never_scanned(spark):
    day = dt.date
    users = spark.createDataFrame([("a", day(2024, 7, 3)), ("b", day(2024, 7, 9)), ("c", day(2024, 8, 1))], "user_id string, created_date date")
    receipts = spark.createDataFrame([("a", day(2024, 1, 5)), ("a", day(2024, 7, 5)), ("b", day(2024, 9, 5))], "user_id string, scanned_date date")
    found = R.member_signup_cohorts(R.LoadedTables(users=users, brands=None, receipts=receipts, items=None))
    assert sorted(rows(found), key=str) == [("2024-07", "2024-07", 2, 1), ("2024-07", "2024-09", 2, 1), ("2024-08", None, 1, 0)]
