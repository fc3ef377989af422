"""Brands offered to members, lines delivered to makers and restated months, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from receiptlake.plans import extracts, histories, offers
from receiptlake.plans.reports import LoadedTables
from receiptlake.sources.store import TableStore


def _tables(spark, brands, receipts, items) -> LoadedTables:
    """Made-up brands (barcode, name, cpg_id), receipts (receipt_id, user_id) and items (receipt_id, barcode, price, quantity)."""
    day = dt.date(2026, 5, 1)
    return LoadedTables(
        users=None,
        brands=spark.createDataFrame(list(brands), "barcode string, name string, cpg_id string"),
        receipts=spark.createDataFrame([(*r, day, "FINISHED") for r in receipts], "receipt_id string, user_id string, purchase_date date, status string"),
        items=spark.createDataFrame(
            [(f"{k}-0", r, b, f"item {k}", p, q) for k, (r, b, p, q) in enumerate(items)],
            "item_id string, receipt_id string, barcode string, description string, final_price double, quantity_purchased int",
        ),
    )


def _offers(brands, receipts, items, k):
    names, members, bought = defaultdict(set), dict(receipts), defaultdict(set)
    for barcode, name, _ in brands:
        if barcode is not None and name is not None:
            names[barcode].add(name)
    for receipt, barcode, *_ in items:
        if members.get(receipt) is not None and barcode is not None:
            bought[members[receipt]] |= names[barcode]
    buyers = Counter(n for held in bought.values() for n in held)
    together = Counter((a, b) for held in bought.values() for a in held for b in held)
    rows = []
    for user, held in bought.items():
        scores = {n: sum(together[n, b] / (buyers[n] * buyers[b]) ** 0.5 for b in held) for n in buyers if n not in held}
        best = sorted((-round(s, 9), n, round(s, 6)) for n, s in scores.items() if s > 0)[:k]
        rows += [(user, place, n, s) for place, (_, n, s) in enumerate(best, 1)]
    return sorted(rows)


@pytest.mark.parametrize("broadcast_names", [3000, 0])
def test_offers_match_a_comparison_of_all_names(spark, broadcast_names):
    rng = random.Random(8)
    brands = [(str(k), rng.choice(["é", "Z", "a", "B b", "b", "", "c", "d", "e", "f", "g"]) + str(k % 3), None) for k in range(40)] + [("3", None, None), (None, "none", None)]
    receipts = [(f"r{k}", rng.choice([None, "hot", "hot", *(f"u{i}" for i in range(14))])) for k in range(60)] + [("alone", "alone"), ("empty", "empty")]
    items = [(rng.choice(receipts[:60])[0], rng.choice([None, "", "99", *map(str, range(38))]), 1.0, 1) for _ in range(90)] + [("alone", "39", 1.0, 1), ("empty", "99", 1.0, 1)]
    found = offers.member_brand_offers(_tables(spark, brands, receipts, items), 4, broadcast_names).collect()
    expected = _offers(brands, receipts, items, 4)
    assert sorted((r.user_id, r.offer_rank, r.brand_name, round(r.score, 6)) for r in found) == expected
    assert len(expected) > 40


def test_only_the_best_scores_become_rows(spark):
    near = [float("-inf"), 0.1, 0.2, 0.3, 0.4, 0.5, 0.7 - 1e-10, 0.7, 0.8, 0.9]
    likeness = spark.createDataFrame([(0, list(range(10)), near), *[(i, [i], [float("-inf")]) for i in range(1, 10)]], "name_id long, others array<long>, likeness array<double>")
    bought = spark.createDataFrame([("a", 0), ("b", 0), ("b", 9), ("c", 5)], "user_id string, name_id long")
    found = offers._best_scores(bought, likeness, 3).collect()
    assert sorted((r.user_id, r.name_id) for r in found) == [("a", 6), ("a", 7), ("a", 8), ("a", 9), ("b", 6), ("b", 7), ("b", 8)]


def test_no_purchases_no_offers(spark):
    assert offers.member_brand_offers(_tables(spark, [("1", "x", None)], [("r1", "member-1")], [("r1", "9", 1.0, 1)])).count() == 0


def test_a_maker_gets_each_line_once_and_no_member(spark, scratch_dir):
    brands = [("1", "x", "007"), ("1", "y", "007"), ("1", "z", "a/b=c"), ("2", "x", "007"), ("3", "x", " "), ("3", "x", None), ("4", "x", "idle"), (None, "x", "007")]
    items = [("r1", "1", 2.0, 2), ("r1", "2", 1.5, 1), ("r2", "1", None, 3), ("r2", "3", 9.0, 1), ("r2", None, 9.0, 1), ("r2", "9", 9.0, 1)]
    t = _tables(spark, brands, [("r1", "member-1"), ("r2", None)], items)
    store = TableStore(spark, f"{scratch_dir}/extracts")
    run_id = extracts.write_extracts(t, store, "first")
    assert {tuple(r) for r in extracts.extract_totals(store, run_id).collect()} == {("007", 3, 2, 6, 5.5), ("a/b=c", 2, 2, 5, 4.0)}
    lines = extracts.current_extract(store, "007")
    assert lines.columns == ["receipt_id", "purchase_date", "status", "barcode", "description", "final_price", "quantity_purchased"]
    assert sorted(r.description for r in lines.collect()) == ["item 0", "item 1", "item 2"]

    # The next run replaces all data sets, also of makers that have no lines any more.
    extracts.write_extracts(_tables(spark, brands, [("r9", "member-1")], [("r9", "4", 1.0, 1)]), store, "second")
    assert extracts.current_extract(store, "007").count() == 0
    assert [tuple(r)[:4] for r in extracts.current_extract(store, "idle").collect()] == [("r9", dt.date(2026, 5, 1), "FINISHED", "4")]
    assert extracts.extract_totals(store, extracts.write_extracts(_tables(spark, [], [], []), store, "none")).count() == 0


def test_late_lines_change_later_month_ends_only(spark):
    utc = dt.timezone.utc
    may, june = dt.date(2026, 5, 3), dt.date(2026, 6, 3)
    lines = [
        # Waits at the end of May, final from July on; an older version that arrives in August changes nothing.
        ("a", 10, "f1", 1, may, "Pending ", 5.0, dt.datetime(2026, 5, 31, 23, 59, tzinfo=utc)),
        ("a", 30, "f3", 1, may, "FINISHED", 7.5, dt.datetime(2026, 7, 1, 0, 0, tzinfo=utc)),
        ("a", 20, "f4", 1, may, "SUBMITTED", 1.0, dt.datetime(2026, 8, 5, tzinfo=utc)),
        # Moves from May to June within one month; without a time, the later line wins.
        ("b", None, "f2", 1, may, None, 2.0, dt.datetime(2026, 6, 1, tzinfo=utc)),
        ("b", None, "f2", 2, june, "submitted", 3.0, dt.datetime(2026, 6, 1, tzinfo=utc)),
        ("c", 5, "f4", 2, None, "FINISHED", 1.0, dt.datetime(2026, 8, 5, tzinfo=utc)),
        (None, 5, "f1", 2, may, "FINISHED", 100.0, dt.datetime(2026, 5, 5, tzinfo=utc)),
    ]
    schema = "receipt_id string, modify_ms long, export_file string, line_no int, scanned_date date, status string, total_spent double, exported_at timestamp"
    found = histories.monthly_restatements(spark.createDataFrame(lines, schema), dt.date(2026, 9, 20))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [("2026-05", "2026-05", 1, 5.0, 1), ("2026-05", "2026-06", 1, 5.0, 1)]
        + [("2026-05", f"2026-0{m}", 1, 7.5, 0) for m in (7, 8, 9)]
        + [("2026-06", f"2026-0{m}", 1, 3.0, 1) for m in (6, 7, 8, 9)]
        + [(None, f"2026-0{m}", 1, 1.0, 0) for m in (8, 9)],
        key=repr,
    )
