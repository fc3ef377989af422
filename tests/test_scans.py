"""Repeated scans, misread prices and active periods, against all pairs or by hand."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from receiptlake.plans import scans
from receiptlake.plans.reports import LoadedTables

_RECEIPTS = "receipt_id string, user_id string, purchase_date date, scanned_date date, total_spent double"
_ITEMS = "item_id string, receipt_id string, barcode string, final_price double"


def _tables(spark, receipts=(), items=()) -> LoadedTables:
    """Made-up receipts and items."""
    return LoadedTables(None, None, spark.createDataFrame(list(receipts), _RECEIPTS), spark.createDataFrame(list(items), _ITEMS))


def _day(k: int) -> dt.date:
    return dt.date(2026, 1, 1) + dt.timedelta(days=k)


def test_repeated_scans_match_all_pairs(spark):
    rng = random.Random(4)
    receipts = [(f"r{k:03}", rng.choice(["a", "b", "c", None]), rng.choice([None, *map(_day, range(4))]), None, None) for k in range(160)]
    items = [(f"{r[0]}-{k}", r[0], rng.choice(["hot", "hot", None, " ", "", *"pqrstuvw"]), 1.0) for r in receipts for k in range(rng.randrange(8))]
    baskets = {r[0]: {b for _, i, b, _ in items if i == r[0] and b and b.strip()} for r in receipts}
    expected = set()
    for (a, user_a, day_a, *_), (b, user_b, day_b, *_) in combinations(receipts, 2):
        both, either = len(baskets[a] & baskets[b]), len(baskets[a] | baskets[b])
        if user_a and user_b and user_a != user_b and day_a and day_b and abs((day_a - day_b).days) <= 1 and both >= 2 and 2 * both >= either:
            expected.add((a, b, user_a, user_b, both, both / either))
    found = [tuple(r) for r in scans.repeated_receipt_scans(_tables(spark, receipts, items)).collect()]
    assert set(found) == expected and len(found) == len(expected) > 100


def test_prices_ten_times_the_median_or_a_tenth_are_found(spark):
    prices = {
        "odd": [1.1, 1.1, 11.0, 10.99, 0.11, 0.12, 1.1],  # the median is 1.1
        "even": [0.1, 0.2, 1.5, 0.01],  # the median is 0.15
        "two": [1.0, 19.0], "huge": [2.0, 2.0, 1e300], " ": [1.0, 1.0, 50.0], "free": [0.0, 0.0, 5.0],
    }
    items = [(f"{b}-{k}", f"r{b}", b, p) for b, listed in prices.items() for k, p in enumerate(listed)] + [("n-0", "rn", None, 5.0), ("n-1", "rn", "none", None)]
    found = {(r.barcode, r.position, r.final_price, r.median_price, r.price_count) for r in scans.barcode_price_outliers(_tables(spark, items=items)).collect()}
    assert found == {
        ("odd", 2, 11.0, 1.1, 7), ("odd", 4, 0.11, 1.1, 7), ("even", 2, 1.5, 0.15, 4), ("even", 3, 0.01, 0.15, 4),
        ("two", 0, 1.0, 10.0, 2), ("huge", 2, 1e300, 2.0, 3),
    }


def test_active_periods_end_after_a_long_gap(spark):
    days = {"a": [0, 0, 30, 61, 62], "b": [5], None: [1], "c": [None]}
    receipts = [(f"{u}{k}", u, None, None if d is None else _day(d), 0.5 if k else None) for u, listed in days.items() for k, d in enumerate(listed)]
    found = {tuple(r) for r in scans.member_scan_sessions(_tables(spark, receipts)).collect()}
    assert found == {("a", _day(0), _day(30), 2, 3, 1.0, None), ("a", _day(61), _day(62), 2, 2, 1.0, 31), ("b", _day(5), _day(5), 1, 1, None, None)}
