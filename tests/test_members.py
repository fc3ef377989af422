"""Member states, points ledger and erasure, worked out by plain loops or by hand."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

from receiptlake import jobs
from receiptlake.plans import incremental, members
from receiptlake.sources.exports import read_exports
from receiptlake.sources.store import TableStore
from tests.conftest import write_exports

DAY = dt.date(2026, 3, 1)


def _day(k: int) -> dt.date:
    return DAY + dt.timedelta(days=k)


def test_receipts_count_under_the_state_of_their_day(spark):
    rng = random.Random(1)
    # One made-up member has a third of all lines and receipts; export days do not follow source order.
    users = ["hot", "hot", *"abcde"]
    lines = [(rng.choice(users), f"f{rng.randrange(30):02}", k, rng.choice(["tx", " WI ", "", None, "Ny"]), _day(rng.randrange(60))) for k in range(150)]
    receipts = [(f"r{k}", rng.choice([*users, None, "stranger"]), rng.choice([None, *map(_day, range(-5, 65))]), rng.choice([None, 1.25, 10.0])) for k in range(300)]
    expected: dict = {}
    for _, user, day, spent in receipts:
        known = sorted((f, n, s.upper().strip(), d) for u, f, n, s, d in lines if u == user and s and s.strip())
        until = [x for x in known if day is None or x[3] <= day] or known[:1]
        group = expected.setdefault((day and f"{day:%Y-%m}", until[-1][2] if until else None), [0, set(), []])
        group[0] += 1
        group[1] |= {user} - {None}
        group[2] += [spent] if spent else []
    stamped = [(u, f, n, s, dt.datetime.combine(d, dt.time(23, 30), dt.timezone.utc)) for u, f, n, s, d in lines]
    states = members.member_states(spark.createDataFrame(stamped, "user_id string, export_file string, line_no int, state string, exported_at timestamp"))
    found = members.spend_by_member_state(spark.createDataFrame(receipts, "receipt_id string, user_id string, scanned_date date, total_spent double"), states)
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {k: (n, len(u), sum(s) if s else None) for k, (n, u, s) in expected.items()}


def test_points_add_up_in_order_also_for_a_hot_member(spark):
    rng = random.Random(2)
    rows = [(f"{k:04x}", rng.choice(["hot", "hot", "a", "b", None]), rng.choice([None, *map(_day, range(6))]), rng.choice([None, 0.0, 0.1, 25.5, 1e15])) for k in rng.sample(range(999), 400)]
    expected, totals = {}, {}
    for receipt, user, day, points in sorted((r for r in rows if r[1] and r[2]), key=lambda r: (r[2], r[0])):
        if points is not None:
            totals[user] = totals.get(user, 0) + points
        expected[receipt] = totals.get(user)
    found = members.member_points_ledger(spark.createDataFrame(rows, "receipt_id string, user_id string, points_awarded_date date, points_earned double")).collect()
    assert len(found) == len(expected)
    for r in found:
        want = expected[r.receipt_id]
        assert r.running_points == want if want is None else abs(r.running_points - want) <= 1e-12 * want


def _user(oid: str, active: bool) -> str:
    """A made-up member line."""
    return json.dumps({"_id": {"$oid": oid}, "state": "TX", "active": active})


def _receipt(oid: str, user: str | None, *barcodes: str) -> str:
    """A made-up receipt line."""
    return json.dumps({"_id": {"$oid": oid}, "userId": user, "rewardsReceiptItemList": [{"barcode": b} for b in barcodes]})


def test_erased_members_are_in_no_file_and_do_not_come_back(spark, scratch_dir):
    users = [_user("member-gone", False), _user("member-stays", True), _user("member-gone", True), '{"_id": {"$oid": "member-gone', '{"cut": "member-stays']
    receipts = [
        _receipt("r1", "member-gone", "1", "2"), _receipt("r2", "member-stays", "3"), _receipt("r3", None, "4"),
        _receipt("r1", "member-stays", "5"), '{"userId": "member-gone"', _receipt("r" * 60, "member-gone", "6"),
    ]
    source = write_exports(spark, f"{scratch_dir}/in", users=users, receipts=receipts)
    first = {tuple(r) for r in jobs.erase_members(spark, source).collect()}
    assert first == {("users", 1, 1), ("receipts", 1, 2), ("items", 2, 2)}
    assert {tuple(r) for r in jobs.erase_members(spark, source, ["nobody"]).collect()} == {("users", 0, 2), ("receipts", 0, 3), ("items", 0, 4)}

    root = Path(jobs.store_for(spark, source).root.removeprefix("file:")) / "erasures"
    store = TableStore(spark, str(min(root.iterdir())))
    tables = [p.parent for p in root.joinpath(min(root.iterdir()).name).rglob("_SUCCESS")]
    text = "\n".join(str(r) for t in tables if not t.name.startswith("_") for r in spark.read.parquet(str(t)).collect())
    assert "member-stays" in text and "member-gone" not in text

    # Later exports name the member, their receipt and a new receipt of theirs again.
    later = "exports/{}/2027-01-01/shard-0000.jsonl".format
    more = write_exports(
        spark, f"{scratch_dir}/more",
        users=[(later("users"), 1, _user("member-gone", True)), (later("users"), 2, _user("member-new", True))],
        receipts=[(later("receipts"), k, _receipt(r, u, "9")) for k, (r, u) in enumerate([("r1", "member-new"), ("r8", "member-gone"), ("r9", "member-new")])],
    )
    incremental.incremental_load(read_exports(spark, more), store)
    now = store.latest()
    assert {r.user_id for r in store.read(now, "users").collect()} == {"member-stays", "member-new"}
    assert {r.receipt_id for r in store.read(now, "receipts").collect()} == {"r2", "r3", "r9"}
    assert {r.barcode for r in store.read(now, "items").collect()} == {"3", "4", "9"}
