"""Status waits of receipts and profile changes of members, worked out by hand."""

from __future__ import annotations

import json

from receiptlake import jobs
from tests.conftest import write_exports

HOUR = 3_600_000
JUNE = 1_780_000_000_000  # 2026-05-28 UTC, in milliseconds


def _receipt(oid: str, status: str | None, hours: float | None) -> str:
    """A made-up receipt version."""
    doc = {"_id": {"$oid": oid}, "rewardsReceiptStatus": status}
    if hours is not None:
        doc["modifyDate"] = {"$date": int(JUNE + hours * HOUR)}
    return json.dumps(doc)


def _user(oid: str | None, state: str | None, role: str = "consumer") -> str:
    """A made-up member line."""
    return json.dumps({"_id": {"$oid": oid}, "state": state, "role": role})


def test_status_waits_and_profile_changes(spark, scratch_dir):
    receipts = [
        # Waits 2 hours; the later final version and the final one before the wait change nothing.
        _receipt("a", "FINISHED", -1), _receipt("a", "Submitted ", 0), _receipt("a", "PENDING", 1),
        _receipt("a", "finished", 2), _receipt("a", "REJECTED", 3),
        # 5 hours, lines in the wrong order.
        _receipt("b", "FINISHED", 5), _receipt("b", "SUBMITTED", 0),
        # Half an hour, and a version without a time.
        _receipt("c", "SUBMITTED", 0), _receipt("c", "FINISHED", 0.5), _receipt("c", "FINISHED", None),
        # 4 hours: the middle two are 2 and 4.
        _receipt("d", "SUBMITTED", 0), _receipt("d", "FINISHED", 4),
        # Same time: source order decides, so the wait ends at once.
        _receipt("e", "PENDING", 1), _receipt("e", "ACCEPTED", 1),
        # Still waiting, and never waiting.
        _receipt("f", "PENDING", 1), _receipt("g", "FINISHED", 1), _receipt("h", None, 1),
    ]
    users = [
        _user("u1", "TX"), _user("u1", "WI"), _user("u1", "TX"),
        _user("u2", "TX"), _user("u2", "TX"),
        _user("u3", None), _user("u3", "tx", "staff"),
        _user(None, "TX"), _user(None, "WI"),
    ]
    folder = write_exports(spark, scratch_dir, users=users, receipts=receipts)
    waits = {tuple(r) for r in jobs.receipt_status_transitions(spark, folder).collect()}
    assert waits == {
        ("2026-05", "SUBMITTED", "FINISHED", 4, 2.875, 3.0, 5.0),
        ("2026-05", "PENDING", "ACCEPTED", 1, 0.0, 0.0, 0.0),
        ("2026-05", "PENDING", None, 1, None, None, None),
    }
    changes = {tuple(r) for r in jobs.member_profile_changes(spark, folder).collect()}
    assert changes == {
        ("u1", "TX", "TX", "CONSUMER", "CONSUMER", 2, 1),
        ("u3", None, "tx", "CONSUMER", "STAFF", 2, 2),
    }
