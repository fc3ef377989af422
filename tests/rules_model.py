"""A plain-Python statement of the loading rules, used as the brute-force reference.

It works on small lists of (line_id, export_file, line_no, body) tuples with
``json.loads`` and ordinary Python, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

BLANK = re.compile(r"\s*", re.ASCII)
DECIMAL = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
INTEGER = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)
ABSENT = object()
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _reject_constant(name):
    raise ValueError(name)


def parse(body: str):
    """(status, value): status is blank, ok, not_object or malformed."""
    if BLANK.fullmatch(body):
        return "blank", None
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    return ("ok" if isinstance(value, dict) else "not_object"), value


def kind(v) -> str | None:
    if v is ABSENT:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, dict):
        return "object"
    return "array"


def get(d, *keys):
    for k in keys:
        if not isinstance(d, dict) or k not in d:
            return ABSENT
        d = d[k]
    return d


def text(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def bad_object(v) -> bool:
    return v is not ABSENT and not isinstance(v, dict)


def bad_wrapper(w) -> bool:
    if w is ABSENT:
        return False
    if not isinstance(w, dict):
        return True
    inner = w.get("$date", ABSENT)
    return kind(inner) in ("object", "array") or (kind(inner) == "string" and inner != "")


def epoch_day(w):
    inner = get(w, "$date")
    if kind(inner) not in ("number", "boolean"):
        return None
    ms = float(inner)
    if ms == 0 or math.isnan(ms) or math.isinf(ms):
        return None
    return dt.date(1970, 1, 1) + dt.timedelta(days=math.floor(ms / 86_400_000))


def bad_amount(v) -> bool:
    if v is ABSENT:
        return False
    k = kind(v)
    return not (k == "number" or (k == "string" and DECIMAL.fullmatch(v)))


def amount(v, default=0.0):
    if v is ABSENT:
        return default
    return float(v)


def quantity(v, default=1):
    """Truncated quantity, or None when it cuts the list."""
    if v is ABSENT:
        return default
    k = kind(v)
    if k == "number":
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v)):
            return None
        q = int(v)
    elif k == "string" and INTEGER.fullmatch(v):
        q = int(v.strip())
    else:
        return None
    return q if INT_MIN <= q <= INT_MAX else None


def whole(v, default=0):
    if v is ABSENT or v is None:
        return default
    if kind(v) == "number":
        q = int(v)
        return q if INT_MIN <= q <= INT_MAX else None
    if kind(v) == "string":
        try:
            return int(v.strip())
        except ValueError:
            return None
    return None


def flag(v, default=False):
    if v is ABSENT:
        return default
    return v if isinstance(v, bool) else None


# ---------------------------------------------------------------- collections


def user_row(d):
    """None when the document is rejected, else the typed user row."""
    if bad_object(get(d, "_id")) or bad_wrapper(get(d, "createdDate")) or bad_wrapper(get(d, "lastLogin")):
        return None
    role = get(d, "role")
    if role is not ABSENT and not isinstance(role, str):
        return None
    return (
        text(get(d, "_id", "$oid")),
        text(get(d, "state")),
        epoch_day(get(d, "createdDate")),
        epoch_day(get(d, "lastLogin")),
        "" if role is ABSENT else role.upper(),
        flag(get(d, "active")),
    )


def brand_row(d):
    if bad_object(get(d, "_id")) or bad_object(get(d, "cpg")) or bad_object(get(d, "cpg", "$id")):
        return None
    return (
        text(get(d, "_id", "$oid")),
        text(get(d, "barcode")),
        text(get(d, "brandCode")),
        text(get(d, "category")),
        text(get(d, "categoryCode")),
        text(get(d, "cpg", "$id", "$oid")),
        flag(get(d, "topBrand")),
        text(get(d, "name")),
    )


RECEIPT_DATES = ["createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "purchaseDate"]


def receipt_row(d):
    rid = get(d, "_id")
    if not isinstance(rid, dict) or "$oid" not in rid:
        return None
    if any(bad_wrapper(get(d, k)) for k in RECEIPT_DATES):
        return None
    if bad_amount(get(d, "pointsEarned")) or bad_amount(get(d, "totalSpent")):
        return None
    days = {k: epoch_day(get(d, k)) for k in RECEIPT_DATES}
    return (
        text(rid["$oid"]),
        text(get(d, "userId")),
        whole(get(d, "bonusPointsEarned")),
        text(get(d, "bonusPointsEarnedReason")),
        days["createDate"],
        days["dateScanned"],
        days["finishedDate"],
        days["modifyDate"],
        days["pointsAwardedDate"],
        amount(get(d, "pointsEarned")),
        days["purchaseDate"],
        whole(get(d, "purchasedItemCount")),
        text(get(d, "rewardsReceiptStatus")),
        amount(get(d, "totalSpent")),
    )


def item_rows(d):
    """(kept items, dropped elements) of a surviving receipt document."""
    lst = get(d, "rewardsReceiptItemList")
    if not isinstance(lst, list):
        return [], []
    kept, dropped = [], []
    for pos, e in enumerate(lst):
        bad = not isinstance(e, dict)
        if not bad:
            q = quantity(get(e, "quantityPurchased"))
            bad = bad_amount(get(e, "itemPrice")) or bad_amount(get(e, "finalPrice")) or q is None
        if bad:
            dropped = [(p, p == pos, lst[p]) for p in range(pos, len(lst))]
            break
        desc = get(e, "description")
        kept.append(
            (
                pos,
                text(get(e, "barcode")),
                "" if desc is ABSENT else text(desc),
                amount(get(e, "itemPrice")),
                amount(get(e, "finalPrice")),
                q,
            )
        )
    return kept, dropped


ROW_OF = {"users": user_row, "brands": brand_row, "receipts": receipt_row}


def normalise(lines, collection):
    """Surviving rows in source order: list of (line_id, export_file, line_no, row, doc)."""
    out = []
    for line_id, export_file, line_no, body in sorted(lines, key=lambda r: (r[1], r[2])):
        status, doc = parse(body)
        if status != "ok":
            continue
        row = ROW_OF[collection](doc)
        if row is not None:
            out.append((line_id, export_file, line_no, row, doc))
    return out


def first_per_key(rows):
    seen, out = set(), []
    for r in rows:
        key = r[3][0]
        if key in seen:
            continue
        seen.add(key)
        out.append(r)
    return out
