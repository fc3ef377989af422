"""Property checks: random documents and corruptions, Spark rules against the Python model."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from receiptlake.functions import documents as J
from receiptlake.operators import normalize as N
from receiptlake.sources.exports import ExportLines
from tests import rules_model as M

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x2FF), max_size=8),
    st.sampled_from(["2", " 3 ", "2.5", "n/a", "", "1e3", "-4", "+7", ".5"]),
)
values = st.recursive(
    scalars,
    lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["a", "$date", "$oid", "b"]), inner, max_size=3)),
    max_leaves=6,
)
date_wrappers = st.one_of(st.none(), values, st.fixed_dictionaries({"$date": values}))
receipt_docs = st.fixed_dictionaries(
    {},
    optional={
        "_id": st.one_of(st.fixed_dictionaries({"$oid": st.sampled_from(["r1", "r2", "r3"])}), values),
        "userId": values,
        "totalSpent": values,
        "pointsEarned": values,
        "purchaseDate": date_wrappers,
        "modifyDate": date_wrappers,
        "purchasedItemCount": values,
        "rewardsReceiptItemList": st.one_of(
            values,
            st.lists(
                st.one_of(
                    values,
                    st.fixed_dictionaries(
                        {},
                        optional={"barcode": values, "finalPrice": values, "itemPrice": values, "quantityPurchased": values, "description": values},
                    ),
                ),
                max_size=4,
            ),
        ),
    },
)


@st.composite
def lines(draw):
    doc = draw(receipt_docs)
    text = json.dumps(doc, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    how = draw(st.sampled_from(["as_is", "as_is", "as_is", "truncate", "trailing", "duplicate", "blank"]))
    if how == "truncate" and len(text) > 2:
        text = text[: draw(st.integers(min_value=1, max_value=len(text) - 1))]
    elif how == "trailing":
        text = text + draw(st.sampled_from([" x", "}", ",0]", " {}", "  "]))
    elif how == "duplicate" and text.startswith("{") and len(text) > 2:
        text = '{"userId":"first",' + text[1:] if text != "{}" else '{"userId":"a","userId":"b"}'
    elif how == "blank":
        text = draw(st.sampled_from(["", " ", "\t"]))
    return text


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=150, max_size=150))
def test_random_receipt_lines_match_model(spark, bodies):
    import datetime as dt

    stamp = dt.datetime(2026, 1, 1)
    rows = [(i, "exports/receipts/f.jsonl", i + 1, stamp, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "line_id long, export_file string, line_no int, exported_at timestamp, body string")
    status = {
        r.line_id: r.s
        for r in df.select("line_id", J.parse_status(F.col("body"), J.parse_document(F.col("body"))).alias("s")).collect()
    }
    for i, b in enumerate(bodies):
        assert status[i] == M.parse(b)[0], b

    empty = df.where(F.lit(False))
    exports = ExportLines(users=empty, brands=empty, receipts=df)
    got = sorted((tuple(r) for r in N.normalize_receipts(exports).collect()), key=repr)
    model = M.normalise([(i, "exports/receipts/f.jsonl", i + 1, b) for i, b in enumerate(bodies)], "receipts")
    assert got == sorted(((r[0], *r[3]) for r in model), key=repr)

    items = sorted(
        (r.line_id, r.position, r.barcode, r.description, r.item_price, r.final_price, r.quantity_purchased)
        for r in N.normalize_items(exports).collect()
    )
    expected = sorted(
        (line_id, pos, *rest) for line_id, _, _, _, doc in model for pos, *rest in M.item_rows(doc)[0]
    )
    assert items == expected
