"""Line classification and value rules against the plain-Python model."""

from __future__ import annotations

from pyspark.sql import functions as F

from receiptlake.functions import documents as J
from tests import rules_model as M

# Made-up lines covering every classification and tricky JSON text.
LINES = [
    '{"a":1}',
    '  {"a":1}  ',
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1},0]',
    '{"a":1} {"b":2}',
    '{"a":1,"a":2}',
    '{"a":NaN}',
    "[1,2]",
    '"text"',
    "null",
    "12",
    '{"a":1',
    "",
    "   ",
    "\t",
    "{'a':1}",
    '{"a":"x\ty"}',
    '{"a":01}',
    '{"a":[1,2,]}',
    '{"a":1}//c',
    '{"a":"\\u00e9"}',
    '{"nested":{"b":[{"c":null}]}}',
]


def test_parse_status_matches_model(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(LINES)], "i int, body string")
    got = {
        r.i: r.s
        for r in df.select("i", J.parse_status(F.col("body"), J.parse_document(F.col("body"))).alias("s")).collect()
    }
    for i, body in enumerate(LINES):
        assert got[i] == M.parse(body)[0], body


def test_duplicate_key_keeps_last_value(spark):
    df = spark.createDataFrame([('{"a":1,"a":2}',)], "body string")
    value = df.select(F.try_variant_get(J.parse_document(F.col("body")), "$.a", "int")).first()[0]
    assert value == 2


def _eval(spark, bodies, make):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    doc = J.parse_document(F.col("body"))
    return [r.v for r in df.select("i", make(doc).alias("v")).orderBy("i").collect()]


def test_amount_rules(spark):
    # Made-up values: numbers, decimal strings, junk text, null and absence.
    values = ['1.5', '"2.25"', '" 3 "', '"n/a"', '""', "null", "true", '"1e2"', "7", '{"x":1}']
    bodies = ['{"v":%s}' % v for v in values] + ["{}"]
    bad = _eval(spark, bodies, lambda d: J.bad_amount(J.member(d, "v")))
    val = _eval(spark, bodies, lambda d: J.amount_value(J.member(d, "v")))
    for body, b, v in zip(bodies, bad, val):
        x = M.get(M.parse(body)[1], "v")
        assert b == M.bad_amount(x), body
        if not b:
            assert v == M.amount(x), body


def test_quantity_rules(spark):
    # Made-up quantities: truncation, integer strings, fractions, junk and overflow.
    values = ["2", "2.9", "-2.9", '"2"', '" 4 "', '"2.5"', '"2.0"', "0", "null", "true", "1e20", '"x"']
    bodies = ['{"q":%s}' % v for v in values] + ["{}"]
    got = _eval(spark, bodies, lambda d: J.quantity_value(J.member(d, "q")))
    bad = _eval(spark, bodies, lambda d: J.bad_quantity(J.member(d, "q")))
    for body, q, b in zip(bodies, got, bad):
        expected = M.quantity(M.get(M.parse(body)[1], "q"))
        assert b == (expected is None), body
        if expected is not None:
            assert q == expected, body


def test_date_wrapper_rules(spark):
    # Made-up date wrappers: epoch numbers, zero, empty and quoted epochs, bad shapes.
    wrappers = [
        '{"$date":1609459200000}',
        '{"$date":1612137599999}',
        '{"$date":0}',
        '{"$date":""}',
        '{"$date":"1609459200000"}',
        '{"$date":null}',
        "{}",
        "null",
        "5",
        '{"$date":{"x":1}}',
        '{"$date":-1}',
        '{"$date":1.5e12}',
    ]
    bodies = ['{"d":%s}' % w for w in wrappers] + ["{}"]
    bad = _eval(spark, bodies, lambda d: J.bad_date_wrapper(J.member(d, "d")))
    day = _eval(spark, bodies, lambda d: J.epoch_date(J.member(d, "d")))
    for body, b, v in zip(bodies, bad, day):
        w = M.get(M.parse(body)[1], "d")
        assert b == M.bad_wrapper(w), body
        if not b:
            assert v == M.epoch_day(w), body


def test_epoch_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([('{"d":{"$date":1609459200000}}',)], "body string")
    expr = J.epoch_date(J.member(J.parse_document(F.col("body")), "d"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = df.select(expr).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = df.select(expr).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east == M.epoch_day({"$date": 1609459200000})


def test_the_kind_of_a_value_is_derived_once(spark):
    """Every branch that asks for the schema would read the value again, for each field of each line."""
    docs = spark.createDataFrame([('{"v": 1}',)], "body string").select(F.parse_json("body").alias("v"))
    plan = docs.select(J.json_type(F.col("v")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("schemaOfVariant") == 1


def test_amounts_and_quantities_that_their_text_does_not_settle(spark):
    # Made-up values: huge and fractional numbers, the same as text, and values of other kinds.
    bodies = [f'{{"v": {v}}}' for v in ("1e999", '"Infinity"', "2.9", '"2.9"', "1e2", "3000000000", "null", "true", "[1]")] + ["{}"]
    docs = spark.createDataFrame(list(enumerate(bodies)), "i int, body string").select("i", J.member(F.parse_json("body"), "v").alias("v"))
    v = F.col("v")
    rows = docs.select("i", J.bad_amount(v), J.amount_value(v), J.bad_quantity(v), J.quantity_value(v)).orderBy("i").collect()
    good = {r[0]: r[2] for r in rows if not r[1]}
    assert good == {0: float("inf"), 2: 2.9, 3: 2.9, 4: 100.0, 5: 3e9, 9: 0.0}
    assert {r[0]: r[4] for r in rows if not r[3]} == {2: 2, 4: 100, 9: 1}
