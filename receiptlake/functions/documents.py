"""Expressions over extended-JSON export documents.

Each export line is parsed once into a VARIANT.  A VARIANT keeps a key that
is absent (SQL NULL when fetched) apart from a key whose value is JSON
``null`` (a variant null), which the loading rules need: a missing key takes
a default, while an explicit null can reject the document.

All helpers return ``Column`` expressions, so they run inside the JVM and
stay in whole-stage code generation; nothing here calls back into Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string that reads as a decimal number, surrounding white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# A string that reads as a whole number, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
BLANK_TEXT = r"^\s*$"
OBJECT_START = r"^\s*\{"

MS_PER_DAY = 86_400_000.0

# JSON kinds by the first letters of a VARIANT's schema; all other schemas are numbers.
_KINDS = {"OB": "object", "AR": "array", "ST": "string", "BO": "boolean", "VO": "null"}


def parse_document(body: Column) -> Column:
    """Parse a line into a VARIANT; NULL when the text is not valid JSON.

    A key given twice keeps its last value when the session sets
    ``spark.sql.variant.allowDuplicateKeys`` (see ``receiptlake.session``).
    """
    return F.try_parse_json(body)


def _single_value(body: Column) -> Column:
    """True when ``body`` holds exactly one JSON value and nothing after it.

    The VARIANT parser stops after the first value and ignores trailing
    text.  Wrapping the line as an array with one and with two sentinel
    elements detects that: a lone value gives lengths 2 and 3, while trailing
    text either breaks the array or closes it early, which changes one of
    the two lengths.
    """
    one = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    two = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0,0]")))
    return F.coalesce((one == 2) & (two == 3), F.lit(False))


def json_type(value: Column) -> Column:
    """JSON kind of a VARIANT value: string, number, boolean, object, array or null.

    NULL when the value itself is SQL NULL (an absent key).  The schema is
    looked up in a map, as every branch of a CASE would derive it again.
    """
    kinds = F.create_map(*[F.lit(x) for pair in _KINDS.items() for x in pair])
    known = F.try_element_at(kinds, F.substring(F.schema_of_variant(value), 1, 2))
    return F.when(value.isNotNull(), F.coalesce(known, F.lit("number")))


def parse_status(body: Column, doc: Column) -> Column:
    """Classify a line: 'blank', 'ok' (one JSON object), 'not_object' or 'malformed'."""
    brace = body.startswith("{")
    return (
        F.when(~brace & F.regexp_like(body, F.lit(BLANK_TEXT)), F.lit("blank"))
        .when(doc.isNull() | ~_single_value(body), F.lit("malformed"))
        .when(brace | F.regexp_like(body, F.lit(OBJECT_START)), F.lit("ok"))
        .otherwise(F.lit("not_object"))
    )


def _path(keys: tuple[str, ...]) -> str:
    return "$" + "".join('["%s"]' % k for k in keys)


def member(doc: Column, *keys: str) -> Column:
    """The VARIANT at ``doc.k1.k2...``; SQL NULL when any key on the way is absent."""
    return F.try_variant_get(doc, _path(keys), "variant")


def is_json_null(value: Column) -> Column:
    """True for an explicit JSON null; false for an absent key."""
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def string_value(value: Column) -> Column:
    """A value as text: strings as they are, numbers and booleans printed, null as NULL."""
    return F.try_variant_get(value, "$", "string")


@dataclass(frozen=True)
class Field:
    """A fetched JSON value and its kind (see :func:`json_type`).

    Normalisers fetch every field they need once, in its own projection, and
    classify it once; rules and typed values then read those columns.
    """

    value: Column
    kind: Column

    @property
    def present(self) -> Column:
        return self.value.isNotNull()


def as_field(value: Column | Field) -> Field:
    return value if isinstance(value, Field) else Field(value, json_type(value))


def bad_object(value: Column | Field) -> Column:
    """Present but null or not an object (the rule for ids and wrappers)."""
    f = as_field(value)
    return f.present & (f.kind != "object")


def bad_date_wrapper(wrapper: Column | Field, inner: Column | Field | None = None) -> Column:
    """A date wrapper that rejects its document.

    The wrapper must be an object when present, and its ``$date`` must not
    be a non-empty string, an object or an array.
    """
    w = as_field(wrapper)
    d = as_field(inner if inner is not None else member(w.value, "$date"))
    bad_inner = d.kind.isin("object", "array") | (
        (d.kind == "string") & (F.coalesce(string_value(d.value), F.lit("")) != "")
    )
    return bad_object(w) | (w.present & F.coalesce(bad_inner, F.lit(False)))


def epoch_date(wrapper: Column | Field | None = None, inner: Column | Field | None = None) -> Column:
    """UTC calendar day of ``{"$date": epoch ms}`` (pass the wrapper or its ``$date``).

    NULL when the wrapper or ``$date`` is absent or null, or ``$date`` is 0
    or ''.  Computed from the epoch day number, so the session time zone
    plays no part.
    """
    d = as_field(inner if inner is not None else member(as_field(wrapper).value, "$date"))
    millis = F.when(d.kind.isin("number", "boolean"), F.try_variant_get(d.value, "$", "double"))
    day = F.floor(millis / F.lit(MS_PER_DAY)).try_cast("int")
    return F.when((millis != 0) & ~F.isnan(millis), F.date_from_unix_date(day))


@dataclass(frozen=True)
class TextField:
    """A JSON value fetched as text, beside the value itself.

    The text settles nearly every amount and quantity.  Only where it does not
    (an absent key or a null, an unusual number) is the value looked at.
    """

    text: Column
    value: Column


def as_text(value: Column | Field | TextField) -> TextField:
    if isinstance(value, TextField):
        return value
    value = value.value if isinstance(value, Field) else value
    return TextField(string_value(value), value)


def bad_amount(value: Column | Field | TextField) -> Column:
    """Present but null, or neither a number nor a decimal string."""
    f = as_text(value)
    amount = F.regexp_like(f.text, F.lit(DECIMAL_TEXT)) | (json_type(f.value) == "number")
    return F.when(f.text.isNotNull(), ~amount).otherwise(f.value.isNotNull())


def amount_value(value: Column | Field | TextField, default: float = 0.0) -> Column:
    """A number or decimal string as a double; ``default`` when absent."""
    f = as_text(value)
    return F.when(f.text.isNotNull(), F.trim(f.text).try_cast("double")).when(f.value.isNull(), F.lit(default))


def quantity_value(value: Column | Field | TextField, default: int = 1) -> Column:
    """A quantity truncated toward zero; ``default`` when absent.

    Numbers are truncated (2.9 gives 2); strings must be whole numbers.
    """
    f = as_text(value)
    return (
        F.when(f.text.isNull(), F.when(f.value.isNull(), F.lit(default)))
        .when(F.regexp_like(f.text, F.lit(INTEGER_TEXT)), F.trim(f.text).try_cast("int"))
        .when(json_type(f.value) == "number", F.try_variant_get(f.value, "$", "int"))
    )


def bad_quantity(value: Column | Field | TextField) -> Column:
    """Present but null, not a number or integer string, or out of int range."""
    return quantity_value(value).isNull()


def whole_number(value: Column | Field, default: int = 0) -> Column:
    """An integer count; ``default`` when absent or null (bonus points, item count)."""
    f = as_field(value)
    return (
        F.when(~f.present | (f.kind == "null"), F.lit(default))
        .when(f.kind == "number", F.try_variant_get(f.value, "$", "int"))
        .when(f.kind == "string", F.trim(string_value(f.value)).try_cast("int"))
    )


def flag_value(value: Column | Field, default: bool = False) -> Column:
    """A boolean flag; ``default`` when absent, NULL when null."""
    f = as_field(value)
    return F.when(~f.present, F.lit(default)).otherwise(F.try_variant_get(f.value, "$", "boolean"))


def is_object(value: Column) -> Column:
    """True when a VARIANT is an object (a cheap probe: reads one key, builds no schema)."""
    return F.try_variant_get(value, "$", "struct<_probe:variant>").isNotNull()
