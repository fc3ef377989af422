"""Normalise export documents into typed rows.

Every line is parsed once.  Each collection has a list of rejection rules
(a column that is true when the rule fires, and a message) and a list of
output columns.  A line that parses as one object and fires no rule is a
*surviving* line; the rest become rejects with a reason.

The receipt normaliser also unnests the item list inside the same row with
higher-order functions: elements are parsed and flagged, the list is cut at
the first malformed element, and the kept and dropped parts travel with the
receipt as arrays.  No join is needed to attach items to their receipt, and
deduplication can carry them along.

"First in source order" is taken with an aggregate, ``min(struct(export_file,
line_no, ...))`` per key, rather than a window: the aggregate combines on the
map side, so a key repeated on millions of lines (or the one group of NULL
keys) shrinks to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receiptlake import schemas
from receiptlake.functions import documents as J
from receiptlake.sources.exports import ExportLines, classify_lines

Rule = tuple[Column, str]

LINE_COLUMNS = ["collection", "line_id", "export_file", "line_no", "exported_at", "body", "parse_status"]


def _invalid_detail(rules: Sequence[Rule]) -> Column:
    """'; '-joined messages of the rules that fire; '' when none does."""
    return F.concat_ws("; ", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in rules])


_BUILT: dict[tuple, object] = {}


def _built(name: str, build):
    """Expressions built once per JVM and reused.

    The normalisers' expression trees hold no reference to a DataFrame, so
    they can be shared by every job in the process; building them costs
    thousands of calls into the JVM.
    """
    sc = SparkContext._active_spark_context
    key = (name, id(sc._gateway) if sc is not None else None)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def _fields(paths: dict[str, tuple[str, ...]]) -> dict[str, J.Field]:
    return {n: J.Field(F.col(f"_v_{n}"), F.col(f"_k_{n}")) for n in paths}


def _staged(lines: DataFrame, name: str, paths: dict[str, tuple[str, ...]], keep: Sequence[Column] = ()) -> DataFrame:
    """Fetch each JSON path once, then classify each fetched value once.

    Two projections: the first holds the fetched values, the second their
    kinds.  Rules and typed columns then only read these columns, so no
    path is navigated twice per line (Catalyst keeps the projections apart
    because their expressions are not cheap to repeat).
    """
    fetch, classify = _built(
        f"{name}:stages",
        lambda: (
            [J.member(F.col("doc"), *path).alias(f"_v_{n}") for n, path in paths.items()],
            [J.json_type(F.col(f"_v_{n}")).alias(f"_k_{n}") for n in paths],
        ),
    )
    return lines.select(*LINE_COLUMNS, *keep, *fetch).select("*", *classify)


def _typed(df: DataFrame, name: str, plan, schema, extra: Sequence[Column] = ()) -> DataFrame:
    """Rejection detail and typed columns from a built (rules, columns) plan."""

    def build():
        rules, columns = plan()
        ok = F.col("parse_status") == "ok"
        return [
            F.when(ok, _invalid_detail(rules)).alias("invalid_detail"),
            *[columns[n].cast(schema[n].dataType).alias(n) for n in schema.fieldNames()],
        ]

    return df.select(*LINE_COLUMNS, *_built(f"{name}:typed", build), *extra)


def _date_paths(keys) -> dict[str, tuple[str, ...]]:
    out: dict[str, tuple[str, ...]] = {}
    for key in keys:
        out[key] = (key,)
        out[f"{key}__date"] = (key, "$date")
    return out


def _date_rules(f: dict[str, J.Field], keys) -> list[Rule]:
    return [
        (J.bad_date_wrapper(f[k], f[f"{k}__date"]), f"{k} is null, not an object or has a bad $date") for k in keys
    ]


# ---------------------------------------------------------------- users

USER_PATHS = {
    "id": ("_id",), "oid": ("_id", "$oid"), "state": ("state",), "role": ("role",), "active": ("active",),
    **_date_paths(schemas.USER_DATES),
}


def _user_plan():
    f = _fields(USER_PATHS)
    rules: list[Rule] = [(J.bad_object(f["id"]), "_id is null or not an object")]
    rules += _date_rules(f, schemas.USER_DATES)
    rules.append((f["role"].present & (f["role"].kind != "string"), "role is null or not a string"))
    columns = {
        "user_id": J.string_value(f["oid"].value),
        "state": J.string_value(f["state"].value),
        "created_date": J.epoch_date(inner=f["createdDate__date"]),
        "last_login": J.epoch_date(inner=f["lastLogin__date"]),
        "role": F.when(~f["role"].present, F.lit("")).otherwise(F.upper(J.string_value(f["role"].value))),
        "active": J.flag_value(f["active"]),
    }
    return rules, columns


def user_lines(lines: DataFrame) -> DataFrame:
    """Classified user lines with rejection detail and typed columns."""
    staged = _staged(classify_lines(lines, "users"), "users", USER_PATHS)
    return _typed(staged, "users", _user_plan, schemas.USERS)


# ---------------------------------------------------------------- brands

BRAND_PATHS = {
    "id": ("_id",), "oid": ("_id", "$oid"), "barcode": ("barcode",), "brandCode": ("brandCode",),
    "category": ("category",), "categoryCode": ("categoryCode",), "cpg": ("cpg",), "cpg_id": ("cpg", "$id"),
    "cpg_oid": ("cpg", "$id", "$oid"), "topBrand": ("topBrand",), "name": ("name",),
}


def _brand_plan():
    f = _fields(BRAND_PATHS)
    rules: list[Rule] = [
        (J.bad_object(f["id"]), "_id is null or not an object"),
        (J.bad_object(f["cpg"]), "cpg is null or not an object"),
        (J.bad_object(f["cpg_id"]), "cpg.$id is null or not an object"),
    ]
    columns = {
        "brand_id": J.string_value(f["oid"].value),
        "barcode": J.string_value(f["barcode"].value),
        "brand_code": J.string_value(f["brandCode"].value),
        "category": J.string_value(f["category"].value),
        "category_code": J.string_value(f["categoryCode"].value),
        "cpg_id": J.string_value(f["cpg_oid"].value),
        "top_brand": J.flag_value(f["topBrand"]),
        "name": J.string_value(f["name"].value),
    }
    return rules, columns


def brand_lines(lines: DataFrame) -> DataFrame:
    """Classified brand lines with rejection detail and typed columns."""
    staged = _staged(classify_lines(lines, "brands"), "brands", BRAND_PATHS)
    return _typed(staged, "brands", _brand_plan, schemas.BRANDS)


# ---------------------------------------------------------------- receipts

RECEIPT_PATHS = {
    "id": ("_id",), "oid": ("_id", "$oid"), "userId": ("userId",), "bonus": ("bonusPointsEarned",),
    "bonusReason": ("bonusPointsEarnedReason",), "points": ("pointsEarned",), "count": ("purchasedItemCount",),
    "status": ("rewardsReceiptStatus",), "total": ("totalSpent",),
    **_date_paths(schemas.RECEIPT_DATES),
}

ITEM_STRUCT = "struct<position:int,barcode:string,description:string,item_price:double,final_price:double,quantity_purchased:int>"
DROPPED_STRUCT = "struct<position:int,first_bad:boolean,element:string>"


# The keys of an item, all fetched as text in one step; NULL for an element that is no object.
ITEM_TEXTS = "array<struct<barcode:string,description:string,itemPrice:string,finalPrice:string,quantityPurchased:string>>"


def _item_field(texts: Column, i: Column, key: str) -> J.TextField:
    return J.TextField(texts[key], J.member(F.col("_arr")[i], key))


def _bad_element(texts: Column, i: Column) -> Column:
    """The flag that cuts the list."""
    price, final, quantity = (_item_field(texts, i, k) for k in ("itemPrice", "finalPrice", "quantityPurchased"))
    return texts.isNull() | J.bad_amount(price) | J.bad_amount(final) | J.bad_quantity(quantity)


def _typed_element(texts: Column, i: Column) -> Column:
    described = texts["description"].isNotNull() | _item_field(texts, i, "description").value.isNotNull()
    return F.struct(
        i.cast("int").alias("position"),
        texts["barcode"].alias("barcode"),
        F.when(described, texts["description"]).otherwise(F.lit("")).alias("description"),
        J.amount_value(_item_field(texts, i, "itemPrice")).alias("item_price"),
        J.amount_value(_item_field(texts, i, "finalPrice")).alias("final_price"),
        J.quantity_value(_item_field(texts, i, "quantityPurchased")).alias("quantity_purchased"),
    )


def _receipt_plan():
    f = _fields(RECEIPT_PATHS)
    rules: list[Rule] = [
        (~f["id"].present | (f["id"].kind != "object") | ~f["oid"].present, "_id is absent, not an object or lacks $oid")
    ]
    rules += _date_rules(f, schemas.RECEIPT_DATES)
    rules += [(J.bad_amount(f["points"]), "pointsEarned is null or not a number")]
    rules += [(J.bad_amount(f["total"]), "totalSpent is null or not a number")]
    columns = {
        "receipt_id": J.string_value(f["oid"].value),
        "user_id": J.string_value(f["userId"].value),
        "bonus_points_earned": J.whole_number(f["bonus"]),
        "bonus_reason": J.string_value(f["bonusReason"].value),
        "points_earned": J.amount_value(f["points"]),
        "item_count": J.whole_number(f["count"]),
        "status": J.string_value(f["status"].value),
        "total_spent": J.amount_value(f["total"]),
    }
    for key, name in schemas.RECEIPT_DATES.items():
        columns[name] = J.epoch_date(inner=f[f"{key}__date"])
    return rules, columns


def _receipt_extras():
    """Item list, modification time, the cut list and the dropped elements."""
    f = _fields(RECEIPT_PATHS)
    modify = f["modifyDate__date"]
    millis = F.try_variant_get(modify.value, "$", "double")
    ok = F.col("parse_status") == "ok"
    extra = [
        F.when(ok, F.col("_arr")).alias("_arr"),
        F.when(ok, F.col("_texts")).alias("_texts"),
        F.when(ok & (modify.kind == "number") & (millis != 0), millis).alias("modify_ms"),
    ]
    cut = F.coalesce(F.array_position(F.transform("_texts", _bad_element), True), F.lit(0)).cast("int")
    kept = F.when(F.col("_cut") == 0, F.col("_texts")).otherwise(F.slice("_texts", 1, F.col("_cut") - 1))
    n = F.coalesce(F.size("_arr"), F.lit(0))
    dropped = F.when(F.col("_cut") == 0, F.array().cast(f"array<{DROPPED_STRUCT}>")).otherwise(
        F.transform(
            F.slice("_arr", F.col("_cut"), n - F.col("_cut") + 1),
            lambda e, i: F.struct(
                (i + F.col("_cut") - 1).cast("int").alias("position"),
                (i == 0).alias("first_bad"),
                F.to_json(e).alias("element"),
            ),
        )
    )
    final = [
        F.coalesce(F.transform(kept, _typed_element), F.array().cast(f"array<{ITEM_STRUCT}>")).alias("items"),
        F.coalesce(dropped, F.array().cast(f"array<{DROPPED_STRUCT}>")).alias("dropped"),
        F.when(F.col("parse_status") == "ok", n).otherwise(F.lit(0)).cast("long").alias("n_elements"),
    ]
    lists = [
        F.try_variant_get(F.col("doc"), '$["rewardsReceiptItemList"]', kind).alias(name)
        for name, kind in (("_arr", "array<variant>"), ("_texts", ITEM_TEXTS))
    ]
    return lists, extra, cut, final


def receipt_lines(lines: DataFrame) -> DataFrame:
    """Classified receipt lines with typed header columns and their item lists.

    ``items`` holds the parsed elements before the first malformed one,
    ``dropped`` that element and every later one as JSON text,
    ``n_elements`` the list length (0 when the list is absent or not an array)
    and ``modify_ms`` the raw modification time, which orders re-exported versions.
    """
    lists, extra, cut, final = _built("receipts:extras", _receipt_extras)
    staged = _staged(classify_lines(lines, "receipts"), "receipts", RECEIPT_PATHS, keep=lists)
    typed = _typed(staged, "receipts", _receipt_plan, schemas.RECEIPTS, extra=extra)
    return (
        typed.withColumn("_cut", cut)
        .select(*LINE_COLUMNS, "invalid_detail", *schemas.RECEIPTS.fieldNames(), *final, "modify_ms")
    )


# ---------------------------------------------------------------- shared steps

_LINE_OF = {"users": user_lines, "brands": brand_lines, "receipts": receipt_lines}


def classified(exports: ExportLines, collection: str) -> DataFrame:
    """Lines of one collection with parse status, rejection detail and typed columns."""
    return _LINE_OF[collection](exports.of(collection))


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, decided after ``df`` is computed.

    A plain filter on parsed columns would be pushed below the projection
    that parses the document, so the parse would run once in the filter and
    again in the projection.  A generator is not pushed down: each row is
    turned into a one-row or empty array and inlined, so the parse and the
    rules run once per line.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*[F.col(c) for c in df.columns])))))


def line_schema(spark, collection: str):
    """Schema of the parsed lines of a collection (as the load stores them, without the raw text)."""
    from receiptlake import schemas as S

    empty = spark.createDataFrame([], S.EXPORT_LINE_SCHEMA)
    return _LINE_OF[collection](empty).drop("body").schema


def stored_survivors(lines: DataFrame) -> DataFrame:
    """Surviving lines of a stored parsed-lines table (a plain filter the reader can push down)."""
    return surviving(lines, stored=True)


def surviving(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Lines that parse as one object and break no rule.

    ``stored`` lines were parsed and written before: a plain filter reads only
    the columns asked for.
    """
    survives = (F.col("parse_status") == "ok") & (F.col("invalid_detail") == "")
    return lines.where(survives) if stored else keep_rows(lines, survives)


def first_per_key(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` in source order; NULL keys form one group.

    ``min`` over a struct led by (export_file, line_no) picks the earliest
    line; because (export_file, line_no) is unique the remaining fields
    never decide.  The aggregate is partial on the map side, so hot keys are
    collapsed before the shuffle.
    """
    packed = F.struct("export_file", "line_no", *[c for c in columns if c not in ("export_file", "line_no")])
    return rows.groupBy(key).agg(F.min(packed).alias("_first")).select("_first.*")


def item_id(line_id: Column, position: Column) -> Column:
    """Stable item key: the landing id of the receipt line and the list position."""
    return F.concat_ws("-", line_id.cast("string"), position.cast("string"))


def explode_items(receipts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per kept list element of each receipt row, with its parent key."""
    return receipts.select(
        "line_id", "receipt_id", *extra, F.explode("items").alias("_item")
    ).select(
        item_id(F.col("line_id"), F.col("_item.position")).alias("item_id"),
        "line_id",
        F.col("_item.position").alias("position"),
        "receipt_id",
        *extra,
        "_item.barcode",
        "_item.description",
        "_item.item_price",
        "_item.final_price",
        "_item.quantity_purchased",
    )


# ---------------------------------------------------------------- public operators


def normalize_users(exports: ExportLines) -> DataFrame:
    """One typed row per user id: the first surviving line in source order."""
    rows = surviving(classified(exports, "users"))
    return first_per_key(rows, "user_id", schemas.USERS.fieldNames()).select(*schemas.USERS.fieldNames())


def normalize_brands(exports: ExportLines) -> DataFrame:
    """One typed row per brand id: the first surviving line in source order."""
    rows = surviving(classified(exports, "brands"))
    return first_per_key(rows, "brand_id", schemas.BRANDS.fieldNames()).select(*schemas.BRANDS.fieldNames())


def normalize_receipts(exports: ExportLines) -> DataFrame:
    """One typed receipt header row per surviving line, without deduplication."""
    rows = surviving(classified(exports, "receipts"))
    return rows.select("line_id", *schemas.RECEIPTS.fieldNames())


def normalize_items(exports: ExportLines) -> DataFrame:
    """Item rows of every surviving receipt line, the list cut at its first malformed element."""
    rows = surviving(classified(exports, "receipts"))
    return explode_items(rows).select(
        "item_id", "line_id", "position", "receipt_id", "barcode", "description",
        "item_price", "final_price", "quantity_purchased",
    )


def _rejects_of(lines: DataFrame, stored: bool = False) -> DataFrame:
    malformed = F.col("parse_status") != "ok"
    detail = (
        F.when(F.col("parse_status") == "blank", F.lit("blank line"))
        .when(F.col("parse_status") == "not_object", F.lit("JSON value is not an object"))
        .when(malformed, F.lit("not valid JSON"))
        .otherwise(F.col("invalid_detail"))
    )
    rejected = malformed | (F.col("invalid_detail") != "")
    return (lines.where(rejected) if stored else keep_rows(lines, rejected)).select(
        "collection",
        "line_id",
        "export_file",
        "line_no",
        F.when(malformed, F.lit("malformed")).otherwise(F.lit("invalid")).alias("reason"),
        detail.alias("detail"),
        "body",
    )


def record_rejects(exports: ExportLines) -> DataFrame:
    """Every raw line that yields no normalised row, with a reason and detail."""
    parts = [_rejects_of(classified(exports, c)) for c in schemas.COLLECTIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dropped_items(exports: ExportLines) -> DataFrame:
    """Item elements lost when a surviving receipt's list is cut at a malformed element."""
    rows = surviving(classified(exports, "receipts"))
    return rows.select("line_id", "receipt_id", F.explode("dropped").alias("_d")).select(
        "line_id", "receipt_id", "_d.position", "_d.first_bad", "_d.element"
    )
