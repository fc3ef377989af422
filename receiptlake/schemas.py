"""Declared shapes of the loaded tables and the raw export envelope.

Everything that names a table, a column, a key or a length limit is declared
here once; loaders, checks and reports read it from this module.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Collections of the rewards programme and the landing table each arrives in.
COLLECTIONS = ("users", "brands", "receipts")
EXPORT_TABLES = {
    "users": "user_exports",
    "brands": "brand_exports",
    "receipts": "receipt_exports",
}

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("export_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("exported_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

S, D, I, F, B = T.StringType(), T.DateType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _struct(
    ("user_id", S), ("state", S), ("created_date", D), ("last_login", D), ("role", S), ("active", B)
)
BRANDS = _struct(
    ("brand_id", S), ("barcode", S), ("brand_code", S), ("category", S),
    ("category_code", S), ("cpg_id", S), ("top_brand", B), ("name", S),
)
RECEIPTS = _struct(
    ("receipt_id", S), ("user_id", S), ("bonus_points_earned", I), ("bonus_reason", S),
    ("create_date", D), ("scanned_date", D), ("finished_date", D), ("modify_date", D),
    ("points_awarded_date", D), ("points_earned", F), ("purchase_date", D), ("item_count", I),
    ("status", S), ("total_spent", F),
)
ITEMS = _struct(
    ("item_id", S), ("receipt_id", S), ("barcode", S), ("description", S),
    ("item_price", F), ("final_price", F), ("quantity_purchased", I),
)

# The four loaded tables, in the order they are written and listed.
TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "brands": BRANDS,
    "receipts": RECEIPTS,
    "items": ITEMS,
}

# Primary key of each loaded table: non-null and unique.
KEYS = {"users": "user_id", "brands": "brand_id", "receipts": "receipt_id", "items": "item_id"}

# Maximum string lengths in characters (the VARCHAR(n) sizes of the relational model).
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "users": {"user_id": 50, "state": 10, "role": 20},
    "brands": {
        "brand_id": 50, "barcode": 100, "brand_code": 100, "category": 100,
        "category_code": 100, "cpg_id": 50, "name": 255,
    },
    "receipts": {"receipt_id": 50, "user_id": 50, "status": 50},
    "items": {"receipt_id": 50, "barcode": 100},
}

# Columns every loaded table must expose, for the column check.
EXPECTED_COLUMNS: dict[str, list[str]] = {t: s.fieldNames() for t, s in TABLES.items()}

# Quarantined lines and list elements, written beside the loaded tables.
REJECTS = T.StructType(
    [
        T.StructField("collection", S, True),
        T.StructField("line_id", T.LongType(), True),
        T.StructField("export_file", S, True),
        T.StructField("line_no", I, True),
        T.StructField("position", I, True),
        T.StructField("reason", S, True),
        T.StructField("detail", S, True),
        T.StructField("body", S, True),
    ]
)

# Raw document keys the loaders read, per collection; "items" are the
# elements of a receipt's rewardsReceiptItemList.
RAW_FIELDS: dict[str, list[str]] = {
    "users": ["_id", "state", "createdDate", "lastLogin", "role", "active"],
    "brands": ["_id", "barcode", "brandCode", "category", "categoryCode", "cpg", "topBrand", "name"],
    "receipts": [
        "_id", "userId", "bonusPointsEarned", "bonusPointsEarnedReason", "createDate",
        "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate", "pointsEarned",
        "purchaseDate", "purchasedItemCount", "rewardsReceiptItemList", "rewardsReceiptStatus",
        "totalSpent",
    ],
    "items": ["barcode", "description", "itemPrice", "finalPrice", "quantityPurchased"],
}

# Date wrappers ({"$date": epoch ms}) and the column each becomes.
USER_DATES = {"createdDate": "created_date", "lastLogin": "last_login"}
RECEIPT_DATES = {
    "createDate": "create_date",
    "dateScanned": "scanned_date",
    "finishedDate": "finished_date",
    "modifyDate": "modify_date",
    "pointsAwardedDate": "points_awarded_date",
    "purchaseDate": "purchase_date",
}
