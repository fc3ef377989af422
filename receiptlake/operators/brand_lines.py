"""Joins behind the brand reports: items to brands on barcode, then to receipts.

Brands are joined first, because most of the work is dropping items whose
barcode no brand holds.  The brand catalogue is broadcast only after its row
count is checked against :data:`BROADCAST_BRAND_ROWS`; beyond that the join
is a shuffle join, where adaptive execution splits a hot barcode's
partition.  An item matching several brand rows is repeated once per brand
row, as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest brand table (rows) that is broadcast to every task.  A brand row is
# at most a few hundred bytes, so this bounds the broadcast to tens of MB.
BROADCAST_BRAND_ROWS = 250_000
# Beyond that limit, each barcode's items are spread over this many salts.
BARCODE_SALTS = 32


def brand_side(brands: DataFrame, columns: tuple[str, ...] = ("name",), limit: int = BROADCAST_BRAND_ROWS) -> DataFrame:
    """Brands reduced to the join key and the columns a report needs.

    Broadcast when the table is provably small (its row count, read from
    file metadata for a plain table scan), otherwise left to a shuffle join.
    """
    side = brands.where(F.col("barcode").isNotNull()).select("barcode", *columns)
    if brands.count() <= limit:
        return F.broadcast(side)
    return side


def item_brands(
    items: DataFrame,
    brands: DataFrame,
    item_columns: tuple[str, ...],
    brand_columns: tuple[str, ...] = ("name",),
    limit: int = BROADCAST_BRAND_ROWS,
    salts: int = BARCODE_SALTS,
) -> DataFrame:
    """Items joined to every brand row sharing their barcode (inner, exact strings).

    A brand table within ``limit`` rows is broadcast.  A larger one is joined
    by shuffle on (barcode, salt): each item takes a salt from a hash of its
    own columns, and each brand row is repeated once per salt, so the items
    of one very common barcode are spread over ``salts`` tasks instead of one.
    The salt depends only on the row, so a retried task sees the same salt.
    """
    left = items.where(F.col("barcode").isNotNull()).select("barcode", *item_columns)
    side = brands.where(F.col("barcode").isNotNull()).select("barcode", *brand_columns)
    if brands.count() <= limit:
        return left.join(F.broadcast(side), "barcode")
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int"))
    spread = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(spread, ["barcode", "_salt"]).drop("_salt")


def receipt_item_brand_lines(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """Line-level fact rows: each item beside its receipt and every brand row with its barcode."""
    joined = item_brands(
        items,
        brands,
        ("item_id", "receipt_id", "final_price", "quantity_purchased"),
        ("brand_id", "name"),
    ).join(
        receipts.select("receipt_id", "user_id", "status", "purchase_date", "scanned_date"),
        "receipt_id",
    )
    return joined.select(
        "item_id",
        "brand_id",
        "receipt_id",
        "user_id",
        "status",
        "purchase_date",
        "scanned_date",
        "barcode",
        "final_price",
        "quantity_purchased",
        (F.col("final_price") * F.col("quantity_purchased")).alias("line_amount"),
        "name",
    )
