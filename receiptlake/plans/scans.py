"""Scanned receipts looked at again: repeated scans, misread prices, and when members were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.functions.amounts import amount_total, as_double, combined_total
from receiptlake.plans.reports import LoadedTables

#: Two receipts look alike if they share so many barcodes, and one in so many of those on either.
LEAST_SHARED = 2
SHARED_OF = 2
#: Prices above this count as this much; it leaves room for exact products.
_HIGHEST_PRICE = 1e13


def _baskets(t: LoadedTables) -> DataFrame:
    """(receipt_id, user_id, purchase_date, basket): the barcodes of every receipt, the rarest first."""
    scanned = t.items.where(F.trim("barcode") != "").select("receipt_id", "barcode").distinct()
    frequency = scanned.groupBy("barcode").agg(F.count(F.lit(1)).alias("n"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("n", "barcode"))), lambda x: x["barcode"])
    baskets = scanned.join(frequency, "barcode").groupBy("receipt_id").agg(ordered.alias("basket")).where(F.size("basket") >= LEAST_SHARED)
    dated = t.receipts.where("user_id is not null and purchase_date is not null").select("receipt_id", "user_id", "purchase_date")
    return baskets.join(dated, "receipt_id")


def repeated_receipt_scans(t: LoadedTables) -> DataFrame:
    """Pairs of receipts of different members with purchases a day apart at most and largely equal items.

    With barcodes in one order for all, two baskets that are alike enough share
    one among their first few already.  So only receipts with such a barcode
    and a fitting day meet, and as the rarest barcodes come first, few do.
    """
    size = F.size("basket")
    first = size - F.greatest(F.lit(LEAST_SHARED), F.ceil(size / SHARED_OF)).cast("int") + 1
    baskets = _baskets(t).withColumn("first", F.slice("basket", F.lit(1), first))
    columns = ["receipt_id", "user_id", "basket", "first"]
    days = F.explode(F.array(*[F.date_add("purchase_date", k) for k in (-1, 0, 1)])).alias("day")
    a = baskets.select(days, *[F.col(c).alias(f"{c}_a") for c in columns]).withColumn("barcode", F.explode("first_a"))
    b = baskets.select(F.col("purchase_date").alias("day"), *[F.col(c).alias(f"{c}_b") for c in columns]).withColumn("barcode", F.explode("first_b"))
    shared = F.size(F.array_intersect("basket_a", "basket_b"))
    either = F.size("basket_a") + F.size("basket_b") - F.col("shared")
    return (
        a.join(b, ["day", "barcode"])
        .where((F.col("receipt_id_a") < F.col("receipt_id_b")) & (F.col("user_id_a") != F.col("user_id_b")))
        .where((F.size("basket_a") * SHARED_OF >= F.size("basket_b")) & (F.size("basket_b") * SHARED_OF >= F.size("basket_a")))
        # A pair with several such barcodes counts at the first.
        .where(F.array_intersect("first_a", "first_b")[0] == F.col("barcode"))
        .withColumn("shared", shared).withColumn("either", either)
        .where((F.col("shared") >= LEAST_SHARED) & (F.col("shared") * SHARED_OF >= F.col("either")))
        .select(
            F.col("receipt_id_a").alias("receipt_a"), F.col("receipt_id_b").alias("receipt_b"),
            F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b"),
            F.col("shared").cast("long").alias("shared_barcodes"), (F.col("shared") / F.col("either")).alias("similarity"),
        )
    )


def barcode_price_outliers(t: LoadedTables, factor: int = 10) -> DataFrame:
    """Items priced at ``factor`` times the median price of their barcode or more, or at a ``factor``-th or less.

    Equal prices are counted first, so the median of a very common barcode is
    found among its few different prices.  Prices are compared as decimals.
    """
    priced = t.items.where((F.trim("barcode") != "") & (F.col("final_price") > 0) & ~F.isnan("final_price"))
    amount = F.least("final_price", F.lit(_HIGHEST_PRICE)).cast("decimal(24,10)")
    prices = priced.groupBy("barcode", "final_price").agg(F.count(F.lit(1)).alias("n")).withColumn("amount", amount)
    barcode = Window.partitionBy("barcode")
    # The middle one or two of all prices in order: places (total + 1) div 2 and total div 2 + 1.
    ranked = prices.withColumn("total", F.sum("n").over(barcode)).withColumn("until", F.sum("n").over(barcode.orderBy("final_price")))
    times = F.expr("int((total + 1) div 2 between until - n + 1 and until) + int(total div 2 + 1 between until - n + 1 and until)")
    twice = F.sum((F.col("amount") * times.cast("decimal(1,0)")).cast("decimal(26,10)")).over(barcode).cast("decimal(26,10)")
    many = F.lit(2 * factor).cast("decimal(8,0)")
    double = F.lit(2).cast("decimal(1,0)")
    outliers = (
        ranked.withColumn("twice", twice)
        .where((F.col("amount") * double >= F.col("twice") * F.lit(factor).cast("decimal(8,0)")) | (F.col("amount") * many <= F.col("twice")))
        .select("barcode", "final_price", (F.col("twice") / 2).cast("double").alias("median_price"), F.col("total").alias("price_count"))
    )
    return priced.join(outliers, ["barcode", "final_price"]).select(
        "receipt_id", F.element_at(F.split("item_id", "-"), -1).cast("int").alias("position"), "barcode", "final_price", "median_price", "price_count"
    )


def member_scan_sessions(t: LoadedTables, max_gap: int = 30) -> DataFrame:
    """Each member's active periods: runs of scan days without a gap of more than ``max_gap`` days.

    Receipts are added up per member and day first, so even the most active
    member has one row per day when days are put in order.
    """
    scans = t.receipts.where("user_id is not null and scanned_date is not null")
    days = scans.groupBy("user_id", "scanned_date").agg(F.count(F.lit(1)).alias("n"), amount_total("total_spent").alias("spend"))
    member = Window.partitionBy("user_id").orderBy("scanned_date")
    away = F.date_diff("scanned_date", F.lag("scanned_date").over(member))
    begins = F.col("away").isNull() | (F.col("away") > max_gap)
    periods = days.withColumn("away", away).withColumn("period", F.sum(begins.cast("int")).over(member))
    return (
        periods.groupBy("user_id", "period")
        .agg(
            F.min("scanned_date").alias("first_day"), F.max("scanned_date").alias("last_day"), F.count(F.lit(1)).alias("scan_days"),
            F.sum("n").alias("receipt_count"), combined_total("spend").alias("spend"), F.min_by("away", "scanned_date").alias("days_away"),
        )
        .select("user_id", "first_day", "last_day", "scan_days", "receipt_count", as_double(F.col("spend")).alias("total_spent"), "days_away")
    )
