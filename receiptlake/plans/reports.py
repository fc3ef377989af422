"""Business reports over the loaded tables.

All brand reports share one shape: items joined to brands on barcode
(broadcast behind a size check), then to receipts on receipt_id, then
grouped by the exact brand name.  Distinct receipt counts are planned by
Spark as a two-level aggregate (first on (name, receipt_id), then on name),
so a hot brand or barcode is combined on the map side.  Money is summed
exactly (``functions.amounts``), so totals do not depend on task order.

Reports that reach users aggregate to (user_id, name) before the user join,
so a member with a large share of all receipts becomes a handful of rows
before that shuffle.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.functions.amounts import amount_total, as_double, combined_total
from receiptlake.functions.values import month_label, rtrim_blank, status_key
from receiptlake.operators.brand_lines import item_brands, receipt_item_brand_lines

DEFAULT_STATUSES = ("ACCEPTED", "REJECTED")
# log2 of the registers of a distinct-count sketch: 0.4 % standard error.
SKETCH_BITS = 16


@dataclass(frozen=True)
class LoadedTables:
    """The four loaded tables."""

    users: DataFrame
    brands: DataFrame
    receipts: DataFrame
    items: DataFrame


def top_k(df: DataFrame, metric: str, k: int, name: str = "name") -> DataFrame:
    """The k rows with the largest ``metric``; ties by name ascending, NULL last."""
    return df.orderBy(F.desc(metric), F.asc_nulls_last(name)).limit(k)


# ---------------------------------------------------------------- brand receipt counts


def _receipt_names(t: LoadedTables, receipt_columns: tuple[str, ...] = ()) -> DataFrame:
    """(receipt_id, name, receipt columns...) for every item matching a brand."""
    pairs = item_brands(t.items, t.brands, ("receipt_id",))
    return pairs.join(t.receipts.select("receipt_id", *receipt_columns), "receipt_id")


def brand_receipt_counts(t: LoadedTables) -> DataFrame:
    """Distinct receipts per exact brand name, over all time."""
    return _receipt_names(t).groupBy("name").agg(F.count_distinct("receipt_id").alias("receipt_count"))


def top_brands_by_receipts(t: LoadedTables, k: int = 5) -> DataFrame:
    """Top k brand names by distinct receipts containing their barcodes (no date filter)."""
    return top_k(brand_receipt_counts(t), "receipt_count", k).select("name", "receipt_count")


def top_brand_names_by_receipts(t: LoadedTables, k: int = 5) -> DataFrame:
    """The names of :func:`top_brands_by_receipts`, ordered by the hidden count."""
    return top_brands_by_receipts(t, k).select("name")


def brand_monthly_receipts(t: LoadedTables) -> DataFrame:
    """Distinct receipts per brand name and purchase month ('yyyy-MM', NULL month its own group)."""
    rows = _receipt_names(t, ("purchase_date",)).withColumn("month", month_label(F.col("purchase_date")))
    return rows.groupBy(F.col("name").alias("brand_name"), "month").agg(
        F.count_distinct("receipt_id").alias("receipt_count")
    )


def monthly_brand_ranks(t: LoadedTables, max_rank: int = 10) -> DataFrame:
    """Brand names ranked by distinct receipts within each purchase month, ranks up to ``max_rank``.

    The window runs over the aggregated (name, month) counts, one partition
    per month; ``rank() <= n`` is planned as a per-month group limit.
    """
    by_month = Window.partitionBy("month").orderBy(F.desc("receipt_count"))
    ranked = brand_monthly_receipts(t).withColumn("brand_rank", F.rank().over(by_month))
    return (
        ranked.where(F.col("brand_rank") <= max_rank)
        .select("brand_name", "month", "receipt_count", F.col("brand_rank").cast("int"))
        .orderBy(F.asc_nulls_first("month"), "brand_rank", F.asc_nulls_last("brand_name"))
    )


def _approx_receipts() -> Column:
    """Aggregate: about how many distinct receipts; sketches of small groups stay small."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", SKETCH_BITS)).cast("double")


def approx_top_brands_by_receipts(t: LoadedTables, k: int = 5) -> DataFrame:
    """Top k brand names by an approximate distinct receipt count (HyperLogLog sketches)."""
    counts = _receipt_names(t).groupBy("name").agg(
        _approx_receipts().alias("receipt_count")
    )
    return top_k(counts, "receipt_count", k).select("name", "receipt_count")


def approx_brand_monthly_receipts(t: LoadedTables) -> DataFrame:
    """Approximate distinct receipts per brand name and purchase month."""
    rows = _receipt_names(t, ("purchase_date",)).withColumn("month", month_label(F.col("purchase_date")))
    return rows.groupBy(F.col("name").alias("brand_name"), "month").agg(
        _approx_receipts().alias("receipt_count")
    )


# ---------------------------------------------------------------- spend by brand


def brand_monthly_spend(t: LoadedTables) -> DataFrame:
    """Spend (price × quantity) and units per brand name and purchase month."""
    lines = item_brands(t.items, t.brands, ("receipt_id", "final_price", "quantity_purchased"))
    per_receipt = lines.groupBy("receipt_id", "name").agg(
        amount_total("final_price", "quantity_purchased").alias("spend"), F.sum("quantity_purchased").alias("units")
    )
    dated = per_receipt.join(t.receipts.select("receipt_id", "purchase_date"), "receipt_id")
    return dated.groupBy(
        F.col("name").alias("brand_name"), month_label(F.col("purchase_date")).alias("month")
    ).agg(as_double(combined_total("spend")).alias("total_spend"), F.sum("units").cast("long").alias("units"))


def _user_brand_totals(t: LoadedTables, users: DataFrame) -> DataFrame:
    """Spend and distinct receipts per brand name among receipts of the given users.

    Items are combined per (receipt, name) and then per (user, name) before
    the user join, so each user contributes at most one row per brand name.
    The count is exact because a loaded receipt_id names one receipt row.
    """
    lines = item_brands(t.items, t.brands, ("receipt_id", "final_price", "quantity_purchased"))
    per_receipt = lines.groupBy("receipt_id", "name").agg(amount_total("final_price", "quantity_purchased").alias("spend"))
    owned = per_receipt.join(
        t.receipts.where(F.col("user_id").isNotNull()).select("receipt_id", "user_id"), "receipt_id"
    )
    per_user = owned.groupBy("user_id", "name").agg(
        combined_total("spend").alias("spend"), F.count(F.lit(1)).alias("receipts")
    )
    known = per_user.join(users.where(F.col("user_id").isNotNull()).select("user_id"), "user_id", "left_semi")
    return known.groupBy("name").agg(
        as_double(combined_total("spend")).alias("total_spend"), F.sum("receipts").cast("long").alias("txn_count")
    )


def brand_totals_known_users(t: LoadedTables) -> DataFrame:
    """Spend and distinct receipts per brand name among receipts of known users."""
    return _user_brand_totals(t, t.users)


def top_brand_by_spend(t: LoadedTables, k: int = 1) -> DataFrame:
    """Brand name with the largest price × quantity among receipts of known users."""
    return top_k(brand_totals_known_users(t), "total_spend", k).select("name", "total_spend")


def top_brand_by_transactions(t: LoadedTables, k: int = 1) -> DataFrame:
    """Brand name with the most distinct receipts among receipts of known users."""
    return top_k(brand_totals_known_users(t), "txn_count", k).select("name", "txn_count")


def latest_scan_date(t: LoadedTables) -> _dt.date | None:
    """Default report date: the latest scanned_date among loaded receipts (never the clock)."""
    return t.receipts.agg(F.max("scanned_date")).first()[0]


def _as_of(t: LoadedTables, as_of: _dt.date | str | None) -> _dt.date | None:
    if as_of is None:
        return latest_scan_date(t)
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    return as_of


def new_users(t: LoadedTables, as_of: _dt.date, months: int = 6) -> DataFrame:
    """Users created between ``as_of`` minus ``months`` calendar months and ``as_of``, inclusive."""
    start = F.add_months(F.lit(as_of), -months)
    return t.users.where(F.col("created_date").between(start, F.lit(as_of)))


def top_brand_by_spend_new_users(t: LoadedTables, as_of=None, months: int = 6, k: int = 1) -> DataFrame:
    """Brand name with the largest spend among receipts of users created in the months before ``as_of``."""
    day = _as_of(t, as_of)
    totals = _user_brand_totals(t, new_users(t, day, months))
    return top_k(totals, "total_spend", k).select("name", "total_spend")


def top_brand_by_transactions_new_users(t: LoadedTables, as_of=None, months: int = 6, k: int = 1) -> DataFrame:
    """Brand name with the most distinct receipts among users created in the months before ``as_of``."""
    day = _as_of(t, as_of)
    totals = _user_brand_totals(t, new_users(t, day, months))
    return top_k(totals, "txn_count", k).select("name", "txn_count")


# ---------------------------------------------------------------- scan-month reports


def _scan_month_counts(t: LoadedTables, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Distinct receipts per (scan month start, name); optional [start, end) date range."""
    receipts = t.receipts.where(F.col("scanned_date").isNotNull())
    if start is not None:
        receipts = receipts.where((F.col("scanned_date") >= start) & (F.col("scanned_date") < end))
    pairs = item_brands(t.items, t.brands, ("receipt_id",)).join(
        receipts.select("receipt_id", F.trunc("scanned_date", "month").alias("month_start")), "receipt_id"
    )
    counts = pairs.groupBy("month_start", "name").agg(F.count_distinct("receipt_id").alias("receipt_count"))
    by_month = Window.partitionBy("month_start").orderBy(F.desc("receipt_count"))
    return counts.withColumn("brand_rank", F.rank().over(by_month).cast("int"))


def top_brands_in_month(t: LoadedTables, as_of=None, k: int = 5) -> DataFrame:
    """Top k brand names by distinct receipts scanned in the calendar month of ``as_of``."""
    day = _as_of(t, as_of)
    if day is None:
        return _scan_month_counts(t).select("name", "receipt_count").limit(0)
    start = F.trunc(F.lit(day), "month")
    counts = _scan_month_counts(t, start, F.add_months(start, 1))
    return top_k(counts, "receipt_count", k).select("name", "receipt_count")


def brand_rank_month_over_month(t: LoadedTables, as_of=None, k: int = 5) -> DataFrame:
    """This month's top k brands with their count and rank in the previous calendar month."""
    day = _as_of(t, as_of)
    cols = ["name", "receipt_count", "brand_rank", "prev_receipt_count", "prev_brand_rank"]
    if day is None:
        return t.brands.select(
            F.col("name"), *[F.lit(None).cast("long" if "count" in c else "int").alias(c) for c in cols[1:]]
        ).limit(0)
    start = F.trunc(F.lit(day), "month")
    prev_start = F.add_months(start, -1)
    counts = _scan_month_counts(t, prev_start, F.add_months(start, 1))
    current = top_k(counts.where(F.col("month_start") == start), "receipt_count", k)
    previous = counts.where(F.col("month_start") == prev_start).select(
        "name", F.col("receipt_count").alias("prev_receipt_count"), F.col("brand_rank").alias("prev_brand_rank")
    )
    joined = current.join(previous, current["name"].eqNullSafe(previous["name"]), "left").select(
        current["name"], "receipt_count", "brand_rank", "prev_receipt_count", "prev_brand_rank"
    )
    return joined.orderBy(F.desc("receipt_count"), F.asc_nulls_last("name"))


def monthly_top_brands_by_scan(t: LoadedTables, k: int = 5) -> DataFrame:
    """The month-over-month top-k report backfilled for every scan month."""
    counts = _scan_month_counts(t)
    pick = Window.partitionBy("month_start").orderBy(F.desc("receipt_count"), F.asc_nulls_last("name"))
    top = counts.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") <= k)
    previous = counts.select(
        F.add_months("month_start", 1).alias("month_start"),
        F.col("name").alias("_prev_name"),
        F.col("receipt_count").alias("prev_receipt_count"),
        F.col("brand_rank").alias("prev_brand_rank"),
    )
    joined = top.join(
        previous,
        (top["month_start"] == previous["month_start"]) & top["name"].eqNullSafe(previous["_prev_name"]),
        "left",
    )
    return joined.select(
        F.date_format(top["month_start"], "yyyy-MM").alias("month"),
        top["name"],
        "receipt_count",
        "brand_rank",
        "prev_receipt_count",
        "prev_brand_rank",
    ).orderBy("month", F.desc("receipt_count"), F.asc_nulls_last("name"))


# ---------------------------------------------------------------- status reports


def _status_receipts(t: LoadedTables, statuses) -> DataFrame:
    keys = [s.upper() for s in statuses]
    return t.receipts.withColumn("status_key", status_key(F.col("status"))).where(F.col("status_key").isin(keys))


def avg_spend_by_status(t: LoadedTables, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Mean receipt total per case-insensitive status among ``statuses``."""
    return (
        _status_receipts(t, statuses)
        .groupBy("status_key")
        .agg((as_double(amount_total("total_spent")) / F.count(F.lit(1))).alias("avg_spend"))
        .select(F.col("status_key").alias("status"), "avg_spend")
    )


def _item_units(t: LoadedTables) -> DataFrame:
    """Units and item rows per receipt_id, combined on the map side."""
    return t.items.groupBy("receipt_id").agg(
        F.sum("quantity_purchased").alias("item_units"), F.count(F.lit(1)).alias("item_rows")
    )


def items_by_status(t: LoadedTables, statuses=DEFAULT_STATUSES) -> DataFrame:
    """Total item quantity on receipts per case-insensitive status among ``statuses``."""
    joined = _status_receipts(t, statuses).select("receipt_id", "status_key").join(_item_units(t), "receipt_id")
    return joined.groupBy("status_key").agg(F.sum("item_units").cast("long").alias("total_items")).select(
        F.col("status_key").alias("status"), "total_items"
    )


def status_summary(t: LoadedTables) -> DataFrame:
    """Receipt count, spend and item units for every case-insensitive status."""
    rows = t.receipts.select("receipt_id", status_key(F.col("status")).alias("status_key"), "total_spent").join(
        _item_units(t), "receipt_id", "left"
    )
    return rows.groupBy("status_key").agg(
        F.count(F.lit(1)).alias("receipt_count"),
        as_double(amount_total("total_spent")).alias("total_spend"),
        (as_double(amount_total("total_spent")) / F.count(F.lit(1))).alias("avg_spend"),
        F.coalesce(F.sum("item_units"), F.lit(0)).cast("long").alias("total_items"),
    )


def status_variants(t: LoadedTables) -> DataFrame:
    """Raw spellings of receipt status and the key each is reported under."""
    return t.receipts.groupBy("status").agg(F.count(F.lit(1)).alias("receipt_count")).select(
        "status", status_key(F.col("status")).alias("status_key"), "receipt_count"
    )


def user_receipt_summary(t: LoadedTables) -> DataFrame:
    """Per loaded user: receipts, amount spent, item units and first and last scan dates."""
    per_receipt = t.receipts.where(F.col("user_id").isNotNull()).select(
        "receipt_id", "user_id", "total_spent", "scanned_date"
    ).join(_item_units(t).select("receipt_id", "item_units"), "receipt_id", "left")
    per_user = per_receipt.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("receipt_count"),
        amount_total("total_spent").alias("spent"),
        F.sum("item_units").alias("units"),
        F.min("scanned_date").alias("first_scanned"),
        F.max("scanned_date").alias("last_scanned"),
    )
    return t.users.select("user_id").join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("receipt_count", F.lit(0)).cast("long").alias("receipt_count"),
        F.coalesce(as_double(F.col("spent")), F.lit(0.0)).alias("total_spent"),
        F.coalesce("units", F.lit(0)).cast("long").alias("item_units"),
        "first_scanned",
        "last_scanned",
    )


def item_count_mismatch(t: LoadedTables) -> DataFrame:
    """Receipts whose stated item count differs from the quantities on their item lines."""
    rows = t.receipts.select("receipt_id", "item_count").join(_item_units(t), "receipt_id", "left")
    units = F.coalesce("item_units", F.lit(0)).cast("long")
    return rows.where(F.col("item_count") != units).select(
        "receipt_id",
        "item_count",
        units.alias("item_units"),
        F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"),
    )


def shared_barcodes(t: LoadedTables) -> DataFrame:
    """Barcodes held by more than one brand row."""
    return (
        t.brands.where(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.count(F.lit(1)).alias("brand_count"), F.count_distinct("name").alias("name_count"))
        .where(F.col("brand_count") >= 2)
    )


def receipt_lines(t: LoadedTables) -> DataFrame:
    """Joined line-level fact rows behind the brand reports."""
    return receipt_item_brand_lines(t.receipts, t.items, t.brands)


# ---------------------------------------------------------------- item quality


def bad_items_per_receipt(t: LoadedTables) -> DataFrame:
    """Per receipt, the number of items with a missing or blank barcode, price or quantity."""
    bad = (
        F.col("barcode").isNull()
        | rtrim_blank(F.col("barcode"))
        | F.col("final_price").isNull()
        | F.col("quantity_purchased").isNull()
    )
    return t.items.where(bad).groupBy("receipt_id").agg(F.count(F.lit(1)).alias("issue_count"))


PLACEHOLDER_DESCRIPTION = "ITEM NOT FOUND"


def placeholder_items(t: LoadedTables) -> DataFrame:
    """Receipts holding items marked ITEM NOT FOUND, with the number of such items."""
    text = F.upper(F.regexp_replace("description", r"^\s+|\s+$", ""))
    return (
        t.items.where(text == PLACEHOLDER_DESCRIPTION)
        .groupBy("receipt_id")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def _valid_key(c: str) -> Column:
    return F.col(c).isNotNull() & ~rtrim_blank(F.col(c))


def orphan_keys(t: LoadedTables) -> DataFrame:
    """Child rows whose non-blank key matches no parent key, per relationship.

    Children are first counted per key (map-side combined), so a hot key is
    one row before the anti join.
    """
    def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
        per_key = child.where(_valid_key(key)).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parents = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(key))
        return per_key.join(parents, key, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_count"))

    parts = [
        orphans(t.receipts, "user_id", t.users, "user_id").select(F.lit("receipts_users").alias("relationship"), "orphan_count"),
        orphans(t.items, "receipt_id", t.receipts, "receipt_id").select(F.lit("items_receipts").alias("relationship"), "orphan_count"),
        orphans(t.items, "barcode", t.brands, "barcode").select(F.lit("items_brands").alias("relationship"), "orphan_count"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "relationship", F.col("orphan_count").cast("long")
    )


# ---------------------------------------------------------------- stakeholder report


def stakeholder_report(t: LoadedTables) -> DataFrame:
    """The six business queries in order, as presentable text lines.

    Columns: section (1-6), query, line (order within the section) and text.
    Each section is the small result of its query; lines are numbered within
    a section only.
    """

    def section(n: int, query: str, df: DataFrame, text: Column, order: list[Column]) -> DataFrame:
        return df.select(
            F.lit(n).alias("section"),
            F.lit(query).alias("query"),
            F.row_number().over(Window.partitionBy(F.lit(n)).orderBy(*order)).cast("int").alias("line"),
            text.alias("text"),
        )

    name = F.coalesce(F.col("name"), F.lit("(no name)"))
    parts = [
        section(
            1, "top_brands_by_receipts", top_brands_by_receipts(t),
            F.concat(name, F.lit(" — "), F.col("receipt_count").cast("string"), F.lit(" receipts")),
            [F.desc("receipt_count"), F.asc_nulls_last("name")],
        ),
        section(
            2, "monthly_brand_ranks", monthly_brand_ranks(t),
            F.concat_ws(
                " ", F.coalesce(F.col("month"), F.lit("(no date)")), F.lit("#") , F.col("brand_rank").cast("string"),
                F.coalesce(F.col("brand_name"), F.lit("(no name)")), F.lit("—"), F.col("receipt_count").cast("string"), F.lit("receipts"),
            ),
            [F.asc_nulls_first("month"), F.asc("brand_rank"), F.asc_nulls_last("brand_name")],
        ),
        section(
            3, "avg_spend_by_status", avg_spend_by_status(t),
            F.concat(F.col("status"), F.lit(" — $"), F.format_number("avg_spend", 2)),
            [F.asc("status")],
        ),
        section(
            4, "items_by_status", items_by_status(t),
            F.concat(F.col("status"), F.lit(" — "), F.col("total_items").cast("string"), F.lit(" items")),
            [F.asc("status")],
        ),
        section(
            5, "top_brand_by_spend", top_brand_by_spend(t),
            F.concat(name, F.lit(" — $"), F.format_number("total_spend", 2)),
            [F.desc("total_spend"), F.asc_nulls_last("name")],
        ),
        section(
            6, "top_brand_by_transactions", top_brand_by_transactions(t),
            F.concat(name, F.lit(" — "), F.col("txn_count").cast("string"), F.lit(" transactions")),
            [F.desc("txn_count"), F.asc_nulls_last("name")],
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.orderBy("section", "line")


# ---------------------------------------------------------------- further analyses


def brand_category_monthly_spend(t: LoadedTables) -> DataFrame:
    """Spend, units and distinct receipts per brand category and purchase month.

    Items join every brand row sharing their barcode, as in the brand
    reports; items are combined per (receipt, category) before the receipt
    join, so each receipt contributes one row per category.
    """
    lines = item_brands(t.items, t.brands, ("receipt_id", "final_price", "quantity_purchased"), ("category",))
    per_receipt = lines.groupBy("receipt_id", "category").agg(
        amount_total("final_price", "quantity_purchased").alias("spend"), F.sum("quantity_purchased").alias("units")
    )
    dated = per_receipt.join(t.receipts.select("receipt_id", "purchase_date"), "receipt_id")
    return dated.groupBy("category", month_label(F.col("purchase_date")).alias("month")).agg(
        as_double(combined_total("spend")).alias("total_spend"),
        F.sum("units").cast("long").alias("units"),
        F.count(F.lit(1)).alias("receipt_count"),
    )


def points_award_latency(t: LoadedTables) -> DataFrame:
    """Per scan month and status: receipts, how many got points, and days from scan to award."""
    days = F.datediff("points_awarded_date", "scanned_date")
    return (
        t.receipts.where(F.col("scanned_date").isNotNull())
        .groupBy(month_label(F.col("scanned_date")).alias("scan_month"), status_key(F.col("status")).alias("status_key"))
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.count("points_awarded_date").alias("awarded_count"),
            F.avg(days).alias("avg_days_to_award"),
            F.max(days).alias("max_days_to_award"),
        )
    )


def member_signup_cohorts(t: LoadedTables) -> DataFrame:
    """Members per sign-up month and how many of them scanned a receipt in it and each later month.

    A cohort that never scanned has one row without an active month.  Receipts dated
    before the member's sign-up month do not count.

    Receipts are first reduced to distinct (member, scan month) pairs on the
    map side, so a very active member is a few rows before the member join.
    """
    active = (
        t.receipts.where(F.col("user_id").isNotNull() & F.col("scanned_date").isNotNull())
        .select("user_id", month_label(F.col("scanned_date")).alias("active_month"))
        .distinct()
    )
    members = t.users.where(F.col("user_id").isNotNull() & F.col("created_date").isNotNull()).select(
        "user_id", month_label(F.col("created_date")).alias("signup_month")
    )
    cohorts = members.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = active.join(members, "user_id").where("active_month >= signup_month").groupBy("signup_month", "active_month").agg(
        F.count(F.lit(1)).alias("active_members")
    )
    return cohorts.join(activity, "signup_month", "left").select(
        "signup_month", "active_month", "cohort_size", F.coalesce("active_members", F.lit(0)).cast("long").alias("active_members")
    )
