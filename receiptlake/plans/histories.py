"""What re-exported lines say about how receipts, members and monthly figures change.

All reports read every surviving line, before deduplication keeps one per id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.functions.amounts import amount_total, as_double, combined_total
from receiptlake.functions.values import month_label, status_key, utc_day

WAITING = ("SUBMITTED", "PENDING")
FINAL = ("FINISHED", "ACCEPTED", "REJECTED", "FLAGGED")
HOUR_MS = 3_600_000

_GROUP = ["month", "from_status", "to_status"]


def status_waits(receipt_lines: DataFrame) -> DataFrame:
    """One row per receipt that was ever waiting: when it started, how it ended and after how long.

    Versions are ordered by modification time, ties in source order.  The wait
    starts at the first waiting version and ends at the first final one after
    it; ``to_status`` and ``wait_ms`` are NULL for receipts that still wait.
    """
    versions = receipt_lines.where(
        F.col("receipt_id").isNotNull() & F.col("modify_date").isNotNull() & F.col("modify_ms").isNotNull()
    ).select(
        "receipt_id",
        F.struct(
            "modify_ms", "export_file", "line_no",
            status_key(F.col("status")).alias("status"), month_label(F.col("modify_date")).alias("month"),
        ).alias("version"),
    )
    starts = versions.where(F.col("version.status").isin(*WAITING)).groupBy("receipt_id").agg(F.min("version").alias("start"))
    ends = versions.where(F.col("version.status").isin(*FINAL)).select(F.col("receipt_id").alias("final_id"), "version")
    ended = (F.col("receipt_id") == F.col("final_id")) & (F.col("version") > F.col("start"))
    waits = starts.join(ends, ended, "left").groupBy("receipt_id").agg(F.min("start").alias("start"), F.min("version").alias("end"))
    return waits.select(
        "receipt_id", "start.month", F.col("start.status").alias("from_status"), F.col("end.status").alias("to_status"),
        (F.col("end.modify_ms") - F.col("start.modify_ms")).alias("wait_ms"),
    )


def _median_waits(waits: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Exact median wait per group.

    The counts per whole hour tell which hour holds the middle; only the waits
    of that hour are put in order, so no task ever holds a whole group.
    """
    group = Window.partitionBy(*_GROUP)
    total = F.sum("n").over(group)
    middle = (
        by_hour.where("hour is not null")
        .select(
            *_GROUP, "hour", "n", F.sum("n").over(group.orderBy("hour")).alias("until"),
            F.floor((total + 1) / 2).alias("low"), (F.floor(total / 2) + 1).alias("high"),
        )
        .where("until >= low and until - n < high")
        .select(*_GROUP, "hour", (F.col("until") - F.col("n")).alias("before"), "low", "high")
    )
    near = (
        waits.withColumn("hour", F.floor(F.col("wait_ms") / HOUR_MS))
        .join(middle, [*_GROUP, "hour"])
        .groupBy(*_GROUP, "hour", "before", "low", "high", "wait_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("until", F.col("before") + F.sum("n").over(Window.partitionBy(*_GROUP, "hour").orderBy("wait_ms")))
    )
    times = F.expr("int(low > until - n and low <= until) + int(high > until - n and high <= until)")
    return near.groupBy(*_GROUP).agg((F.sum(F.col("wait_ms") * times) / 2 / HOUR_MS).alias("median_hours"))


def receipt_status_transitions(receipt_lines: DataFrame) -> DataFrame:
    """How long receipts wait for a final status, per month, waiting status and final status."""
    waits = status_waits(receipt_lines)
    by_hour = waits.groupBy(*_GROUP, F.floor(F.col("wait_ms") / HOUR_MS).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("wait_ms").alias("ms"), F.max("wait_ms").alias("longest")
    )
    totals = by_hour.groupBy(*_GROUP).agg(
        F.sum("n").alias("receipt_count"),
        (F.sum("ms") / F.sum("n") / HOUR_MS).alias("avg_hours"),
        (F.max("longest") / HOUR_MS).alias("max_hours"),
    )
    return totals.join(_median_waits(waits, by_hour), _GROUP, "left").select(
        *_GROUP, "receipt_count", "avg_hours", "median_hours", "max_hours"
    )


def member_profile_changes(user_lines: DataFrame) -> DataFrame:
    """Members whose lines disagree on state or role, with the first and latest values.

    Equal profiles of a member are combined first, so a member exported very
    often is a few rows before the distinct values are counted.
    """
    place, profile = F.struct("export_file", "line_no"), F.struct("state", "role")
    profiles = (
        user_lines.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "state", "role")
        .agg(F.min(place).alias("first_at"), F.max(place).alias("last_at"))
    )
    members = profiles.groupBy("user_id").agg(
        F.min_by(profile, "first_at").alias("first"),
        F.max_by(profile, "last_at").alias("latest"),
        F.count_distinct(F.struct("state")).alias("state_count"),
        F.count_distinct(F.struct("role")).alias("role_count"),
    )
    return members.where("state_count > 1 or role_count > 1").select(
        "user_id",
        F.col("first.state").alias("first_state"), F.col("latest.state").alias("latest_state"),
        F.col("first.role").alias("first_role"), F.col("latest.role").alias("latest_role"),
        "state_count", "role_count",
    )


def monthly_restatements(receipt_lines: DataFrame, last_close: dt.date) -> DataFrame:
    """Figures of every scan month as they stood at each month end, up to the month of ``last_close``.

    At a month end only the lines exported by then are known, and each receipt
    counts through the newest of its known versions.  A version stays in force
    from one month end to another, so receipts are added up per scan month
    and such a span.  Those sums are few at any size of the input, and only
    they are repeated for the month ends within their span.
    """
    month = F.trunc(utc_day(F.col("exported_at")), "MM")
    version = F.struct("modify_ms", "export_file", "line_no", "scanned_date", "status", "total_spent")
    newest = receipt_lines.where("receipt_id is not null").groupBy("receipt_id", month.alias("since")).agg(F.max(version).alias("version"))
    months = Window.partitionBy("receipt_id").orderBy("since")
    known = newest.select(
        F.max("version").over(months).alias("version"), "since",
        F.coalesce(F.add_months(F.lead("since").over(months), -1), F.trunc(F.lit(last_close), "MM")).alias("until"),
    ).select("version.*", "since", "until")
    spans = known.groupBy(month_label(F.col("scanned_date")).alias("scan_month"), "since", "until").agg(
        F.count(F.lit(1)).alias("n"), amount_total("total_spent").alias("spent"), F.count_if(status_key(F.col("status")).isin(*WAITING)).alias("open")
    )
    closes = spans.withColumn("close", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))))
    return (
        closes.groupBy("scan_month", month_label(F.col("close")).alias("close_month"))
        .agg(F.sum("n").alias("receipt_count"), combined_total("spent").alias("spent"), F.sum("open").alias("open_count"))
        .select("scan_month", "close_month", "receipt_count", as_double(F.col("spent")).alias("total_spent"), "open_count")
    )
