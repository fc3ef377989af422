"""What members did and where they lived when they did it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.functions.amounts import added, amount_total, as_double, combined_total
from receiptlake.functions.values import month_label, utc_day


def member_states(user_lines: DataFrame) -> DataFrame:
    """(user_id, days, first, last): for every member the states their export lines gave.

    ``days`` holds the last line of each export day (UTC); lines are ordered by
    file and line number, not by time.  Lines of a day are combined before
    they are gathered, so even a member exported over and over has one entry
    per day at most.
    """
    state = F.trim(F.upper("state"))
    line = F.struct("export_file", "line_no", state.alias("state"))
    lines = user_lines.where(F.col("user_id").isNotNull() & (state != ""))
    daily = lines.groupBy("user_id", utc_day(F.col("exported_at")).alias("day")).agg(F.min(line).alias("first"), F.max(line).alias("last"))
    return daily.groupBy("user_id").agg(
        F.collect_list(F.struct("day", "last")).alias("days"), F.min("first").alias("first"), F.max("last").alias("last")
    )


def spend_by_member_state(receipts: DataFrame, states: DataFrame) -> DataFrame:
    """Receipts, active members and spend per scan month and the state each member had on the day of the scan.

    That is the state of their last line exported until then, or of their first
    line if all came later.  Receipts are added up per member and day before
    members are looked up, so a very active member is a few rows.
    """
    visits = receipts.groupBy("user_id", "scanned_date").agg(F.count(F.lit(1)).alias("n"), amount_total("total_spent").alias("spend"))
    until = F.array_max(F.transform(F.filter("days", lambda d: d["day"] <= F.col("scanned_date")), lambda d: d["last"]))
    state = F.when(F.col("scanned_date").isNull(), F.col("last.state")).otherwise(F.coalesce(until["state"], F.col("first.state")))
    return (
        visits.join(states, "user_id", "left")
        .groupBy(month_label(F.col("scanned_date")).alias("month"), state.alias("state"))
        .agg(F.sum("n").alias("receipt_count"), F.count_distinct("user_id").alias("member_count"), combined_total("spend").alias("spend"))
        .select("month", "state", "receipt_count", "member_count", as_double(F.col("spend")).alias("total_spend"))
    )


def member_points_ledger(receipts: DataFrame) -> DataFrame:
    """Every award of points in order per member, with the member's total so far.

    ``receipts`` has one row per receipt.  A member's days are added up and
    put in order first; the awards of a day then start from the total of the
    days before.  So no task ever orders all awards of one member.
    """
    awards = receipts.where("user_id is not null and points_awarded_date is not null").select(
        "receipt_id", "user_id", "points_awarded_date", "points_earned"
    )
    days = awards.groupBy("user_id", "points_awarded_date").agg(amount_total("points_earned").alias("points"))
    earlier = Window.partitionBy("user_id").orderBy("points_awarded_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "points_awarded_date", combined_total("points", earlier).alias("before"))
    day = Window.partitionBy("user_id", "points_awarded_date").orderBy("receipt_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        awards.join(before, ["user_id", "points_awarded_date"])
        .withColumn("running", added(F.col("before"), amount_total("points_earned", over=day)))
        .select("receipt_id", "user_id", "points_awarded_date", "points_earned", as_double(F.col("running")).alias("running_points"))
    )
