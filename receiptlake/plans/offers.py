"""Brands to offer to members, from what members with similar purchases bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.operators.brand_lines import item_brands
from receiptlake.plans.catalogue import pairs_within
from receiptlake.plans.reports import LoadedTables
from receiptlake.session import checkpointed

#: The likeness of up to so many names to each other is sent to every task: 8 bytes for each two, 72 MB at most.
BROADCAST_NAMES = 3000
#: Purchases (a member and a name) that one task compares with all other names.
PURCHASES_PER_TASK = 50_000
#: Scores closer than this are equal.
SAME_SCORE = 1e-9


def _likeness(bought: DataFrame) -> DataFrame:
    """(name_id, others, likeness): for every name the names bought by the same members, and how alike each is.

    A name is infinitely unlike itself: that keeps the names a member has
    bought already out of their offers.
    """
    together = pairs_within(bought, "user_id", ("name_id",)).where("name_id_a <= name_id_b").groupBy("name_id_a", "name_id_b").agg(F.count(F.lit(1)).alias("n"))
    together = checkpointed(together)
    buyers = together.where("name_id_a = name_id_b")
    alike = (
        together.join(buyers.select("name_id_a", F.col("n").alias("buyers_a")), "name_id_a")
        .join(buyers.select("name_id_b", F.col("n").alias("buyers_b")), "name_id_b")
        .withColumn("likeness", F.col("n") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b")))
    )
    one, other = F.col("name_id_a"), F.col("name_id_b")
    entries = F.when(one == other, F.array(F.struct(one.alias("name_id"), one.alias("other"), F.lit(float("-inf")).alias("likeness")))).otherwise(
        F.array(F.struct(one.alias("name_id"), other.alias("other"), "likeness"), F.struct(other.alias("name_id"), one.alias("other"), "likeness"))
    )
    listed = alike.select(F.inline(entries)).groupBy("name_id").agg(F.collect_list(F.struct("other", "likeness")).alias("near"))
    return listed.select("name_id", F.col("near.other").alias("others"), F.col("near.likeness").alias("likeness"))


def _best_scores(bought: DataFrame, likeness: DataFrame, k: int) -> DataFrame:
    """(user_id, name_id, score): every member's ``k`` highest scores above 0, and those that equal the last of them.

    Each member's scores are the sum of a few rows of one matrix, the likeness
    of all names, so a score that is not among the best never becomes a row.
    """
    rows = likeness.toArrow()
    ids, others, values = (rows[c].combine_chunks() for c in likeness.columns)
    known = np.sort(ids.to_numpy())
    matrix = np.zeros((len(known), len(known)))
    row = np.repeat(np.searchsorted(known, ids.to_numpy()), others.value_lengths().to_numpy())
    matrix[row, np.searchsorted(known, others.flatten().to_numpy())] = values.flatten().to_numpy()
    shared = bought.sparkSession.sparkContext.broadcast((known, matrix))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, matrix = shared.value
        for batch in batches:
            found = []
            for names in batch["names"]:
                scores = matrix[np.searchsorted(known, names)].sum(axis=0)
                best = np.flatnonzero(scores > 0)
                if len(best) > k:
                    last, lower = np.inf, np.partition(scores[best], -k)[-k]
                    while lower < last:
                        last = lower
                        lower = scores[best].min(where=scores[best] > last - SAME_SCORE, initial=last)
                    best = best[scores[best] >= last]
                found.append((best, scores[best]))
            users = np.repeat(batch["user_id"].to_numpy(), [len(best) for best, _ in found])
            yield pd.DataFrame({"user_id": users, "name_id": known[np.concatenate([b for b, _ in found])], "score": np.concatenate([s for _, s in found])})

    baskets = bought.groupBy("user_id").agg(F.collect_list("name_id").alias("names"))
    return baskets.mapInPandas(score, "user_id string, name_id long, score double")


def member_brand_offers(t: LoadedTables, k: int = 5, broadcast_names: int = BROADCAST_NAMES) -> DataFrame:
    """For each member the ``k`` brand names to offer next, best first.

    Two names are alike if the same members bought them; a name's score is its
    likeness to all that the member bought.  Purchases are dealt to tasks by
    member, and each task adds up its members' scores from the likeness of all
    names, so only the best scores are shuffled.  Only a catalogue of more than
    ``broadcast_names`` names is joined by shuffle instead.
    """
    # Numbers that rise with the names: rows of a sorted table are numbered in its order.
    names = t.brands.where("name is not null and barcode is not null").select("name").distinct().orderBy("name")
    names = checkpointed(names.withColumn("name_id", F.monotonically_increasing_id()))
    barcodes = t.brands.join(names, "name").select("barcode", "name_id").distinct()
    carried = item_brands(t.items, barcodes, ("receipt_id",), ("name_id",)).distinct()
    members = t.receipts.where("user_id is not null").select("receipt_id", "user_id")
    bought = checkpointed(carried.join(members, "receipt_id").select("user_id", "name_id").distinct())

    likeness = _likeness(bought)
    if names.count() <= broadcast_names:
        tasks = max(bought.sparkSession.sparkContext.defaultParallelism, bought.count() // PURCHASES_PER_TASK)
        scores = _best_scores(bought.repartition(tasks, "user_id"), likeness, k)
    else:
        scores = (
            bought.join(likeness, "name_id")
            .select("user_id", F.inline(F.arrays_zip("others", "likeness")).alias("name_id", "likeness"))
            .groupBy("user_id", "name_id").agg(F.sum("likeness").alias("score")).where("score > 0")
        )

    # Equal scores share the place of the first of them, and go by name.
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "name_id")
    placed = scores.select("*", F.row_number().over(best).alias("place"), (F.lag("score").over(best) - F.col("score")).alias("behind"))
    first = F.when(F.col("behind").isNull() | (F.col("behind") >= SAME_SCORE), F.col("place"))
    shared = placed.withColumn("place", F.max(first).over(best)).where(F.col("place") <= k)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place", "name_id"))
    offers = shared.withColumn("offer_rank", rank).where(F.col("offer_rank") <= k)
    return offers.join(names, "name_id").select("user_id", "offer_rank", F.col("name").alias("brand_name"), "score")
