"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is its component's smallest node.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours under its smallest neighbour, then every node hangs its smaller
    neighbours and itself under the smallest of them.  The number of rounds
    grows with the logarithm of a component's size.  Each round only takes
    minima per node and joins, so a node with very many neighbours is combined
    before the shuffle and split by skew-join handling.
    """
    tree = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct()
    )
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return tree.select(F.col("child").alias("node"), F.col("parent").alias("root")).union(
                tree.select("parent", "parent").distinct()
            )
        before = state
        both = tree.select(F.col("child").alias("node"), F.col("parent").alias("other")).union(tree.select("parent", "child"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("child"), F.col("least").alias("parent")).distinct()
        large = checkpointed(large)
        low = large.groupBy("child").agg(F.min("parent").alias("least"))
        small = large.join(low, "child").where("parent <> least").select(F.col("parent").alias("child"), F.col("least").alias("parent"))
        tree = checkpointed(small.union(low.select("child", F.col("least").alias("parent"))).distinct())
