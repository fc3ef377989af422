"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of a hash ring, and a document belongs to the arc
its id hashes to.  Shards have a capacity that sums to the number of documents,
so their row counts differ by one at most.  What an arc's full shard cannot
take continues clockwise to the next shards with room.  How many documents go
from each arc to which shard is decided on the counts per arc alone; the
documents then find their shard by their rank within the arc.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.llm.storage import checkpointed

#: Virtual nodes of each shard.
VIRTUAL_NODES = 64
#: Positions on the ring.
RING = 1 << 40


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the arcs in ring order, and the shard that owns each."""
    nodes = sorted((xxhash.xxh64_intdigest(f"{s}/{v}") % RING, s) for s in range(shards) for v in range(virtual_nodes))
    return np.array([n for n, _ in nodes]), np.array([s for _, s in nodes])


def bounded_loads(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[tuple[int, int, int, int]]:
    """(arc, first rank, shard, first slot): which ranks of each arc go to which shard.

    ``counts`` are the documents of each arc.  Shards first take from their own
    arcs in ring order up to their capacity; the rest continues clockwise.
    """
    total = int(counts.sum())
    capacity = np.full(shards, total // shards)
    capacity[: total % shards] += 1
    used = np.zeros(shards, np.int64)
    moves, rest = [], []
    for arc, shard in enumerate(owners.tolist()):
        own = min(int(counts[arc]), int(capacity[shard] - used[shard]))
        if own:
            moves.append((arc, 0, shard, int(used[shard])))
            used[shard] += own
        if own < counts[arc]:
            rest.append((arc, own))
    for arc, rank in rest:
        at = arc
        while rank < counts[arc]:
            at = (at + 1) % len(owners)
            shard = int(owners[at])
            taken = min(int(counts[arc]) - rank, int(capacity[shard] - used[shard]))
            if taken:
                moves.append((arc, rank, shard, int(used[shard])))
                used[shard] += taken
                rank += taken
    return moves


def assign_shards(documents: DataFrame, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``documents`` (with ``doc_id``) plus ``shard``, ``slot`` (0, 1, ... within the shard) and ``home_shard``.

    ``home_shard`` owns the document's arc; it differs from ``shard`` only for
    overflow.  Repeated rows are placed as often as they occur; null ids share
    one position on the ring.  An empty table gives an empty result, and columns
    that already have the new names are replaced.
    """
    ends, owners = ring(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, position.to_numpy()) % len(ends)).astype("int32")

    position = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(RING))
    rows = checkpointed(documents.withColumn("_position", position).withColumn("_arc", arc_of("_position")))
    counts = np.zeros(len(ends), np.int64)
    for arc, n in rows.groupBy("_arc").count().collect():
        counts[arc] = n
    moves = np.array(sorted(bounded_loads(counts, owners, shards)), np.int64).reshape(-1, 4)
    keys = moves[:, 0] << 48 | moves[:, 1]

    @F.pandas_udf("shard int, slot long, home_shard int")
    def placed(arc: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = number.to_numpy().astype(np.int64) - 1
        at = np.searchsorted(keys, arc.to_numpy().astype(np.int64) << 48 | rank, "right") - 1
        return pd.DataFrame({
            "shard": moves[at, 2].astype(np.int32),
            "slot": moves[at, 3] + rank - moves[at, 1],
            "home_shard": owners[arc].astype(np.int32),
        })

    number = F.row_number().over(Window.partitionBy("_arc").orderBy("_position", "doc_id"))
    others = [c for c in documents.columns if c not in ("shard", "slot", "home_shard")]
    return rows.withColumn("_place", placed("_arc", number)).select(*others, "_place.*")
