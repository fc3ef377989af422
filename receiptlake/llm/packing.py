"""Packing of tokenised documents into as few fixed-length sequences as possible.

Documents are packed by their length alone, so the problem is stated over the
histogram of lengths, whose size does not depend on the corpus.  A
configuration is a set of lengths that fits one sequence; the linear program
asks for the least total of configurations that covers the histogram.  It is
solved with multiplicative weights: lengths covered less so far weigh more, a
knapsack dynamic program finds the heaviest configuration, which is then used
a little.  Amounts are rounded down, the program is solved again for the
lengths left over, and the last few of them go where they fit best.  Spark then gives each piece the place planned for its rank
among the pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.llm.storage import checkpointed
from receiptlake.llm.tokens import Words

SEQUENCE_TOKENS = 4096
#: Id that ends every document.
END_ID = 1
#: Lengths are grouped into classes of this many tokens for the linear program.
GRAIN = 32
#: Share of a class that one step of the solver covers at most.
STEP = 0.1
#: The program is solved again over what is left, so often, after using this share of its solution.
#: The last configurations of a cover overlap; so they are replaced by better ones.
ROUNDS = 4
USED = 0.8
#: Parts that each length's pieces are ranked in, so that a common length is not sorted in one task.
PARTS = 32


def heaviest_configuration(weights: np.ndarray) -> np.ndarray:
    """How often to take each size 1..n so that sizes sum to n at most and weights to the most."""
    room = len(weights)
    best = np.zeros(room + 1)
    taken = np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        value = weights[:c] + best[c - 1 :: -1]
        k = int(value.argmax())
        best[c], taken[c] = value[k], k + 1
    amounts = np.zeros(room, np.int64)
    while room:
        size = taken[room]
        amounts[size - 1] += weights[size - 1] > 0
        room -= size
    return amounts


def solve_configurations(demand: np.ndarray, step: float = STEP) -> list[tuple[np.ndarray, float]]:
    """Configurations with amounts that cover ``demand`` (pieces of size 1..n, sequences of n).

    Every step covers a share ``step`` of some size that was not fully covered,
    so there are at most n / step steps.
    """
    amounts: dict[bytes, float] = defaultdict(float)
    needed = demand > 0
    share = np.where(needed, 0.0, 1.0)
    sharpness = np.log(max(2, needed.sum())) / step / 4
    while (open_sizes := share < 1 - 1e-9).any():
        weights = np.where(open_sizes, np.exp(-sharpness * (share - share[open_sizes].min())) / np.maximum(demand, 1), 0.0)
        chosen = heaviest_configuration(weights)
        used = chosen > 0
        amount = (np.minimum(step, 1 - share[used]) * demand[used] / chosen[used]).min()
        amount = max(amount, step * 1e-3)
        amounts[chosen.tobytes()] += amount
        share[used] += amount * chosen[used] / demand[used]
    return [(np.frombuffer(c, np.int64), x) for c, x in amounts.items()]


@dataclass
class Plan:
    """Places for ranks: pieces ``first`` to ``first + n`` of a length go to one offset of consecutive sequences."""

    capacity: int
    left: np.ndarray  # pieces of each length that have no place yet
    places: list[tuple[int, int, int, int]] = field(default_factory=list)  # length, first rank, sequence, offset
    sequences: int = 0

    def __post_init__(self):
        self.next_rank = np.zeros(len(self.left), np.int64)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, number)
        self.rooms: list[int] = []

    def _put(self, length: int, number: int, sequence: int, offset: int) -> None:
        self.places.append((length, int(self.next_rank[length]), sequence, offset))
        self.next_rank[length] += number
        self.left[length] -= number

    def _keep_open(self, room: int, sequence: int, number: int) -> None:
        if room and number:
            if not self.open[room]:
                bisect.insort(self.rooms, room)
            self.open[room].append((sequence, number))

    def use(self, sizes: np.ndarray, copies: int, grain: int) -> None:
        """Fill ``copies`` sequences by a configuration of classes.

        Every class gives its longest pieces.  The last and shortest one is
        rounded to the room that is really there: the longest piece that fits.
        """
        classes = np.repeat(np.arange(len(sizes)), sizes)[::-1]
        while copies > 0:
            taken: dict[int, int] = defaultdict(int)
            room = self.capacity
            for place, k in enumerate(classes.tolist(), 1):
                low, high = (grain, room) if place == len(classes) else (k * grain, min((k + 1) * grain, room))
                for length in low + 1 + np.flatnonzero(self.left[low + 1 : high + 1])[::-1]:
                    if self.left[length] > taken[int(length)]:
                        taken[int(length)] += 1
                        room -= int(length)
                        break
            taken = {length: times for length, times in taken.items() if times}
            if not taken:
                return
            number = min(copies, *(int(self.left[length]) // times for length, times in taken.items()))
            offset = 0
            for length, times in taken.items():
                for _ in range(times):
                    self._put(length, number, self.sequences, offset)
                    offset += length
            self._keep_open(room, self.sequences, number)
            self.sequences += number
            copies -= number

    def fill(self) -> None:
        """Place what is left, longest first, where the least room remains; else open new sequences."""
        for length in range(self.capacity, 0, -1):
            while self.left[length] > 0:
                at = bisect.bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    fresh = -(-int(self.left[length]) // (self.capacity // length))
                    self._keep_open(self.capacity, self.sequences, fresh)
                    self.sequences += fresh
                    continue
                room = self.rooms[at]
                sequence, number = self.open[room].pop()
                if not self.open[room]:
                    self.rooms.pop(at)
                take = min(number, int(self.left[length]))
                self._put(length, take, sequence, self.capacity - room)
                self._keep_open(room - length, sequence, take)
                self._keep_open(room, sequence + take, number - take)


def plan_sequences(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, grain: int = GRAIN) -> Plan:
    """Plan sequences for ``lengths[l]`` pieces of each length l from 1 to ``capacity``."""
    plan = Plan(capacity, lengths.astype(np.int64).copy())
    for _ in range(ROUNDS):
        classes = plan.left[1:].reshape(-1, grain).sum(1)
        classes[0] = 0  # the shortest pieces are kept for the gaps
        for sizes, amount in sorted(solve_configurations(classes), key=lambda x: -x[1]):
            plan.use(sizes, int(amount * USED), grain)
    plan.fill()
    return plan


def cut_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): token ids of each text and an end id, cut at ``capacity``."""

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Words(tokenizer)  # until the task ends
        end = np.array([END_ID], "<u4").tobytes()
        for texts in batches:
            out = []
            for text in texts:
                ids = b"".join([*(b"".join(block) for block in known.of(text)), end])
                cuts = range(0, len(ids), 4 * capacity)
                out.append([{"start": c // 4, "length": len(ids[c : c + 4 * capacity]) // 4, "ids_crc32": zlib.crc32(ids[c : c + 4 * capacity])} for c in cuts])
            yield pd.Series(out, dtype=object)

    return documents.select("doc_id", F.posexplode(pieces(F.coalesce("text", F.lit("")))).alias("piece", "part")).select(
        "doc_id", "piece", "part.*"
    )


def pack(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text) with their ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are cut.  A null or empty text is a
    piece of the end id alone; repeated rows are packed as often as they occur.
    An empty table gives an empty result.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")
    pieces = checkpointed(cut_documents(documents, tokenizer, capacity).withColumn("part", part))
    sizes = np.zeros((capacity + 1, PARTS), np.int64)
    for length, place, n in pieces.groupBy("length", "part").count().toPandas().itertuples(index=False):
        sizes[length, place] = n
    before = np.cumsum(sizes, axis=1) - sizes
    plan = plan_sequences(sizes.sum(1), capacity)
    places = np.array(sorted(plan.places), np.int64).reshape(-1, 4)
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        rank = before[length, part] + number.to_numpy() - 1
        at = np.searchsorted(keys, length.to_numpy() << 48 | rank, "right") - 1
        return pd.DataFrame({"sequence_id": places[at, 2] + rank - places[at, 1], "offset": places[at, 3]})

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    return pieces.withColumn("number", number).select(
        "doc_id", "piece", "start", "length", "ids_crc32", placed("length", "part", "number").alias("place")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
