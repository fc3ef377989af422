"""SimHash fingerprints and exact near-duplicate groups over them.

Near fingerprints are found with an inverted index on byte positions.  Two
64-bit fingerprints that differ in at most two bits agree in at least six of
their eight bytes.  Taking the bytes in four neighbouring pairs, at least two
pairs agree entirely, so a posting list is kept for every choice of two pairs
and every value of those four bytes.  Fingerprints in one list are paired, the
bytes they share by position are counted, pairs below the guaranteed minimum
of six are dropped, and the bit distance of the others is verified.

A posting list that many fingerprints share (a large family of edited copies)
is linked without pairing: fingerprints at most two bits apart have a common
value at most one bit away from both, so every fingerprint meets its partners
at its own value and its one-bit changes.  That gives the same groups at a
cost proportional to the list.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from receiptlake.llm.components import connected_components
from receiptlake.llm.storage import checkpointed
from receiptlake.llm.words import word_lists

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_DISTANCE = 2
#: Bytes that two fingerprints within MAX_DISTANCE bits share at least.
LEAST_SHARED_BYTES = 8 - MAX_DISTANCE
#: Posting lists up to this length are paired; longer ones are linked through one-bit changes.
PAIRED_LIST = 64


def _fingerprint(text: bytes | None) -> int:
    """Bit i is set if it is set in over half of the shingle hashes."""
    digest = xxhash.xxh64_intdigest
    ones, n, carried = np.zeros(64, np.int64), 0, []
    for words in word_lists((text or b"").lower()):
        words = carried + words
        shingles = [b"%b %b %b" % x for x in zip(words, words[1:], words[2:])]
        if shingles:
            hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            n += len(shingles)
        carried = words[-(SHINGLE_WORDS - 1) :]
    if not n and carried:
        return int(np.uint64(digest(b" ".join(carried), HASH_SEED)).astype(np.int64))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def simhash(text: pd.Series) -> pd.Series:
    """64-bit SimHash of a binary text's three-word shingles; 0 for a null text or one without words."""
    return pd.Series([_fingerprint(t) for t in text], dtype="int64")


def _shared_bytes(a: str, b: str) -> Column:
    differing = F.col(a).bitwiseXOR(F.col(b))
    same = [(F.shiftrightunsigned(differing, 8 * k).bitwiseAND(F.lit(255)) == 0).cast("int") for k in range(8)]
    return sum(same[1:], same[0])


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most two bits apart.

    Every linked pair belongs together, directly or through a common partner.
    """
    masks = []
    for first, second in combinations(range(4), 2):
        mask = 0xFFFF << 16 * first | 0xFFFF << 16 * second
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    lists = F.array(*[F.struct(F.lit(k).alias("place"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for k, m in enumerate(masks)])
    postings = checkpointed(fingerprints.select("fingerprint", F.explode(lists).alias("list")).select("fingerprint", "list.*"))
    lengths = postings.groupBy("place", "bytes").agg(F.count("*").alias("length")).where("length > 1")
    shared = checkpointed(postings.join(lengths, ["place", "bytes"]))

    short = shared.where(F.col("length") <= PAIRED_LIST)
    pairs = (
        short.select("place", "bytes", F.col("fingerprint").alias("a"))
        .join(short.select("place", "bytes", F.col("fingerprint").alias("b")), ["place", "bytes"])
        .where(F.col("a") < F.col("b"))
        .where(_shared_bytes("a", "b") >= LEAST_SHARED_BYTES)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)
        .select("a", "b")
    )
    changes = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)])
    met = (
        shared.where(F.col("length") > PAIRED_LIST).select("fingerprint").distinct()
        .select("fingerprint", F.explode(changes).alias("change"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("between"))
    )
    hubs = met.groupBy("between").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    through = met.join(hubs, "between").where(F.col("a") < F.col("fingerprint")).select("a", F.col("fingerprint").alias("b"))
    return pairs.union(through)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents`` (doc_id, text).

    Texts without words, null ones included, have fingerprint 0 and are linked
    like any others.  ``component_id`` is the smallest doc_id that can be
    reached over links of at most two differing bits.  Repeated rows stay.
    """
    prints = checkpointed(documents.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = grouped.join(firsts, "root").select("fingerprint", "component_id")
    components = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
