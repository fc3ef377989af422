"""Ranked lexical search for a set of queries over all documents.

Documents are indexed in segments of a few thousand: for every query term a
segment holds a bitmap of the documents with it and its counts in them.  The
segments are written once, which also gives the statistics over all documents
that the weights need.

A query is answered within a segment from its bitmaps alone at first: they are
turned into one mask per document that says which of the query's terms it has,
and documents with the same mask form a group.  No document of a group can
score more than its mask with the greatest count and the shortest document of
the segment would.  Groups are scored in order of these bounds until the worst
of the best documents found scores more than any group that is left.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from receiptlake.llm.storage import stored
from receiptlake.llm.words import term_lists

#: Documents in a segment, and words after which a segment ends early.
SEGMENT_ROWS = 4096
SEGMENT_WORDS = 4 << 20
#: Bytes of queries searched for at a time.
QUERIES_BYTES = 2 << 20
#: Queries with more terms than this in a segment are scored there without grouping, whose masks would be larger than the scores.
LONG_QUERY = 2000

_SEGMENT = "doc_ids array<{id}>, lengths array<long>, terms array<int>, frequencies array<int>, bitmaps array<binary>, counts array<binary>"


def _index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Segments of ``documents`` (doc_id, text): doc_ids, lengths in words and, for each term found, its documents and counts."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = vocabulary.get
        ids, lengths, rows, terms, counts, held = [], [], [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found: Counter = Counter()
                length = 0
                for block in term_lists(text or b""):
                    length += len(block)
                    found.update(map(get, block))
                found.pop(None, None)
                if not length:
                    continue
                rows.append(np.full(len(found), len(ids)))
                terms.append(np.fromiter(found, np.int64, len(found)))
                counts.append(np.fromiter(found.values(), np.int64, len(found)))
                ids.append(doc_id)
                lengths.append(length)
                held += length
                if len(ids) == SEGMENT_ROWS or held >= SEGMENT_WORDS:
                    yield segment(ids, lengths, np.concatenate(rows), np.concatenate(terms), np.concatenate(counts))
                    ids, lengths, rows, terms, counts, held = [], [], [], [], [], 0
        if ids:
            yield segment(ids, lengths, np.concatenate(rows), np.concatenate(terms), np.concatenate(counts))

    def segment(ids: list, lengths: list, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        order = np.lexsort((rows, terms))
        rows, terms, counts = rows[order], terms[order], counts[order]
        present, starts, sizes = np.unique(terms, return_index=True, return_counts=True)
        bitmaps = np.zeros((len(present), -(-len(ids) // 8)), np.uint8)
        np.bitwise_or.at(bitmaps, (np.repeat(np.arange(len(present)), sizes), rows >> 3), (128 >> (rows & 7)).astype(np.uint8))
        return pd.DataFrame({
            "doc_ids": [ids], "lengths": [lengths], "terms": [present], "frequencies": [sizes],
            "bitmaps": [[b.tobytes() for b in bitmaps]],
            "counts": [[c.tobytes() for c in np.split(counts.astype("<i4"), starts[1:])]] if len(present) else [[]],
        })

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(segments, _SEGMENT.format(id=kind))


class Segment:
    """A segment's documents, and their scores for single terms."""

    def __init__(self, row: tuple, weights: np.ndarray, n_documents: int, n_words: int):
        self.ids, lengths, terms, _, self.bitmaps, self.counts = row
        self.weights = weights
        self.place = {int(t): k for k, t in enumerate(terms)}
        self.damping = 8 * (25 + 75 * np.asarray(lengths, np.int64) * n_documents // n_words)
        self.bounds: dict[int, int] = {}
        self.known: dict[int, np.ndarray] = {}

    def _rows(self, term: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.bitmaps[self.place[term]], np.uint8), count=len(self.ids))

    def bound(self, term: int) -> int:
        """No document of the segment scores more for ``term``."""
        if term not in self.bounds:
            most = int(np.frombuffer(self.counts[self.place[term]], "<i4").max())
            self.bounds[term] = int(self.weights[term]) * (1_000_000_000 * most // (1000 * most + int(self.damping.min())))
        return self.bounds[term]

    def scores(self, term: int) -> np.ndarray:
        """What ``term`` adds to every document's score."""
        if term not in self.known:
            if len(self.known) >= LONG_QUERY:
                self.known.clear()
            rows = np.flatnonzero(self._rows(term))
            counts = np.frombuffer(self.counts[self.place[term]], "<i4").astype(np.int64)
            self.known[term] = np.zeros(len(self.ids), np.int64)
            self.known[term][rows] = self.weights[term] * (1_000_000_000 * counts // (1000 * counts + self.damping[rows]))
        return self.known[term]

    def grouped(self, query: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents in order of their groups, where each group ends, and its bound, greatest first."""
        if len(query) > LONG_QUERY:
            return np.arange(len(self.ids)), np.array([len(self.ids)]), np.array([sum(times * self.bound(t) for t, times in query)])
        masks = np.ascontiguousarray(np.packbits(np.array([self._rows(t) for t, _ in query]), axis=0).T)
        groups, member = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
        bits = np.unpackbits(groups.view(np.uint8).reshape(len(groups), -1), axis=1, count=len(query))
        bounds = bits @ np.array([times * self.bound(t) for t, times in query], np.int64)
        order = np.argsort(-bounds, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return np.argsort(place[member], kind="stable"), np.cumsum(np.bincount(place[member])), bounds[order]

    def best(self, query: list[tuple[int, int]], k: int) -> list[tuple[int, object]]:
        """(score, doc_id) of the ``k`` best documents for a query of (term, times), smaller ids first among equals."""
        query = [(t, times) for t, times in query if t in self.place]
        if not query:
            return []
        rows, ends, bounds = self.grouped(query)
        best: list[tuple[int, object]] = []
        group = begin = 0
        while group < len(ends) and bounds[group] > 0 and (len(best) < k or best[-1][0] <= bounds[group]):
            # Small groups are scored together.
            group = max(group + 1, int(np.searchsorted(ends, begin + 8 * k)))
            end = int(ends[min(group, len(ends)) - 1])
            here, begin = rows[begin:end], end
            scores = sum(times * self.scores(t)[here] for t, times in query)
            least = max(1, best[-1][0] if len(best) == k else 0, int(np.partition(scores, -k)[-k]) if len(here) > k else 0)
            found = [(int(scores[r]), self.ids[here[r]]) for r in np.flatnonzero(scores >= least)]
            best = sorted(best + found, key=lambda x: (-x[0], x[1] is None, x[1]))[:k]
        return best


def rank(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``k`` best of ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Words are runs of digits, letters and characters beyond ASCII, A-Z in lower
    case.  Rare terms weigh more, and a term's repeats count less and less, the
    longer the document.  Documents that score nothing are left out, equal
    scores are ranked by doc_id.  Null texts have no words, and queries without
    words no results.  Every row of ``queries`` is a query of its own, and every
    row of ``documents`` a document, repeated ones too.  Queries are searched for in blocks of bounded size; a
    block's results are written before the next one begins.
    """
    texts = stored(queries.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text")))
    size = texts.agg(F.sum(F.length("text") + 100)).first()[0] or 0
    blocks = -(-size // QUERIES_BYTES) or 1
    found = None  # a block without words has no results, but gives the columns
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _ranked(documents, [(r["item_id"], bytes(r["text"])) for r in rows], queries.schema["item_id"].dataType.simpleString(), k)
        part = stored(part) if blocks > 1 else part
        found = part if found is None else found.union(part)
    return found


def _ranked(documents: DataFrame, items: list[tuple[object, bytes]], item_type: str, k: int) -> DataFrame:
    vocabulary: dict[bytes, int] = {}
    queries = []
    for item_id, text in items:
        times = Counter(vocabulary.setdefault(w, len(vocabulary)) for block in term_lists(text) for w in block)
        queries.append((item_id, sorted(times.items())))
    index = stored(_index(documents, vocabulary))
    sums = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    n_documents, n_words = sums[0] or 0, sums[1] or 1
    entries = F.explode(F.arrays_zip("terms", "frequencies")).alias("entry")
    frequencies = index.select(entries).groupBy("entry.terms").agg(F.sum("entry.frequencies")).collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, frequency in frequencies:
        weights[term] = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency + 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                segment = Segment(tuple(row), weights, n_documents, n_words)
                out = [(q, item_id, doc_id, score) for q, (item_id, query) in enumerate(queries) for score, doc_id in segment.best(query, k)]
                yield pd.DataFrame(out, columns=["query", "item_id", "doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    best = index.mapInPandas(search, f"query long, item_id {item_type}, doc_id {kind}, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
