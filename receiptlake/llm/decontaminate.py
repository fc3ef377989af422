"""Test passages found in training documents with a distributed positional inverted index.

Documents are indexed in segments.  A segment keeps its documents' words on one
line, with gaps between documents, and for every test term the list of its
positions there.  Segments are stored, and answer all test windows at once: a
window is looked up from the term in it that the segment has least often.  That
term's positions, less its place in the item, are where the item could stand;
neighbouring terms are compared outwards from there until they differ.  Windows
next to each other mostly share their rarest term and so are found together,
and a window with a term that the segment lacks costs nothing.

How rare a term is for near matches is counted over all test items by Spark, so
it does not depend on how the items are dealt to blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake.llm.storage import numbered, stored
from receiptlake.llm.words import term_lists

#: Consecutive words that make a match.
WINDOW = 13
#: A near match holds this many of an item's rarest terms within NEAR_REACH words of the rarest one.
NEAR_TERMS = 5
NEAR_REACH = 20
#: Bytes of test items searched for at a time.
ITEMS_BYTES = 8 << 20
#: Words in a segment of the index, and places compared at a time.
SEGMENT_WORDS = 1 << 20
CANDIDATES = 1 << 20

_SEGMENT = "doc_ids array<{id}>, n_words array<long>, terms binary, counts binary, positions binary"
_RESULT = "doc_id {id}, n_words long, hits array<struct<start:long,end:long>>, item_ids array<string>, near_item_ids array<string>"


class TestItems:
    """Test items as term numbers on one line, with a mark between them that equals no term."""

    __test__ = False

    def __init__(self, items: list[tuple[str, bytes, list[str]]], window: int = WINDOW):
        """``items``: name, text and rarest terms of each."""
        self.window, self.names = window, [name for name, *_ in items]
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        lines = [np.array([number(w, len(self.vocabulary)) for block in term_lists(text) for w in block], np.int32) for _, text, _ in items]
        self.rarest = [[self.vocabulary[t.encode()] for t in rare] for *_, rare in items]
        self.lengths = np.array([len(x) for x in lines], np.int64)
        edge = np.full(window, -2, np.int32)
        self.terms = np.concatenate([edge, *[part for x in lines for part in (x, edge)]])
        self.starts = np.cumsum(self.lengths + window) - self.lengths
        self.item = np.repeat(np.arange(len(items)), self.lengths + window)  # of every place after the first edge

    def anchors(self, sizes: np.ndarray) -> np.ndarray:
        """The place of the rarest term in every window whose terms all occur; ``sizes`` says how often each does."""
        often = np.where(self.terms >= 0, sizes[self.terms], 0)
        key = often << 32 | np.arange(len(often))
        found = []
        if (long := self.lengths >= self.window).any():
            least = np.lib.stride_tricks.sliding_window_view(key, self.window).min(1)
            found.append(least[least >> 32 > 0])
        for start, length in zip(self.starts[~long], self.lengths[~long], strict=True):  # the whole item is the window
            if length and (least := key[start : start + length].min()) >> 32:
                found.append(least[None])
        return np.unique(np.concatenate(found) & 0xFFFFFFFF) if found else np.zeros(0, np.int64)


class PositionalIndex:
    """A segment: sorted positions of every test term, and the line of terms they stand for."""

    def __init__(self, n_words: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, n_terms: int, gap: int):
        self.positions = positions
        self.sizes = np.zeros(n_terms + 2, np.int64)  # the last two stand for other words and marks between items
        self.sizes[terms] = counts
        self.ends = np.cumsum(self.sizes)
        self.docs = segment_starts(n_words, gap)
        self.line = np.full(int(self.docs[-1] + n_words[-1]) + gap, -1, np.int32)
        self.line[positions] = np.repeat(terms, counts)

    def of(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term] - self.sizes[term] : self.ends[term]]

    def matches(self, tests: TestItems) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(item, start, end) of the stretches where windows of items stand, some of them several times."""
        anchors = tests.anchors(self.sizes)
        often = self.sizes[tests.terms[anchors]]
        for part in np.split(anchors, np.flatnonzero(np.diff(np.cumsum(often) // CANDIDATES)) + 1):
            if len(part):
                here = [self.of(t) for t in tests.terms[part]]
                place, at = np.repeat(part, [len(x) for x in here]), np.concatenate(here)
                before, after = self._agree(tests, place, at, -1), self._agree(tests, place, at, 1)
                item = tests.item[place - tests.window]
                good = before + after + 1 >= np.minimum(tests.window, tests.lengths[item])
                yield item[good], (at - before)[good], (at + after + 1)[good]

    def _agree(self, tests: TestItems, place: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
        """How many terms next to ``place`` are also next to ``at``, up to a window's."""
        agree, alive = np.zeros(len(at), np.int64), np.arange(len(at))
        for k in range(1, tests.window):
            alive = alive[tests.terms[place[alive] + k * step] == self.line[at[alive] + k * step]]
            if not len(alive):
                break
            agree[alive] = k
        return agree

    def near(self, terms: list[int]) -> np.ndarray:
        """Positions of the first term that have all others within NEAR_REACH words."""
        found = self.of(terms[0])
        for term in terms[1:]:
            there = self.of(term)
            if not len(found) or not len(there):
                return found[:0]
            at = np.minimum(np.searchsorted(there, found - NEAR_REACH), len(there) - 1)
            found = found[np.abs(there[at] - found) <= NEAR_REACH]
        return found


def segment_starts(n_words: np.ndarray, gap: int) -> np.ndarray:
    """Where documents start on their segment's line; no window and no near match can bridge a gap."""
    return np.cumsum(n_words + gap) - n_words


def _postings(documents: DataFrame, vocabulary: dict[bytes, int], gap: int) -> DataFrame:
    """The stored index of ``documents`` (doc_id, text) for the terms of ``vocabulary``."""

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = vocabulary.get
        ids, lines, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                blocks = [np.array([get(w, -1) for w in block], np.int32) for block in term_lists(text or b"")]
                ids.append(doc_id)
                lines.append(np.concatenate(blocks) if blocks else np.zeros(0, np.int32))
                held += len(lines[-1]) + gap
                if held > SEGMENT_WORDS:
                    yield segment(ids, lines)
                    ids, lines, held = [], [], 0
        if ids:
            yield segment(ids, lines)

    def segment(ids: list, lines: list[np.ndarray]) -> pd.DataFrame:
        n_words = np.array([len(x) for x in lines], np.int64)
        terms = np.concatenate(lines)
        known = np.flatnonzero(terms >= 0)
        positions = (np.arange(len(terms)) + np.repeat(segment_starts(n_words, gap) - np.cumsum(n_words) + n_words, n_words))[known]
        order = np.argsort(terms[known], kind="stable")
        present, counts = np.unique(terms[known], return_counts=True)
        packed = [x.astype("<i4").tobytes() for x in (present, counts, positions[order])]
        return pd.DataFrame([(ids, n_words, *packed)], columns=["doc_ids", "n_words", "terms", "counts", "positions"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return stored(texts.mapInPandas(segments, _SEGMENT.format(id=kind)))


def _search(tests: TestItems, index: PositionalIndex) -> tuple[list[list], list[set], list[set]]:
    """Hit stretches, matching items and near items of each document of a segment."""
    docs = index.docs
    hits, items, near = [[] for _ in docs], [set() for _ in docs], [set() for _ in docs]
    begins, ends = [], []
    for item, start, end in index.matches(tests):
        for d, k in np.unique(np.stack([np.searchsorted(docs, start, "right") - 1, item]), axis=1).T.tolist():
            items[d].add(tests.names[k])
        begins.append(start)
        ends.append(end)
    for k, rarest in enumerate(tests.rarest):
        if rarest and index.sizes[rarest].all() and len(at := index.near(rarest)):
            for d in np.unique(np.searchsorted(docs, at, "right") - 1).tolist():
                near[d].add(tests.names[k])
    if begins and len(begin := np.sort(np.concatenate(begins))):
        end = np.sort(np.concatenate(ends))
        # Sorted starts and ends of overlapping stretches: a new one begins where all before have ended.
        first = np.concatenate([[True], begin[1:] > end[:-1]])
        last = np.concatenate([first[1:], [True]])
        for b, e in zip(begin[first].tolist(), end[last].tolist(), strict=True):
            d = int(np.searchsorted(docs, b, "right")) - 1
            hits[d].append({"start": b - int(docs[d]), "end": e - int(docs[d])})
    return hits, items, near


def _searched(documents: DataFrame, tests: TestItems) -> DataFrame:
    gap = max(NEAR_REACH, tests.window) + 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, n_words, *packed in batch.itertuples(index=False):
                index = PositionalIndex(np.asarray(n_words), *[np.frombuffer(x, "<i4") for x in packed], len(tests.vocabulary), gap)
                hits, items, near = _search(tests, index)
                yield pd.DataFrame({
                    "doc_id": list(ids), "n_words": n_words, "hits": hits,
                    "item_ids": [sorted(x) for x in items], "near_item_ids": [sorted(x) for x in near],
                })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _postings(documents, tests.vocabulary, gap).mapInPandas(search, _RESULT.format(id=kind))


def _with_rarest(texts: DataFrame) -> DataFrame:
    """``texts`` (item_id, text) once each, with the NEAR_TERMS terms that fewest of them have."""
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = F.regexp_extract_all(folded, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))
    different = stored(texts.distinct())
    terms = different.select("item_id", "text", F.explode(F.array_distinct(terms)).alias("term"))
    spread = terms.groupBy("term").agg(F.count("*").alias("n"))
    rarest = F.transform(F.slice(F.array_sort(F.collect_list(F.struct("n", "term"))), 1, NEAR_TERMS), lambda x: x["term"])
    return stored(terms.join(spread, "term").groupBy("item_id", "text").agg(rarest.alias("rarest")))


def _merged(hits):
    """Overlapping stretches joined, from several blocks of items."""
    def add(done, hit):
        last = F.element_at(done, -1)
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= hit["start"]), grown).otherwise(F.concat(done, F.array(hit)))
    return F.aggregate(F.array_sort(hits), F.array().cast("array<struct<start:bigint,end:bigint>>"), add)


def find_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where test ``items`` (item_id, text) occur in ``documents`` (doc_id, text).

    Returns per document: n_words; ``hits``, the stretches of words (start, end
    exclusive) covered by ``window`` consecutive words of an item; ``item_ids``
    with such a window; and ``near_item_ids``, items whose NEAR_TERMS rarest
    terms lie close together in the document.  An item shorter than a window
    matches as a whole.  Items that are null, without words or without an id
    match nothing, null documents have no words, and rows with the same item_id
    count as one item.  Every row of ``documents`` is one of its own, also
    where its doc_id is null or repeated.  Items are searched for in blocks of
    bounded size; a block's results are written before the next one begins.
    """
    texts = _with_rarest(items.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text"))
    size = texts.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = -(-size // ITEMS_BYTES) or 1

    def tests(block: int) -> TestItems:
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        return TestItems([(r["item_id"], r["text"].encode(), r["rarest"]) for r in rows], window)

    if blocks == 1:
        return _searched(documents, tests(0))
    rows = numbered(documents.select("doc_id", "text"))
    found = None
    for block in range(blocks):
        part = stored(_searched(rows.select(F.col("row_id").alias("doc_id"), "text"), tests(block)))
        found = part if found is None else found.union(part)
    joined = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("item_ids", "near_item_ids")]
    found = found.withColumnRenamed("doc_id", "row_id").groupBy("row_id").agg(
        F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("hits"))).alias("hits"), *joined
    )
    return rows.select("row_id", "doc_id").join(found, "row_id").drop("row_id")


def judged(passages: DataFrame) -> DataFrame:
    """``passages`` plus ``n_hit`` words and whether the document is ``contaminated``: hit in a twentieth of its words."""
    covered = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return passages.withColumn("n_hit", covered).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
