"""Removal of passages that occur more than once in a corpus, word for word.

A window is a number of consecutive words.  Its minimiser is the smallest hash
among the short word groups inside it, so equal windows have equal minimisers,
and neighbouring windows mostly share one.  A run of windows with the same
minimiser travels as one packed string to the minimiser's bucket, where sorting
the windows shows exactly which occur again.

Most minimisers of a corpus occur once, and their windows cannot repeat, so
minimisers are counted first and only runs of repeated ones travel.  Equal runs
that one task reads are settled there and sent once.  Where a minimiser is very
common, its windows travel one by one, as digests, to buckets of their own, so
that a large family of edited copies is spread over many tasks; they are sorted
before a task sees them, so it never holds more than one of a kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from receiptlake.llm.storage import stored
from receiptlake.llm.words import stretch_hashes

WINDOW = 35
#: Words in the groups that minimisers are taken from.
GROUP = 8
#: Occurrences above which a minimiser's windows travel one by one.
COMMON = 5000
#: Bytes of text looked at together.
CHUNK = 1 << 20

SPANS = "array<struct<start:long,end:long>>"


def _parts(text: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    """A text in parts that share ``window - 1`` words, each with its first word's number."""
    number, begin, size = 0, 0, CHUNK
    while len(text) - begin > size:
        end = begin + size
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        pieces = text[begin:end].rsplit(None, window - 1)
        if len(pieces) < window or end == len(text):
            size *= 2  # few very long words
            continue
        yield number, text[begin:end]
        number += len(pieces[0].split())
        begin += len(pieces[0]) + text[begin:end].find(pieces[0])
        size = CHUNK
    yield number, text[begin:]


def _chunks(texts: list[bytes | None], window: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(row, first word's number, part) of all texts, a bounded amount at a time."""
    held, size = [], 0
    for row, text in enumerate(texts):
        for number, part in _parts(text or b"", window):
            held.append((row, number, part))
            size += len(part)
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


class Minimisers:
    """Words, windows and their minimisers in some parts of texts."""

    def __init__(self, parts: list[bytes], window: int):
        self.text = b"\n".join(parts)
        data = np.frombuffer(self.text, np.uint8)
        edges = np.diff(np.concatenate([[0], ~((data == 32) | (data >= 9) & (data <= 13)), [0]]).astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        self.part = np.searchsorted(begins, self.starts, "right") - 1
        self.first = np.searchsorted(self.starts, begins)
        n = len(self.starts) - window + 1
        self.window = window
        if n <= 0:
            self.valid, self.least, self.groups = np.zeros(0, bool), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            return
        hashes = stretch_hashes(data, self.starts, self.ends)
        groups = np.zeros(len(hashes) - GROUP + 1, np.uint64)
        with np.errstate(over="ignore"):
            for k in range(GROUP):
                groups = groups * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(groups)]
            groups ^= groups >> np.uint64(32)
            groups *= np.uint64(0xD6E8FEB86659FD93)
            self.groups = groups ^ groups >> np.uint64(32)
        self.valid = self.part[:n] == self.part[window - 1 :]
        self.least = _sliding(np.minimum, self.groups, window - GROUP + 1)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Part and hash of every word group that is the minimiser of a window."""
        width = self.window - GROUP + 1
        if not self.valid.any():
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        least = np.where(self.valid, self.least, 0)
        around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        chosen = np.flatnonzero((_sliding(np.maximum, around, width) == self.groups) & (self.groups > 0))
        return self.part[chosen], self.groups[chosen]

    def runs(self) -> Iterator[tuple[int, int, int, int]]:
        """(part, first window, end, minimiser) of runs of windows in one part with one minimiser."""
        if len(self.valid):
            change = (np.diff(self.least, prepend=self.least[0]) != 0) | (np.diff(self.part[: len(self.valid)], prepend=-1) != 0)
            change[1:] |= self.valid[1:] != self.valid[:-1]
            begins = np.flatnonzero(change)
            ends = np.append(begins[1:], len(self.valid))
            kept = self.valid[begins]
            yield from zip(self.part[begins[kept]].tolist(), begins[kept].tolist(), ends[kept].tolist(), self.least[begins[kept]].view(np.int64).tolist(), strict=True)

    def packed(self, begin: int, end: int) -> bytes:
        """The words of windows ``begin`` to ``end``, joined by one space."""
        return b" ".join(self.text[self.starts[begin] : self.ends[end + self.window - 2]].split())


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every ``width`` neighbours, by doubling."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def _windows(packed: bytes, window: int) -> list[bytes]:
    """The windows of a packed run."""
    spaces = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
    starts = np.concatenate([[0], spaces + 1]).tolist()
    ends = np.append(spaces, len(packed)).tolist()
    return [packed[b:e] for b, e in zip(starts, ends[window - 1 :], strict=False)]


def _repeats(rows: list[tuple[bytes, object, int, bool]], window: int) -> Iterator[tuple[object, int, int]]:
    """(doc_id, start, end) of words in windows that occur again among the runs of one bucket.

    A run is (packed words, doc_id, first word's number, whether it occurred several times).
    """
    if not rows or len(rows) == 1 and not rows[0][3] and rows[0][0].count(b" ") + 1 == window:
        return
    every = [(w, row, k) for row, (packed, *_) in enumerate(rows) for k, w in enumerate(_windows(packed, window))]
    every.sort(key=itemgetter(0))
    for _, same in groupby(every, key=itemgetter(0)):
        same = list(same)
        if len(same) > 1 or rows[same[0][1]][3]:
            for _, row, k in same:
                _, doc_id, number, several = rows[row]
                if not several:
                    yield doc_id, number + k, number + k + window


def _joined(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def without(text: bytes | None, spans: list) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the words outside ``spans`` joined by one space."""
    words = (text or b"").split()
    kept, at = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        kept += words[at : max(at, start)]
        at = max(at, end)
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept)


def find_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of ``documents`` (doc_id, text) lie in a window that also starts anywhere else.

    Returns doc_id, n_words, n_removed, ``removed`` (stretches of word numbers,
    end exclusive) and kept_sha256, the digest of the other words joined by one
    space.  Words are runs without ASCII white space and are compared unchanged.
    All occurrences of a repeated window count, also within one document.  Null
    texts have no words; doc_id is expected to be unique and not null.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in _chunks(list(batch["text"]), window):
                part, values = Minimisers([p for _, _, p in chunk], window).occurrences()
                rows = np.array([row for row, _, _ in chunk])[part]
                yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[rows], "mark": values.view(np.int64)})

    marks = stored(texts.mapInPandas(mark, f"doc_id {kind}, mark long"))
    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1").select("mark", (F.col("n") > COMMON).alias("common"))
    suspects = marks.distinct().join(repeated, "mark").groupBy("doc_id").agg(
        F.collect_list("mark").alias("marks"), F.collect_list(F.when(F.col("common"), F.col("mark"))).alias("common")
    )

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def judged(text: pd.Series, removed: pd.Series) -> pd.DataFrame:
        found = [without(t, s) for t, s in zip(text, removed, strict=True)]
        return pd.DataFrame([(n, r, hashlib.sha256(kept).hexdigest()) for n, r, kept in found], columns=["n_words", "n_removed", "kept_sha256"])

    # Texts without a repeated minimiser are finished here; only the others are kept for the search.
    nothing = F.array().cast(SPANS)
    read = texts.join(suspects, "doc_id", "left")
    staged = stored(read.withColumn("whole", judged("text", nothing)).withColumn("text", F.when(F.col("marks").isNotNull(), F.col("text"))))
    searched = staged.where("marks is not null")

    def travel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].tolist()
            marked = [set(m.tolist()) for m in batch["marks"]]
            common = [set(m.tolist()) for m in batch["common"]]
            for chunk in _chunks(list(batch["text"]), window):
                found = Minimisers([p for _, _, p in chunk], window)
                runs: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
                for part, begin, end, value in found.runs():
                    row, number, _ = chunk[part]
                    if value in marked[row]:
                        number += begin - int(found.first[part])
                        if value in common[row]:
                            for k, words in enumerate(_windows(found.packed(begin, end), window)):
                                digest = xxhash.xxh3_128_digest(words)
                                runs.setdefault((None, digest), []).append((row, number + k))
                        else:
                            runs.setdefault((value, found.packed(begin, end)), []).append((row, number))
                settled: dict[int, list[tuple[int, int]]] = {}
                out = []
                for (value, words), places in runs.items():
                    several = len(places) > 1
                    bucket = int.from_bytes(words[:8], "little", signed=True) if value is None else value
                    out.append((bucket, value is None, words, None if several else ids[places[0][0]], places[0][1], several, None))
                    if several:
                        size = window if value is None else words.count(b" ") + 1
                        for row, number in places:
                            settled.setdefault(row, []).append((number, number + size))
                out += [(row, False, None, ids[row], 0, False, _joined(spans)) for row, spans in settled.items()]
                yield pd.DataFrame(out, columns=["mark", "digest", "words", "doc_id", "number", "several", "settled"]).astype({"doc_id": object})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []  # the runs of one minimiser, or the first of equal digests
        value = None
        for batch in batches:
            spans = []
            for mark, digest, words, doc_id, number, several, settled in batch.itertuples(index=False):
                if settled is not None:
                    spans += [(doc_id, s["start"], s["end"]) for s in settled]
                elif digest:
                    if value != (mark, words):
                        spans += _repeats(held, window)
                        held, value = [], (mark, words)
                        first = (doc_id, number, several)
                    else:
                        spans += [(d, n, n + window) for d, n, known in (first, (doc_id, number, several)) if not known]
                        first = (None, 0, True)
                else:
                    if value != mark:
                        spans += _repeats(held, window)
                        held, value = [], mark
                    held.append((words, doc_id, number, several))
            yield by_document(spans)
        yield by_document(list(_repeats(held, window)))

    def by_document(spans: list[tuple]) -> pd.DataFrame:
        found: dict = {}
        for doc_id, start, end in spans:
            found.setdefault(doc_id, []).append((start, end))
        return pd.DataFrame({"doc_id": list(found), "spans": [_joined(s) for s in found.values()]}, dtype=object)

    runs = searched.mapInPandas(travel, f"mark long, digest boolean, words binary, doc_id {kind}, number long, several boolean, settled {SPANS}")
    spans = runs.repartition("mark").sortWithinPartitions("digest", "mark", F.when(F.col("digest"), F.col("words"))).mapInPandas(count, f"doc_id {kind}, spans {SPANS}")
    removed = spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("removed"))
    again = searched.select("doc_id", "text").join(removed, "doc_id", "left").withColumn("removed", F.coalesce("removed", nothing))
    return (
        again.withColumn("rest", judged("text", "removed")).select("doc_id", "rest.*", "removed")
        .union(staged.where("marks is null").select("doc_id", "whole.*", nothing))
    )


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, removed: pd.Series) -> pd.Series:
    """The words of a binary text outside ``removed``, joined by one space."""
    return pd.Series([without(t, s)[2].decode() for t, s in zip(text, removed, strict=True)], dtype=object)
