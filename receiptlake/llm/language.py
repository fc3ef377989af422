"""Language identification by prediction by partial matching (PPM).

One byte context tree per language is learned from labelled text and then
frozen.  A text costs, in each language, the sum of the code lengths of its
bytes: a byte seen after the longest known context is coded by its share
there; otherwise the escape probability is paid and the next shorter context
decides among the bytes not yet excluded.  The cheapest language wins.

Frozen statistics make every code length a function of the last few bytes, so
all of them are tabulated once (context x byte x language) and whole batches
of texts are scored with array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Longest context in bytes.
ORDER = 3
#: Labelled documents that each language's statistics are taken from, about.
TRAINING_DOCUMENTS = 1000
#: Contexts kept in the trees, the most frequent ones first.
MAX_CONTEXTS = 6000
#: Bytes scored at a time, so that memory does not depend on a text's length.
BLOCK = 1 << 20


@dataclass
class ContextTrees:
    """Frozen statistics: look-up tables over (context, byte)."""

    languages: list[str]
    symbol: np.ndarray  # byte value -> symbol; rare bytes share the last symbol
    step: np.ndarray  # context * symbols + symbol -> longest known context after that symbol
    bits: np.ndarray  # [language, context * symbols + symbol] -> code length

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        n_symbols = self.symbol.max() + 1
        filled = np.flatnonzero(sizes)
        for begin in range(0, len(data), BLOCK):
            first = max(0, begin - ORDER)
            end = min(begin + BLOCK, len(data))
            symbols = self.symbol[data[first:end]]
            inside = starts[np.searchsorted(starts, first) : np.searchsorted(starts, end)] - first
            context = np.zeros(len(symbols), np.int32)
            for _ in range(ORDER):
                after = self.step[context * n_symbols + symbols]
                context[1:] = after[:-1]
                context[inside] = 0
            cell = (context * n_symbols + symbols)[begin - first :]
            texts_here = filled[np.searchsorted(starts[filled], begin, "right") - 1 : np.searchsorted(starts[filled], end)]
            cuts = np.maximum(starts[texts_here] - begin, 0)
            for k, bits in enumerate(self.bits):
                total[texts_here, k] += np.add.reduceat(bits[cell], cuts, dtype=np.float64)
        return total


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Byte strings of length ORDER + 1 per language, each packed into one integer."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = np.frombuffer(b"".join(b" " * ORDER + t for t in texts), np.uint8)
            gram = np.zeros(len(data) - ORDER, np.int64)
            for k in range(ORDER + 1):
                gram = gram << 8 | data[k : len(data) - ORDER + k]
            values, counts = np.unique(gram, return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": values, "n": counts})


def _folded(text: Column) -> Column:
    return F.lower(text).cast("binary")


def train(labelled: DataFrame, documents_per_language: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Learn context trees from rows of (id, text, lang) with non-null lang and text.

    Each language's statistics come from about ``documents_per_language`` of its
    rows, chosen by a hash of their id; all rows where there are fewer.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((0, 1), np.float32))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / sizes[k]))])
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    grams = (
        chosen.select("lang", _folded(F.col("text")).alias("text"))
        .mapInPandas(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return _build(languages, grams)


def _build(languages: list[str], grams: pd.DataFrame) -> ContextTrees:
    gram = grams["gram"].to_numpy(np.int64)
    count = grams["n"].to_numpy(np.float64)
    language = grams["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)

    last = np.bincount(gram & 255, count, minlength=256)
    common = np.flatnonzero(last > last.sum() * 1e-6)
    symbol = np.full(256, len(common), np.int32)
    symbol[common] = np.arange(len(common))
    n_symbols = len(common) + 1

    # Contexts by length; a context is kept only if frequent, so all parts of a kept one are kept.
    found = []
    for length in range(1, ORDER + 1):
        context = gram >> 8 & (1 << 8 * length) - 1
        values, place = np.unique(context, return_inverse=True)
        found.append((length, values, np.bincount(place, count)))
    every = np.sort(np.concatenate([n for _, _, n in found]))[::-1]
    floor = max(2.0, every[MAX_CONTEXTS] if len(every) > MAX_CONTEXTS else 0)
    number = {(0, 0): 0}
    for length, values, n in found:
        for value in values[n > floor].tolist():
            if length == 1 or ((length - 1, value & (1 << 8 * (length - 1)) - 1) in number and (length - 1, value >> 8) in number):
                number[length, value] = len(number)

    step = np.zeros((len(number), n_symbols), np.int32)
    bits = np.zeros((len(languages), len(number), n_symbols), np.float32)
    chance = np.zeros((len(languages), len(number), n_symbols))
    seen = np.zeros((len(languages), len(number), n_symbols))
    levels = []
    for length in range(ORDER + 1):
        keys = np.array([v for (k, v) in number if k == length], np.int64)
        ids = np.array([i for (k, _), i in number.items() if k == length], np.int64)
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        context = gram >> 8 & (1 << 8 * length) - 1
        at = np.minimum(np.searchsorted(keys, context), len(keys) - 1) if len(keys) else np.zeros(len(gram), np.int64)
        known = keys[at] == context if len(keys) else np.zeros(len(gram), bool)
        np.add.at(seen, (language[known], ids[at[known]], symbol[gram[known] & 255]), count[known])
        levels.append((ids, keys))
    for length, (ids, keys) in enumerate(levels):
        for i, value in zip(ids.tolist(), keys.tolist(), strict=True):
            shorter = number[length - 1, value & (1 << 8 * (length - 1)) - 1] if length else None
            here = seen[:, i]
            below = chance[:, shorter] if length else np.full((len(languages), n_symbols), 1 / n_symbols)
            total, kinds = here.sum(1, keepdims=True), (here > 0).sum(1, keepdims=True)
            unseen = np.where(here > 0, 0, below)
            rest = unseen.sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            # Where every byte has been seen there is nothing to escape to.
            coded = np.where(rest > 0, (1 - escape) * here / np.maximum(total, 1) + escape * unseen / np.maximum(rest, 1e-300), here / np.maximum(total, 1))
            chance[:, i] = coded
            for b in common.tolist():
                longer = (value << 8 | b) & (1 << 8 * min(length + 1, ORDER)) - 1
                size = min(length + 1, ORDER)
                while (size, longer) not in number:
                    size -= 1
                    longer &= (1 << 8 * size) - 1
                step[i, symbol[b]] = number[size, longer]
    bits[:] = -np.log2(np.maximum(chance, 1e-12))
    return ContextTrees(languages, symbol, step.ravel(), bits.reshape(len(languages), -1))


def identify(documents: DataFrame, trees: ContextTrees) -> DataFrame:
    """``documents`` (with a ``text`` column) plus ``lang_pred`` and ``score``.

    ``score`` is the winning language's share of probability, all languages
    being equally likely beforehand.  A text that is null, empty or without any
    letter is ``und`` with score 0, and so is every text when no language was
    learned.  Ties go to the language first in the alphabet.  Columns that
    already have the new names are replaced.
    """
    names = np.array([*trees.languages, UNDETERMINED], object)

    @F.pandas_udf("lang_pred string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        kept = [t if t is not None else b"" for t in texts]
        bits = trees.code_lengths(kept)
        best = bits.argmin(1)
        surplus = bits - bits.min(1, keepdims=True)
        share = 1 / np.exp2(-surplus).sum(1)
        empty = np.array([not t for t in kept], bool)
        return pd.DataFrame({"lang_pred": names[np.where(empty, -1, best)], "score": np.where(empty, 0.0, share)})

    if not trees.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    worded = F.when(F.col("text").rlike(r"\p{L}"), _folded(F.col("text")))
    return (
        documents.withColumn("_guess", scored(worded))
        .withColumns({"lang_pred": F.col("_guess.lang_pred"), "score": F.col("_guess.score")})
        .drop("_guess")
    )
