"""Document quality from random-indexing word vectors and a small neural network.

Every word of a limited vocabulary has a sparse random index vector and a
context vector, the sum of the index vectors of the words found near it.  Words
outside the vocabulary share a few stand-ins by letter case and length, and a
word that repeats the one or two before it has a stand-in of its own.  A
document is the mean of its words' vectors; a network with two layers turns it
into a probability, whose temperature is calibrated on rows kept from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receiptlake.llm.storage import checkpointed
from receiptlake.llm.words import stretch_hashes

#: Labelled rows of each label that the classifier is fitted on, about.
TRAINING_ROWS = 4000
VOCABULARY = 1000
DIMENSIONS = 48
#: Neighbours on either side that a word's context vector is made of.
CONTEXT = 2
HIDDEN = 32
#: Bytes and texts turned into vectors at a time.
CHUNK = 1 << 20
CHUNK_TEXTS = 1024

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[*range(9, 14), 32]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KIND[48:58] = _DIGIT
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
#: Stand-ins: letter case (3) x length (3), digits, other characters, a repeated word.
STAND_INS = 12
_REPEATED = 11


def _chunks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Rows, joined text and start of each row's part, for a bounded amount of text; long texts are cut at spaces."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        begin = 0
        while begin < len(text):
            end = min(len(text), begin + CHUNK)
            if end < len(text):
                end = text.find(b" ", end) % (len(text) + 1)
            rows.append(row)
            parts.append(text[begin:end])
            size += end - begin
            begin = end
            if size >= CHUNK or len(rows) == CHUNK_TEXTS:
                yield np.array(rows), b"\n".join(parts), np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
                rows, parts, size = [], [], 0
    if rows:
        yield np.array(rows), b"\n".join(parts), np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])


def _tokens(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, 64-bit hash and stand-in of each word: a run of letters, of digits or of other characters."""
    data = np.frombuffer(text, np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=255))
    ends = np.append(starts[1:], len(data))
    words = kind[starts] != _SPACE
    starts, ends = starts[words], ends[words]
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    hashes = stretch_hashes(data, starts, ends)
    kinds, length = kind[starts], ends - starts
    case = _UPPER[data[starts]].astype(np.int64) + (_UPPER[data[starts]] & _UPPER[data[np.minimum(starts + 1, len(data) - 1)]] & (length > 1))
    stand_in = np.where(kinds == _LETTER, case * 3 + np.digitize(length, [5, 10]), np.where(kinds == _DIGIT, 9, 10))
    again = np.zeros(len(starts), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[2:] |= hashes[2:] == hashes[:-2]
    stand_in[again & (kinds == _LETTER)] = _REPEATED
    return starts, hashes, stand_in


def _numbers(hashes: np.ndarray, stand_in: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Row of each word in the vector table: stand-ins first, then the vocabulary."""
    if not len(vocabulary):
        return stand_in
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where((vocabulary[at] == hashes) & (stand_in != _REPEATED), at + STAND_INS, stand_in)


def index_vectors(words: int) -> np.ndarray:
    """Sparse random vectors: a tenth of the components are 1 or -1."""
    return np.random.default_rng(words).choice([-1.0, 0.0, 1.0], (words, DIMENSIONS), p=[0.05, 0.9, 0.05])


@dataclass
class QualityModel:
    vocabulary: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray] | None = None
    temperature: float = 1.0

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean word vector of each text; zero for a text without words."""
        total = np.zeros((len(texts), self.vectors.shape[1]))
        words = np.zeros(len(texts))
        for rows, text, begins in _chunks(texts):
            starts, hashes, stand_in = _tokens(text)
            number = _numbers(hashes, stand_in, self.vocabulary)
            row = np.searchsorted(begins, starts, "right") - 1
            counts = np.bincount(row * len(self.vectors) + number, minlength=len(rows) * len(self.vectors)).reshape(len(rows), -1)
            np.add.at(total, rows, counts @ self.vectors)
            np.add.at(words, rows, counts.sum(1))
        return total / np.maximum(words, 1)[:, None]

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward(self.layers, pooled)[1] / self.temperature, -500, 500)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, first_bias, second, second_bias = layers
    hidden = np.tanh(x @ first + first_bias)
    return hidden, (hidden @ second + second_bias)[:, 0]


def fit_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 600) -> tuple[list[np.ndarray], float]:
    """Weights of the two layers, and the temperature that suits the fifth of the rows kept from training."""
    rng = np.random.default_rng(7)
    kept = rng.random(len(y)) < 0.2 if len(y) >= 50 else np.zeros(len(y), bool)
    middle, spread = x.mean(0), x.std(0) + 1e-6
    scaled = (x - middle) / spread
    layers = [rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN), rng.standard_normal((HIDDEN, 1)) / np.sqrt(HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    xt, yt, wt = scaled[~kept], y[~kept], weight[~kept] / weight[~kept].sum()
    for step in range(1, steps + 1):
        hidden, out = _forward(layers, xt)
        slope = (wt * (1 / (1 + np.exp(-out)) - yt))[:, None]
        below = slope @ layers[2].T * (1 - hidden**2)
        for k, g in enumerate((xt.T @ below + 1e-4 * layers[0], below.sum(0), hidden.T @ slope + 1e-4 * layers[2], slope.sum(0))):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            layers[k] = layers[k] - 0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    temperature = 1.0
    if kept.any():
        out = _forward(layers, scaled[kept])[1]
        loss = {t: (weight[kept] * (np.logaddexp(0, out / t) - y[kept] * out / t)).sum() for t in np.geomspace(0.25, 8, 41)}
        temperature = float(min(loss, key=loss.get))
    # The scaling of the input becomes part of the first layer.
    layers[1] = layers[1] - middle / spread @ layers[0]
    layers[0] = layers[0] / spread[:, None]
    return layers, temperature


def train(documents: DataFrame, labels: DataFrame, rows_per_label: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit on ``documents`` (doc_id, text) that have a ``quality`` of 0 or 1 in ``labels`` (doc_id, quality).

    About ``rows_per_label`` rows of each label are used, chosen by a hash of
    doc_id; all where there are fewer.  None if there is no labelled text.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sizes = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_label / n))])[F.col("quality")]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # At most about 2 * rows_per_label ids are broadcast.
    sample = checkpointed(
        documents.where("text is not null").join(F.broadcast(chosen), "doc_id").select("quality", F.col("text").cast("binary").alias("text"))
    )

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, text, _ in _chunks(list(batch["text"])):
                values, counts = np.unique(_tokens(text)[1], return_counts=True)
                yield pd.DataFrame({"word": values.view(np.int64), "n": counts})

    common = sample.mapInPandas(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = [r["word"] for r in common.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()]
    vocabulary = np.sort(np.array(words, np.int64).view(np.uint64))
    index = index_vectors(len(vocabulary) + STAND_INS)

    def sum_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(index)
        for batch in batches:
            for _, text, _ in _chunks(list(batch["text"])):
                number = _numbers(*_tokens(text)[1:], vocabulary)
                for k in range(1, CONTEXT + 1):
                    np.add.at(total, number[k:], index[number[:-k]])
                    np.add.at(total, number[:-k], index[number[k:]])
        word, place = np.nonzero(total)
        yield pd.DataFrame({"word": word, "place": place, "value": total[word, place]})

    context = np.zeros_like(index)
    summed = sample.mapInPandas(sum_contexts, "word long, place long, value double").groupBy("word", "place").agg(F.sum("value"))
    for word, place, value in summed.collect():
        context[word, place] = value
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    model = QualityModel(vocabulary, np.hstack([index, context]))

    @F.pandas_udf("array<double>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.pooled(list(texts))))

    rows = sample.select("quality", pooled("text").alias("x")).toPandas().sort_values("quality", kind="stable")
    if rows.empty:
        return None
    x, y = np.stack(rows["x"]), rows["quality"].to_numpy(np.float64)
    order = np.lexsort((*x.T, y))
    x, y = x[order], y[order]
    weight = np.array([sizes[int(k)] / max(1, (y == k).sum()) for k in y])
    model.layers, model.temperature = fit_network(x, y, weight)
    return model


def score(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` (with ``text``) plus ``score``, the probability of quality 1.

    Null texts score like empty ones.  Without a model every score is 0.5.  A
    column ``score`` that is there already is replaced.
    """
    if model is None:
        return documents.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probability(model.pooled(list(texts))))

    return documents.withColumn("score", scored(F.coalesce("text", F.lit("")).cast("binary")))
