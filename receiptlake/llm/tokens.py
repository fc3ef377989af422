"""Subword tokens of whole texts, encoding each distinct piece of text once.

A tokenizer never joins characters across the start of a run of white space,
so a text is cut there and the pieces, most of which repeat, are looked up in
a table of pieces encoded before.  Only new pieces reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Environment variable that names the folder of tokenizer files, also on executors.
TOKENIZER_DIR = "TOKENIZER_DIR"
#: Characters of a text cut into pieces at a time.
BLOCK = 1 << 20
#: Pieces a task learns before it forgets those not seen since it learned as many the last time.
REMEMBERED = 350_000

# Unicode's White_Space characters.
_SPACE = "\t-\r \x85\xa0  -     　"
_WITH_SPACE = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WITHOUT_SPACE = re.compile(f"[^{_SPACE}]+")
_CUT = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")

T = TypeVar("T")


@lru_cache(maxsize=2)
def load_tokenizer(name: str):
    """The tokenizer in file ``name``, a path or a file of the folder in TOKENIZER_DIR."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ.get(TOKENIZER_DIR, ""), name))


class Pieces(dict[str, T]):
    """Pieces of text with a value taken from each one's token ids."""

    def __init__(self, name: str, spaces: bool, value: Callable[[list[int]], T]):
        self.name, self.value = name, value
        self.older: dict[str, T] = {}
        self.pattern = _WITH_SPACE if spaces else _WITHOUT_SPACE

    def of(self, text: str) -> Iterator[Iterator[T]]:
        """The values of the text's pieces in order, a block of text at a time."""
        begin = 0
        while begin < len(text):
            cut = _CUT.search(text, begin + BLOCK)
            end = cut.start() if cut else len(text)
            pieces = self.cut(text[begin:end])
            if new := [p for p in set(pieces) if p not in self]:
                if len(self) > REMEMBERED:
                    self.older = dict(self)
                    self.clear()
                    new = set(pieces)
                known = {p: self.older[p] for p in new if p in self.older}
                self.update(known)
                self.learn([p for p in new if p not in known])
            yield map(self.__getitem__, pieces)
            begin = end

    def cut(self, text: str) -> list[str]:
        return self.pattern.findall(text)

    def learn(self, new: list[str]) -> None:
        encoded = load_tokenizer(self.name).encode_batch_fast(new, add_special_tokens=False)
        self.update(zip(new, (self.value(e.ids) for e in encoded), strict=True))


# Byte-level vocabularies write bytes as characters: printable Latin-1 ones as themselves, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
# Common characters that normalisation leaves alone once folded; an apostrophe may belong to the letters after it.
_PLAIN = re.compile("[!-&(-~ß-öø-ÿ]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PLAIN_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class Words(Pieces[bytes]):
    """Packed ids of words for tokenizers that fold case and split words into letters, single digits and the rest.

    The parts of words of common characters go to the tokenizer's model
    directly, once each; all other words go through the whole tokenizer.
    """

    def __init__(self, name: str):
        super().__init__(name, False, lambda ids: np.array(ids, "<u4").tobytes())
        self.parts: dict[str, bytes] = {}

    def cut(self, text: str) -> list[str]:
        # split() is faster, but also splits at four control characters.
        return text.split() if not _SEPARATORS.search(text) else super().cut(text)

    def learn(self, new: list[str]) -> None:
        parts, tokenize, others = self.parts, load_tokenizer(self.name).model.tokenize, []
        if len(parts) > REMEMBERED:
            parts.clear()
        for word in new:
            folded = word.lower()
            if "<|" in word or not _PLAIN.fullmatch(folded):
                others.append(word)
                continue
            ids = []
            for part in _PLAIN_PARTS.findall(folded):
                if part not in parts:
                    letters = part if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
                    parts[part] = b"".join([t.id.to_bytes(4, "little") for t in tokenize(letters)])
                ids.append(parts[part])
            self[word] = b"".join(ids)
        super().learn(others)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``documents`` (with ``text``) plus ``n_bytes``, ``n_tokens`` and ``over_limit``.

    For tokenizers that keep white space.  Counts are those of the whole text
    without added begin or end tokens; strings of special tokens within a text
    count as the tokenizer reads them.  A null text counts as empty.
    Columns that already have the new names are replaced.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # White space before a word belongs to its piece.  The pieces go when the task ends.
        pieces = Pieces(tokenizer, True, len)
        for texts in batches:
            yield pd.Series([sum(sum(block) for block in pieces.of(t)) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (
        documents.withColumn("n_bytes", F.octet_length(text).cast("long"))
        .withColumn("n_tokens", tokens(text))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
