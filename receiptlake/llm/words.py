"""Words of UTF-8 texts, read in blocks so that very long texts need little memory."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

#: Bytes of a text split into words at a time.
BLOCK = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` (runs without ASCII white space), in order, a block at a time."""
    begin = 0
    while begin < len(text):
        # A block goes on to the end of the word it would cut.
        cut = _SPACE.search(text, begin + BLOCK)
        end = cut.start() if cut else len(text)
        yield text[begin:end].split()
        begin = end


# Terms hold digits, lower-case letters and all characters beyond ASCII; A-Z is folded first.
_TERM_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_FOLDED = bytes(c if c in _TERM_BYTES else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of ``text`` (runs of digits, letters and characters beyond ASCII, A-Z in lower case), a block at a time."""
    return word_lists(text.translate(_FOLDED))


_BASE = 0x9E3779B97F4A7C15


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte stretches ``data[start:end]``; equal stretches have equal hashes.

    Polynomials over the integers modulo 2**64, from running sums, so the cost
    is one pass over the bytes however many stretches there are.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        power = np.full(len(data), _BASE, np.uint64)
        power[0] = 1
        power = np.cumprod(power)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power)])
        back = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)
        back[0] = 1
        return (sums[ends] - sums[starts]) * np.cumprod(back)[starts]
