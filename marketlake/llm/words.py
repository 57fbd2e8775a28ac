"""Vectorised word splitting and hashing over Arrow text columns.

Python functions on text columns get whole Arrow batches.  They work on the
UTF-8 bytes of a few megabytes of text at a time, so memory stays bounded
however long the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Bytes of words made of lower-case letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``max_bytes`` each; nulls become empty texts.

    A single text is never cut.
    """
    texts = pc.fill_null(texts, "")
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop


def in_slices(make: Callable[..., pa.Array], texts: pa.Array, *more: pa.Array) -> pa.Array:
    """Join what ``make`` returns for consecutive parts of equally long columns.

    Only one part at a time is held as Python objects, which need many times the memory of a column.
    """
    out, start = [], 0
    for part in slices(texts):
        out.append(make(*(column.slice(start, len(part)) for column in (texts, *more))))
        start += len(part)
    return pa.concat_arrays(out) if out else make(texts, *more)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each text starts; one more offset marks the end."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """Word positions in lower-cased bytes; text ``k`` has the words ``first[k]`` to ``first[k + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Lower-case A-Z and find the maximal runs of ``word_bytes`` within each text."""
    return split_bytes(*text_bytes(texts), word_bytes)


def split_bytes(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """``split_words`` for the bytes of texts and their offsets."""
    data = LOWER[raw]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[str, np.ndarray] = {}


def _power(base: int, n: int, name: str) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial over its byte codes, then mixed."""
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * _power(_BASE, n, "up"), out=sums[1:])
    down = _power(pow(_BASE, -1, 1 << 64), n + 1, "down")
    return mix((sums[words.ends] - sums[words.starts]) * down[words.starts])
