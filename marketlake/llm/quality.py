"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees are boosted on one feature at a time, in turns.  Their sum is a lookup
table per feature, and then one per interacting pair of features.  A document's
score is the sum of its table entries, so scoring is a few array additions per batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import NOT_SPACE, slices, split_words, text_bytes, word_hashes

FEATURES = ("log_words", "word_length", "upper", "digits", "punctuation", "symbols", "pipes", "non_ascii",
            "distinct_words", "adjacent_repeats", "top_word", "line_words", "repeated_lines", "shouted_ends")
#: Labelled documents used for fitting; the rest of the labels are not needed.
SAMPLE_ROWS = 20_000
BINS = 32
THRESHOLD = 0.3

_CLASSES = np.zeros((6, 256))
_CLASSES[0, 65:91] = 1
_CLASSES[1, 48:58] = 1
_CLASSES[2, [ord(c) for c in ".,;:'\"?()-"]] = 1
_CLASSES[3, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{}~!"]] = 1
_CLASSES[4, ord("|")] = 1
_CLASSES[5, 128:] = 1


def _per_text(weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``weights`` over each text's range of positions."""
    sums = np.r_[0, np.cumsum(weights, dtype=np.float64)]
    return sums[first[1:]] - sums[first[:-1]]


def _repeats(text: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes per text, and how often each text's most frequent code occurs."""
    order = np.lexsort((codes, text))
    t, c = text[order], codes[order]
    at = np.flatnonzero(np.r_[True, (t[1:] != t[:-1]) | (c[1:] != c[:-1])][:len(t)])
    top = np.zeros(n)
    np.maximum.at(top, t[at], np.diff(np.r_[at, len(t)]))
    return np.bincount(t[at], minlength=n), top


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, from the whole text; texts without words are all zero."""
    raw, offsets = text_bytes(texts)
    n = len(texts)
    size = np.diff(offsets)
    counts = np.bincount(np.repeat(np.arange(n) << 8, size) + raw, minlength=n << 8).reshape(n, 256)
    shares = counts @ _CLASSES.T / np.maximum(size, 1)[:, None]
    words = split_words(texts, NOT_SPACE)
    hashes = word_hashes(words)
    count = np.diff(words.first)
    text = np.repeat(np.arange(n), count)
    some = np.maximum(count, 1)
    distinct, top = _repeats(text, hashes, n)
    again = np.r_[False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])][:len(text)]
    new_line = np.searchsorted(np.flatnonzero(raw == 10), words.starts)
    opens = np.flatnonzero(np.r_[True, (new_line[1:] != new_line[:-1]) | (text[1:] != text[:-1])][:len(text)])
    lines = np.bincount(text[opens], minlength=n) if len(text) else np.zeros(n)
    line_codes = np.add.reduceat(hashes, opens) if len(text) else hashes
    line_distinct, _ = _repeats(text[opens], line_codes, n)
    marks = np.isin(words.data[words.ends - 1], np.frombuffer(b"!#$%&*", np.uint8)) if len(text) else text
    columns = [np.log1p(count), _per_text(words.ends - words.starts, words.first) / some, *shares.T,
               distinct / some, _per_text(again, words.first) / some, top / some, count / np.maximum(lines, 1),
               1 - line_distinct / np.maximum(lines, 1), _per_text(marks, words.first) / some]
    return np.stack(columns, axis=1) * (count > 0)[:, None]


def features(text: Column) -> Column:
    """The ``FEATURES`` of a text column as an array of floats."""

    @F.arrow_udf("array<float>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(FEATURES))), *map(text_features, slices(texts))]).astype(np.float32)
        steps = np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(steps), pa.array(rows.ravel()))

    return measured(text)


@dataclass
class AdditiveModel:
    """Lookup tables over binned features and over pairs of them."""

    cuts: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, k], "right") for k, c in enumerate(self.cuts)], axis=1)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(x)
        total = self.start + self.single[np.arange(b.shape[1]), b].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total = total + table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + 1.0)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Best tree of three leaves over the bins of one feature, as its value per bin."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    i, j = np.triu_indices(len(left_g))
    gain = (_gain(left_g[i], left_h[i]) + _gain(left_g[j] - left_g[i], left_h[j] - left_h[i])
            + _gain(g.sum() - left_g[j], h.sum() - left_h[j]))
    best = int(np.argmax(gain))
    parts = np.split(np.arange(len(g)), [i[best] + 1, j[best] + 1])
    return np.concatenate([np.full(len(p), _leaf(g[p].sum(), h[p].sum())) for p in parts])


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Best tree that cuts each of two features once: its gain and its value per pair of bins."""
    corner = [np.cumsum(np.cumsum(v, 0), 1) for v in (g, h)]
    quarters = []
    for c in corner:
        a, row, column = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        quarters.append((a, row - a, column - a, c[-1, -1] - row - column + a))
    gain = sum(_gain(a, b) for a, b in zip(*quarters))
    r, c = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [float(_leaf(a[r, c], b[r, c])) for a, b in zip(*quarters)]
    table = np.empty_like(g)
    table[:r + 1, :c + 1], table[:r + 1, c + 1:], table[r + 1:, :c + 1], table[r + 1:, c + 1:] = values
    return float(gain[r, c]), table


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 50, n_pairs: int = 6,
        rate: float = 0.1) -> AdditiveModel:
    """Boost the tables in turns, first per feature, then for the pairs that explain most of what is left."""
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(x) else np.zeros(0)
            for k in range(x.shape[1])]
    rate_of_one = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(cuts, float(np.log(rate_of_one / (1 - rate_of_one))), np.zeros((x.shape[1], BINS)))
    if len(np.unique(y)) < 2:
        return model
    b = model.bins(x)
    total = np.full(len(y), model.start)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    def by_pair(i: int, j: int) -> tuple[float, np.ndarray]:
        cell = b[:, i] * BINS + b[:, j]
        return _cross(*(np.bincount(cell, v, BINS * BINS).reshape(BINS, BINS) for v in gradients()))

    for _ in range(rounds):
        for k in range(x.shape[1]):
            step = rate * _tree(*(np.bincount(b[:, k], v, BINS) for v in gradients()))
            model.single[k] += step
            total += step[b[:, k]]
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -by_pair(*p)[0])[:n_pairs]
    model.pairs = {p: np.zeros((BINS, BINS)) for p in ranked}
    for _ in range(pair_rounds):
        for i, j in ranked:
            step = rate * by_pair(i, j)[1]
            model.pairs[i, j] += step
            total += step[b[:, i], b[:, j]]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit the model on the documents of at most ``sample_rows`` labels, chosen by the hash of their key.

    Null labels are left out, and repeated labels of a key count as often as they occur.  Without labels of
    both kinds every document gets the same score.
    """
    sample = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_key"), "_key", "_label").limit(sample_rows))
    rows = (docs.join(F.broadcast(sample), F.col(key) == F.col("_key"))
            .select("_key", "_label", features(F.col(text)).alias("_values")).toPandas()
            .sort_values(["_key", "_label"]))
    x = np.array(rows["_values"].tolist(), np.float64).reshape(-1, len(FEATURES))
    return fit(x, rows["_label"].to_numpy(np.float64))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is of good quality; null counts as empty."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(text_features(t)) for t in slices(texts))]))

    return scored(text)


def drop_low_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                     threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score at least ``threshold`` by a model learnt from ``labels``.

    Columns and repeated rows stay as they are.
    """
    return docs.where(quality_score(F.col(text), learn_quality(docs, labels, text, key)) >= threshold)
