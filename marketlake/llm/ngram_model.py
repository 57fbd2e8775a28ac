"""Language-model scores from log-frequency Bloom filters.

The model counts all words and all pairs of neighbouring words.  A pair's count is kept as its logarithm:
a filter holds the pair once for each doubling, so a few membership probes read the count
back, at most a factor of two too low.  A pair that was never seen falls back to its second word, at the
share of new successors that its first word has had (Witten-Bell).

Pairs are dealt by their hash into parts of bounded size, each with a filter as large as its pairs need.
Workers get as many parts at a time as they can hold, and the texts are read once for each such set.  Only the
most frequent words are broadcast; exact counts of all others are joined in by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored
from marketlake.llm.words import NOT_SPACE, mix, slices, split_words, word_hashes

#: Most frequent words, whose counts every worker holds.
FREQUENT_WORDS = 1 << 18
#: Tokens of the corpus for each part of the pairs.
PART_TOKENS = 1 << 16
#: Bytes of filters that a worker holds in one pass; more pairs take more passes.
PASS_BYTES = 64 << 20
#: Tokens whose pairs a task gathers before it passes them on.
GATHERED_TOKENS = 1 << 20
_ENTRY_BITS = 16
_PROBES = 6
_END = np.uint64(0x5851F42D4C957F2D)
#: Steps per doubling in the histogram that picks the least frequent count to keep.
_STEPS = 8


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end mark after each text, and where each text's tokens start."""
    words = split_words(texts, NOT_SPACE)
    n = len(texts)
    first = words.first + np.arange(n + 1)
    tokens = np.full(first[-1], _END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = word_hashes(words)
    return tokens, first


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0)):
            token, n = np.unique(text_tokens(part)[0], return_counts=True)
            yield pa.record_batch({"token": token.view(np.int64), "n": n})


def _least_kept(counts: DataFrame, rows: int) -> int:
    """Smallest count to keep so that at most ``rows`` rows are kept."""
    step = F.floor(F.log2("n") * _STEPS).cast("int")
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("least"),
                                                   F.max("n").alias("most")).collect()
    least, room = 1, rows
    for r in sorted(steps, key=lambda r: -r["step"]):
        room -= r["rows"]
        if room < 0:
            return r["most"] + 1
        least = r["least"]
    return least


@dataclass
class FrequentWords:
    """Sorted words, with logarithms of their probability, of their successors, and of the share of new ones."""

    tokens: np.ndarray
    word: np.ndarray
    successors: np.ndarray
    fresh: np.ndarray

    def positions(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token among the frequent words, or -1."""
        at = np.searchsorted(self.tokens, tokens)
        at[at == len(self.tokens)] = 0
        return np.where(self.tokens[at] == tokens, at, -1) if len(self.tokens) else np.full(len(tokens), -1)


@dataclass
class PairModel:
    """The trained model; ``filters`` has a row for each part of the pairs."""

    frequent: FrequentWords
    filters: DataFrame
    parts: int
    tokens: int
    distinct: int


@dataclass
class PairFilters:
    """Filters of consecutive parts; that of part ``first + k`` has the words ``starts[k]`` to ``starts[k + 1] - 1``."""

    parts: int
    first: int
    starts: np.ndarray
    bits: np.ndarray

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts read from the filters, 0 for other parts: probe for one doubling after the other until one is missing."""
        out = np.zeros(len(pairs))
        part = part_of(pairs, self.parts) - self.first
        left = np.flatnonzero((part >= 0) & (part < len(self.starts) - 1))
        start = self.starts[part[left]]
        size = self.starts[part[left] + 1] - start
        left, start, size = (x[size > 0] for x in (left, start, size))
        level = 0
        while len(left):
            found = np.ones(len(left), bool)
            for place in filter_places(pairs[left], level, size):
                found &= (self.bits[start + (place >> 6)] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1
            left, start, size = left[found], start[found], size[found]
            out[left] = 2.0 ** level
            level += 1
        return out


def pair_hashes(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token, and a hash of both; the first word of a text follows an end mark."""
    before = np.r_[_END, tokens[:-1]]
    return before, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    return ((pairs >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def filter_places(pairs: np.ndarray, level: int, size: np.ndarray | int) -> Iterator[np.ndarray]:
    """Bits that stand for a pair and a number of doublings in a filter of ``size`` 64-bit words.

    The upper half of a pair's hash tells its part, the lower half tells it from the others there.
    """
    a = mix((pairs & np.uint64(0xFFFFFFFF)) + np.uint64(1) + (np.uint64(level) << np.uint64(48)))
    b = mix(a) | np.uint64(1)
    bits = np.asarray(size, np.uint64) * np.uint64(64)
    for _ in range(_PROBES):
        yield (a % bits).astype(np.int64)
        a = a + b


def _pairs_by_part(tokens: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part, with its pairs in the order of their first word, which lets them be compressed."""
    before, pairs = pair_hashes(tokens)
    pair, at, n = np.unique(pairs, return_index=True, return_counts=True)
    before, part = before[at], part_of(pair, parts)
    order = np.lexsort((before, part))
    part, heads = np.unique(part, return_index=True)
    bounds = pa.array(np.r_[heads, len(pair)].astype(np.int32))
    columns = {"before": before.view(np.int64), "pair": pair.astype(np.uint32).view(np.int32), "n": n.astype(np.int32)}
    return pa.record_batch({"part": part} | {c: pa.ListArray.from_arrays(bounds, pa.array(v[order]))
                                             for c, v in columns.items()})


def _part_filter(rows: pa.Table) -> pa.Table:
    """Filter of one part's pairs, and how many different successors each word has in it."""
    pair, before, n = (pc.list_flatten(rows[c]).to_numpy() for c in ("pair", "before", "n"))
    pair, at, inverse = np.unique(pair.view(np.uint32).astype(np.uint64), return_index=True, return_inverse=True)
    doublings = np.log2(np.bincount(inverse, n)).astype(np.int64)
    size = int(-(-(doublings + 1).sum() * _ENTRY_BITS // 64))
    bits = np.zeros(size * 64, bool)
    for level in range(int(doublings.max()) + 1):
        for place in filter_places(pair[doublings >= level], level, size):
            bits[place] = True
    before, successors = np.unique(before[at], return_counts=True)
    words = pa.StructArray.from_arrays([pa.array(before), pa.array(successors)], ["token", "n"])
    return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()]),
                     "successors": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)})


def learn(docs: DataFrame, text: str = "text", frequent_words: int = FREQUENT_WORDS,
          part_tokens: int = PART_TOKENS) -> tuple[PairModel, DataFrame]:
    """The model of all ``docs``, and the exact count ``n`` of every ``token`` with its different ``successors``."""
    texts = docs.select(text)
    words = stored(texts.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")),
                   "token_counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    parts = 1 + total // part_tokens

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for own in slices(batch.column(0)):
                gathered.append(text_tokens(own)[0])
                size += len(gathered[-1])
                if size >= GATHERED_TOKENS:
                    yield _pairs_by_part(np.concatenate(gathered), parts)
                    gathered, size = [], 0
        if size:
            yield _pairs_by_part(np.concatenate(gathered), parts)

    paired = texts.mapInArrow(count_pairs, "part long, before array<long>, pair array<int>, n array<int>")
    filters = stored(paired.groupBy("part").applyInArrow(
        _part_filter, "part long, bits binary, successors array<struct<token:long,n:long>>"), "pair_filters")
    successors = filters.select(F.explode("successors").alias("s")).groupBy("s.token").agg(F.sum("s.n").alias("successors"))
    counts = stored(words.join(successors, "token"), "word_successors")
    kept = counts.where(F.col("n") >= _least_kept(counts, frequent_words)).toArrow()
    token, n, follow = (kept[c].to_numpy() for c in ("token", "n", "successors"))
    order = np.argsort(token.view(np.uint64))
    token, n, follow = token.view(np.uint64)[order], n[order], follow[order]
    frequent = FrequentWords(token, np.log10((n + 1) / (total + distinct + 1)), np.log10(follow),
                             np.log10(follow / (n + follow)))
    return PairModel(frequent, filters.select("part", "bits"), parts, total, distinct), counts


_SCORES = ("struct<n_tokens:long,n_known:long,base:double,score:double,"
           "rare:array<struct<token:long,times:int,ends:int,opens:int>>>")


def _score_texts(frequent: FrequentWords, filters: PairFilters, texts: pa.Array) -> pa.StructArray:
    """Sums over frequent words, and the other words with how often each occurs, ends and opens a known pair.

    Every word of a text, its end mark included, opens one pair and ends one.  So each word first counts as if
    both were new; known pairs then replace that by their count.  The first is done in the first pass only.
    """
    tokens, first = text_tokens(texts)
    n = len(texts)
    text = np.repeat(np.arange(n), np.diff(first))
    times = np.full(len(tokens), int(filters.first == 0))
    stated = filters.pair_counts(pair_hashes(tokens)[1])
    ends = (stated > 0).astype(np.int64)
    opens = np.r_[ends[1:], 0][:len(ends)]
    opens[first[1:] - 1] = ends[first[:-1]]
    at = frequent.positions(tokens)
    known = at >= 0
    at = at[known]
    base, score = np.zeros(len(tokens)), np.log10(np.maximum(stated, 1))
    base[known] = times[known] * frequent.word[at]
    score[known] += (times - ends)[known] * frequent.word[at] + times[known] * frequent.fresh[at] \
        - opens[known] * frequent.successors[at]
    listed = np.flatnonzero(~known & (times + ends + opens > 0))
    listed = listed[np.lexsort((tokens[listed], text[listed]))]
    rare, rare_text = tokens[listed], text[listed]
    heads = np.flatnonzero(np.r_[True, (rare[1:] != rare[:-1]) | (rare_text[1:] != rare_text[:-1])][:len(rare)])
    sums = [np.add.reduceat(x[listed], heads) if len(heads) else x[:0] for x in (times, ends, opens)]
    bounds = np.searchsorted(rare_text[heads], np.arange(n + 1)).astype(np.int32)
    others = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
        [pa.array(rare[heads].view(np.int64)), *(pa.array(x.astype(np.int32)) for x in sums)],
        ["token", "times", "ends", "opens"]))
    totals = [np.bincount(text, times, n).astype(np.int64), np.bincount(text[known], times[known], n).astype(np.int64),
              np.bincount(text, base, n), np.bincount(text, score, n)]
    return pa.StructArray.from_arrays([*map(pa.array, totals), others], ["n_tokens", "n_known", "base", "score", "rare"])


def _scores(text: Column, frequent: Broadcast, filters: Broadcast) -> Column:
    """What one pass adds to the scores of a text column."""

    @F.arrow_udf(_SCORES)
    def scored(texts: pa.Array) -> pa.Array:
        parts = [_score_texts(frequent.value, filters.value, t) for t in slices(texts)]
        return pa.concat_arrays(parts) if parts else _score_texts(frequent.value, filters.value, texts)

    return scored(text)


def _load_filters(model: PairModel, first: int, stop: int) -> PairFilters:
    """The filters of the parts from ``first`` to ``stop - 1``; parts without pairs have empty ones."""
    rows = model.filters.where(F.col("part").between(first, stop - 1)).toArrow().sort_by("part")
    sizes = np.zeros(stop - first, np.int64)
    sizes[rows["part"].to_numpy() - first] = [len(b.as_buffer()) // 8 for b in rows["bits"]]
    bits = np.zeros(sizes.sum(), np.uint64)
    starts = np.r_[0, np.cumsum(sizes)]
    for part, own in zip(rows["part"].to_pylist(), rows["bits"]):
        bits[starts[part - first]:starts[part - first + 1]] = np.frombuffer(own.as_buffer(), np.uint64)
    return PairFilters(model.parts, first, starts, bits)


def score_documents(docs: DataFrame, model: PairModel, counts: DataFrame, text: str = "text",
                    key: str = "doc_id", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Log10 probabilities of every text: ``base_score`` from exact word counts, ``score`` from the model.

    Also gives ``n_tokens`` and ``n_known``, the tokens seen in training.  Null texts count as
    empty ones, which hold only the end mark.  Repeated rows each get a row.
    """
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(model.frequent)
    size = model.filters.agg(F.sum(F.octet_length("bits"))).first()[0] or 0
    passes = min(max(1, -(-size // pass_bytes)), model.parts)
    texts = docs.select(key, F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    if passes > 1:
        texts = stored(texts, "scored_texts")
    edges = [k * model.parts // passes for k in range(passes + 1)]
    sums = ["n_tokens", "n_known", "base", "score"]
    rows = None
    for first, stop in zip(edges, edges[1:]):
        filters = context.broadcast(_load_filters(model, first, stop))
        own = texts.select(key, "row", _scores(F.col("text"), frequent, filters).alias("s")).select(key, "row", "s.*")
        rows = own if rows is None else rows.union(own)
    rows = rows.select(key, "row", *sums, F.posexplode_outer("rare").alias("at", "r"))
    head = F.coalesce("at", F.lit(0)) == 0
    rows = rows.select(key, "row", *(F.when(head, F.col(c)).otherwise(0).alias(c) for c in sums),
                       F.coalesce("r.token", F.xxhash64("row")).alias("token"),
                       *(F.coalesce(f"r.{c}", F.lit(0)).alias(c) for c in ("times", "ends", "opens")))
    seen, successors = F.coalesce("n", F.lit(0)), F.coalesce("successors", F.lit(1))
    word = F.log10((seen + 1) / F.lit(float(model.tokens + model.distinct + 1)))
    fresh = F.log10(successors / F.greatest(seen + successors, F.lit(1)))
    score = (F.col("times") - F.col("ends")) * word + F.col("times") * fresh - F.col("opens") * F.log10(successors)
    joined = rows.join(counts, "token", "left").groupBy(key, "row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * word).alias("base_score"), F.sum(F.col("score") + score).alias("score"))
    return joined.drop("row")
