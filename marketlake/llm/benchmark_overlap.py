"""Benchmark decontamination: find passages of test items in documents.

The search is Wu-Manber multi-pattern matching over words.  Every run of ten
words of a test item is a pattern.  A shift table, keyed by the hash of a
two-word block, says how far a document window may slide.  Windows that may
not slide look up their last block in suffix buckets, compare the first block,
and are then confirmed word by word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored, unused_name
from marketlake.llm.words import ALPHANUMERIC, Words, slices, split_words, word_hashes

WINDOW_WORDS = 10
#: Text of test items searched for in one pass; a larger benchmark takes more passes.
PASS_BYTES = 32 << 20
#: Windows tried one after the other in one lane; many lanes advance together.
LANE = 64
SHIFT_BITS = 20

MATCHES = "array<struct<item:string,start:int,end:int>>"


@dataclass
class Patterns:
    """All windows of one length, with their Wu-Manber tables."""

    length: int
    block: int
    shift: np.ndarray
    suffixes: np.ndarray
    prefixes: np.ndarray
    texts: list[bytes]
    items: list[list[str]]


def _block_hashes(hashes: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words that start at each word."""
    if block == 1:
        return hashes
    return hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]


def _slot(block_hashes: np.ndarray) -> np.ndarray:
    return (block_hashes >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


def _window_text(words: Words, first: int, length: int) -> bytes:
    return b" ".join(words.data[s:e].tobytes() for s, e in
                     zip(words.starts[first:first + length], words.ends[first:first + length]))


def build_patterns(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Tables for (item, text) pairs, one set for each window length that occurs.

    An item of fewer than ``window`` words is one window; an item without words has none.
    """
    windows: dict[int, dict[bytes, tuple[list[np.uint64], set[str]]]] = defaultdict(dict)
    texts = pa.array([t for _, t in items], pa.string())
    done = 0
    for part in slices(texts):
        words = split_words(part, ALPHANUMERIC)
        hashes = word_hashes(words)
        for k in range(len(part)):
            lo, hi = words.first[k], words.first[k + 1]
            length = int(min(window, hi - lo))
            for i in range(lo, hi - length + 1) if length else ():
                text = _window_text(words, i, length)
                windows[length].setdefault(text, (hashes[i:i + length], set()))[1].add(items[done + k][0])
        done += len(part)
    out = []
    for length, found in sorted(windows.items()):
        block = min(2, length)
        shift = np.full(1 << SHIFT_BITS, length - block + 1, np.int32)
        blocks = np.array([_block_hashes(h, block) for h, _ in found.values()])
        for at in range(blocks.shape[1]):
            np.minimum.at(shift, _slot(blocks[:, at]), length - block - at)
        order = np.argsort(blocks[:, -1], kind="stable")
        keys = list(found)
        out.append(Patterns(length, block, shift, blocks[order, -1], blocks[order, 0],
                            [keys[i] for i in order], [sorted(found[keys[i]][1]) for i in order]))
    return out


def _occurrences(words: Words, hashes: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Word index and pattern number of every occurrence."""
    length, block = patterns.length, patterns.block
    blocks = _block_hashes(hashes, block)
    counts = np.maximum(np.diff(words.first) - length + 1, 0)
    lanes = -(-counts // LANE)
    text = np.repeat(np.arange(len(counts)), lanes)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    at = words.first[text] + nth * LANE
    stop = np.minimum(at + LANE, words.first[text] + counts[text])
    stopped = []
    while len(at):
        step = patterns.shift[_slot(blocks[at + length - block])]
        stopped.append(at[step == 0])
        at = at + np.maximum(step, 1)
        going = at < stop
        at, stop = at[going], stop[going]
    at = np.concatenate(stopped) if stopped else np.zeros(0, np.int64)
    suffix = blocks[at + length - block]
    lo, hi = (np.searchsorted(patterns.suffixes, suffix, side) for side in ("left", "right"))
    size = hi - lo
    pattern = np.repeat(lo - np.cumsum(size) + size, size) + np.arange(size.sum())
    at = np.repeat(at, size)
    same = patterns.prefixes[pattern] == blocks[at]
    at, pattern = at[same], pattern[same]
    true = [_window_text(words, i, length) == patterns.texts[p] for i, p in zip(at, pattern)]
    return at[true], pattern[true]


def find_matches(texts: pa.Array, patterns: list[Patterns]) -> list[list[dict]]:
    """Per text, the word ranges (end exclusive) in which windows of each item occur, joined where they touch."""
    out: list[list[dict]] = []
    for part in slices(texts):
        words = split_words(part, ALPHANUMERIC)
        hashes = word_hashes(words)
        found: list[dict[str, list[list[int]]]] = [defaultdict(list) for _ in range(len(part))]
        for p in patterns:
            at, number = _occurrences(words, hashes, p)
            text = np.searchsorted(words.first, at, "right") - 1
            for k, i, n in zip(text.tolist(), (at - words.first[text]).tolist(), number.tolist()):
                for item in p.items[n]:
                    found[k][item].append([i, i + p.length])
        for by_item in found:
            rows = []
            for item, ranges in sorted(by_item.items()):
                joined: list[list[int]] = []
                for start, end in sorted(ranges):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                rows += [{"item": item, "start": s, "end": e} for s, e in joined]
            out.append(rows)
    return out


def _search(text: Column, patterns: Broadcast) -> Column:
    """Matches of broadcast patterns in a text column."""

    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(find_matches(texts, patterns.value), kind)

    return search(text)


def count_words(text: Column) -> Column:
    """Number of words of a text; null has none."""

    @F.arrow_udf("int")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(split_words(t, ALPHANUMERIC).first)
                                                                for t in slices(texts))]), pa.int32())

    return count(text)


def covered_words(matches: Column) -> Column:
    """Number of words inside at least one of the ``matches``."""
    ranges = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(ranges, start, lambda acc, r: F.struct(
        (acc["covered"] + F.greatest(r["end"] - F.greatest(r["start"], acc["end"]), F.lit(0))).alias("covered"),
        F.greatest(acc["end"], r["end"]).alias("end")), lambda acc: acc["covered"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                      item_text: str = "text", matches: str = "matches", pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Add to ``docs`` the word ranges that also stand in items of ``benchmark``.

    The test items are the queries: blocks of at most about ``pass_bytes`` are
    broadcast, one pass over the documents each.  Null texts have no matches.  Items without
    an id count under the id ''; items that share an id count as one.  All other
    columns and repeated rows stay; an existing ``matches`` column is replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"),
                             F.col(item_text).alias("words")).where(F.col(item_text).isNotNull())
    size = items.agg(F.sum(F.octet_length("words") + 1)).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    out = docs
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(passes)) == k).collect()
        patterns = docs.sparkSession.sparkContext.broadcast(build_patterns([tuple(r) for r in block]))

        found = _search(F.col(text), patterns)
        if k:
            more = unused_name(out, "more")
            out = stored(out, "benchmark_matches").withColumn(more, found)
            out = out.withColumn(matches, F.concat(matches, more)).drop(more)
        else:
            out = out.withColumn(matches, found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Remove the documents that hold a passage of the benchmark; columns stay as they are."""
    matches = unused_name(docs, "matches")
    return benchmark_matches(docs, benchmark, text, matches=matches).where(F.size(matches) == 0).drop(matches)
