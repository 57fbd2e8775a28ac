"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Distinct fingerprints are cut into six blocks of bits.  Two fingerprints that differ in
at most four bits agree in at least two blocks, so they meet in a bucket keyed by
those blocks.  Within buckets, binary tries are joined with themselves: pairs of
nodes are walked down together, differing bits add up, and a pair is dropped once
it exceeds the error budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.tables import stored, unused_name
from marketlake.llm.words import in_slices

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Blocks beyond the distance: so many blocks agree in every pair within the distance.
SHARED_BLOCKS = 2
#: Shingles whose bits are added up at a time.
SHINGLES = 1 << 16
#: Fingerprints of a bucket that one task takes; larger buckets are dealt out as pairs of parts.
PART_ROWS = 1 << 14
#: Node pairs expanded at a time.
FRONTIER = 1 << 19


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of one text: a bit is set if over half of the shingles' hashes set it.

    Texts of fewer words are one shingle; texts without words have the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    ones, shingles = np.zeros(64, np.int64), len(words) - width + 1
    for first in range(0, shingles, SHINGLES):
        part = words[first:min(first + SHINGLES, shingles) + width - 1]
        joined = b" ".join(part)
        ends = list(accumulate(map(len, part), lambda a, n: a + 1 + n))
        starts = [0, *(e + 1 for e in ends[:-1])]
        hashes = b"".join([xxhash.xxh64_digest(joined[s:e], HASH_SEED) for s, e in zip(starts, ends[width - 1:])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > shingles).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: pa.array(np.array(
            [simhash(t.as_py(), shingle_words) for t in part], np.uint64).view(np.int64)), texts)

    return hashed(text)


def hex_fingerprint(value: Column) -> Column:
    """Sixteen lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


class _Forest:
    """Components of the rows of one batch, as a label that points to the smallest row."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def union(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.label[i], self.label[j]
            apart = a != b
            if not apart.any():
                return
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(self.label, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := self.label[self.label], self.label):
                self.label = up


def trie_forest(groups: np.ndarray, values: np.ndarray, distance: int) -> np.ndarray:
    """Join each group's binary trie with itself; return for every row the first row linked to it.

    Rows are sorted by group, then by unsigned value; values are distinct within a group.
    A node is a range of rows.  Pairs of nodes that already lie in one component are dropped,
    so dense groups do not cost all of their pairs.
    """
    n = len(values)
    forest = _Forest(n)
    bounds = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1], True])
    roots = np.stack([bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], np.zeros(len(bounds) - 1, np.int64)])
    stack = [(63, roots[:, roots[1] - roots[0] > 1])]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, nodes = stack.pop()
        if nodes.shape[1] > FRONTIER:
            half = nodes.shape[1] // 2
            stack += [(bit, nodes[:, half:]), (bit, nodes[:, :half])]
            continue
        a, a_end, b, b_end, diff = nodes
        same = a == b
        single = ((a_end - a == 1) & (b_end - b == 1)) | (same & (a_end - a == 2))
        i, j = a[single], (b_end - 1)[single]
        near = np.bitwise_count(values[i] ^ values[j]) <= distance
        forest.union(i[near], j[near])
        changes = np.r_[0, np.cumsum(forest.label[1:] != forest.label[:-1])]
        joined = ((changes[a_end - 1] == changes[a]) & (changes[b_end - 1] == changes[b])
                  & (forest.label[a] == forest.label[b]))
        a, a_end, b, b_end, diff = nodes[:, ~single & ~joined]
        if not len(a):
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((values >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)]
        count = ones[bit]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        other = a != b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, diff]), np.stack([a_mid, a_end, b_mid, b_end, diff]),
            np.stack([a, a_mid, b_mid, b_end, diff + 1]),
            np.stack([a_mid, a_end, b, b_mid, diff + 1])[:, other]], axis=1)
        a, a_end, b, b_end, diff = children
        keep = (a_end > a) & (b_end > b) & (diff <= distance) & ~((a == b) & (a_end - a == 1))
        stack.append((bit - 1, children[:, keep]))
    return forest.label


def _join_buckets(distance: int):
    """Map over Arrow batches sorted by ``bucket``: links from each fingerprint to the first of its group."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((values, groups))
            groups, values = groups[order], values[order]
            first = trie_forest(groups, values, distance)
            linked = first != np.arange(len(first))
            signed = values.view(np.int64)
            return pa.record_batch({"a": signed[linked], "b": signed[first[linked]]})

        groups, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            groups = np.r_[groups, batch.column(0).to_numpy(zero_copy_only=False)]
            values = np.r_[values, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)]
            if len(groups) >= PART_ROWS:
                whole = int(np.searchsorted(groups, groups[-1]))
                if whole:
                    yield joined(groups[:whole], values[:whole])
                    groups, values = groups[whole:], values[whole:]
        if len(groups):
            yield joined(groups, values)

    return links


def close_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits of each other.

    ``fingerprints`` has one long column ``value`` without repeats.  The links span each group of
    close fingerprints; they are not all of its pairs.  A bucket of more than ``part_rows``
    rows is cut into parts, and each pair of parts is a group of its own.
    """
    blocks = distance + SHARED_BLOCKS
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    cut = [F.shiftrightunsigned(F.col("value"), lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
           for lo, hi in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(n), *(cut[k] for k in chosen))
            for n, chosen in enumerate(combinations(range(blocks), SHARED_BLOCKS))]
    copies = fingerprints.select("value", F.explode(F.array(*keys)).alias("bucket"))
    sizes = copies.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / F.lit(part_rows)).cast("long")
    sized = copies.join(sizes, "bucket").select("bucket", "value", parts.alias("parts"))
    own = F.pmod(F.xxhash64("value"), F.col("parts"))
    dealt = sized.withColumn("own", own).select("value", "bucket", "own", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    groups = dealt.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                          "value")
    return (groups.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_join_buckets(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Key, ``fingerprint`` (signed long) and ``component_id`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest key that can be reached over links.  Null and empty texts share
    the fingerprint 0.  Repeated rows each get a row; rows with a null key get the component of
    the others.  An empty table gives an empty result.
    """
    prints = stored(docs.select(F.col(key), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
                    "fingerprints")
    values = prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min(key).alias("first_key"))
    values = stored(values, "distinct_fingerprints")
    roots = connected_components(close_links(values.select("value"), distance))
    rooted = values.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "first_key", F.coalesce("root", "value").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = rooted.join(firsts, "root").select(F.col("value").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id",
                         shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest key.

    Rows that repeat a key count as one document.  Rows without a key stay, since they cannot be told apart.
    """
    groups = near_duplicates(docs, text, key, shingle_words, distance)
    name, rows = unused_name(docs, "kept_key"), unused_name(docs, "kept_rows")
    kept = stored(groups.where(F.col(key) == F.col("component_id")).groupBy(F.col(key).alias(name)).agg(
        F.count("*").alias(rows)), "kept_keys")

    def matching(keys: DataFrame) -> DataFrame:
        # Texts are dealt out by key once and never sorted: the keys are the side that is held.
        return docs.join(keys.hint("shuffle_hash"), F.col(key) == F.col(name), "left_semi")

    # Texts are only compared by key, and moved for it, where a key is repeated.
    once, repeated = matching(kept.where(F.col(rows) == 1)), matching(kept.where(F.col(rows) > 1))
    return once.unionByName(repeated.dropDuplicates([key])).unionByName(docs.where(F.col(key).isNull()))
