"""Sharding by histogram sort: shards of nearly equal bytes in the order of a hashed key.

Rows are ordered by the hash of their text, then by the hash of their key.  Probes
between rows are refined round by round: one job counts the exact bytes below each probe, and
every boundary keeps the narrowest range around its target.  Once all boundaries are within
tolerance, the rows move to their places in a single exchange.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketlake.llm.splitters import bucket_of, long_array
from marketlake.llm.tables import stored, unused_name

#: Share of a shard's bytes by which a boundary may miss its target.
TOLERANCE = 0.005
#: Probes inside the range of one open boundary in each round.
PROBES = 15

_HALF = 1 << 63
_LAST = (1 << 128) - 1


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus one for its end; null has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _order_keys(text: Column, key: Column) -> list[Column]:
    return [F.xxhash64(F.coalesce(text, F.lit(""))), F.xxhash64(key)]


def _pair(position: int) -> tuple[int, int]:
    """A 128-bit position as the two signed longs that rows are ordered by."""
    return (position >> 64) - _HALF, (position & ((1 << 64) - 1)) - _HALF


def _between(low: int, high: int) -> list[int]:
    """Evenly spaced probes; they fall between texts as long as the range holds more than one text hash."""
    first, last = low >> 64, high >> 64
    if last - first > 1:
        return sorted({first + max(1, (last - first) * k // (PROBES + 1)) for k in range(1, PROBES + 1)} - {last})
    return sorted({low + (high - low) * k // (PROBES + 1) for k in range(1, PROBES + 1)} - {low})


def find_boundaries(rows: DataFrame, parts: int, tolerance: float) -> tuple[list[tuple[int, int]], list[int]]:
    """Boundaries of ``parts`` ranges of nearly equal ``size``, and the number of rows in each range.

    ``rows`` has the long columns ``major``, ``minor`` and ``size``.  A boundary lies between texts if
    one does within ``tolerance`` bytes of its target; otherwise it cuts a group of equal texts.
    """
    keys = [F.col("major"), F.col("minor")]

    def below(positions: list[int]) -> dict[int, tuple[int, int]]:
        ranges = rows.groupBy(bucket_of(keys, [_pair(p) for p in positions]).alias("at")).agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        found = {r["at"]: (r["bytes"], r["rows"]) for r in ranges.collect()}
        out, size, count = {}, 0, 0
        for k, position in enumerate([*positions, _LAST + 1]):
            size, count = size + found.get(k, (0, 0))[0], count + found.get(k, (0, 0))[1]
            out[position] = (size, count)
        return out

    known = {0: (0, 0)} | below([])
    total = known[_LAST + 1][0]
    targets = [total * k / parts for k in range(1, parts)]
    while True:
        places = sorted(known)
        sizes = [known[p][0] for p in places]
        chosen, probes = [], set()
        for target in targets:
            at = min(max(bisect_left(sizes, target), 1), len(places) - 1)
            low, high = places[at - 1], places[at]
            nearest = min((low, high), key=lambda p: abs(known[p][0] - target))
            chosen.append(nearest)
            if abs(known[nearest][0] - target) > tolerance and known[high][1] - known[low][1] > 1:
                inner = _between(low, high)
                probes |= {p << 64 for p in inner} if (high >> 64) - (low >> 64) > 1 else set(inner)
        if not probes - set(known):
            break
        known |= below(sorted(probes - set(known)))
    edges = [0, *chosen, _LAST + 1]
    return [_pair(p) for p in chosen], [known[b][1] - known[a][1] for a, b in zip(edges, edges[1:])]


def shard_documents(docs: DataFrame, shards: int = 16, text: str = "text", key: str = "doc_id",
                    tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard without gaps, to every row.

    The shards hold nearly equal bytes.  Equal texts share a shard unless their group is so large that a boundary
    must cut it.  Null texts count as empty ones.  All columns and repeated rows stay; existing columns
    called ``shard`` or ``slot`` are replaced.
    """
    order = _order_keys(F.col(text), F.col(key))
    rows = stored(docs.select(order[0].alias("major"), order[1].alias("minor"),
                              document_size(F.col(text)).alias("size")), "shard_keys")
    per_shard = -(-2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    total = rows.agg(F.sum("size")).first()[0] or 0
    boundaries, counts = find_boundaries(rows, shards * per_shard, tolerance * total / shards)
    before = []
    for k, _ in enumerate(counts):
        before.append(before[-1] + counts[k - 1] if k % per_shard else 0)
    part, major, minor = (unused_name(docs, n) for n in ("part", "major", "minor"))
    placed = docs.withColumns({major: order[0], minor: order[1]})
    placed = placed.withColumn(part, bucket_of([F.col(major), F.col(minor)], boundaries))
    place = F.row_number().over(Window.partitionBy(part).orderBy(major, minor))
    return (placed.withColumn("slot", F.get(long_array(before), F.col(part)) + place - 1)
            .withColumn("shard", F.floor(F.col(part) / per_shard).cast("int")).drop(part, major, minor))
