"""Ranked lexical search: the best documents for every query, by term weights and counts.

Queries are answered in batches, each in two passes over the texts.  The first counts in how many documents
each query term occurs.  In the second every document's impacts, what a term adds to its score, are folded into a
sketch: a short row of coordinates that keeps the greatest impact hashed to each.  The coordinates of a query's
terms add up to an upper bound of its score.  Documents are scored exactly in descending order of that bound,
until no bound reaches the score that already holds the last place.

Every task keeps one list of places per query, so what leaves it does not grow with its input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.words import ALPHANUMERIC, LOWER, SLICE_BYTES, slices, split_bytes, text_bytes, word_hashes

#: Coordinates of a document's sketch.
COORDINATES = 512
#: Most bytes of query texts, and about the most queries, that one batch holds.
QUERY_BYTES = 2 << 20
QUERIES = 1000
#: Documents whose bounds are computed at once.
DOCUMENTS = 1024


@dataclass
class Queries:
    """Distinct terms of a batch, sorted by hash; query ``q`` has the entries ``first[q]`` to ``first[q + 1] - 1``."""

    items: pa.Array
    hashes: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray

    def by_coordinate(self) -> np.ndarray:
        """How often each query (column) looks up each coordinate (row)."""
        out = np.zeros((COORDINATES, len(self.items)))
        query = np.repeat(np.arange(len(self.items)), np.diff(self.first))
        np.add.at(out, (self.coordinates()[self.terms], query), self.repeats)
        return out

    def coordinates(self) -> np.ndarray:
        return (self.hashes % np.uint64(COORDINATES)).astype(np.int64)


def _pieces(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SLICE_BYTES`` that cut no word; texts that are longer come in several."""
    start = 0
    while start < len(raw):
        stop = min(start + SLICE_BYTES, len(raw))
        edge = offsets[np.searchsorted(offsets, stop, "right") - 1]
        if edge > start:
            stop = int(edge)
        else:
            end = int(offsets[np.searchsorted(offsets, stop, "right")])
            gaps = np.flatnonzero(~ALPHANUMERIC[LOWER[raw[start:stop]]])
            later = np.flatnonzero(~ALPHANUMERIC[LOWER[raw[stop:end]]]) if not len(gaps) else []
            stop = start + int(gaps[-1]) + 1 if len(gaps) else stop + int(later[0]) if len(later) else end
        yield start, stop
        start = stop


def _hashed_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and hash of every term, piece by piece."""
    raw, offsets = text_bytes(texts)
    for start, stop in _pieces(raw, offsets):
        words = split_bytes(raw[start:stop], np.clip(offsets, start, stop) - start, ALPHANUMERIC)
        yield np.repeat(np.arange(len(texts)), np.diff(words.first)), word_hashes(words)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _term_counts(texts: pa.Array, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then ``text * len(hashes) + term`` for all known terms in it, and their counts."""
    sizes = np.zeros(len(texts), np.int64)
    keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text, found in _hashed_terms(texts):
        sizes += np.bincount(text, minlength=len(texts))
        term = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        known = hashes[term] == found
        part = _summed(text[known] * len(hashes) + term[known], np.ones(known.sum(), np.int64))
        keys.append(part[0])
        counts.append(part[1])
    return sizes, *_summed(np.concatenate(keys), np.concatenate(counts))


def read_queries(items: pa.Array, texts: pa.Array) -> Queries | None:
    """Terms of a batch of queries; None if there are none."""
    found = [(query, hashes) for query, hashes in _hashed_terms(texts)]
    if not sum(len(h) for _, h in found):
        return None
    query = np.concatenate([q for q, _ in found])
    hashes, term = np.unique(np.concatenate([h for _, h in found]), return_inverse=True)
    keys, repeats = _summed(query * len(hashes) + term, np.ones(len(term), np.int64))
    first = np.searchsorted(keys, np.arange(len(items) + 1) * len(hashes))
    return Queries(items, hashes, first, keys % len(hashes), repeats)


def _count_documents(docs: DataFrame, hashes: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Documents that hold each term, documents that hold any term, and terms of all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(hashes) + 2, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                sizes, keys, _ = _term_counts(texts, hashes)
                totals[:-2] += np.bincount(keys % len(hashes), minlength=len(hashes))
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "total"])

    rows = docs.select("text").mapInArrow(count, "at long, total long").groupBy("at").agg(F.sum("total")).collect()
    totals = np.zeros(len(hashes) + 2, np.int64)
    for at, total in rows:
        totals[at] = total
    return totals[:-2], int(totals[-2]), int(totals[-1])


class _Places:
    """The ``k`` best documents found so far for each query; equal scores go to the lower id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query, self.score, self.doc = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.ones(queries, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        enough = score >= self.least[query]
        query, score, doc = (np.concatenate([a, b[enough]]) for a, b in (
            (self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.score, self.doc = query[kept], score[kept], doc[kept]
        last = place[kept] == self.k - 1
        self.least[self.query[last]] = self.score[last]


def _search_slice(places: _Places, queries: Queries, lookups: np.ndarray, ids: np.ndarray, keys: np.ndarray,
                  impacts: np.ndarray) -> None:
    """Bring the documents ``ids`` into their places; ``keys`` and ``impacts`` are their known terms."""
    terms = len(queries.hashes)
    sketch = np.zeros((len(ids), COORDINATES))
    np.maximum.at(sketch, (keys // terms, queries.coordinates()[keys % terms]), impacts)
    bounds = (sketch @ lookups) * (1 + 1e-9)
    order = np.argsort(-bounds, axis=0)
    lengths = np.diff(queries.first)
    start, size = 0, places.k
    while start < len(ids):
        rows = order[start:start + size]
        row, query = np.nonzero(np.take_along_axis(bounds, rows, 0) >= places.least)
        if not len(row):
            break
        doc = rows[row, query]
        ends = np.cumsum(lengths[query])
        entry = np.arange(ends[-1]) + np.repeat(queries.first[query] - ends + lengths[query], lengths[query])
        wanted = np.repeat(doc * terms, lengths[query]) + queries.terms[entry]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        added = np.where(keys[at] == wanted, impacts[at] * queries.repeats[entry], 0)
        sums = np.concatenate([[0], np.cumsum(added)])
        places.add(query, sums[ends] - sums[ends - lengths[query]], ids[doc])
        start, size = start + size, 2 * size


def _search(docs: DataFrame, queries: Queries, k: int, item_field: T.StructField) -> DataFrame:
    """The best documents for one batch of queries."""
    holding, n_docs, n_terms = _count_documents(docs, queries.hashes)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, lookups = _Places(len(queries.items), k), queries.by_coordinate()
        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                for texts in (part.slice(at, DOCUMENTS) for at in range(0, len(part), DOCUMENTS)):
                    ids = batch.column(0).slice(done, len(texts)).to_numpy()
                    done += len(texts)
                    sizes, keys, counts = _term_counts(texts, queries.hashes)
                    if len(keys):
                        length = 25 + 75 * sizes * n_docs // n_terms
                        share = 1_000_000_000 * counts // (1000 * counts + 8 * length[keys // len(queries.hashes)])
                        _search_slice(places, queries, lookups, ids, keys, weights[keys % len(queries.hashes)] * share)
        yield pa.RecordBatch.from_arrays(
            [queries.items.take(pa.array(places.query)), pa.array(places.doc), pa.array(places.score)],
            [item_field.name, "doc_id", "score"])

    found = T.StructType([item_field, T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(search, found)
    ranked = Window.partitionBy(item_field.name).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, item: str = "item_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query: ``item, rank, doc_id, score``.

    ``docs`` has ``doc_id`` (integers) and ``text``, ``queries`` has ``item`` and ``text``; other columns are ignored.
    Terms are runs of letters, digits and characters outside ASCII, with A-Z in lower case.  Texts of any
    length are read whole.  Null and empty texts have no terms; documents without an id count for the statistics
    but are not listed.  Repeated query rows count once, and different texts of one item form one query.
    Equal scores rank by ``doc_id``.  Without a match, a query has no rows.

    A query set larger than a batch takes further passes over ``docs``, one pair for each batch.
    """
    field = queries.schema[item]
    asked = queries.select(item, F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text")), F.count_distinct(F.struct(item))).first()
    batches = max(1, math.ceil((size[0] or 0) / QUERY_BYTES), math.ceil(size[1] / QUERIES))
    merged = asked.groupBy(item).agg(F.array_join(F.array_sort(F.collect_list("text")), " ").alias("text"))
    result = None
    for batch in range(batches):
        rows = merged.where(F.pmod(F.xxhash64(item), F.lit(batches)) == batch).toArrow()
        texts = rows.column("text").combine_chunks()
        found = read_queries(rows.column(item).combine_chunks(), texts)
        if found is not None:
            part = _search(docs, found, k, field)
            result = part if result is None else result.unionByName(part)
    columns = [F.col(item), F.col("rank"), F.col("doc_id"), F.col("score")]
    if result is None:
        result = docs.sparkSession.createDataFrame([], T.StructType([field])).select(
            item, *[F.lit(0).cast(t).alias(c) for c, t in (("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    return result.select(*columns)
