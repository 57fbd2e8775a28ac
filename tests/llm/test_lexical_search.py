"""Ranked search against a direct calculation over all documents; all texts are made up."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from marketlake.llm import lexical_search
from marketlake.llm.lexical_search import rank_documents

DOCS, QUERIES = "doc_id long, text string", "item_id long, text string"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, k=10):
    counts = [(n, Counter(_terms(t))) for n, t in docs]
    lengths = [sum(c.values()) for _, c in counts]
    holding, total = sum(map(bool, lengths)), sum(lengths)
    df = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in queries:
        scores = []
        for (doc, c), length in zip(counts, lengths):
            m = 25 + 75 * length * holding // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in _terms(text) if c[t])
            scores += [(-score, doc)] if score > 0 and doc is not None else []
        out |= {(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])}
    return out


def _search(spark, docs, queries, k=10):
    rows = [tuple(r) for r in rank_documents(spark.createDataFrame(docs, DOCS).repartition(3),
                                             spark.createDataFrame(queries, QUERIES), k).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_ranks_equal_a_direct_calculation(spark):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "Éa", "x1", "zo", "ÉA") for b in range(40)]
    docs = [(n, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 400])))) for n in range(400)]
    docs += [(n, docs[n % 7][1]) for n in range(400, 460)]  # many equal scores
    docs += [(1000, None), (1001, "?!"), (None, "ka1 ka2 ka3"), (1002, "w" * 3_000_000 + " ka1-KA2"), (1003, "ka1 " * 700_000)]
    queries = [(n, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for n in range(25)]
    queries += [(100, None), (101, "absent"), (102, "ka1 ka1 KA1"), (None, "zo3")]
    assert _search(spark, docs, queries) == _ranked(docs, queries)


def test_batches_of_queries_and_repeated_items(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES", 2)
    docs = [(n, f"a b{n % 3} c{n}") for n in range(20)]
    queries = [(n, f"c{n} b1") for n in range(6)]
    expected = _ranked(docs, queries, 3)
    assert _search(spark, docs, queries + queries[:2], 3) == expected
    assert _search(spark, docs, [(1, "c4"), (1, "b2")], 3) == _ranked(docs, [(1, "c4 b2")], 3)


def test_empty_tables_and_other_columns(spark):
    assert _search(spark, [], [(1, "a")]) == set() and _search(spark, [(1, "a b")], []) == set()
    docs = spark.createDataFrame([(1, "a b"), (2, "b")], DOCS).withColumns({"item_id": F.lit(5), "score": F.lit(1)})
    queries = spark.createDataFrame([(9, "a")], QUERIES).withColumn("doc_id", F.lit(3))
    assert [tuple(r)[:3] for r in rank_documents(docs, queries).collect()] == [(9, 1, 1)]
