"""All stages of the corpus pipeline on a small table: each decision takes effect, and clean documents stay."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import benchmark_overlap, simhash


@pytest.fixture(scope="module")
def stages(spark, data_root):
    """The result of every stage, by name, after the documents themselves."""
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), f"test_{name}")
        out[name] = docs
    return out


def test_stages_only_ever_drop_documents_and_keep_their_columns(stages):
    columns = stages["documents"].columns
    before = None
    for name, docs in stages.items():
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert before is None or ids <= before, name
        assert docs.columns[:len(columns)] == columns and docs.count() == len(ids), name
        before = ids
    assert len(before) > 0.4 * stages["documents"].count()


def test_no_near_duplicates_or_benchmark_passages_are_left(spark, data_root, stages):
    kept = stages["near_duplicates"]
    assert simhash.near_duplicates(kept).where(F.col("doc_id") != F.col("component_id")).count() == 0
    items = spark.read.parquet(os.path.join(data_root, "sf0.001", "benchmark.parquet"))
    found = benchmark_overlap.benchmark_matches(stages["benchmark"].select("doc_id", "text"), items)
    assert found.where(F.size("matches") > 0).count() == 0


def test_personal_data_is_gone_and_texts_are_encoded(stages):
    mail = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    assert stages["benchmark"].where(F.col("text").rlike(mail)).count() > 0
    last = stages["pieces"]
    assert last.where(F.col("text").rlike(mail)).count() == 0
    assert last.where((F.col("text") != "") & (F.size("piece_ids") == 0)).count() == 0
