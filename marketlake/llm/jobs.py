"""Ready-made jobs over a folder of corpus tables; each returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (benchmark_overlap, chat, credentials, lexical_search, licenses, ngram_model, personal_data,
                            quality, shards, simhash)
from marketlake.llm.sentence_pieces import Pieces
from marketlake.llm.spans import as_text, of_kinds
from marketlake.llm.tables import unused_name
from marketlake.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _remainder(divisor: int) -> Column:
    """Fixed fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", shards.document_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shards.shard_documents(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                               F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.benchmark_matches(docs, _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    hit = benchmark_overlap.covered_words(F.col("matches")).cast("long")
    return found.select("doc_id", benchmark_overlap.count_words(F.col("text")).cast("long").alias("n_words"),
                        hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def piece_ids(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """SentencePiece encoding of every document, and whether decoding gives the text back."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model_dir).drop("text")


def encode_pieces(docs: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` to documents; the model is read from TOKENIZER_DIR."""
    pieces = Pieces(docs.sparkSession, os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    result = unused_name(docs, "encoded")
    encoded = docs.withColumn(result, pieces.encode_and_check(F.col("text")))
    return encoded.withColumns({"piece_ids": F.col(result)["piece_ids"], "n_pieces": F.size(F.col(result)["piece_ids"]),
                                "round_trip": F.col(result)["round_trip"]}).drop(result)


def _span_report(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Count the spans of the pattern kinds, and state all spans as text."""
    base = of_kinds(F.col("spans"), kinds)
    counts = [F.size(of_kinds(F.col("spans"), (k,))).cast("long").alias(f"n_{k}") for k in kinds]
    return rows.select("doc_id", *counts, F.sha2(as_text(base), 256).alias("base_sha256"),
                       as_text(F.col("spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: patterns, and terms that reveal the persons."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_report(personal_data.personal_data(docs), personal_data.PATTERN_KINDS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, with the licence sentences found in it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "sentence_ids", "licenses")


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of the corpus."""
    held_out = _remainder(7) == 2
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model, counts = ngram_model.learn(docs.where(~held_out))
    scores = ngram_model.score_documents(docs, model, counts)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: patterns, and decoded keys and tokens."""
    docs = _table(spark, tables_dir, "documents")
    return _span_report(docs.select("doc_id", credentials.secrets(F.col("text")).alias("spans")),
                        credentials.PATTERN_KINDS)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by a model learnt from four fifths of the labels."""
    held_out = _remainder(5) == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.learn_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def chat_report(turns: DataFrame) -> DataFrame:
    """Sizes and digests of all formatted conversations, read back from the formatted text and its loss flags."""
    said = F.transform(chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chat.format_chats(turns).select(
        "conv_id", said.alias("said"), chat.learned_text(F.col("segments")).alias("learned"), "formatted", "first_wrong_turn")
    return read.select("conv_id", F.size("said").cast("long").alias("n_turns"),
                       F.sha2(F.array_join("said", ""), 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"),
                       F.col("first_wrong_turn").isNull().alias("in_order"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
