"""Each corpus operator applied to a folder of tables.

``base_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id,
embedding). The functions return short digests of what the operators produce,
so that results can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etabflow.llm import line_dedup, mixing, quality_rules, sharding, simhash, substring_dedup, tokens, top_k, toxicity, weak_labels
from etabflow.llm import private_data as private
from etabflow.session import new_work_path

SHARDS = 40
TOXIC_FROM = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents shuffled into 40 shards whose row counts differ by one at most."""
    target = new_work_path(spark, "shards")
    written = sharding.shuffle_into_shards(spark, f"{base_dir}/documents.parquet", target, SHARDS)
    text = F.col("record.text")
    return written.select(
        "record.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(documents(spark, base_dir))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts, and digests of each document's ids and decoded text."""
    encoded = tokens.encode_texts(documents(spark, base_dir).select("doc_id", "text"), tokenizer_path(), decode=True)
    return encoded.select(
        "document.doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k.highest_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 13-word windows that an earlier document holds."""
    cut = substring_dedup.remove_repeated_passages(documents(spark, base_dir), width=13)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 4-word SimHash fingerprints at most 4 bits apart."""
    groups = simhash.near_duplicate_groups(documents(spark, base_dir), width=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that ten or more documents hold."""
    kept = line_dedup.drop_common_lines(documents(spark, base_dir).select("doc_id", "text"), min_documents=10)
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, whose labels the toxicity model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, base_dir: str, docs: DataFrame) -> toxicity.SubwordModel:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity score and verdict."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    scored = toxicity.score_texts(docs, toxicity_model(spark, base_dir, docs))
    doc_id = F.col("document.doc_id")
    return scored.select(doc_id, held_out(doc_id).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality by labellers' votes and by the trained scorer."""
    return weak_labels.classify_quality(documents(spark, base_dir))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the training mix takes of each document, in the order of first use."""
    placed = mixing.place_documents(documents(spark, base_dir))
    return placed.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("moments")).alias("taken"),
        F.array_min("moments").alias("first_moment"),
    ).orderBy(F.col("first_moment").asc_nulls_last(), "doc_id")


def private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: how much the patterns find, a digest of
    where, and all spans."""
    found = private.find_private_data(documents(spark, base_dir).select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in private.KINDS]
    return found.select(
        "document.doc_id", *counts, F.sha2(private.as_text(F.col("found")), 256).alias("base_sha256"), private.as_text(F.col("spans")).alias("spans")
    )
