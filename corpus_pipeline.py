"""Prepare a text corpus for training: drop toxic documents, common lines and
near-duplicates, mix the sources, and encode the result.

Every stage takes (spark, docs, base_dir) and returns a table that is written
before the next stage reads it, so a stage that fails can be run again alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etabflow.llm import line_dedup, mixing, queries, simhash, tokens, toxicity
from etabflow.session import new_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    scored = toxicity.score_texts(docs, queries.toxicity_model(spark, base_dir, docs))
    return scored.where(F.col("score") < queries.TOXIC_FROM).select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold; lengths follow the text."""
    lines = line_dedup.drop_common_lines(docs, min_documents=10)
    changed = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("document.text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_dropped") > 0, F.char_length("kept")).otherwise(F.col("document.n_chars"))
    columns = [changed.get(c, F.col(f"document.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    return lines.select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, width=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix in training order; documents recur as often as used."""
    return mixing.training_order(mixing.place_documents(docs)).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's token ids, and the text decoded from them, beside its columns."""
    return tokens.encode_texts(docs, queries.tokenizer_path(), decode=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = queries.documents(spark, base_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = new_work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
