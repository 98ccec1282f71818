"""From raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; it works on all
rows that the stage before it kept.  All but the last keep the columns of
``documents``.  ``run`` applies them in order and stores each result, so a lost
executor costs at most one stage.

A NULL text is judged like an empty one by every stage, repeated rows are judged
alike, texts of any length are read whole, and an empty table passes through.  ``documents`` may have further columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, exact_dedup, piece_codec, quality, shingle_join
from strata.session import new_run_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects. Without any label all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.score_quality(docs, labels).filter("predicted = 1").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text keep the one with the largest id; one without an id stays only if no copy has one."""
    gone = exact_dedup.mark_copies(docs).filter("NOT kept").alias("gone")
    same = F.col("docs.doc_id").eqNullSafe(F.col("gone.doc_id")) & (exact_dedup.text_digest(F.col("docs.text")) == F.col("gone.digest"))
    return docs.alias("docs").join(gone, same, "left_anti")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with nearly the same shingles keep the one with the smallest id. Texts without words are in no group."""
    gone = shingle_join.group_similar(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that repeat benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_benchmark(docs, benchmark).filter("NOT contaminated").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add every document's SentencePiece ids, and whether decoding them gives its text again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = piece_codec.encode_pieces(docs, model)
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.withColumn("restored", restored).drop("decoded", "ids_sha256")


STAGES = [
    ("quality", drop_poor),
    ("exact copies", drop_copies),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaked),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{k}")
    return docs
