"""Named corpus queries: each applies one operator to the whole ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination, exact_dedup, language_id, passages, piece_codec, quality, sharding,
    shingle_join, token_count, token_files, toxicity,
)
from strata.session import new_run_dir

SHARDS = 8
#: Closes each document in the token files.
END_ID = 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents into eight shards of near-equal byte size."""
    found = sharding.shard_by_bytes(_table(spark, sf_dir, "documents"), SHARDS)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    found = language_id.identify(docs, docs.filter(_fold(3) != 1))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def identical_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    found = exact_dedup.mark_copies(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document how many of its words repeat benchmark passages, and of which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, _table(spark, sf_dir, "benchmark"))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality; a quarter of the documents is held out of training."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    found = quality.score_quality(docs.select("doc_id", "text", "n_chars"), labels.filter(_fold(4) != 2)).select("row.*", "score", "predicted")
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how toxic every document is; a fifth of the documents is held out of training."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    found = toxicity.score_toxicity(docs.select("doc_id", "text", "lang"), labels.filter(_fold(5) != 0)).select("row.*", "score", "predicted")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens that a unigram tokenizer would make of every document."""
    vocabulary = token_count.read_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return token_count.count_tokens(_table(spark, sf_dir, "documents"), vocabulary)


def token_files_read_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids in binary blocks, and return what the blocks hold of each document."""
    path = f"{new_run_dir(spark, 'tokens')}/ids"
    token_files.write_tokens(_table(spark, sf_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode it again."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = piece_codec.encode_pieces(docs, _tokenizer("piece_bpe_32k.model"), with_ids=False)
    return found.select(
        "doc_id", F.col("n_pieces").alias("n_tokens"), "ids_sha256",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that share at least three quarters of their five-word shingles."""
    return shingle_join.group_similar(_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from every document the 50-word passages that an earlier one has."""
    found = passages.drop_repeats(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
