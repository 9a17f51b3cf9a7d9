"""Corpus jobs over a folder of tables: each function takes (spark, folder) and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id,
turn, role, text) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tensio.llm import (decontamination, fingerprint_trees, pair_bounds, pair_merging, piece_encoding, quality,
                        secret_scan, sharding, toxicity, word_lattice)
from tensio.operators.staging import stage

# labelled documents that the quality classifier is fitted on at most
LABELLED_ROWS = 30_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_tokenizer() -> str:
    """The byte-pair tokenizer with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(count: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``count``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % count


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = table(spark, folder, "documents").withColumn("held_out", fold(7) == 2)
    return word_lattice.score(docs, piece_model())


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages."""
    return decontamination.overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    dealt = sharding.shard(table(spark, folder, "documents"), 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return fingerprint_trees.near_groups(table(spark, folder, "documents"))


def labelled(spark: SparkSession, folder: str, docs: DataFrame, label: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """Training rows: at most ``rows`` labelled ids outside the held-out fold, with their documents' texts.

    The ids with the lowest hashes are chosen before any text is read, so they
    can be sent to every task and texts are not shuffled.
    """
    labels = table(spark, folder, "labels").filter(fold(3) != 1).groupBy("doc_id").agg(F.min(label).alias(label))
    chosen, _ = stage(labels.filter(F.col(label).isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows),
                      "labelled-ids")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def _judged(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; rows of the held-out fold take no part in fitting."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(F.min("toxic").alias("toxic"))
    words = toxicity.reduced(docs.filter(fold(3) != 1).select("doc_id", "text"))
    model = toxicity.learn(toxicity.with_labels(words, labels))
    return _judged(toxicity.score(docs, model), 0.7)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; rows of the held-out fold take no part in fitting."""
    docs = table(spark, folder, "documents")
    model = quality.fit(labelled(spark, folder, docs, "quality"))
    return _judged(quality.score(docs, model), 0.5)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with seeded merge-dropout."""
    return piece_encoding.encode(table(spark, folder, "documents"), piece_model())


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by position."""
    return secret_scan.report(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return pair_merging.digests(table(spark, folder, "documents"), word_tokenizer())


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their terms."""
    return pair_bounds.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
