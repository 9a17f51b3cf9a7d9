"""Prepare a corpus for training: filter, deduplicate, decontaminate, clean and encode its documents.

``run`` applies the stages to the ``documents`` table of a folder. Each stage's
result is written below the session's shared checkpoint folder and read again,
so a lost executor repeats part of one stage at most.

All stages but the last return the columns of ``documents``, whatever their names.
A null text counts as empty. Rows without an id are filtered and cleaned like
others, but not deduplicated, as nothing tells them apart. Rows that repeat both
id and text become one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tensio.llm import decontamination, fingerprint_trees, piece_encoding, quality, secret_scan
from tensio.llm.jobs import labelled, piece_model, table
from tensio.operators.staging import stage


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(labelled(spark, sf_dir, docs, "quality")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return fingerprint_trees.keep_one(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_overlapping(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials inside texts."""
    return secret_scan.redact(docs)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return piece_encoding.encode(docs, piece_model())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("piece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded documents that all stages kept."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs, _ = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
