"""A training corpus from raw documents: filter, deduplicate, mask secrets, mix sources, pack sequences."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tremorwatch.llm import mixing, packing, quality, secrets, simhash
from tremorwatch.session import shared_dir
from tremorwatch.sources.tables import table_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept; they are learned from the labelled ones."""
    shared_dir(spark)
    return quality.keep_good(docs, quality.train_rules(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    shared_dir(spark)
    return simhash.keep_one(docs, width=3, max_bits=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that look live."""
    shared_dir(spark)
    return secrets.mask_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share of the words, repeating or leaving out documents."""
    shared_dir(spark)
    return mixing.mixed_documents(docs, weights=(5, 2, 1), max_epochs=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents' tokens in sequences of 1,024; each piece carries its token ids."""
    shared_dir(spark)
    pieces = packing.token_pieces(docs, os.environ["TOKENIZER_DIR"], length=1024, with_ids=True)
    return packing.pack(pieces.checkpoint(), capacity=1024)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read by the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
