"""Corpus jobs ``job(spark, base_dir) -> DataFrame`` over the tables ``documents``, ``labels``, ``embeddings``, ``benchmark`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.llm import language, licenses, mixing, neighbours, ngrams, packing, quality, search, secrets, simhash, sketches, urls
from tremorwatch.session import shared_dir
from tremorwatch.sources.tables import table_path

# Sites in the corpus by domain and language part; the longest fitting rule counts.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(table_path(base_dir, name))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2, 1 takes from each document, at most three passes over a source."""
    mixed = mixing.mix(_table(spark, base_dir, "documents"), weights=(5, 2, 1), max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, base_dir, "documents"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of the base kinds' spans."""
    scanned = secrets.scan_secrets(_table(spark, base_dir, "documents"))
    names = [k.name for k in secrets.BASE_KINDS]
    counts = [F.size(secrets.spans_of("found", name)).cast("long").alias(f"n_{name}") for name in names]
    base = secrets.spans_of("found", *names)
    return scanned.select("doc_id", *counts, F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                          secrets.span_list(F.col("found")).alias("spans"), "n_live", "n_copied")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint (three-word shingles) and near-duplicate group (two bits) of every document."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"), width=3, max_bits=2)
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch of every document and of an edited version, with their likeness to each other and to the next document."""
    return sketches.compare_edited(sketches.with_next_text(_table(spark, base_dir, "documents")))


def _fold(count: int) -> Column:
    """Fixed fold of a document, for holding rows out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document by rules learned from four fifths of the labels; fold 0 is held out."""
    docs = _table(spark, base_dir, "documents")
    model = quality.train_rules(docs, _table(spark, base_dir, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, model, threshold=0.3).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"], length=1024).checkpoint()
    return packing.pack(pieces, capacity=1024).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a two-word model of four fifths of them; fold 1 is held out."""
    docs = _table(spark, base_dir, "documents")
    model = ngrams.train(docs.where(_fold(5) != 1), order=2)
    return ngrams.score(docs, model).select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; fold 1 is held out."""
    docs = _table(spark, base_dir, "documents")
    found = language.identify(docs, language.train(docs.where(_fold(3) != 1)))
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that best match the terms of every benchmark item."""
    return search.search(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), count=20)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address lets it into the corpus, and the site rule that says so."""
    return urls.judge_urls(_table(spark, base_dir, "pages"), SITE_RULES).select("page_id", "host", "path", "rule", "verdict", "glob")
