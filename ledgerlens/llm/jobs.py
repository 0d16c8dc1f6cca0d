"""The text jobs: functions of (spark, source folder) that apply each operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination, exact_dedup, html_text, language_model, mixing, packing, pii, secret_scan, simhash, spelling, toxicity,
    whitening,
)

SURROGATE_KEY = "ledgerlens"


def load(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.contaminated(load(spark, source_dir, "documents"), load(spark, source_dir, "benchmark"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    return simhash.near_duplicate_groups(load(spark, source_dir, "documents"))


def language_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability under a model learned from six sevenths of them."""
    docs, test = load(spark, source_dir, "documents"), held_out(7, 2)
    scored = language_model.score(docs, language_model.train(docs.where(~test)))
    return scored.select("doc_id", test.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secrets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets; a document stands for a repository and its source for the owner."""
    return secret_scan.secret_report(secret_scan.scan_secrets(load(spark, source_dir, "documents")))


def page_texts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text."""
    return html_text.extract_pages(load(spark, source_dir, "pages"))


def surrogates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with surrogates for personal data."""
    return pii.replace_personal_data(load(spark, source_dir, "documents"), SURROGATE_KEY)


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled ones."""
    docs, test = load(spark, source_dir, "documents"), held_out(5, 0)
    labels = load(spark, source_dir, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").where(~test).join(labels, "doc_id"))
    return toxicity.toxicity(docs, model).select("doc_id", test.alias("held_out"), "score", "predicted")


def mixture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all sources at their target weights takes of every document."""
    return mixing.mix(load(spark, source_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def exact_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of exact copies and the one that stays."""
    return exact_dedup.exact_duplicates(load(spark, source_dir, "documents"))


def whitened_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every usable embedding.

    Entries are taken in steps of 1/64 and shifted to whole positive numbers
    first, which makes every sum exact and reruns equal.
    """
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = load(spark, source_dir, "embeddings")
    rows = vectors.select("vec_id", F.when(whitening.usable(F.col("embedding")), steps).alias("embedding"))
    return whitening.whitening_report(rows)


def spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every word of the documents with the more frequent form it is a variant of."""
    return spelling.spelling_variants(spelling.count_words(load(spark, source_dir, "documents")))


def packed_documents_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids.

    The tokenizer's rank file lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    tokenizer = packing.load_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack(load(spark, source_dir, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
