"""A training corpus from raw documents: filtered, deduplicated, decontaminated and mixed.

Each stage works on all that the one before it kept. Its result is written as
Parquet to the cluster's shared folder and read again, so a lost executor costs
one stage at most.

The filtering stages judge rows, not ids: each row gets a number first, so rows
that repeat an id, or have none, stay or go by their own text. Of rows that are
equal in everything, one stays. A null text is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, exact_dedup, mixing, simhash, toxicity
from ledgerlens.llm.storage import staged
from ledgerlens.operators.joins import broadcast_if_small

ROW = "pipeline_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row: its file's, then its place there, so it is the same in every reading.

    Rows that do not come from files are written down first.
    """
    docs = docs if docs.inputFiles() else staged(docs, "numbered")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # As many rows as there are files.
    files = placed.select("_file").distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long"))
    return placed.join(broadcast_if_small(files), "_file") \
        .select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias(ROW))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic; without labels all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    rows = numbered(docs)
    scored = toxicity.toxicity(rows.select(F.col(ROW).alias("doc_id"), "text"), model)
    rejected = scored.where("predicted = 1").select(F.col("doc_id").alias(ROW))
    return rows.join(rejected, ROW, "left_anti").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return exact_dedup.drop_exact_duplicates(numbered(docs), ROW).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(numbered(docs), ROW).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(numbered(docs), benchmark, ROW).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target weight asks for.

    Rows that share an id, or have none, are taken equally often.
    """
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
