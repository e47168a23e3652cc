"""Prepare the document table for language-model training, stage by stage.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's result to the shared work folder and reads it again, so a later
failure does not repeat earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontamination, line_dedup, quality_classifier, segmentations, simhash
from farebox.session import new_work_dir


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects (score below 0.5)."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality_classifier.fit_quality(docs, labels.where("quality = 1"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus; ``n_chars`` follows."""
    out = line_dedup.remove_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item."""
    leaks = decontamination.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def segment(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document into SentencePiece ids."""
    return segmentations.sampled_segmentations(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", k=2)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", segment),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
