"""The text operators applied to the document tables.

Each function takes the session and the folder that holds the tables and
returns the operator's result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import block_names, decontamination, line_dedup, personal_data, quality_classifier, quality_rules, segmentations, simhash, token_alignment, token_ids, toxicity
from farebox.llm.fitting import crc_fold
from farebox.session import new_work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels the model never saw, so that
    accuracy can be measured on them.
    """
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels.

    Only labels of good documents are used. ``held_out`` marks the documents
    whose labels the model never saw.
    """
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    model = quality_classifier.fit_quality(docs, labels.where(~held_out & (F.col("quality") == 1)))
    return docs.select(
        "doc_id", held_out.alias("held_out"),
        quality_classifier.quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it is kept: fixed limits on length
    and repetition first, then the rules with certified cutoffs by language."""
    judged = quality_rules.apply_quality_rules(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("passed")).alias("kept"), "broken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_file_digest(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into a token file and describe what the file holds:
    each document's place, number of ids (with the end id 2) and checksum."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    path = f"{new_work_dir(spark, 'token-ids')}/documents"
    token_ids.write_token_file(table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_ids.read_token_file(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it."""
    return decontamination.leaked_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, removed_col="n_removed")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict formats, and all spans."""
    docs = table(spark, tables_dir, "documents")
    model = personal_data.fit_span_model(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("found"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found.strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(joined("found.strict"), 256).alias("base_sha256"), joined("found.spans").alias("spans"))


def sampled_document_segmentations(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct sampled segmentations of every document into SentencePiece pieces."""
    model = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return segmentations.sampled_segmentations(table(spark, tables_dir, "documents"), model, k=2)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, the number of copies and the digest of its text."""
    copies = block_names.exact_copies(table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def aligned_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the ids of two tokenizers meet in every document, with a digest of the aligned groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.aligned_tokens(
        table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
