"""Corpus operators applied to a folder of tables; each job is ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.llm import (
    fill_in_middle,
    line_dedup,
    mixing,
    order_minhash,
    packing,
    passages,
    periodic_runs,
    private_data,
    quality_rules,
    repeats,
    sharding,
    simhash,
)
from gapwise.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
LEAST_SCORE = 0.3
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hex and the smallest id of its group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, DOCUMENTS), shingle=3, max_bits=2)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def edited_document_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's Order MinHash fingerprint, next to that of an edited copy of it."""
    return order_minhash.compare_with_edited(read_table(spark, tables_dir, DOCUMENTS))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it.

    Documents labelled as good are the trusted side of the n-gram ratio.
    """
    docs = read_table(spark, tables_dir, DOCUMENTS)
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(docs, trusted_ids(spark, tables_dir)))
    return docs.select("doc_id", quality_rules.quality_verdict("text", ratios).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LABELS).where("quality = 1").select("doc_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, its source's target, and its places in the mix."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text", "source")
    taken = (F.col("size") * F.size("places")).alias("taken")
    return mixing.training_places(docs, ["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", taken, "times", "places"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard out of 16, its slot in it, and its shard out of 17."""
    shards = sharding.assign_shards(read_table(spark, tables_dir, DOCUMENTS), shards=16)
    return shards.withColumn("law", F.lit("key"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens.

    ``tokenizer_dir`` holds the tokenizer files; by default the folder in TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack(read_table(spark, tables_dir, DOCUMENTS), path, capacity=2048)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document; a fifth of the ids is held out of learning."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    labels = read_table(spark, tables_dir, LABELS).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = passages.quality_score("text", passages.learn_quality(docs, labels))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_SCORE).cast("int")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur again."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, DOCUMENTS))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts and spans of the strict forms, and all spans."""
    docs = read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text")
    found = private_data.find_private_data(docs, private_data.learn_detector(docs))
    counts = [
        F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(private_data.KINDS)
    ]
    return found.select(
        "row.doc_id",
        *counts,
        F.sha2(private_data.span_text("strict"), 256).alias("base_sha256"),
        private_data.span_text("spans").alias("spans"),
    )


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without lines that an earlier document holds too."""
    kept = line_dedup.drop_shared_lines(read_table(spark, tables_dir, DOCUMENTS).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as fill-in-middle training text, and its own text rebuilt from that."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, DOCUMENTS), rate=50, spm_rate=80, seed=42)
    parts = fill_in_middle.parts("output", "form")
    return made.select(
        "doc_id",
        "n",
        "form",
        F.length(parts["prefix"]).cast("long").alias("prefix_chars"),
        F.length(parts["middle"]).cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs it has, its strongest one, and its text without them."""
    best = F.col("strongest")
    return periodic_runs.periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
