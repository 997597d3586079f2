"""From raw documents to packed training sequences: filter, deduplicate, redact, mix, pack.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
it kept, and the folder of tables; ``run`` applies them all to the table ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from gapwise.llm import mixing, packing, private_data, quality_rules, simhash
from gapwise.llm.common import checkpoint_folder
from gapwise.llm.queries import DOCUMENTS, TOKENIZER_FILE, trusted_ids
from gapwise.sources.tables import read_table

# Parts of the training that are packed apart, so that the sequences keep the order of the mix.
PHASES = 16


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    ratios = quality_rules.log_ratios(quality_rules.ngram_counts(docs, trusted_ids(spark, tables_dir)))
    return docs.where(quality_rules.quality_verdict("text", ratios)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind."""
    return private_data.redact(docs, private_data.learn_detector(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, in training order; one that is taken twice is two rows."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2048 tokens.

    Sequences by number follow the order of the documents, in steps of one PHASES-th.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack(docs, tokenizer, capacity=2048, phases=PHASES)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", redact_private_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet for the next one.

    The files are in a new folder under the session's shared checkpoint folder.
    """
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, DOCUMENTS)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
