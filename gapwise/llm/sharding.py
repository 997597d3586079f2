"""Documents into shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm import running
from gapwise.llm.common import text_or_empty
from gapwise.llm.hashing import U64, mixed

NULL_KEY = -1


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, by Lamping and Veach's jump consistent hash.

    Each key jumps ahead through growing shard counts; the last count it jumps at below
    ``shards`` is its shard. So one more shard only takes keys in, and needs no table.
    """
    state = mixed(keys.astype(U64))
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.float64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * U64(2862933555777941757) + U64(1)
        chance = ((state[moving] >> U64(33)) + U64(1)).astype(np.float64)
        ahead[moving] = np.floor((shard[moving] + 1) * (2.0**31 / chance))
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: str | Column, shards: int) -> Column:
    """Column with the shard (int) of an integer key; a null key counts as NULL_KEY."""

    def hashed(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(NULL_KEY).to_numpy(zero_copy_only=False), shards), pa.int32())

    return F.arrow_udf(hashed, "int")(F.col(key).cast("long") if isinstance(key, str) else key.cast("long"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Each document's shard, place in it, and shard if there were one more.

    Returns (doc_id, size, text_crc32, shard, slot, grown_shard). ``size`` is the text's bytes
    plus 1 and a null text has none. Only ``doc_id`` and the number of shards decide the shard, so
    rows that repeat an id stay together. ``slot`` counts from 0 without gaps in each shard.
    """
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of("doc_id", shards).alias("shard"),
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )
    dealt = running.dealt(rows, F.col("shard"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")], F.lit(1))
    return running.placed(dealt, running.cell_totals(dealt)).select(
        "row.doc_id", "row.size", "row.text_crc32", "row.shard", F.col("before").alias("slot"), "row.grown_shard"
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write ``docs`` as Parquet, one sub-folder ``shard=N`` for each shard that has documents.

    Fails if ``folder`` exists or ``docs`` has a column ``shard``.
    """
    if "shard" in docs.columns:
        raise ValueError("docs has a column named shard already")
    docs.withColumn("shard", shard_of("doc_id", shards)).write.partitionBy("shard").parquet(folder)
