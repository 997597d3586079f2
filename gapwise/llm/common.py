"""Helpers shared by the corpus operators: stored intermediate tables, bounded samples, text bytes."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when it is not yet set.

    A local session with neither gets a fresh temporary folder. On a cluster that is an error,
    because executors would not share such a folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not re.match(r"local($|\[)", context.master):
                raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, keep it in the shared checkpoint folder and read it from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it from there.

    Unlike a checkpoint this computes the rows only once, and later steps read only the columns
    that they use. For results of costly steps that several others build on.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null is an empty text."""
    for value in column:
        data = value.as_buffer()
        yield b"" if data is None else data.to_pybytes()


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def sampled_keys(keys: DataFrame, bound: int) -> DataFrame:
    """At most ``bound`` distinct rows of ``keys``, the same ones on every run (lowest hash first)."""
    distinct = keys.distinct()
    return distinct.orderBy(F.xxhash64(*distinct.columns), *distinct.columns).limit(bound)
