"""Drop lines that many documents share, such as menus, notices and licence lines.

Lines are exploded with their positions, normalised and hashed. Each hash counts the documents
that hold it; a line over the threshold stays in the first of them only. What reaches a document
again is the list of positions to drop, so texts are shuffled once and lines never.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import text_or_empty, written

WHITE_SPACE = " \t\n\v\f\r"
# At most so many keys can each hold more than that fraction of all shared lines.
MOST_HOT_KEYS = 4096


def line_key(line: str | Column) -> Column:
    """The line without white space at both ends, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), upper, upper.lower())


def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    kept = []
    for text, places in zip(texts, dropped):
        if not text.is_valid:
            kept.append(None)
            continue
        lines = text.as_py().split("\n")
        keep = np.ones(len(lines), bool)
        keep[places.values.to_numpy()] = False
        kept.append("\n".join(line for line, k in zip(lines, keep) if k))
    return pa.array(kept, pa.string())


def drop_shared_lines(docs: DataFrame, least_chars: int = 10, least_documents: int = 2) -> DataFrame:
    """Every row of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept``, its text without shared lines.

    A line is shared if its key has ``least_chars`` characters or more and occurs in at least
    ``least_documents`` documents; the document with the smallest ``doc_id`` keeps it. A null text
    is one empty line. Rows that repeat an id are one document, so they keep or lose a line
    together; rows without an id are one document that comes first.
    """
    rows = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("mark")).alias("row"), text_or_empty().alias("text"),
        F.struct(*docs.columns).alias("columns"),
    )
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keyed = lines.select("row", "place", line_key("line").alias("key")).where(F.char_length("key") >= least_chars)
    # The same row may come twice, hence the set.
    found = written(
        keyed.groupBy(F.unhex(F.md5("key")).alias("hash"), "row").agg(F.collect_set("place").alias("places"))
    )
    document = F.struct("row.doc_id")
    shared = written(
        found.groupBy("hash")
        .agg(F.count_distinct(document).alias("n_documents"), F.min(document).alias("first"))
        .where(F.col("n_documents") >= least_documents)
    )
    # A line in a third of all documents would send a third of the rows to one task, so the few
    # commonest keys are joined by broadcast: no more than MOST_HOT_KEYS can pass this bound.
    total = shared.agg(F.sum("n_documents")).first()[0] or 0
    hot = F.col("n_documents") > total / MOST_HOT_KEYS
    common = F.broadcast(shared.where(hot))
    matched = found.join(common, "hash").unionByName(
        found.join(common.select("hash"), "hash", "left_anti").join(shared.where(~hot), "hash")
    )
    dropped = (
        matched.where(document != F.col("first"))
        .groupBy("row")
        .agg(F.flatten(F.collect_list("places")).alias("dropped"))
    )
    changed = F.when(F.col("dropped").isNotNull(), F.col("text"))
    return rows.join(dropped, "row", "left").select(
        "columns.*",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.coalesce(F.arrow_udf(_without_lines, "string")(changed, "dropped"), "text").alias("kept"),
    )
