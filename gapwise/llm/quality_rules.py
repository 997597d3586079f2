"""Quality rules: plain text statistics and a log-likelihood ratio between two n-gram models.

The ratio compares how often hashed byte n-grams occur in trusted documents and in the raw
corpus. A document whose average n-gram is clearly rarer among trusted documents is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import text_bytes, text_or_empty
from gapwise.llm.hashing import BLOCK, sequence_hashes, word_hashes

NGRAM = 4
BUCKETS = 1 << 14
# Added to every bucket's count, so that n-grams too rare to judge count as neutral.
PSEUDO_COUNT = 20.0
# A document below this mean log ratio is rejected.
LEAST_RATIO = -0.35

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
_NOT_A_WORD_CHAR = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])  # white space, UTF-8 continuation


def ngram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Bucket numbers of all byte n-grams of a text, in blocks."""
    for at in range(0, len(text) - NGRAM + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + NGRAM - 1, len(text) - at), at)
        n = len(data) - NGRAM + 1
        grams = data[:n].astype(np.uint32)
        for i in range(1, NGRAM):
            grams <<= np.uint32(8)
            grams |= data[i : i + n]
        yield (grams * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def repeated_words(words: np.ndarray) -> int:
    """Words inside windows of WINDOW words that occur at least twice in the text."""
    windows = sequence_hashes(words, WINDOW)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i : i + len(windows)] |= repeated
    return int(np.count_nonzero(covered))


def text_statistics(text: bytes) -> dict[str, int]:
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _NOT_A_WORD_CHAR)),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def ngram_counts(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Count the n-grams of all distinct texts: (bucket, corpus, trusted).

    ``trusted_ids`` has one column of document ids, which may repeat. Each distinct text counts
    once, and it is trusted if any document with it is; so copies of a text do not make its
    n-grams look untrusted. Each task sums its rows before anything is shuffled.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.unhex(F.sha2("text", 256)))
    trusted = texts.select("doc_id", "key").join(trusted_ids.toDF("doc_id"), "doc_id", "left_semi").select("key").distinct()
    rows = (
        texts.groupBy("key").agg(F.first("text").alias("text"))
        .join(trusted.withColumn("trusted", F.lit(True)), "key", "left")
        .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, good in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist()):
                for grams in ngram_buckets(text):
                    found = np.bincount(grams, minlength=BUCKETS)
                    counts[0] += found
                    if good:
                        counts[1] += found
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["bucket", "corpus", "trusted"]
        )

    return (
        rows.mapInArrow(counted, "bucket long, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
    )


def log_ratios(counts: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of trusted to raw for each bucket; all 0 without trusted text.

    At most BUCKETS rows reach the driver.
    """
    table = np.zeros((2, BUCKETS))
    for bucket, corpus, trusted in counts.select("bucket", "corpus", "trusted").collect():
        table[:, bucket] = corpus, trusted
    if not table[1].any():
        return np.zeros(BUCKETS)
    expected = table[0] * (table[1].sum() / table[0].sum())
    return np.log((table[1] + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def quality_verdict(text: str | Column, ratios: np.ndarray) -> Column:
    """Struct column with the text statistics, ``log_ratio``, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than LEAST_WORDS words or with more than
    MOST_REPEATED_PERCENT percent of its words in repeated windows; so null and empty texts fail.
    ``log_ratio`` is the mean over the text's n-grams, 0 for a text shorter than an n-gram.
    """
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for text in text_bytes(texts):
            row = text_statistics(text)
            total = sum(float(ratios[grams].sum()) for grams in ngram_buckets(text))
            row["log_ratio"] = total / max(1, len(text) - NGRAM + 1)
            row["base_failed"] = (
                row["n_words"] < LEAST_WORDS or 100 * row["n_repeat_words"] > MOST_REPEATED_PERCENT * row["n_words"]
            )
            row["kept"] = not row["base_failed"] and row["log_ratio"] >= LEAST_RATIO
            rows.append(row)
        kinds = [(f, pa.int64()) for f in fields] + [("log_ratio", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())]
        return pa.array(rows, pa.struct(kinds))

    kind = ", ".join(f"{f}: bigint" for f in fields)
    return F.arrow_udf(judged, f"struct<{kind}, log_ratio: double, base_failed: boolean, kept: boolean>")(text)
