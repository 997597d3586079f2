"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import stored, text_bytes
from gapwise.llm.graphs import components

BITS = 64
HASH_SEED = 42
# Shingles of a long text are hashed this many at a time.
SHINGLES_AT_ONCE = 50_000


def simhash(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text.

    Letters A-Z count as lower case; words are runs without ASCII white space. A bit is set when
    more than half of the word shingles have it in their XXH64. A text of fewer words than a
    shingle is one shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        end = min(n, at + SHINGLES_AT_ONCE)
        runs = zip(*(words[at + i : end + i] for i in range(shingle))) if len(words) >= shingle else [words]
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(HASH_SEED)))
        votes += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, shingle: int) -> Column:
    """Column of SimHash fingerprints (long, never null; a null text counts as empty)."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text, shingle) for text in text_bytes(texts)], pa.int64())

    return F.arrow_udf(hashed, "long")(text)


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under one of them.

    Every bit position gets a non-zero vector of ``max_bits + 1`` binary digits; each non-zero
    vector v makes a mask of the positions whose vector has an odd product with v. Whichever
    ``max_bits`` positions differ, some v is orthogonal to all their vectors, and its mask
    leaves them out.
    """
    vectors = (1 << max_bits + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> BITS - 1 else x


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has one column of distinct fingerprints. They are dealt into the buckets of each
    covering mask; buckets with a single fingerprint are dropped. In the others, two fingerprints
    are within ``max_bits`` (an even number) exactly if flipping at most half as many of the
    uncovered bits takes both to one common point. Fingerprints that meet at a point are linked
    to the smallest of them: a point has few neighbours, so no bucket is ever paired out or
    gathered, however crowded it is.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = covering_masks(max_bits)
    moves = []
    for mask in masks:
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        moves.append([_signed(sum(c)) for k in range(max_bits // 2 + 1) for c in combinations(free, k)])
    print_ = F.col(prints.columns[0])
    tables = F.posexplode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("tab", "mask")
    dealt = prints.select(print_.alias("print"), tables).select(
        "print", "tab", F.col("print").bitwiseAND(F.col("mask")).alias("bucket")
    )
    crowded = (
        dealt.groupBy("tab", "bucket")
        .agg(F.min("print").alias("low"), F.max("print").alias("high"))
        .where("low < high")
        .select("tab", "bucket")
    )
    steps = F.element_at(F.array(*(F.array(*map(F.lit, m)) for m in moves)), F.col("tab") + 1)
    points = (
        dealt.join(crowded, ["tab", "bucket"], "left_semi")
        .select("print", "tab", F.explode(steps).alias("step"))
        .groupBy("tab", F.col("print").bitwiseXOR(F.col("step")).alias("point"))
        .agg(F.collect_set("print").alias("near"))
        .where(F.size("near") > 1)
    )
    return (
        points.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a != b").distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document with its fingerprint and group: (doc_id, text_hash, simhash, root, group_id).

    Documents whose fingerprints differ in at most ``max_bits`` bits are in one group, also
    through others; ``root`` is the group's smallest fingerprint and ``group_id`` its smallest ``doc_id`` (null
    if it has only nulls).
    Texts without words have fingerprint 0 and are linked like any others. ``text_hash``
    (XXH64 of the text) tells documents with a repeated ``doc_id`` apart.
    """
    prints = stored(
        docs.select(
            F.col("doc_id"), F.xxhash64("text").alias("text_hash"), fingerprint("text", shingle).alias("simhash")
        )
    )
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    linked = components(near_links(distinct.select("simhash"), max_bits)).withColumnRenamed("node", "simhash")
    members = distinct.join(linked, "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("root")
    )
    groups = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
    return prints.join(members.join(groups, "root"), "simhash").select(
        "doc_id", "text_hash", "simhash", "root", "group_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all its columns kept.

    The document with the smallest ``doc_id`` stays (a null id sorts first); of rows that repeat
    both id and text, one stays.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    kept = groups.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("kept"))
    ids = kept.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    row = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("row.text") == F.col("kept_hash"))
    return (
        row.join(ids, same, "left_semi")
        .groupBy(F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("hash"))
        .agg(F.first("row").alias("row"))
        .select("row.*")
    )
