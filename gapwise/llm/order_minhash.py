"""Document fingerprints by Order MinHash, which also notices reordered text.

MinHash compares sets of k-mers. Order MinHash takes several k-mers at a time, keeps them in
text order and hashes them as one tuple, so a match also needs the same order; the share of equal
tuples follows the edit distance of two texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwise.llm.common import text_or_empty
from gapwise.llm.hashing import U64, mixed, powers, sequence_hashes

KMER = 8
TUPLES = 128
TUPLE_SIZE = 2
# Independent orderings of the k-mers; each serves as many tuples, from different starting points.
ORDERINGS = 4
_STARTS = (np.arange(TUPLES // ORDERINGS, dtype=U64) * U64(2**64 // (TUPLES // ORDERINGS))).astype(U64)
_FIRST_ID = -(2**63)


def order_minhash(points: np.ndarray) -> np.ndarray:
    """The signature of a text given as code points: TUPLES numbers of 16 bits.

    Each k-mer is numbered by its earlier occurrences in the text, and the pair is hashed to a
    place on each of ORDERINGS rings of 64-bit numbers. Every tuple takes the TUPLE_SIZE pairs that
    come first on its ring from a start of its own, which is the minimum under one of TUPLES orders,
    and hashes them in text order. A text shorter than a k-mer is one k-mer. An empty text has the
    signature 0, 0, ...
    """
    if not len(points):
        return np.zeros(TUPLES, np.uint16)
    kmers = sequence_hashes(points.astype(U64) + U64(1), min(KMER, len(points)))
    # Sorted by hash and then place in the text, equal k-mers stand in text order.
    place_bits = U64(max(1, int(len(kmers)).bit_length()))
    places = np.arange(len(kmers), dtype=U64)
    packed = np.sort((kmers >> place_bits << place_bits) | places)
    hashes, at = packed >> place_bits, packed & ((U64(1) << place_bits) - U64(1))
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    occurrence = (np.arange(len(new)) - first).astype(U64)
    values = mixed(kmers[at.astype(np.int64)] + occurrence * U64(0xC2B2AE3D27D4EB4F))
    by_place = np.empty_like(values)
    by_place[at.astype(np.int64)] = values
    wheres = []
    for salt in range(ORDERINGS):
        # The low bits of a point on the ring carry its place in the text, which one sort then keeps.
        ring = np.sort((mixed(by_place + U64(salt)) >> place_bits << place_bits) | places)
        picks = (np.searchsorted(ring, _STARTS)[:, None] + np.arange(TUPLE_SIZE)) % len(ring)
        wheres.append(ring[picks] & ((U64(1) << place_bits) - U64(1)))
    in_text_order = by_place[np.sort(np.concatenate(wheres), axis=1).astype(np.int64)]
    return (mixed((in_text_order * powers(0x9FB21C651E98DF25, TUPLE_SIZE + 1)[1:]).sum(axis=1)) >> U64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal tuples of two signatures, 0 to 1; an empty text is like empty texts only."""
    if not a.any() or not b.any():
        return float(a.any() == b.any())
    return float(np.mean(a == b))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def signature_text(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def _rank_below(bounds: list[int], key: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    values = F.lit(bounds)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]

    def advance(at: Column, step: Column) -> Column:
        fits = (at + step <= len(bounds)) & (F.try_element_at(values, at + step) <= key)
        return F.when(fits, at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def with_next_document(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal documents into partitions so that each is followed by its successor by ``doc_id``.

    Returns (part, guest, doc_id, text) sorted by the first three within partitions. Every part
    holds a range of ids, and its last row is a guest: the first document of the next part, or
    of all documents after the last part. So neighbours meet without ordering the whole table
    in one task and each text is shuffled once. Null ids come first; rows that repeat an id are
    ordered by text.
    """
    key = F.coalesce("doc_id", F.lit(_FIRST_ID))
    cuts = docs.agg(
        F.min(key).alias("first"), F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges).alias("at")
    ).first() if ranges > 1 else docs.agg(F.min(key).alias("first"), F.array().alias("at")).first()
    first = _FIRST_ID if cuts["first"] is None else cuts["first"]
    bounds = sorted(set(cuts["at"] or []) - {first})
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    part = _rank_below(bounds, key) if bounds else F.lit(0)
    # The first document of a part is the one at its lower bound.
    lower = F.try_element_at(F.lit([first, *bounds]), part + 1)
    before = F.when(part == 0, F.lit(len(bounds))).otherwise(part - 1)
    at_home = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    visiting = F.struct(before.alias("part"), F.lit(True).alias("guest"))
    seats = F.when(key == lower, F.array(at_home, visiting)).otherwise(F.array(at_home))
    return (
        rows.select(F.explode(seats).alias("seat"), "doc_id", "text")
        .select("seat.part", "seat.guest", "doc_id", "text")
        .repartition(ranges, "part")
        .sortWithinPartitions("part", "guest", "doc_id", "text")
    )


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edited(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare both and its successor.

    The edited copy loses the last quarter of its code points (rounded down) and gains as many,
    or all, from the start of the next document by ``doc_id``; the first follows the last.
    Returns one row per document: its id, length, the SHA-256 of the edited text, both
    fingerprints in hex, and the likeness of the document to its edited copy and to the next
    document. A null text counts as empty. ``ranges`` is the number of id ranges, by default four
    for each shuffle partition.
    """
    if ranges is None:
        ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            parts, guests, ids, texts = batch.columns
            for part, guest, doc_id, value in zip(parts.to_pylist(), guests.to_pylist(), ids.to_pylist(), texts):
                text = value.as_py()
                points = code_points(text)
                current = part, guest, doc_id, text, points, order_minhash(points)
                if held and held[0] == part and not held[1]:
                    rows.append(_row(held, current))
                held = current
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return with_next_document(docs, ranges).mapInArrow(compared, _RESULT)


def _row(document: tuple, following: tuple) -> dict:
    doc_id, text, points, signature = document[2:]
    cut = len(points) // 4
    edited = text[: len(text) - cut] + following[3][:cut]
    edited_signature = order_minhash(np.concatenate([points[: len(points) - cut], following[4][:cut]]))
    return {
        "doc_id": doc_id,
        "n_chars": len(points),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": signature_text(signature),
        "edited_fingerprint": signature_text(edited_signature),
        "near_edited": likeness(signature, edited_signature),
        "near_next": likeness(signature, following[5]),
    }
