"""Packing: plans hold every piece once, and packed tokens read back as the documents."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gapwise.llm import packing

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")
needs_tokenizer = pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR names no tokenizer files")


def _best_fit_sequences(lengths, capacity):
    """One piece at a time into the fullest sequence with room: the number of sequences."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting, default=capacity)
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once_and_as_tightly_as_single_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    counts = {n: rng.randrange(1, 30) for n in rng.sample(range(1, capacity + 1), 9)}
    counts[rng.choice(list(counts))] += 300
    used, ranks = {}, Counter()
    for run in packing.plan_sequences(counts, capacity):
        assert run.rank == ranks[run.length]
        ranks[run.length] += run.count
        for i in range(run.count):
            used.setdefault(run.sequence_id + i, []).append((run.offset, run.length))
    assert ranks == counts
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(used) == _best_fit_sequences([n for n, c in counts.items() for _ in range(c)], capacity)


@needs_tokenizer
def test_packed_tokens_read_back_as_the_documents(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "  two  spaces \n\n and <|endoftext|> inside", "é" * 3000, "word " * 700, "a b\tc"]
    texts += [" ".join(rng.choice(["sun", "moon's", "42", "naïve,", "x\n"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)] * 3 + [(None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id int")
    packed = packing.pack(docs, os.path.join(TOKENIZER_DIR, "byte_bpe_50k.tiktoken"), capacity=128, with_ids=True)
    sequences = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    reference = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    expected = Counter((i, tuple(reference.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _ in rows)
    pieces, found = {}, Counter()
    for r in packed.collect():
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert len(ids) == r.length and zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32
        pieces.setdefault(r.doc_id, {}).setdefault(r.piece, []).append((r.start, ids))
    for doc_id, parts in pieces.items():
        assert all(len(ids) == 128 for piece, copies in parts.items() if piece for _, ids in copies)
        for copy in range(len(parts[0])):
            whole = [part for piece in sorted(parts) for part in parts[piece][copy][1]]
            assert parts[max(parts)][copy][0] + len(parts[max(parts)][copy][1]) == len(whole)
            found[doc_id, tuple(whole)] += 1
    assert found == expected
    assert all(len(ids) <= 128 for ids in sequences.values())
    assert packing.pack(docs.limit(0), os.path.join(TOKENIZER_DIR, "byte_bpe_50k.tiktoken")).count() == 0


def test_phases_follow_the_stored_order_across_files_and_blocks(spark, tmp_path):
    path = str(tmp_path / "ordered")
    spark.range(1000).selectExpr("id AS doc_id", "repeat('x', 50) AS text").orderBy("doc_id").repartitionByRange(
        7, "doc_id"
    ).sortWithinPartitions("doc_id").write.parquet(path)
    rows = packing.in_phases(spark.read.parquet(path), 8).collect()
    assert {r.doc_id: r.phase for r in rows} == {i: i * 8 // 1000 for i in range(1000)}
    assert packing.in_phases(spark.read.parquet(path).where("doc_id < 0"), 8).count() == 0


@needs_tokenizer
def test_early_documents_are_in_early_sequences(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, " ".join(["sun"] * rng.randrange(90)) if i % 50 else None) for i in range(400)]
    path = str(tmp_path / "ordered")
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(3, "doc_id").sortWithinPartitions(
        "doc_id"
    ).write.parquet(path)
    docs = spark.read.parquet(path)
    tokenizer = os.path.join(TOKENIZER_DIR, "byte_bpe_50k.tiktoken")
    packed = packing.pack(docs, tokenizer, capacity=128, phases=4).collect()
    assert {r.doc_id for r in packed} == set(range(400))
    spans = [[r.sequence_id for r in packed if r.doc_id // 100 == phase] for phase in range(4)]
    assert all(max(a) < min(b) for a, b in zip(spans, spans[1:]))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 128
    assert packing.pack(docs.where("doc_id < 0"), tokenizer, phases=4).count() == 0
