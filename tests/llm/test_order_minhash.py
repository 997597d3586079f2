"""Order MinHash fingerprints of documents and their edited copies."""

import hashlib
import random

import numpy as np

from gapwise.llm import order_minhash as om


def _sign(text):
    return om.order_minhash(om.code_points(text))


def test_likeness_falls_with_edits_and_notices_order():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(500)]
    text = " ".join(words)
    halves = " ".join(words[250:] + words[:250])
    few, many = list(words), list(words)
    for i in rng.sample(range(500), 10):
        few[i] = "changed"
    for i in rng.sample(range(500), 200):
        many[i] = "".join(rng.choices("qrstuv", k=7))
    same, near, far = (om.likeness(_sign(text), _sign(t)) for t in (text, " ".join(few), " ".join(many)))
    assert same == 1 and 0.6 < near < 1 and far < near / 2
    assert 0.3 < om.likeness(_sign(text), _sign(halves)) < 0.75  # the same k-mers in another order
    assert om.likeness(_sign(text), _sign("nothing of the kind " * 40)) < 0.05


def test_signature_equals_a_plain_selection():
    """Each tuple holds the two numbered k-mers that come next on its ring, in text order."""
    mix = lambda x: int(om.mixed(np.array([x % 2**64], np.uint64))[0])
    for text in ("abcdefghij" * 5 + "xyz", "so it goes and so it goes", "ab" * 20, "short"):
        points = om.code_points(text)
        kmers = om.sequence_hashes(points.astype(np.uint64) + np.uint64(1), min(om.KMER, len(points))).tolist()
        values = [mix(k + kmers[:i].count(k) * 0xC2B2AE3D27D4EB4F) for i, k in enumerate(kmers)]
        tuples, starts = [], om.TUPLES // om.ORDERINGS
        for salt in range(om.ORDERINGS):
            for start in range(0, 2**64, 2**64 // starts):
                by_distance = sorted(range(len(values)), key=lambda i: (mix(values[i] + salt) - start) % 2**64)
                tuples.append(sorted((by_distance * 2)[: om.TUPLE_SIZE]))
        factor = 0x9FB21C651E98DF25
        hashed = [mix(sum(values[i] * factor ** (n + 1) for n, i in enumerate(t))) >> 48 for t in tuples]
        assert om.order_minhash(points).tolist() == hashed


def test_short_texts_are_compared_steadily():
    rng, found = np.random.default_rng(4), []
    for _ in range(300):
        text = rng.integers(97, 123, 19).astype(np.uint32)
        edited = np.append(text[:-2], rng.integers(97, 123, 2).astype(np.uint32))
        found.append(om.likeness(om.order_minhash(text), om.order_minhash(edited)))
    assert np.std(found) < 0.11


def test_short_and_repetitive_texts_have_fingerprints():
    for text in ("", "a", "abc", "a" * 10_000, "ab" * 3, "é😀"):
        assert om.likeness(_sign(text), _sign(text)) == 1
    assert om.likeness(_sign(""), _sign("a")) == 0
    assert om.likeness(_sign("a" * 50), _sign("a" * 10_000)) < 1  # occurrences are numbered


def _check(spark, rows, ranges):
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, guest int")
    found = om.compare_with_edited(docs, ranges).collect()
    ordered = sorted(((i, t or "") for i, t, *_ in rows), key=lambda r: (r[0] is not None, r))
    expected = []
    for at, (doc_id, text) in enumerate(ordered):
        following = ordered[(at + 1) % len(ordered)][1]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        expected.append((
            str(doc_id), len(text), hashlib.sha256(edited.encode()).hexdigest(), om.signature_text(_sign(text)),
            om.signature_text(_sign(edited)), om.likeness(_sign(text), _sign(edited)),
            om.likeness(_sign(text), _sign(following)),
        ))
    assert sorted((str(r[0]), *r[1:]) for r in map(tuple, found)) == sorted(expected)


def test_every_document_meets_its_successor_whatever_the_ranges(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(-10**12, 10**12), "".join(rng.choices("abcdé \n", k=rng.randrange(300))), 1, 1) for _ in range(150)]
    rows += [(None, "no id", 0, 0), (7, None, 0, 0), (8, "", 0, 0), (9, "repeated", 0, 0), (9, "repeated", 0, 0)]
    for ranges in (1, 7, 64):
        _check(spark, rows, ranges)
    _check(spark, [(1, "only one document", 0, 0)], 4)
    _check(spark, [], 4)


def test_a_signature_uses_most_of_a_long_text():
    assert len(np.unique(_sign("".join(random.Random(1).choices("abcdefgh", k=5000))))) > 100
