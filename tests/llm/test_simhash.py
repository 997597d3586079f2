"""SimHash near-duplicates against a plain-Python pairwise search."""

import random

import xxhash

from gapwise.llm import graphs, simhash


def _plain_fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def _plain_groups(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {n: find(n) for n in nodes}


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, root string, near int")


def test_every_pair_within_the_distance_shares_a_mask():
    rng = random.Random(1)
    masks = simhash.covering_masks(2)
    for a in range(64):
        for b in range(64):
            x = rng.getrandbits(64)
            assert any((x ^ (x ^ (1 << a) ^ (1 << b if a != b else 0))) & m == 0 for m in masks)


def test_links_join_the_same_fingerprints_as_all_pairs(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = set(centres)
    for c in centres:
        for _ in range(40):  # chains that drift away from the centre two bits at a time, and strays
            c ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            prints |= {c, c ^ rng.getrandbits(64) & rng.getrandbits(64) & rng.getrandbits(64)}
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "print long"))
    for a, b in ((r.a, r.b) for r in links.collect()):
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 2
    found = {r.node: r.root for r in graphs.components(links).collect()}
    expected = _plain_groups(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {n: found.get(n, n) for n in signed} == expected


def test_groups_match_a_pairwise_search_on_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "a b c " * 5000)]
    for i in range(10, 40):
        text = [rng.choice(words) for _ in range(300)]
        rows.append((i, " ".join(text)))
        text[rng.randrange(300)] = "changed"
        rows.append((i + 100, "  ".join(text).upper() if i % 2 else "\n".join(text)))
        rows += [(i + 200, rows[-1][1])] * (i % 3)
    found = simhash.near_duplicate_groups(_docs(spark, [(*r, "x", 1) for r in rows])).collect()
    prints = {i: _plain_fingerprint(t) for i, t in rows}
    groups = _plain_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(found) == len(rows)
    assert {r.doc_id: (r.simhash & (2**64 - 1), r.group_id) for r in found} == {
        i: (prints[i], groups[i]) for i in prints
    }


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(5, text), (3, text), (3, text), (9, "something else entirely"), (None, "no id here"), (None, None)]
    docs = _docs(spark, [(*r, "kept", 4) for r in rows])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, text, "kept", 4), (9, "something else entirely", "kept", 4), (None, "no id here", "kept", 4),
         (None, None, "kept", 4)], key=str,
    )
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(200)]
    found = {r.node: r.root for r in graphs.components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)}
