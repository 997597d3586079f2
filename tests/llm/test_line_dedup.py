"""Shared lines go from all documents but the first, compared with a plain reading of the rules."""

from collections import defaultdict

from gapwise.llm import line_dedup

WHITE_SPACE = " \t\n\v\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _key(line):
    return line.strip(WHITE_SPACE).translate(str.maketrans(UPPER, UPPER.lower()))


def _plain(docs):
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 10:
                holders[_key(line)].add(i)
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if min(holders.get(_key(line)) or [i]) == i]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_equals_a_plain_reading(spark):
    menu = "Home | About | Contact"
    docs = [(i, f"own line number {i}\n {menu.upper() if i % 2 else menu}\t\nshort\n\n") for i in range(1, 400)]
    docs += [
        (0, None), (500, ""), (501, "\n"), (502, f"{menu}\n{menu}"), (503, "twice only here\ntwice only here"),
        (504, "ÉCOLE ÉTÉ 2020"), (505, "école été 2020"), (506, " own line number 1"), (507, "x" * 2_000_000),
        (508, "x" * 2_000_000 + "\n" + "\n".join(f"own line number {i}" for i in range(1, 400))),
    ]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    found = line_dedup.drop_shared_lines(rows).select("doc_id", "n_lines", "n_dropped", "kept").collect()
    assert sorted(map(tuple, found)) == sorted(_plain(docs))


def test_repeated_rows_missing_ids_and_other_columns(spark):
    line = "a line that many share"
    rows = [(1, line, "a"), (1, line, "a"), (1, f"{line}\nmore", "b"), (2, line, "c"), (None, "of nobody's page", "d"),
            (3, "of nobody's page", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    found = line_dedup.drop_shared_lines(docs).collect()
    assert sorted((r.hash, r.n_dropped, r.kept) for r in found) == [
        ("a", 0, line), ("a", 0, line), ("b", 0, f"{line}\nmore"), ("c", 1, ""), ("d", 0, "of nobody's page"), ("e", 1, "")
    ]
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
    kept = line_dedup.drop_shared_lines(docs, least_documents=3).agg({"n_dropped": "sum"}).first()[0]
    assert kept == 0
