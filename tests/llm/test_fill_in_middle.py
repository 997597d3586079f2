"""Cuts fall between units, and the text comes back exactly from the output."""

import hashlib
import re

import pytest

from gapwise.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain(i, text):
    digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
    first, second, chosen, order = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    units = UNIT.findall(text)
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or chosen % 100 >= 50:
        return len(units), "plain", text
    if order % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    odd = [
        "", " ", "word", " a  b\n", "\n\n", "$1 \\ $2 {3}", "a <P> b", "a <S", "> <M", "été 😀   x y", "\0 a",
        "a b " * 300_000, " " * 1_000_000 + "end", "w" * 1_000_000 + " \t" * 500_000,
    ]
    return [(i, odd[i % len(odd)]) for i in range(8 * len(odd))]


def test_equals_a_plain_reading_and_comes_back(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(8)
    made = fill_in_middle.fill_in_middle(docs)
    found = made.select("doc_id", "n", "form", "output", fill_in_middle.restored("output", "form").alias("again"))
    source, forms = dict(texts), set()
    for row in found.toLocalIterator():
        assert (row.n, row.form, row.output) == _plain(row.doc_id, source[row.doc_id])
        assert row.again == source[row.doc_id]
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_nulls_repeats_and_extra_columns(spark):
    rows = [(None, "a b c", 1), (1, None, 1), (2, "a b c", 1), (2, "a b c", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = fill_in_middle.fill_in_middle(docs, rate=100).collect()
    assert sorted((r.n, r.form == "plain") for r in found) == [(0, True), (3, False), (3, False), (3, False)]
    assert len({r.output for r in found if r.doc_id == 2}) == 1
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
