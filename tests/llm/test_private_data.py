"""Personal data: strict forms against Python's own regular expressions, learned ones by held-out cases.

All names, numbers and addresses are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from gapwise.llm import private_data

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _strict_spans(text):
    found = [(k, m.start(), m.end()) for k, form in FORMS.items() for m in re.finditer(form, text) if _passes(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for k, a, b in found)


def _noisy_texts(n):
    rng = random.Random(8)
    parts = ["4111 1111 1111 1111", "10.0.0.255", "1.2.3.4.5.6.7.8", "+49 (30) 1234-567", "a.b@c-d.ex.org", "@", ".", "%x@y",
             "x@y.z@q.r", "+", "0", "12", "256.1.1.1", "001.2.3.04", " ", "-", "é", "😀", "word", "\n", "(", "99999999999"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(n)]


@pytest.fixture(scope="module")
def prose(spark):
    """Texts with phone numbers after a plus sign, and hexadecimal keys that hold long numbers."""
    rng = random.Random(2)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    rows = [(i, f"please call + {digits(1)} ({digits(3)}) {digits(3)}-{digits(4)} now") for i in range(3)]
    rows += [(i, f"please call +{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)} now") for i in range(10, 160)]
    rows += [(i, f'key = "ab{digits(9)}cd{digits(8)}f"') for i in range(200, 350)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_strict_spans_match_plain_regular_expressions(spark):
    texts = [None, "", "1" * 50_000, "a" * 50_000 + "@b.c", "1 " * 50_000, *_noisy_texts(400)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, strict int, email string")
    found = private_data.find_private_data(docs, private_data.Detector(None, 1.0))
    spans = {r.doc_id: (r.a, r.b) for r in found.select("row.doc_id", private_data.span_text("strict").alias("a"), private_data.span_text("spans").alias("b")).collect()}
    assert spans == {i: (_strict_spans(t or ""),) * 2 for i, t in enumerate(texts)}


def test_trees_add_loosely_written_numbers_and_leave_keys_alone(prose):
    detector = private_data.learn_detector(prose)
    assert detector.trees is not None
    found = private_data.find_private_data(prose, detector).select("row.doc_id", (F.size("spans") - F.size("strict")).alias("added"))
    added = {r.doc_id: r.added for r in found.collect()}
    assert {i for i, n in added.items() if n} == {0, 1, 2}
    assert detector.threshold == private_data.learn_detector(prose.repartition(7)).threshold


def test_redaction_keeps_other_columns_and_merges_overlaps(spark):
    rows = [(1, "mail a@b.org or 10.0.0.1.", "n"), (2, None, None), (None, "", "n"), (4, "x 4111111111111111", "é"),
            (5, "+4111111111111111 é", "n"), (5, "plain", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    none = private_data.Detector(None, 1.0)
    assert sorted(private_data.redact(docs, none).collect(), key=str) == sorted(
        spark.createDataFrame(
            [(1, "mail [email] or [ip].", "n"), (2, None, None), (None, "", "n"), (4, "x [card]", "é"),
             (5, "+[card] é", "n"), (5, "plain", "n")], docs.schema).collect(), key=str)
    empty = docs.limit(0)
    assert private_data.redact(empty, private_data.learn_detector(empty)).count() == 0


def _added(docs, detector):
    found = private_data.find_private_data(docs, detector).select("row.doc_id", (F.size("spans") - F.size("strict")).alias("added"))
    return {r.doc_id for r in found.collect() if r.added}


def _mixed_forms(rng, n):
    """Made-up texts by form: strict and loose phone numbers and addresses, and hexadecimal keys."""
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    name = lambda: "".join(rng.choices("abcdefghij", k=rng.randrange(4, 9)))
    forms = {
        "strict phone": lambda: f"please call +{digits(2)} ({digits(3)}) {digits(3)}-{digits(4)} now",
        "loose phone": lambda: f"please call (0{digits(2)}) {digits(3)}-{digits(4)} now",
        "strict email": lambda: f"write to {name()}@{name()}.org today",
        "loose email": lambda: f"write to {name()} (at) {name()} (dot) org today",
        "key": lambda: f'key = "ab{digits(9)}cd{digits(8)}f"',
    }
    return {form: [make() for _ in range(n)] for form, make in forms.items()}


def test_loose_forms_are_added_when_as_common_as_strict_ones(spark):
    texts = _mixed_forms(random.Random(5), 150)
    rows = [(1000 * i + j, t) for i, form in enumerate(texts.values()) for j, t in enumerate(form)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    loose = {i for i, _ in rows if i // 1000 in (1, 3)}
    assert _added(docs, private_data.learn_detector(docs)) == loose


def test_rare_personal_data_is_learned_from_all_documents(spark):
    texts = _mixed_forms(random.Random(6), 4)
    rows = [(1000 * i + j, t) for i, form in enumerate(texts.values()) for j, t in enumerate(form)]
    plain = spark.range(10_000, 70_000).selectExpr("id AS doc_id", "concat('nothing to see in text ', id % 1000) AS text")
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(plain)
    assert _added(docs, private_data.learn_detector(docs)) == {i for i, _ in rows if i // 1000 in (1, 3)}


# Made up and labelled by hand: whether someone would call it personal data.
LABELLED = {
    "open 2020-2021 10-12 14-16 daily": False, "ISBN 978-3-16-148410-0 in print": False, "isbn 3-16-148410-0": False,
    "at 52.5200066 13.404954 north": False, "release 1.20.300.4000 is out": False, "sold 12.345.678 tickets": False,
    "a total of 1 250 000 people": False, "part 4111.1111.1111.1112 in stock": False, "item 1234 5678 9012 3456 78": False,
    "call (089) 555-1234 today": True, "my number is 0171 555 12 34": True, "dial 0049 89 555 12345 from abroad": True,
    "write to anna.b (at) example (dot) org": True, "reach bob[at]example[dot]net": True, "paid by 4111.1111.1111.1111 today": True,
    "from 0.25 to 0.75 of it": False, "ask carla (at) example.com": True, "fax 089/555-4321 or 089-555-4322": True,
}


def test_what_is_added_is_credible(spark):
    texts = _mixed_forms(random.Random(7), 150)
    texts["cards"] = ["card 4111 1111 1111 1111 is on file", "card 5500-0000-0000-0004 is on file"] * 40
    known = [(1000 * i + j, t) for i, form in enumerate(texts.values()) for j, t in enumerate(form)]
    detector = private_data.learn_detector(spark.createDataFrame(known, "doc_id long, text string"))
    labelled = spark.createDataFrame(list(enumerate(LABELLED)), "doc_id long, text string")
    added = _added(labelled, detector)
    wrong = [text for i, (text, personal) in enumerate(LABELLED.items()) if (i in added) > personal]
    missed = [text for i, (text, personal) in enumerate(LABELLED.items()) if (i in added) < personal]
    assert (wrong, missed) == ([], [])
