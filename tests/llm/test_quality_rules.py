"""Text statistics against plain Python, and the n-gram ratio on two kinds of text."""

import random
import re

from gapwise.llm import quality_rules as qr


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = {w for w in windows if windows.count(w) > 1}
    repeated = {i + j for i, w in enumerate(windows) if w in seen for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_statistics_equal_plain_python():
    rng = random.Random(8)
    texts = ["", " ", "\n \x0b\n", "é", "a b c d", "a b c d e", "a " * 40, "x y z", "no end\n\n\nno end\n no end"]
    texts += ["".join(rng.choices(["a", "b ", "é", "\n", " #", "\t", "😀", "same line\n", "one two three four five "], k=200)) for _ in range(40)]
    for text in texts:
        assert qr.text_statistics(text.encode()) == _plain(text), text


def test_long_texts_are_hashed_in_blocks_alike(monkeypatch):
    from gapwise.llm import hashing

    rng = random.Random(9)
    text = " ".join("".join(rng.choices("abé", k=rng.randrange(1, 90))) for _ in range(400)).encode()
    whole = hashing.word_hashes(text).tolist()
    monkeypatch.setattr(hashing, "BLOCK", 64)
    assert hashing.word_hashes(text).tolist() == whole
    assert len(whole) == 400


def test_text_unlike_the_trusted_side_is_rejected(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["river", "stone", "walks", "slowly", "under", "bright", "trees"]) + str(rng.randrange(99)) for _ in range(80))
    junk = lambda: " ".join(rng.choice(["WIN!!", "$$$$", "CLICK>>>", "###NOW"]) + rng.choice("QXZJ") * 3 + str(rng.randrange(99)) for _ in range(80))
    rows = [(i, good() if i % 4 else junk(), "x") for i in range(1200)] + [(None, None, "x"), (5000, "", "x"), (5001, "too short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, trusted string")
    trusted = spark.createDataFrame([(i,) for i in range(600) if i % 4] * 2, "id long")
    counts = qr.ngram_counts(docs, trusted)
    expected = sum(max(0, len((t or "").encode()) - 3) for _, t, _ in rows)
    assert counts.agg({"corpus": "sum"}).first()[0] == expected
    ratios = qr.log_ratios(counts)
    found = {r.doc_id: r.v for r in docs.select("doc_id", qr.quality_verdict("text", ratios).alias("v")).collect()}
    assert [i for i in range(1200) if found[i].kept != bool(i % 4)] == []
    for i in (None, 5000, 5001):
        assert found[i].base_failed and not found[i].kept
    assert not qr.log_ratios(qr.ngram_counts(docs, trusted.limit(0))).any()
    assert not qr.log_ratios(qr.ngram_counts(docs.limit(0), trusted)).any()


def test_copies_of_a_clean_text_do_not_make_it_untrusted(spark):
    """Made-up texts: one clean text without a trusted copy makes up a third of the corpus."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(3, 9))) for _ in range(3000)]
    clean = lambda: " ".join(rng.choices(words, k=100))
    copied, trusted_copy = clean(), clean()
    rows = [(i, clean()) for i in range(1000)] + [(i, copied) for i in range(1000, 1500)] + [(i, trusted_copy) for i in range(2000, 2010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    trusted = spark.createDataFrame([(i,) for i in range(0, 1000, 2)] + [(2003,)], "id long")
    counts = qr.ngram_counts(docs, trusted)
    once = lambda texts: sum(len(t) - 3 for t in set(texts))
    good = [t for i, t in rows if i == 2003 or i < 1000 and i % 2 == 0]
    assert tuple(counts.groupBy().sum("corpus", "trusted").first()) == (once(t for _, t in rows), once(good))
    verdict = qr.quality_verdict("text", qr.log_ratios(counts))
    assert docs.where(~verdict["kept"]).count() == 0
