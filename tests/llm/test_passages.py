"""The attention model: gradients against differences, and accuracy on held-out documents."""

import random

import numpy as np

from gapwise.llm import passages


def test_gradients_match_small_differences():
    rng = np.random.default_rng(1)
    x, starts, owner = rng.normal(size=(7, 5)), np.array([0, 3, 4]), np.array([0, 0, 0, 1, 2, 2, 2])
    labels = np.array([1.0, 0.0, 1.0])
    shapes = {"encode": (5, 4), "encode_bias": (4,), "attend": (4, 4), "gate": (4, 4), "weigh": (4,), "score": (4,), "score_bias": (1,)}
    w = {k: rng.normal(size=shape) for k, shape in shapes.items()}

    def loss():
        score = passages._forward(w, x, starts, owner)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in passages._gradients(w, x, starts, owner, labels).items():
        for at in np.ndindex(w[name].shape):
            before = w[name][at]
            w[name][at] = before + 1e-5
            high = loss()
            w[name][at] = before - 1e-5
            low = loss()
            w[name][at] = before
            assert abs((high - low) / 2e-5 - gradient[at]) < 1e-6


def _documents(n):
    """Prose of short words, and documents of which one part in four is a run of symbols."""
    rng = random.Random(12)
    prose = lambda k: " ".join(rng.choice(["the", "sun", "rose", "over", "green", "hills", "and", "slept"]) for _ in range(k))
    junk = lambda k: "".join(rng.choice("#$%&*<>|^~ ") for _ in range(k))
    for i in range(n):
        bad = i % 2
        yield i, prose(500) + (junk(900) if bad else prose(150)) + prose(rng.randrange(300)), 1 - bad


def test_held_out_documents_are_scored_right(spark):
    rows = list(_documents(500))
    docs = spark.createDataFrame([(i, t, i) for i, t, _ in rows], "doc_id long, text string, label int").repartition(3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5], "doc_id long, label int")
    model = passages.learn_quality(docs, labels)
    scored = {r.doc_id: r.score for r in docs.select("doc_id", passages.quality_score("text", model).alias("score")).collect()}
    assert np.mean([(scored[i] > 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]) > 0.95
    again = passages.learn_quality(docs.repartition(7), labels)
    assert all(np.array_equal(model.weights[k], again.weights[k]) for k in model.weights)


def test_odd_texts_and_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, "a"), (2, ""), (None, "b"), (3, "x" * 2_000_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (9, 0)], "doc_id long, label int")
    scores = docs.select(passages.quality_score("text", passages.learn_quality(docs, labels)).alias("s")).collect()
    assert len(scores) == 5 and all(0 <= r.s <= 1 for r in scores)
    assert passages.learn_quality(docs, labels.limit(0)) == 0.5
    assert passages.learn_quality(docs, labels.where("label = 1")) == 1.0
    assert docs.limit(0).select(passages.quality_score("text", 0.5)).count() == 0
