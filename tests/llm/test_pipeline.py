"""The corpus pipeline from documents to packed sequences, on a small invented corpus."""

import os
import random

import pytest

import corpus_pipeline

needs_tokenizer = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizer files")


def _sentence(rng, n):
    return " ".join("".join(rng.choice("abcdeilmnorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Clean prose, copies of one document, short texts, a made-up address, and odd rows."""
    rng = random.Random(3)
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _sentence(rng, 200), rng.choice(["web", "books", None])) for i in range(120)]
    rows += [(1000 + i, rows[5][1], "web") for i in range(40)]
    rows += [(2000, _sentence(rng, 150) + " write to some.one@mail.example.org", "web")]
    rows += [(3000, "too short", "web"), (3001, None, "web"), (3002, "", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").where("doc_id % 2 = 0 AND doc_id <= 2000").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality_rules"](spark, docs, tables)
    ids = lambda df: sorted(r.doc_id for r in df.select("doc_id").collect())
    clean = [*range(120), 2000]
    assert ids(good) == sorted(clean + [1000 + i for i in range(40)])
    unique = stages["near_duplicates"](spark, good, tables)
    assert ids(unique) == clean
    redacted = stages["private_data"](spark, unique, tables)
    assert ids(redacted) == clean
    assert redacted.where("doc_id = 2000").first().text.endswith(" write to [email]")
    mixed = stages["source_mixing"](spark, redacted, tables)
    assert good.columns == unique.columns == redacted.columns == mixed.columns == docs.columns
    assert set(ids(mixed)) <= set(clean)
    assert max(map(ids(mixed).count, clean)) <= 2


@needs_tokenizer
def test_the_whole_run_packs_the_mixed_documents(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert packed and {r.doc_id for r in packed} <= {*range(120), 2000}
    rooms = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == rooms.get(r.sequence_id, 0)
        rooms[r.sequence_id] = r.offset + r.length
    assert max(rooms.values()) <= 2048
