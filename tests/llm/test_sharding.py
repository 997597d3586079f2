"""Jump consistent hashing: only the needed rows move, and slots have no gaps."""

import zlib

import numpy as np
import pytest

from gapwise.llm import sharding


def _plain_jump(key, shards):
    b, j = -1, 0
    while j < shards:
        b = j
        key = (key * 2862933555777941757 + 1) % 2**64
        j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
    return b


def test_equals_the_published_loop_and_moves_rows_only_into_the_new_shard():
    keys = np.concatenate([np.arange(20_000), [-1, 2**63 - 1, -(2**63)]])
    starts = sharding.mixed(keys.astype(np.uint64)).tolist()
    before = sharding.jump_hash(keys, 16)
    assert before.tolist() == [_plain_jump(s, 16) for s in starts]
    for shards in range(1, 40):
        after = sharding.jump_hash(keys, shards + 1)
        moved = after != sharding.jump_hash(keys, shards)
        assert set(after[moved]) <= {shards}
        assert abs(moved.mean() - 1 / (shards + 1)) < 0.02
    assert np.bincount(before).min() > 0.85 * len(keys) / 16


def test_shards_of_odd_rows(spark, scratch_dir):
    rows = [(i, f"text {i} é", 5) for i in range(300)] + [(None, None, 5), (1, "", 5), (2, "copy", 5), (2, "copy", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    found = sharding.assign_shards(docs, 4).collect()
    assert sorted((r.size, r.text_crc32) for r in found) == sorted(
        (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows
    )
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 4) for r in found)
    assert sharding.assign_shards(docs.limit(0), 4).count() == 0
    sharding.write_shards(docs, scratch_dir + "/shards", 4)
    written = spark.read.parquet(scratch_dir + "/shards")
    assert sorted((r.doc_id, r.shard) for r in written.where("doc_id > 2").collect()) == sorted(
        (r.doc_id, r.shard) for r in found if (r.doc_id or 0) > 2
    )
    with pytest.raises(ValueError):
        sharding.write_shards(docs.withColumnRenamed("slot", "shard"), scratch_dir + "/more", 4)
