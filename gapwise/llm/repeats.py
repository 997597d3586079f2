"""Remove every byte that lies in a passage which occurs again anywhere in the corpus.

Repeats of a given length are the nodes of that depth in the common-prefix interval tree of all
text positions. The tree is descended level by level instead of sorting all suffixes: each level
groups positions by a hash of a longer common string, and only positions that still share it
with another go on. Hot passages are counted by partial sums, never gathered.

A run is some neighbouring windows of PASSAGE bytes. Its core is a string inside all of them, its
content everything they cover. Runs whose core occurs once are unique, and runs whose content
occurs again are repeated. One run for each content left goes to the next level:

1. Every window contains an anchor, the string of ANCHOR bytes with the lowest hash in it. Neighbours
   with the same anchor form a run, with the anchor as its core.
2. These runs are cut into blocks of up to BLOCK_WINDOWS windows, counted from the anchor.
3. Single windows are their own core and content.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.llm import hashing
from gapwise.llm.common import text_bytes, text_or_empty, written
from gapwise.llm.hashing import U64, SubstringHashes

PASSAGE = 200
ANCHOR = 40
BLOCK_WINDOWS = 16
KEY = ["id_hash", "text_hash"]
_PLACE = U64((1 << 24) - 1)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def packed_run(start, windows, lead):
    """A run as one number: its first start, its windows (up to 255) and the distance to its anchor."""
    return start << 16 | windows << 8 | lead


def unpacked_run(run: int) -> tuple[int, int, int]:
    return run >> 16, run >> 8 & 255, run & 255


def anchored_runs(text: bytes) -> np.ndarray:
    """All windows of a text in runs with a common anchor: rows of (run, core, content)."""
    found = [np.zeros((0, 3), np.int64)]
    for at in range(0, len(text) - PASSAGE + 1, hashing.BLOCK):
        data = np.frombuffer(text, np.uint8, min(hashing.BLOCK + PASSAGE - 1, len(text) - at), at)
        hashes = SubstringHashes(data)
        anchors = hashes.windows(ANCHOR)
        lowest = _lowest(anchors & ~_PLACE | np.arange(len(anchors), dtype=U64), PASSAGE - ANCHOR + 1)
        starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        ends = np.append(starts[1:], len(lowest))
        content = hashes.between(starts, ends - 1 + PASSAGE)
        place = (lowest[starts] & _PLACE).astype(np.int64)
        runs = packed_run(starts + at, ends - starts, place - starts)
        found.append(np.column_stack([runs, anchors[place].view(np.int64), content.view(np.int64)]))
    return np.concatenate(found)


def block_runs(text: bytes, runs: list[int]) -> np.ndarray:
    """Anchored runs cut into blocks: rows of (run, core, content).

    A block's core is the part common to all windows that the whole block would have, so runs
    that stop inside a block still compare.
    """
    found = [np.zeros((0, 3), np.int64)]
    for start, windows, lead in map(unpacked_run, sorted(set(runs))):
        hashes = SubstringHashes(np.frombuffer(text, np.uint8, windows + PASSAGE - 1, start))
        near = np.arange((lead - windows + 1) // BLOCK_WINDOWS, lead // BLOCK_WINDOWS + 1) * BLOCK_WINDOWS
        far = np.minimum(near + BLOCK_WINDOWS - 1, PASSAGE - ANCHOR)
        first, last = lead - np.minimum(far, lead), lead - np.maximum(near, lead - windows + 1)
        core = hashes.between(lead - near, lead - far + PASSAGE)
        content = hashes.between(first, last + PASSAGE)
        cut = packed_run(start + first, last - first + 1, 0)
        found.append(np.column_stack([cut, core.view(np.int64), content.view(np.int64)]))
    return np.concatenate(found)


def window_runs(text: bytes, runs: list[int]) -> np.ndarray:
    """The single windows of some runs: rows of (run, core)."""
    found = [np.zeros((0, 2), np.int64)]
    for start, windows, _ in map(unpacked_run, sorted(set(runs))):
        hashes = SubstringHashes(np.frombuffer(text, np.uint8, windows + PASSAGE - 1, start)).windows(PASSAGE)
        single = packed_run(np.arange(start, start + windows), 1, 0)
        found.append(np.column_stack([single, hashes.view(np.int64)]))
    return np.concatenate(found)


def repeated_spans(runs: list[int]) -> list[tuple[int, int]]:
    """The byte spans (start, end) covered by runs of repeated windows, merged where they touch."""
    spans: list[tuple[int, int]] = []
    for start, windows, _ in map(unpacked_run, sorted(runs)):
        end = start + windows - 1 + PASSAGE
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _lists(rows: list[np.ndarray], names: list[str]) -> pa.Array:
    table = np.concatenate(rows) if rows else np.zeros((0, len(names)), np.int64)
    offsets = np.cumsum([0, *map(len, rows)])
    fields = [pa.array(np.ascontiguousarray(column)) for column in table.T]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, names))


def _cut_further(docs: DataFrame, runs: DataFrame, cut: Callable[[bytes, list[int]], np.ndarray], names: list[str]) -> DataFrame:
    """Cut the given runs of the texts; (*KEY, *names)."""
    kind = ", ".join(f"{name}: bigint" for name in names)
    listed = F.arrow_udf(
        lambda texts, found: _lists([cut(text, run.as_py()) for text, run in zip(text_bytes(texts), found)], names),
        f"array<struct<{kind}>>",
    )
    runs = runs.groupBy(*KEY).agg(F.collect_list("run").alias("runs"))
    return docs.join(runs, KEY).select(*KEY, F.inline(listed("text", "runs")))


def _shared(runs: DataFrame, cores: DataFrame) -> DataFrame:
    """The runs whose core is in ``cores``.

    ``cores`` is written first: a join of two plain shuffles lets Spark split the rows of a hot core.
    """
    return runs.join(written(cores), "core")


def _judged(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repeated runs, and the ones to cut further; both (*KEY, run).

    Where all runs with a core have one content, that settles them. Else one run for each content
    goes on, to be compared with the others.
    """
    runs = written(runs)
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
    shared = written(_shared(runs, cores.where("n > 1").select("core", F.expr("a <> b").alias("mixed"))))
    mixed = shared.where("mixed")
    one = [F.first(name).alias(name) for name in (*KEY, "run")]
    contents = written(mixed.groupBy("core", "content").agg(F.count("*").alias("n"), *one))
    again = mixed.join(contents.where("n > 1").select("core", "content"), ["core", "content"])
    settled = shared.where("NOT mixed").select(*KEY, "run")
    return settled.union(again.select(*KEY, "run")), contents.select(*KEY, "run")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows of each document: (*KEY, run), maybe overlapping.

    ``docs`` is (*KEY, text); rows with one key have one text.
    """
    names = ["run", "core", "content"]
    listed = F.arrow_udf(
        lambda texts: _lists([anchored_runs(text) for text in text_bytes(texts)], names),
        "array<struct<run: bigint, core: bigint, content: bigint>>",
    )
    repeated, rest = _judged(docs.select(*KEY, F.inline(listed("text"))))
    repeated_blocks, rest = _judged(_cut_further(docs, rest, block_runs, names))
    windows = written(_cut_further(docs, rest, window_runs, names[:2]))
    repeated_windows = _shared(windows, windows.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    return repeated.union(repeated_blocks).union(repeated_windows.select(*KEY, "run"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document's text without its repeated passages.

    Returns (doc_id, n_bytes, spans, kept): ``spans`` are the removed byte spans [start, end) and
    ``kept`` the remaining bytes, which may cut through a character. A byte goes if any PASSAGE
    bytes around it also start anywhere else, in the same text or another; all are judged on the
    input. Null texts are empty, and texts shorter than PASSAGE bytes stay whole.
    """
    keyed = docs.select(
        "doc_id", F.xxhash64("doc_id").alias(KEY[0]), F.xxhash64("text").alias(KEY[1]), text_or_empty().alias("text")
    )
    runs = repeated_runs(keyed.drop("doc_id")).groupBy(*KEY).agg(F.collect_list("run").alias("runs"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("spans", pa.list_(span)), ("kept", pa.binary())])

    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, run in zip(text_bytes(texts), found):
            spans = repeated_spans(run.as_py() or [])
            rows.append({"spans": [{"start": a, "end": b} for a, b in spans], "kept": without_spans(text, spans)})
        return pa.array(rows, kind)

    result = F.arrow_udf(cut, "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>")
    return keyed.join(runs, KEY, "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), result("text", "runs").alias("cut")
    ).select("doc_id", "n_bytes", "cut.*")
