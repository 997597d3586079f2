"""Pack documents into token sequences of a fixed size by planning over their length counts.

Best-fit packing places the longest pieces first, each where the least room stays free. Pieces
of one length are alike, so the plan needs only how many there are of each length: at most
``capacity`` counts reach the driver, however many documents there are. The plan says which
places in which sequences are for which length, and the n-th piece of a length takes the n-th place.

Documents stored in training order can be packed in phases. Each phase, a consecutive share of
the documents, has its own counts and plan, and its sequences come before those of the next.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.llm import running
from gapwise.llm.common import stored, text_or_empty
from gapwise.llm.tokens import tokenizer

END_ID = 0
# The places of a run are listed by one task, so longer runs are split.
LONGEST_RUN = 1_000_000


class Run(NamedTuple):
    """``count`` places for pieces ``rank``, ``rank + 1``, ... of ``length``, each in the next sequence."""

    length: int
    rank: int
    count: int
    sequence_id: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over ``counts`` (pieces by length): the places for all pieces.

    Sequences with equal free room are handled together. The fullest that still has room for a
    length takes as many pieces of it as fit, since after each it is the best fit again.
    """
    runs: list[Run] = []
    free: list[int] = []  # sorted room sizes of the open sequences
    opened: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, count)
    sequences = 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if not opened[room]:
                insort(free, room)
            opened[room].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, count = opened[room].pop()
                if not opened[room]:
                    free.pop(at)
            else:
                room, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            each = min(room // length, left)
            filled = min(count, left // each)
            for i in range(each):
                runs.append(Run(length, rank, filled, first, capacity - room + i * length))
                rank += filled
            left -= each * filled
            leave(room - each * length, first, filled)
            leave(room, first + filled, count - filled)
    return runs


def token_pieces(text: str | Column, tokenizer_path: str, capacity: int, with_ids: bool) -> Column:
    """Array column of a text's pieces: start, length, ids_crc32 and, if asked for, ids.

    END_ID follows a text's ids. More than ``capacity`` ids are cut into full pieces, after a
    first one that may be shorter.
    """

    def cut(texts: pa.Array) -> pa.Array:
        encode = tokenizer(tokenizer_path).ids
        rows = []
        for text in texts:
            data = encode(text.as_py() or "").tobytes() + END_ID.to_bytes(4, "little")
            n = len(data) // 4
            ends = range((n - 1) % capacity + 1, n + 1, capacity)
            pieces = []
            for end in ends:
                start = max(0, end - capacity)
                part = data[4 * start : 4 * end]
                piece = {"start": start, "length": end - start, "ids_crc32": zlib.crc32(part)}
                pieces.append(piece | {"ids": memoryview(part).cast("I").tolist()} if with_ids else piece)
            rows.append(pieces)
        return pa.array(rows, pa.list_(pa.struct(kinds)))

    kinds = [(name, pa.int64()) for name in ("start", "length", "ids_crc32")]
    kinds += [("ids", pa.list_(pa.int32()))] * with_ids
    ids = ", ids: array<int>" * with_ids
    return F.arrow_udf(cut, f"array<struct<start: bigint, length: bigint, ids_crc32: bigint{ids}>>")(text)


def in_phases(docs: DataFrame, phases: int) -> DataFrame:
    """(doc_id, text, phase): the stored order of ``docs`` cut into ``phases`` shares of equal row counts.

    Rows are numbered inside the block of a file that a task reads, and blocks follow each other
    by file name and position, as a sorted table is written. The sizes of the blocks tell in which
    row each phase begins; only these rows' numbers, fewer than ``phases``, reach the driver.
    """
    file = F.input_file_name()
    block = ["name_length", "name", "start"]
    numbered = docs.select(
        "doc_id",
        "text",
        F.length(file).cast("long").alias("name_length"),
        file.alias("name"),
        F.input_file_block_start().alias("start"),
        F.monotonically_increasing_id().alias("number"),
    )
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        numbered.groupBy(*block)
        .agg(F.min("number").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("all", F.sum("n").over(Window.partitionBy()))
    )
    nth = F.ceil(F.col("phase") * F.col("all") / phases) - F.col("before")
    begins = (
        blocks.withColumn("phase", F.explode(F.sequence(F.lit(1), F.lit(phases - 1))))
        .where((nth >= 0) & (nth < F.col("n")))
        .select(*block, (F.col("first") + nth).alias("number"))
        .collect()
    )
    place = F.struct(*block, "number")
    first = [F.struct(*(F.lit(v) if isinstance(v, str) else F.lit(v).cast("long") for v in row)) for row in begins]
    phase = sum(((place >= row).cast("int") for row in first), F.lit(0))
    return numbered.select("doc_id", "text", phase.alias("phase"))


def plan_phases(counts: dict[int, dict[int, int]], capacity: int) -> list[tuple[int, ...]]:
    """The runs of each phase, led by its number, from pieces by phase and length.

    Sequences are numbered on from phase to phase, and runs have at most LONGEST_RUN places.
    """
    planned, sequences = [], 0
    for phase in sorted(counts):
        runs = plan_sequences(counts[phase], capacity)
        for r in runs:
            for i in range(0, r.count, LONGEST_RUN):
                count = min(LONGEST_RUN, r.count - i)
                planned.append((phase, r.length, r.rank + i, count, sequences + r.sequence_id + i, r.offset))
        sequences += max(r.sequence_id + r.count for r in runs)
    return planned


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False, phases: int = 1
) -> DataFrame:
    """Each piece of each document with its place in a sequence of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset), and ``ids`` if asked
    for. A null or empty text is one piece with just END_ID. The pieces of rows that repeat an
    id are packed like others.

    With more than one of ``phases``, ``docs`` is a table stored in training order, and sequences
    by number keep that order from phase to phase. Each phase can end in sequences with room left.
    """
    texts = in_phases(docs, phases) if phases > 1 else docs.select("doc_id", "text", F.lit(0).alias("phase"))
    cut = token_pieces(text_or_empty(), tokenizer_path, capacity, with_ids)
    pieces = stored(
        texts.select("phase", "doc_id", F.posexplode(cut)).select(
            F.col("phase").cast("long").alias("phase"), "doc_id", F.col("pos").alias("piece"), "col.*"
        )
    )
    identity = [F.col(c) for c in ("doc_id", "piece", "ids_crc32")]
    dealt = running.dealt(pieces, F.struct("phase", "length").alias("kind"), identity, F.lit(1))
    cells = running.cell_totals(dealt)
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for r in cells.groupBy("grp.kind.phase", "grp.kind.length").agg(F.sum("total").alias("n")).collect():
        counts[r["phase"]][r["length"]] = r["n"]
    names = ["phase", *Run._fields]
    columns = list(zip(*plan_phases(counts, capacity))) or [()] * len(names)
    planned = docs.sparkSession.createDataFrame(pa.table([pa.array(c, pa.int64()) for c in columns], names))
    n = F.col("n")
    places = planned.select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("n")).select(
        "phase", "length", (F.col("rank") + n).alias("rank"), (F.col("sequence_id") + n).alias("sequence_id"), "offset"
    )
    ranked = running.placed(dealt, cells).select("row", "row.phase", "row.length", F.col("before").alias("rank"))
    kept = [F.col(f"row.{c}") for c in pieces.columns if c != "phase"]
    return ranked.join(places, ["phase", "length", "rank"]).select(*kept, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, (sequence_id, ids), from pieces packed ``with_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
