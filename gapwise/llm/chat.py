"""Conversations as training text with a loss mask over the assistant's tokens.

A conversation is rendered once and encoded once. The tokenizer reports which characters each
token covers, and the tokens of a turn are found by binary search for the turn's span.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.llm.tokens import tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, ``<\|``, ``<\\|``, ..., so that no marker can occur."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation, and the span of each learned text in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = [turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens overlap a span; tokens and spans are sorted."""
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        mask[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")] = True
    return mask


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the mask, one for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return [unescape(formatted[starts[a] : ends[b - 1]]) for a, b in zip(edges[::2], edges[1::2])]


_FORMATTED = (
    "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, "
    "loss_mask array<boolean>"
)


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per conversation: its rendered text, tokens, their character spans and loss mask.

    ``conversations`` has a row for each turn: (conv_id, turn, role, text). A null role or text is
    empty; repeated turns stay, ordered by role and text; rows without a ``conv_id`` are one
    conversation. Rows reach a task sorted, which holds one conversation at a time.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
        ("token_starts", pa.list_(pa.int32())), ("token_ends", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_())),
    ])

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path, (TURN, TEXT, END)).ids_with_offsets
        for conv_id, rows in groupby(turns(batches), key=lambda row: row[0]):
            text, spans = render([(role, said) for _, role, said in rows])
            ids, starts, ends = encode(text)
            row = [conv_id, text, ids, starts, ends, loss_mask(starts, ends, spans)]
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    return (
        conversations.select("conv_id", "turn", empty("role"), empty("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(formatted, _FORMATTED)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, their digest, and the text under the loss mask.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    """
    kind = pa.struct([
        ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def digested(texts: pa.Array, starts: pa.Array, ends: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, *tokens in zip(texts, starts, ends, masks):
            text = text.as_py()
            turns = read_turns(text)
            learned = "".join(masked_texts(text, *(x.values.to_numpy(zero_copy_only=False) for x in tokens)))
            rows.append({
                "n_turns": len(turns),
                "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                "loss_chars": len(learned),
                "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                "formatted_chars": len(text),
            })
        return pa.array(rows, kind)

    read = F.arrow_udf(
        digested,
        "struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, formatted_chars: bigint>",
    )("formatted", "token_starts", "token_ends", "loss_mask")
    return formatted.select("conv_id", read.alias("read")).select("conv_id", "read.*")
