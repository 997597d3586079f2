"""Chat formatting reads back exactly, and the loss mask covers the assistant's texts alone.

All conversations are made up for the tests; some texts look like chat markup on purpose.
"""

import os
import random

import pytest
from tokenizers import Tokenizer

from gapwise.llm import chat, tokens

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR")
needs_tokenizer = pytest.mark.skipif(not TOKENIZER_DIR, reason="TOKENIZER_DIR names no tokenizer files")
PARTS = ["<", "|", "\\", "<|", "|>", "<|end|>", "<\\|turn|>", "<|text|>", "</s>[INST]", "é", "😀", " ", "\n", "word", "<|endoftext|>"]


def _text(rng):
    return "".join(rng.choice(PARTS) for _ in range(rng.randrange(12)))


def test_escaping_is_reversible_and_hides_every_marker():
    rng = random.Random(6)
    for _ in range(3000):
        text = _text(rng)
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text)


@needs_tokenizer
def test_conversations_and_learned_texts_read_back(spark):
    rng = random.Random(9)
    rows = [(i, t, rng.choice(["user", "assistant", "system"]), _text(rng), "x") for i in range(150) for t in range(rng.randrange(1, 6))]
    rows += [(500, 0, "assistant", None, "x"), (501, 1, None, "<|", "x"), (None, 3, "assistant", "no id", "x"),
             (502, 0, "assistant", "same", "x"), (502, 0, "assistant", "same", "x"), (503, 0, "assistant", "long 😀 " * 30_000, "x")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    path = os.path.join(TOKENIZER_DIR, "byte_bpe_50k.tiktoken")
    found = chat.format_conversations(conversations.repartition(5), path).collect()
    expected = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[0] or -1, r[1], r[2] or "", r[3] or "")):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    assert {r.conv_id: chat.read_turns(r.formatted) for r in found} == expected
    for r in found:
        learned = chat.masked_texts(r.formatted, r.token_starts, r.token_ends, r.loss_mask)
        assert learned == [text for role, text in expected[r.conv_id] if role == "assistant" and text]
        assert len(r.token_ids) == len(r.loss_mask)
    digests = {d.conv_id: d for d in chat.conversation_digests(chat.format_conversations(conversations, path)).collect()}
    assert digests[502].n_turns == 2 and digests[502].loss_chars == 8
    assert digests[500].loss_chars == 0
    assert chat.format_conversations(conversations.limit(0), path).count() == 0


@needs_tokenizer
def test_offsets_cover_the_characters_of_every_token():
    markers = (chat.TURN, chat.TEXT, chat.END)
    encoder = tokens.tokenizer(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.tiktoken"), markers)
    reference = Tokenizer.from_file(os.path.join(TOKENIZER_DIR, "byte_bpe_50k.json"))
    reference.add_special_tokens(list(markers))
    rng = random.Random(10)
    for text in ["", "😀é", *(_text(rng) for _ in range(300))]:
        expected = reference.encode(text, add_special_tokens=False)
        ids, starts, ends = encoder.ids_with_offsets(text)
        assert ids.tolist() == expected.ids
        assert list(zip(starts.tolist(), ends.tolist())) == expected.offsets
