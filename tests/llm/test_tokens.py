"""Token ids and offsets equal those of the reference tokenizer file, very long white space included."""

import os

import pytest
from tokenizers import Tokenizer as Reference

from gapwise.llm import tokens

RUNS = {"spaces": " ", "newlines": "\n", "mixed": " \n\t ", "wide": "　"}


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    return tokens.tokenizer(f"{folder}/byte_bpe_50k.tiktoken"), Reference.from_file(f"{folder}/byte_bpe_50k.json")


@pytest.mark.parametrize("kind", RUNS)
@pytest.mark.parametrize("text", ["{0}", "{0}end", "start{0}", "in the{0}middle", "a{0}{1}b{0}c", "x{0}!\n", "1{0}2 {0}"])
def test_long_white_space(encoders, kind, text):
    run = (RUNS[kind] * 200_000)[:200_000]
    ours, reference = encoders
    text = text.format(run, tokens.END_OF_TEXT)
    assert ours.ids(text).tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("kind", ["spaces", "newlines", "mixed"])
def test_two_million_white_space_characters(encoders, kind):
    ours, reference = encoders
    text = "before" + (RUNS[kind] * 2_000_000)[:2_000_000] + "after"
    expected = reference.encode(text, add_special_tokens=False)
    ids, starts, ends = ours.ids_with_offsets(text)
    assert ids.tolist() == expected.ids
    assert list(zip(starts.tolist(), ends.tolist())) == expected.offsets
