"""Cached encoding equals encoding a whole text at once."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from prepaidlens.llm.token_ids import PieceEncoder, tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
# Made-up fragments with odd spacing, scripts and marks.
PARTS = ["the", "The", "über", "naïve", "ß", "don't", " ", "  ", "\n", "\t", ",", ".", "...", "a,", "İ", "Σας", "é",
         "́", "<|endoftext|>", "123", "4,5", "漢字", "🙂", " ", "\x1c", "|", "THE!!", "ﬁ", "ªº"]


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = tokenizer_path(request.param)
    return PieceEncoder(path, cached=50), Tokenizer.from_file(path)


@settings(max_examples=400, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.one_of(st.text(max_size=40), st.lists(st.sampled_from(PARTS), max_size=14).map("".join),
                 st.lists(st.sampled_from(PARTS), max_size=14).map(" ".join)))
def test_same_ids_as_the_whole_text(pair, text):
    ours, whole = pair
    assert ours.document(text)[:-1].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_null_and_empty_texts_hold_the_end_id_alone(pair):
    assert pair[0].document(None).tolist() == pair[0].document("").tolist() == [2]


def test_other_white_space_does_not_hide_empty_lines(pair):
    """Made-up text with as many words as pieces, though two line breaks touch."""
    ours, whole = pair
    text = "0\xa00\n\n\xa00"
    assert ours.document(text)[:-1].tolist() == whole.encode(text, add_special_tokens=False).ids
