"""Check that encoding with the fragment cache matches the tokenizers library's full-text encoding."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import reference_token_ids, generate_text
from wardlens.llm import tokenizing

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1f",
    "\xa0",
    "\u2003",
    "\x85",
    "'",
    "'s",
    "'LL",
    "a",
    "The",
    "7",
    "42",
    ".",
]
EDGE_CASE_FRAGMENTS += [
    "=",
    "\u0338",
    "\u0301",
    "é",
    "Σ",
    "İ",
    "漢",
    "🙂",
    "\0",
    "<|endoftext|>",
]


def encoded(tokenizer_path: str, texts: list) -> list[list[int]]:
    ids, offsets = tokenizing.encode(
        pa.array(["skipped", *texts], pa.binary())[1:], tokenizer_path, end_id=7
    )
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_arbitrary_texts_match_reference_tokenizer(vocabulary, texts):
    expected = [[*reference_token_ids(vocabulary, text), 7] for text in texts]
    assert encoded(tokenizing.get_tokenizer_path(vocabulary), texts) == expected


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_token_ids_are_correct_when_fragment_cache_overflows(
    vocabulary, small_folder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_FRAGMENTS", 3000)
    texts = pq.read_table(f"{small_folder}/documents.parquet")["text"].to_pylist()
    for batch in (texts[start : start + 10] for start in range(0, len(texts), 10)):
        expected = [[*reference_token_ids(vocabulary, text), 7] for text in batch]
        assert encoded(tokenizing.get_tokenizer_path(vocabulary), batch) == expected


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizing.get_tokenizer_path(VOCABULARIES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    texts = ["One, two.\nThree", "", generate_text(1)]
    assert encoded(str(tmp_path / "prefixed.json"), texts) == [
        [*tokenizer.encode(text).ids, 7] for text in texts
    ]


def test_invalid_utf8_bytes_become_replacement_characters():
    # The input is intentionally invalid UTF-8.
    actual = encoded(
        tokenizing.get_tokenizer_path(VOCABULARIES[0]), [b"caf\xe9 au lait"]
    )
    assert actual == [[*reference_token_ids(VOCABULARIES[0], "caf\ufffd au lait"), 7]]
