"""Round-trip tests for Simple-8b encoding and the token files built on it."""

import mmap
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm import queries, simple8b
from wardlens.llm.token_files import TokenFile, read_token_files, write_token_files
from wardlens.llm.tokenizing import get_tokenizer_path

VOCABULARY = queries.STORAGE_VOCABULARY


def test_encoded_words_match_published_layout():
    packed = simple8b.encode(
        np.array([0] * 240 + [9000, 1, 2, 3] + [2**32 - 1], np.uint32)
    )
    assert packed.words.tolist() == [
        0,
        12 << 60 | 4 << 45 | 3 << 30 | 2 << 15 | 9001,
        15 << 60 | 2**32,
    ]


def test_packs_ids_into_words_greedily():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 2 ** np.repeat(rng.integers(0, 22, 25), 40), dtype=np.uint32)
    expected, remaining = [], (ids + 1).tolist()
    while remaining:
        layouts = enumerate(zip(simple8b.SLOTS.tolist(), simple8b.WIDTHS.tolist()))
        valid_selectors = (
            selector
            for selector, (slots, bits) in layouts
            if slots <= len(remaining) and max(remaining[:slots]) < max(2**bits, 2)
        )
        expected.append(next(valid_selectors))
        remaining = remaining[simple8b.SLOTS[expected[-1]] :]
    assert (simple8b.encode(ids).words >> 60).tolist() == expected


def test_escapes_outlier_ids_to_keep_bit_width_small():
    ids = np.full(2 * simple8b.BLOCK_IDS, 5, np.uint32)
    ids[[3, 700, 1500]] = [50_000, 2**32 - 1, 9]
    packed = simple8b.encode(ids)
    assert packed.escapes.tolist() == [
        50_000,
        2**32 - 1,
        9,
    ] and packed.escape_offsets.tolist() == [0, 2, 3]
    assert packed.word_offsets.tolist() == [0, 52, 104]
    assert packed.decode(1499, 1502).tolist() == [5, 9, 5]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 32), st.integers(0, 900) | st.integers(0, 3)),
        max_size=12,
    ),
    st.data(),
)
def test_arbitrary_id_ranges_round_trip(runs, data):
    rng = np.random.default_rng(len(runs))
    ids = np.concatenate(
        [
            np.empty(0, np.uint32),
            *(rng.integers(0, 2**bits, n, np.uint32) for bits, n in runs),
        ]
    )
    packed = simple8b.encode(ids, ids_per_step=2 * simple8b.BLOCK_IDS)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(packed.decode(0, len(ids)), ids)
    assert np.array_equal(packed.decode(start, stop), ids[start:stop])


def test_edge_case_documents_round_trip_in_order_across_files(spread_spark, tmp_path):
    rows = [(doc_id * 7 % 61 - 9, generate_text(doc_id)) for doc_id in range(61)] + [
        (5, "again")
    ] * 30
    rows += [
        (None, "no id"),
        (70, None),
        (71, ""),
        (72, generate_text(1, 150_000)),
        (73, "x" * 5000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spread_spark, rows))
    write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(VOCABULARY), 2, file_tokens=500
    )
    (tmp_path / "tokens-0000001-000000-lost.s8b").write_bytes(
        b"made up: what a lost executor left behind"
    )

    actual = read_token_files(spread_spark, str(tmp_path)).orderBy("start").collect()
    assert len(list(tmp_path.glob("*.s8b"))) > 10
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = Counter(
        (doc_id, *reference_token_ids(VOCABULARY, text), 2) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in actual) == expected
    )


def test_reads_single_document_from_memory_mapped_file(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(9)]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(VOCABULARY), 2
    )
    with next(tmp_path.glob("*.s8b")).open("rb") as stream:
        token_file = TokenFile(mmap.mmap(stream.fileno(), 0, access=mmap.ACCESS_READ))
    assert token_file.doc_ids.to_pylist() == list(range(9))
    assert token_file.document(6).tolist() == [
        *reference_token_ids(VOCABULARY, rows[6][1]),
        2,
    ]
    with pytest.raises(ValueError, match="no token file"):
        TokenFile(b"something else")


def test_empty_corpus_round_trips_and_rejects_overwrite(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(VOCABULARY), 2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, [(1, "a")]),
            str(tmp_path),
            get_tokenizer_path(VOCABULARY),
            2,
        )


def test_sample_documents_are_stored_losslessly(spark, small_folder):
    expected, offset = [], 0
    for doc in (
        queries.table(spark, small_folder, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*reference_token_ids(VOCABULARY, doc.text), 2], "<u4")
        expected.append((doc.doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(queries.stored_token_ids(spark, small_folder).collect()) == expected
