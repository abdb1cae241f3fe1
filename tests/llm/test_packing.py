"""Tests that vector best-fit packing respects capacity limits, preserves all tokens and packs efficiently."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    unpack_token_ids,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm import packing, queries
from wardlens.llm.packing import DOT_PRODUCT, RESIDUAL_NORM, Capacity, best_fit
from wardlens.llm.tokenizing import get_tokenizer_path

VOCABULARY = queries.PACKING_VOCABULARY
CHUNK_SCHEMA = "doc_id long, piece int, length long"


def skewed_lengths(longest: int) -> np.ndarray:
    return (
        np.random.default_rng(1).lognormal(4.5, 0.9, 3000).astype(int).clip(1, longest)
    )


def assert_within_capacity(packed_pdf: pd.DataFrame, capacity: Capacity) -> None:
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"]).assign(
        pieces=1, attention=lambda pdf: pdf.length**2
    )
    sequences = packed_pdf.groupby("sequence_id")
    assert (sequences[["length", "pieces", "attention"]].sum() <= capacity.vector).all(
        axis=None
    )
    assert (sequences.length.cumsum() - packed_pdf.length == packed_pdf.offset).all()


def test_residual_norm_selects_best_fit_over_first_fit():
    sequences, offsets = best_fit(
        np.array([7, 4, 4, 2, 3]), Capacity(10), RESIDUAL_NORM
    )
    assert (sequences.tolist(), offsets.tolist()) == ([0, 1, 1, 1, 0], [0, 0, 4, 8, 7])


def test_dot_product_mixes_long_and_short_chunks():
    lengths = np.array([5, 5, 2, 2, 2, 2])
    capacity = Capacity(10, pieces=3)
    assert best_fit(lengths, capacity, RESIDUAL_NORM)[0].tolist() == [0, 0, 1, 1, 1, 2]
    assert best_fit(lengths, capacity, DOT_PRODUCT)[0].tolist() == [0, 1, 0, 1, 0, 1]


def test_exceeding_any_capacity_limit_starts_new_sequence():
    assert best_fit(np.array([1] * 5), Capacity(10, pieces=2))[0].tolist() == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert best_fit(np.array([6, 4, 3, 1]), Capacity(10, attention=46))[0].tolist() == [
        0,
        1,
        0,
        0,
    ]
    with pytest.raises(ValueError, match="from 1 to 6 tokens"):
        best_fit(np.array([7]), Capacity(10, attention=46))


@pytest.mark.parametrize("rule", packing.RULES)
def test_each_rule_respects_all_three_capacity_limits(rule):
    lengths = np.sort(skewed_lengths(300))[::-1]
    capacity = Capacity(512, 6, 300**2)
    sequences, offsets = best_fit(lengths, capacity, rule)
    assert_within_capacity(
        pd.DataFrame({"length": lengths, "sequence_id": sequences, "offset": offsets}),
        capacity,
    )
    # A 300-token chunk uses the entire attention budget, so it needs its own sequence.
    assert sequences.max() < 1.16 * (
        (lengths == 300).sum() + lengths[lengths < 300].sum() / 512
    )


@pytest.mark.parametrize(
    "capacity, longest", [(Capacity(512), 512), (Capacity(512, 4, 300**2), 200)]
)
def test_pooled_packing_is_near_lower_bound_for_any_binding_constraint(
    spark, capacity, longest
):
    lengths = skewed_lengths(longest)
    chunks_df = make_documents_df(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())],
        CHUNK_SCHEMA,
    )
    packed_pdf = packing.pack_chunks(chunks_df, capacity, pool_pieces=1500).toPandas()
    assert_within_capacity(packed_pdf, capacity)
    lower_bounds = (
        np.array([lengths.sum(), len(lengths), lengths @ lengths]) / capacity.vector
    )
    assert packed_pdf.sequence_id.nunique() <= 1.005 * lower_bounds.max()


def test_sequences_preserve_tokens_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(5, 20_000)),
    ]
    rows += [(6, generate_text(6))] * 2
    capacity = Capacity(64, pieces=4)
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    chunks_df = packing.chunk_documents(
        docs, get_tokenizer_path(VOCABULARY), 1, capacity
    )
    packed_df = packing.pack_chunks(
        with_conflicting_columns(chunks_df, "offset", "sequence_id"),
        capacity,
        pool_pieces=100,
    )
    assert_within_capacity(packed_df.toPandas(), capacity)
    assert packed_df.columns == [
        *with_conflicting_columns(chunks_df).columns,
        "sequence_id",
        "offset",
    ]

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in packing.assemble_sequences(packed_df).collect()
    }
    actual_chunks = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(VOCABULARY, text), 1]) for doc_id, text in rows
    ]
    expected_chunks = (
        (doc_id, start // 64, start, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert actual_chunks == Counter(expected_chunks)


def test_heavily_duplicated_row_does_not_skew_pools(spread_spark):
    chunks_df = make_documents_df(spread_spark, [(1, 0, 5)] * 1000, CHUNK_SCHEMA)
    packed_pdf = packing.pack_chunks(
        chunks_df, Capacity(10), pool_pieces=100
    ).toPandas()
    assert (
        len(packed_pdf) == 1000
        and (packed_pdf.sequence_id // 2**24).value_counts().max() < 150
    )


def test_packing_is_independent_of_input_partitioning(spark):
    chunks_df = make_documents_df(
        spark, [(doc_id, 0, doc_id % 9 + 1) for doc_id in range(300)], CHUNK_SCHEMA
    )
    baseline_df, repartitioned_df = (
        packing.pack_chunks(df, Capacity(16), pool_pieces=80)
        for df in (chunks_df, chunks_df.repartition(5))
    )
    assert to_row_multiset(baseline_df) == to_row_multiset(repartitioned_df)


def test_empty_input_produces_no_sequences(spark):
    packed_df = packing.pack_chunks(
        packing.chunk_documents(
            make_documents_df(spark, []), get_tokenizer_path(VOCABULARY), 1
        )
    )
    assert packing.assemble_sequences(packed_df).collect() == []


def test_sample_documents_pack_into_near_minimum_sequence_count(spark, small_folder):
    packed_pdf = queries.packed_sequences(spark, small_folder).toPandas()
    expected = []
    for doc in (
        queries.table(spark, small_folder, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*reference_token_ids(VOCABULARY, doc.text), 1], "<u4")
        for chunk_index, chunk_tokens in enumerate(
            np.split(ids, range(4096, len(ids), 4096))
        ):
            expected.append(
                [
                    doc.doc_id,
                    chunk_index,
                    chunk_index * 4096,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens),
                ]
            )
    assert (
        sorted(
            packed_pdf[
                ["doc_id", "piece", "start", "length", "ids_crc32"]
            ].values.tolist()
        )
        == expected
    )
    assert_within_capacity(packed_pdf, Capacity())
    assert (
        packed_pdf.sequence_id.nunique()
        <= math.ceil(packed_pdf.length.sum() / 4096) + 1
    )
