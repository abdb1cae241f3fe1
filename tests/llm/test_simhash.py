"""Check SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    generate_text,
    reference_components,
    with_conflicting_columns,
)
from wardlens.llm import queries, simhash

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or (
        [words] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) & ALL_BITS).bit_count() <= max_distance
    ]


def test_fingerprint_is_bitwise_majority_of_shingle_hashes():
    texts = [
        "",
        " \t\n",
        "One",
        "one TWO three",
        "a b c d e",
        "a\x0bb\x0cc\xa0d É",
        "x " * 900,
        generate_text(1, 200_000),
    ]
    actual = simhash.fingerprints([text.encode() for text in texts]).to_pylist()
    assert [fingerprint & ALL_BITS for fingerprint in actual] == [
        reference_fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("distance, tile_side", [(1, 4096), (4, 4096), (4, 3), (7, 10)])
def test_spanning_edges_match_brute_force_components(spread_spark, distance, tile_side):
    rng = random.Random(distance)
    fingerprints = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(6))]
    while len(fingerprints) < 400:
        # Most mutations leave the high bits unchanged, which skews one segment's signatures.
        flipped_bits = rng.sample(
            range(rng.choice([40, 40, 64])),
            rng.choice([distance, distance, distance + 1]),
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = (
        np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    )

    fingerprints_df = make_documents_df(
        spread_spark, zip(signed_fingerprints), "fingerprint long"
    )
    edges = simhash.find_spanning_edges(fingerprints_df, distance, tile_side).collect()
    assert reference_components(signed_fingerprints, edges) == reference_components(
        signed_fingerprints, brute_force_close_pairs(signed_fingerprints, distance)
    )


def test_edge_count_is_linear_for_dense_component(spark):
    fingerprints = [(1 << i | 1 << j,) for i, j in combinations(range(63), 2)]
    assert (
        simhash.find_spanning_edges(
            make_documents_df(spark, fingerprints, "fingerprint long")
        ).count()
        == len(fingerprints) - 1
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    long_text = generate_text(1, 3000)
    near_duplicates = [
        (9, long_text),
        (4, long_text.upper()),
        (12, f"{long_text} ending"),
        (None, long_text),
    ]
    blank_rows = [(21, None), (20, ""), (22, " \n")]
    return (
        near_duplicates
        + blank_rows
        + [(30, generate_text(2))] * 40
        + [
            (30, generate_text(3)),
            (None, generate_text(4)),
            (None, generate_text(4)),
            (40, generate_text(5)),
        ]
    )


def test_assigns_components_to_edge_case_rows(spread_spark, odd_rows):
    components_df = simhash.near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(spread_spark, odd_rows), "component_id"
        )
    )
    expected = {(doc_id, 4, 4): 1 for doc_id in (9, 4, 12, None)} | {
        (doc_id, 20, 3): 1 for doc_id in (20, 21, 22)
    }
    expected |= {(30, 30, 40): 40, (30, 30, 1): 1, (None, None, 2): 2, (40, 40, 1): 1}
    assert to_row_multiset(components_df.drop("fingerprint")) == expected


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_deduplication_keeps_one_row_per_component(request, session, odd_rows):
    spark = request.getfixturevalue(session)
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, odd_rows))
    )
    expected = [
        odd_rows[1],
        (20, ""),
        (30, generate_text(2)),
        (30, generate_text(3)),
        (None, generate_text(4)),
        (40, generate_text(5)),
    ]
    assert to_row_multiset(deduplicated_df) == to_row_multiset(
        with_conflicting_columns(make_documents_df(spark, expected))
    )


def test_empty_input_returns_no_components(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, medium_folder):
    docs = queries.table(spark, medium_folder, "documents").collect()
    fingerprints = {doc.doc_id: reference_fingerprint(doc.text) for doc in docs}
    edges = [
        (src, dst)
        for src, dst in combinations(fingerprints, 2)
        if (fingerprints[src] ^ fingerprints[dst]).bit_count() <= 4
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]
    components_df = queries.simhash_components(spark, medium_folder).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert edges and sorted(components_df.collect()) == sorted(expected)
