"""Tests that winnowing finds exactly the same contaminated words as a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from wardlens.llm.hashing import HashedWords

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    docs, items, window: int
) -> dict[int, tuple[int, list[int], list[int]]]:
    """Map each doc_id to its word count, matched word positions and matched benchmark item IDs."""
    items_by_ngram, results = defaultdict(set), {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        ngrams = [
            (start, tuple(words[start : start + size]))
            for size in set(map(len, items_by_ngram))
            for start in range(len(words))
        ]
        hits = [(start, ngram) for start, ngram in ngrams if ngram in items_by_ngram]
        positions = {
            start + offset for start, ngram in hits for offset in range(len(ngram))
        }
        results[doc_id] = (
            len(words),
            sorted(positions),
            sorted({item for _, ngram in hits for item in items_by_ngram[ngram]}),
        )
    return results


def test_fingerprints_are_sparse_and_cover_every_window():
    positions, _ = WinnowingConfig().select(
        HashedWords([generate_text(1, 5000).split()]), 13
    )
    assert (
        positions[0] < 6
        and max(positions[1:] - positions[:-1]) <= 6
        and len(positions) < 5000 / 3
    )


@pytest.mark.parametrize(
    "rule, alphabet",
    [
        (WinnowingConfig(), "ab"),
        (WinnowingConfig(5, 2), "abcd"),
        (WinnowingConfig(3, 3), "abcde"),
    ],
)
def test_matches_brute_force_on_repetitive_text(spread_spark, rule, alphabet):
    rng = random.Random(rule.window)

    def make_text(num_words: int) -> str:
        return " ".join(rng.choices(alphabet, k=num_words))

    items = list(
        enumerate(
            [
                *(make_text(rng.randint(rule.window - 1, 25)) for _ in range(12)),
                "a " * 30,
                "z",
                "y x y",
            ]
        )
    )
    docs = list(
        enumerate(
            [
                *(make_text(rng.randrange(150)) for _ in range(80)),
                "a " * 200,
                "z",
                "q y x y x y z y x",
            ]
        )
    )
    actual = find_contamination(
        make_documents_df(spread_spark, docs),
        make_documents_df(spread_spark, items, BENCHMARK_SCHEMA),
        rule,
    ).collect()

    def get_hit_positions(row) -> list[int]:
        return [position for span in row.spans for position in range(*span)]

    expected = brute_force_contamination(docs, items, rule.window)
    assert {
        row.doc_id: (row.n_words, get_hit_positions(row), row.item_ids)
        for row in actual
    } == expected
    assert all(row.n_hit == len(get_hit_positions(row)) for row in actual)


@pytest.mark.parametrize("session", ["spark", "spread_spark"])
def test_edge_case_rows_are_scored_independently(request, session):
    spark = request.getfixturevalue(session)
    items = [
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE.upper()),
        (None, "Été unnamed"),
        (3, None),
        (4, "?!"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE[4:]),
        (4, f"{PASSAGE} {'x ' * 248}"),
        (5, "clean"),
        (None, "été unnamed"),
    ]
    clean_rows += [(8, f"{generate_text(8, 200_000)} {PASSAGE}")]
    contaminated_rows = [(5, PASSAGE.replace(" ", ",_\n"))] * 2 + [
        (6, f"{'x ' * 247}{PASSAGE}"),
        (None, "Été UNNAMED"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows), "spans"
    )
    benchmark_df = make_documents_df(spark, items, BENCHMARK_SCHEMA)

    result_df = find_contamination(
        docs, with_conflicting_columns(benchmark_df, "doc_id")
    )
    assert to_row_multiset(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "string(item_ids)", "contaminated"
        )
    ) == {
        (1, 0, 0, "[]", False): 1,
        (2, 0, 0, "[]", False): 1,
        (3, 12, 0, "[]", False): 1,
        (4, 261, 13, "[1, 2]", False): 1,
        (5, 1, 0, "[]", False): 1,
        (None, 2, 0, "[]", False): 1,
        (8, 200_013, 13, "[1, 2]", False): 1,
        (5, 13, 13, "[1, 2]", True): 2,
        (6, 260, 13, "[1, 2]", True): 1,
        (None, 2, 2, "[]", True): 1,
    }
    assert to_row_multiset(drop_contaminated(docs, benchmark_df)) == to_row_multiset(
        with_conflicting_columns(make_documents_df(spark, clean_rows), "spans")
    )


def test_handles_empty_documents_or_benchmark(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, PASSAGE)]),
        make_documents_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert result_df.collect() == [(1, 13, 0, [], [], False)]
    assert (
        find_contamination(
            make_documents_df(spark, []),
            make_documents_df(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )


def test_matches_brute_force_on_sample_data(spark, medium_folder):
    docs = (
        queries.table(spark, medium_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = queries.table(spark, medium_folder, "benchmark").collect()
    expected = []
    for doc_id, (num_words, hit_positions, item_ids) in brute_force_contamination(
        docs, items, 13
    ).items():
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                num_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions) and 20 * len(hit_positions) >= num_words,
            )
        )
    assert sorted(
        queries.benchmark_contamination(spark, medium_folder).collect()
    ) == sorted(expected)
    assert any(contaminated for *_, contaminated in expected)


def test_matches_reference_sql_on_sample_data(spark, small_folder):
    result_df = queries.benchmark_contamination(spark, small_folder)
    assert sorted(result_df.collect()) == run_reference_sql(
        "benchmark_contamination", small_folder
    )
