"""Tests for Kneser-Ney models against a recursive reference, and for language identification on held-out text."""

import random
import string
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm import kneser_ney, queries
from wardlens.llm.kneser_ney import Grams
from wardlens.llm.language_id import fit_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_TEXT = f"  {generate_text(1, 150, 'zu')} {generate_text(2, 30, 'or')} 𐌰𐌱"
TRIGRAM_COUNTS = Counter(
    TRAINING_TEXT[i : i + 3] for i in range(len(TRAINING_TEXT) - 2)
)


def reference_probability(ngram: str) -> float:
    if not ngram:
        return 1 / kneser_ney.ALPHABET_SIZE
    counts = (
        TRIGRAM_COUNTS
        if len(ngram) == 3
        else Counter(
            observed[1:]
            for observed in {trigram[2 - len(ngram) :] for trigram in TRIGRAM_COUNTS}
        )
    )
    count_of_counts = Counter(counts.values())
    discount = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    lower_order_prob = reference_probability(ngram[1:])
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def fit_trigram_model(spark, max_grams: int) -> kneser_ney.CharacterModel:
    counts_df = make_documents_df(
        spark,
        [(0, *entry) for entry in TRIGRAM_COUNTS.items()],
        "model int, gram string, count long",
    )
    return kneser_ney.estimate_models(counts_df, 3, max_grams)[0]


@pytest.fixture(scope="module")
def identifier(spread_spark):
    rows = [
        (i, generate_text(i, 10 + i % 70, lang), lang)
        for lang in SYLLABLES
        for i in range(200)
    ]
    rows += [
        (None, None, "ka"),
        (1, "", "or"),
        (2, "12 34", "digits"),
        (3, "qqq www", None),
        *[rows[0]] * 100,
    ]
    return fit_languages(
        with_conflicting_columns(make_documents_df(spread_spark, rows, LABELLED_SCHEMA))
    )


@pytest.mark.parametrize("step", [kneser_ney.CHARACTERS_PER_STEP, 7])
def test_cross_entropies_match_recursive_reference(spark, monkeypatch, step):
    monkeypatch.setattr(kneser_ney, "CHARACTERS_PER_STEP", step)
    texts = [generate_text(3, 8, "zu"), generate_text(4, 8, "or"), "x", "𐌰𐌱 zuq"]
    expected_bits = [
        [
            -np.log2(reference_probability(f"  {text}"[i : i + 3]))
            for i in range(len(text))
        ]
        for text in texts
    ]
    actual = kneser_ney.cross_entropies([fit_trigram_model(spark, 10**6)], texts, 3)[0]
    np.testing.assert_allclose(actual, list(map(np.mean, expected_bits)), rtol=1e-12)


@pytest.mark.parametrize("max_grams", [10**6, 60])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_grams):
    model = fit_trigram_model(spark, max_grams)
    seen_chars = sorted(set(TRAINING_TEXT))
    assert (
        len(model.shares.hashes) <= max_grams
        and (np.diff(model.shares.hashes.astype(object)) > 0).all()
    )
    for context in ("zu", " b", "qq", "qé"):
        ngrams = Grams([context + char for char in (*seen_chars, "?")], 3)
        *seen_probs, unseen_prob = model.probabilities(ngrams)[ngrams.which]
        assert sum(seen_probs) + unseen_prob * (
            kneser_ney.ALPHABET_SIZE - len(seen_chars)
        ) == pytest.approx(1)


def test_rare_languages_do_not_affect_model_of_dominant_language(spark):
    # Use random letters to get many distinct n-grams.
    dominant_rows = [
        (
            0,
            "".join(random.Random(1).choices(string.ascii_lowercase, k=20_000)),
            "large",
        )
    ]
    rare_rows = [(i, "x", f"stray {i}") for i in range(1, 400)]
    expected_model, actual_model = (
        fit_languages(make_documents_df(spark, rows, LABELLED_SCHEMA)).models[0]
        for rows in (dominant_rows, dominant_rows + rare_rows)
    )
    np.testing.assert_array_equal(
        actual_model.shares.hashes, expected_model.shares.hashes
    )
    np.testing.assert_allclose(actual_model.shares.values, expected_model.shares.values)


def test_unused_ngram_budget_is_reallocated_to_dominant_languages(spark):
    rows = [
        (i, generate_text(i, 40, lang), lang) for lang in SYLLABLES for i in range(50)
    ]
    docs = make_documents_df(
        spark, rows + [(i, "x", f"stray {i}") for i in range(20)], LABELLED_SCHEMA
    )

    def get_model_sizes(max_grams: int | None) -> Counter:
        fitted = fit_languages(docs, max_grams=max_grams)
        return Counter(
            {
                name: len(model.shares.hashes)
                for name, model in zip(fitted.languages, fitted.models)
            }
        )

    full_sizes = get_model_sizes(10**9)
    assert get_model_sizes(full_sizes.total()) == full_sizes == get_model_sizes(None)
    budget = full_sizes.total() // 2
    pruned_sizes = get_model_sizes(budget)
    assert 0.8 * budget < pruned_sizes.total() <= budget and set(
        full_sizes - pruned_sizes
    ) <= set(SYLLABLES)


def test_identifies_and_accepts_unseen_text_in_known_languages(spark, identifier):
    rows = [
        (i, generate_text(i, 3 + i % 200, lang).title(), lang)
        for lang in SYLLABLES
        for i in range(1000, 1300)
    ]
    predictions = identifier.identify(
        make_documents_df(spark, rows, LABELLED_SCHEMA)
    ).toPandas()
    assert identifier.languages == list(SYLLABLES)
    assert (
        (predictions.lang_pred == predictions.lang).all()
        and not predictions.rejected.any()
        and predictions.score.between(0.9, 1).all()
    )


def test_rejects_noise_and_unknown_languages(spark, identifier):
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=300))
    texts = [
        noise,
        "Съешь ещё этих мягких булок",
        "This sentence is written in a language that was never learnt.",
    ]
    for row in identifier.identify(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        assert row.rejected and row.lang_pred in SYLLABLES and 0 <= row.score < 0.5


def test_identifies_and_filters_edge_case_rows(spark, identifier):
    rows_without_letters = [(1, None), (2, ""), (3, "12 + 3 = 15 \u0301")]
    mixed_language_text = (
        f"{generate_text(1, 50_000, 'ka')} {generate_text(1, 150_000, 'or')}"
    )
    rows_with_letters = [
        (None, generate_text(5, 200_000)),
        (4, generate_text(6, lang="zu")),
        (4, generate_text(6, lang="zu")),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows_without_letters + rows_with_letters),
        "score",
        "rejected",
    )
    predictions = identifier.identify(docs).collect()
    for row in predictions[:3]:
        assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
            "und",
            0,
            None,
            True,
        )
    assert [row.lang_pred for row in predictions[3:]] == ["ka", "zu", "zu"]
    assert (
        identifier.identify(make_documents_df(spark, [(5, mixed_language_text)]))
        .first()
        .lang_pred
        == "or"
    )
    assert identifier.drop_rejected(docs).collect() == docs.collect()[3:]
    assert identifier.identify(make_documents_df(spark, [])).collect() == []


def test_accepts_any_text_with_letters_when_training_data_is_insufficient(spark):
    docs = make_documents_df(
        spark,
        [(1, "ka", None), (2, "quite different", None), (3, "7", None)],
        LABELLED_SCHEMA,
    )
    for training_rows, lang in (([(1, generate_text(1), "ka")], "ka"), ([], "und")):
        predictions_df = (
            fit_languages(make_documents_df(spark, training_rows, LABELLED_SCHEMA))
            .identify(docs)
            .select("lang_pred", "rejected")
        )
        assert predictions_df.collect() == [(lang, False), (lang, False), ("und", True)]


def test_accuracy_on_held_out_sample_documents(spark, medium_folder):
    predictions_df = queries.document_languages(spark, medium_folder).where("held_out")
    evaluation_df = predictions_df.join(
        queries.table(spark, medium_folder, "documents"), "doc_id"
    )
    num_correct, num_rejected, total = evaluation_df.selectExpr(
        "count_if(lang = lang_pred)", "count_if(rejected)", "count(*)"
    ).first()
    assert total > 150 and num_correct >= 0.99 * total and num_rejected <= 0.005 * total
