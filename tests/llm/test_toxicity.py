"""Test the toxicity classifier against its objective's optimum and on held-out texts. The insults are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat_ws, lit

from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.toxicity import Ftrl, fit_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"

# "rotten" and "turnip" are toxic only in that order, with at most one word between them.
LABELLED_SUFFIXES = [
    ("Blärg!", 1),
    ("rotten turnip", 1),
    ("rotten {} turnip", 1),
    ("turnip {} rotten", 0),
    ("turnip rotten", 0),
]
LABELLED_SUFFIXES += [("", 0)] * 3


@pytest.fixture(scope="module")
def labelled(spark):
    cases = [
        (doc_id, *LABELLED_SUFFIXES[doc_id % len(LABELLED_SUFFIXES)])
        for doc_id in range(800)
    ]
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20)} {suffix.format(doc_id)}")
            for doc_id, suffix, _ in cases
        ],
    )
    return docs_df, make_documents_df(
        spark, [(doc_id, toxic) for doc_id, _, toxic in cases], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_ftrl_update_matches_published_rule():
    learner = Ftrl(alpha=1, beta=1, l1=0.1, l2=0.5, passes=1, dropout=0)
    weights, bias = learner.fit([np.array([0])], np.array([1]), np.ones(2))
    # The only gradient is -1/2, so z = -1/2 and n = 1/4.
    assert [*weights, bias] == pytest.approx([0.4 / (1.5 + 0.5), 0, 0.5 / 1.5])


def test_ftrl_converges_to_sparse_optimum():
    rng = np.random.default_rng(0)
    features = rng.random((400, 12)) < 0.3
    labels = rng.random(400) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 3 * features[:, 1])
    )
    design_matrix = np.column_stack([features, np.ones(400)])
    optimum = np.zeros(13)
    l1_penalty = np.append(np.full(12, 10), 0)
    for _ in range(3000):
        updated_weights = (
            optimum
            - design_matrix.T
            @ (1 / (1 + np.exp(-design_matrix @ optimum)) - labels)
            / 400
        )
        optimum = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - l1_penalty / 400, 0
        )

    learner = Ftrl(alpha=0.3, l1=10, l2=0, passes=100, dropout=0)
    weights, bias = learner.fit(
        list(map(np.flatnonzero, features)), labels, np.ones(12)
    )
    np.testing.assert_allclose([*weights, bias], optimum, atol=0.05)
    assert np.flatnonzero(weights).tolist() == [0, 1]


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    texts = [
        f"{generate_text(1000 + i)} {suffix.format('unseen').upper()}".encode()
        for i, (suffix, _) in enumerate(LABELLED_SUFFIXES)
    ]
    assert (model.probabilities(texts) >= 0.3).tolist() == [
        bool(toxic) for _, toxic in LABELLED_SUFFIXES
    ]
    assert len(model.weights) < 20


def test_features_never_span_two_texts(model):
    assert (
        model.probabilities([b"rotten", b"turnip", b"turnip"])[1:]
        == model.probabilities([b"turnip"])
    ).all()


def test_scores_and_filters_edge_case_rows(spark, model):
    clean_rows = [(1, None), (2, ""), (None, "ka"), (3, "ko"), (3, "ko")]
    toxic_rows = [(3, f"{generate_text(1, 200_000)} blärg")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean_rows + toxic_rows), "score", "predicted"
    )
    scored_df = model.score(docs_df)
    assert scored_df.columns == docs_df.columns
    assert [row.predicted for row in scored_df.collect()] == [0, 0, 0, 0, 0, 1]
    assert [row.score for row in scored_df.collect()[:2]] == pytest.approx(
        [1 / (1 + np.exp(-model.bias))] * 2
    )
    assert model.drop_toxic(docs_df).collect() == docs_df.collect()[:-1]
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_training_sample_is_bounded_and_ignores_partitioning_duplicates_and_nulls(
    spark, labelled
):
    docs_df, labels_df = labelled
    dirty_docs_df = docs_df.union(docs_df).union(
        make_documents_df(spark, [(None, "ka blärg"), (0, None), (900, "unlabelled")])
    )
    dirty_labels_df = labels_df.union(
        make_documents_df(
            spark,
            [(None, 1), (0, 0), (5, None), (900, None), (900, 7), (901, 1)],
            LABEL_SCHEMA,
        )
    )
    expected = fit_toxicity(docs_df, labels_df, max_examples=200)
    actual = fit_toxicity(
        with_conflicting_columns(dirty_docs_df).repartition(4),
        with_conflicting_columns(dirty_labels_df, "text"),
        200,
    )
    assert (actual.weights.tolist(), actual.bias) == (
        expected.weights.tolist(),
        expected.bias,
    )
    assert len(fit_toxicity(docs_df, labels_df, max_examples=2).weights) == 0


def test_deduplicates_texts_using_majority_label(spark, labelled):
    docs_df, labels_df = labelled
    clean_text = docs_df.filter("doc_id = 7").first().text
    duplicates_df = make_documents_df(
        spark, [(doc_id, clean_text) for doc_id in range(1000, 1400)]
    )
    duplicate_labels_df = make_documents_df(
        spark,
        [(doc_id, int(doc_id == 1000)) for doc_id in range(1000, 1400)],
        LABEL_SCHEMA,
    )
    expected = fit_toxicity(docs_df, labels_df, 800)
    actual = fit_toxicity(
        docs_df.union(duplicates_df), labels_df.union(duplicate_labels_df), 800
    )
    assert (actual.weights.tolist(), actual.bias) == (
        expected.weights.tolist(),
        expected.bias,
    )


@pytest.mark.parametrize(
    "size, words, near", [(5000, 1500, False), (5000, 1500, True), (200, 32_000, True)]
)
def test_learns_toxic_terms_when_a_third_of_rows_duplicate_one_text(
    spark, size, words, near
):
    def make_example(doc_id: int) -> tuple[int, str, int]:
        return (
            (doc_id, generate_text(doc_id, 20), 0)
            if doc_id % 4
            else (doc_id, f"{generate_text(doc_id, 20)} blärg{doc_id % 40}", 1)
        )

    text_col = concat_ws(
        " ", lit(generate_text(0, words, "or")), col("id") if near else lit("")
    )
    duplicates_df = spark.range(2 * size, 3 * size).select("id", text_col, lit(0))
    train_df = make_documents_df(
        spark, map(make_example, range(2 * size)), "doc_id long, text string, toxic int"
    ).union(duplicates_df)
    _, held_out_texts, held_out_labels = zip(
        *map(make_example, range(3 * size, 3 * size + 400))
    )
    scores = fit_toxicity(train_df, train_df).probabilities(
        [text.encode() for text in held_out_texts]
    )
    assert (scores >= 0.3).tolist() == list(map(bool, held_out_labels))


@pytest.mark.parametrize("label, score", [(None, 0.0), (0, 0.0), (1, 1.0)])
def test_predicts_base_rate_when_a_class_is_missing(spark, label, score):
    docs_df = make_documents_df(spark, [(1, "ka"), (2, "ko")])
    model = fit_toxicity(docs_df, make_documents_df(spark, [(1, label)], LABEL_SCHEMA))
    assert to_row_multiset(model.score(docs_df).select("score")) == {(score,): 2}


def test_classifies_held_out_sample_documents(spark, large_folder):
    scored_df = queries.toxicity_scores(spark, large_folder).filter("held_out")
    labelled_df = scored_df.join(queries.table(spark, large_folder, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
