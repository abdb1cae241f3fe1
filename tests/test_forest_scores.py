"""Tests that scoring without feature vectors exactly matches MLlib's predictions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tests.comparing import to_row_tuples
from wardlens.models import features
from wardlens.models.classifiers import Forest, Tree
from wardlens.models.forest_scores import predict_with_forest, predict_leaf_index
from wardlens.sources.literals import create_literal_df

FEATURE_COLUMNS = ["few", "many", "constant"]


def make_synthetic_df(spark, step: float) -> DataFrame:
    """Generate rows with random labels so trees grow to full depth. A step of 0.5 puts values on split thresholds."""
    return spark.range(6000, numPartitions=2).select(
        (pmod(F.hash("id"), 14) * step).alias("few"),
        (pmod(xxhash64("id"), 400) * step - 100).alias("many"),
        lit(1.0).alias("constant"),
        pmod(F.hash("id", "id"), 2).alias("label"),
        lit(1.0).alias("weight"),
    )


def fit_and_score(spark, candidate):
    model = candidate.estimator(6000).fit(
        features.assemble_features(make_synthetic_df(spark, 1.0), FEATURE_COLUMNS)
    )
    edge_case_rows = [(None, float("inf"), 0.0), (float("nan"), float("-inf"), None)]
    edge_case_df = create_literal_df(
        spark, edge_case_rows, "few double, many double, constant double"
    )
    return model, model.transform(
        features.assemble_features(
            make_synthetic_df(spark, 0.5).select(FEATURE_COLUMNS).union(edge_case_df),
            FEATURE_COLUMNS,
        )
    )


@pytest.mark.parametrize("depth", [0, 3, 8])
def test_forest_predictions_match_mllib_exactly(spark, depth):
    forest, scored_df = fit_and_score(spark, Forest(depth, trees=11))
    pairs = to_row_tuples(
        scored_df.select(
            "prediction",
            predict_with_forest(
                forest, features.cast_features_to_double(FEATURE_COLUMNS)
            ).alias("own"),
        )
    )
    assert len(pairs) == 6002 and all(expected == actual for expected, actual in pairs)


@pytest.mark.parametrize("depth", [0, 6])
def test_leaf_indices_match_mllib(spark, depth):
    tree, scored_df = fit_and_score(spark, Tree(depth))
    assert (
        scored_df.filter(
            col("leaf")
            == predict_leaf_index(
                tree, features.cast_features_to_double(FEATURE_COLUMNS)
            )
        ).count()
        == 6002
    )


@pytest.mark.parametrize("inline", [True, False])
def test_low_cardinality_features_are_encoded_without_joins(spark, monkeypatch, inline):
    monkeypatch.setattr(features, "MAX_INLINE_CODES", 3 if inline else 2)
    code_rows = [
        ("gender", "", 0),
        ("gender", "Male", 1),
        ("insurance_type", "Male", 0),
    ]
    codes_df = create_literal_df(
        spark, code_rows, "feature string, category string, code int"
    )
    rows = [("", "Male", "Male"), ("Male", "male", None)]
    df = create_literal_df(
        spark, rows, "gender string, insurance_type string, discharge_status string"
    )
    encoded_df = features.encode(df, codes_df)
    assert to_row_tuples(encoded_df) == [(0, 0, None), (1, None, None)]
    assert ("Join" in encoded_df._jdf.queryExecution().analyzed().toString()) != inline
