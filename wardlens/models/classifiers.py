"""Training and probability prediction for the three candidate models.

The tree and the forest split by Gini impurity, but use MLlib's regression estimators. The variance
of 0/1 labels is exactly half their Gini impurity, so the splits and importances are the same, and a
leaf's mean is its weighted positive rate. The classification estimators would also merge sibling
leaves that predict the same class, losing the difference between a 55% and a 90% risk.

Estimators read the columns ``features``, ``label`` and ``weight``.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from wardlens.functions.bands import clip
from wardlens.models.features import FEATURES, cast_features_to_double
from wardlens.models.forest_scores import predict_with_forest, predict_leaf_index
from wardlens.models.split import SEED
from wardlens.sources.filesystem import Location
from wardlens.sources.literals import literal_value

LOGISTIC = "Logistic Regression"
TREE = "Decision Tree"
FOREST = "Random Forest"


@dataclass(frozen=True)
class CountedTree:
    """A fitted tree and each leaf's weighted positive rate on the full training set, ordered left to right."""

    splits: DecisionTreeRegressionModel
    shares: list[float]

    def save(self, path: str) -> None:
        self.splits.save(f"{path}/splits")
        Location(SparkSession.active(), f"{path}/shares.json").create_text(
            json.dumps(self.shares)
        )

    @classmethod
    def load(cls, path: str) -> "CountedTree":
        rates_json = Location(SparkSession.active(), f"{path}/shares.json").read_text()
        return cls(
            DecisionTreeRegressionModel.load(f"{path}/splits"), json.loads(rates_json)
        )


Classifier = Model | CountedTree


class CandidateModel(ABC):
    """Base class for candidate models. Features are standardized unless ``grows_trees`` is true."""

    model_type: type[Classifier]
    grows_trees: bool

    @abstractmethod
    def estimator(self, num_train_rows: int) -> Estimator:
        """Create the estimator for a training set of the given size."""

    def finish(self, model: Model, weighted_df: DataFrame) -> Classifier:
        """Build the final classifier from the fitted model and the full training set."""
        return model

    @abstractmethod
    def predict(
        self, model: Classifier, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Add the positive-class ``probability`` to a DataFrame with numeric feature columns."""


@dataclass(frozen=True)
class Logistic(CandidateModel):
    """Logistic regression that minimizes the weighted sum of losses plus half the sum of squared coefficients."""

    tolerance: float

    model_type = LogisticRegressionModel
    grows_trees = False

    def estimator(self, num_train_rows: int) -> Estimator:
        """Scale ``regParam``, as MLlib averages the loss over the total weight (the row count for balanced weights)."""
        return LogisticRegression(
            weightCol="weight",
            maxIter=1000,
            tol=self.tolerance,
            regParam=1 / num_train_rows,
            standardization=False,
        )

    def predict(
        self, model: Model, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Score with a column expression, which uses codegen and avoids building vectors.

        ``transform`` would also send the model's training summary to the executors, which fails
        in Spark 4.1 once any job in the session has used an ``Observation``.
        """
        terms = (
            col(name) * weight
            for name, weight in zip(features, model.coefficients.toArray().tolist())
        )
        return df.withColumn(
            "probability", 1 / (1 + exp(-sum(terms, lit(model.intercept))))
        )


@dataclass(frozen=True)
class Tree(CandidateModel):
    """A single decision tree that splits by Gini impurity."""

    max_depth: int

    model_type = CountedTree
    grows_trees = True

    def estimator(self, num_train_rows: int) -> Estimator:
        return DecisionTreeRegressor(
            weightCol="weight", leafCol="leaf", maxDepth=self.max_depth, seed=SEED
        )

    def finish(self, model: Model, weighted_df: DataFrame) -> CountedTree:
        """Recompute leaf probabilities on the full training set, since the splits may be fitted on a sample."""
        positive_rate = F.sum(col("weight") * col("label")) / F.sum("weight")
        leaves = (
            _with_leaf_index(model, weighted_df, FEATURES)
            .groupBy("leaf")
            .agg(positive_rate)
            .collect()
        )
        return CountedTree(
            model, [positive_rate for _, positive_rate in sorted(leaves)]
        )

    def predict(
        self, model: CountedTree, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        positive_rate = literal_value(model.shares, "array<double>")[col("leaf")]
        return _with_leaf_index(model.splits, df, features).withColumn(
            "probability", positive_rate
        )


@dataclass(frozen=True)
class Forest(CandidateModel):
    """A random forest that averages Gini trees, considering three of the nine features at each split."""

    max_depth: int
    trees: int

    model_type = RandomForestRegressionModel
    grows_trees = True

    def estimator(self, num_train_rows: int) -> Estimator:
        """Create the estimator, caching node IDs to avoid traversing the trees from the root at every level."""
        return RandomForestRegressor(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            seed=SEED,
            cacheNodeIds=True,
        )

    def predict(
        self, model: Model, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Add ``probability``, clipped to [0, 1] because rounding can push a pure leaf's value out of range."""
        predictions = df.withColumn(
            "prediction", predict_with_forest(model, cast_features_to_double(features))
        )
        return predictions.withColumn("probability", clip(col("prediction"), 0, 1))


def _with_leaf_index(
    tree: DecisionTreeRegressionModel, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    feature_cols = {
        f"_{name}": column
        for name, column in zip(features, cast_features_to_double(features))
    }
    return (
        df.withColumns(feature_cols)
        .withColumn("leaf", predict_leaf_index(tree, list(map(col, feature_cols))))
        .drop(*feature_cols)
    )


# Order matters: ties in model selection go to the earlier entry.
CANDIDATES: dict[str, CandidateModel] = {
    LOGISTIC: Logistic(tolerance=1e-7),
    TREE: Tree(max_depth=6),
    FOREST: Forest(max_depth=8, trees=200),
}
