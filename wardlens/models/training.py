"""Training dataset preparation and model fitting from the cleaned tables."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from wardlens.models import features
from wardlens.models.classifiers import CANDIDATES, CandidateModel
from wardlens.models.risk_model import RiskModel
from wardlens.models.scaling import Scaling
from wardlens.models.split import TEST, TRAIN, stratified_split
from wardlens.models.tree_rows import MAX_FIT_ROWS, tree_rows
from wardlens.operators.lookup import materialize
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.parallel import run_concurrently
from wardlens.plans.hospital import Hospital
from wardlens.sources.scratch import stage


class NoExamples(ValueError):
    """Raised when no stay has all the fields required for training."""


class TrainingDataset:
    """Examples joined once from a snapshot of the tables, with their category codes and train/test split."""

    def __init__(self, hospital: Hospital):
        examples = features.build_examples(hospital)
        self.rows = stage(
            repartition_for_parallelism(
                examples, *features.EXAMPLE_KEY, source=hospital.table("admissions")
            )
        )

    @cached_property
    def codes(self) -> DataFrame:
        return materialize(features.category_codes(self.rows))

    @cached_property
    def split(self) -> DataFrame:
        return self.rows.withColumn("split", stratified_split(self.rows))

    @property
    def train(self) -> DataFrame:
        return self.split.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.split.filter(col("split") == TEST)

    def encoded(self, rows: DataFrame) -> DataFrame:
        return features.encode(rows, self.codes)

    def fit(
        self,
        rows: DataFrame,
        model_names: Collection[str],
        candidates: Mapping[str, CandidateModel] = CANDIDATES,
        max_fit_rows: int = MAX_FIT_ROWS,
    ) -> dict[str, RiskModel]:
        """Fit the scaler on ``rows``, a subset of the examples, then fit the named candidates concurrently.

        The decision tree's splits and the forest are fitted on at most ``max_fit_rows`` rows. The scaler, the
        class weights, the logistic model and the decision tree's leaf probabilities always use all ``rows``.
        """
        spark = rows.sparkSession
        encoded = self.encoded(rows)
        stats_tasks = {
            "counts": partial(label_counts, rows),
            "scaling": partial(Scaling.fit, encoded),
        }
        counts, scaling = run_concurrently(spark, stats_tasks).values()
        row_count = sum(counts.values())

        def fit_candidate(name: str, tree_sample: DataFrame | None) -> RiskModel:
            candidate = candidates[name]
            weighted = with_class_weights(
                encoded if candidate.grows_trees else scaling.apply(encoded), counts
            )
            fitted = candidate.estimator(row_count).fit(
                with_class_weights(tree_sample, counts)
                if candidate.grows_trees
                else weighted
            )
            return RiskModel(
                name, self.codes, scaling, candidate.finish(fitted, weighted)
            )

        needs_tree_sample = any(candidates[name].grows_trees for name in model_names)
        with (
            tree_rows(encoded, row_count, max_fit_rows)
            if needs_tree_sample
            else nullcontext()
        ) as tree_sample:
            return run_concurrently(
                spark,
                {
                    name: partial(fit_candidate, name, tree_sample)
                    for name in model_names
                },
            )


def label_counts(rows: DataFrame) -> dict[int, int]:
    """Count the examples per label."""
    return dict(rows.groupBy("label").count().collect())


def with_class_weights(
    encoded: DataFrame,
    counts: dict[int, int],
    input_cols: Sequence[str] = features.FEATURES,
) -> DataFrame:
    """Return MLlib's ``features`` and ``label`` columns, a balanced class ``weight`` and the ``input_cols``."""
    if not counts:
        raise NoExamples(
            "There are too few stays with an age, a bill and a discharge date to train on."
        )
    mean_count = sum(counts.values()) / len(counts)
    class_weights = create_map(
        *(
            lit(item)
            for label, count in counts.items()
            for item in (label, mean_count / count)
        )
    )
    weight = class_weights[col("label")].alias("weight")
    return features.assemble_features(encoded, input_cols).select(
        "features", "label", weight, *input_cols
    )
