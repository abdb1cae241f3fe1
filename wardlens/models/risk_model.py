"""A fitted classifier bundled with the preprocessing needed to score new rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, when

from wardlens.models.classifiers import CANDIDATES, Classifier
from wardlens.models.features import encode
from wardlens.models.scaling import Scaling
from wardlens.operators.lookup import materialize
from wardlens.parallel import run_concurrently
from wardlens.sources.releases import Release

HIGH_RISK_THRESHOLD = 0.5


def is_high_risk() -> Column:
    """Flag probabilities at or above the threshold. MLlib's own prediction would be negative at exactly 0.5."""
    return (col("probability") >= HIGH_RISK_THRESHOLD).alias("high_risk")


@dataclass(frozen=True)
class RiskModel:
    """A readmission risk model. ``name`` is its key in CANDIDATES, and ``scaling`` also defines the feature order."""

    name: str
    codes: DataFrame
    scaling: Scaling
    classifier: Classifier

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the raw, unencoded feature columns with the ``probability`` of readmission.

        The probability is null for rows with a missing feature or a category unseen in training.
        """
        candidate = CANDIDATES[self.name]
        features = self.scaling.features
        encoded = encode(df, self.codes)
        inputs = encoded if candidate.grows_trees else self.scaling.apply(encoded)
        scored = candidate.predict(self.classifier, inputs, features)
        has_null_feature = greatest(*map(isnull, features))
        passthrough_cols = [name for name in df.columns if name not in features]
        return scored.select(
            *passthrough_cols,
            when(~has_null_feature, col("probability")).alias("probability"),
        )

    def save(self, release: Release) -> None:
        release.facts["model_name"] = self.name
        save_tasks = {
            "codes": lambda: release.save(
                "category_codes", self.codes.hint("rebalance")
            ),
            "scaling": lambda: release.save(
                "scaling", self.scaling.to_table(release.spark)
            ),
            "classifier": lambda: self.classifier.save(f"{release.folder}/classifier"),
        }
        run_concurrently(release.spark, save_tasks)

    @classmethod
    def load(cls, release: Release) -> "RiskModel":
        name = release.facts["model_name"]
        classifier = CANDIDATES[name].model_type.load(f"{release.folder}/classifier")
        return cls(
            name,
            materialize(release["category_codes"]),
            Scaling.from_table(release["scaling"]),
            classifier,
        )
