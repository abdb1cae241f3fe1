"""Feature standardization using the population standard deviation. MLlib's scaler uses the sample one."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop

from wardlens.models.features import FEATURES
from wardlens.sources.literals import create_literal_df


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each feature, in model input order."""

    moments: dict[str, tuple[float, float]]

    @property
    def features(self) -> list[str]:
        return list(self.moments)

    @classmethod
    def fit(cls, encoded: DataFrame, features: Sequence[str] = FEATURES) -> "Scaling":
        """Compute the mean and standard deviation of each feature.

        Constant features are detected by min == max, as rounding error can give them a tiny nonzero deviation.
        """
        stats = encoded.agg(
            *(array(avg(x), stddev_pop(x), F.min(x), F.max(x)) for x in features)
        ).first()
        return cls(
            {
                feature: (
                    (min_value or 0.0, 1.0)
                    if min_value == max_value
                    else (mean, stddev)
                )
                for feature, (mean, stddev, min_value, max_value) in zip(
                    features, stats
                )
            }
        )

    def apply(self, encoded: DataFrame) -> DataFrame:
        return encoded.withColumns(
            {x: (col(x) - mean) / stddev for x, (mean, stddev) in self.moments.items()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, feature, *self.moments[feature])
            for position, feature in enumerate(self.moments)
        ]
        return create_literal_df(
            spark, rows, "position int, feature string, mean double, deviation double"
        ).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaling":
        return cls(
            {row.feature: (row.mean, row.deviation) for row in sorted(table.collect())}
        )
