"""Deterministic random splits of the examples, independent of row order and partitioning."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright, when

from wardlens.functions.draws import random_bits, weighted_choice
from wardlens.models.features import EXAMPLE_KEY
from wardlens.operators.quantiles import find_quantile_bounds

SEED = 42
TEST_FRACTION = Fraction(1, 5)
TRAIN, TEST = "train", "test"

HASH_BITS = 32
BUCKET_BITS = 12


def stratified_split(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return a column assigning rows to 'train' or 'test', matching ``test_fraction`` to within one row per label."""
    return (
        when(stratified_sample_condition(df, test_fraction, seed), TEST)
        .otherwise(TRAIN)
        .alias("split")
    )


def stratified_sample_condition(
    df: DataFrame, fraction: Fraction, seed: int, at_most: bool = False
) -> Column:
    """Return a filter condition that samples ``fraction`` of each label's rows, to within one row.

    With ``at_most``, the sample never exceeds the fraction.

    A fixed threshold on the hashes would match the fraction only on average, and ranking a label's
    rows would sort them in a single task. Each label's threshold is therefore the exact quantile of its hashes.
    """
    if fraction >= 1:
        return lit(True)
    key_hash = random_bits(HASH_BITS, seed, *EXAMPLE_KEY)
    thresholds = find_quantile_bounds(
        df, ["label"], key_hash, shiftright(key_hash, HASH_BITS - BUCKET_BITS), fraction
    )
    is_sampled = lit(False)
    for stratum in thresholds.collect():
        is_sampled |= (col("label") == stratum.label) & (
            key_hash < (stratum.low if at_most else stratum.high)
        )
    return is_sampled


def assign_fold(num_folds: int, seed: int = SEED) -> Column:
    """Assign each example to a fold, numbered from 1, independently of the train/test split."""
    return weighted_choice([1] * num_folds, seed, lit("fold"), *EXAMPLE_KEY)
