"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on row position, so its output can change with partitioning or task retries.
Hashing the key gives each row the same value in every run.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def random_bits(num_bits: int, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom integer in ``[0, 2 ** num_bits)``."""
    return shiftrightunsigned(
        xxhash64(lit(seed).cast("long"), *key_cols), 64 - num_bits
    )


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return random_bits(_MANTISSA_BITS, seed, *key_cols) / float(2**_MANTISSA_BITS)


def weighted_choice(
    weights: Sequence[float], seed: int, *key_cols: Column | str
) -> Column:
    """Sample a one-based index into ``weights`` with probability proportional to its weight."""
    if not weights or min(weights) < 0 or sum(weights) <= 0:
        raise ValueError("weights must be non-negative and not all zero")
    random_value = uniform(seed, *key_cols) * float(sum(weights))
    return sum(
        (
            (random_value >= threshold).cast("int")
            for threshold in accumulate(weights[:-1])
        ),
        lit(1),
    )
