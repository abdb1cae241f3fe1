"""Tests that the distributed operators match brute-force results and spread hot keys evenly across partitions."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.comparing import assert_tables_equal, to_row_tuples
from wardlens import settings
from wardlens.functions.bands import root_band
from wardlens.operators import (
    classification,
    dedup,
    distributions,
    lookup,
    sequences,
    sizing,
    skew,
)
from wardlens.operators.components import find_connected_components
from wardlens.operators.quantiles import find_quantile_bounds
from wardlens.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with a fixed 32 shuffle partitions, so that partition sizes can be compared."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(settings.HOT_KEY_MIN_ROWS_CONF, 50)
    return session


def make_skewed_df(spark, num_rows, hot_key=0):
    """Build a DataFrame with a unique ``id``, where a third of the rows share one ``key`` and a few have a null key."""
    key = when(col("id") % 3 == 0, hot_key).when(
        col("id") % 100 != 1, col("id") % (num_rows // 3)
    )
    return spark.range(num_rows).withColumn("key", key)


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def is_broadcast(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_spark, how):
    large_df = make_skewed_df(large_spark, 3000)
    other_df = large_spark.range(700).select(
        (col("id") % 600).alias("key"), col("id").alias("detail")
    )
    hot_keys = skew.HotKeys(large_df, "key", "id")
    assert sorted(hot_keys.sizes.values()) == [20, 1002]
    assert_tables_equal(
        skew.join_skewed(large_df, other_df, hot_keys, how),
        large_df.join(other_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(wide_spark):
    large_df = make_skewed_df(wide_spark, 30_000)
    other_df = wide_spark.range(10_000).toDF("key")
    assert largest_partition_fraction(large_df.join(other_df, "key")) > 0.33
    assert (
        largest_partition_fraction(
            skew.join_skewed(large_df, other_df, skew.HotKeys(large_df, "key", "id"))
        )
        < 0.06
    )


@pytest.mark.parametrize("heavy_in_other", [0, 5])
def test_join_handles_skew_on_both_sides(wide_spark, heavy_in_other):
    large_df = make_skewed_df(wide_spark, 600)
    other_df = make_skewed_df(wide_spark, 300, heavy_in_other).toDF("other_id", "key")
    hot_keys = skew.HotKeys(large_df, "key", "id"), skew.HotKeys(
        other_df, "key", "other_id"
    )
    joined_df = skew.join_both_skewed(large_df, other_df, *hot_keys)
    assert_tables_equal(joined_df, large_df.join(other_df, "key"))
    assert largest_partition_fraction(joined_df) < 0.1


def test_salted_join_rejects_full_join_and_mismatched_key_types(large_spark):
    large_df = make_skewed_df(large_spark, 300)
    hot_keys = skew.HotKeys(large_df, "key", "id")
    with pytest.raises(ValueError):
        skew.join_skewed(large_df, large_df.select("key"), hot_keys, "full")
    with pytest.raises(TypeError):
        skew.join_skewed(large_df, large_df.select(col("key").cast("int")), hot_keys)


@pytest.mark.parametrize("distinct_days", [1, 400])
def test_with_next_row_matches_window_lead_and_avoids_skew(wide_spark, distinct_days):
    day = date_from_unix_date(pmod(F.hash("id"), lit(distinct_days)) - 200)
    df = make_skewed_df(wide_spark, 30_000).dropna().withColumn("day", day)
    with_next_df = sequences.with_next_row(
        df, ["day", "id"], skew.HotKeys(df, "key", "id")
    )
    expected_next_id = lead("id").over(Window.partitionBy("key").orderBy("day", "id"))
    assert to_row_tuples(
        with_next_df.select("id", col("next.id").alias("next"))
    ) == to_row_tuples(df.select("id", expected_next_id))
    assert largest_partition_fraction(with_next_df.filter(isnotnull("next"))) < 0.08


@pytest.mark.parametrize("usual_length", [1, 4, 10**9])
def test_runs_are_aggregated_across_slices(large_spark, usual_length):
    df = make_skewed_df(large_spark, 1500).dropna().withColumn("size", lit(1))
    df = df.withColumn("stops", F.hash("id") % usual_length == 0)
    expected, is_open = [], False
    for row in sorted(df.collect(), key=lambda row: (row.key, row.id)):
        if not (is_open and expected[-1][0] == row.key):
            expected.append([row.key, row.id, 0])
        expected[-1][2] += 1
        is_open = not row.stops

    hot_keys = skew.HotKeys(df, "key", "id")
    with_next_df = sequences.with_next_row(df, ["id"], hot_keys)
    runs_df = sequences.aggregate_runs(
        with_next_df, ["id"], hot_keys, col("stops") | isnull("next"), {"size": F.sum}
    )
    assert to_row_tuples(runs_df) == [tuple(run) for run in expected]


@pytest.mark.parametrize(
    "fraction", [Fraction(0), Fraction(1, 5), Fraction(1, 2), Fraction(1)]
)
def test_quantile_bounds_match_sorted_values(large_spark, fraction):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(-500, 5000) for _ in range(size)]
        for size in (1, 2, 3, 10, 501)
    }
    groups |= {-1: [7] * 40, -2: [-(10**12), 10**12]}
    pairs = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ] + [(-3, None)]
    df = create_literal_df(large_spark, pairs, "grp int, x bigint")

    def get_expected_bounds(values):
        position = fraction * (len(values) - 1)
        return (
            len(values),
            sorted(values)[math.floor(position)],
            sorted(values)[math.ceil(position)],
        )

    bounds_df = find_quantile_bounds(
        df, ["grp"], col("x"), root_band(col("x")), fraction
    )
    assert to_row_tuples(bounds_df) == sorted(
        (group, *get_expected_bounds(values)) for group, values in groups.items()
    )


def test_connected_components_of_long_chain_star_and_cycle(large_spark):
    chain = random.Random(2).sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(-50, 100)),
        (701, 702),
        (702, 703),
        (703, 701),
    ]
    edges += [(702, 701), (900, 900)]
    expected = dict.fromkeys(chain, 1000) | dict.fromkeys([500, *range(-50, 100)], -50)
    expected |= dict.fromkeys([701, 702, 703], 701)
    components_df = find_connected_components(
        create_literal_df(large_spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert to_row_tuples(components_df) == sorted(expected.items())


def test_deduplication_keeps_whole_rows_and_treats_null_keys_as_equal(spark):
    rows = [(None, 2, "late"), (None, 1, None), ("a", 3, "early"), ("a", 4, None)]
    df = create_literal_df(spark, rows, "key string, seq int, note string")
    assert to_row_tuples(dedup.keep_first(df, ["key"], "seq")) == [
        ("a", 3, "early"),
        (None, 1, None),
    ]
    assert to_row_tuples(dedup.keep_last(df, ["key"], ["seq"])) == [
        ("a", 4, None),
        (None, 2, "late"),
    ]


def test_box_plot_stats_treat_weights_as_repeated_rows(spark):
    weighted_values = [(-40, 1), (1, 3), (2, 7), (3, 2), (4, 4), (7, 1), (8, 2)]
    values = np.repeat(*zip(*weighted_values))
    df = create_literal_df(
        spark,
        [("a", *pair) for pair in [*weighted_values, (None, 9)]],
        "grp string, x int, weight int",
    )
    stats_df = distributions.compute_box_plot_stats(df, "x", col("weight"), ["grp"])
    assert to_row_tuples(stats_df) == [
        ("a", 20, *np.percentile(values, [25, 50, 75]), 1, 7, 3, 8)
    ]


def test_area_under_curve_matches_pairwise_comparison(spark):
    rng = random.Random(3)
    samples = [(rng.randrange(-30, 30), rng.randrange(2)) for _ in range(300)]
    positives, negatives = (
        [score for score, label in samples if label == target_label]
        for target_label in (1, 0)
    )
    expected = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )

    counts_df = classification.count_labels_by_score(
        create_literal_df(spark, samples, "x int, label int"), col("x"), col("label")
    )
    roc_df = classification.compute_roc_points(counts_df, root_band(col("score")))
    assert roc_df.agg(classification.area_under_curve()).first()[0] == pytest.approx(
        expected, abs=1e-12
    )


def test_precision_recall_and_f1_are_zero_without_predicted_positives(spark):
    confusion_df = create_literal_df(
        spark, [(0, 0, 1, 3)], "tp long, fp long, fn long, tn long"
    )
    assert to_row_tuples(classification.with_metrics(confusion_df)) == [
        (0, 0, 1, 3, 0.75, 0.0, 0.0, 0.0)
    ]


def test_lookups_are_broadcast_only_within_row_limit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 64)
    session.conf.set(settings.LOOKUP_MAX_ROWS_CONF, 100)
    assert [
        is_broadcast(lookup.broadcast_if_small(session.range(size)))
        for size in (2, 100, 101)
    ] == [True, True, False]
    assert (
        lookup.broadcast_if_small(session.range(500)).count()
        == lookup.materialize(session.range(500)).count()
        == 500
    )


def test_lookup_with_very_wide_row_is_written_instead_of_collected(large_spark):
    wide_df = large_spark.range(3).withColumn(
        "note", repeat(lit("x"), col("id").cast("int") * 1000)
    )
    assert (
        lookup.materialize(wide_df).inputFiles()
        and not lookup.materialize(wide_df.filter("id = 0")).inputFiles()
    )


def test_expensive_lookup_is_computed_once(large_spark, monkeypatch):
    monkeypatch.setattr(lookup, "CHEAP_INPUT_BYTES", 0)
    rows_processed = large_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    assert (
        lookup.broadcast_if_small(
            large_spark.range(150_000).mapInArrow(count_rows, "id long")
        ).count()
        == rows_processed.value
        == 150_000
    )


def test_repartition_for_parallelism_applies_only_to_a_few_small_files(spark, tmp_path):
    if spark.sparkContext.defaultParallelism < 2:
        pytest.skip("needs several cores")
    spark.range(200_000).select(xxhash64("id").alias("id")).coalesce(1).write.parquet(
        str(tmp_path / "one")
    )
    single_file_df = spark.read.parquet(str(tmp_path / "one"))
    tiny_df = spark.range(10)
    huge_df = spark.range(10**12)
    assert (
        largest_partition_fraction(
            sizing.repartition_for_parallelism(single_file_df, "id")
        )
        < 0.6
    )
    assert sizing.repartition_for_parallelism(tiny_df, "id") is tiny_df
    assert sizing.repartition_for_parallelism(huge_df, "id") is huge_df
