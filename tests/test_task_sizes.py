"""Test that the partition count scales with input size when rows expand after a shuffle."""

import re

from tests.comparing import assert_matches_sql
from wardlens.operators import sizing
from wardlens.queries.dashboard import department_month_totals
from wardlens.sources.raw import RawTables


def test_subtotal_partition_count_scales_with_input_size(
    large_spark, small_folder, monkeypatch
):
    input_bytes = sizing.estimate_input_bytes(
        RawTables(large_spark, small_folder)["admissions"]
    )
    for num_partitions in (11, 23):
        monkeypatch.setattr(
            sizing, "SWELLING_BYTES_PER_TASK", input_bytes // num_partitions + 1
        )
        totals_df = department_month_totals(large_spark, small_folder)
        plan = totals_df._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            rf"hashpartitioning\(patient_id#\w+, {num_partitions}\), REPARTITION_BY_NUM",
            plan,
        )
    assert_matches_sql(totals_df, "department_month_totals", small_folder)


def test_unknown_input_size_falls_back_to_default_shuffle_partitions(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    assert sizing.estimate_partitions_for_expansion(df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
