"""Tests for the query plan properties that determine corpus operator performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import make_documents_df, get_executed_plan
from wardlens.llm import decontamination, queries, simhash
from wardlens.llm.documents import document_key, anti_join_keys


@pytest.mark.parametrize(
    "query",
    [queries.page_main_text, queries.document_languages, queries.toxicity_scores],
)
def test_python_udf_is_evaluated_once_per_row(spark, small_folder, query):
    udf_calls = re.findall(
        r"ArrowEvalPython \[(.*?)\], \[pythonUDF",
        get_executed_plan(query(spark, small_folder)),
    )
    assert len(udf_calls) == 1 and udf_calls[0].count("run(") == 1


def test_filters_broadcast_small_key_sets_to_avoid_shuffling_text(spark, small_folder):
    docs, benchmark_df = (
        queries.table(spark, small_folder, name) for name in ("documents", "benchmark")
    )
    for filtered_df in (
        simhash.drop_near_duplicates(docs),
        decontamination.drop_contaminated(docs, benchmark_df),
    ):
        assert filtered_df.collect()
        final_plan = get_executed_plan(filtered_df).partition("== Initial Plan ==")[0]
        assert (
            "BroadcastHashJoin" in final_plan
            and "SortMergeJoin" not in final_plan
            and final_plan.count("documents.parquet") == 1
        )


def test_heavily_duplicated_row_does_not_skew_shuffle_join(spread_spark):
    docs = make_documents_df(
        spread_spark, [(1, "same")] * 2000 + [(2, "other")]
    ).repartition(40)
    keys_df = docs.select(document_key())
    filtered_df = anti_join_keys(docs, keys_df.filter("key.doc_id = 2"), keys_df)
    partition_sizes = [
        row["count"]
        for row in filtered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000
