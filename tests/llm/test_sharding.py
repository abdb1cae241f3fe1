"""Check that shard assignments computed from per-partition totals match a global cumulative sum."""

import zlib

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    get_executed_plan,
    run_reference_sql,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.sharding import assign_shards, text_size, write_shards

DOC_SIZE_SCHEMA = "doc_id long, bytes long"


def get_shard_assignments(spark, sizes: list, num_shards: int) -> list[tuple[int, int]]:
    sharded_df = assign_shards(
        make_documents_df(spark, enumerate(sizes), DOC_SIZE_SCHEMA),
        num_shards,
        col("bytes"),
        ["doc_id"],
    )
    return [(row.shard, row.slot) for row in sharded_df.orderBy("doc_id").collect()]


def test_assigns_row_to_shard_containing_its_midpoint(spread_spark):
    assert get_shard_assignments(spread_spark, [4, 4, 3, 6, 7, 1, 5], 3) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_handles_huge_null_and_non_positive_sizes(spread_spark):
    assert get_shard_assignments(spread_spark, [None, 10**17, 0, -5], 1000) == [
        (0, 0),
        (499, 0),
        (999, 0),
        (999, 1),
    ]


def test_edge_case_and_tied_rows_keep_columns_and_get_contiguous_slots(
    spread_spark, tmp_path
):
    rows = [(7, "same")] * 300 + [
        (None, None),
        (None, ""),
        (1, "é" * 40),
        *((doc_id, "abc") for doc_id in range(8, 90)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spread_spark, rows), "shard", "SLOT", "last", "total"
    )
    sharded_df = assign_shards(docs_df, 4, text_size("text"), ["doc_id"])
    assert to_row_multiset(sharded_df.drop("shard", "slot")) == to_row_multiset(
        docs_df.drop("shard", "slot")
    )

    pdf = (
        sharded_df.withColumn("bytes", text_size("text"))
        .orderBy("shard", "slot")
        .toPandas()
    )
    assert (pdf.groupby("shard").cumcount() == pdf.slot).all() and pdf.doc_id.fillna(
        -1
    ).is_monotonic_increasing
    assert (pdf.groupby("shard").bytes.sum() - pdf.bytes.sum() / 4).abs().max() <= 5

    write_shards(sharded_df, str(tmp_path / "shards"))
    assert (
        spread_spark.read.parquet(str(tmp_path / "shards/shard=2")).count()
        == (pdf.shard == 2).sum()
    )


def test_text_size_counts_all_bytes_of_long_text(spark):
    docs_df = make_documents_df(spark, [(1, "é" * 3_000_000), (2, "a")])
    assert to_row_multiset(
        assign_shards(docs_df, 2, text_size("text"), ["doc_id"]).select(
            text_size("text"), "shard"
        )
    ) == {
        (6_000_001, 0): 1,
        (2, 1): 1,
    }


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert get_shard_assignments(spark, [], 3) == []
    with pytest.raises(ValueError, match="number of shards"):
        get_shard_assignments(spark, [1], 0)


def test_sample_documents_match_reference_sql_without_python_udfs(
    spread_spark, medium_folder
):
    sharded_df = queries.balanced_shards(spread_spark, medium_folder)
    expected = run_reference_sql("balanced_shards", medium_folder)
    assert (
        sorted(sharded_df.select("doc_id", "size", "shard", "slot").collect())
        == expected
    )

    docs = (
        queries.table(spread_spark, medium_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in docs}
    assert dict(sharded_df.select("doc_id", "text_crc32").collect()) == checksums
    assert set(to_row_multiset(sharded_df.select("law", "grown_shard"))) == {
        ("bytes", None)
    }
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
