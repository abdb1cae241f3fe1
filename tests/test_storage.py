"""Tests for published outputs, stored tables and scratch space."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import to_row_tuples
from wardlens.operators.dedup import keep_last
from wardlens.parallel import run_concurrently
from wardlens.sources import schemas, scratch
from wardlens.sources.literals import create_literal_df
from wardlens.sources.releases import NotPublished
from wardlens.sources.versions import ConcurrentWrite, VersionLog

KEY_VALUE_SCHEMA = schemas.columns(key=schemas.ID, value=schemas.ID)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, KEY_VALUE_SCHEMA).coalesce(1)


@pytest.fixture
def keyed(workspace):
    return workspace.keyed_table(
        "keyed",
        KEY_VALUE_SCHEMA,
        ["key"],
        partial(keep_last, keys=["key"], order=["value"]),
    )


def make_key_value_df(spark, num_rows, value):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        "xxhash64(id) AS key", f"{value}L AS value"
    )


def test_latest_version_is_found_for_any_log_length(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for number in range(19):
        assert version_log.latest().number == number
        version_log.add({}, {}, after=version_log.latest())


def test_release_is_published_atomically(workspace, pairs):
    output = workspace.output("figures")
    with pytest.raises(NotPublished):
        output.current()
    with output.publish(source="first") as first_release:
        first_release.save("a", pairs((1, 1)))
    with pytest.raises(KeyboardInterrupt), output.publish(
        source="stopped"
    ) as interrupted_release:
        interrupted_release.save("a", pairs((2, 2)))
        raise KeyboardInterrupt
    assert to_row_tuples(output.current()["a"]) == [(1, 1)]
    assert output.made_from("first") and not output.made_from("stopped")

    with output.publish() as last_release:
        last_release.save("a", pairs())
    assert (output.current().row_count("a"), to_row_tuples(output.current()["a"])) == (
        0,
        [],
    )
    assert workspace.unused() == sorted(
        [first_release.folder, interrupted_release.folder]
    )


def test_concurrent_publish_rejects_later_commit(workspace):
    output = workspace.output("figures")
    with pytest.raises(ConcurrentWrite), output.publish(source="slow"), output.publish(
        source="fast"
    ):
        pass
    assert output.current().facts == {"source": "fast"}


def test_partition_overwrite_preserves_files_of_other_partitions(workspace, pairs):
    table = workspace.table("parts", KEY_VALUE_SCHEMA, col("key").cast("string"))
    table.start_from(pairs((1, 10), (-2, 20)))
    table.start_from(pairs((9, 90)))
    unchanged_files = table.read(lambda partition: partition == "1").inputFiles()
    table.replace(pairs((-2, 21)), lambda partition: partition == "-2")
    assert to_row_tuples(table.read()) == [(-2, 21), (1, 10)]
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert [folder.rpartition("/")[2] for folder in workspace.unused()] == ["part=-2"]


def test_append_once_is_idempotent_and_compacts_small_batches(workspace, pairs):
    table = workspace.table("log", KEY_VALUE_SCHEMA)
    for batch_id in [0, 0, *range(1, 10), 9]:
        table.append_once(pairs((batch_id, 0)), batch_id)
    assert to_row_tuples(table.read()) == [(batch_id, 0) for batch_id in range(10)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_only_new_keys_are_appended(workspace, pairs):
    table = workspace.table("keys", KEY_VALUE_SCHEMA)
    table.append_new(pairs((1, 10), (None, 0)), ["key"])
    table.append_new(pairs((1, 11), (None, 1), (2, 21)), ["key"])
    assert to_row_tuples(table.read()) == [(1, 10), (2, 21), (None, 0)]


def test_merge_keeps_latest_version_regardless_of_arrival_order(keyed, pairs):
    for changes in [[(1, 5), (None, 5)], [(1, 3), (None, 7), (2, 1)], [(1, 3)], []]:
        keyed.merge(pairs(*changes))
    assert to_row_tuples(keyed.read()) == [(1, 5), (2, 1), (None, 7)]


def test_merge_compacts_table_only_when_changes_exceed_threshold(spark, keyed):
    def count_by_value():
        return to_row_tuples(keyed.read().groupBy("value").count())

    keyed.start_from(make_key_value_df(spark, 10_000, 0))
    initial_files = set(keyed.read().inputFiles())
    keyed.merge(make_key_value_df(spark, 100, 1))
    assert initial_files < set(keyed.read().inputFiles())
    assert count_by_value() == [(0, 9900), (1, 100)]

    keyed.merge(make_key_value_df(spark, 4000, 2))
    assert keyed.all_versions().count() == 10_000
    keyed.merge(make_key_value_df(spark, 1, 3))
    keyed.compact()
    assert keyed.all_versions().count() == 10_000
    assert count_by_value() == [(0, 6000), (2, 3999), (3, 1)]


def test_failed_merge_leaves_table_unchanged(spark, keyed, pairs):
    keyed.start_from(pairs((1, 1)))
    failing_value = when(col("id") < 90, col("id") + 5).otherwise(raise_error("lost"))
    with pytest.raises(PySparkException):
        keyed.merge(
            spark.range(100, numPartitions=4).select(
                col("id").alias("key"), failing_value.alias("value")
            )
        )
    assert to_row_tuples(keyed.read()) == [(1, 1)]


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    def to_local_path(uri):
        return Path(urlparse(uri).path)

    unscoped_dir = to_local_path(scratch.create_scratch_dir(spark, "kept"))
    with scratch.scratch_scope():
        staged_df = run_concurrently(
            spark, {"rows": lambda: scratch.stage(spark.range(3))}
        )["rows"]
        scoped_file = to_local_path(staged_df.inputFiles()[0])
        assert scoped_file.exists() and scoped_file.is_relative_to(
            to_local_path(scratch.get_checkpoint_dir(spark))
        )
    assert unscoped_dir.exists() and not scoped_file.exists()
