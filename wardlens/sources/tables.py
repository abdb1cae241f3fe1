"""Incrementally updated Parquet tables with atomic commits."""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardlens.operators.sizing import fits_broadcast
from wardlens.sources.filesystem import Location
from wardlens.sources.literals import create_literal_df
from wardlens.sources.versions import Version, VersionLog

PartitionFilter = Callable[[str], bool]


@dataclass(frozen=True)
class StoredTable:
    """A table under ``root`` that supports appends, full overwrites and partition overwrites.

    Every write adds folders, and each version lists the table's active folders, oldest first.
    The optional ``partition`` expression must yield a plain, non-null, low-cardinality string, such as
    a month. A method's ``partition_filter`` selects partitions by this value; the default is all.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition: Column | None = None

    # Compact a folder with all newer ones once their combined size reaches this multiple of its own.
    # This keeps the folder count low and write amplification logarithmic.
    FOLD_AT: ClassVar[float] = 8

    @property
    def version(self) -> int:
        """The version number, incremented on every commit. It is 0 if the table was never written."""
        return self._versions.latest().number

    def read(self, partition_filter: PartitionFilter | None = None) -> DataFrame:
        """Return a snapshot of the table, isolated from later commits. It is empty before the first commit."""
        return self._combine(_select_folders(self._versions.latest(), partition_filter))

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless an earlier run has already created it."""
        version = self._versions.latest()
        if not version.number:
            self._change(version, df)

    def replace(
        self, df: DataFrame, partition_filter: PartitionFilter | None = None
    ) -> None:
        """Overwrite the whole table, or only the partitions matching ``partition_filter``."""
        version = self._versions.latest()
        self._change(version, df, replacing=_select_folders(version, partition_filter))

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping committed batches that are replayed after a restart."""
        version = self._versions.latest()
        if version.facts.get("last_batch", -1) < batch_id:
            self._append(version, df, last_batch=batch_id)

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partition_filter: PartitionFilter | None = None,
    ) -> None:
        """Append rows whose key is absent from the selected partitions. ``df`` must have one row per key.

        An anti join can't broadcast its left side, so a small ``df`` first prefilters the table with a semi join.
        """
        version = self._versions.latest()
        existing_df = self._scan(_select_folders(version, partition_filter))
        if fits_broadcast(df.select(*keys)):
            existing_df = _null_safe_join(existing_df, df, keys, "left_semi")
        self._append(version, _null_safe_join(df, existing_df, keys, "left_anti"))

    @property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.root)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _combine(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders)

    def _append(self, version: Version, df: DataFrame, **metadata) -> None:
        new_folders = self._write(df)
        if self._scan(list(new_folders)).isEmpty():
            return
        version = self._versions.add(
            version.folders | new_folders, version.facts | metadata, after=version
        )
        folders_to_compact = _find_folders_to_compact(version, self.FOLD_AT)
        if folders_to_compact:
            self._change(
                version, self._combine(folders_to_compact), replacing=folders_to_compact
            )

    def _change(
        self, version: Version, df: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        retained_folders = {
            folder: size
            for folder, size in version.folders.items()
            if folder not in replacing
        }
        self._versions.add(
            retained_folders | self._write(df), version.facts, after=version
        )

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to new folders, one per partition, and return a mapping of folder to size."""
        root = Location(self.spark, self.root)
        name = f"write-{uuid.uuid4().hex[:16]}"
        df = df.select(self.schema.names)
        if self.partition is None:
            df.write.parquet((root / name).uri)
            folders = [name]
        else:
            df.withColumn("part", self.partition).write.partitionBy("part").parquet(
                (root / name).uri
            )
            folders = [f"{name}/{partition}" for partition in (root / name).names()]
        return {folder: (root / folder).size() for folder in folders}


@dataclass(frozen=True, kw_only=True)
class KeyedTable(StoredTable):
    """An unpartitioned merge-on-read table with one row per key that supports upserts.

    Corrections are scattered across the table, so copy-on-write would rewrite all of it on
    every batch. Instead, a merge writes only its delta, and reads reconcile it with the matching
    base rows. The table is compacted once the deltas reach a quarter of the base size,
    or when ``compact`` is called.

    ``winners`` deduplicates row versions to one row per key. Its result must not depend on row order,
    duplicates, or prior partial deduplication. This makes merges idempotent.
    """

    keys: Sequence[str]
    winners: Callable[[DataFrame], DataFrame]

    FOLD_AT: ClassVar[float] = 0.25

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have at most one row per key."""
        self._append(self._versions.latest(), updates_df)

    def compact(self) -> None:
        """Compact all deltas into the base so that reads become a plain scan again."""
        version = self._versions.latest()
        if len(version.folders) > 1:
            self._change(
                version, self._combine(list(version.folders)), replacing=version.folders
            )

    def all_versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions not yet removed by compaction."""
        return self._scan(list(self._versions.latest().folders))

    def _combine(self, folders: Sequence[str]) -> DataFrame:
        """Merge the base and deltas, deduplicating only changed keys. An anti join passes the rest through."""
        if len(folders) < 2:
            return self._scan(folders)
        base_df = self._scan(folders[:1])
        delta_df = self._scan(folders[1:])
        candidates_df = _null_safe_join(
            base_df, delta_df, self.keys, "left_semi"
        ).unionByName(delta_df)
        return _null_safe_join(base_df, delta_df, self.keys, "left_anti").unionByName(
            self.winners(candidates_df)
        )


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]


def _select_folders(version: Version, predicate: PartitionFilter | None) -> list[str]:
    return [
        folder
        for folder in version.folders
        if predicate is None or predicate(_parse_partition(folder))
    ]


def _find_folders_to_compact(version: Version, size_ratio: float) -> list[str]:
    """Return the folders that are due for compaction.

    In each partition, find the oldest folder whose successors total at least ``size_ratio`` times
    its size, and select it along with those successors.
    """
    folders_to_compact = []
    for partition in sorted(set(map(_parse_partition, version.folders))):
        folders = _select_folders(version, partition.__eq__)
        sizes = [version.folders[folder] for folder in folders]
        start_indices = (
            i
            for i, size in enumerate(sizes[:-1])
            if sum(sizes[i + 1 :]) >= size_ratio * size
        )
        folders_to_compact += folders[next(start_indices, len(folders)) :]
    return folders_to_compact


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    join_condition = reduce(
        and_, (col(f"one.{key}").eqNullSafe(col(f"other.{key}")) for key in keys)
    )
    return left_df.alias("one").join(right_df.alias("other"), join_condition, how)
