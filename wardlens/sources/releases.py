"""Versioned outputs that are replaced atomically: the warehouse, report sets, exports and models."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from wardlens.parallel import run_concurrently
from wardlens.sources.csv_files import read_csv, write_csv
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import scratch_scope
from wardlens.sources.versions import VersionLog

log = logging.getLogger(__name__)


class NotPublished(LookupError):
    """Raised when a job requires an output that no upstream job has published."""


@dataclass
class Release:
    """A folder of related tables, with release metadata stored in ``facts``."""

    spark: SparkSession
    root: str
    name: str
    facts: dict = field(default_factory=dict)
    tables: dict = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.name}"

    def __getitem__(self, table: str) -> DataFrame:
        """Read a saved table by name. CSV table names end in ``.csv``."""
        path = self.path(table)
        schema = self.schema(table)
        if table.endswith(".csv"):
            return read_csv(self.spark, path, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select([_quote_identifier(name) for name in schema.names])
        )

    def path(self, table: str) -> str:
        return f"{self.folder}/{self._entry(table)['folder']}"

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def row_count(self, table: str) -> int:
        return self._entry(table)["rows"]

    def save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        with self._counted(table, df) as observed_df:
            observed_df.write.partitionBy(*partition_by).parquet(
                f"{self.folder}/{table}"
            )
        return self[table]

    def save_csv(self, table: str, df: DataFrame, compression: str = "none") -> None:
        """Write the CSV table ``<table>.csv``."""
        with self._counted(f"{table}.csv", df) as observed_df:
            write_csv(observed_df, f"{self.folder}/{table}.csv", compression)

    def save_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark,
            {table: partial(self.save, table, df) for table, df in tables.items()},
        )

    def save_apart(
        self,
        df: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Route each row to its ``destination`` table in one pass. ``columns_by_table`` lists each table's columns."""
        observation = Observation()
        count_exprs = (
            count_if(col("table") == table).alias(table) for table in columns_by_table
        )
        routed_df = df.withColumn("table", destination).observe(
            observation, *count_exprs
        )
        routed_df.write.partitionBy("table").parquet(f"{self.folder}/rows")
        for table, columns in columns_by_table.items():
            self._enter(
                table,
                f"rows/table={table}",
                df.select(*columns).schema,
                observation.get[table],
            )
            Location(self.spark, self.path(table)).create_folder()

    def hide_columns(self, table: str, columns: Sequence[str], shown_in: str) -> None:
        """Drop columns from a Parquet table's read schema, exposing the same files in full as ``shown_in``."""
        full_entry = self.tables[shown_in] = self._entry(table)
        visible_schema = StructType(
            [column for column in self.schema(table) if column.name not in columns]
        )
        self._enter(table, full_entry["folder"], visible_schema, full_entry["rows"])

    @contextmanager
    def _counted(self, table: str, df: DataFrame) -> Iterator[DataFrame]:
        """Count rows during the write. Counting in the final stage avoids double-counting retried tasks."""
        observation = Observation()
        yield df.observe(observation, count("*").alias("rows"))
        self._enter(table, table, df.schema, observation.get["rows"])

    def _entry(self, table: str) -> dict:
        if table not in self.tables:
            raise NotPublished(
                f"{self.folder} has no table {table}, only {', '.join(sorted(self.tables))}."
            )
        return self.tables[table]

    def _enter(
        self, table: str, folder: str, schema: StructType, row_count: int
    ) -> None:
        self.tables[table] = {
            "folder": folder,
            "schema": schema.jsonValue(),
            "rows": row_count,
        }


class VersionedOutput:
    """An output location where readers see the latest committed release and never a partial one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = VersionLog(spark, self.root)

    def latest(self) -> Release | None:
        version = self._versions.latest()
        if not version.number:
            return None
        ((name, tables),) = version.folders.items()
        return Release(self.spark, self.root, name, version.facts, tables)

    def current(self) -> Release:
        release = self.latest()
        if release is None:
            raise NotPublished(f"Nothing has been published in {self.root} yet.")
        return release

    def made_from(self, source: str) -> Release | None:
        """Return the current release if it was built from ``source``, otherwise None."""
        release = self.latest()
        if release is None or release.facts.get("source") != source:
            return None
        log.info("%s is up to date", release.folder)
        return release

    @contextmanager
    def publish(self, **metadata) -> Iterator[Release]:
        """Yield a new release to write to, and commit it only if the block exits without an error."""
        previous_version = self._versions.latest()
        release = Release(
            self.spark, self.root, f"release-{uuid.uuid4().hex[:16]}", metadata
        )
        with scratch_scope():
            yield release
        self._versions.add(
            {release.name: release.tables}, release.facts, after=previous_version
        )
        log.info("Published %s: %s", release.folder, release.facts)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
