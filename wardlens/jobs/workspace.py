"""The root directory where jobs write their outputs and read those of other jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.sources.filesystem import Location
from wardlens.sources.releases import VersionedOutput
from wardlens.sources.scratch import create_scratch_dir
from wardlens.sources.tables import KeyedTable, StoredTable
from wardlens.sources.versions import VersionLog


@dataclass(frozen=True)
class Workspace:
    """A directory on storage accessible to all executors, with one subdirectory per output."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace in the shared scratch directory, for results that needn't outlive the application."""
        return cls(spark, create_scratch_dir(spark, "workspace"))

    def path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}"

    def output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, self.path(name))

    def table(
        self, name: str, schema: StructType, partition: Column | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema, partition)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path(name), schema, keys=keys, winners=deduplicate
        )

    def unused(self) -> list[str]:
        """List directories that no current version references, for a retention job. Includes those of running jobs."""
        outputs = Location(self.spark, self.root).names()
        return [
            directory
            for name in outputs
            for directory in VersionLog(self.spark, self.path(name)).unused()
        ]

    @property
    def warehouse(self) -> VersionedOutput:
        return self.output("warehouse")

    @property
    def model(self) -> VersionedOutput:
        return self.output("model")
