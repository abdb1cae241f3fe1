"""Workspace setup for entry points whose jobs require a loaded warehouse."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wardlens.jobs.load import load_warehouse
from wardlens.jobs.workspace import Workspace
from wardlens.sources.raw import RawTables
from wardlens.sources.schemas import WAREHOUSE_TABLES


def create_staged_workspace(
    spark: SparkSession, folder: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> Workspace:
    """Create a temporary workspace, then clean and load the given tables from ``folder`` into its warehouse."""
    workspace = Workspace.temporary(spark)
    load_warehouse(RawTables(spark, folder), workspace, tables=tables, csv_copies=False)
    return workspace
