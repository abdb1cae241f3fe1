"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.filesystem import Location, TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set in ``spark.checkpoint.dir`` or on the SparkContext.

    It is optional only in local mode, which falls back to a temporary directory for the session's lifetime.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(
        TemporaryFolder(
            Location(spark, Path(tempfile.gettempdir()).as_uri()), "wardlens"
        ).uri
    )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage, deleted when the scratch_scope (or else the application) exits."""
    scratch_dir = TemporaryFolder(
        Location(spark, get_checkpoint_dir(spark)), f"wardlens-{purpose}"
    )
    scope = _scope.get()
    if scope is not None:
        scope.callback(scratch_dir.remove)
    return scratch_dir.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so they don't accumulate in long-running streams."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def stage(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet and read it back.

    This truncates the lineage, enables column pruning downstream, and gives the optimizer
    accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
