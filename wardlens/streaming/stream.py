"""A wrapper for a configured streaming query and its output table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.jobs.workspace import Workspace
from wardlens.sources.scratch import scratch_scope


@dataclass(frozen=True)
class Stream:
    """A streaming job, checkpointed by name in the workspace so each run resumes where the last one ended."""

    workspace: Workspace
    name: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a long-running query that polls for new files at an interval such as '5 minutes'."""
        return self._start(processingTime=interval)

    def _start(self, **trigger_options) -> StreamingQuery:
        checkpoint_path = self.workspace.path(f"checkpoints/{self.name}")
        return (
            self.writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger_options)
            .start()
        )


def for_each_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch.

    The callback must be idempotent, because Spark can replay the last batch after a restart.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_with_cleanup)
