"""Helpers for recording the file scans in a job's Spark actions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

ACTIONS = {
    DataFrameWriter: ("parquet", "csv"),
    DataFrame: ("collect", "count", "isEmpty", "toArrow"),
}


@contextmanager
def planned_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that collects the FileScan lines of the physical plans run inside the block."""
    scans = []

    def with_scan_recording(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            df = target if isinstance(target, DataFrame) else target._df
            plan = df._jdf.queryExecution().sparkPlan().toString()
            scans.extend([line for line in plan.splitlines() if "FileScan" in line])
            return action(target, *args, **kwargs)

        return wrapper

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with pytest.MonkeyPatch.context() as monkeypatch:
        for cls, method_names in ACTIONS.items():
            for method_name in method_names:
                monkeypatch.setattr(
                    cls, method_name, with_scan_recording(getattr(cls, method_name))
                )
        yield scans
