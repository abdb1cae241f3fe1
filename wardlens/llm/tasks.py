"""Helpers for running NumPy code in Spark tasks on size-bounded slices of rows."""

import ctypes
import gc
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wardlens
from wardlens.sources.filesystem import Location, TemporaryFolder
from wardlens.sources.scratch import get_checkpoint_dir

# Intermediate arrays use a few dozen times a slice's size in memory. Even an empty row has a fixed overhead.
SLICE_BYTES = 2**19
ROW_BYTES = 128

Columns = Sequence[pa.Array | np.ndarray | list]

# Per-worker cache shared by the tasks of one step. Spark reuses workers, so it is cleared when another step begins.
step_cache: dict = {}

_ship_lock = Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as a sequence of columns in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    step_id = uuid.uuid4()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin_step(step_id)
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` bytes of ``text``. It may output any number of rows."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, slice_bytes)), schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per UTF-8 text. Nulls are passed as empty texts."""
    step_id = uuid.uuid4()

    def run(texts: pa.Array) -> pa.Array:
        _begin_step(step_id)
        return pa.concat_arrays(
            [
                func(to_utf8_bytes(texts[start:stop]))
                for start, stop in _slice_bounds(texts, SLICE_BYTES)
            ]
        )

    ship_library(spark)
    return arrow_udf(run, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` bytes of ``text``. A single text is never split."""
    return (
        batch[start:stop]
        for batch in batches
        if len(batch)
        for start, stop in _slice_bounds(batch["text"], slice_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text's raw bytes, with nulls as empty bytes. Spark doesn't guarantee they are valid UTF-8."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def get_column_type(df: DataFrame, name: str) -> str:
    return df.select(name).schema[0].dataType.simpleString()


def resolve_file_system(location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for an absolute path or URI. Spark doesn't percent-encode its URIs."""
    return FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once per application, so it doesn't need to be installed there."""
    if Path(wardlens.__file__).is_file():
        with _ship_lock:
            _ship_sources(spark.sparkContext)


@cache
def _ship_sources(context: SparkContext) -> None:
    package_dir = Path(wardlens.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    target = (
        TemporaryFolder(Location(spark, get_checkpoint_dir(spark)), "wardlens-code")
        / "wardlens-sources.zip"
    )
    target.create_file(buffer.getvalue())
    context.addPyFile(target.uri)


def _begin_step(step_id: uuid.UUID) -> None:
    if step_cache.get("step") != step_id:
        step_cache.clear()
        step_cache["step"] = step_id
        gc.collect()
    # Neither Arrow nor glibc returns freed memory to the OS automatically.
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    return pairwise(
        [
            0,
            *(np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1).tolist(),
            len(texts),
        ]
    )
