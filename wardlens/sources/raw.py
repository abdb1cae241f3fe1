"""Readers for the hospital's raw input tables, stored by name as Parquet or CSV."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from wardlens.sources import csv_files, schemas
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import stage

FORMATS = ("parquet", "csv")

# By default, a file stream silently skips incoming files modified over a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"

# Columns that the source may omit. If missing, they are read as null.
OPTIONAL_COLUMNS = {
    "admissions": {"length_of_stay", "readmitted_within_30_days", "received_at"}
}


class MissingColumns(ValueError):
    """Raised when an input table is missing required columns."""


@dataclass(frozen=True)
class RawTables:
    """Reader for the tables at ``<folder>/<name>.<file_format>``, each a file or a directory of files.

    CSV files are split across tasks if an initial scan finds no multiline values in the table; otherwise
    each file is read by one task. Setting ``single_line_records`` skips that scan and also enables
    splitting for streams, which can't pre-scan. Streams read at most ``files_per_batch`` files per micro-batch.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    single_line_records: bool = False
    files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"file_format must be one of {FORMATS}, not {self.file_format!r}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.read(name, schemas.TABLE_SCHEMAS[name])

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the table with the given schema, which may differ from the declared one."""
        if self.file_format == "csv":
            return self._read_csv(name, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def with_column(self, name: str, column: str) -> DataFrame:
        """Read the table plus one undeclared column in a single scan. It keeps its source type, or is null if absent."""
        source_types = {
            field.name: field.dataType for field in self.delivered_schema(name)
        }
        extra_schema = schemas.columns(
            **{column: source_types.get(column, schemas.TEXT)}
        )
        return self.read(
            name, schemas.concat_schemas(schemas.TABLE_SCHEMAS[name], extra_schema)
        )

    def delivered_schema(self, name: str) -> StructType:
        """Return the actual source schema. All CSV columns are strings."""
        if self.file_format == "csv":
            return schemas.columns(
                **dict.fromkeys(
                    csv_files.read_csv_header(self.spark, self.path(name)), schemas.TEXT
                )
            )
        return self.spark.read.parquet(self.path(name)).schema

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.{self.file_format}"

    def arrivals(self, name: str) -> DataFrame:
        """Read the table's existing and new files as a stream. CSV files must contain all columns, in order."""
        path = self.path(name)
        if not Location(self.spark, path).is_folder():
            # File streams require a directory or a glob, so build a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
        reader = reader.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        if self.file_format == "csv":
            return reader.options(
                **self._csv_options(name, self.single_line_records)
            ).csv(path)
        return reader.parquet(path)

    def fingerprint(self, *names: str) -> str:
        """Fingerprint these tables to detect added, replaced or removed files, using only file metadata."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self.path(name) for name in names])
        count, digest = files.agg(
            F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return f"{count} files, digest {digest}"

    def require_columns(self, name: str) -> list[str]:
        """Return the source column names, or raise ``MissingColumns`` listing all missing required columns."""
        source_cols, optional_cols = self.delivered_schema(
            name
        ).names, OPTIONAL_COLUMNS.get(name, set())
        if self.file_format == "csv":
            optional_cols = optional_cols | {"row_seq"}
        missing_cols = [
            column
            for column in schemas.TABLE_SCHEMAS[name].names
            if column not in {*source_cols, *optional_cols}
        ]
        if missing_cols:
            raise MissingColumns(f"{self.path(name)} lacks {', '.join(missing_cols)}")
        return source_cols

    def _csv_options(self, name: str, is_single_line: bool) -> dict:
        if is_single_line:
            return csv_files.STRICT_READ_OPTIONS | {"multiLine": False}
        return csv_files.STRICT_READ_OPTIONS | csv_files.detect_line_separator_option(
            self.spark, self.path(name)
        )

    def _read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Parse the files once, matching columns by name. Generate ``row_seq`` in file order if requested but absent."""
        header = self.require_columns(name)
        column_types = {field.name: field.dataType for field in schema}
        read_schema = StructType(
            [
                StructField(column, column_types.get(column, schemas.TEXT))
                for column in header
            ]
        )
        is_single_line = self.single_line_records or csv_files.records_are_single_lines(
            self.spark, self.path(name)
        )
        df = (
            self.spark.read.schema(read_schema)
            .options(**self._csv_options(name, is_single_line))
            .csv(self.path(name))
        )
        needs_row_seq = "row_seq" in column_types and "row_seq" not in header
        df = (
            csv_files.number_in_file_order(df, "row_seq")
            if needs_row_seq
            else stage(df)
        )
        return _cast_to_schema(df, schema)


@dataclass(frozen=True, kw_only=True, eq=False)
class TablesWithOverrides(RawTables):
    """Raw tables where the upstream DataFrames in ``frames`` override the corresponding source files."""

    frames: Mapping[str, DataFrame]

    def read(self, name: str, schema: StructType) -> DataFrame:
        return (
            _cast_to_schema(self.frames[name], schema)
            if name in self.frames
            else super().read(name, schema)
        )

    def delivered_schema(self, name: str) -> StructType:
        return (
            self.frames[name].schema
            if name in self.frames
            else super().delivered_schema(name)
        )

    def fingerprint(self, *names: str) -> str:
        """Return a unique fingerprint if any named table is overridden, since DataFrame changes can't be detected."""
        return (
            f"frames {uuid.uuid4().hex}"
            if self.frames.keys() & names
            else super().fingerprint(*names)
        )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    exprs = (col(name) if name in df.columns else lit(None) for name in schema.names)
    return df.select(
        [
            expr.cast(field.dataType).alias(field.name)
            for expr, field in zip(exprs, schema)
        ]
    )
