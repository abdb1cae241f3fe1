"""CSV and text file I/O, using a dialect compatible with spreadsheets and BI tools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from wardlens.operators.lookup import broadcast_if_small
from wardlens.sources.scratch import stage

# UTF-8 with a header. Embedded quotes are doubled; leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark parses an unquoted empty field as nullValue. Using a sentinel that never occurs in the data
# (two Unicode noncharacters) keeps quoted empty fields as empty strings, distinct from null.
_NULL_SENTINEL = "\ufdd0\ufdd1"

# Allow multiline values, validate headers against the schema and fail on malformed records.
STRICT_READ_OPTIONS = DIALECT | {
    "multiLine": True,
    "nullValue": _NULL_SENTINEL,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV part files, each with a header. Nulls become empty fields and empty strings become ``""``."""
    df.write.options(**DIALECT, **FAST_GZIP_OPTIONS).csv(path, compression=compression)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or directory of CSV files."""
    return spark.read.options(**DIALECT).csv(path).columns


def detect_line_separator_option(spark: SparkSession, path: str) -> dict[str, str]:
    """Return the ``lineSep`` option if the header ends with CRLF. All files in the directory must then use CRLF.

    Spark's auto-detection would also convert CRLF to LF inside quoted values.
    """
    header = spark.read.text(path, lineSep="\n").first()
    return {"lineSep": "\r\n"} if header and header.value.endswith("\r") else {}


def records_are_single_lines(spark: SparkSession, path: str) -> bool:
    """Return whether all records are single-line, using a parallel scan for lines with unbalanced quotes."""
    lines = spark.read.text(path)
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return lines.filter(quote_count % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with strict parsing. Values may span lines, so each file is read by a single task."""
    return spark.read.schema(schema).options(**STRICT_READ_OPTIONS).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line_text``, with lines numbered in file order."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines = spark.read.text(path).select(
        file_name.alias("file_name"), col("value").alias("line_text")
    )
    return number_in_file_order(lines, "line_id")


def number_in_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a plain file scan, ordered by file path and then position in the file.

    Each file split is counted by its own task, and only one row per split is sorted. The files are
    read only once because Spark may split them differently after the cluster is resized.
    """
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_position": monotonically_increasing_id(),
    }
    staged_df = stage(df.withColumns(position_cols))
    split_stats_df = staged_df.groupBy("_file", "_block").agg(
        F.min("_position").alias("first"), count("*").alias("size")
    )
    rows_before = F.sum("size").over(Window.orderBy("_file", "_block")) - col("size")
    offsets_df = split_stats_df.select(
        "_file", "_block", (rows_before + 1 - col("first")).alias("_shift")
    )
    joined_df = staged_df.join(broadcast_if_small(offsets_df), ["_file", "_block"])
    return joined_df.select(
        (col("_position") + col("_shift")).alias(output_col), *df.columns
    )
