"""Read and write a corpus as binary files of token ids, ordered by doc_id.

A folder contains ``.s8b`` files and an ``index``, a Parquet table with each file's ``name``,
``n_documents``, ``n_tokens`` and global token offset (``start``). Every task attempt uses unique
file names, and the index, which is written last, lists only files from the attempts that Spark
accepted. A lost executor can therefore leave orphaned files, but cannot corrupt the corpus.

Files are little-endian: the eight MAGIC bytes, the item count of each of the SECTIONS as a
64-bit integer, and then the sections in that order, which keeps them aligned for memory mapping.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from wardlens.llm import simple8b, tasks, tokenizing
from wardlens.operators.running import with_running_totals_desc
from wardlens.sources.filesystem import Location
from wardlens.sources.scratch import stage

MAGIC = b"S8BTOK01"
SECTIONS = {
    "words": "<u8",
    "word_offsets": "<i8",
    "escape_offsets": "<i8",
    "document_offsets": "<i8",
    "doc_ids": "<i8",
    "escapes": "<u4",
    "doc_id_is_null": "?",
}

FILE_TOKENS = 2**23
_TOKENS_PER_READ = 2**19

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the ids to a new folder in ascending doc_id order.

    ``folder`` must be an absolute path or URI accessible to both Spark and ``pyarrow.fs`` on every node.
    Files contain whole documents and roll over soon after ``file_tokens`` tokens. A null or empty text
    produces only ``end_id``. Null doc_ids sort first, and rows with duplicate doc_ids are all written,
    ordered by text hash. Other columns are ignored. Empty input produces an empty index.
    """
    target = Location(docs.sparkSession, folder)
    if (target / "index").exists():
        raise FileExistsError(f"{folder} already holds token files")
    target.create_folder()

    tiebreakers = {"text_hash": xxhash64("text"), "source": spark_partition_id()}
    keyed = docs.select(col("doc_id").cast("long"), "text").withColumns(tiebreakers)
    ordered = (
        keyed.repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    write_partition = partial(
        _write,
        folder=folder,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        file_tokens=file_tokens,
    )
    files = stage(
        tasks.map_batches(
            ordered,
            write_partition,
            "name string, part int, n_documents long, n_tokens long",
        )
    )

    running_totals = with_running_totals_desc(
        files, [], "name", col("part"), {"from_here": "n_tokens"}
    )
    start_offset = (col("all_n_tokens") - col("from_here")).alias("start")
    running_totals.select(
        "name", "n_documents", "n_tokens", start_offset
    ).write.parquet((target / "index").uri)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the end-of-document token.
    """
    index = spark.read.parquet((Location(spark, folder) / "index").uri).select(
        "name", "start"
    )
    partitioned = index.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return tasks.map_batches(
        partitioned,
        partial(_read, folder=folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """A token file backed by bytes or a memory map. Training code can use it without Spark."""

    def __init__(self, content: bytes | memoryview | pa.Buffer):
        if bytes(content[: len(MAGIC)]) != MAGIC:
            raise ValueError("This is no token file")
        sizes = np.frombuffer(content, "<i8", len(SECTIONS), len(MAGIC))
        sections, offset = {}, len(MAGIC) + sizes.nbytes
        for (name, dtype), size in zip(SECTIONS.items(), sizes):
            sections[name] = np.frombuffer(content, dtype, size, offset)
            offset += sections[name].nbytes
        self.doc_ids = pa.array(
            sections.pop("doc_ids"), mask=sections.pop("doc_id_is_null")
        )
        self.document_offsets = sections.pop("document_offsets")
        self.packed = simple8b.PackedIds(**sections)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index in this file."""
        return self.packed.decode(*self.document_offsets[index : index + 2])

    @staticmethod
    def content(doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> bytes:
        sections = vars(simple8b.encode(ids)) | {
            "document_offsets": np.append(0, np.cumsum(lengths)),
            "doc_ids": doc_ids.fill_null(0),
            "doc_id_is_null": doc_ids.is_null(),
        }
        arrays = [np.asarray(sections[name], dtype) for name, dtype in SECTIONS.items()]
        return b"".join(
            [MAGIC, np.array([len(array) for array in arrays], "<i8"), *arrays]
        )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int,
) -> Iterator[tasks.Columns]:
    def encode_batch(batch: pa.RecordBatch) -> EncodedBatch:
        ids, offsets = tokenizing.encode(batch["text"], tokenizer_path, end_id)
        # Copy the doc_ids, because a view would keep the whole batch's texts in memory.
        return pa.concat_arrays([batch["doc_id"]]), np.diff(offsets), ids

    fs, path = tasks.resolve_file_system(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    encoded_batches = map(
        encode_batch,
        tasks.slice_batches(batches, min(file_tokens, tokenizing.TEXT_BYTES_PER_BATCH)),
    )
    for file_index, (doc_ids, lengths, ids) in enumerate(
        _coalesce_slices(encoded_batches, file_tokens)
    ):
        file_name = f"tokens-{partition_id:07d}-{file_index:06d}-{attempt_id}.s8b"
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            stream.write(TokenFile.content(doc_ids, lengths, ids))
        yield [file_name], [partition_id], [len(doc_ids)], [len(ids)]


def _coalesce_slices(
    encoded_batches: Iterable[EncodedBatch], file_tokens: int
) -> Iterator[EncodedBatch]:
    """Concatenate consecutive slices into batches of at least ``file_tokens`` tokens. The last may be smaller."""
    buffer: list[EncodedBatch] = []

    def flush() -> EncodedBatch:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(ids) for *_, ids in buffer) >= file_tokens:
            yield flush()
    if buffer:
        yield flush()


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[tasks.Columns]:
    fs, path = tasks.resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['name']}") as stream:
            file = TokenFile(stream.read_buffer())
        chunk_starts = np.flatnonzero(
            np.diff(file.document_offsets[:-1] // _TOKENS_PER_READ, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(file.doc_ids)]):
            offsets = file.document_offsets[start : end + 1]
            ids = tokenizing.pack_token_ids(
                file.packed.decode(offsets[0], offsets[-1]), offsets - offsets[0]
            )
            yield file.doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                offsets
            ), ids
