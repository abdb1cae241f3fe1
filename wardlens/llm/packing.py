"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, document chunks, and attention cost, which is the sum of
the squared chunk lengths when chunks don't attend to each other. Chunks are placed longest first,
each into the best-fitting sequence with enough capacity in all three dimensions. See Panigrahy
et al., "Heuristics for Vector Bin Packing" (2011).

Best-fit is sequential, so chunks are hash-partitioned into pools of bounded size that are packed
in parallel. Each pool has the corpus's length distribution, and wastes about one sequence at its end.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlens.llm import tasks, tokenizing
from wardlens.operators.skew import HotKeys
from wardlens.sources.scratch import stage

RULES = RESIDUAL_NORM, DOT_PRODUCT = "residual norm", "dot product"

# Target pool size in chunks and in tokens; the tighter limit applies.
POOL_PIECES, POOL_TOKENS = 8192, 2**25

# Weights decay steeply with a dimension's slack, so an underutilized dimension mostly acts as a tiebreaker.
_SCARCITY_POWER = 8

# Each pool's sequence ids start at its pool id times this value.
_SEQUENCES_PER_POOL = 2**24


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. The attention budget defaults to the cost of a single full-length chunk."""

    tokens: int = 4096
    pieces: int = 512
    attention: int | None = None

    def __post_init__(self):
        if self.vector.min() < 1:
            raise ValueError("Every capacity must be at least 1")

    @property
    def vector(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.pieces,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.vector[2]))


def chunk_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: Capacity = Capacity(),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it doesn't fit in one sequence.

    Returns one row per chunk with ``doc_id``, the 0-based chunk index ``piece``, the token offset ``start``,
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers. Null or empty text yields one chunk
    containing only ``end_id``. Null and duplicate doc_ids are preserved; other columns are dropped.
    """
    chunk_batch = partial(
        _chunk_batch,
        tokenizer_path=tokenizer_path,
        end_id=end_id,
        longest=capacity.longest_piece,
    )
    schema = f"doc_id {tasks.get_column_type(docs_df, 'doc_id')}, piece int, start long, length long, ids binary"
    return tasks.map_slices(
        docs_df.select("doc_id", "text"),
        chunk_batch,
        schema,
        tokenizing.TEXT_BYTES_PER_BATCH,
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: Capacity = Capacity(),
    rules: Sequence[str] = RULES,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` in that sequence.

    Each pool is packed with whichever ``best_fit`` heuristic in ``rules`` produces the fewest sequences.

    Offsets start at 0 and leave no gaps. Every row is assigned, including duplicates, and hot doc_ids are
    salted across pools. Equal-length chunks are ordered by ``doc_id`` and ``piece``, and ties between
    sequences go to the earliest opened, so the result doesn't depend on how distinct documents are partitioned.
    Existing ``sequence_id`` and ``offset`` columns are replaced; others are kept. Empty input gives empty output.
    """
    if not rules or set(rules) - set(RULES):
        raise ValueError(f"The rules must be some of {RULES}")
    nested_df = chunks_df.drop("sequence_id", "offset").select(struct("*").alias("row"))
    staged_df = stage(
        nested_df.select(
            "row", "row.doc_id", monotonically_increasing_id().alias("number")
        )
    )
    hot_keys = HotKeys(staged_df, "doc_id", spread_by="number")
    num_chunks, num_tokens = staged_df.agg(count("*"), F.sum("row.length")).first()
    num_pools = math.ceil(
        max(1, num_chunks / pool_pieces, (num_tokens or 0) / POOL_TOKENS)
    )
    pool_id = pmod(
        xxhash64("doc_id", "row.piece", when(hot_keys.is_heavy(), col("number"))),
        lit(num_pools),
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        return _pack_pool(table, capacity, rules)

    tasks.ship_library(chunks_df.sparkSession)
    schema = (
        StructType([staged_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = (
        staged_df.select("row", pool_id.alias("pool"))
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its chunk ``lengths``, which define the attention mask."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_tokens: concat(acc, chunk_tokens)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks)
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def best_fit(
    lengths: np.ndarray, capacity: Capacity, rule: str = RESIDUAL_NORM
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return their sequence ids and offsets.

    Among the sequences that fit, RESIDUAL_NORM minimizes the weighted norm of the capacity remaining
    after placement, which works well with one tight constraint. DOT_PRODUCT starts with the lower bound on
    the sequence count, and maximizes the weighted dot product of remaining capacity and chunk demand.
    That mixes long and short chunks, which works well with several tight constraints. Each dimension is
    normalized by its capacity and weighted by its scarcity.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity.longest_piece)):
        raise ValueError(f"Pieces must have from 1 to {capacity.longest_piece} tokens")
    limits = capacity.vector.astype(float)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    min_sequences = demands.sum(axis=0) / limits
    weights = (
        min_sequences / min_sequences.max(initial=1e-9)
    ) ** _SCARCITY_POWER / limits**2

    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    num_open = math.ceil(min_sequences.max()) if rule == DOT_PRODUCT else 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for chunk_index, demand in enumerate(demands):
        candidates = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if not len(candidates):
            best, num_open = num_open, num_open + 1
        elif rule == RESIDUAL_NORM:
            best = candidates[
                np.argmin(weights @ (remaining[:, candidates] - demand[:, None]) ** 2)
            ]
        else:
            best = candidates[np.argmax((weights * demand) @ remaining[:, candidates])]
        sequence_ids[chunk_index], offsets[chunk_index] = (
            best,
            limits[0] - remaining[0, best],
        )
        remaining[:, best] -= demand
    return sequence_ids, offsets


def _chunk_batch(
    batch: pa.RecordBatch, tokenizer_path: str, end_id: int, longest: int
) -> tasks.Columns:
    token_ids, offsets = tokenizing.encode(batch["text"], tokenizer_path, end_id)
    chunk_counts = -(-np.diff(offsets) // longest)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices))
        - (np.cumsum(chunk_counts) - chunk_counts)[doc_indices]
    )
    bounds = np.append(offsets[doc_indices] + chunk_indices * longest, len(token_ids))
    return (
        batch["doc_id"].take(doc_indices),
        chunk_indices,
        chunk_indices * longest,
        np.diff(bounds),
        tokenizing.pack_token_ids(token_ids, bounds),
    )


def _pack_pool(pool: pa.Table, capacity: Capacity, rules: Sequence[str]) -> pa.Table:
    chunks = pa.Table.from_struct_array(pool["row"])
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]
    order = pc.sort_indices(chunks, sort_keys).to_numpy()
    lengths = chunks["length"].cast(pa.int64()).to_numpy()[order]
    packings = []
    for rule in rules:
        packings.append(best_fit(lengths, capacity, rule))
        # Stop early: the packing is optimal if the tokens can't fit in fewer sequences.
        if packings[-1][0].max() * capacity.tokens < lengths.sum():
            break
    sequence_ids, offsets = min(packings, key=lambda packing: packing[0].max())
    sequence_ids += pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
    inverse_order = np.argsort(order)
    return pa.table(
        {
            "row": pool["row"],
            "sequence_id": sequence_ids[inverse_order],
            "offset": offsets[inverse_order],
        }
    )
