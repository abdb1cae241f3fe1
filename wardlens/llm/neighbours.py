"""Maximum inner product search using randomly rotated binary codes. See Gao and Long, "RaBitQ" (2024).

Each vector's residual from the centroid is randomly rotated and quantized to packed sign bits.
Together with two scalars, the code gives an unbiased estimate of the inner product with any query,
and an error bound. A vector is scored exactly only if its estimate plus that bound reaches the
k-th best exact score, so there is no fixed candidate count to tune.

The queries and the index are hash-partitioned into blocks. A task searches one pair of blocks at a
time, and only the top-k rows of each pair are merged. The centroid is the only vector collected to
the driver.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from wardlens.llm import tasks
from wardlens.sources.scratch import stage

NEIGHBOURS = 20
SEED = 42

# The error scales as 1/sqrt(bits), so low-dimensional vectors are rotated into at least this many dimensions.
MIN_BITS = 256

# Error bound in standard deviations. About 1 in 160 estimates is too low by more than this.
CONFIDENCE = 2.5

# Block size in rows and in vector components; the tighter limit applies. Estimates are computed in query batches.
BLOCK_ROWS, BLOCK_COMPONENTS = 2**16, 2**22
QUERIES_PER_STEP = 64


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer with a centroid and a rotation. The rotation is derived from the seed, not sent to executors."""

    centroid: np.ndarray
    bits: int
    seed: int

    @cached_property
    def rotation(self) -> np.ndarray:
        """A uniformly sampled random matrix with orthonormal columns."""
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(
                size=(self.bits, len(self.centroid))
            )
        )
        return q * np.sign(np.diag(r))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed codes, their bias correction (``scale``) and their standard error (``spread``)."""
        directions, residual_norms = _normalize_rows(vectors - self.centroid)
        rotated = directions @ self.rotation.T
        # Cosine between each direction and its code. A vector at the centroid has no direction and zero error.
        cosine = np.where(
            residual_norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(self.bits), 1.0
        )
        spread = (
            residual_norms
            * np.sqrt(np.maximum(1 - cosine**2, 0) / (self.bits - 1))
            / cosine
        )
        return np.packbits(rotated > 0, axis=1), residual_norms / cosine, spread

    def decode(self, codes: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors whose inner products with a query are the estimated scores."""
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        return (
            self.centroid
            + (signs @ self.rotation.astype(np.float32))
            * (scale / math.sqrt(self.bits))[:, None]
        )


@dataclass(frozen=True)
class BinaryIndex:
    """Index of ``size`` vectors. ``rows`` has columns ``vec_id``, ``code``, ``scale``, ``spread`` and ``vector``."""

    quantizer: Quantizer
    rows: DataFrame
    size: int

    def search(
        self,
        queries_df: DataFrame,
        k: int = NEIGHBOURS,
        confidence: float = CONFIDENCE,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per ``query_id``, excluding the query's own id.

        Each result has a 1-based ``rank``, a ``vec_id`` and a ``score``, the double-precision inner product of
        the original vectors. Ties go to the smaller id. Queries are preprocessed as in ``build_index``.
        """
        valid_queries_df = stage(_prepare_vectors(queries_df))
        block_rows = max(
            1, min(block_rows, BLOCK_COMPONENTS // len(self.quantizer.centroid))
        )
        num_index_blocks = max(1, math.ceil(self.size / block_rows))
        num_queries = valid_queries_df.count()
        # Query block size doesn't affect the results, so use smaller blocks to give every core a block pair.
        min_query_blocks = min(
            queries_df.sparkSession.sparkContext.defaultParallelism / num_index_blocks,
            num_queries / QUERIES_PER_STEP,
        )
        num_query_blocks = max(
            1, math.ceil(num_queries / block_rows), math.ceil(min_query_blocks)
        )
        quantizer = self.quantizer

        def search_blocks(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_blocks(query_block, index_block, quantizer, k, confidence)

        query_blocks = _partition_and_replicate(
            valid_queries_df,
            "query_block",
            num_query_blocks,
            "index_block",
            num_index_blocks,
        )
        index_blocks = _partition_and_replicate(
            self.rows, "index_block", num_index_blocks, "query_block", num_query_blocks
        )
        block_pairs = query_blocks.cogroup(index_blocks)
        candidates_df = block_pairs.applyInArrow(
            search_blocks, "query_id long, vec_id long, score double"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def build_index(
    vectors_df: DataFrame, min_bits: int = MIN_BITS, seed: int = SEED
) -> BinaryIndex:
    """Build a quantized index of ``embedding`` keyed by ``vec_id``, using the mean vector as the centroid.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors are treated as
    zero-padded. Other columns are ignored, and the input may be empty.
    """
    valid_df = stage(_prepare_vectors(vectors_df))
    components_df = valid_df.select(posexplode("vector").alias("axis", "value"))
    axis_stats = sorted(
        components_df.groupBy("axis").agg(avg("value"), count("*")).collect()
    )
    centroid = np.array([mean for _, mean, _ in axis_stats] or [0.0])
    quantizer = Quantizer(
        centroid, 64 * math.ceil(max(min_bits, len(centroid)) / 64), seed
    )

    def encode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        codes, scale, spread = quantizer.encode(
            _to_matrix(batch["vector"], len(centroid))
        )
        return (
            batch["vec_id"],
            [code.tobytes() for code in codes],
            scale,
            spread,
            batch["vector"],
        )

    schema = f"vec_id long, code binary, scale double, spread double, vector {tasks.get_column_type(valid_df, 'vector')}"
    index_df = stage(
        tasks.map_batches(valid_df, lambda batches: map(encode_batch, batches), schema)
    )
    return BinaryIndex(quantizer, index_df, axis_stats[0][2] if axis_stats else 0)


def rerank(
    query: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending indices and exact scores of the candidates for the top ``k``.

    ``upper_bounds`` are the estimates plus their error bounds. The vectors with the highest upper bounds
    are scored first to set the pruning threshold for the rest.
    """

    def compute_exact_scores(indices: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        return (vectors[indices] * query).sum(axis=1)

    is_candidate = np.ones(len(vectors), bool)
    if len(vectors) > 4 * k:
        top_indices = np.argpartition(upper_bounds, -4 * k)[-4 * k :]
        is_candidate = upper_bounds >= np.sort(compute_exact_scores(top_indices))[-k]
        is_candidate[top_indices] = True
    indices = np.flatnonzero(is_candidate)
    return indices, compute_exact_scores(indices)


def _prepare_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = vectors_df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )


def _partition_and_replicate(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> GroupedData:
    """Hash-partition the rows into blocks, and replicate each block for every block on the other side."""
    partitioned_df = df.withColumn(
        block_col, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    )
    replicated_df = partitioned_df.withColumn(
        other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
    )
    return replicated_df.groupBy("query_block", "index_block")


def _search_blocks(
    queries: pa.Table, index: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> pa.Table:
    index = index.sort_by("vec_id")
    dimensions = len(quantizer.centroid)
    ids = index["vec_id"].to_numpy()
    vectors = _to_matrix(index["vector"], dimensions)
    codes = np.frombuffer(b"".join(index["code"].to_numpy()), np.uint8).reshape(
        -1, quantizer.bits // 8
    )
    decoded = quantizer.decode(codes, index["scale"].to_numpy())
    error_bounds = confidence * index["spread"].to_numpy()

    results = [(ids[:0], ids[:0], np.empty(0))]
    for batch in queries.to_batches(QUERIES_PER_STEP):
        query_matrix = _to_matrix(batch["vector"], dimensions)
        estimates = query_matrix @ decoded.T
        norms = _normalize_rows(query_matrix)[1]
        for query_id, query, estimate, norm in zip(
            batch["vec_id"].to_numpy(), query_matrix, estimates, norms
        ):
            # Request k + 1 because the query may match itself.
            indices, scores = rerank(
                query, vectors, estimate + norm * error_bounds, k + 1
            )
            order = np.argsort(-scores, kind="stable")
            top_k = order[ids[indices[order]] != query_id][:k]
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix. Extra dimensions are truncated, as the index is zero there."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None], norms
