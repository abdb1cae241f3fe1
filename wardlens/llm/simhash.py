"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment
differs in at most one bit. Each fingerprint is indexed under 64 signatures, each a segment with one
bit masked as a wildcard. Close fingerprints therefore share a signature, and an equi-join finds them.

Only distinct fingerprints are indexed, so exact duplicates add no cost. The join matches arrays of
fingerprints rather than individual ones, and skewed signatures are split into tiles. Each task reduces
its verified pairs to a spanning forest, so a group's full set of pairs is never materialized.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from wardlens.llm import tasks
from wardlens.llm.documents import document_key, semi_join_keys, anti_join_keys
from wardlens.llm.words import split_on_whitespace
from wardlens.operators.components import find_connected_components
from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.skew import HotKeys, join_skewed
from wardlens.sources.literals import literal_value
from wardlens.sources.scratch import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BITS = 64

# Approximate number of fingerprints per tile side, and number of pairs a task compares or buffers at a time.
TILE_SIDE = 4096
PAIRS_PER_STEP = 2**20

# Tiles with at most this many pairs are checked in the join itself, to drop false positives early.
_FEW_PAIRS = 64

_TILE_KEY_COLUMNS = ["wildcard", "signature", "row", "column"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Rows are linked when their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest doc_id. Null texts and texts without words have fingerprint 0,
    which is matched like any other. Duplicate rows are preserved. Rows with a null doc_id are included,
    but a component's id is null only if all of its doc_ids are. Other columns are ignored, and empty
    input produces an empty result.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest doc_id, nulls last.

    Ties on doc_id are broken by a hash of the text, then by a hash of the other columns.
    """
    members = stage(
        _assign_components(docs, shingle_words, max_distance)
        .filter("component_size > 1")
        .select("key", "first")
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    unique_docs = anti_join_keys(
        docs, key_counts.filter("NOT stays OR count > 1"), members
    )
    tied_docs = semi_join_keys(docs, key_counts.filter("stays AND count > 1"), members)
    keyed = tied_docs.select(document_key(), struct("*").alias("row"))
    deduplicated = keyed.groupBy("key").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def fingerprints(
    texts: Sequence[bytes], shingle_words: int = SHINGLE_WORDS
) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    A text with at least one word but fewer than ``shingle_words`` is treated as a single shingle.
    """
    words_per_text = [split_on_whitespace(text) for text in texts]
    shingle_counts = np.array(
        [max(len(words) - shingle_words + 1, bool(words)) for words in words_per_text],
        np.int64,
    )
    ngrams = (
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
        for words in words_per_text
    )
    shingles = map(b" ".join, chain.from_iterable(ngrams))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        shingle_counts.sum(),
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256)
        for byte in hashes.view("8u1").T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def find_spanning_edges(
    fingerprint_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return (``low``, ``high``) edges between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}")
    num_segments = max_distance // 2 + 1
    segments = [
        range(*bounds)
        for bounds in pairwise(
            BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    signatures = _build_signatures(
        fingerprint_df.select("fingerprint"), segments, sequence(lit(0), lit(BITS - 1))
    )
    index = signatures.join(
        _find_skewed_signatures(fingerprint_df, segments, tile_side),
        ["wildcard", "signature"],
        "left",
    )

    # Pair fingerprints that differ at the wildcard bit. Identical segments are paired only at the segment's first bit.
    is_segment_start = col("wildcard").isin(*(segment[0] for segment in segments))
    bit = bit_get("fingerprint", "wildcard")
    left = _build_tile_sides(
        index.filter(is_segment_start | (bit == 0)), "row", "column", "left"
    )
    right = _build_tile_sides(
        index.filter(is_segment_start | (bit == 1)), "column", "row", "right"
    )
    tiles = left.join(right, _TILE_KEY_COLUMNS).select("left", "right")

    def has_close_match(fingerprint: Column) -> Column:
        return exists(
            "right",
            lambda other: bit_count(fingerprint.bitwiseXOR(other)).between(
                1, max_distance
            ),
        )

    num_pairs = size("left").cast("long") * size("right")
    candidates = tiles.filter(
        (num_pairs > _FEW_PAIRS) | exists("left", has_close_match)
    )
    edges = tasks.map_batches(
        candidates,
        lambda batches: _build_spanning_forests(
            _find_close_pairs(batches, max_distance)
        ),
        "low long, high long",
    )
    # Close fingerprints usually share their high bits, so range partitioning tends to co-locate a component's edges.
    partitioned = stage(edges).repartitionByRange("low", "high")
    return tasks.map_batches(
        partitioned,
        lambda batches: _build_spanning_forests(
            np.stack(batch.columns) for batch in batches
        ),
        edges.schema,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its component's smallest key (``first``) and size."""
    fingerprint_udf = tasks.make_text_udf(
        docs.sparkSession, partial(fingerprints, shingle_words=shingle_words), "long"
    )
    row_id = monotonically_increasing_id().alias("number")
    hashed_docs = stage(
        docs.select(
            document_key(), fingerprint_udf("text").alias("fingerprint"), row_id
        )
    )

    def min_key_nulls_last(key_col: str) -> Column:
        return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col)).alias(
            "first"
        )

    fingerprint_df = stage(
        hashed_docs.groupBy("fingerprint").agg(
            min_key_nulls_last("key"), count("*").alias("size")
        )
    )
    roots = find_connected_components(
        find_spanning_edges(fingerprint_df, max_distance), "low", "high"
    ).toDF("fingerprint", "root")
    matched = fingerprint_df.join(roots, "fingerprint", "left").filter(
        isnotnull("root") | (col("size") > 1)
    )
    matched = stage(matched.withColumn("root", coalesce("root", "fingerprint")))
    components = matched.groupBy("root").agg(
        min_key_nulls_last("first"), F.sum("size").alias("size")
    )

    component_lookup = join_skewed(
        matched.select("fingerprint", "root"),
        components,
        HotKeys(matched, "root", "fingerprint"),
    )
    joined = join_skewed(
        hashed_docs,
        stage(component_lookup.drop("root")),
        HotKeys(hashed_docs, "fingerprint", "number"),
        "left",
    )
    component_cols = {
        "first": coalesce("first", "key"),
        "component_size": coalesce("size", lit(1)),
    }
    return joined.withColumns(component_cols).select(
        "key", "fingerprint", *component_cols
    )


def _signed_bitmask(bits: Iterable[int]) -> int:
    """Return a mask with the given bits set, as a signed 64-bit integer to match Spark's long type."""
    return sum(-(2**bit) if bit == BITS - 1 else 2**bit for bit in bits)


def _build_signatures(
    fingerprint_df: DataFrame, segments: Sequence[range], wildcards: Column
) -> DataFrame:
    """Explode to one row per ``wildcard`` bit, whose ``signature`` is its segment with that bit masked out."""
    masks = literal_value(
        [
            _signed_bitmask(set(segment) - {bit})
            for segment in segments
            for bit in segment
        ],
        "array<long>",
    )
    variants = fingerprint_df.withColumn("wildcard", explode(wildcards))
    return variants.withColumn(
        "signature", col("fingerprint").bitwiseAND(masks[col("wildcard")])
    )


def _find_skewed_signatures(
    fingerprint_df: DataFrame, segments: Sequence[range], tile_side: int
) -> DataFrame:
    """Return the number of salt buckets (``strips``) for each skewed signature.

    A signature covers at most two segment values, so its size is estimated from the counts per value.
    """
    values = array(
        *(
            col("fingerprint").bitwiseAND(lit(_signed_bitmask(segment)).cast("long"))
            for segment in segments
        )
    )
    exploded = fingerprint_df.select(posexplode(values).alias("segment", "fingerprint"))
    counts = exploded.groupBy("segment", "fingerprint").count()
    wildcards = literal_value(
        [list(segment) for segment in segments], "array<array<int>>"
    )[col("segment")]
    signatures = _build_signatures(
        counts.filter(col("count") > tile_side), segments, wildcards
    )
    return broadcast_if_small(
        signatures.groupBy("wildcard", "signature").agg(
            ceil(F.max("count") / tile_side).alias("strips")
        )
    )


def _build_tile_sides(
    index: DataFrame, salt_col: str, replica_col: str, output_col: str
) -> DataFrame:
    """Collect the fingerprints for one side of each tile.

    Each fingerprint is hashed to one salt bucket and replicated across all buckets of the other side.
    """
    num_buckets = coalesce(col("strips").cast("int"), lit(1))
    salted = index.withColumn(salt_col, pmod(F.hash("fingerprint"), num_buckets))
    replicated = salted.withColumn(
        replica_col, explode(sequence(lit(0), num_buckets - 1))
    )
    # Few rows in a task share a tile, so map-side aggregation before the shuffle would only add a sort.
    return (
        replicated.repartition(*_TILE_KEY_COLUMNS)
        .groupBy(_TILE_KEY_COLUMNS)
        .agg(collect_list("fingerprint").alias(output_col))
    )


def _find_close_pairs(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    for batch in tiles:
        for left, right in zip(
            *(side.to_numpy(zero_copy_only=False) for side in batch.columns)
        ):
            chunk_size = max(1, PAIRS_PER_STEP // len(right))
            for start in range(0, len(left), chunk_size):
                left_indices, right_indices = np.nonzero(
                    np.bitwise_count(
                        (left[start : start + chunk_size, None] ^ right).view(np.uint64)
                    )
                    <= max_distance
                )
                if len(left_indices):
                    yield np.stack([left[start + left_indices], right[right_indices]])


def _build_spanning_forests(edge_batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Reduce edges to spanning forests in bounded memory, preserving connectivity. Arrays have shape (2, n_edges)."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges > PAIRS_PER_STEP or len(buffer) > PAIRS_PER_STEP // 16:
            buffer = [_to_star_edges(np.hstack(buffer))]
            num_edges = buffer[0].shape[1]
            if num_edges > PAIRS_PER_STEP // 2:
                yield buffer.pop()
                num_edges = 0
    if buffer:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from the smallest node of each connected component to each of its other nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes[root], nodes]).compress(
        root != np.arange(len(nodes)), axis=1
    )
