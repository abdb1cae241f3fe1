"""Detect benchmark contamination in training documents using winnowing.

See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). In each window
of words, the k-gram with the minimum hash is selected as a fingerprint. Selection depends only on the
window, so two texts that share a window also share a fingerprint within it: there are no false negatives.

Document fingerprints are joined with benchmark fingerprints. Each carries its context words, so matches
are extended word by word within the join and full texts are never shuffled. Before the join, a bounded-size
bitmap filter discards nearly all fingerprints that are not in the benchmark.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from wardlens.llm import tasks
from wardlens.llm.documents import document_key, join_by_key, anti_join_keys
from wardlens.llm.hashing import HashedWords, HashFilter, ngram_hashes
from wardlens.llm.words import split_on_ascii_delimiters
from wardlens.operators.skew import HotKeys, join_both_skewed
from wardlens.sources.scratch import stage


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Every match of ``window`` consecutive words is detected.

    A smaller ``gram`` produces fewer fingerprints but more false-positive candidates.
    A document is contaminated if the fraction of its words that match is at least ``1 / one_in``.
    """

    window: int = 13
    gram: int = 8
    one_in: int = 20

    def __post_init__(self):
        if not 1 <= self.gram <= self.window:
            raise ValueError("The gram must have from 1 word to as many as the window")

    def span_for(self, word_count: int) -> int:
        """Return an item's window size. Short items round down to a power of two to limit the number of sizes."""
        return (
            self.window
            if word_count >= self.window
            else 1 << word_count.bit_length() >> 1
        )

    def select(
        self, words: HashedWords, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of the minimum-hash k-gram in each window, taking the leftmost on ties."""
        gram_size = -(-window_size * self.gram // self.window)
        starts = words.run_starts(window_size)
        hashes = ngram_hashes(words.hashes, gram_size)
        if len(starts):
            starts += sliding_window_view(hashes, window_size - gram_size + 1).argmin(
                axis=1
            )[starts]
        positions = starts[np.diff(starts, prepend=-1) > 0]
        return positions, hashes[positions]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    A window is any ``rule.window`` consecutive words of an item's ``text``, or the whole item if it is shorter.
    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` as word
    positions from ``start`` to ``stop`` (exclusive), the sorted ``item_ids`` and a ``contaminated`` flag.

    Null text has no words, and an item without words has no windows. Duplicate ``item_id`` values are
    listed once; an item with a null id still matches words but isn't listed. Documents with a null or duplicate
    doc_id are each evaluated on their own text. Other columns are ignored. Either table may be empty.
    """
    word_counts, hits = _scan(docs, benchmark, rule)
    joined_df = join_by_key(word_counts, hits.drop("n_words"), word_counts, "left")
    defaults = {
        "n_hit": lit(0),
        "spans": array(),
        "item_ids": array(),
        "contaminated": lit(False),
    }
    return joined_df.select(
        "key.doc_id",
        "n_words",
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, and return the rest unchanged."""
    word_counts, hits = _scan(docs, benchmark, rule)
    return anti_join_keys(docs, hits.filter("contaminated"), word_counts)


def _scan(
    docs: DataFrame, benchmark: DataFrame, rule: WinnowingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the key and word count of every document, and the aggregated hits of documents with matches."""
    context_schema = "fingerprint long, before string, after string"
    items = benchmark.select("item_id", "text")
    schema = f"item_id {tasks.get_column_type(items, 'item_id')}, span int, needed int, {context_schema}"
    item_fingerprints = stage(
        tasks.map_batches(
            items, partial(_fingerprint_items, rule=rule), schema
        ).distinct()
    )
    fingerprint_count, window_sizes = item_fingerprints.agg(
        F.count("*"), collect_set("span")
    ).first()
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _filter(item_fingerprints, fingerprint_count)
    )

    texts = docs.select(document_key(), "text")
    schema = f"key {tasks.get_column_type(texts, 'key')}, n_words long, position long, {context_schema}"
    scanned_df = stage(
        tasks.map_batches(
            texts,
            partial(
                _fingerprint_documents,
                rule=rule,
                spans=window_sizes,
                known=broadcast_filter,
            ),
            schema,
        )
    )
    hits = _aggregate_by_document(
        _find_shared_spans(scanned_df.filter(isnotnull("position")), item_fingerprints),
        rule,
    )
    return scanned_df.filter(isnull("position")).select("key", "n_words"), stage(hits)


def _filter(item_fingerprints: DataFrame, fingerprint_count: int) -> HashFilter:
    bitmap = np.zeros(HashFilter.bits_for(fingerprint_count) // 64, np.uint64)
    block_index = shiftrightunsigned("fingerprint", 6) % len(bitmap)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod("fingerprint", lit(64)).cast("int")
    )
    indices, masks = (
        item_fingerprints.groupBy(block_index).agg(bit_or(bit_mask)).toArrow().columns
    )
    bitmap[indices.to_numpy()] = masks.to_numpy().view(np.uint64)
    return HashFilter(bitmap)


def _find_shared_spans(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Extend each fingerprint match in both directions, and keep the spans that cover a full window."""
    items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    documents = doc_fingerprints.distinct()
    hot_keys = HotKeys(doc_fingerprints, "fingerprint", "key"), HotKeys(
        items, "fingerprint", "item_id"
    )
    start = col("position") + 1 - _count_common_prefix_words("before", "item_before")
    stop = col("position") + _count_common_prefix_words("after", "item_after")
    # Use a generator (explode) to compute each extension once; a row filter would be pushed down into the join.
    extended_spans = array(struct(start.alias("start"), stop.alias("stop")))
    matched_span = explode(
        F.filter(extended_spans, lambda span: span.stop - span.start >= col("needed"))
    )
    return join_both_skewed(documents, items, *hot_keys).select(
        "key", "n_words", "item_id", matched_span.alias("span")
    )


def _count_common_prefix_words(left_column: str, right_column: str) -> Column:
    """Return the length, in words, of the common prefix of two text columns."""
    word_matches = zip_with(
        split(left_column, " "), split(right_column, " "), lambda a, b: a.eqNullSafe(b)
    )
    return array_position(array_append(word_matches, False), False) - 1


def _aggregate_by_document(shared_spans: DataFrame, rule: WinnowingConfig) -> DataFrame:
    hit_positions = flatten(
        transform(collect_set("span"), lambda span: sequence(span.start, span.stop - 1))
    )
    aggregated_df = shared_spans.groupBy("key", "n_words").agg(
        sort_array(array_distinct(hit_positions)).alias("hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    next_positions = transform("hit", lambda position: position + 1)
    starts = array_except("hit", next_positions)
    stops = array_except(next_positions, "hit")
    n_hit = size("hit").cast("long")
    spans = arrays_zip(starts.alias("start"), stops.alias("stop"))
    metrics = {
        "n_hit": n_hit,
        "spans": spans,
        "contaminated": n_hit * rule.one_in >= col("n_words"),
    }
    return aggregated_df.withColumns(metrics).drop("hit")


def _fingerprint_items(
    batches: Iterator[pa.RecordBatch], rule: WinnowingConfig
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        words = HashedWords(
            [
                split_on_ascii_delimiters(text)
                for text in tasks.to_utf8_bytes(batch["text"])
            ]
        )
        window_sizes = np.array(
            [rule.span_for(count) for count in words.counts.tolist()]
        )
        for window_size in set(window_sizes.tolist()) - {0}:
            positions, hashes = rule.select(words, window_size)
            has_window_size = window_sizes[words.owner[positions]] == window_size
            item_indices = words.owner[positions[has_window_size]]
            min_match_lengths = np.minimum(words.counts[item_indices], rule.window)
            context = _with_context(
                words, positions[has_window_size], hashes[has_window_size], rule.window
            )
            yield batch["item_id"].take(item_indices), window_sizes[
                item_indices
            ], min_match_lengths, *context


def _fingerprint_documents(
    batches: Iterator[pa.RecordBatch],
    rule: WinnowingConfig,
    spans: Collection[int],
    known: Broadcast,
) -> Iterator[tasks.Columns]:
    """Emit one row with a null position per document, plus one row per fingerprint that passes the benchmark filter."""
    for batch in tasks.slice_batches(batches):
        words = HashedWords(
            [
                split_on_ascii_delimiters(text)
                for text in tasks.to_utf8_bytes(batch["text"])
            ]
        )
        yield batch["key"], words.counts, *[pa.nulls(len(batch))] * 4
        for window_size in spans:
            positions, hashes = rule.select(words, window_size)
            is_candidate = known.value.passes(hashes)
            positions, doc_indices = (
                positions[is_candidate],
                words.owner[positions[is_candidate]],
            )
            context = _with_context(words, positions, hashes[is_candidate], rule.window)
            yield batch["key"].take(doc_indices), words.counts[
                doc_indices
            ], positions - words.offsets[doc_indices], *context


def _with_context(
    words: HashedWords, positions: np.ndarray, hashes: np.ndarray, context_size: int
) -> tasks.Columns:
    """Return each fingerprint with its left (reversed) and right context, both starting at its first word."""
    text_indices = words.owner[positions]
    starts = np.maximum(
        positions + 1 - context_size, words.offsets[text_indices]
    ).tolist()
    stops = np.minimum(
        positions + context_size, words.offsets[text_indices + 1]
    ).tolist()
    before = (
        words.words[start : position + 1][::-1]
        for start, position in zip(starts, positions.tolist())
    )
    after = (
        words.words[position:stop] for position, stop in zip(positions.tolist(), stops)
    )
    # Latin-1 decodes any byte sequence losslessly, including invalid UTF-8.
    return hashes.view(np.int64), *(
        [b" ".join(context).decode("latin-1") for context in contexts]
        for contexts in (before, after)
    )
