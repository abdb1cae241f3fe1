"""Interpolated Kneser-Ney character models. See Chen and Goodman, "An Empirical Study of Smoothing" (1998).

    P(c | context) = (count(context c) - discount) / count(context) + backoff_weight(context) * P(c | shorter context)

Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
All counts and totals are computed in Spark. Only the final terms, one per distinct n-gram, are collected to the driver.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    left,
    lit,
    log2,
    right,
    substring,
)

from wardlens.llm import tasks
from wardlens.llm.hashing import combine_hashes, find_hash_positions, ngram_hashes
from wardlens.llm.words import to_code_points
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import stage

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16

# Fallback discount for when too few n-grams have counts of 1 and 2 to estimate one.
DEFAULT_DISCOUNT = 0.75

# Counts are bucketed into log-scale levels, this many per doubling. Counts 1 and 2 each get their own level.
_LEVELS_PER_DOUBLING = 4

# Long texts are processed in chunks of this many characters.
CHARACTERS_PER_STEP = 2**20

Distinct = tuple[np.ndarray, np.ndarray]


class Grams:
    """Dictionary-encoded n-grams for a batch of text chunks, one n-gram ending at each character.

    ``distinct`` has a row of code points per distinct n-gram, ``which`` maps each character
    to its row, and ``lengths`` holds each chunk's length excluding the leading context.
    """

    def __init__(self, chunks: Sequence[str], order: int):
        """Each chunk must be prefixed with ``order - 1`` characters of context."""
        self.lengths = np.fromiter(map(len, chunks), np.int64, len(chunks)) - (
            order - 1
        )
        code_points = to_code_points("".join(chunks))
        starts = np.arange(self.lengths.sum()) + np.repeat(
            np.arange(len(chunks)) * (order - 1), self.lengths
        )
        encoded = pa.array(ngram_hashes(code_points, order)[starts]).dictionary_encode()
        self.which = encoded.indices.to_numpy().astype(np.intp)
        distinct_starts = np.empty(len(encoded.dictionary), np.intp)
        distinct_starts[self.which] = starts
        self.distinct = sliding_window_view(code_points, order)[distinct_starts]

    @classmethod
    def in_steps(
        cls, texts: Sequence[str], order: int
    ) -> Iterator[tuple[list[int], "Grams"]]:
        """Yield (text indices, n-grams) for successive chunks of the texts. Texts are left-padded with spaces."""
        padded = [" " * (order - 1) + text for text in texts]
        for start in range(0, max(map(len, texts), default=0), CHARACTERS_PER_STEP):
            text_indices = [i for i, text in enumerate(texts) if len(text) > start]
            yield text_indices, cls(
                [
                    padded[i][start : start + CHARACTERS_PER_STEP + order - 1]
                    for i in text_indices
                ],
                order,
            )

    def spellings(self) -> pa.Array:
        return pa.array(
            self.distinct.view(f"<U{self.distinct.shape[1]}").ravel(), pa.string()
        )

    @cached_property
    def by_order(self) -> list[tuple[Distinct, Distinct]]:
        """Context and n-gram hashes for the suffixes of the distinct n-grams, from the lowest order to the highest."""
        suffixes = (
            _hash_contexts_and_ngrams(self.distinct[:, start:])
            for start in reversed(range(self.distinct.shape[1]))
        )
        return [
            tuple(np.unique(hashes, return_inverse=True) for hashes in suffix)
            for suffix in suffixes
        ]


@dataclass(frozen=True)
class HashArray:
    """A hash-to-value lookup table, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, query: Distinct) -> np.ndarray:
        """Return the value for each query hash, or 0 if it is missing."""
        unique_hashes, inverse = query
        positions = find_hash_positions(self.hashes, unique_hashes)
        values = np.zeros(len(unique_hashes))
        values[positions >= 0] = self.values[positions[positions >= 0]]
        return values[inverse]

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        unique_hashes, inverse = np.unique(hashes.view(np.uint64), return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse, values))


@dataclass(frozen=True)
class CharacterModel:
    """``shares`` holds the discounted probabilities of n-grams of all orders, and ``spent`` their sum per context."""

    shares: HashArray
    spent: HashArray

    def probabilities(self, ngrams: Grams) -> np.ndarray:
        """Return P(last character | context) for each distinct n-gram."""
        probability = 1 / ALPHABET_SIZE
        for contexts, suffixes in ngrams.by_order:
            probability = (
                self.shares.get(suffixes) + (1 - self.spent.get(contexts)) * probability
            )
        return probability


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> np.ndarray:
    """Return cross-entropies in bits per character, with shape (models, texts). Texts must be non-empty."""
    bits = np.zeros((len(models), len(texts)))
    for text_indices, ngrams in Grams.in_steps(texts, order):
        starts = np.cumsum(ngrams.lengths) - ngrams.lengths
        for row, model in zip(bits, models):
            row[text_indices] -= np.add.reduceat(
                np.log2(model.probabilities(ngrams)).take(ngrams.which), starts
            )
    return bits / [len(text) for text in texts]


def estimate_models(
    counts: DataFrame, order: int, max_grams: int | None, sharing: int = 1
) -> dict[int, CharacterModel]:
    """Estimate one model per ``model`` ID from its highest-order n-gram counts (columns ``gram`` and ``count``).

    If ``max_grams`` is None, every n-gram is stored. Otherwise it is the combined budget for each group of
    ``sharing`` consecutive model IDs, starting at 0. If a group is over budget, the rarest n-grams of its largest
    models are pruned. Pruned n-grams still count in every total, and their probability mass backs off to the
    shorter context, so each distribution sums to 1.
    """
    suffixes = array(
        *(right("gram", lit(length)) for length in range(2, order + 1))
    ).cast("array<string>")
    suffixes_df = counts.select("model", explode(suffixes).alias("gram")).distinct()
    continuations_df = suffixes_df.groupBy(
        "model", substring("gram", 2, order).alias("gram")
    ).count()
    context_window = Window.partitionBy("model", left("gram", F.length("gram") - 1))
    stat_columns = {
        "order": F.length("gram"),
        "level": F.round(log2("count") * _LEVELS_PER_DOUBLING).cast("int"),
        "total": F.sum("count").over(context_window),
    }
    ngrams_df = stage(counts.unionByName(continuations_df).withColumns(stat_columns))

    params = _compute_discounts_and_cutoffs(
        ngrams_df.groupBy("model", "order", "level").count().collect(),
        max_grams,
        sharing,
    )
    params_df = create_literal_df(
        ngrams_df.sparkSession, params, "model int, order int, discount double, cut int"
    )
    retained_df = ngrams_df.join(broadcast(params_df), ["model", "order"]).filter(
        col("level") > col("cut")
    )
    probs_df = retained_df.selectExpr(
        "model", "order", "gram", "(count - discount) / total AS share"
    )
    schema = "model int, context long, gram long, share double"
    terms = (
        tasks.map_batches(probs_df, lambda batches: map(_hash_batch, batches), schema)
        .toArrow()
        .sort_by("gram")
    )

    model_ids, contexts, ngrams, probs = (column.to_numpy() for column in terms.columns)
    rows_by_model = {
        int(model): np.flatnonzero(model_ids == model) for model in np.unique(model_ids)
    }
    return {
        model: CharacterModel(
            HashArray.summing(ngrams[rows], probs[rows]),
            HashArray.summing(contexts[rows], probs[rows]),
        )
        for model, rows in rows_by_model.items()
    }


def _compute_discounts_and_cutoffs(
    histogram: Sequence[Row], max_grams: int | None, sharing: int
) -> list[tuple[int, int, float, int]]:
    """Return the discount and the highest pruned count level for each model and order."""
    per_order = defaultdict(Counter)
    per_model = defaultdict(Counter)
    for model, order, level, num_ngrams in histogram:
        per_order[model, order][level] += num_ngrams
        per_model[model][level] += num_ngrams

    def estimate_discount(levels: Counter) -> float:
        singletons = levels[0]
        doubletons = levels[_LEVELS_PER_DOUBLING]
        return (
            singletons / (singletons + 2 * doubletons)
            if singletons and doubletons
            else DEFAULT_DISCOUNT
        )

    cutoffs = (
        {}
        if max_grams is None
        else _compute_pruning_cutoffs(per_model, max_grams, sharing)
    )
    return [
        (model, order, estimate_discount(levels), cutoffs.get(model, -1))
        for (model, order), levels in per_order.items()
    ]


def _compute_pruning_cutoffs(
    histograms: dict[int, Counter], max_grams: int, sharing: int
) -> dict[int, int]:
    """Return the cutoff level of each model that exceeds its budget.

    Models are processed smallest first, and each may use an equal share of its group's remaining budget.
    """
    remaining_models = Counter(model // sharing for model in histograms)
    remaining_budget = dict.fromkeys(remaining_models, max_grams)
    cutoffs = {}
    for model in sorted(
        histograms, key=lambda model: (histograms[model].total(), model)
    ):
        group, num_stored = model // sharing, 0
        for level, num_ngrams in sorted(histograms[model].items(), reverse=True):
            if (
                num_stored + num_ngrams
                > remaining_budget[group] // remaining_models[group]
            ):
                cutoffs[model] = level
                break
            num_stored += num_ngrams
        remaining_budget[group] -= num_stored
        remaining_models[group] -= 1
    return cutoffs


def _hash_contexts_and_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hashes and full n-gram hashes, given one row of code points per n-gram."""
    return combine_hashes(ngrams.T[:-1], len(ngrams)), combine_hashes(
        ngrams.T, len(ngrams)
    )


def _hash_batch(batch: pa.RecordBatch) -> tasks.Columns:
    ngrams = batch["gram"].to_numpy(zero_copy_only=False)
    orders = batch["order"].to_numpy()
    hashes = np.empty((2, len(batch)), np.uint64)
    for order in np.unique(orders):
        hashes[:, orders == order] = _hash_contexts_and_ngrams(
            to_code_points("".join(ngrams[orders == order])).reshape(-1, order)
        )
    return batch["model"], *hashes.view(np.int64), batch["share"]
