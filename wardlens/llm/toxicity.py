"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Features are binary, so an
insult has the same weight regardless of text length. Each feature is scaled by a function of its
Naive Bayes log-count ratio (Wang and Manning, 2012), which lets the model learn rare insults.

Spark samples deduplicated texts, computes each feature's document frequency per label, and selects the
features associated with the label. The online updates are inherently sequential and run on the driver, on a
matrix bounded only by the sample size. L1 regularization zeroes most weights, and the rest are broadcast.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    ln,
    xxhash64,
)

from wardlens.llm import tasks
from wardlens.llm.hashing import (
    HashedWords,
    HashFilter,
    combine_hashes,
    find_hash_positions,
)
from wardlens.llm.words import split_unicode_words
from wardlens.sources.scratch import scratch_scope, stage

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
SEED = 42

# Word offsets for each feature type: unigram, bigram and 1-skip bigram.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

# Log-odds shift that maps to a feature value of 1 before shrinkage. Smaller shifts decay cubically.
LOG_ODDS_PER_UNIT = 3.0

# Shrinkage strength: larger samples yield more spurious features. A value is halved at G = DOUBT * sqrt(sample size).
DOUBT = 0.15

# Multi-word features are scaled by this factor, so they need more evidence than unigrams.
PHRASE_FEATURE_VALUE = 0.4

# Feature selection thresholds: minimum document frequency and the G-test critical value at the 5% level.
MIN_EXAMPLES, MIN_G = 2, 3.84


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer with per-coordinate learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` penalize the total loss of one pass, so they scale with the number of passes.
    Each update drops a ``dropout`` fraction of the example's features. Without dropout, L1 would keep
    only one of several insults that co-occur in the training data.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01
    passes: int = 10
    dropout: float = 0.4

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the fitted weights and unregularized bias. Each example holds feature indices into ``values``."""
        bias_index = len(values)
        penalty_mask = np.append(np.ones(len(values)), 0.0)
        values = np.append(values, 1.0)
        z, sqrt_n = np.zeros((2, len(values)))

        def compute_weights(indices: np.ndarray | slice, passes: float) -> np.ndarray:
            penalty = penalty_mask[indices] * max(passes, 1.0)
            thresholded_z = np.sign(z[indices]) * np.maximum(
                np.abs(z[indices]) - self.l1 * penalty, 0.0
            )
            return -thresholded_z / (
                (self.beta + sqrt_n[indices]) / self.alpha + self.l2 * penalty
            )

        rng = np.random.default_rng(SEED)
        example_order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.passes)]
        )
        for step, example_index in enumerate(example_order):
            indices = np.append(
                self._shown(examples[example_index], values, rng), bias_index
            )
            weights = compute_weights(indices, step / len(examples))
            gradient = (
                _sigmoid(weights @ values[indices]) - labels[example_index]
            ) * values[indices]
            new_sqrt_n = np.hypot(sqrt_n[indices], gradient)
            z[indices] += (
                gradient - (new_sqrt_n - sqrt_n[indices]) / self.alpha * weights
            )
            sqrt_n[indices] = new_sqrt_n
        final_weights = compute_weights(slice(None), self.passes)
        return final_weights[:bias_index], float(final_weights[bias_index])

    def _shown(
        self, features: np.ndarray, values: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Apply dropout, always keeping one of the strongest features so the label isn't attributed to benign ones."""
        draws = rng.random(len(features))
        feature_values = values[features]
        max_strong_draw = draws[
            feature_values >= feature_values.max(initial=0) / 2
        ].max(initial=0)
        return features[(draws >= self.dropout) | (draws == max_strong_draw)]


@dataclass(frozen=True)
class Vocabulary:
    """A feature vocabulary stored as sorted hashes."""

    hashes: np.ndarray

    @cached_property
    def _filter(self) -> HashFilter:
        return HashFilter.of(self.hashes)

    def find(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct, sorted (text index, feature index) matches as two parallel arrays."""
        pairs, vocab_size = [], max(len(self.hashes), 1)
        for text_indices, hashes in _hash_features(texts):
            candidates = np.flatnonzero(self._filter.passes(hashes))
            feature_indices = find_hash_positions(self.hashes, hashes[candidates])
            pairs.append(
                (text_indices[candidates] * vocab_size + feature_indices)[
                    feature_indices >= 0
                ]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), vocab_size)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of per-feature log-odds weights. Only nonzero weights are stored, at 16 bytes per feature."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        text_indices, feature_indices = self.vocabulary.find(texts)
        return _sigmoid(
            self.bias
            + np.bincount(text_indices, self.weights[feature_indices], len(texts))
        )

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``, which is 1 at or above the threshold.

        Null or empty texts are scored on the bias alone. All rows and other columns are preserved;
        existing ``score`` and ``predicted`` columns are overwritten.
        """
        scored = docs.withColumn("score", self._probability(docs.sparkSession))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._probability(docs.sparkSession) < threshold)

    def _probability(self, spark: SparkSession) -> Column:
        model = spark.sparkContext.broadcast(self)
        return tasks.make_text_udf(
            spark, lambda texts: pa.array(model.value.probabilities(texts)), "double"
        )("text")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents with a ``toxic`` value of 0 or 1 in ``labels``.

    Sampling uses a hash of ``doc_id``, so it is independent of partitioning and row order. Rows without
    an id, text or valid label are ignored. Duplicate ids keep the text with the highest hash and are
    toxic if any of their labels is. Duplicate texts are merged before sampling into one example, which is
    toxic if at least half of its ids are. If either class is missing, the model predicts a constant:
    the toxic fraction of the sample, or 0 for an empty sample.

    The feature matrix takes up to 12 bytes per sampled word, so ``max_examples`` controls memory usage.
    """
    with scratch_scope():
        examples = stage(_sample_examples(docs, labels, max_examples))
        num_examples, num_toxic = examples.agg(
            count("*"), count_if(col("toxic") == 1)
        ).first()
        if num_toxic in (0, num_examples):
            return ToxicityModel(
                Vocabulary(np.empty(0, np.uint64)),
                np.empty(0),
                np.inf if num_toxic else -np.inf,
            )
        vocabulary, values = _select_features(
            examples, num_examples, num_toxic / num_examples
        )
        index_batch = partial(
            _index_features,
            vocabulary=docs.sparkSession.sparkContext.broadcast(vocabulary),
        )
        matrix = tasks.map_slices(
            examples, index_batch, "draw long, toxic int, features array<int>"
        ).toArrow()

    matrix = matrix.sort_by("draw")
    weights, bias = optimizer.fit(
        matrix["features"].to_numpy(), matrix["toxic"].to_numpy(), values
    )
    return ToxicityModel(
        Vocabulary(vocabulary.hashes[weights != 0]),
        (weights * values)[weights != 0],
        bias,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = (
        docs.select("doc_id", "text").dropna().withColumn("text_hash", xxhash64("text"))
    )
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    hashes = texts.groupBy("doc_id").agg(F.max("text_hash").alias("text_hash"))
    per_id = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(hashes, "doc_id")
    )
    majority_label = (avg("toxic") >= 0.5).cast("int")
    per_text = per_id.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), majority_label.alias("toxic")
    )
    sampled = (
        per_text.withColumn("draw", xxhash64("doc_id", lit(SEED)))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sampled), ["doc_id", "text_hash"])
    return examples.groupBy("draw", "toxic").agg(F.max("text").alias("text"))


def _select_features(
    examples: DataFrame, num_examples: int, toxic_fraction: float
) -> tuple[Vocabulary, np.ndarray]:
    """Select features by document frequency and G-test, and return their vocabulary and values."""
    batch_counts = tasks.map_slices(
        examples, _count_features_by_label, "feature long, toxic int, clean int"
    )
    counts = batch_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    doc_freq = col("toxic") + col("clean")
    priors = {"toxic": toxic_fraction, "clean": 1 - toxic_fraction}
    g = 2 * sum(
        col(name) * ln(greatest(name, lit(1)) / (doc_freq * prior))
        for name, prior in priors.items()
    )
    selected = (
        counts.withColumn("g", g)
        .filter((doc_freq >= MIN_EXAMPLES) & (g >= MIN_G))
        .toArrow()
    )

    hashes = selected["feature"].to_numpy().view(np.uint64)
    toxic, clean = (
        selected[name].to_numpy() / prior + 1 for name, prior in priors.items()
    )
    shrinkage = selected["g"].to_numpy() / (
        selected["g"].to_numpy() + DOUBT * num_examples**0.5
    )
    log_ratio = np.abs(np.log(toxic / clean)) / LOG_ODDS_PER_UNIT
    values = (
        shrinkage
        * np.minimum(log_ratio, log_ratio**3)
        * np.where(hashes & 1, PHRASE_FEATURE_VALUE, 1.0)
    )
    order = np.argsort(hashes)
    return Vocabulary(hashes[order]), values[order]


def _hash_features(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature hashes) for each n-gram pattern. The lowest hash bit flags multi-word features."""
    words = HashedWords([split_unicode_words(text, "LMN") for text in texts])
    for seed, pattern in enumerate(NGRAM_OFFSETS, start=1):
        starts = words.run_starts(pattern[-1] + 1)
        hashes = combine_hashes(
            (words.hashes[offset:][starts] for offset in pattern), len(starts), seed
        )
        yield words.owner[starts], hashes << 1 | np.uint64(len(pattern) > 1)


def _count_features_by_label(batch: pa.RecordBatch) -> tasks.Columns:
    """Count the toxic and clean examples in the batch that contain each feature."""
    text_indices, hashes = map(
        np.concatenate, zip(*_hash_features(tasks.to_utf8_bytes(batch["text"])))
    )
    unique_hashes, feature_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(feature_indices * len(batch) + text_indices)
    feature_indices, text_indices = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(batch)
    )
    is_toxic = batch["toxic"].to_numpy()[text_indices] == 1
    return unique_hashes.view(np.int64), *(
        np.bincount(feature_indices[mask], minlength=len(unique_hashes))
        for mask in (is_toxic, ~is_toxic)
    )


def _index_features(batch: pa.RecordBatch, vocabulary: Broadcast) -> tasks.Columns:
    text_indices, feature_indices = vocabulary.value.find(
        tasks.to_utf8_bytes(batch["text"])
    )
    offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
    return (
        batch["draw"],
        batch["toxic"],
        pa.ListArray.from_arrays(offsets, feature_indices),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))
