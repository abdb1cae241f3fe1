"""Language identification using one Kneser-Ney character model per language.

A text is assigned the language whose model gives the lowest cross-entropy per character. It is rejected
if that value exceeds the language's threshold, as happens for noise and unseen languages. Thresholds
are calibrated on a held-out tenth of the training texts, using models trained on the rest.
The final models are trained on all texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from wardlens.llm import tasks
from wardlens.llm.kneser_ney import (
    CharacterModel,
    Grams,
    cross_entropies,
    estimate_models,
)
from wardlens.llm.words import split_unicode_words
from wardlens.sources.literals import literal_value
from wardlens.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"
ORDER = 4
FALSE_REJECTION_RATE = 0.001

MAX_LANGUAGES = 500

CALIBRATION_FOLDS = 10
MIN_CALIBRATION_TEXTS = 5

# Minimum margin in bits between a language's median cross-entropy and its threshold, however similar its texts are.
MIN_MARGIN = 1.5

# Mean cross-entropy is noisier for short texts, so the threshold for n characters is raised by SCATTER / sqrt(n) bits.
SCATTER = 10.0

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over alphabetically sorted ``languages``, each with a model and a threshold in bits per character."""

    order: int
    languages: Sequence[str]
    models: Sequence[CharacterModel]
    limits: np.ndarray

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on each row's full ``text``.

        The score is a confidence from 0 to 1, normalized over all languages plus an unknown language
        scored at the threshold. Ties go to the first language. Text that is null or has no letters is
        labelled ``und`` and rejected, with score 0 and null cross-entropy. If no language was trained,
        other texts are also ``und`` but are not rejected. All rows and columns are preserved, except
        that existing columns with these four names are overwritten.
        """
        prediction = self._finding(docs_df.sparkSession)
        return docs_df.withColumns(
            {name: prediction[name] for name in _PREDICTION_FIELDS}
        )

    def drop_rejected(self, docs_df: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving the rest unchanged."""
        return docs_df.filter(~self._finding(docs_df.sparkSession)["rejected"])

    def classify(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return the ``identify`` columns plus ``allowance``, the length-based threshold adjustment in bits."""
        normalized = [_normalize_text(text) for text in texts]
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in normalized], bool
        )
        entropies = (
            cross_entropies(self.models, normalized, self.order)
            if self.models
            else np.zeros((1, len(texts)))
        )
        best_index = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        sqrt_length = np.sqrt([len(text) for text in normalized])
        threshold = np.append(self.limits, np.inf)[best_index] + SCATTER / sqrt_length
        # Characters are not independent, so scale the evidence by the square root of the text length.
        score = np.exp2(
            -np.logaddexp2.reduce(
                (min_entropy - np.vstack([entropies, threshold])) * sqrt_length
            )
        )

        has_prediction = has_letter & bool(self.models)
        language = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_prediction, best_index, len(self.languages))
        )
        rejected = ~has_letter | (min_entropy > threshold)
        fields = [
            language,
            score * has_prediction,
            pa.array(min_entropy, mask=~has_prediction),
            rejected,
            SCATTER / sqrt_length,
        ]
        return pa.StructArray.from_arrays(fields, [*_PREDICTION_FIELDS, "allowance"])

    def _finding(self, spark: SparkSession) -> Column:
        identifier = spark.sparkContext.broadcast(self)
        fields = ", ".join(
            f"{name} {dtype}"
            for name, dtype in (_PREDICTION_FIELDS | {"allowance": "double"}).items()
        )
        return tasks.make_text_udf(
            spark, lambda texts: identifier.value.classify(texts), f"struct<{fields}>"
        )("text")


def fit_languages(
    docs_df: DataFrame,
    order: int = ORDER,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_grams: int | None = None,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    At most about ``false_rejection_rate`` of unseen texts in a trained language will be rejected. A language with
    too few distinct texts to calibrate rejects none. If there are no labelled rows, no language is trained.
    More than MAX_LANGUAGES distinct ``lang`` values suggests the wrong column and raises ValueError.

    By default the models store every n-gram, at up to 32 bytes each. To limit memory use, ``max_grams`` prunes
    them to that many n-grams in total. Budget unused by small languages is reallocated to larger ones.
    """
    labelled_df = docs_df.select(col("lang").cast("string"), "text").dropna()
    languages_df = (
        docs_df.select(col("lang").cast("string"))
        .dropna()
        .distinct()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in languages_df.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")

    # Split on the text hash so duplicates can't leak between the training and holdout sets.
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    with scratch_scope():
        counts_df = _count_model_ngrams(labelled_df, languages, is_holdout, order)
        models = estimate_models(counts_df, order, max_grams, sharing=len(languages))

    def build_uncalibrated(first_model_id: int) -> LanguageIdentifier:
        by_language = {
            name: models[model_id]
            for model_id, name in enumerate(languages, first_model_id)
            if model_id in models
        }
        return LanguageIdentifier(
            order,
            list(by_language),
            list(by_language.values()),
            np.full(len(by_language), np.inf),
        )

    identifier = build_uncalibrated(0)
    calibration_identifier = build_uncalibrated(len(languages))
    thresholds = _calibrate_thresholds(
        calibration_identifier, labelled_df.filter(is_holdout), false_rejection_rate
    )
    return replace(
        identifier,
        limits=np.array(
            [thresholds.get(name, np.inf) for name in identifier.languages]
        ),
    )


def _count_model_ngrams(
    labelled_df: DataFrame, languages: list[str], is_holdout: Column, order: int
) -> DataFrame:
    """Count n-grams for each language's final and calibration models in one pass. Final models get the lower IDs."""
    language_index = (
        array_position(literal_value(languages, "array<string>"), col("lang")) - 1
    )
    texts_df = labelled_df.select(
        (language_index * 2 + is_holdout.cast("int")).alias("group"), "text"
    )
    partial_counts_df = tasks.map_batches(
        texts_df,
        partial(_count_batch_ngrams, order=order),
        "group int, gram string, count long",
    )
    counts_df = partial_counts_df.groupBy(
        shiftright("group", 1).alias("model"), "gram"
    ).agg(
        F.sum("count").alias("count"),
        F.sum(when(col("group") % 2 == 0, col("count"))).alias("trial_count"),
    )
    staged_df = stage(counts_df)
    train_counts_df = staged_df.select(
        col("model") + len(languages), "gram", "trial_count"
    ).filter("trial_count > 0")
    return staged_df.drop("trial_count").union(train_counts_df)


def _count_batch_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tasks.Columns]:
    grouped = (
        rows.filter(pc.field("group") == group)
        for rows in batches
        for group in rows["group"].unique()
    )
    for batch in tasks.slice_batches(grouped):
        for _, ngrams in Grams.in_steps(
            [
                _normalize_text(text).lstrip()
                for text in tasks.to_utf8_bytes(batch["text"])
            ],
            order,
        ):
            yield pa.repeat(
                batch["group"][0], len(ngrams.distinct)
            ), ngrams.spellings(), np.bincount(ngrams.which)


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout_df: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    """Compute rejection thresholds per predicted language, so wrong labels don't skew them. Duplicates count once."""
    predictions_df = holdout_df.select(
        identifier._finding(holdout_df.sparkSession).alias("finding")
    ).select("finding.*")
    distinct_df = predictions_df.select(
        "lang_pred", "cross_entropy", "allowance"
    ).distinct()
    upper_quantile = percentile_approx(
        col("cross_entropy") - col("allowance"), 1 - false_rejection_rate
    )
    threshold = greatest(
        upper_quantile, percentile_approx("cross_entropy", 0.5) + MIN_MARGIN
    )
    thresholds_df = distinct_df.groupBy("lang_pred").agg(
        when(count("cross_entropy") >= MIN_CALIBRATION_TEXTS, threshold)
    )
    return {
        language: threshold
        for language, threshold in thresholds_df.collect()
        if threshold is not None
    }


def _normalize_text(text: bytes) -> str:
    """Return the lowercased words, each followed by a space, or a single space if there are no words."""
    return " ".join(split_unicode_words(text, "LM")) + " "
