"""Point-in-time features of a patient's prior stays, as of each admission date.

A stay enters the history on its discharge date or the day after admission, whichever is later,
so open stays are never included. Dates are used as received, even if discharge precedes admission.

There is no self-join. Each stay emits two deltas to its patient's features: when it enters the
history and when it leaves the lookback window. For hot patient ids, deltas are pre-aggregated by
day before any window function runs, so each window partition has at most one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from wardlens.functions.stays import flag, is_emergency, stay_length
from wardlens.operators.sizing import estimate_partitions_for_expansion
from wardlens.operators.skew import HotKeys, join_skewed

LOOKBACK_DAYS = 365
INPUT_COLUMNS = (
    "admission_id",
    "patient_id",
    "admission_date",
    "discharge_date",
    "admission_type",
    "diagnosis",
)
COUNT_FEATURES = (
    "prior_stays",
    "recent_stays",
    "recent_emergencies",
    "recent_bed_days",
    "recent_diagnoses",
)
HISTORY_FEATURES = (COUNT_FEATURES[0], "days_since_discharge", *COUNT_FEATURES[1:])


def with_history_features(
    stays: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add the patient's HISTORY_FEATURES to each stay, as of its admission_date.

    Recent stays are those discharged at most ``lookback_days`` before that date. Their bed days count
    in full even if they overlap, and distinct diagnoses are counted by exact string match. With no
    history, ``days_since_discharge`` is null and the counts are 0.

    Only INPUT_COLUMNS are required. Other columns are carried through the shuffle, so drop unneeded ones first.
    """
    hot_keys = HotKeys(stays, "patient_id", spread_by="admission_id")
    if not hot_keys.sizes:
        return _compute_history_per_stay(stays, lookback_days)
    non_skewed = _compute_history_per_stay(
        stays.filter(~hot_keys.is_heavy()), lookback_days
    )
    return non_skewed.union(
        _compute_history_per_day(stays.filter(hot_keys.is_heavy()), lookback_days)
    )


def _compute_history_per_stay(stays: DataFrame, lookback_days: int) -> DataFrame:
    """Compute features with one shuffle by patient, ordering each stay after that day's deltas in the window."""
    partitioned = stays.repartition(
        estimate_partitions_for_expansion(stays), "patient_id"
    )
    is_admission = col("step") == 0
    events = _build_stay_events(partitioned, lookback_days).select(
        "patient_id",
        when(~is_admission, col("diagnosis")).alias("diagnosis"),
        "day",
        is_admission.alias("asked"),
        when(is_admission, struct(*stays.columns)).alias("stay"),
        *_event_deltas(),
    )
    feature_cols = _history_feature_columns(
        _cumulative_day_window("patient_id").orderBy("day", "asked")
    )
    return (
        _with_diagnosis_deltas(events)
        .select("stay", "asked", *feature_cols)
        .filter("asked")
        .select("stay.*", *HISTORY_FEATURES)
    )


def _compute_history_per_day(stays: DataFrame, lookback_days: int) -> DataFrame:
    """Pre-aggregate deltas by day before windowing, then join the daily features back to the stays."""
    events = _build_stay_events(stays, lookback_days).select(
        "patient_id", "diagnosis", "day", *_event_deltas()
    )

    def aggregate_daily(deltas: DataFrame, *by: str) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in COUNT_FEATURES if name in deltas.columns
        )
        return deltas.groupBy("patient_id", *by, "day").agg(
            F.max("discharged").alias("discharged"), *sums
        )

    daily_deltas = aggregate_daily(
        _with_diagnosis_deltas(aggregate_daily(events, "diagnosis"))
    )
    features = daily_deltas.select(
        struct("patient_id", "day").alias("_visit"),
        *_history_feature_columns(_cumulative_day_window("patient_id")),
    )
    keyed_stays = stays.withColumn(
        "_visit", struct("patient_id", _to_epoch_day("admission_date").alias("day"))
    )
    enriched = join_skewed(
        keyed_stays, features, HotKeys(keyed_stays, "_visit", spread_by="admission_id")
    )
    return enriched.select(*stays.columns, *HISTORY_FEATURES)


def _build_stay_events(stays: DataFrame, lookback_days: int) -> DataFrame:
    """Explode each stay into dated events: admission (``step`` 0) and, if closed, history entry (1) and expiry (-1)."""
    admission_day = _to_epoch_day("admission_date")
    discharge_day = _to_epoch_day("discharge_date")
    entry_day = greatest(admission_day + 1, discharge_day)
    day_by_step = {
        0: admission_day,
        1: entry_day,
        -1: greatest(discharge_day + lookback_days + 1, entry_day),
    }
    events = (
        struct(day.alias("day"), lit(step).alias("step"))
        for step, day in day_by_step.items()
    )
    return stays.select("*", inline(array(*events))).filter(
        (col("step") == 0) | isnotnull("discharge_date")
    )


def _event_deltas() -> list[Column]:
    """Return each event's deltas to the running totals, plus the discharge day for history entry events."""
    step = col("step")
    return [
        when(step == 1, _to_epoch_day("discharge_date")).alias("discharged"),
        flag(step == 1).alias("prior_stays"),
        step.alias("recent_stays"),
        (step * is_emergency()).alias("recent_emergencies"),
        (step * stay_length()).alias("recent_bed_days"),
    ]


def _history_feature_columns(window: WindowSpec) -> list[Column]:
    return [
        (col("day") - F.max("discharged").over(window))
        .cast("int")
        .alias("days_since_discharge"),
        *(
            coalesce(F.sum(name).over(window), lit(0)).alias(name)
            for name in COUNT_FEATURES
        ),
    ]


def _with_diagnosis_deltas(deltas: DataFrame) -> DataFrame:
    """Add distinct-count deltas: +1 when a diagnosis's recent stay count rises from 0, -1 when it returns to 0."""
    running_count = F.sum("recent_stays").over(
        _cumulative_day_window("patient_id", "diagnosis")
    )
    diagnosis_delta = flag(running_count > 0) - flag(
        running_count - col("recent_stays") > 0
    )
    return deltas.withColumn(
        "recent_diagnoses", when(isnotnull("diagnosis"), diagnosis_delta)
    ).drop("diagnosis")


def _cumulative_day_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _to_epoch_day(date_col: str) -> Column:
    return unix_date(date_col).cast("long")
