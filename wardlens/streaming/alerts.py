"""Alerts for 30-day readmissions, updated when late-arriving records change a patient's history.

Per-key streaming state would put the walk-in patient ID's entire history into one task. Instead, all
stay dates are stored in a table, and each micro-batch reads only the relevant period partitions.
Stays are partitioned by their last day, so one that ends far in the future gets its own partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, max_by, struct, unix_date

from wardlens.functions.stays import READMISSION_WINDOW_DAYS
from wardlens.jobs.workspace import Workspace
from wardlens.operators.dedup import keep_last
from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.sequences import with_next_row
from wardlens.operators.skew import join_skewed
from wardlens.parallel import run_concurrently
from wardlens.plans.history import (
    STAY_ORDER,
    days_to_next_stay,
    patient_hot_keys,
    readmission_flag,
)
from wardlens.sources import schemas
from wardlens.sources.raw import RawTables
from wardlens.sources.scratch import stage
from wardlens.sources.tables import KeyedTable, StoredTable
from wardlens.streaming.stream import Stream, for_each_batch

PERIOD_DAYS = 90

ADMISSION_DATES_SCHEMA = schemas.columns(
    patient_id=schemas.ID,
    admission_date=schemas.DATE,
    admission_id=schemas.ID,
    discharge_date=schemas.DATE,
    batch_id=schemas.ID,
)

# Links a stay to the same patient's immediately preceding stay.
READMISSION_LINK_SCHEMA = schemas.columns(
    admission_id=schemas.ID,
    patient_id=schemas.ID,
    previous_admission_id=schemas.ID,
    gap_days=schemas.INT,
    previous_admission_date=schemas.DATE,
)


def current_alerts(workspace: Workspace) -> DataFrame:
    """Return the stored alerts: each readmission with its previous stay and the gap in days."""
    return (
        _get_links_table(workspace)
        .read()
        .filter(readmission_flag() == 1)
        .drop("previous_admission_date")
    )


def readmission_alerts(workspace: Workspace, raw: RawTables) -> Stream:
    """Keep current_alerts up to date. Each micro-batch writes only the alerts it creates, updates or retracts."""
    last_day = unix_date(greatest("admission_date", "discharge_date"))
    history = workspace.table(
        "stay_history",
        ADMISSION_DATES_SCHEMA,
        floor(last_day / PERIOD_DAYS).cast("string"),
    )
    links = _get_links_table(workspace)

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        existing_df = _find_related_admissions(history, incoming_df).filter(
            col("batch_id") < batch_id
        )
        tasks = {
            "history": partial(history.append_once, incoming_df, batch_id),
            "links": lambda: links.merge(
                _compute_changed_links(incoming_df, existing_df, batch_id)
            ),
        }
        run_concurrently(workspace.spark, tasks)

    writer = for_each_batch(
        raw.arrivals("admissions").select("patient_id", *STAY_ORDER, "discharge_date"),
        update_alerts,
    )
    return Stream(
        workspace, "readmission_alerts", writer, partial(current_alerts, workspace)
    )


def _get_links_table(workspace: Workspace) -> KeyedTable:
    """Return the links table, which keeps the latest predecessor for each admission.

    A late-arriving record can only replace a stay's predecessor with a more recent one.
    """
    deduplicate = partial(
        keep_last,
        keys=["admission_id"],
        order=["previous_admission_date", "previous_admission_id"],
    )
    return workspace.keyed_table(
        "readmission_alerts", READMISSION_LINK_SCHEMA, ["admission_id"], deduplicate
    )


def _find_related_admissions(history: StoredTable, incoming_df: DataFrame) -> DataFrame:
    """Return stored stays of the batch's patients that could follow an incoming stay or trigger an alert for one.

    The scan starts one readmission window before the earliest incoming admission, which covers nearly
    all of them. Older partitions are read only if the last stay found before a patient's incoming stays
    began in one, since another stay may fall in between. A long stay therefore adds no cost until
    that patient's next stay arrives.
    """
    if not history.version:
        return history.read()
    start_day = unix_date("admission_date")
    end_day = unix_date("discharge_date")
    patients_df = stage(
        incoming_df.groupBy("patient_id").agg(F.min(start_day).alias("first_arrival"))
    )
    min_incoming_day = patients_df.agg(F.min("first_arrival")).first()[0]
    if min_incoming_day is None:
        return history.read(lambda period: False)

    cutoff_period = (min_incoming_day - READMISSION_WINDOW_DAYS) // PERIOD_DAYS
    pruned_df = history.read(lambda period: int(period) >= cutoff_period)
    hot_keys = patient_hot_keys(incoming_df)
    recent_df = stage(join_skewed(pruned_df, broadcast_if_small(patients_df), hot_keys))

    prior_stays = recent_df.filter(start_day < col("first_arrival")).groupBy(
        "patient_id", "first_arrival"
    )
    last_stay_df = prior_stays.agg(
        F.max(start_day).alias("began"),
        max_by(end_day, struct(*STAY_ORDER)).alias("ended"),
    )
    is_within_window = col("ended") >= col("first_arrival") - READMISSION_WINDOW_DAYS
    unresolved_df = last_stay_df.filter(
        is_within_window & (col("began") < cutoff_period * PERIOD_DAYS)
    )
    lookback_start_day = unresolved_df.agg(F.min("began")).first()[0]
    if lookback_start_day is None:
        return recent_df.drop("first_arrival")
    older_df = history.read(
        lambda period: lookback_start_day // PERIOD_DAYS <= int(period) < cutoff_period
    )
    matched_older_df = stage(
        join_skewed(older_df, broadcast_if_small(unresolved_df), hot_keys, "left_semi")
    )
    return recent_df.drop("first_arrival").unionByName(matched_older_df)


def _compute_changed_links(
    incoming_df: DataFrame, existing_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return links for incoming readmissions and for stored stays that now directly follow an incoming stay.

    The stored stays are included whether or not they are readmissions.
    """
    stays_df = incoming_df.unionByName(existing_df)
    with_next_df = with_next_row(
        stays_df, [*STAY_ORDER, "batch_id"], patient_hot_keys(stays_df)
    )
    is_new_alert = (col("next.batch_id") == batch_id) & (readmission_flag() == 1)
    is_updated_link = (col("next.batch_id") < batch_id) & (col("batch_id") == batch_id)
    changed_df = with_next_df.withColumn("gap_days", days_to_next_stay()).filter(
        is_new_alert | is_updated_link
    )
    links_df = changed_df.select(
        "next.admission_id", "patient_id", "admission_id", "gap_days", "admission_date"
    )
    return links_df.toDF(*READMISSION_LINK_SCHEMA.names)
