"""Streaming jobs for incoming admissions and their corrections."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.functions.money import total_or_zero
from wardlens.functions.stays import month_start, format_month
from wardlens.jobs import corrections
from wardlens.jobs.workspace import Workspace
from wardlens.operators.lookup import broadcast_if_small
from wardlens.plans.cleaning import normalize_stays
from wardlens.plans.tallies import (
    aggregate_measures,
    total_billed,
    kpi_columns,
    with_measures,
)
from wardlens.session import clone_session
from wardlens.sources import schemas
from wardlens.sources.raw import RawTables
from wardlens.streaming.stream import Stream, for_each_batch

# Each micro-batch commits one file per state partition, so keep the count low for a few dozen running totals.
STATE_PARTITIONS = 4


def load_stays(workspace: Workspace, raw: RawTables) -> Stream:
    """Normalize stays and append them with department names. The file sink's log ensures exactly-once output."""
    enriched_df = normalize_stays(raw.arrivals("admissions")).join(
        broadcast_if_small(raw["departments"]), "department_id", "left"
    )
    stays_df = enriched_df.select(*schemas.ADMISSION_SCHEMA.names, "department_name")
    path = workspace.path("arrived_admissions")
    writer = stays_df.writeStream.format("parquet").option("path", path)
    reader = workspace.spark.read.schema(stays_df.schema)
    return Stream(workspace, "arrived_admissions", writer, lambda: reader.parquet(path))


def monthly_trend(workspace: Workspace, raw: RawTables) -> Stream:
    """Aggregate stay counts and raw billing amounts by admission month. State holds one row per month."""
    raw = _with_state_partitions(raw)
    monthly_df = aggregate_measures(
        with_measures(raw.arrivals("admissions")), month_start()
    ).select(
        format_month(),
        col("stays").alias("admissions_count"),
        total_or_zero(total_billed()).alias("billed"),
        (col("stays") - col("bills")).alias("unbilled_count"),
    )
    return _build_totals_stream(workspace, "live_monthly_trend", monthly_df)


def department_kpis(workspace: Workspace, raw: RawTables) -> Stream:
    """Compute KPIs for each known department. State holds one row per department name."""
    raw = _with_state_partitions(raw)
    enriched_df = with_measures(normalize_stays(raw.arrivals("admissions"))).join(
        broadcast_if_small(raw["departments"]), "department_id"
    )
    kpis_df = aggregate_measures(enriched_df, "department_name").select(
        "department_name", *kpi_columns()
    )
    return _build_totals_stream(
        workspace,
        "live_department_kpis",
        kpis_df.withColumnRenamed("total_revenue", "billed"),
    )


def apply_updates(workspace: Workspace, raw: RawTables) -> Stream:
    """Upsert each micro-batch of corrections into the stays table shared with the batch job."""
    table = corrections.get_or_create_stays_table(workspace, raw["admissions"])
    updates_df = raw.arrivals("admission_updates")
    writer = for_each_batch(
        updates_df,
        lambda batch_df, _: table.merge(corrections.deduplicate_updates(batch_df)),
    )
    return Stream(workspace, "corrected_admissions", writer, table.read)


def _with_state_partitions(raw: RawTables) -> RawTables:
    """Bind the tables to a cloned session, since its shuffle partition count sets the number of state partitions."""
    return replace(
        raw,
        spark=clone_session(
            raw.spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
        ),
    )


def _build_totals_stream(
    workspace: Workspace, name: str, totals_df: DataFrame
) -> Stream:
    table = workspace.table(name, totals_df.schema)
    writer = for_each_batch(
        totals_df, lambda batch_df, _: table.replace(batch_df)
    ).outputMode("complete")
    return Stream(workspace, name, writer, table.read)
