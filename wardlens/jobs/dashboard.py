"""Maintain the dashboard's wide table and publish the tables for each tab."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from wardlens.jobs.workspace import Workspace
from wardlens.parallel import run_concurrently
from wardlens.plans import charts, dashboard
from wardlens.plans.dashboard import FILTER_KEY, Selection
from wardlens.plans.hospital import Hospital
from wardlens.plans.tallies import aggregate_measures, with_measures
from wardlens.sources.releases import Release
from wardlens.sources.scratch import stage

STAR = "star"
DASHBOARD = "dashboard"
SELECTION = "dashboard_selection"
AGE_COLUMNS = ("age", "age_group", "gender")


def get_or_build_wide_table(workspace: Workspace, warehouse: Release) -> Release:
    """Return the release with the wide ``stays`` table and its ``filter_options``, built once per warehouse release.

    The table is partitioned by ``year`` and sorted by date within each file, so date filters prune partitions
    and skip Parquet pages. Partitioning by month would require another shuffle to avoid small files.
    """
    output = workspace.output(STAR)
    release = output.made_from(warehouse.name)
    if release is None or "filter_options" not in release.tables:
        with output.publish(source=warehouse.name) as release:
            wide_df = dashboard.join_star_schema(Hospital(warehouse)).withColumn(
                "year", year("admission_date")
            )
            stays_df = release.save(
                "stays",
                wide_df.sortWithinPartitions("year", "admission_date"),
                partition_by=["year"],
            )
            release.save("filter_options", dashboard.filter_options(stays_df))
    return release


def refresh_dashboard(workspace: Workspace, filters: DataFrame | Selection) -> Release:
    """Publish ``headline``, ``filter_options`` and every tab's tables for saved filters or a single selection.

    A single selection is published to a separate output, and its tabs scan only the matching part of the wide table.
    """
    warehouse = workspace.warehouse.current()
    wide_release = get_or_build_wide_table(workspace, warehouse)
    output = workspace.output(DASHBOARD)
    stays_df = wide_release["stays"]
    if isinstance(filters, Selection):
        output = workspace.output(SELECTION)
        stays_df = filters.narrow(stays_df)
        filters = filters.as_filters(workspace.spark)

    with output.publish(source=warehouse.name) as release:
        selected = dashboard.apply_filters(
            with_measures(stays_df), filters, warehouse["departments"]
        )
        # Each of the four scans of the stays reads only the few columns it needs.
        steps = {
            "totals": partial(_save_totals, release, selected, filters),
            "ages": partial(_save_ages, release, selected),
            "diagnoses": partial(
                release.save, "top_diagnoses", dashboard.top_diagnoses(selected)
            ),
            "patients": partial(
                _save_patients, release, selected, filters, warehouse["patients"]
            ),
            "menu": partial(
                release.save, "filter_options", wide_release["filter_options"]
            ),
        }
        run_concurrently(workspace.spark, steps)
    return release


def _save_totals(release: Release, selected: DataFrame, filters: DataFrame) -> None:
    """Save the aggregates by department, month, length of stay and insurer from a single scan of the stays."""
    aggregated_df = stage(charts.pre_aggregate(selected, FILTER_KEY))
    release.save_all(
        {
            "headline": dashboard.compute_kpis(aggregated_df, filters),
            "monthly_admissions": charts.monthly_admissions(aggregated_df, FILTER_KEY),
            "revenue_by_department": charts.revenue_by_department(
                aggregated_df, FILTER_KEY
            ),
            "insurance_share": charts.insurance_share(aggregated_df, FILTER_KEY),
            "department_summary": dashboard.department_summary(aggregated_df),
            "stay_box": charts.stay_box(aggregated_df, FILTER_KEY),
        }
    )


def _save_ages(release: Release, selected: DataFrame) -> None:
    age_counts_df = stage(
        aggregate_measures(
            selected.select("filter_id", *AGE_COLUMNS, "stays"),
            "filter_id",
            *AGE_COLUMNS
        )
    )
    release.save_all(
        {
            "age_histogram": dashboard.age_histogram(age_counts_df),
            "age_groups": dashboard.age_groups(age_counts_df),
        }
    )


def _save_patients(
    release: Release, selected: DataFrame, filters: DataFrame, patients: DataFrame
) -> None:
    release.save(
        "high_risk_patients", dashboard.high_risk_patients(selected, filters, patients)
    )
