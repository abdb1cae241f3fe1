"""Publish the business reports, the exploratory chart tables and the export for BI tools."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens import settings
from wardlens.jobs.workspace import Workspace
from wardlens.parallel import run_concurrently
from wardlens.plans import charts, extracts
from wardlens.plans.hospital import Hospital, JoinedHospital, SummedHospital
from wardlens.plans.reports import BUSINESS_REPORTS
from wardlens.sources.literals import create_literal_df
from wardlens.sources.releases import Release
from wardlens.sources.scratch import stage

REPORTS = "reports"
CHARTS = "charts"
EXPORT = "export"


def publish_reports(
    workspace: Workspace, summed: SummedHospital | None = None
) -> DataFrame:
    """Save all ten reports from one state of the warehouse, and list them with their row counts.

    The stays are added up once for all of them, unless the caller has the current warehouse ``summed`` already.
    """
    warehouse = workspace.warehouse.current()
    with workspace.output(REPORTS).publish(source=warehouse.name) as release:
        hospital = summed or SummedHospital(warehouse)

        def save(report: Callable[[Hospital], DataFrame]) -> None:
            release.save(report.__name__, report(hospital))

        saved = run_concurrently(
            workspace.spark,
            {report.__name__: partial(save, report) for report in BUSINESS_REPORTS},
        )
    listing = [
        (number, name, release.row_count(name))
        for number, name in enumerate(saved, start=1)
    ]
    return create_literal_df(
        workspace.spark, listing, "report_no int, report string, row_count bigint"
    )


def publish_charts(workspace: Workspace) -> Release:
    """Save the six chart tables and the ``key_figures``. The stays are read and joined once for all of them."""
    warehouse = workspace.warehouse.current()
    hospital = Hospital(warehouse)
    with workspace.output(CHARTS).publish(source=warehouse.name) as release:
        tallies = stage(
            charts.pre_aggregate(
                charts.build_eda_measures(hospital, hospital.admissions)
            )
        )
        release.save_all(
            {
                "revenue_by_department": charts.revenue_by_department(tallies),
                "monthly_admissions": charts.monthly_admissions(tallies),
                "patient_age_histogram": charts.patient_age_histogram(
                    hospital.patients
                ),
                "readmission_by_department": charts.readmission_by_department(tallies),
                "stay_box_by_department": charts.stay_box(tallies),
                "insurance_share": charts.insurance_share(tallies),
                "key_figures": charts.key_figures(tallies),
            }
        )
        release.facts["rows"] = tallies.agg(F.sum("stays")).first()[0] or 0
    return release


def publish_export(workspace: Workspace) -> Release:
    """Save the flat table as ``stays.csv``, and note its numbers of ``rows`` and ``columns``.

    The files are compressed as settings.csv_compression says.
    """
    warehouse = workspace.warehouse.current()
    with workspace.output(EXPORT).publish(source=warehouse.name) as release:
        flat = extracts.build_flat_table(JoinedHospital(warehouse))
        release.save_csv("stays", flat, settings.get_csv_compression(workspace.spark))
        release.facts.update(
            rows=release.row_count("stays.csv"), columns=len(flat.columns)
        )
    return release
