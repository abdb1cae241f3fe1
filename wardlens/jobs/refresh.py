"""Resumable end-to-end pipelines from the raw tables to the reports, charts, model and export."""

from functools import partial

from pyspark.sql import DataFrame

from wardlens.jobs import corrections, ingest, load, modelling, reports
from wardlens.jobs.intake import TablesWithIntake
from wardlens.jobs.workspace import Workspace
from wardlens.models.classifiers import CANDIDATES
from wardlens.models.tree_rows import MAX_FIT_ROWS
from wardlens.parallel import run_concurrently
from wardlens.plans.hospital import Hospital, SummedHospital
from wardlens.sources.literals import create_literal_df
from wardlens.sources.raw import RawTables


def full_refresh(
    raw: RawTables,
    workspace: Workspace,
    labels: str = "recorded",
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Run the load, explore, train and export stages in order, and return the number of rows each processed.

    There is no separate progress log that could get out of sync with the outputs. A stage counts as
    complete, and is skipped, if and only if the source of its published release matches the current input.
    """
    existing_release = workspace.warehouse.made_from(load.delivery_id(raw, labels))
    warehouse = existing_release or load.load_warehouse(raw, workspace, labels)
    releases = {"load": warehouse}
    train = partial(modelling.train_and_publish, max_fit_rows=max_fit_rows)
    for stage, output, source, publish in (
        (
            "explore",
            workspace.output(reports.CHARTS),
            warehouse.name,
            reports.publish_charts,
        ),
        (
            "train",
            workspace.model,
            modelling.training_id(warehouse, CANDIDATES, max_fit_rows),
            train,
        ),
        (
            "export",
            workspace.output(reports.EXPORT),
            warehouse.name,
            reports.publish_export,
        ),
    ):
        releases[stage] = output.made_from(source) or publish(workspace)
    summary_rows = [
        (stage_no, stage, releases[stage].facts["rows"])
        for stage_no, stage in enumerate(releases, start=1)
    ]
    return create_literal_df(
        raw.spark, summary_rows, "stage_no int, stage string, row_count bigint"
    )


def take_in(
    raw: RawTables,
    workspace: Workspace,
    patient_lines: DataFrame,
    admission_lines: DataFrame,
    updates: DataFrame,
) -> DataFrame:
    """Merge incoming patients, admissions and corrections into the warehouse, and refresh its ten reports.

    Records accumulate across runs; the raw patients and admissions only seed the first run. For each
    admission, the latest update takes precedence, then the stored record, then the first delivered one.
    The selected records are cleaned together from their raw values, so an imputed billing amount reflects
    its department's current median. Rejected lines are written to ingest.quarantine_table.

    The four tables are replaced in one atomic commit and the reports in a second. A rerun resumes an
    interrupted run, and a run with no new data changes neither output. Returns the stored admissions, each
    with its ``origin`` and the number of ``patient_rows`` matching its patient_id.
    """
    intake_jobs = {
        "patients": lambda: ingest.append_patients(
            workspace, raw["patients"], patient_lines
        ),
        "stays": lambda: ingest.append_stays(workspace, admission_lines),
        "corrections": lambda: corrections.apply_updates(
            workspace, raw["admissions"], updates
        ),
    }
    run_concurrently(raw.spark, intake_jobs)
    tables = TablesWithIntake.of(raw, workspace)
    existing_release = workspace.warehouse.made_from(
        load.delivery_id(tables, "recorded")
    )
    warehouse = existing_release or load.load_warehouse(tables, workspace)
    if workspace.output(reports.REPORTS).made_from(warehouse.name):
        hospital = Hospital(warehouse)
    else:
        hospital = SummedHospital(warehouse)
        reports.publish_reports(workspace, hospital)

    return hospital.with_patient_rows(warehouse[load.TRACED_STAYS])
