"""The command line: one command per job, each taking its input and output locations."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import (
    adhoc,
    corrections,
    dashboard,
    ingest,
    load,
    modelling,
    refresh,
    reports,
)
from wardlens.jobs.intake import TablesWithIntake
from wardlens.jobs.workspace import Workspace
from wardlens.models.classifiers import CANDIDATES
from wardlens.models.features import build_examples
from wardlens.models.requests import build_form_options
from wardlens.models.training import NoExamples
from wardlens.models.tree_rows import MAX_FIT_ROWS
from wardlens.plans.dashboard import ALL_DEPARTMENTS, Selection
from wardlens.plans.deliveries import ADMISSION_LAYOUT, PATIENT_LAYOUT
from wardlens.plans.hospital import Hospital
from wardlens.queries.catalog import get_entry_points
from wardlens.session import get_or_create_session
from wardlens.sources.csv_files import read_lines
from wardlens.sources.raw import FORMATS, MissingColumns, RawTables
from wardlens.sources.releases import NotPublished, Release
from wardlens.sources.versions import ConcurrentWrite
from wardlens.streaming.catalog import STREAMS

LAYOUTS = {layout.name: layout for layout in (ADMISSION_LAYOUT, PATIENT_LAYOUT)}


class Commands:
    """Each method is the command of its name, and its docstring is that command's help."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark, self.args = spark, args
        self.raw = (
            RawTables(spark, args.input, args.format, args.single_line_records)
            if "format" in args
            else None
        )
        self.workspace = (
            Workspace(spark, args.workspace) if "workspace" in args else None
        )
        if "with_intake" in args and args.with_intake:
            self.raw = TablesWithIntake.of(self.raw, self.workspace)

    def refresh(self) -> None:
        """Load, explore, train and export, skipping what is already done for this input."""
        self._print(
            refresh.full_refresh(
                self.raw, self.workspace, self.args.labels, self.args.max_fit_rows
            )
        )

    def load(self) -> None:
        """Clean the four delivered tables and replace the warehouse with them."""
        self._print(
            load.load_summary(
                load.load_warehouse(self.raw, self.workspace, self.args.labels)
            )
        )

    def take_in(self) -> None:
        """Carry delivered CSV files and the corrections into the warehouse, and save the reports anew."""
        lines = (
            read_lines(self.spark, files)
            for files in (self.args.patient_files, self.args.stay_files)
        )
        stays = refresh.take_in(
            self.raw, self.workspace, *lines, self.raw["admission_updates"]
        )
        self._print(stays.groupBy("origin").count())

    def reports(self) -> None:
        """Save the ten business reports."""
        self._print(reports.publish_reports(self.workspace))

    def explore(self) -> None:
        """Save the exploratory chart tables and key figures."""
        self._print_release(reports.publish_charts(self.workspace), "key_figures")

    def train(self) -> None:
        """Compare the readmission models and save the best."""
        release = modelling.train_and_publish(
            self.workspace, self.args.models, self.args.max_fit_rows
        )
        self._print_release(release, "comparison")

    def backtest(self) -> None:
        """Test year by year whether patient history improves the prediction of readmissions."""
        self._print_release(modelling.publish_backtest(self.workspace), "comparison")

    def export(self) -> None:
        """Write the flat CSV table for BI tools."""
        self._print_release(reports.publish_export(self.workspace))

    def dashboard(self) -> None:
        """Save the dashboard's tables for all saved filters."""
        self._print_release(
            dashboard.refresh_dashboard(self.workspace, self.raw["saved_filters"]),
            "headline",
        )

    def select(self) -> None:
        """Save the dashboard's tables for one department and range of dates."""
        selection = Selection(
            self.args.department, self.args.date_from, self.args.date_to
        )
        self._print_release(
            dashboard.refresh_dashboard(self.workspace, selection), "headline"
        )

    def score_stays(self) -> None:
        """Replace the risk list with the saved model's scores for the warehouse's stays."""
        self._print(
            modelling.score_stays(
                self.workspace,
                build_examples(Hospital(self.workspace.warehouse.current())),
            )
        )

    def form(self) -> None:
        """List the choices that the prediction form may offer for the saved model."""
        departments = self.workspace.warehouse.current()["departments"]
        self._print(
            build_form_options(
                departments, self.workspace.model.current()["category_codes"]
            )
        )

    def score_requests(self) -> None:
        """Answer the entries of the prediction form with the saved model."""
        self._print(
            modelling.answer_requests(
                self.workspace, self.raw["risk_requests"], self.raw["departments"]
            )
        )

    def ingest(self) -> None:
        """Load the sound records of delivered CSV files and quarantine the rest."""
        lines = read_lines(self.spark, self.args.files)
        self._print_release(
            ingest.ingest(self.workspace, lines, LAYOUTS[self.args.records]),
            "file_counts",
        )

    def append_patients(self) -> None:
        """Add the new people in delivered CSV files to the stored register."""
        lines = read_lines(self.spark, self.args.files)
        self._print(
            ingest.append_patients(self.workspace, self.raw["patients"], lines)
            .groupBy("source")
            .count()
        )

    def append_stays(self) -> None:
        """Add the new stays in delivered CSV files to those of earlier deliveries."""
        self._print(
            ingest.append_stays(self.workspace, read_lines(self.spark, self.args.files))
            .groupBy()
            .count()
        )

    def correct(self) -> None:
        """Merge corrections and late reports into the stored stays."""
        stays = corrections.apply_updates(
            self.workspace, self.raw["admissions"], self.raw["admission_updates"]
        )
        self._print(stays.groupBy("origin").count())

    def restate(self) -> None:
        """Bring the stored monthly figures up to date with the corrections."""
        self._print(
            corrections.restate_billing(
                self.workspace, self.raw["admissions"], self.raw["admission_updates"]
            )
        )

    def stream(self) -> None:
        """Work off the files that have arrived since the last run, or keep following them."""
        stream = STREAMS[self.args.name](
            self.workspace, replace(self.raw, files_per_batch=self.args.files_per_batch)
        )
        if self.args.every:
            stream.follow(self.args.every).awaitTermination()
        else:
            self._print(stream.catch_up())

    def sql(self) -> None:
        """Run SQL statements against the warehouse's tables."""
        script = (
            self.args.file.read_text(encoding="utf-8")
            if self.args.file
            else self.args.text
        )
        for result in adhoc.run_sql(self.workspace, script):
            self._print(result)

    def query(self) -> None:
        """Compute one result straight from the delivered Parquet tables."""
        result = get_entry_points()[self.args.name](self.spark, self.args.input)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            self._print(result)

    def show(self) -> None:
        """List where the tables of a published output lie, and print one of them."""
        self._print_release(
            self.workspace.output(self.args.output).current(), self.args.table
        )

    def unused(self) -> None:
        """List the replaced and unfinished folders, which may be removed while no job is running."""
        for folder in self.workspace.unused():
            print(folder)

    def _print(self, rows: DataFrame) -> None:
        rows.show(self.args.rows, truncate=False)

    def _print_release(self, release: Release, table: str | None = None) -> None:
        for name in sorted(release.tables):
            print(
                f"{name}: {release.row_count(name)} rows, {len(release.schema(name))} columns, {release.path(name)}"
            )
        if table:
            self._print(release[table])


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardlens", description="Hospital stay analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(
        method: Callable[[Commands], None],
        reads_input: bool = False,
        workspace: bool = True,
    ) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=method.__doc__, description=method.__doc__
        )
        command.set_defaults(run=method)
        if reads_input:
            command.add_argument(
                "--input", required=True, help="folder of the delivered tables"
            )
            command.add_argument(
                "--format", choices=FORMATS, default="parquet", help="their file format"
            )
            command.add_argument(
                "--single-line-records",
                action="store_true",
                help="no CSV value holds a line break, so files may split",
            )
        if workspace:
            command.add_argument(
                "--workspace",
                required=True,
                help="folder in which the jobs keep their outputs",
            )
        if method in (Commands.refresh, Commands.train):
            command.add_argument(
                "--max-fit-rows",
                type=int,
                default=MAX_FIT_ROWS,
                help="grow trees from so many rows",
            )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to print"
        )
        return command

    for method in (Commands.refresh, Commands.load):
        command = add(method, reads_input=True)
        command.add_argument(
            "--labels",
            choices=load.LABEL_SOURCES,
            default="recorded",
            help="source of the label",
        )
        command.add_argument(
            "--with-intake",
            action="store_true",
            help="take in the corrected and appended records",
        )
    for method in (
        Commands.reports,
        Commands.explore,
        Commands.export,
        Commands.score_stays,
        Commands.form,
    ):
        add(method)
    for method in (
        Commands.score_requests,
        Commands.dashboard,
        Commands.correct,
        Commands.restate,
    ):
        add(method, reads_input=True)

    command = add(Commands.take_in, reads_input=True)
    for files in ("--patient-files", "--stay-files"):
        command.add_argument(
            files, required=True, help="a CSV file, a folder of them or a pattern"
        )

    add(Commands.backtest)
    command = add(Commands.train)
    command.add_argument(
        "--models",
        nargs="+",
        choices=CANDIDATES,
        default=list(CANDIDATES),
        help="the candidates",
    )

    command = add(Commands.select)
    command.add_argument("--department", default=ALL_DEPARTMENTS)
    command.add_argument(
        "--from",
        dest="date_from",
        type=date.fromisoformat,
        help="first day; needs --to to count",
    )
    command.add_argument(
        "--to",
        dest="date_to",
        type=date.fromisoformat,
        help="last day; needs --from to count",
    )

    command = add(Commands.ingest)
    command.add_argument("records", choices=LAYOUTS)
    command.add_argument("files", help="a CSV file, a folder of them or a pattern")

    for command in (
        add(Commands.append_patients, reads_input=True),
        add(Commands.append_stays),
    ):
        command.add_argument("files", help="a CSV file, a folder of them or a pattern")

    command = add(Commands.stream, reads_input=True)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '5 minutes'",
    )
    command.add_argument(
        "--files-per-batch",
        type=int,
        default=RawTables.files_per_batch,
        help="at most so many",
    )

    script = add(Commands.sql).add_mutually_exclusive_group(required=True)
    script.add_argument("--text", help="statements, separated by semicolons")
    script.add_argument("--file", type=Path, help="a local file of such statements")

    command = add(Commands.query, workspace=False)
    command.add_argument(
        "name", choices=get_entry_points(), metavar="NAME", help="one of %(choices)s"
    )
    command.add_argument(
        "--input", required=True, help="folder of the delivered tables"
    )
    command.add_argument(
        "--output",
        help="a new folder to write the result to as Parquet, instead of printing it",
    )

    command = add(Commands.show)
    command.add_argument(
        "output", help="such as warehouse, reports, charts, dashboard, model or export"
    )
    command.add_argument("table", nargs="?")

    add(Commands.unused)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    try:
        args.run(Commands(get_or_create_session(f"wardlens {args.command}"), args))
    except (
        AnalysisException,
        MissingColumns,
        NotPublished,
        NoExamples,
        ConcurrentWrite,
    ) as problem:
        raise SystemExit(f"wardlens {args.command}: {problem}") from problem
