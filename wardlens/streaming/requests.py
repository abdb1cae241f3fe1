"""Streaming inference for risk requests submitted through the prediction form."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, unix_seconds

from wardlens.jobs.workspace import Workspace
from wardlens.models import requests
from wardlens.models.risk_model import RiskModel
from wardlens.parallel import run_concurrently
from wardlens.sources import schemas
from wardlens.sources.raw import RawTables
from wardlens.sources.scratch import stage
from wardlens.sources.tables import StoredTable
from wardlens.streaming.stream import Stream, for_each_batch

RESPONSE_SCHEMA = schemas.columns(
    request_id=schemas.ID,
    requested_at=schemas.TIMESTAMP,
    department_id=schemas.ID,
    model_name=schemas.TEXT,
    probability=schemas.DOUBLE,
    high_risk=schemas.BOOLEAN,
)
INVALID_REQUEST_SCHEMA = schemas.concat_schemas(
    schemas.TABLE_SCHEMAS["risk_requests"], schemas.columns(reason=schemas.TEXT)
)

PERIOD_SECONDS = 90 * 24 * 60 * 60


def get_live_answers_table(workspace: Workspace) -> StoredTable:
    return workspace.table("live_answers", RESPONSE_SCHEMA, _build_period_column())


def get_invalid_requests_table(workspace: Workspace) -> StoredTable:
    return workspace.table(
        "invalid_requests", INVALID_REQUEST_SCHEMA, _build_period_column()
    )


def answer_requests(workspace: Workspace, raw: RawTables) -> Stream:
    """Store one prediction per valid request using the model loaded at startup, and quarantine invalid requests.

    A resubmitted request keeps its timestamp, so only its own partition is checked for duplicates.
    """
    model = RiskModel.load(workspace.model.current())
    department_lookup = requests.build_department_lookup(raw["departments"])
    response_table = get_live_answers_table(workspace)
    quarantine_table = get_invalid_requests_table(workspace)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = stage(requests.score_requests(batch_df, department_lookup, model))
        periods = {
            period
            for (period,) in scored_df.select(_build_period_column())
            .distinct()
            .collect()
        }

        def write(table: StoredTable, is_valid: bool) -> None:
            table.append_new(
                scored_df.filter(col("valid") == is_valid),
                ["request_id"],
                lambda period: period in periods,
            )

        tasks = {
            "valid": partial(write, response_table, True),
            "invalid": partial(write, quarantine_table, False),
        }
        run_concurrently(workspace.spark, tasks)

    return Stream(
        workspace,
        "live_answers",
        for_each_batch(raw.arrivals("risk_requests"), score_batch),
        response_table.read,
    )


def _build_period_column() -> Column:
    """Build an epoch-based partition key which, unlike a calendar month, is independent of the session time zone."""
    return floor(unix_seconds("requested_at") / PERIOD_SECONDS).cast("string")
