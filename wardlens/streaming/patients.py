"""Streaming deduplication of incoming patient records."""

from wardlens.jobs.workspace import Workspace
from wardlens.plans.cleaning import (
    IDENTITY_COLUMNS,
    PATIENT_FILL_VALUES,
    first_per_person,
)
from wardlens.sources import schemas
from wardlens.sources.raw import RawTables
from wardlens.sources.tables import KeyedTable
from wardlens.streaming.stream import Stream, for_each_batch


def live_patients(workspace: Workspace) -> KeyedTable:
    """Return the patients table, which keeps the record with the lowest row_seq for each person."""
    return workspace.keyed_table(
        "live_patients",
        schemas.TABLE_SCHEMAS["patients"],
        IDENTITY_COLUMNS,
        first_per_person,
    )


def distinct_people(workspace: Workspace, raw: RawTables) -> Stream:
    """Upsert each micro-batch into live_patients. ``dropDuplicates`` would keep whichever row arrives first."""
    table = live_patients(workspace)
    patients_df = raw.arrivals("patients").fillna(PATIENT_FILL_VALUES)
    writer = for_each_batch(
        patients_df, lambda batch_df, _: table.merge(first_per_person(batch_df))
    )
    return Stream(workspace, "live_patients", writer, table.read)
