"""A view of the raw tables that includes the corrections and appends made by the intake jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit, struct, when

from wardlens.jobs.corrections import corrected_admissions
from wardlens.jobs.ingest import appended_stays, stored_register
from wardlens.jobs.load import ORIGIN
from wardlens.jobs.workspace import Workspace
from wardlens.operators.running import with_position
from wardlens.plans.cleaning import IDENTITY_COLUMNS
from wardlens.sources import schemas
from wardlens.sources.raw import RawTables
from wardlens.sources.scratch import stage

# Number of consecutive delivery lines that one task assigns row numbers to.
LINES_PER_BAND = 2**16


@dataclass(frozen=True, kw_only=True)
class TablesWithIntake(RawTables):
    """Drop-in replacement for ``RawTables`` that lets a load include the workspace's incremental changes.

    Admissions are the corrected rows plus appended rows with a new admission_id. Patients come from the stored
    register, with appended patients ordered last. Data that no job has stored yet falls back to the raw tables.
    Each admission also has the ``origin`` of its current version: ``update``, ``delivery`` or ``stored`` (original).
    """

    workspace: Workspace

    @classmethod
    def of(cls, raw: RawTables, workspace: Workspace) -> "TablesWithIntake":
        return cls(**vars(raw), workspace=workspace)

    def __getitem__(self, name: str) -> DataFrame:
        if name == "admissions":
            return self._stays()
        if name == "patients" and stored_register(self.workspace).version:
            return self._register()
        return super().__getitem__(name)

    def with_column(self, name: str, column: str) -> DataFrame:
        """Join ``column`` from the raw table by key, as corrected and appended records have only the schema columns."""
        join_key = schemas.TABLE_SCHEMAS[name].names[0]
        return self[name].join(
            super().with_column(name, column).select(join_key, column), join_key, "left"
        )

    def fingerprint(self, *names: str) -> str:
        intake_tables = (
            get_table(self.workspace)
            for get_table in (corrected_admissions, appended_stays, stored_register)
        )
        return f"{super().fingerprint(*names)}, traced intake at versions {[table.version for table in intake_tables]}"

    def _known_stays(self) -> DataFrame:
        corrected_table = corrected_admissions(self.workspace)
        if not corrected_table.version:
            return super().__getitem__("admissions").withColumn(ORIGIN, lit("stored"))
        return corrected_table.read().withColumn(
            ORIGIN, when(isnull("update_id"), "stored").otherwise("update")
        )

    def _new_stays(self, known: DataFrame) -> DataFrame:
        return (
            appended_stays(self.workspace)
            .read()
            .join(known, "admission_id", "left_anti")
        )

    def _stays(self) -> DataFrame:
        """Union existing and new admissions. New rows are materialized because cleaning scans the result repeatedly."""
        existing_df = self._known_stays()
        new_df = stage(self._new_stays(existing_df)).withColumn(ORIGIN, lit("delivery"))
        return (
            existing_df.select(new_df.columns)
            .union(new_df)
            .withColumn("received_at", lit(None).cast(schemas.TIMESTAMP))
        )

    def _register(self) -> DataFrame:
        patients = stored_register(self.workspace).read()
        is_original = col("source") == "register"
        original_df = patients.filter(is_original).withColumnRenamed(
            "source_seq", "row_seq"
        )
        next_row_seq = (original_df.agg(F.max("row_seq")).first()[0] or 0) + 1
        ingested_df = patients.filter(~is_original).withColumn(
            "line", struct("source_seq", *IDENTITY_COLUMNS)
        )
        numbered_df = with_position(
            ingested_df, [], "line", floor(col("source_seq") / LINES_PER_BAND)
        )
        appended_df = numbered_df.withColumn("row_seq", col("position") + next_row_seq)
        columns = schemas.TABLE_SCHEMAS["patients"].names
        return original_df.select(columns).unionByName(
            stage(appended_df.select(columns))
        )
