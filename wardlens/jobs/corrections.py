"""Apply corrections and late-arriving records to the stored stays and monthly totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when

from wardlens.jobs.workspace import Workspace
from wardlens.operators.lookup import materialize
from wardlens.plans.corrections import get_latest_versions, restate_monthly_totals
from wardlens.sources import schemas
from wardlens.sources.tables import KeyedTable, StoredTable

# Store each stay's update ID and timestamp so that an out-of-order update cannot overwrite a newer version.
VERSIONED_STAY_SCHEMA = schemas.concat_schemas(
    schemas.ADMISSION_SCHEMA,
    schemas.columns(
        update_id=schemas.ID,
        updated_at=schemas.TIMESTAMP,
        in_first_load=schemas.BOOLEAN,
    ),
)
MONTHLY_BILLING_SCHEMA = schemas.columns(
    month=schemas.TEXT, admissions=schemas.COUNT, billed=schemas.DOUBLE
)


def corrected_admissions(workspace: Workspace) -> KeyedTable:
    """Return the keyed table holding the latest version of each stay."""

    def resolve_versions(versions_df: DataFrame) -> DataFrame:
        return get_latest_versions(versions_df, in_first_load=bool_or("in_first_load"))

    return workspace.keyed_table(
        "corrected_admissions",
        VERSIONED_STAY_SCHEMA,
        ["admission_id"],
        resolve_versions,
    )


def get_or_create_stays_table(
    workspace: Workspace, admissions_df: DataFrame
) -> KeyedTable:
    """Return the stays table, initializing it from ``admissions_df`` on first use."""
    version_cols = {
        "update_id": lit(None).cast(schemas.ID),
        "updated_at": lit(None).cast(schemas.TIMESTAMP),
    }
    table = corrected_admissions(workspace)
    table.start_from(
        admissions_df.withColumns(version_cols | {"in_first_load": lit(True)})
    )
    return table


def deduplicate_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each stay as the candidate to upsert."""
    return get_latest_versions(updates_df).withColumn("in_first_load", lit(False))


def apply_updates(
    workspace: Workspace, admissions_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Atomically upsert the updates and return the stays with their ``origin`` and ``update_id``.

    The merge is idempotent and independent of batching. Versions already in the table are skipped,
    so ``updates_df`` may contain the full update history. Changes, including any left pending by
    the stream, are compacted immediately so that readers avoid a merge on read.
    """
    table = get_or_create_stays_table(workspace, admissions_df)
    merged_ids_df = (
        table.all_versions().select("update_id").filter(isnotnull("update_id"))
    )
    table.merge(
        deduplicate_updates(updates_df).join(merged_ids_df, "update_id", "left_anti")
    )
    table.compact()
    origin = (
        when(isnull("update_id"), "unchanged")
        .when(col("in_first_load"), "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *schemas.ADMISSION_SCHEMA.names, origin.alias("origin"), "update_id"
    )


def monthly_billing_table(workspace: Workspace) -> StoredTable:
    """Return the table of monthly admission counts and billed amounts, partitioned by month."""
    return workspace.table("monthly_billing", MONTHLY_BILLING_SCHEMA, col("month"))


def restate_billing(
    workspace: Workspace, admissions_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Overwrite the monthly partitions whose totals changed, and return all affected months.

    ``updates_df`` must contain the full update history. The first run starts from the pre-update totals.
    """
    monthly_df = materialize(restate_monthly_totals(admissions_df, updates_df))
    before_df = monthly_df.select("month", "admissions_before", "billed_before").toDF(
        *MONTHLY_BILLING_SCHEMA.names
    )
    after_df = monthly_df.select("month", "admissions_after", "billed_after").toDF(
        *MONTHLY_BILLING_SCHEMA.names
    )
    table = monthly_billing_table(workspace)
    table.start_from(before_df)
    stale_months = {row.month for row in after_df.subtract(table.read()).collect()}
    if stale_months:
        table.replace(
            after_df.filter(col("month").isin(stale_months)),
            lambda month: month in stale_months,
        )
    return monthly_df.filter("affected").drop("affected")
