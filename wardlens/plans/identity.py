"""Identity resolution: find the patient rows and ids that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct

from wardlens.operators.components import find_connected_components
from wardlens.operators.dedup import keep_first
from wardlens.operators.skew import HotKeys, join_skewed
from wardlens.plans.cleaning import IDENTITY_COLUMNS, first_per_id
from wardlens.sources import schemas
from wardlens.sources.scratch import stage


def deduplicate_by_id(patients: DataFrame) -> DataFrame:
    """Return the first raw row per patient_id, with its row count and number of distinct identities.

    One shuffle by id serves both the variant count and the deduplication. Hot keys skip that repartition:
    their duplicates are combined map-side and their variants are spread across tasks. Null ids are dropped.
    """
    df = patients.filter(isnotnull("patient_id")).select(
        *schemas.PATIENT_SCHEMA.names, "row_seq"
    )
    hot_keys = HotKeys(df, "patient_id", spread_by="row_seq")
    non_skewed = _first_row_with_counts(
        df.filter(~hot_keys.is_heavy()).repartition("patient_id")
    )
    return (
        non_skewed.union(_first_row_with_counts(df.filter(hot_keys.is_heavy())))
        if hot_keys.sizes
        else non_skewed
    )


def build_identity_edges(patients: DataFrame) -> DataFrame:
    """Build an edge from every ``patient_id`` that shares an identity with others to the ``lowest_id`` among them.

    One edge per row avoids the quadratic number of pairs for a heavily duplicated identity.
    """
    identities = patients.select(
        struct(*IDENTITY_COLUMNS).alias("identity"), "patient_id", "row_seq"
    )
    id_range = (
        F.min("patient_id").alias("lowest_id"),
        F.max("patient_id").alias("highest_id"),
    )
    shared_identities = (
        identities.groupBy("identity")
        .agg(*id_range)
        .filter(col("lowest_id") < col("highest_id"))
    )
    edges = join_skewed(
        identities,
        shared_identities,
        HotKeys(identities, "identity", spread_by="row_seq"),
    )
    return edges.select("patient_id", "lowest_id")


def resolve_identities(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Map every registered patient_id to that person's lowest id, id count and admission count.

    Only ids linked to another id are included in the connected components search.
    """
    components = find_connected_components(
        build_identity_edges(patients), "patient_id", "lowest_id"
    ).toDF("patient_id", "person_id")

    occurrences = patients.select("patient_id", lit(0).alias("is_stay")).union(
        admissions.select("patient_id", lit(1))
    )
    per_id = occurrences.groupBy("patient_id").agg(
        F.sum("is_stay").alias("stays"), F.min("is_stay").alias("unregistered")
    )
    ids = stage(
        per_id.filter(col("unregistered") == 0)
        .drop("unregistered")
        .join(components, "patient_id", "left")
    )

    unlinked = ids.filter(isnull("person_id"))
    linked = ids.filter(isnotnull("person_id"))
    totals = linked.groupBy("person_id").agg(
        count("*").alias("id_count"), F.sum("stays").alias("person_admissions")
    )
    resolved_linked = join_skewed(
        linked, totals, HotKeys(linked, "person_id", spread_by="patient_id")
    )
    resolved_unlinked = unlinked.select("patient_id", "patient_id", lit(1), "stays")
    return resolved_linked.select("patient_id", *totals.columns).union(
        resolved_unlinked
    )


def _first_row_with_counts(patients: DataFrame) -> DataFrame:
    with_counts = patients.withColumns({"row_count": lit(1), "variant_count": lit(1)})
    variants = keep_first(
        with_counts, ["patient_id", *IDENTITY_COLUMNS], "row_seq", row_count=count("*")
    )
    return first_per_id(
        variants, row_count=F.sum("row_count"), variant_count=count("*")
    )
