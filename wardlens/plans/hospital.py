"""The four cleaned tables, and the joins from stays to the three dimension tables.

The doctors and patients tables grow with the stays, so they have no broadcast hint. A single doctor
or patient id, such as the placeholder for unidentified walk-ins, may account for a large share of
all stays, so joins to these tables are salted.
"""

from functools import cache, cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from wardlens.functions.stays import flag, month_start
from wardlens.operators.lookup import broadcast_if_small, materialize
from wardlens.operators.sizing import fits_broadcast
from wardlens.operators.skew import (
    CountedHotKeys,
    HotKeys,
    join_both_skewed,
    join_skewed,
    detect_hot_keys,
)
from wardlens.parallel import run_concurrently
from wardlens.plans import cleaning
from wardlens.plans.tallies import (
    MEASURE_COLUMNS,
    aggregate_measures,
    aggregate_grouping_sets,
    with_measures,
    weight_measures,
)
from wardlens.sources.raw import RawTables
from wardlens.sources.scratch import stage


class TableProvider(Protocol):
    def __getitem__(self, name: str) -> DataFrame: ...


class Hospital:
    """Access to tables that are already clean, such as a warehouse release.

    ``table(name)`` opens each table once, so every step of a query sees the same files.
    Likewise, hot keys are sampled once per join key.
    """

    def __init__(self, tables: TableProvider):
        self.table = cache(tables.__getitem__)
        self._heavy = cache(
            lambda table_name, key, spread_by: HotKeys(
                self.table(table_name), key, spread_by
            )
        )

    @property
    def departments(self) -> DataFrame:
        return self.table("departments")

    @property
    def doctors(self) -> DataFrame:
        return self.table("doctors")

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @cached_property
    def stays(self) -> DataFrame:
        """Admissions without ``billing_amount``, for metrics that can skip bill imputation."""
        return self.admissions.drop("billing_amount")

    def totals(self, *group_cols: str, bills: bool = True) -> DataFrame:
        """Aggregate measures by stay columns or ``month``. Pass ``bills=False`` if billing measures aren't needed."""
        return aggregate_measures(self._tallies(bills), *group_cols)

    def busiest(self, key: str) -> HotKeys:
        """Return the patient or doctor ids that are hot keys in the admissions table."""
        return self._heavy("admissions", key, "admission_id")

    def shared_ids(self) -> HotKeys:
        """Return the patient ids that are hot keys in the patients table."""
        return self._heavy("patients", "patient_id", "row_seq")

    def join_stays(
        self, stays: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Skew-join unaggregated stays to a dimension table with few rows per patient or doctor id."""
        return join_skewed(stays, dimension, self.busiest(key), how)

    def with_department(self, stays: DataFrame) -> DataFrame:
        """Inner-join stays to departments to add ``department_name``."""
        return stays.join(broadcast_if_small(self.departments), "department_id")

    def with_doctor(self, stays: DataFrame, *doctor_cols: str) -> DataFrame:
        """Inner-join stays to doctors to add ``doctor_cols``."""
        return self.join_stays(
            stays, self.doctors.select("doctor_id", *doctor_cols), "doctor_id"
        )

    def with_patient(self, stays: DataFrame, *patient_cols: str) -> DataFrame:
        """Return one row per stay and matching patient row, with ``patient_row_seq`` and ``patient_cols``."""
        patients = self.patients.select("row_seq", "patient_id", *patient_cols)
        joined = join_both_skewed(
            stays, patients, self.busiest("patient_id"), self.shared_ids()
        )
        return joined.withColumnRenamed("row_seq", "patient_row_seq")

    def patient_rows(self, *patient_cols: str) -> DataFrame:
        """Return the ``patient_rows`` count and lowest ``row_seq`` per patient_id and ``patient_cols``."""
        grouped = self.patients.groupBy("patient_id", *patient_cols)
        return grouped.agg(
            count("row_seq").alias("patient_rows"), F.min("row_seq").alias("row_seq")
        )

    def with_patient_rows(self, stays: DataFrame) -> DataFrame:
        """Add ``patient_rows``, the number of patient rows matching each stay, or 0 if none match.

        Most ids should have exactly one row, so the lookup holds only the exceptions, found by shuffling
        just the ids. As long as that lookup can be broadcast, the stays are not shuffled.
        """
        registered = self.patients.select(
            "patient_id", flag(isnotnull("row_seq")).alias("rows")
        )
        ids = registered.union(self._patient_ids(stays).withColumn("rows", lit(0)))
        counts = ids.groupBy("patient_id").agg(F.sum("rows").alias("patient_rows"))
        joined = self.join_stays(
            stays,
            materialize(counts.filter(col("patient_rows") != 1)),
            "patient_id",
            "left",
        )
        row_count = coalesce("patient_rows", flag(isnotnull("patient_id")))
        return joined.select(*stays.columns, row_count.alias("patient_rows"))

    def tally_per_patient_row(self, stays: DataFrame, *patient_cols: str) -> DataFrame:
        """Weight measures by patient row count, giving the same totals as ``with_patient`` with less join fan-out."""
        joined = self.join_stays(
            stays, self.patient_rows(*patient_cols).drop("row_seq"), "patient_id"
        )
        return weight_measures(with_measures(joined), "patient_rows")

    def _tallies(self, bills: bool = True) -> DataFrame:
        return with_measures(self.admissions if bills else self.stays).withColumn(
            "month", month_start()
        )

    def _patient_ids(self, stays: DataFrame) -> DataFrame:
        """Return a DataFrame containing every patient_id in ``stays`` at least once."""
        return stays.select("patient_id")


class SummedHospital(Hospital):
    """Clean tables for jobs that need many aggregates, which are staged eagerly in two passes over the stays.

    patient_id has far higher cardinality than the other grouping keys. To keep its rows narrow, it is
    aggregated in a separate pass that omits the length-of-stay measures.
    """

    GROUPINGS = (
        ("department_id", "discharge_status"),
        ("doctor_id",),
        ("diagnosis",),
        ("month",),
        ("insurance_type",),
    )

    def __init__(self, tables: TableProvider):
        super().__init__(tables)
        aggregates = {
            "patients": super().totals("patient_id").drop("closed_stays", "days"),
            "others": aggregate_grouping_sets(self._tallies(), self.GROUPINGS),
        }
        spark = self.admissions.sparkSession
        staged = run_concurrently(
            spark, {name: partial(stage, df) for name, df in aggregates.items()}
        )
        self._per_patient = staged["patients"]
        self._per_grouping = staged["others"]

    def totals(self, *group_cols: str, bills: bool = True) -> DataFrame:
        if group_cols == ("patient_id",):
            return self._per_patient
        for grouping_set in self.GROUPINGS:
            if set(group_cols) <= set(grouping_set):
                df = self._per_grouping.filter(
                    col("grouped_by") == ",".join(grouping_set)
                ).select(*group_cols, *MEASURE_COLUMNS)
                return (
                    df
                    if group_cols == grouping_set
                    else aggregate_measures(df, *group_cols)
                )
        return super().totals(*group_cols, bills=bills)

    def busiest(self, key: str) -> HotKeys:
        return CountedHotKeys(
            self.totals(key), key, spread_by="admission_id", size="stays"
        )

    def _patient_ids(self, stays: DataFrame) -> DataFrame:
        return self._per_patient.select("patient_id")


class JoinedHospital(Hospital):
    """Clean tables for jobs that join unaggregated stays to both doctors and patients, sharing one hot key sample."""

    def busiest(self, key: str) -> HotKeys:
        """Return hot keys from the shared sample, unless doctors can be broadcast and so need no sampling."""
        return (
            super().busiest(key) if fits_broadcast(self.doctors) else self._sampled[key]
        )

    @cached_property
    def _sampled(self) -> dict[str, HotKeys]:
        return detect_hot_keys(
            self.admissions, ["doctor_id", "patient_id"], spread_by="admission_id"
        )


class RawHospital(Hospital):
    """Raw tables that are cleaned on read. ``table(name)`` still returns the uncleaned data."""

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "RawHospital":
        return cls(RawTables(spark, folder))

    @cached_property
    def patients(self) -> DataFrame:
        return cleaning.clean_patients_for_joins(self.table("patients"))

    @cached_property
    def admissions(self) -> DataFrame:
        return cleaning.clean_admissions(self.table("admissions"))

    @cached_property
    def stays(self) -> DataFrame:
        return cleaning.normalize_stays(self.table("admissions")).drop("billing_amount")

    def with_recorded_age(self, stays: DataFrame) -> DataFrame:
        """Add the ``age`` from the first raw patient row per patient_id, keeping exactly one row per stay."""
        ages = cleaning.first_per_id(
            self.table("patients").select("row_seq", "patient_id", "age")
        ).drop("row_seq")
        return self.join_stays(stays, ages, "patient_id", "left")
