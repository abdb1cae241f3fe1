"""The dashboard's wide table, its filters and the datasets for each tab.

All filters are evaluated in one pass: stays are hash-joined to their department's filters, and the
resulting rows are partially aggregated before any shuffle. The dashboard uses half-even rounding.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
)

from wardlens.functions.money import round_half_even, total_or_zero
from wardlens.functions.stays import month_start, format_month
from wardlens.operators.distributions import histogram, top_n_per_group
from wardlens.operators.lookup import broadcast_if_small, materialize
from wardlens.operators.sizing import estimate_partitions_for_expansion
from wardlens.plans.charts import AGE_BINS
from wardlens.plans.hospital import Hospital
from wardlens.plans.reports import TOP_DIAGNOSES, TOP_PATIENTS
from wardlens.plans.tallies import (
    aggregate_measures,
    total_billed,
    kpi_columns,
    mean_bill,
    mean_length_of_stay,
    readmission_rate_pct,
    with_measures,
    weight_measures,
)
from wardlens.sources import schemas
from wardlens.sources.literals import create_literal_df

ALL_DEPARTMENTS = "All"
FILTER_KEY = ("filter_id",)
PATIENT_DETAILS = ("age", "age_group", "gender", "city")


@dataclass(frozen=True)
class Selection:
    """A department and admission date range. The range applies only if both dates are set."""

    department_name: str = ALL_DEPARTMENTS
    date_from: date | None = None
    date_to: date | None = None

    def as_filters(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row saved filters table with ``filter_id`` 1."""
        row = (1, self.department_name, self.date_from, self.date_to)
        return create_literal_df(spark, [row], schemas.TABLE_SCHEMAS["saved_filters"])

    def narrow(self, wide_table: DataFrame) -> DataFrame:
        """Filter the stored wide table with predicates that can be pushed down to the scan."""
        if self.department_name != ALL_DEPARTMENTS:
            wide_table = wide_table.filter(
                col("department_name") == self.department_name
            )
        if self.date_from and self.date_to:
            in_year_range = col("year").between(self.date_from.year, self.date_to.year)
            wide_table = wide_table.filter(
                in_year_range
                & col("admission_date").between(self.date_from, self.date_to)
            )
        return wide_table


def join_star_schema(hospital: Hospital) -> DataFrame:
    """Build the wide table: one row per stay and matching patient row, for known departments and doctors."""
    stays_with_doctor = hospital.with_doctor(hospital.admissions, "doctor_name")
    wide_table = hospital.with_department(
        hospital.with_patient(stays_with_doctor, *PATIENT_DETAILS)
    )
    key_col, *stay_cols = schemas.ADMISSION_SCHEMA.names
    return wide_table.select(
        key_col,
        "patient_row_seq",
        *stay_cols,
        "department_name",
        "doctor_name",
        *PATIENT_DETAILS
    )


def build_star_measures(
    hospital: Hospital, stays: DataFrame, *patient_cols: str
) -> DataFrame:
    """Build measures with the same totals as the wide table, for a view that doesn't need the table itself."""
    return hospital.with_department(
        hospital.tally_per_patient_row(hospital.with_doctor(stays), *patient_cols)
    )


def apply_filters(
    stays: DataFrame, filters: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return one row per stay and matching filter, tagged with its ``filter_id``."""
    matching_names = array_distinct(array("department_name", lit(ALL_DEPARTMENTS)))
    department_options = departments.select(
        "department_id", explode(matching_names).alias("department_name")
    )
    department_filters = broadcast_if_small(
        department_options.join(filters, "department_name").drop("department_name")
    )
    no_date_range = isnull("date_from") | isnull("date_to")
    in_range = col("admission_date").between(col("date_from"), col("date_to"))
    return (
        stays.join(department_filters, "department_id")
        .filter(no_date_range | in_range)
        .drop("date_from", "date_to")
    )


def filter_options(stays: DataFrame) -> DataFrame:
    """List 'All' followed by the departments that have stays, with the date picker's bounds on every row."""
    per_department = stays.groupBy("department_name").agg(
        F.min("admission_date").alias("min_date"),
        F.max("admission_date").alias("max_date"),
    )
    options = per_department.agg(
        array_prepend(
            sort_array(collect_list("department_name")), ALL_DEPARTMENTS
        ).alias("options"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )
    return options.select(
        posexplode("options").alias("option_no", "option_name"), "min_date", "max_date"
    )


def compute_kpis(filtered: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the four headline KPIs per filter, including filters that match no rows."""
    totals = filters.select("filter_id").join(
        aggregate_measures(filtered, "filter_id"), "filter_id", "left"
    )
    return totals.select("filter_id", *kpi_columns())


def department_summary(filtered: DataFrame) -> DataFrame:
    """Summarize departments per filter, sorted by unrounded revenue in descending order."""
    departments = aggregate_measures(filtered, "filter_id", "department_name")
    return departments.orderBy(
        "filter_id", coalesce(total_billed(), lit(0)).desc(), "department_name"
    ).select(
        "filter_id",
        "department_name",
        col("stays").alias("total_admissions"),
        total_or_zero(round_half_even(total_billed(), 0)).alias("total_revenue"),
        round_half_even(mean_length_of_stay(), 1).alias("avg_stay"),
        round_half_even(readmission_rate_pct(), 1).alias("readmission_rate"),
    )


def top_diagnoses(filtered: DataFrame) -> DataFrame:
    """Return the most frequent diagnoses per filter. Unlike the business report, this excludes null diagnoses."""
    counts = aggregate_measures(
        filtered.filter(isnotnull("diagnosis")), "filter_id", "diagnosis"
    )
    top = top_n_per_group(
        counts, FILTER_KEY, [desc("stays"), "diagnosis"], TOP_DIAGNOSES
    )
    ranked = top.select(
        "filter_id", "place", "diagnosis", col("stays").alias("diagnosis_count")
    )
    return ranked.orderBy("filter_id", "place")


def age_groups(filtered: DataFrame) -> DataFrame:
    counts = aggregate_measures(
        filtered.filter(isnotnull("age_group")), "filter_id", "age_group"
    )
    sorted_counts = counts.orderBy("filter_id", desc("stays"), "age_group")
    return sorted_counts.select(
        "filter_id", "age_group", col("stays").alias("admissions")
    )


def age_histogram(filtered: DataFrame) -> DataFrame:
    """Count stays by gender and age bin, with bins spanning each filter's own age range."""
    bin_counts = histogram(
        filtered, "age", "gender", col("stays"), AGE_BINS, FILTER_KEY
    )
    return bin_counts.withColumnRenamed("count", "admissions")


def high_risk_patients(
    filtered: DataFrame, filters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return the most readmitted patient ids per filter. Names are joined last, giving one row per patient row."""
    repeat_patients = aggregate_measures(filtered, "filter_id", "patient_id").filter(
        col("stays") > 1
    )
    top = top_n_per_group(
        repeat_patients, FILTER_KEY, [desc("readmissions"), "patient_id"], TOP_PATIENTS
    ).select(
        "filter_id",
        "patient_id",
        col("stays").alias("total_admissions"),
        "readmissions",
        round_half_even(mean_bill(), 0).alias("avg_bill"),
    )
    enriched = patients.join(
        broadcast_if_small(top, at_most=TOP_PATIENTS * filters.count()), "patient_id"
    ).select(
        "filter_id",
        "row_seq",
        "patient_id",
        "name",
        "age",
        "total_admissions",
        "readmissions",
        "avg_bill",
    )
    # A global sort reads its input twice, so materialize it to avoid rescanning the patients.
    return materialize(enriched).orderBy(
        "filter_id", desc("readmissions"), "patient_id", "row_seq"
    )


def department_month_totals(hospital: Hospital) -> DataFrame:
    """Aggregate the wide table's measures by department and month. Nulls mark subtotals and the grand total.

    ``cube`` would shuffle every stay four times to count distinct patients. Instead, each patient's
    subtotals are computed in the join task, and the partition count scales with the size of the stays.
    Hot patient ids are first pre-aggregated to one row per department and month.
    """
    stays = with_measures(hospital.with_doctor(hospital.admissions)).withColumn(
        "month", month_start()
    )
    is_hot_key = hospital.busiest("patient_id").is_heavy()
    pre_aggregated = aggregate_measures(
        stays.filter(is_hot_key), "patient_id", "department_id", "month"
    )
    measures = (
        stays.filter(~is_hot_key).select(pre_aggregated.columns).union(pre_aggregated)
    )
    num_partitions = estimate_partitions_for_expansion(hospital.table("admissions"))
    measures, patient_row_counts = (
        df.repartition(num_partitions, "patient_id")
        for df in (measures, hospital.patient_rows())
    )
    weighted = hospital.with_department(
        weight_measures(measures.join(patient_row_counts, "patient_id"), "patient_rows")
    )
    for dimension in ("department_name", "month"):
        weighted = weighted.withColumn(dimension, explode(array(dimension, lit(None))))
    per_patient = aggregate_measures(weighted, "patient_id", "department_name", "month")
    return aggregate_measures(
        per_patient,
        "department_name",
        "month",
        also=[count("*").alias("total_patients")],
    ).select(
        "department_name",
        format_month(),
        col("stays").alias("total_admissions"),
        "readmissions",
        "total_patients",
        total_or_zero(total_billed()).alias("total_revenue"),
    )
