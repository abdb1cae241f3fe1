"""Analyses beyond the standard reports: diagnoses, readmissions, seasonality, bed occupancy and workload."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    month,
    posexplode,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from wardlens.functions.money import percent
from wardlens.functions.stays import is_emergency
from wardlens.operators.distributions import with_group_aggregate
from wardlens.operators.lookup import broadcast_if_small
from wardlens.plans.hospital import Hospital
from wardlens.plans.reports import doctors_with_workload
from wardlens.plans.tallies import aggregate_measures, readmission_columns
from wardlens.sources.scratch import stage


def diagnosis_by_age_group(hospital: Hospital) -> DataFrame:
    """Compute each diagnosis's count and share per age group. Null is its own group in both columns.

    Diagnoses are free text, so one age group may have very many. The group totals are broadcast to avoid a skewed shuffle.
    """
    measures = hospital.tally_per_patient_row(hospital.stays, "age_group")
    counts = stage(
        aggregate_measures(measures, "age_group", "diagnosis").select(
            "age_group", "diagnosis", "stays"
        )
    )
    totals = counts.groupBy(col("age_group").alias("group")).agg(
        F.sum("stays").alias("group_stays")
    )
    return counts.join(
        broadcast_if_small(totals), col("age_group").eqNullSafe(col("group"))
    ).select(
        "age_group",
        "diagnosis",
        col("stays").alias("admissions_count"),
        percent(col("stays"), col("group_stays")).alias("share_pct"),
    )


def readmission_by_age_and_type(hospital: Hospital) -> DataFrame:
    """Compute the readmission rate per age group for emergency and non-emergency admissions."""
    measures = hospital.tally_per_patient_row(
        hospital.stays.withColumn("is_emergency", is_emergency()), "age_group"
    )
    return aggregate_measures(measures, "age_group", "is_emergency").select(
        "age_group", "is_emergency", *readmission_columns()
    )


def seasonality(stays: DataFrame) -> DataFrame:
    """Compute each calendar month's admissions per day and its seasonal index relative to the overall rate.

    Using a daily rate avoids understating short and partly covered months. Every day from the
    first admission to the last is counted, even in months with no stays.
    """
    daily_counts = stays.groupBy("admission_date").count()
    date_range = daily_counts.agg(
        sequence(F.min("admission_date"), F.max("admission_date")).alias("dates")
    )
    days = date_range.select(explode("dates").alias("admission_date")).join(
        daily_counts, "admission_date", "left"
    )
    monthly_counts = days.groupBy(month("admission_date").alias("calendar_month")).agg(
        F.sum(coalesce("count", lit(0))).alias("admissions"), count("*").alias("days")
    )
    daily_rate = col("admissions") / col("days")
    result = with_group_aggregate(
        monthly_counts, [], "usual", F.sum("admissions") / F.sum("days")
    ).select(
        "calendar_month",
        "admissions",
        daily_rate.alias("admissions_per_day"),
        (daily_rate / col("usual")).alias("seasonal_index"),
    )
    return result.orderBy("calendar_month")


def bed_census(stays: DataFrame) -> DataFrame:
    """Compute admissions, discharges and overnight bed occupancy per department_id and day.

    A department has a row for every day from its first admission to its last discharge, or to the
    hospital's last admission if that is later. ``open_stays`` counts the occupied beds that belong
    to stays without a discharge date, which may simply be records that were never closed.

    Each cleaned stay becomes an admission event and a discharge event rather than a row per night.
    Running totals use only the daily counts, and days without events are forward-filled afterwards.
    """
    discharge_date = date_add("admission_date", "length_of_stay")
    event_cols = posexplode(array("admission_date", discharge_date)).alias(
        "leaves", "day"
    )
    events = stays.select(
        "department_id", discharge_date.isNull().alias("open"), event_cols
    ).filter(isnotnull("day"))
    counts = events.groupBy("department_id", "day").agg(
        count_if(col("leaves") == 0).alias("admitted"),
        F.sum("leaves").alias("discharged"),
        count_if("open").alias("opened"),
    )
    counts = stage(counts)
    window = Window.partitionBy("department_id").orderBy("day")
    last_admission = counts.filter(col("admitted") > 0).agg(F.max("day")).scalar()
    running_totals = {
        "occupied_beds": F.sum(col("admitted") - col("discharged")).over(window),
        "open_stays": F.sum("opened").over(window),
    }
    intervals = counts.withColumns(
        running_totals | {"next_move": lead("day").over(window)}
    )
    interval_end = coalesce(date_sub("next_move", 1), greatest("day", last_admission))
    days = intervals.withColumn("length", datediff(interval_end, "day"))
    days = days.withColumn("later", explode(sequence(lit(0), "length")))
    count_cols = (
        when(col("later") == 0, col(name)).otherwise(0).alias(name)
        for name in ("admitted", "discharged")
    )
    return days.select(
        "department_id",
        date_add("day", "later").alias("day"),
        *count_cols,
        *running_totals
    )


def experience_vs_workload(hospital: Hospital) -> DataFrame:
    """Compute the correlation of doctor experience and workload per department; null if either is constant."""
    experience = col("years_experience")
    workload = col("workload")
    both_vary = (F.min(experience) < F.max(experience)) & (
        F.min(workload) < F.max(workload)
    )
    # F.corr would raise a division error for a constant column.
    pearson = try_divide(
        covar_pop(experience, workload), stddev_pop(experience) * stddev_pop(workload)
    )
    by_department = (
        doctors_with_workload(hospital)
        .filter(experience.isNotNull())
        .groupBy("department_id")
    )
    stats = by_department.agg(
        count("*").alias("doctor_count"),
        avg(experience).alias("avg_experience"),
        avg(workload).alias("avg_workload"),
        when(both_vary, F.round(pearson, 6)).alias("correlation"),
    )
    return hospital.departments.join(stats, "department_id")
