"""Tests for the workspace outputs of the batch jobs, including after an interruption and on reruns."""

import csv
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import col, get, lit

from tests import made_up
from tests.comparing import (
    assert_matches_sql,
    assert_tables_equal,
    to_row_tuples,
    run_in_duckdb,
)
from wardlens.jobs import adhoc, corrections, dashboard, load, refresh, reports
from wardlens.jobs.workspace import Workspace
from wardlens.plans.cleaning import cast_bills_to_double
from wardlens.queries import plain_sql, readmissions
from wardlens.sources.raw import MissingColumns, RawTables
from wardlens.sources.schemas import WAREHOUSE_TABLES

# Maps each dashboard table to the entry point whose SQL defines its expected contents.
DASHBOARD_TABLES = {
    "headline": "filtered_kpis",
    "monthly_admissions": "filtered_monthly_admissions",
    "revenue_by_department": "filtered_revenue_by_department",
    "insurance_share": "filtered_insurance_share",
    "department_summary": "filtered_department_summary",
    "stay_box": "filtered_stay_box",
    "top_diagnoses": "filtered_top_diagnoses",
    "age_histogram": "filtered_age_histogram",
    "age_groups": "filtered_age_groups",
    "high_risk_patients": "filtered_high_risk_patients",
}


@pytest.fixture(scope="module")
def loaded(spark, odd_folder, tmp_path_factory) -> Workspace:
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("loaded")))
    load.load_warehouse(RawTables(spark, odd_folder), workspace)
    return workspace


def copy_without_column(odd_folder: str, target: Path, table: str, column: str) -> str:
    shutil.copytree(
        odd_folder, target, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    pq.write_table(
        pq.read_table(f"{odd_folder}/{table}.parquet").drop_columns(column),
        target / f"{table}.parquet",
    )
    return str(target)


def test_load_writes_cleaned_tables_and_matching_csv_copies(loaded, odd_folder):
    warehouse = loaded.warehouse.current()
    for suffix in ("", ".csv"):
        assert_matches_sql(warehouse[f"patients{suffix}"], "clean_patients", odd_folder)
        assert_matches_sql(
            cast_bills_to_double(warehouse[f"admissions{suffix}"]),
            "clean_admissions",
            odd_folder,
        )
    for table in ("departments", "doctors"):
        assert_tables_equal(
            warehouse[table], run_in_duckdb(f"FROM {table}", odd_folder)
        )


def test_csv_load_matches_parquet_load(spark, loaded, odd_folder, workspace, tmp_path):
    for name in WAREHOUSE_TABLES:
        table = pq.read_table(f"{odd_folder}/{name}.parquet")
        if name == "patients":
            table = table.sort_by("row_seq").drop_columns("row_seq")
        with (tmp_path / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            writer = csv.DictWriter(file, table.column_names, quoting=csv.QUOTE_NOTNULL)
            writer.writeheader()
            writer.writerows(table.to_pylist())
    from_csv = load.load_warehouse(RawTables(spark, tmp_path, "csv"), workspace)
    from_parquet = loaded.warehouse.current()
    for name in WAREHOUSE_TABLES:
        assert_tables_equal(
            from_csv[name].drop("row_seq"), from_parquet[name].drop("row_seq")
        )
    assert_tables_equal(load.load_summary(from_csv), load.load_summary(from_parquet))


def test_load_writes_nothing_if_a_column_is_missing(
    spark, odd_folder, workspace, tmp_path
):
    raw = RawTables(
        spark, copy_without_column(odd_folder, tmp_path / "input", "patients", "city")
    )
    with pytest.raises(MissingColumns, match="city"):
        load.load_warehouse(raw, workspace)
    assert not Path(workspace.root).exists()


def test_missing_label_column_defaults_to_not_readmitted(
    spark, odd_folder, workspace, tmp_path
):
    raw = RawTables(
        spark,
        copy_without_column(
            odd_folder, tmp_path / "input", "admissions", load.LABEL_COLUMN
        ),
    )
    stored_df = load.load_warehouse(raw, workspace, tables=["admissions"])["admissions"]
    assert to_row_tuples(stored_df.groupBy(load.LABEL_COLUMN).count()) == [(0, 900)]


@pytest.mark.parametrize(
    ("labels", "query", "column"),
    [
        ("drawn", readmissions.draw_readmission_labels, "drawn_label"),
        ("history", readmissions.history_readmission_flag, "history_flag"),
    ],
)
def test_load_derives_labels_from_rule_or_history(
    spark, odd_folder, workspace, labels, query, column
):
    stored_df = load.load_warehouse(
        RawTables(spark, odd_folder), workspace, labels, csv_copies=False
    )["admissions"]
    expected_df = query(spark, odd_folder).select("admission_id", column)
    assert to_row_tuples(
        stored_df.select("admission_id", load.LABEL_COLUMN)
    ) == to_row_tuples(expected_df)


def test_labels_default_to_zero_if_probability_column_is_missing(
    spark, odd_folder, workspace, caplog
):
    warehouse = load.load_warehouse(
        RawTables(spark, odd_folder), workspace, "probability", ["admissions"]
    )
    assert to_row_tuples(
        warehouse["admissions"].groupBy(load.LABEL_COLUMN).count()
    ) == [(0, 900)]
    assert (
        warehouse.facts["readmission_rate"] == 0
        and f"lacks {load.PROBABILITY_COLUMN}" in caplog.text
    )


@pytest.mark.parametrize(
    "file_format, kind",
    [("csv", "double"), ("parquet", "float"), ("parquet", "decimal(3,1)")],
)
def test_probabilities_are_read_from_any_format_and_not_stored(
    spark, workspace, tmp_path, file_format, kind
):
    probability = get(
        lit([None, "NaN", "-0.5", "1", "1.5"]), col("admission_id").cast("int")
    ).try_cast(kind)
    admissions_df = made_up.to_dataframe(
        spark, "admissions", map(made_up.stay, range(5))
    ).withColumn(load.PROBABILITY_COLUMN, probability)
    admissions_df.write.save(
        str(tmp_path / f"admissions.{file_format}"), file_format, header=True
    )
    warehouse = load.load_warehouse(
        RawTables(spark, tmp_path, file_format),
        workspace,
        "probability",
        ["admissions"],
    )
    for table in ("admissions", "admissions.csv"):
        assert load.PROBABILITY_COLUMN not in warehouse[table].columns
        assert to_row_tuples(
            warehouse[table].select("admission_id", load.LABEL_COLUMN)
        ) == list(enumerate([0, 0, 0, 1, 1]))
    assert warehouse.facts["readmission_rate"] == 0.4


def test_labels_are_sampled_from_probability_column(spark, workspace, tmp_path):
    admissions = made_up.to_arrow_table(
        "admissions", (made_up.stay(i, department_id=i % 4) for i in range(4000))
    )
    pq.write_table(
        admissions.append_column(load.PROBABILITY_COLUMN, [[None, 0, 0.3, 1] * 1000]),
        tmp_path / "admissions.parquet",
    )
    stored_df = load.load_warehouse(
        RawTables(spark, tmp_path), workspace, "probability", ["admissions"]
    )["admissions"]
    rates = [
        rate
        for _, rate in to_row_tuples(
            stored_df.groupBy("department_id").avg(load.LABEL_COLUMN)
        )
    ]
    assert rates == [0, 0, pytest.approx(0.3, abs=0.05), 1]


def test_published_reports_match_reference_sql(loaded, odd_folder):
    listing = reports.publish_reports(loaded).collect()
    release = loaded.output(reports.REPORTS).current()
    assert len(listing) == 10
    for row in listing:
        assert_tables_equal(
            release[row.report],
            run_in_duckdb(plain_sql.build_statement(row.report), odd_folder),
        )


def test_scripts_are_split_only_at_semicolons_between_statements():
    script = (
        "-- first; still\nSELECT ';', 'it''s;' AS `a;b`; /* ; */ ;\nSELECT 2; -- done"
    )
    assert adhoc.split_statements(script) == [
        "-- first; still\nSELECT ';', 'it''s;' AS `a;b`",
        "SELECT 2",
    ]


def test_nested_comments_raw_strings_and_hints_follow_spark_syntax(loaded):
    script = r"""SELECT /* a /* b */ ; */ 1; SELECT r'\' AS a; SELECT ';'; SELECT /*+ COALESCE(1) */ lower('\';')"""
    assert [result.first()[0] for result in adhoc.run_sql(loaded, script)] == [
        1,
        "\\",
        ";",
        "';",
    ]
    with pytest.raises(ParseException, match="UNCLOSED_BRACKETED_COMMENT"):
        adhoc.run_sql(loaded, "SELECT 1; /* a /* b */ SELECT 2")


def test_adhoc_sql_queries_cleaned_tables(loaded, odd_folder):
    script = """
        SELECT * FROM admissions LIMIT 5;
        SELECT strftime('%Y-%m', admission_date) AS month, count(*) AS admissions_count,
               double(round(sum(billing_amount), 2)) AS revenue
        FROM admissions GROUP BY month ORDER BY month;
        SELECT strftime('%d.%m. is day %j, weekday %w', DATE '2024-02-04'), strftime('%Y', NULL)
    """
    preview_df, monthly_df, formatted_df = adhoc.run_sql(loaded, script)
    assert preview_df.count() == 5
    assert_matches_sql(monthly_df, "monthly_trend", odd_folder)
    assert tuple(formatted_df.first()) == ("04.02. is day 035, weekday 0", None)


def test_apply_updates_is_idempotent_and_independent_of_batching(
    spark, odd_folder, workspace
):
    raw = RawTables(spark, odd_folder)
    updates_df = raw["admission_updates"]
    for batch_filter in (
        "update_id >= 100",
        "update_id < 10",
        "update_id BETWEEN 5 AND 105",
    ):
        merged_df = corrections.apply_updates(
            workspace, raw["admissions"], updates_df.filter(batch_filter)
        )
    assert_matches_sql(merged_df, "upsert_admission_updates", odd_folder)
    replayed_df = corrections.apply_updates(workspace, raw["admissions"], updates_df)
    assert sorted(replayed_df.inputFiles()) == sorted(merged_df.inputFiles())


def test_restate_billing_overwrites_only_affected_months(spark, workspace):
    admissions_df = made_up.to_dataframe(
        spark,
        "admissions",
        [made_up.stay(1, 0), made_up.stay(2, 31), made_up.stay(3, 32)],
    )
    updates_df = made_up.to_dataframe(
        spark, "admission_updates", [made_up.update(1, 0, 1, start=70, bill="7.5")]
    )
    billing_table = corrections.monthly_billing_table(workspace)
    assert corrections.restate_billing(
        workspace, admissions_df, updates_df.limit(0)
    ).isEmpty()
    february_files = billing_table.read(lambda month: month == "2023-02").inputFiles()

    for _ in range(2):
        restated_df = corrections.restate_billing(workspace, admissions_df, updates_df)
        assert to_row_tuples(restated_df) == [
            ("2023-01", 1, 0, 100, 0),
            ("2023-03", 0, 1, 0, 7.5),
        ]
        assert to_row_tuples(billing_table.read()) == [
            ("2023-01", 0, 0),
            ("2023-02", 2, 200),
            ("2023-03", 1, 7.5),
        ]
        assert set(february_files) < set(billing_table.read().inputFiles())
