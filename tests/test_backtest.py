"""Tests for point-in-time patient history features and the yearly backtest of models that use them."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.comparing import assert_tables_equal, to_row_tuples, run_in_duckdb
from tests.made_up import stay
from tests.shuffles import get_shuffled_columns
from wardlens.jobs import load, modelling
from wardlens.jobs.workspace import Workspace
from wardlens.models.backtest import SCORES_SCHEMA
from wardlens.models.features import EXAMPLE_KEY, FEATURES
from wardlens.plans.earlier_stays import (
    COUNT_FEATURES,
    HISTORY_FEATURES,
    with_history_features,
)
from wardlens.queries import plain_sql
from wardlens.queries.models import backtest_history_model
from wardlens.sources.raw import RawTables


def compute_history_features(spark, stays) -> dict[int, tuple]:
    features_df = with_history_features(
        made_up.to_dataframe(spark, "admissions", stays)
    )
    return {
        row[0]: row[1:]
        for row in to_row_tuples(features_df.select("admission_id", *HISTORY_FEATURES))
    }


def backtest(spark, folder, workspace):
    load.load_warehouse(
        RawTables(spark, folder),
        workspace,
        tables=["patients", "admissions"],
        csv_copies=False,
    )
    return modelling.publish_backtest(workspace)


def reference_logistic_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, features: list[str]
) -> np.ndarray:
    values = train_df[features].to_numpy(float)
    labels = train_df.label.to_numpy()
    std = np.where(np.ptp(values, axis=0) == 0, np.inf, values.std(axis=0))

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(df)),
                (df[features].to_numpy(float) - values.mean(axis=0)) / std,
            ]
        )

    x_train = build_design_matrix(train_df)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0] + [1] * len(features))
    coefficients = np.zeros(len(features) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ coefficients))
        hessian = (x_train.T * weights * probs * (1 - probs)) @ x_train + penalty
        coefficients -= np.linalg.solve(
            hessian, x_train.T @ (weights * (probs - labels)) + penalty @ coefficients
        )
    return 1 / (1 + np.exp(-build_design_matrix(test_df) @ coefficients))


def test_history_features_match_hand_computed_values(spark):
    stays = [
        stay(1, 0, 4, diagnosis="Flu", admission_type="Emergency"),
        stay(2, 4, 4, diagnosis="flu", admission_type="emergency"),
        stay(3, 4, None, diagnosis="Gout"),
        stay(4, 10, 8, diagnosis="Flu"),
        stay(5, 20, -400, diagnosis="Gout"),
        stay(6, 369, 370),
        stay(7, 370, 371),
        stay(8, 374, 375),
        stay(9, 374, 375, patient_id=2),
    ]
    no_history = (0, None, 0, 0, 0, 0)
    assert compute_history_features(spark, stays) == {
        1: no_history,
        2: (1, 0, 1, 1, 4, 1),
        3: (1, 0, 1, 1, 4, 1),
        4: (2, 6, 2, 1, 4, 2),
        5: (3, 12, 3, 1, 5, 2),
        6: (4, 361, 3, 1, 5, 2),
        7: (5, 0, 2, 0, 2, 1),
        8: (6, 3, 2, 0, 2, 0),
        9: no_history,
    }


@pytest.mark.parametrize(
    "session, tables", [("spark", "medium_folder"), ("large_spark", "odd_folder")]
)
def test_backtest_matches_reference_probabilities_and_auc_per_year(
    request, workspace, session, tables
):
    spark = request.getfixturevalue(session)
    folder = request.getfixturevalue(tables)
    published = backtest(spark, folder, Workspace(spark, workspace.root))
    scores_df = published["scores"].toPandas().set_index(list(EXAMPLE_KEY))
    comparison_df = published["comparison"].toPandas().set_index(["test_year", "model"])

    dates_sql = "SELECT admission_id, year(admission_date) AS year, discharge_date FROM admissions"
    df = run_in_duckdb(
        plain_sql.build_statement("readmission_features"), folder
    ).to_pandas()
    for sql in (dates_sql, plain_sql.build_statement("patient_history_features")):
        df = df.merge(
            run_in_duckdb(sql, folder).to_pandas(date_as_object=False),
            on="admission_id",
        )
    df[list(COUNT_FEATURES)] = np.log1p(df[list(COUNT_FEATURES)])
    df = df.assign(recency=(1 / (1 + df.days_since_discharge)).fillna(0)).set_index(
        list(EXAMPLE_KEY)
    )

    total_test_rows = 0
    for year, test_df in df.groupby("year"):
        days_ago = np.datetime64(
            f"{year:04}-01-01"
        ) - df.discharge_date.to_numpy().astype("datetime64[D]")
        train_df = df[(df.year < year) & (days_ago > np.timedelta64(30, "D"))]
        if train_df.label.nunique() < 2:
            continue
        total_test_rows += len(test_df)
        for model, features in {
            "snapshot": [*FEATURES],
            "history": [*FEATURES, *COUNT_FEATURES, "recency"],
        }.items():
            actual = scores_df.loc[test_df.index, f"{model}_probability"]
            np.testing.assert_allclose(
                actual,
                reference_logistic_probabilities(train_df, test_df, features),
                rtol=1e-3,
            )
            n_pos = test_df.label.sum()
            metrics = comparison_df.loc[year, model]
            assert (metrics.train_rows, metrics.test_rows) == (
                len(train_df),
                len(test_df),
            )
            u_stat = actual.rank()[test_df.label == 1].sum() - n_pos * (n_pos + 1) / 2
            n_pairs = n_pos * (len(test_df) - n_pos)
            assert metrics.roc_auc == pytest.approx(
                u_stat / n_pairs if n_pairs else np.nan, nan_ok=True
            )
    assert total_test_rows == len(scores_df) > 0
    assert workspace.model.latest() is None


def test_training_excludes_stays_with_open_readmission_window(
    spark, workspace, tmp_path
):
    def make_closed_stay(admission_id, end, label):
        return stay(admission_id, end - 2, end, readmitted_within_30_days=label)

    stays = [
        make_closed_stay(1, -100, 0),
        make_closed_stay(2, -31, 1),
        make_closed_stay(3, -30, 1),
        make_closed_stay(4, 10, 0),
        make_closed_stay(5, -500, 0),
    ]
    published = backtest(
        spark,
        made_up.append_parquet_files(
            tmp_path, patients=[made_up.make_patient(1)], admissions=stays
        ),
        workspace,
    )
    assert to_row_tuples(published["scores"].select("admission_id", "test_year")) == [
        (4, 2023)
    ]
    assert to_row_tuples(published["comparison"]) == [
        (2023, "history", 3, 1, None),
        (2023, "snapshot", 3, 1, None),
    ]


def test_backtest_returns_empty_scores_for_empty_input(spark, empty_folder):
    scores_df = backtest_history_model(spark, empty_folder)
    assert (
        scores_df.isEmpty()
        and ", ".join(map(" ".join, scores_df.dtypes)) == SCORES_SCHEMA
    )


def test_history_features_use_one_shuffle_without_skew(spark, small_folder):
    assert (
        len(
            get_shuffled_columns(
                with_history_features(RawTables(spark, small_folder)["admissions"])
            )
        )
        == 1
    )


def test_daily_aggregation_for_hot_keys_preserves_history_features(spark, large_spark):
    def make_stay(i: int) -> dict:
        start = i * 37 % 90 * 9
        patient_id = [1, None, i % 50][i % 3]
        end = None if i % 11 == 0 else start + i % 13 - 3
        return stay(
            i,
            start,
            end,
            patient_id=patient_id,
            diagnosis=["Flu", "Gout", None, "Cold"][i % 4],
        )

    stays = [make_stay(i % 290) for i in range(300)]
    assert_tables_equal(
        *(
            with_history_features(made_up.to_dataframe(session, "admissions", stays))
            for session in (spark, large_spark)
        )
    )
