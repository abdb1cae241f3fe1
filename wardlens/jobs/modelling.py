"""Train and publish the readmission model, and use the published model to score admissions and requests."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardlens.jobs.workspace import Workspace
from wardlens.models import features, requests
from wardlens.models.backtest import Backtest
from wardlens.models.classifiers import CANDIDATES, FOREST
from wardlens.models.evaluation import ModelComparison, compute_feature_importance
from wardlens.models.risk_model import RiskModel, is_high_risk
from wardlens.models.training import TrainingDataset
from wardlens.models.tree_rows import MAX_FIT_ROWS
from wardlens.plans.hospital import Hospital
from wardlens.sources.releases import Release

STAY_SCORES = "stay_scores"
REQUEST_ANSWERS = "request_answers"
BACKTEST = "backtest"


def train_and_publish(
    workspace: Workspace,
    candidates: Collection[str] = tuple(CANDIDATES),
    max_fit_rows: int = MAX_FIT_ROWS,
) -> Release:
    """Fit the candidate models on the warehouse's training set and publish the best performer on its test set.

    The release also includes the ``comparison`` in wide, long and CSV formats, the class balance,
    the random forest's feature importances, and the best model's confusion matrix and classification report.
    Tree-based models are fitted on at most ``max_fit_rows`` training rows; evaluation uses the full test set.
    """
    warehouse = workspace.warehouse.current()
    with workspace.model.publish(
        source=training_id(warehouse, candidates, max_fit_rows)
    ) as release:
        dataset = TrainingDataset(Hospital(warehouse))
        models = dataset.fit(dataset.train, candidates, max_fit_rows=max_fit_rows)
        comparison = ModelComparison(models, dataset.test)
        tables = {
            "class_balance": features.class_balance(dataset.rows),
            "comparison": comparison.table(),
            "comparison_long": comparison.long_table(),
            "confusion_matrix": comparison.best_confusion_matrix(),
            "class_report": comparison.best_class_report(),
        }
        if FOREST in models:
            tables["feature_importance"] = compute_feature_importance(
                workspace.spark, models[FOREST]
            )
        release.save_all({name: table.coalesce(1) for name, table in tables.items()})
        release.save_csv("comparison", release["comparison"])
        comparison.best.save(release)
        release.facts["rows"] = dataset.rows.count()
    return release


def training_id(
    warehouse: Release, candidates: Collection[str], max_fit_rows: int
) -> str:
    """Return a fingerprint that two training runs share only if they would compare the same models."""
    return f"{warehouse.name}: {', '.join(sorted(candidates))}; trees from {max_fit_rows} rows at most"


def publish_backtest(workspace: Workspace) -> Release:
    """Save yearly ``scores`` with and without patient history, and their ``comparison``. The saved model is unchanged."""
    warehouse = workspace.warehouse.current()
    with workspace.output(BACKTEST).publish(source=warehouse.name) as release:
        backtest = Backtest(Hospital(warehouse))
        release.save(
            "comparison", backtest.comparison(release.save("scores", backtest.scores()))
        )
    return release


def publish_model(workspace: Workspace, model: RiskModel) -> Release:
    """Publish a manually fitted or selected model for the scoring jobs to use."""
    with workspace.model.publish() as release:
        model.save(release)
    return release


def score_stays(workspace: Workspace, examples: DataFrame) -> DataFrame:
    """Score the examples with the published model and overwrite the stored risk scores."""
    model_release = workspace.model.current()
    with workspace.output(STAY_SCORES).publish(source=model_release.name) as release:
        model = RiskModel.load(model_release)
        scored_df = model.score(examples).withColumn("model_name", lit(model.name))
        columns = (
            *features.EXAMPLE_KEY,
            "patient_id",
            "label",
            "model_name",
            "probability",
            is_high_risk(),
        )
        return release.save("scores", scored_df.select(*columns))


def answer_requests(
    workspace: Workspace, requests_df: DataFrame, departments: DataFrame
) -> DataFrame:
    """Overwrite the stored answers with the published model's predictions. Invalid requests get a rejection reason."""
    model_release = workspace.model.current()
    with workspace.output(REQUEST_ANSWERS).publish(
        source=model_release.name
    ) as release:
        predictions = requests.score_requests(
            requests_df,
            requests.build_department_lookup(departments),
            RiskModel.load(model_release),
        )
        return release.save("answers", predictions)
