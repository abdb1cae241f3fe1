"""Entry points for feature engineering and for training, evaluating and scoring with readmission models."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.stays import flag
from wardlens.jobs import modelling
from wardlens.jobs.workspace import Workspace
from wardlens.models import evaluation, features, requests, split, tuning
from wardlens.models.classifiers import CANDIDATES, FOREST, LOGISTIC, TREE
from wardlens.models.features import EXAMPLE_KEY, FEATURES
from wardlens.models.risk_model import is_high_risk
from wardlens.models.scaling import Scaling
from wardlens.models.training import TrainingDataset
from wardlens.operators.lookup import materialize
from wardlens.plans.hospital import RawHospital
from wardlens.queries.staging import create_staged_workspace
from wardlens.sources.scratch import stage


def readmission_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table: nine numeric features and the label for each admission and patient row."""
    dataset = TrainingDataset(RawHospital.at(spark, folder))
    return dataset.encoded(dataset.rows).drop("patient_id")


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the numeric encodings for gender, insurance type and discharge status."""
    codes = features.category_codes(
        features.build_examples(RawHospital.at(spark, folder))
    )
    with Workspace.temporary(spark).output("encoding").publish() as release:
        return release.save("category_codes", codes)


def class_balance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label distribution and balanced class weights."""
    return features.class_balance(
        features.build_examples(RawHospital.at(spark, folder))
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split, stratified by label."""
    labelled_df = stage(
        features.build_examples(RawHospital.at(spark, folder)).select(
            *EXAMPLE_KEY, "label"
        )
    )
    return labelled_df.withColumn("split", split.stratified_split(labelled_df))


def standardized_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fit means and standard deviations on the training set, save them and standardize all feature rows."""
    dataset = TrainingDataset(RawHospital.at(spark, folder))
    scaler = Scaling.fit(dataset.encoded(dataset.train))
    with Workspace.temporary(spark).output("encoding").publish() as release:
        release.save_all(
            {"category_codes": dataset.codes, "scaling": scaler.to_table(spark)}
        )
    return scaler.apply(dataset.encoded(dataset.split)).select(
        *EXAMPLE_KEY, "label", "split", *FEATURES
    )


def logistic_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's readmission odds ratio from a class-weighted logistic regression fitted on all rows."""
    return evaluation.compute_odds_ratios(
        TrainingDataset(RawHospital.at(spark, folder))
    )


def logistic_readmission_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the training and test sets with the class-weighted logistic regression."""
    return _score_examples(spark, folder, LOGISTIC)


def tree_readmission_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the training and test sets with the class-weighted decision tree."""
    return _score_examples(spark, folder, TREE)


def forest_readmission_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the training and test sets with the class-weighted random forest."""
    return _score_examples(spark, folder, FOREST)


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the nine features by random forest feature importance."""
    dataset = TrainingDataset(RawHospital.at(spark, folder))
    return evaluation.compute_feature_importance(
        spark, dataset.fit(dataset.train, [FOREST])[FOREST]
    )


def tune_tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decision tree's cross-validated ROC-AUC at depths 2 to 10 and flag the best depth."""
    return tuning.tune_depth(TrainingDataset(RawHospital.at(spark, folder)))


def train_and_compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train three classifiers on warehouse data, compare them on the test set and save the best."""
    return modelling.train_and_publish(
        create_staged_workspace(spark, folder, ["patients", "admissions"])
    )["comparison"]


def best_model_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test-set confusion matrix and per-class metrics for the best of the three classifiers."""
    dataset = TrainingDataset(RawHospital.at(spark, folder))
    return evaluation.ModelComparison(
        dataset.fit(dataset.train, CANDIDATES), dataset.test
    ).best_class_report()


def backtest_history_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each year's admissions using models trained only on prior years, with and without patient history."""
    return modelling.publish_backtest(
        create_staged_workspace(spark, folder, ["patients", "admissions"])
    )["scores"]


def score_admissions_with_saved_model(
    spark: SparkSession, folder: str, model_name: str = LOGISTIC
) -> DataFrame:
    """Train, save and reload a model, then store every admission's risk score for care teams."""
    workspace = Workspace.temporary(spark)
    dataset = TrainingDataset(RawHospital.at(spark, folder))
    modelling.publish_model(
        workspace, dataset.fit(dataset.train, [model_name])[model_name]
    )
    return modelling.score_stays(workspace, dataset.rows)


def request_form_choices(spark: SparkSession, folder: str) -> DataFrame:
    """List valid prediction form choices: all departments, even those without admissions, and accepted categories."""
    hospital = RawHospital.at(spark, folder)
    return requests.get_valid_form_choices(
        hospital.departments, features.category_codes(features.build_examples(hospital))
    )


def prediction_form_options(spark: SparkSession, folder: str) -> DataFrame:
    """List prediction form options in order, then the other accepted categories, each with its encoded value."""
    hospital = RawHospital.at(spark, folder)
    return requests.build_form_options(
        hospital.departments,
        materialize(features.category_codes(features.build_examples(hospital))),
    )


def score_risk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each prediction request and score the valid ones with the saved best model."""
    workspace = Workspace.temporary(spark)
    hospital = RawHospital.at(spark, folder)
    dataset = TrainingDataset(hospital)
    comparison = evaluation.ModelComparison(
        dataset.fit(dataset.train, CANDIDATES), dataset.test
    )
    modelling.publish_model(workspace, comparison.best)
    responses_df = modelling.answer_requests(
        workspace, hospital.table("risk_requests"), hospital.departments
    )
    return responses_df.select(
        "request_id", "valid", "department_id", "model_name", "probability", "high_risk"
    )


def _score_examples(spark: SparkSession, folder: str, name: str) -> DataFrame:
    dataset = TrainingDataset(RawHospital.at(spark, folder))
    scored_df = dataset.fit(dataset.train, [name])[name].score(dataset.split)
    return scored_df.select(
        *EXAMPLE_KEY,
        "label",
        "split",
        "probability",
        flag(is_high_risk()).alias("predicted")
    )
