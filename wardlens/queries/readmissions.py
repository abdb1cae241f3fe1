"""Entry points for readmission analysis using the clinical rule and admission history, without a trained model."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import clinical_rule, earlier_stays, history
from wardlens.plans.hospital import RawHospital
from wardlens.sources.raw import RawTables


def rule_risk_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each admission's readmission probability using the additive clinical rule."""
    return clinical_rule.with_risk(RawHospital.at(spark, folder)).select(
        "admission_id", "age_used", "risk_probability"
    )


def draw_readmission_labels(
    spark: SparkSession, folder: str, seed: int = clinical_rule.LABEL_SEED
) -> DataFrame:
    """Sample a reproducible 0/1 label from each admission's rule probability, for when outcomes are unavailable."""
    labelled_df = clinical_rule.with_simulated_label(
        RawHospital.at(spark, folder), seed
    )
    return labelled_df.select("admission_id", "risk_probability", "drawn_label")


def rule_score_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the rule against recorded readmissions and return five metrics in long format."""
    return clinical_rule.compute_metrics(RawHospital.at(spark, folder))


def rule_score_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule's confusion matrix against recorded readmissions."""
    return clinical_rule.confusion_matrix(RawHospital.at(spark, folder))


def rule_score_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule's precision, recall, F1 and support per class, with macro and weighted averages."""
    return clinical_rule.class_report(RawHospital.at(spark, folder))


def rule_score_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rule's ROC curve: true and false positive rates at every threshold."""
    return clinical_rule.roc_curve(RawHospital.at(spark, folder))


def rule_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Assess the rule's calibration by comparing expected and observed readmission rates."""
    return clinical_rule.compute_calibration(RawHospital.at(spark, folder))


def risk_adjusted_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's observed-to-expected readmission ratio, adjusted for patient age and illness."""
    return clinical_rule.observed_to_expected_ratio(RawHospital.at(spark, folder))


def history_readmission_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag, for each admission, whether the patient's next one began within 30 days of discharge."""
    return history.derive_readmission_flags(RawTables(spark, folder)["admissions"])


def label_history_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure agreement between the recorded label and the admission history per department."""
    return history.compute_label_agreement(RawTables(spark, folder)["admissions"])


def readmission_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group admissions linked by 30-day readmissions into episodes, with their span, admission count and billing."""
    return history.build_episodes(RawTables(spark, folder)["admissions"])


def patient_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute point-in-time patient history features as of each admission date, to avoid data leakage."""
    features_df = earlier_stays.with_history_features(
        RawTables(spark, folder)["admissions"].select(*earlier_stays.INPUT_COLUMNS)
    )
    return features_df.select(
        "admission_id", "patient_id", *earlier_stays.HISTORY_FEATURES
    )
