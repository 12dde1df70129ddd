"""Evaluation jobs for ``model_scores``, which has one row per case, task and model. Duplicate rows are dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.arrays import argmax
from marlstone.operators import metrics
from marlstone.operators.joins import with_group_totals
from marlstone.operators.voting import combine_votes, leave_one_model_out
from marlstone.sources.tables import CLASS_COUNT, read_table
from marlstone.workspace import materialize

BY_MODEL = ("model_name",)


def _read_cases(
    spark: SparkSession, data_dir: str, task: str, *value_cols: Column | str
) -> DataFrame:
    """Read a task's rows, dropping nulls and duplicates. Only the selected columns are shuffled."""
    scores = read_table(spark, data_dir, "model_scores").filter(F.col("task") == task)
    return scores.select("case_id", "model_name", *value_cols).dropna().distinct()


def _read_binary_scores(
    spark: SparkSession, data_dir: str
) -> metrics.ScoreDistribution:
    return metrics.ScoreDistribution(
        _read_cases(spark, data_dir, "binary", "actual", "score"), BY_MODEL
    )


def _read_multiclass_cases(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    return _read_cases(
        spark,
        data_dir,
        "multiclass",
        "actual",
        argmax("class_probs").alias("predicted"),
        *extra_cols
    )


def binary_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare binary classifiers on accuracy, F1, exact ROC AUC and log loss."""
    return _read_binary_scores(spark, data_dir).scorecard()


def binary_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each binary classifier."""
    return _read_binary_scores(spark, data_dir).curves()


def binary_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each binary classifier's best decision threshold for accuracy and for F1."""
    return _read_binary_scores(spark, data_dir).best_thresholds()


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each multiclass model's confusion matrix, as counts and normalized by true class."""
    return metrics.confusion_matrix(_read_multiclass_cases(spark, data_dir), BY_MODEL)


def multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support for each multiclass model, with macro and weighted averages."""
    return metrics.class_report(_read_multiclass_cases(spark, data_dir), BY_MODEL)


def multiclass_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare multiclass models on accuracy and on cross-entropy, which also accounts for prediction confidence."""
    loss = metrics.cross_entropy(
        F.get("class_probs", F.col("actual").cast("int"))
    ).alias("loss")
    return (
        _read_multiclass_cases(spark, data_dir, loss)
        .groupBy(*BY_MODEL)
        .agg(
            F.count("*").alias("cases"),
            metrics.accuracy_score().alias("accuracy"),
            F.avg("loss").alias("log_loss"),
        )
    )


def multiclass_ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the models' class probabilities for each case, by averaging and by majority vote."""
    return combine_votes(
        _read_cases(spark, data_dir, "multiclass", "class_probs"),
        "case_id",
        "class_probs",
        CLASS_COUNT,
    )


def multiclass_ensemble_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-model-out ablation to measure each model's contribution and compare averaging with voting.

    A positive ``gain`` over the full ensemble means that accuracy improves without that model.
    """
    predictions = _read_cases(spark, data_dir, "multiclass", "actual", "class_probs")
    ensemble = F.coalesce(F.concat(F.lit("without:"), "left_out"), F.lit("all")).alias(
        "ensemble"
    )
    counts = leave_one_model_out(
        predictions, "case_id", "model_name", "class_probs", CLASS_COUNT
    )
    metric_cols = (
        "vote_kind",
        "cases",
        "correct",
        F.try_divide("correct", "cases").alias("accuracy"),
    )
    results = materialize(counts.select(ensemble, *metric_cols))
    accuracy = F.col("accuracy")
    with_baseline = with_group_totals(
        results,
        ["vote_kind"],
        of_all=F.max(F.when(F.col("ensemble") == "all", accuracy)),
    )
    comparison_cols = (accuracy - F.col("of_all")).alias("gain"), accuracy.eqNullSafe(
        F.col("best")
    ).alias("is_best")
    return with_group_totals(with_baseline, [], best=F.max(accuracy)).select(
        *results.columns, *comparison_cols
    )


def regression_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regression models on mean squared error, mean absolute error and R squared."""
    return metrics.regression_errors(
        _read_cases(spark, data_dir, "regression", "actual", "score"), BY_MODEL
    )


JOBS = (
    binary_model_scorecard,
    binary_score_curves,
    binary_threshold_tuning,
    multiclass_confusion,
    multiclass_report,
    multiclass_model_scorecard,
    multiclass_ensemble_vote,
    multiclass_ensemble_selection,
    regression_scorecard,
)
