"""Exact evaluation metrics, grouped by the ``by`` columns (usually the model name).

Inputs have an ``actual`` column and either a class in ``predicted`` or a numeric ``score``. Predictions are
pre-aggregated to counts, so a model with most of the rows is not processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.scalars import ratio_or_zero
from marlstone.operators.ordering import with_running_totals
from marlstone.operators.reshaping import union_tables

# Probabilities are clipped to this minimum before taking their logarithm.
MIN_PROBABILITY = 1e-15

# The accuracy grid search uses thresholds i * THRESHOLD_STEP for i in range(THRESHOLD_STEPS).
THRESHOLD_STEP = 0.01
THRESHOLD_STEPS = 100


def accuracy_score(
    actual_col: str = "actual", predicted_col: str = "predicted"
) -> Column:
    """Return an aggregate expression for accuracy, ignoring rows without a prediction."""
    return F.avg((F.col(actual_col) == F.col(predicted_col)).cast("double"))


def cross_entropy(true_class_probability: Column) -> Column:
    """Return the per-row cross-entropy, using the natural logarithm."""
    return -F.log(F.greatest(true_class_probability, F.lit(MIN_PROBABILITY)))


def accuracy(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and the counts of correct and incorrect predictions."""
    is_correct = F.col("actual") == F.col("predicted")
    return predictions_df.groupBy(*by).agg(
        F.count_if(is_correct).alias("correct"),
        F.count_if(~is_correct).alias("incorrect"),
        accuracy_score().alias("accuracy"),
    )


def fold_summary(
    fold_scores_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean and population standard deviation of a score across folds."""
    return fold_scores_df.groupBy(*by).agg(
        F.avg(score_col).alias(f"mean_{score_col}"),
        F.stddev_pop(score_col).alias(f"{score_col}_deviation"),
    )


def regression_errors(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute mean squared error, mean absolute error and R squared (null when ``actual`` is constant)."""
    error = F.col("score") - F.col("actual")
    mse = F.avg(error * error)
    return predictions_df.groupBy(*by).agg(
        F.count("*").alias("cases"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min("actual") < F.max("actual"),
            1 - F.try_divide(mse, F.var_pop("actual")),
        ).alias("r_squared"),
    )


def _outcome_counts(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    class_cols = (
        F.col(name).cast("int").alias(f"{name}_class")
        for name in ("actual", "predicted")
    )
    return predictions_df.groupBy(*by, *class_cols).agg(F.count("*").alias("cases"))


def confusion_matrix(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows per actual and predicted class, including zero counts, with each count's share of the actual class."""
    class_cols = ["actual_class", "predicted_class"]
    classes = F.array_union(
        F.collect_set("actual_class"), F.collect_set("predicted_class")
    )
    counts = F.map_from_entries(
        F.collect_list(F.struct(F.struct(*class_cols), "cases"))
    )
    class_total = F.sum("cases").over(Window.partitionBy(*by, "actual_class"))
    return (
        _outcome_counts(predictions_df, by)
        .groupBy(*by)
        .agg(classes.alias("classes"), counts.alias("counts"))
        .withColumn("actual_class", F.explode("classes"))
        .withColumn("predicted_class", F.explode("classes"))
        .select(
            *by,
            *class_cols,
            F.zeroifnull(F.try_element_at("counts", F.struct(*class_cols))).alias(
                "cases"
            ),
        )
        .withColumn("share_of_actual", F.try_divide("cases", class_total))
    )


def class_report(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support, with an ``entry`` per class plus 'macro' and 'weighted' averages."""
    is_actual, is_predicted = (
        F.col("label") == F.col(name) for name in ("actual_class", "predicted_class")
    )
    support, predicted_positives, true_positives = (
        F.sum(F.when(condition, F.col("cases")).otherwise(0))
        for condition in (is_actual, is_predicted, is_actual & is_predicted)
    )
    metrics = {
        "precision_rate": ratio_or_zero(true_positives, predicted_positives),
        "recall": ratio_or_zero(true_positives, support),
        "f1": ratio_or_zero(2 * true_positives, predicted_positives + support),
    }
    per_class_df = (
        _outcome_counts(predictions_df, by)
        .withColumn(
            "label",
            F.explode(F.array_distinct(F.array("actual_class", "predicted_class"))),
        )
        .groupBy(*by, "label")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            support.alias("support"),
        )
    )
    weight = F.when(F.col("entry") == "weighted", F.col("support")).otherwise(1)
    entries = F.array(F.col("label").cast("string"), F.lit("macro"), F.lit("weighted"))
    return (
        per_class_df.withColumn("entry", F.explode(entries))
        .groupBy(*by, "entry")
        .agg(
            *(
                ratio_or_zero(F.sum(F.col(name) * weight), F.sum(weight)).alias(name)
                for name in metrics
            ),
            F.sum("support").alias("support"),
        )
    )


def class_reports(predictions_df: DataFrame, by: Sequence[str]) -> dict[str, DataFrame]:
    """Return the accuracy, confusion matrix and classification report for a holdout set, keyed by report name."""
    return {
        "accuracy": accuracy(predictions_df, by),
        "confusion_matrix": confusion_matrix(predictions_df, by),
        "class_report": class_report(predictions_df, by),
    }


class ScoreDistribution:
    """Positive and negative counts at and above each distinct score, used to derive all threshold metrics."""

    def __init__(self, predictions_df: DataFrame, by: Sequence[str]):
        self.by = list(by)
        counts_df = predictions_df.groupBy(*by, "score").agg(
            F.count_if(F.col("actual") == 1).alias("positives"),
            F.count_if(F.col("actual") == 0).alias("negatives"),
        )
        cumulative_df = with_running_totals(
            counts_df, by, [F.desc("score")], ["positives", "negatives"]
        )
        self.counts = cumulative_df.withColumnsRenamed(
            {
                "running_positives": "true_positives",
                "running_negatives": "false_positives",
            }
        ).withColumn("flagged", F.col("true_positives") + F.col("false_positives"))

    def curves(self) -> DataFrame:
        """Return the ROC and precision-recall curves, with one point per distinct score."""
        return self.counts.select(
            *self.by,
            F.col("score").alias("threshold"),
            "true_positives",
            "false_positives",
            F.try_divide("true_positives", "total_positives").alias("recall"),
            F.try_divide("false_positives", "total_negatives").alias(
                "false_positive_rate"
            ),
            F.try_divide("true_positives", "flagged").alias("precision_rate"),
        )

    def scorecard(self) -> DataFrame:
        """Compute accuracy and F1 (classifying scores above 0.5 as positive), exact ROC AUC and log loss."""
        score = F.col("score")
        positives = F.col("positives")
        negatives = F.col("negatives")
        total = F.sum(positives + negatives)
        correct, f1 = self._correct_and_f1(score > 0.5)
        concordant_pairs = F.sum(negatives * (F.col("true_positives") - positives / 2))
        return self.counts.groupBy(*self.by).agg(
            correct.alias("correct"),
            (total - correct).alias("incorrect"),
            (correct / total).alias("accuracy"),
            f1.alias("f1"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_area"),
            (
                F.sum(
                    positives * cross_entropy(score)
                    + negatives * cross_entropy(1 - score)
                )
                / total
            ).alias("log_loss"),
        )

    def at_threshold(self, threshold: float | None) -> DataFrame:
        """Compute accuracy and F1, classifying scores at or above ``threshold`` as positive."""
        threshold_lit = F.lit(threshold).cast("double")
        correct, f1 = self._correct_and_f1(F.col("score") >= threshold_lit)
        total = F.sum(F.col("positives") + F.col("negatives"))
        return self.counts.groupBy(*self.by).agg(
            threshold_lit.alias("threshold"),
            (correct / total).alias("accuracy"),
            f1.alias("f1"),
        )

    @staticmethod
    def _correct_and_f1(is_predicted_positive: Column) -> tuple[Column, Column]:
        positives = F.col("positives")
        negatives = F.col("negatives")
        true_positives = F.sum(F.when(is_predicted_positive, positives).otherwise(0))
        errors = F.sum(F.when(is_predicted_positive, negatives).otherwise(positives))
        return F.sum(positives + negatives) - errors, ratio_or_zero(
            2 * true_positives, 2 * true_positives + errors
        )

    def best_thresholds(self) -> DataFrame:
        """Find the lowest thresholds that maximize 'accuracy' (over a fixed grid) and 'f1' (over observed scores)."""
        f1 = ratio_or_zero(
            2 * F.col("true_positives"), F.col("flagged") + F.col("total_positives")
        )
        f1_df = self.counts.select(
            *self.by, F.col("score").alias("threshold"), f1.alias("value"), "flagged"
        )
        candidates_df = union_tables(
            {"accuracy": self._accuracy_on_grid(), "f1": f1_df}, "metric"
        )
        best = F.min(
            F.struct(
                -F.col("value"),
                "threshold",
                F.col("value").alias("best_value"),
                "flagged",
            )
        )
        return (
            candidates_df.groupBy(*self.by, "metric")
            .agg(best.alias("best"))
            .select(
                *self.by, "metric", "best.threshold", "best.best_value", "best.flagged"
            )
        )

    def _accuracy_on_grid(self) -> DataFrame:
        nearest_step = F.rint(F.col("score") / THRESHOLD_STEP).cast("int")
        floor_step = F.when(
            F.col("score") >= nearest_step * THRESHOLD_STEP, nearest_step
        ).otherwise(nearest_step - 1)
        per_step_df = self.counts.groupBy(
            *self.by, F.least(floor_step, F.lit(THRESHOLD_STEPS)).alias("reached")
        ).agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        is_predicted_positive = F.col("reached") >= F.col("step")
        sample_count = F.col("positives") + F.col("negatives")
        correct, _ = self._correct_and_f1(is_predicted_positive)
        predicted_positives = F.sum(
            F.when(is_predicted_positive, sample_count).otherwise(0)
        )
        return (
            per_step_df.withColumn(
                "step", F.explode(F.sequence(F.lit(0), F.lit(THRESHOLD_STEPS - 1)))
            )
            .groupBy(*self.by, (F.col("step") * THRESHOLD_STEP).alias("threshold"))
            .agg(
                (correct / F.sum(sample_count)).alias("value"),
                predicted_positives.alias("flagged"),
            )
        )
