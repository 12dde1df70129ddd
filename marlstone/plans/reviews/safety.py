"""Detect reviews that report a safety problem."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions import text
from marlstone.functions.stemming import stems
from marlstone.models import mllib
from marlstone.plans.reviews.texts import read_reviews
from marlstone.sources.delimited import ID_COLUMN, read_csv
from marlstone.sources.outputs import JobOutput
from marlstone.workspace import materialize

# Number of buckets for feature hashing. All stems are used, with no vocabulary cutoff.
STEM_FEATURES = 1 << 16

# Inverse regularization strength (C): the weight of the log loss relative to the penalty.
REGULARIZATION_STRENGTH = 0.1


def _read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read reviews from CSV files with review_id (or ID), review_text, summary and an optional human_tag."""
    reviews = read_csv(spark, path, infer_types=False).withColumnRenamed(
        ID_COLUMN, "review_id"
    )
    label = F.col("human_tag") if "human_tag" in reviews.columns else F.lit(None)
    return reviews.select(
        F.col("review_id").cast("long"),
        "review_text",
        "summary",
        label.cast("int").alias("human_tag"),
    )


def _with_stems(reviews: DataFrame) -> DataFrame:
    word_arrays = (
        text.words(text.normalize_text(name), shortest=2)
        for name in ("summary", "review_text")
    )
    return reviews.select(
        "review_id", "human_tag", stems(F.array_union(*word_arrays)).alias("stems")
    )


def predict_review_tags(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Train a classifier on text and summary stems, then predict ``human_tag`` for the unlabelled reviews."""
    labelled = materialize(_with_stems(labelled))
    vectorizer = HashingTF(
        numFeatures=STEM_FEATURES, binary=True, inputCol="stems", outputCol="features"
    )
    training = mllib.TrainingFrame.of(
        vectorizer.transform(labelled), "review_id", "human_tag"
    )
    model = mllib.fit_logistic(training, REGULARIZATION_STRENGTH, balanced=True)
    scored = mllib.with_predicted_class(
        vectorizer.transform(_with_stems(unlabelled)), model
    )
    return scored.select(
        "review_id", "probability", F.col("predicted").alias("human_tag")
    )


def review_safety_submission(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_csv: str | None = None,
    test_csv: str | None = None,
) -> DataFrame:
    """Train a safety classifier on manually labelled reviews and write predictions for the unlabelled ones.

    Either dataset can be read from UTF-8 CSV with a header instead of the reviews table.
    """
    is_labelled = F.col("human_tag").isNotNull()
    training = (
        _read_review_csv(spark, training_csv)
        if training_csv
        else read_reviews(spark, data_dir)
    )
    test = (
        _read_review_csv(spark, test_csv)
        if test_csv
        else read_reviews(spark, data_dir).filter(~is_labelled)
    )
    job_output = JobOutput(spark, output)
    predictions = job_output.table(
        "predictions", predict_review_tags(training.filter(is_labelled), test)
    )
    job_output.submission(predictions, "review_id", "human_tag", header="human_tag")
    return predictions


JOBS = (review_safety_submission,)
