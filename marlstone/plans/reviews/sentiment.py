"""Binary sentiment classification of reviews using stems or pretrained word embeddings."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.models import mllib
from marlstone.operators import metrics, vocabulary
from marlstone.operators.reshaping import union_tables
from marlstone.operators.sampling import in_split, random_split
from marlstone.plans.reviews import texts
from marlstone.plans.reviews.features import ReviewFeatures, with_stems
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import EMBEDDING_SIZE
from marlstone.workspace import create_literal_df, materialize

# Inverse regularization strength (C). Mean-pooled embeddings have small norms, so they need larger coefficients.
STEM_REGULARIZATION_STRENGTH = 0.1
VECTOR_REGULARIZATION_STRENGTH = 100.0


def read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the review texts that have a sentiment label."""
    reviews = texts.read_reviews(spark, data_dir).select(
        "review_id", "review_text", "is_positive"
    )
    return reviews.filter(F.col("is_positive").isNotNull())


@dataclass(frozen=True)
class SentimentModel:
    """Class-balanced logistic regression on binary indicators for the top stems by document frequency."""

    features: ReviewFeatures
    classifier: LogisticRegressionModel

    @classmethod
    def fit(cls, stemmed: DataFrame, stop_words: list[str]) -> "SentimentModel":
        """Fit on materialized reviews with ``stems`` and ``is_positive`` columns."""
        featurizer = ReviewFeatures.fit(stemmed, stop_words)
        training = mllib.TrainingFrame.of(
            featurizer.apply(stemmed), "review_id", "is_positive"
        )
        return cls(
            featurizer,
            mllib.fit_logistic(training, STEM_REGULARIZATION_STRENGTH, balanced=True),
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``probability`` and ``predicted`` to a batch or streaming DataFrame, scoring each review independently."""
        return mllib.with_predicted_class(
            self.features.apply(reviews), self.classifier
        ).drop("stems")

    def save(self, spark: SparkSession, path: str) -> None:
        self.features.save(spark, f"{path}/features")
        self.classifier.save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        featurizer = ReviewFeatures.load(spark, f"{path}/features")
        return cls(featurizer, LogisticRegressionModel.load(f"{path}/classifier"))


def train_sentiment_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the stem model on all labelled reviews, save it to ``model``, and return each stem's coefficient."""
    stop_words = texts.read_stop_words(spark, data_dir)
    model = SentimentModel.fit(
        materialize(with_stems(read_labelled_reviews(spark, data_dir), stop_words)),
        stop_words,
    )
    model.save(spark, JobOutput(spark, output).path("model"))
    weights = zip(
        model.features.vocabulary.terms,
        model.classifier.coefficients.toArray(),
        strict=True,
    )
    return create_literal_df(spark, weights, "stem string, weight double")


def _write_predictions(
    job_output: JobOutput, scored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the predictions and return them along with a copy whose columns are renamed for evaluation."""
    predictions = job_output.table(
        "predictions",
        scored.select("review_id", "split", "is_positive", "probability", "predicted"),
    )
    return predictions, predictions.withColumnsRenamed(
        {"is_positive": "actual", "probability": "score"}
    )


def review_sentiment_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify reviews from their stems, then tune the decision threshold on a 10% validation split."""
    stop_words = texts.read_stop_words(spark, data_dir)
    reviews = read_labelled_reviews(spark, data_dir).withColumn(
        "split", random_split("review_id", {"validation": 0.1})
    )
    stemmed = materialize(with_stems(reviews, stop_words))
    model = SentimentModel.fit(stemmed.filter(in_split("train")), stop_words)
    job_output = JobOutput(spark, output)
    predictions, eval_data = _write_predictions(job_output, model.score(stemmed))

    validation_scores = metrics.ScoreDistribution(
        eval_data.filter(in_split("validation")), ["split"]
    )
    best_thresholds = dict(
        validation_scores.best_thresholds().select("metric", "threshold").collect()
    )
    thresholds = {
        "accuracy_threshold": best_thresholds.get("accuracy"),
        "f1_threshold": best_thresholds.get("f1"),
    }
    threshold_metrics = {
        name: validation_scores.at_threshold(value)
        for name, value in ({"default": 0.5} | thresholds).items()
    }
    job_output.reports(
        thresholds=union_tables(threshold_metrics, "rule"),
        curves=validation_scores.curves(),
    )
    return predictions.withColumns(
        {name: F.lit(value).cast("double") for name, value in thresholds.items()}
    )


def review_sentiment_from_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify reviews using logistic regression on mean-pooled, frozen word embeddings."""
    split = random_split("review_id", {"validation": 0.15}).alias("split")
    reviews = read_labelled_reviews(spark, data_dir).select(
        "review_id", split, "is_positive", texts.review_tokens()
    )
    token_counts = vocabulary.count_tokens(reviews.filter(in_split("train")))
    frequent_tokens = token_counts.filter(
        F.col("occurrences") >= texts.MIN_TOKEN_OCCURRENCES
    )
    embeddings = materialize(
        texts.read_embeddings(spark, data_dir).join(
            frequent_tokens, "token", "left_semi"
        )
    )
    sequences = reviews.withColumn(
        "tokens", F.slice("tokens", 1, texts.SEQUENCE_LENGTH)
    )
    pooled = materialize(
        vocabulary.pool_embeddings(sequences, embeddings, EMBEDDING_SIZE)
    )
    pooled = pooled.withColumnRenamed("pooled", "features")

    training = mllib.TrainingFrame.of(
        pooled.filter(in_split("train")), "review_id", "is_positive"
    )
    job_output = JobOutput(spark, output)
    model = mllib.fit_logistic(training, VECTOR_REGULARIZATION_STRENGTH)
    predictions, eval_data = _write_predictions(
        job_output, mllib.with_predicted_class(pooled, model)
    )
    true_class_prob = F.when(F.col("actual") == 1, F.col("score")).otherwise(
        1 - F.col("score")
    )
    job_output.reports(
        log_loss=eval_data.groupBy("split").agg(
            F.avg(metrics.cross_entropy(true_class_prob)).alias("log_loss")
        ),
        **metrics.class_reports(eval_data.filter(in_split("validation")), ["split"]),
    )
    return predictions


JOBS = (train_sentiment_model, review_sentiment_logistic, review_sentiment_from_vectors)
