"""Streaming sentiment scoring of reviews with a pretrained model."""

from pyspark.sql import DataFrame, SparkSession

from marlstone.plans.reviews.sentiment import SentimentModel
from marlstone.sources.outputs import JobOutput
from marlstone.streaming.arrivals import (
    FILES_PER_BATCH,
    run_available_now,
    read_table_stream,
)


def score_arriving_reviews(
    spark: SparkSession,
    arrivals: str,
    model_folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming reviews with a model from ``train_sentiment_model`` and append the results to ``predictions``.

    The file sink's commit log guarantees exactly-once output.
    """
    model = SentimentModel.load(spark, model_folder)
    scored = model.score(
        read_table_stream(spark, arrivals, "reviews", files_per_batch).select(
            "review_id", "review_text"
        )
    )
    job_output = JobOutput(spark, output)
    run_available_now(
        scored.writeStream.format("parquet").option(
            "path", job_output.path("predictions")
        ),
        job_output,
    )
    return spark.read.schema(scored.schema).parquet(job_output.path("predictions"))


JOBS = (score_arriving_reviews,)
