"""Streaming job tests. Input arrives in two parts, with a micro-batch replayed in between to simulate a crash."""

from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlstone.plans.reviews.sentiment import train_sentiment_model
from marlstone.sources.tables import read_table
from marlstone.streaming.model_accuracy import track_model_accuracy
from marlstone.streaming.review_scoring import score_arriving_reviews
from marlstone.streaming.title_ratings import track_title_ratings
from tests import brute_force
from tests.odd_rows import make_edge_case_tables


@pytest.fixture
def interrupted(tmp_path) -> Callable:
    def run_with_replay(df: DataFrame, job: Callable[..., DataFrame]) -> DataFrame:
        job_kwargs = {
            "arrivals": f"{tmp_path}/arrivals",
            "output": f"{tmp_path}/output",
            "files_per_batch": 1,
        }
        tagged_df = df.withColumn("delivery", F.monotonically_increasing_id() % 2)
        early_df, late_df = (
            tagged_df.where(F.col("delivery") == i).drop("delivery").repartition(2)
            for i in (0, 1)
        )
        early_df.write.parquet(job_kwargs["arrivals"])
        job(**job_kwargs)
        for commit_file in (tmp_path / "output/progress/commits").glob("*1*"):
            commit_file.unlink()
        late_df.write.mode("append").parquet(job_kwargs["arrivals"])
        return job(**job_kwargs)

    return run_with_replay


def test_title_ratings(spark, make_tables, interrupted):
    folder = make_tables(
        **{name: make_edge_case_tables()[name] for name in ("ratings", "titles")}
    )
    actual = interrupted(
        read_table(spark, folder, "ratings"),
        lambda **kw: track_title_ratings(spark, folder, **kw),
    )
    ratings = (
        brute_force.read(folder, "ratings")
        .dropna(subset="rating")
        .merge(brute_force.read(folder, "titles"))
    )
    expected = ratings.groupby("title").agg(
        {"rating": ["size", "mean"], "rated_at": "max"}
    )
    summary = actual.toPandas().set_index("title").sort_index()
    assert list(summary.index) == list(expected.index)
    np.testing.assert_allclose(summary.drop(columns="recommendable"), expected)
    assert (summary.recommendable == (summary.rating_count > 100)).all()


def test_model_accuracy_deduplicates_late_arriving_cases(
    spark, make_tables, interrupted
):
    rows = [
        (1, "binary", "m", 1.0, 0.9, None),
        (2, "binary", "m", 1.0, 0.5, None),
        (3, "binary", "m", None, 0.5, None),
        (1, "multiclass", "m", 1.0, None, [0.0, 0.5, 0.5] + [0.0] * 7),
        (1, "regression", "m", 1.0, 1.0, None),
    ]
    scores = read_table(spark, make_tables(model_scores=rows * 6), "model_scores")
    actual = interrupted(
        scores.coalesce(1), lambda **kw: track_model_accuracy(spark, **kw)
    )
    assert sorted(actual.collect()) == [
        ("binary", "m", 2, 1, 0.5),
        ("multiclass", "m", 1, 1, 1.0),
    ]


def test_each_review_is_scored_once_by_saved_model(
    spark, data_dir, tmp_path, interrupted
):
    train_sentiment_model(spark, data_dir, f"{tmp_path}/trained")
    actual = interrupted(
        read_table(spark, data_dir, "reviews"),
        lambda **kw: score_arriving_reviews(
            spark, model_folder=f"{tmp_path}/trained/model", **kw
        ),
    ).toPandas()
    reviews = brute_force.read(data_dir, "reviews").merge(
        actual, how="outer", validate="one_to_one"
    )
    has_label = reviews.is_positive.notna().to_numpy()
    _, x = brute_force.reference_review_features(
        data_dir, reviews, has_label, numbers=()
    )
    expected = brute_force.reference_balanced_logistic(
        x[has_label], reviews.is_positive.to_numpy()[has_label], 0.1, x
    )
    np.testing.assert_allclose(reviews.probability, expected, atol=0.001)
    assert (reviews.predicted == (reviews.probability > 0.5)).all()


def test_empty_stream_returns_no_rows(spark, tiny_dir, tmp_path):
    assert track_title_ratings(spark, tiny_dir, str(tmp_path)).isEmpty()
    assert track_model_accuracy(spark, str(tmp_path)).isEmpty()
