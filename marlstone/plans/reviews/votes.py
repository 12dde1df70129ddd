"""Regression models that predict a review's helpful votes (``log_votes``) from its stems, rating and time."""

import functools
from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal, to_sparse, total
from marlstone.functions.randomness import random_key
from marlstone.models import mllib
from marlstone.models.bins import Bins
from marlstone.models.selection import TreeGrid
from marlstone.operators.binning import Measure, histogram
from marlstone.operators.metrics import regression_errors
from marlstone.operators.reshaping import union_tables
from marlstone.operators.sampling import in_split, assign_random_folds, random_split
from marlstone.operators.search.dense import nearest_neighbours
from marlstone.operators.search.flags import nearest_flag_neighbours
from marlstone.plans.reviews.features import (
    NUMERIC_FEATURES,
    ReviewFeatures,
    read_rated_reviews,
    with_stems,
)
from marlstone.plans.reviews.texts import read_stop_words
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import read_table
from marlstone.workspace import run_concurrently, create_literal_df, materialize, store

PENALTIES = {
    "least_squares": mllib.Penalty(),
    "ridge": mllib.Penalty(ridge=100),
    "lasso": mllib.Penalty(l1=0.001),
    "elastic_net": mllib.Penalty.elastic_net(strength=0.001, l1_share=0.1),
}

KNN_K_VALUES = (5, 10, 20, 25, 30, 40, 50)

TREE_SETTINGS = {"maxDepth": 10, "minInstancesPerNode": 15, "seed": mllib.SEED}
FOREST_TREES = 200

# Memory limit for the histograms a task builds in one random forest pass. Each row updates them by random access, which
# is only fast while they fit in the CPU cache. A lower limit means more passes with fewer trees each, but the same trees.
FOREST_MAX_MEMORY_MB = 4

# Hyperparameter grid for tree tuning, and the number of candidates sampled by the random search.
TREE_GRID = TreeGrid(
    max_depths=(10, 20, 30, 40),
    min_leaves=(5, 15, 25, 35),
    min_splits=(2,),
    folds=5,
    classes=None,
)
RANDOM_SEARCH_CANDIDATES = 10


def _prepare_vote_dataset(
    spark: SparkSession, data_dir: str, **held_out: float
) -> tuple[DataFrame, ReviewFeatures]:
    """Split and featurize the reviews with non-null votes, fitting the features on the training split."""
    stop_words = read_stop_words(spark, data_dir)
    reviews = read_rated_reviews(spark, data_dir).filter(F.col("log_votes").isNotNull())
    stemmed = materialize(
        with_stems(reviews, stop_words).withColumn(
            "split", random_split("review_id", held_out)
        )
    )
    features = ReviewFeatures.fit(
        stemmed.filter(in_split("train")), stop_words, NUMERIC_FEATURES
    )
    return (
        features.apply(stemmed).select("review_id", "split", "log_votes", "features"),
        features,
    )


def _build_training_frame(reviews: DataFrame) -> mllib.TrainingFrame:
    return mllib.TrainingFrame.of(
        reviews.filter(in_split("train")), "review_id", "log_votes"
    )


def _compute_errors(predictions: DataFrame, split: str, by: str) -> DataFrame:
    cases = predictions.filter(in_split(split)).withColumnsRenamed(
        {"log_votes": "actual", "predicted": "score"}
    )
    return regression_errors(cases, [by])


def _predict_votes(reviews: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one prediction per review and model, computed in a single scan."""
    for name, model in models.items():
        reviews = mllib.with_prediction(reviews, model, name)
    by_model = reviews.unpivot(
        ["review_id", "split", "log_votes"], list(models), "model_name", "predicted"
    )
    return by_model.select("review_id", "model_name", "split", "log_votes", "predicted")


def _fit_linear_models(reviews: DataFrame) -> dict[str, LinearRegressionModel]:
    training = _build_training_frame(reviews)
    fit_tasks = (
        functools.partial(mllib.fit_linear, training, penalty)
        for penalty in PENALTIES.values()
    )
    return dict(
        zip(PENALTIES, run_concurrently(reviews.sparkSession, fit_tasks), strict=True)
    )


def _build_coefficient_table(
    spark: SparkSession,
    models: Mapping[str, LinearRegressionModel],
    features: ReviewFeatures,
) -> DataFrame:
    rows = (
        (name, feature, weight)
        for name, model in models.items()
        for feature, weight in zip(
            features.names, model.coefficients.toArray(), strict=True
        )
    )
    magnitude = F.abs("weight")
    model_window = Window.partitionBy("model_name")
    return create_literal_df(
        spark, rows, "model_name string, feature string, weight double"
    ).withColumns(
        {
            "lowest_magnitude": F.min(magnitude).over(model_window),
            "highest_magnitude": F.max(magnitude).over(model_window),
        }
    )


def review_votes_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute a histogram of non-null ``log_votes``, showing how many reviews receive no votes."""
    measure = Measure("log_votes", F.col("log_votes"), bins)
    return histogram(
        read_table(spark, data_dir, "reviews"), [measure], "review_count"
    ).drop("measure")


def review_votes_linear_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit least-squares, ridge, lasso and elastic-net models, and compare them on a 10% validation split."""
    reviews, features = _prepare_vote_dataset(spark, data_dir, validation=0.1)
    models = _fit_linear_models(reviews)
    out = JobOutput(spark, output)
    predictions = out.table("predictions", _predict_votes(reviews, models))
    out.reports(
        errors=_compute_errors(predictions, "validation", "model_name"),
        weight_ranges=_build_coefficient_table(spark, models, features)
        .drop("feature", "weight")
        .distinct(),
    )
    return predictions


def review_votes_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the four linear models to show how regularization shrinks them."""
    reviews, features = _prepare_vote_dataset(spark, data_dir)
    return _build_coefficient_table(spark, _fit_linear_models(reviews), features)


def review_votes_tree_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a regression tree and a random forest, and compare them on a 10% validation split."""
    reviews, _ = _prepare_vote_dataset(spark, data_dir, validation=0.1)
    training = _build_training_frame(reviews)
    estimators = {
        "tree": DecisionTreeRegressor(**TREE_SETTINGS),
        "forest": RandomForestRegressor(
            numTrees=FOREST_TREES,
            featureSubsetStrategy="all",
            maxMemoryInMB=FOREST_MAX_MEMORY_MB,
            **TREE_SETTINGS,
        ),
    }
    models = run_concurrently(
        spark,
        (
            functools.partial(estimator.fit, training.rows)
            for estimator in estimators.values()
        ),
    )
    out = JobOutput(spark, output)
    predictions = out.table(
        "predictions",
        _predict_votes(reviews, dict(zip(estimators, models, strict=True))),
    )
    out.reports(errors=_compute_errors(predictions, "validation", "model_name"))
    return predictions


def review_votes_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict votes for a 10% validation split with k-NN regression, reusing one search for all values of k."""
    reviews, features = _prepare_vote_dataset(spark, data_dir, validation=0.1)
    reviews = materialize(reviews)
    num_flags = len(features.vocabulary.terms)
    train = reviews.filter(in_split("train"))
    validation = reviews.filter(in_split("validation"))
    search = (
        functools.partial(nearest_flag_neighbours, flags=num_flags)
        if num_flags
        else nearest_neighbours
    )
    neighbours = search(
        validation, train, ["review_id", "log_votes"], max(KNN_K_VALUES)
    )

    def average_neighbour_votes(k: Column) -> Column:
        votes = F.slice("neighbours.log_votes", 1, k)
        return total(votes) / F.size(votes)

    k_values = array_literal(KNN_K_VALUES, "array<int>")
    predictions = neighbours.select(
        *reviews.columns,
        F.transform(k_values, average_neighbour_votes).alias("predictions"),
    )
    by_k = predictions.select(
        "*",
        F.explode(F.map_from_arrays(k_values, "predictions")).alias("k", "predicted"),
    )
    JobOutput(spark, output).reports(errors=_compute_errors(by_k, "validation", "k"))
    return predictions.unionByName(train, allowMissingColumns=True)


def review_votes_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a regression tree with grid search and random search, and evaluate each best model on a holdout set."""
    reviews, features = _prepare_vote_dataset(spark, data_dir, holdout=0.1)
    reviews = store(
        reviews.withColumns(
            {"features": to_sparse(F.col("features")), "label": F.col("log_votes")}
        )
    )
    num_features = len(features.names)
    reviews = store(
        Bins.fit(reviews.filter(in_split("train")), num_features)
        .apply(reviews)
        .drop("features")
    )
    train = assign_random_folds(
        reviews.filter(in_split("train")), "review_id", TREE_GRID.folds
    )
    trees = TREE_GRID.grow(train, num_features)

    renames = {"fold_scores": "fold_errors", "mean_score": "mean_error"}
    param_cols = ["max_depth", "min_leaf"]
    grid = materialize(
        TREE_GRID.scores(trees, train).withColumnsRenamed(renames).drop("min_split")
    )
    sampled = grid.orderBy(random_key("random search", *param_cols)).limit(
        RANDOM_SEARCH_CANDIDATES
    )
    is_best = (
        F.row_number().over(
            Window.partitionBy("search_kind").orderBy("mean_error", *param_cols)
        )
        == 1
    )
    cv_results = materialize(
        union_tables({"grid": grid, "random": sampled}, "search_kind").withColumn(
            "is_best", is_best
        )
    )

    @functools.cache
    def compute_holdout_mse(max_depth: int, min_leaf: int) -> float | None:
        holdout = reviews.filter(in_split("holdout")).withColumn(
            "tree", TREE_GRID.tree(min_leaf)
        )
        return (
            trees.pruned(max_depth)
            .predict(holdout)
            .agg(F.avg(F.expr("pow(outputs[0] - label, 2)")))
            .first()[0]
        )

    errors = (
        F.when(
            F.col("search_kind") == best.search_kind,
            compute_holdout_mse(best.max_depth, best.min_leaf),
        )
        for best in cv_results.filter("is_best").collect()
    )
    error = F.coalesce(*errors, F.lit(None)).cast("double")
    return cv_results.withColumn("holdout_error", F.when(F.col("is_best"), error))


def review_votes_scoring(
    spark: SparkSession, data_dir: str, model_folder: str
) -> DataFrame:
    """Predict votes for all reviews that have a rating and a time, using only a saved model."""
    features = ReviewFeatures.load(spark, f"{model_folder}/features")
    model = LinearRegressionModel.load(f"{model_folder}/regression")
    scored = mllib.with_prediction(
        features.apply(read_rated_reviews(spark, data_dir)), model
    )
    return scored.select("review_id", "log_votes", "predicted")


def review_votes_train_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a least-squares model, save it as ``model``, and score all reviews in a separate step."""
    held_out = {"validation": 0.1, "test": 0.1}
    reviews, features = _prepare_vote_dataset(spark, data_dir, **held_out)
    out = JobOutput(spark, output)
    features.save(spark, out.path("model/features"))
    mllib.fit_linear(_build_training_frame(reviews), PENALTIES["least_squares"]).save(
        out.path("model/regression")
    )

    split = F.when(F.col("log_votes").isNull(), "unlabelled").otherwise(
        random_split("review_id", held_out)
    )
    scored = review_votes_scoring(spark, data_dir, out.path("model"))
    predictions = out.table(
        "predictions",
        scored.select("review_id", split.alias("split"), "log_votes", "predicted"),
    )
    out.reports(errors=_compute_errors(predictions, "test", "split"))
    return predictions


JOBS = (
    review_votes_histogram,
    review_votes_linear_models,
    review_votes_coefficients,
    review_votes_tree_models,
    review_votes_neighbours,
    review_votes_tree_search,
    review_votes_scoring,
    review_votes_train_and_score,
)
