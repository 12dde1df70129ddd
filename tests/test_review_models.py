import numpy as np
import pandas as pd
import pytest

from marlstone.plans.reviews import safety, sentiment, votes
from tests import brute_force


def with_features(data_dir: str, predictions: pd.DataFrame, **options):
    """Return the predictions joined to their reviews, the training mask and features fitted on the training rows."""
    reviews = predictions.merge(
        brute_force.read(data_dir, "reviews"), validate="one_to_one"
    )
    is_train = (reviews.split == "train").to_numpy()
    return (
        reviews,
        is_train,
        brute_force.reference_review_features(data_dir, reviews, is_train, **options)[
            1
        ],
    )


def expected_penalties(row_count: int) -> dict[str, tuple[float, float]]:
    return {
        "least_squares": (0, 0),
        "ridge": (0, 100 / row_count),
        "lasso": (0.001, 0),
        "elastic_net": (0.0001, 0.0009),
    }


def test_linear_models_converge_to_reference_solutions(spark, data_dir, tmp_path):
    predictions = votes.review_votes_linear_models(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    pivoted = predictions.pivot(
        index=["review_id", "split"], columns="model_name", values="predicted"
    ).reset_index()
    reviews, is_train, x = with_features(data_dir, pivoted)
    errors = brute_force.read_report(tmp_path, "errors").set_index("model_name").mse
    weight_ranges = brute_force.read_report(tmp_path, "weight_ranges").set_index(
        "model_name"
    )
    for name, penalty in expected_penalties(is_train.sum()).items():
        weights, intercept = brute_force.elastic_net(
            x[is_train], reviews.log_votes.values[is_train], *penalty
        )
        np.testing.assert_allclose(reviews[name], x @ weights + intercept, atol=1e-4)
        assert errors[name] == pytest.approx(
            np.square(reviews[name] - reviews.log_votes)[~is_train].mean()
        )
        np.testing.assert_allclose(
            weight_ranges.loc[name],
            [np.abs(weights).min(), np.abs(weights).max()],
            atol=1e-4,
        )


def test_coefficients_match_reference(spark, tiny_dir):
    reviews = brute_force.read(tiny_dir, "reviews").dropna(
        subset=["log_votes", "rating", "review_time"]
    )
    stems, x = brute_force.reference_review_features(
        tiny_dir, reviews, [True] * len(reviews)
    )
    result = (
        votes.review_votes_coefficients(spark, tiny_dir)
        .toPandas()
        .set_index(["model_name", "feature"])
    )
    for name, penalty in expected_penalties(len(x)).items():
        coefficients = result.loc[name].loc[
            [*(f"stem:{stem}" for stem in stems), "rating", "review_time"]
        ]
        expected, _ = brute_force.elastic_net(x, reviews.log_votes.values, *penalty)
        np.testing.assert_allclose(coefficients.weight, expected, atol=1e-4)
        assert (coefficients.highest_magnitude == coefficients.weight.abs().max()).all()
        assert (coefficients.lowest_magnitude == coefficients.weight.abs().min()).all()


def test_saved_model_scores_every_review(spark, data_dir, tiny_dir, tmp_path):
    predictions = votes.review_votes_train_and_score(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    reviews, is_train, x = with_features(data_dir, predictions)
    weights, intercept = brute_force.elastic_net(
        x[is_train], reviews.log_votes.values[is_train], 0, 0
    )
    np.testing.assert_allclose(reviews.predicted, x @ weights + intercept, atol=1e-6)
    assert ((reviews.split == "unlabelled") == reviews.log_votes.isna()).all()
    assert (
        votes.review_votes_scoring(spark, tiny_dir, f"{tmp_path}/model")
        .toPandas()
        .predicted.notna()
        .all()
    )


def test_knn_predictions_match_brute_force(spark, data_dir):
    reviews, is_train, x = with_features(
        data_dir, votes.review_votes_neighbours(spark, data_dir).toPandas()
    )
    np.testing.assert_allclose(np.stack(reviews.features), x)
    train = reviews[is_train]
    assert train.predictions.isna().all()
    for row in reviews[~is_train].itertuples():
        neighbour_targets = train.log_votes.values[
            brute_force.nearest(row.features, x[is_train], train.review_id, 50)
        ]
        np.testing.assert_allclose(
            row.predictions,
            [neighbour_targets[:k].mean() for k in (5, 10, 20, 25, 30, 40, 50)],
        )


def test_tree_models_fit_training_data(spark, data_dir):
    train = (
        votes.review_votes_tree_models(spark, data_dir)
        .toPandas()
        .query("split == 'train'")
    )
    for _, model_rows in train.groupby("model_name"):
        assert (
            np.square(model_rows.predicted - model_rows.log_votes).mean()
            < 0.85 * model_rows.log_votes.var()
        )
    leaves = train[train.model_name == "tree"].groupby("predicted").log_votes
    np.testing.assert_allclose(leaves.mean(), leaves.mean().index, atol=1e-9)
    assert leaves.size().min() >= 15


def test_random_forest_predictions_are_independent_of_histogram_memory_limit(
    spark, tiny_dir, monkeypatch
):
    original_fit = votes.RandomForestRegressor.fit
    captured = []

    def fit_with_both_memory_limits(estimator, df):
        captured.extend(
            [
                original_fit(estimator, df),
                original_fit(estimator, df, {estimator.maxMemoryInMB: 256}),
                df,
            ]
        )
        return captured[0]

    monkeypatch.setattr(votes.RandomForestRegressor, "fit", fit_with_both_memory_limits)
    votes.review_votes_tree_models(spark, tiny_dir)
    *forests, train_df = captured
    assert forests[0].getMaxMemoryInMB() <= 4 and forests[0].getNumTrees == 200
    np.testing.assert_allclose(
        *(
            forest.transform(train_df).select("prediction").toPandas()
            for forest in forests
        )
    )


def test_tree_hyperparameter_search_selects_lowest_error(spark, data_dir):
    trials = votes.review_votes_tree_search(spark, data_dir).toPandas()
    assert trials.search_kind.value_counts().to_dict() == {"grid": 16, "random": 10}
    assert (trials.groupby(["max_depth", "min_leaf"]).mean_error.nunique() == 1).all()
    np.testing.assert_allclose(
        np.stack(trials.fold_errors) @ np.full(5, 0.2), trials.mean_error
    )
    assert (trials.holdout_error.notna() == trials.is_best).all()
    for _, search_trials in trials.sort_values(
        ["mean_error", "max_depth", "min_leaf"]
    ).groupby("search_kind"):
        assert list(search_trials.is_best) == [True] + [False] * (
            len(search_trials) - 1
        )
    assert (
        trials.mean_error.min() < brute_force.read(data_dir, "reviews").log_votes.var()
    )


def test_sentiment_from_stems(spark, data_dir, tmp_path):
    predictions = sentiment.review_sentiment_logistic(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    reviews, is_train, x = with_features(data_dir, predictions, numbers=())
    expected = brute_force.reference_balanced_logistic(
        x[is_train], reviews.is_positive.values[is_train], 0.1, x
    )
    np.testing.assert_allclose(reviews.probability, expected, atol=0.001)

    scores = reviews.probability.values[~is_train]
    labels = reviews.is_positive.values[~is_train]
    accuracy_threshold = max(
        np.arange(100) * 0.01, key=lambda t: ((scores >= t) == labels).sum()
    )
    f1_threshold = max(
        np.unique(scores),
        key=lambda t: 2
        * labels[scores >= t].sum()
        / ((scores >= t).sum() + labels.sum()),
    )
    assert set(zip(reviews.accuracy_threshold, reviews.f1_threshold)) == {
        (accuracy_threshold, f1_threshold)
    }
    thresholds = {
        "default": 0.5,
        "accuracy_threshold": accuracy_threshold,
        "f1_threshold": f1_threshold,
    }
    reported = (
        brute_force.read_report(tmp_path, "thresholds")
        .set_index("rule")
        .accuracy.to_dict()
    )
    assert reported == pytest.approx(
        {rule: ((scores >= t) == labels).mean() for rule, t in thresholds.items()}
    )
    curves = brute_force.read_report(tmp_path, "curves")
    assert set(curves.threshold) == set(scores)
    np.testing.assert_allclose(
        curves.recall, [(scores[labels == 1] >= t).mean() for t in curves.threshold]
    )


def test_sentiment_from_vectors(spark, data_dir, tmp_path):
    predictions = sentiment.review_sentiment_from_vectors(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    validation = predictions[predictions.split == "validation"]
    assert len(predictions) == brute_force.read(data_dir, "reviews").is_positive.count()
    assert predictions.probability.between(0, 1).all()
    assert brute_force.roc_area(validation.is_positive, validation.probability) > 0.72
    assert set(brute_force.read_report(tmp_path, "log_loss").split) == {
        "train",
        "validation",
    }


def test_safety_model_trained_from_csv_predicts_holdout_tags(spark, data_dir, tmp_path):
    labelled = (
        brute_force.read(data_dir, "reviews")
        .dropna(subset="human_tag")
        .astype({"human_tag": int})
    )
    holdout = labelled.sample(frac=0.2, random_state=0)
    labelled.drop(holdout.index).to_csv(tmp_path / "training.csv", index=False)
    holdout.drop(columns="human_tag").rename(columns={"review_id": "ID"}).to_csv(
        tmp_path / "test.csv", index=False
    )
    csv_paths = {
        "training_csv": f"{tmp_path}/training.csv",
        "test_csv": f"{tmp_path}/test.csv",
    }
    predictions = safety.review_safety_submission(
        spark, "", f"{tmp_path}/out", **csv_paths
    )
    predictions = predictions.toPandas().set_index("review_id")
    assert (
        brute_force.roc_area(
            holdout.human_tag, predictions.probability[holdout.review_id]
        )
        > 0.7
    )
    submission = brute_force.read_submission(tmp_path / "out")
    assert (
        list(submission.columns) == ["ID", "human_tag"]
        and dict(submission.values) == predictions.human_tag.to_dict()
    )


def test_safety_tags_for_reviews_without_text(spark, make_tables):
    # Synthetic reviews for this test.
    texts = ["It caught FIRE", "fine", "it caught fire", "IT CAUGHT FIRE", None, ""]
    tags = {0: 1, 1: 0}
    reviews = [
        {"review_id": i, "review_text": text, "human_tag": tags.get(i)}
        for i, text in enumerate(texts)
    ]
    result_df = safety.review_safety_submission(spark, make_tables(reviews=reviews))
    lowercase_score, uppercase_score, null_score, empty_score = (
        row.probability for row in sorted(result_df.collect())
    )
    assert lowercase_score == uppercase_score > max(null_score, empty_score)
