"""Tests for tree grid search: decision paths of holdout rows, and checkpointed data."""

from marlstone.plans.reviews import votes


def test_votes_search_does_not_checkpoint_feature_vectors(
    spark, make_tables, monkeypatch
):
    checkpointed_cols = set()
    materialize = votes.materialize
    monkeypatch.setattr(
        votes,
        "materialize",
        lambda df: checkpointed_cols.update(df.columns) or materialize(df),
    )
    # Synthetic reviews for this test.
    reviews = [
        {
            "review_id": i,
            "review_text": f"kettle {word}",
            "rating": 3.0,
            "review_time": i,
            "log_votes": i % 2 * 1.0,
        }
        for i, word in enumerate(["leaks", "works"] * 60)
    ]
    folder = make_tables(
        reviews=reviews,
        lexicon=[{"word": "the", "is_stop": True, "is_negation": False}],
    )
    actual = votes.review_votes_tree_search(spark, folder).collect()
    assert len(actual) == 26 and [
        row.holdout_error for row in actual if row.is_best
    ] == [0, 0]
    assert not checkpointed_cols & {"features", "bins"}
