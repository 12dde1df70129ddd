"""Tests for scoring unseen items by their correlation with the items a user has rated."""

from marlstone.operators.item_correlation import unseen_item_scores
from marlstone.operators.ordering import top_per_group
from marlstone.workspace import create_literal_df


def test_scores_are_summed_and_ranked_with_single_shuffle(spark, capsys):
    ratings = create_literal_df(
        spark,
        [(1, 1, 4.0), (1, 2, 2.0), (1, 5, 1.0)],
        "user bigint, item bigint, value double",
    )
    pairs = [
        (1, 2, 0.9),
        (1, 3, 0.5),
        (2, 3, 0.25),
        (2, 4, 0.5),
        (2, 5, 1.0),
        (3, 4, 1.0),
    ]
    scores = unseen_item_scores(
        ratings,
        create_literal_df(spark, pairs, "seed bigint, item bigint, correlation double"),
    )
    top_items = top_per_group(scores, ["user"], ["score"], 5)
    top_items.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert sorted(top_items.collect()) == [(1, 3, 2.5, 2, 2), (1, 4, 1, 1, 1)]
