"""Tests that run jobs on small synthetic datasets and check hand-computed results."""

import math

import numpy as np
from pytest import approx

from marlstone.plans.faults import profiles, scoring
from marlstone.plans.ratings.recommendations import user_unseen_title_recommendations
from marlstone.plans.reviews import texts
from marlstone.plans.scores.scorecards import multiclass_ensemble_selection
from tests import brute_force

ACCEPTED = "Acceptable as is"
REWORKED = "Acceptable after rework"


def make_fault(fault_no: int, disposition: str, **fields) -> dict:
    return {
        "fault_no": fault_no,
        "disposition": disposition,
        "msn": 1,
        "status": "ACC",
        "factory_code": "F",
    } | fields


def test_missing_fault_months_are_imputed_with_median(spark, make_tables):
    dates = ["2019-03-01", "2020-03-31", "2019-10-05", "2019-12-24", "2019-02-30", None]
    faults = [
        make_fault(i, ACCEPTED if i % 2 else REWORKED, creation_date=date)
        for i, date in enumerate(dates)
    ]
    counts = sorted(
        profiles.fault_monthly_counts(spark, make_tables(faults=faults)).collect()
    )
    assert counts == [
        (3.0, 2, 0, 1, 1),
        (6.5, 2, 2, 1, 1),
        (10.0, 1, 0, 0, 1),
        (12.0, 1, 0, 1, 0),
    ]
    assert profiles.fault_monthly_counts(
        spark, make_tables(faults=faults[4:])
    ).isEmpty()


def test_missing_positions_are_imputed_from_all_faults(spark, make_tables):
    frames = [
        (ACCEPTED, 0.0, "002A"),
        (ACCEPTED, 2.0, "2"),
        (REWORKED, None, "4"),
        (REWORKED, 6.0, "tbd"),
    ]
    faults = [
        make_fault(i, outcome, frame_from=start, frame_to=end)
        for i, (outcome, start, end) in enumerate(frames)
    ]
    stats_df = profiles.fault_position_by_disposition(spark, make_tables(faults=faults))
    rows = {row[:2]: row[2:] for row in stats_df.collect()}
    assert len(rows) == 6 and rows["all", "frame_avg"] == approx(
        (4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)
    )
    assert rows["reworked", "frame_avg"][:2] == (2, 3.5) and rows[
        "accepted", "cross_avg"
    ] == (0, *[None] * 7)


def test_new_reports_are_imputed_and_encoded_from_history_only(spark, make_tables):
    sides = ["LEFT", "RIGHT SIDE", "RIGHT", "RIGHT"] * 10
    faults = [
        make_fault(i, ACCEPTED if i % 4 else REWORKED, side=side, frame_to="4")
        for i, side in enumerate(sides)
    ]
    faults += [
        make_fault(100 + i, REWORKED, side="TOP" if i else None, frame_from=2.0)
        for i in range(10)
    ]
    rows = sorted(
        scoring.fault_new_report_scoring(spark, make_tables(faults=faults)).collect()
    )
    assert [row.split for row in rows] == ["history"] * 40 + ["new"] * 10
    assert rows[0] == (0, "history", None, None, None, [], 0.0, 0)
    assert rows[40] == (100, "new", None, 3.0, None, ["side_RIGHT"], 1.0, 1)
    assert rows[41] == (101, "new", None, 3.0, None, [], 0.0, 0)
    single_fault_scores = scoring.fault_new_report_scoring(
        spark, make_tables(faults=faults[:1])
    )
    assert (
        single_fault_scores.isEmpty()
        and single_fault_scores.columns == rows[0].__fields__
    )


def test_saved_fault_model_scores_unlabelled_reports(spark, data_dir, tmp_path):
    scored = scoring.fault_new_report_scoring(spark, data_dir, str(tmp_path)).toPandas()
    new = (
        scored[scored.split == "new"]
        .merge(brute_force.read(data_dir, "faults"))
        .sort_values("fault_no")
    )
    assert (
        len(new) == 1000
        and brute_force.roc_area(new.disposition == ACCEPTED, new.probability) > 0.65
    )
    raw = brute_force.read(data_dir, "faults").merge(new[["fault_no"]])
    raw.filter(regex="^(?!disposition|fault_code|cause_code)").to_parquet(
        tmp_path / "arrived.parquet"
    )
    rescored = scoring.fault_report_scoring(
        spark, "", f"{tmp_path}/model", f"{tmp_path}/arrived.parquet"
    ).toPandas()
    np.testing.assert_array_equal(
        rescored.sort_values("fault_no").probability, new.probability
    )


def test_new_texts_are_encoded_with_saved_vocabulary(spark, make_tables, tmp_path):
    reviews = [
        {
            "review_id": 1,
            "review_text": "bad plug",
            "human_tag": 1,
            "summary": "Plug: bad, BAD, a hot hot one",
        },
        {"review_id": 2, "review_text": "good plug", "human_tag": 0},
        {"review_id": 3, "review_text": "hot", "summary": "hot"},
    ]
    rows = sorted(
        texts.review_new_text_encoding(
            spark, make_tables(reviews=reviews), str(tmp_path)
        ).collect()
    )
    weights = np.array([2 * (math.log(3 / 2) + 1), 1])
    assert rows[0] == (
        1,
        [0, 2],
        [2, 1],
        approx(list(weights / np.linalg.norm(weights))),
        3,
    )
    assert rows[1:] == [(2, [], [], [], 0), (3, [], [], [], 1)]
    spark.createDataFrame(
        [("a", "so good")], "ticket string, body string"
    ).write.parquet(f"{tmp_path}/tickets")
    encoded = texts.review_text_encoding(
        spark, "", f"{tmp_path}/vocabulary", f"{tmp_path}/tickets", "ticket", "body"
    )
    assert encoded.collect() == [("a", [1], [1], [1.0], 1)]


def test_label_audit_counts_only_nulls_as_missing(spark, make_tables):
    labels = [1, 1, 0, None]
    reviews = [
        {"review_id": i, "summary": ("", "NA")[i % 2], "is_positive": label}
        for i, label in enumerate(labels)
    ]
    rows = {
        row[0]: row[1:]
        for row in texts.review_label_audit(
            spark, make_tables(reviews=reviews)
        ).collect()
    }
    assert rows["summary"] == (4, 0, 0.0, None, None, None) and rows["human_tag"] == (
        0,
        4,
        1.0,
        0,
        0,
        None,
    )
    assert len(rows) == 9 and rows["is_positive"] == (3, 1, 0.25, 1, 2, 2 / 3)


def test_ensemble_improves_without_confidently_wrong_model(spark, make_tables):
    def make_score(case_id: int, model: str, class_one_prob: float) -> tuple:
        return (
            case_id,
            "multiclass",
            model,
            1.0,
            None,
            [1 - class_one_prob, class_one_prob, *[0.0] * 8],
        )

    scores = [
        make_score(1, "a", 0.6),
        make_score(1, "b", 0.6),
        *[make_score(1, "c", 0.0)] * 3,
        make_score(2, "a", 0.9),
    ]
    assert sorted(
        multiclass_ensemble_selection(spark, make_tables(model_scores=scores)).collect()
    ) == [
        ("all", "hard", 2, 2, 1.0, 0.0, True),
        ("all", "soft", 2, 1, 0.5, 0.0, False),
        ("without:a", "hard", 1, 0, 0.0, -1.0, False),
        ("without:a", "soft", 1, 0, 0.0, -0.5, False),
        ("without:b", "hard", 2, 1, 0.5, -0.5, False),
        ("without:b", "soft", 2, 1, 0.5, 0.0, False),
        ("without:c", "hard", 2, 2, 1.0, 0.0, True),
        ("without:c", "soft", 2, 2, 1.0, 0.5, True),
    ]
    single_model_rows = sorted(
        multiclass_ensemble_selection(
            spark, make_tables(model_scores=scores[:1])
        ).collect()
    )
    assert single_model_rows[2:] == [
        ("without:a", voting, 0, 0, None, None, False) for voting in ("hard", "soft")
    ]


def test_recommends_only_unseen_positively_correlated_titles(spark, make_tables):
    # A, B and C are positively correlated with each other and negatively correlated with D.
    ratings = [
        (user, item, 1.0 + (user + item // 3) % 2, 0)
        for user in range(102)
        for item in range(4)
    ]
    ratings += [
        (200, 0, 5.0, 0),
        (200, 0, 4.0, 0),
        (201, 0, 2.0, 0),
        (201, 1, 2.0, 0),
        (202, 3, 5.0, 0),
    ]
    folder = make_tables(ratings=ratings, titles=list(enumerate("ABCD")))
    actual = sorted(user_unseen_title_recommendations(spark, folder).collect())
    assert actual == [
        (200, 1, "B", 4.5, 1),
        (200, 2, "C", 4.5, 1),
        (201, 1, "C", 4.0, 2),
    ]
