"""Compare nearest-neighbour searches with brute force, using small cells and tiles so that small inputs span many."""

import numpy as np
import pytest

from marlstone.operators import joins
from marlstone.operators.search import dense, flags
from marlstone.operators.search.approximate import find_approximate_neighbours
from marlstone.plans.reviews.votes import review_votes_neighbours
from marlstone.plans.words.vectors import (
    word_nearest_and_analogies,
    word_neighbours_approximate,
)
from marlstone.workspace import create_literal_df, materialize
from tests import brute_force


@pytest.fixture
def mask_distances(spark, monkeypatch):
    """Return an accumulator counting the distances flag searches compute, which are fewer than the pairs in their tiles."""
    distance_count = spark.sparkContext.accumulator(0)
    original_within_reach = flags.within_reach

    def count_distances(distances, *bounds):
        distance_count.add(distances.size)
        return original_within_reach(distances, *bounds)

    monkeypatch.setattr(flags, "within_reach", count_distances)
    return distance_count


def test_returns_all_candidates_when_fewer_than_k(spark):
    df = create_literal_df(
        spark, enumerate([[0.0], [5.0], [1.0]]), "id bigint, features array<double>"
    )
    result_df = dense.nearest_neighbours(
        df.where("id = 0"), df.where("id > 0"), ["id"], 5
    )
    assert result_df.select("neighbours.id").collect() == [([2, 1],)]


@pytest.mark.parametrize(("n_flags", "n_numbers", "k"), [(3, 0, 4), (63, 2, 9)])
def test_flag_neighbours_with_ties_duplicates_and_outliers(
    spark, monkeypatch, n_flags, n_numbers, k
):
    monkeypatch.setattr(flags, "POINTS_PER_CELL", 100)
    monkeypatch.setattr(joins, "TILE_ROWS", 2000)
    rng = np.random.default_rng(k)
    vectors = np.hstack(
        [rng.random((400, n_flags)) < 0.15, rng.random((400, n_numbers)).round(1)]
    )
    vectors[::3], vectors[301, :n_flags], vectors[302, n_flags:] = vectors[0], 1, -1e3
    df = create_literal_df(
        spark, enumerate(vectors), "id bigint, features array<double>"
    )
    result_df = flags.nearest_flag_neighbours(
        df.where("id >= 300"), df.where("id < 300"), ["id"], k, n_flags
    )
    expected = {
        i: brute_force.nearest(vectors[i], vectors[:300], range(300), k)
        for i in range(300, 400)
    }
    assert dict(result_df.select("id", "neighbours.id").collect()) == expected


@pytest.mark.parametrize(
    ("asked", "known", "expected"),
    [
        ("id = 0", "id > 0", [([2, 1],)]),
        ("id = 0", "false", [(None,)]),
        ("false", "true", []),
    ],
)
def test_flag_neighbours_with_small_or_empty_inputs(spark, asked, known, expected):
    df = create_literal_df(
        spark,
        enumerate([[0.0, 0.0], [1.0, 5.0], [1.0, 1.0]]),
        "id bigint, features array<double>",
    )
    result_df = flags.nearest_flag_neighbours(
        df.where(asked), df.where(known), ["id"], 5, flags=1
    )
    assert result_df.select("neighbours.id").collect() == expected


def test_band_shared_by_all_rows_is_pruned_by_pivot_distance(spark, mask_distances):
    rng = np.random.default_rng(2)
    masks = rng.random((60, 48)) < rng.random((60, 1))
    masks[:, :16] = False
    vectors = np.hstack(
        [masks[rng.integers(0, 60, 3100)], rng.random((3100, 1)).round(2)]
    )
    vectors[3050:, 40] = 1 - vectors[3050:, 40]
    df = materialize(
        create_literal_df(
            spark, enumerate(vectors), "id bigint, features array<double>"
        )
    )
    expected = {
        i: brute_force.nearest(vectors[i], vectors[:3000], range(3000), 5)
        for i in range(3000, 3100)
    }
    result_df = flags.nearest_flag_neighbours(
        df.where("id >= 3000"), df.where("id < 3000"), ["id"], 5, 48
    )
    assert dict(result_df.select("id", "neighbours.id").collect()) == expected
    assert 0 < mask_distances.value < 100 * 3000 / 2


def _recall(result, keys: list, vectors: np.ndarray, k: int) -> float:
    index_by_key = {key: i for i, key in enumerate(keys)}
    distances = np.stack(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    kth_distances = np.sort(distances, axis=1)[:, min(k, len(keys) - 1)]
    hits = 0
    for key, matches in result.sort_values("place").groupby(result.columns[0]):
        assert (
            list(matches.place) == list(range(1, len(matches) + 1))
            and len(matches) <= k
        )
        assert matches.neighbour.is_unique and key not in set(matches.neighbour)
        assert list(zip(matches.distance, matches.neighbour)) == sorted(
            zip(matches.distance, matches.neighbour)
        )
        np.testing.assert_allclose(
            matches.distance,
            distances[index_by_key[key], matches.neighbour.map(index_by_key)],
            atol=1e-12,
        )
        hits += (matches.distance <= kth_distances[index_by_key[key]] + 1e-12).sum()
    return hits / (len(keys) * min(k, len(keys) - 1))


def test_approximate_word_neighbours_recall(spark, data_dir):
    words = brute_force.read(data_dir, "word_vectors").query("word.str.isalpha()")
    result = word_neighbours_approximate(spark, data_dir).toPandas()
    assert (
        _recall(result, list(words.word), np.stack(words.embedding).astype(float), 10)
        >= 0.9
    )


@pytest.mark.parametrize("count", [2, 12, 1200])
def test_approximate_recall_on_unclustered_data_with_duplicates(spark, count):
    vectors = np.random.default_rng(0).normal(size=(count, 30))
    vectors[::3] = vectors[0]
    df = create_literal_df(
        spark, enumerate(vectors), "id bigint, features array<double>"
    )
    result_df = find_approximate_neighbours(df, "id", 10)
    assert _recall(result_df.toPandas(), list(range(count)), vectors, 10) >= 0.9


def test_supports_custom_word_and_analogy_queries(spark, data_dir):
    result = word_nearest_and_analogies(
        spark, data_dir, {"red": 1, "red:blue::red": 2, "no such word": 3}
    ).collect()
    assert len(result) == 3
    assert {row.question: row.word for row in result if row.place == 1} == {
        "red": "red",
        "red:blue::red": "blue",
    }
