import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marlstone.functions.randomness import uniform
from marlstone.llm.documents import word_count
from marlstone.llm.mixing import cyclic_weights, mix_sources, repeat_copies
from marlstone.llm.queries import source_mix
from marlstone.workspace import create_literal_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_docs,
    collect_sorted_rows,
)


def reference_targets(sizes: dict, volume: float = 1.5) -> dict:
    """Compute weighted target sizes, capping each source at twice its size and redistributing the excess."""
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = volume * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, allocation in allocations.items()
            if allocation > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_meets_targets(rows: list) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for source, size, copies, _, _ in rows:
        sizes[source] += size
        sampled_sizes[source] += size * copies
    targets = reference_targets(sizes)
    for source, _, copies, source_size, target in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert copies <= 2 and copies - int(target / max(source_size, 1)) in (0, 1)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row[1] for row in rows if row[0] == source) / 2
        )


def test_mix_meets_targets_on_sample_corpus(spark, data_dir):
    mix = source_mix(spark, data_dir)
    assert_meets_targets(
        collect_sorted_rows(mix, "source", "size", "copies", "source_size", "target")
    )
    assert mix.count() == 1000 and mix.where("taken != size * copies").isEmpty()


def test_mix_meets_targets_on_edge_cases(odd, many_partitions):
    mix = mix_sources(odd, cyclic_weights(odd, (3, 1, 2)), word_count())
    rows = collect_sorted_rows(mix, "source", "text", "copies", "source_size", "target")
    assert len(rows) == len(make_edge_case_docs())
    assert_meets_targets(
        [
            (source, len((text or "").encode().split()), *rest)
            for source, text, *rest in rows
        ]
    )
    assert_extra_columns_preserved(mix, "copies", "target")
    assert repeat_copies(mix).count() == sum(row[2] for row in rows)


@pytest.mark.parametrize("partitions", [1, 5])
def test_selects_fixed_size_sample_by_pareto_rank(spark, partitions):
    priorities = np.array(
        random.Random(1).choices([1.0, 3.0, 500.0], [60, 35, 5], k=2000)
    )
    docs = create_literal_df(
        spark, enumerate(priorities), "doc_id bigint, p double"
    ).withColumn("source", F.lit("s"))
    docs = docs.repartition(partitions)
    mix = mix_sources(
        docs, cyclic_weights(docs, [1]), F.lit(1), volume=1.3, priority=F.col("p")
    )
    actual = (
        mix.withColumn("draw", uniform("mix", "doc_id")).orderBy("doc_id").toPandas()
    )

    always_sampled = priorities == 500
    inclusion_prob = np.where(
        always_sampled,
        1,
        priorities * (600 - always_sampled.sum()) / priorities[~always_sampled].sum(),
    )
    ranks = actual.draw / (1 - actual.draw) * (1 - inclusion_prob) / inclusion_prob
    assert set(actual.doc_id[actual.copies == 2]) == set(np.argsort(ranks)[:600])
    for priority in (1, 3, 500):
        mask = priorities == priority
        assert (actual.copies[mask] - 1).mean() == pytest.approx(
            inclusion_prob[mask].mean(), abs=0.04
        )


def test_unweighted_source_gets_zero_copies_and_cap_is_enforced(spark):
    docs = create_literal_df(
        spark,
        [(1, "a", 10), (2, "b", 10), (3, "a", None)],
        "doc_id bigint, source string, n int",
    )
    mix = mix_sources(
        docs,
        create_literal_df(spark, [("a", 1.0)], "source string, weight double"),
        F.col("n"),
    )
    assert collect_sorted_rows(mix, "doc_id", "target", "copies") == [
        (1, 20.0, 2),
        (2, 0.0, 0),
        (3, 20.0, 2),
    ]


def test_handles_empty_input(empty):
    assert mix_sources(empty, cyclic_weights(empty, [1]), word_count()).count() == 0
