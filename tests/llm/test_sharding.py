import math
import zlib

import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from marlstone.llm.queries import shard_placement
from marlstone.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sort_rows,
    make_edge_case_docs,
    collect_sorted_rows,
)

SHARD_WEIGHTS = {
    (0, 0, 0): 1.0,
    (0, 0, 1): 3.0,
    (0, 1, 2): 2.0,
    (1, 0, 3): 1.0,
    (1, 0, 4): 1.0,
}


def compare_shard_assignments(
    spark, old_tree: ShardTree, new_tree: ShardTree
) -> pd.DataFrame:
    return (
        spark.range(40_000)
        .select(
            old_tree.shard_of("id").alias("old"), new_tree.shard_of("id").alias("new")
        )
        .toPandas()
    )


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = ShardTree.of(SHARD_WEIGHTS)
    fractions = (
        compare_shard_assignments(spark, tree, tree)
        .old.value_counts(normalize=True)
        .sort_index()
    )
    assert fractions.tolist() == pytest.approx(
        [weight / 8 for weight in SHARD_WEIGHTS.values()], abs=0.01
    )


@pytest.mark.parametrize(
    ("path", "relieved", "share"),
    [
        ((1, 0, 5), {3, 4}, 1 / 12),
        ((0, 2, 5), {0, 1, 2}, 6 / 56),
        ((2, 0, 5), {0, 1, 2, 3, 4}, 1 / 9),
    ],
)
def test_adding_shard_moves_rows_only_to_new_shard(spark, path, relieved, share):
    tree = ShardTree.of(SHARD_WEIGHTS)
    moved_pdf = compare_shard_assignments(spark, tree, tree.with_shard(path)).query(
        "old != new"
    )
    assert (set(moved_pdf.old), set(moved_pdf.new)) == (relieved, {5})
    assert len(moved_pdf) / 40_000 == pytest.approx(share, abs=0.01)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    rebalanced_tree = ShardTree.of(SHARD_WEIGHTS | {(0, 0, 0): 2.0, (0, 0, 1): 2.0})
    moved_pdf = compare_shard_assignments(
        spark, ShardTree.of(SHARD_WEIGHTS), rebalanced_tree
    ).query("old != new")
    assert (set(moved_pdf.old), set(moved_pdf.new)) == ({1}, {0})


@pytest.mark.parametrize(
    "shards", [{}, {(0, 0, 0): 0.0}, {(0, 0, 0): 1.0, (1, 0, 0): 1.0}]
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError, match="distinct numbers and positive weights"):
        ShardTree.of(shards)


def test_shard_placement_on_sample_corpus(spark, data_dir):
    sharded_pdf = (
        shard_placement(spark, data_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
    )
    assert len(sharded_pdf) == 1000 and set(sharded_pdf.shard) == set(range(40))
    assert set(sharded_pdf.query("shard != grown_shard").grown_shard) == {40}
    assert sharded_pdf["size"].tolist() == [
        len(text.encode()) + 16 for text in sharded_pdf.text
    ]
    assert sharded_pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    assert_contiguous_slots(sharded_pdf)


def test_edge_case_rows(odd, many_partitions):
    sharded_df = assign_shards(odd, ShardTree.of(SHARD_WEIGHTS))
    assert sharded_df.count() == len(make_edge_case_docs())
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())
    assert (
        sharded_df.groupBy("doc_id")
        .agg(F.count_distinct("shard").alias("n"))
        .where("n > 1")
        .isEmpty()
    )
    assert_extra_columns_preserved(sharded_df, "shard", "slot")


def test_slot_assignment_spreads_duplicate_rows_across_tasks(spark, many_partitions):
    sharded_df = assign_shards(
        make_corpus(spark, [(7, "same", "a")] * 3000, partitions=6),
        ShardTree.of(SHARD_WEIGHTS),
    )
    result_pdf = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert_contiguous_slots(result_pdf)
    assert result_pdf.task.value_counts().max() <= 1000


def test_empty_input(empty):
    assert assign_shards(empty, ShardTree.of(SHARD_WEIGHTS)).count() == 0


def test_shard_files_contain_contiguous_slots(spark, odd, empty, tmp_path):
    tree = ShardTree.regular(1, 2, 2)
    sharded_df = assign_shards(odd, tree)
    write_shards(sharded_df, str(tmp_path / "shards"))
    columns = ("shard", "slot", "doc_id", "text")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")), *columns
    ) == collect_sorted_rows(sharded_df, *columns)
    slot_deltas = {
        delta
        for file in tmp_path.glob("shards/*/*.parquet")
        for delta in pd.read_parquet(file).slot.diff()[1:]
    }
    assert slot_deltas == {1}
    write_shards(assign_shards(empty, tree), str(tmp_path / "none"))
    assert not list(tmp_path.glob("none/shard=*"))


def test_shards_and_slots_match_reference_tree_traversal(spark):
    def compute_rendezvous_score(doc_id: int | None, path: tuple) -> float:
        key = b"" if doc_id is None else doc_id.to_bytes(8, "little", signed=True)
        hash_value = 42
        for part in filter(
            None, (b"shard tree", key, "/".join(map(str, path)).encode())
        ):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        return -math.log1p(-(hash_value >> 11) / 2**53) / sum(
            w
            for shard_path, w in SHARD_WEIGHTS.items()
            if shard_path[: len(path)] == path
        )

    ids = [None, None, -(2**63), *range(-5, 500), 499]
    expected = []
    for doc_id in ids:
        path = ()
        for depth in (1, 2, 3):
            children = {
                shard_path[:depth]
                for shard_path in SHARD_WEIGHTS
                if shard_path[: depth - 1] == path
            }
            _, path = min(
                (compute_rendezvous_score(doc_id, child), child) for child in children
            )
        expected.append(
            (doc_id, path[-1], sum(shard == path[-1] for _, shard, _ in expected))
        )
    sharded_df = assign_shards(
        make_corpus(spark, [(doc_id, "", "") for doc_id in ids]),
        ShardTree.of(SHARD_WEIGHTS),
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == sort_rows(
        expected
    )
