"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marlstone.functions.randomness import random_key
from marlstone.operators.joins import lookup_join
from marlstone.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for nodes connected by edges ``(a, b)``. The leader is an arbitrary component member.

    Each iteration merges every node into the node with the lowest random key within two hops. Regardless of topology,
    the graph shrinks by a constant factor in expectation, so the number of iterations is logarithmic. Iteration stops
    when no edges remain.
    """
    mappings = []
    edges_df = materialize(_deduplicate_edges(edges_df))
    while not edges_df.isEmpty():
        mappings.append(_elect_leaders(edges_df, f"contraction {len(mappings)}"))
        edges_df = materialize(
            _deduplicate_edges(
                replace_with_leader(
                    replace_with_leader(edges_df, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )
    leaders_df = mappings.pop() if mappings else edges_df.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        leaders_df = materialize(replace_with_leader(mapping_df, "leader", leaders_df))
    return leaders_df


def replace_with_leader(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    joined_df = lookup_join(df, leaders_df.toDF(column, "_leader"), [column])
    return joined_df.withColumn(column, F.coalesce("_leader", column)).select(
        *df.columns
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _elect_leaders(edges_df: DataFrame, salt: str) -> DataFrame:
    def select_min_key_leader(candidates_df: DataFrame) -> DataFrame:
        return materialize(
            candidates_df.groupBy("node").agg(
                F.min_by("leader", random_key(salt, "leader")).alias("leader")
            )
        )

    endpoints = F.array("a", "b")
    candidates_df = edges_df.withColumn("node", F.explode(endpoints)).select(
        "node", F.explode(endpoints).alias("leader")
    )
    return select_min_key_leader(
        replace_with_leader(
            candidates_df, "leader", select_min_key_leader(candidates_df)
        )
    )
