"""Assign documents to shards with a hierarchical weighted hash tree of regions, racks and shards (Weil et al. 2006).

Each level uses weighted rendezvous hashing: a document gets an exponentially distributed score for every child, with
the child's weight as the rate, and goes to the child with the lowest score. A score depends only on the document id
and the child's path and weight. Adding or reweighting a node therefore only moves documents between that node and its
siblings.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.functions.randomness import uniform
from marlstone.llm.documents import pack_columns, unpack_columns
from marlstone.operators.ordering import with_row_number

Path = tuple[int, ...]

LEVELS = 3


@dataclass(frozen=True)
class ShardTree:
    """Node weights keyed by path: ``(region,)``, ``(region, rack)`` or ``(region, rack, shard)``."""

    weights: Mapping[Path, float]

    def __post_init__(self):
        shard_ids = [path[-1] for path in self.weights if len(path) == LEVELS]
        if (
            not shard_ids
            or len(set(shard_ids)) < len(shard_ids)
            or min(self.weights.values()) <= 0
        ):
            raise ValueError(
                "A tree needs shards with distinct numbers and positive weights."
            )

    @classmethod
    def of(cls, shard_weights: Mapping[Path, float]) -> Self:
        """Build a tree from shard weights. The weight of a rack or region is the sum of its shards' weights."""
        weights = Counter()
        for path, weight in shard_weights.items():
            weights.update({path[: depth + 1]: weight for depth in range(LEVELS)})
        return cls(dict(weights))

    @classmethod
    def regular(cls, regions: int, racks_per_region: int, shards_per_rack: int) -> Self:
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        positions = itertools.product(
            range(regions), range(racks_per_region), range(shards_per_rack)
        )
        return cls.of(
            {
                (region, rack, shard): 1.0
                for shard, (region, rack, _) in enumerate(positions)
            }
        )

    def with_shard(self, path: Path, weight: float = 1.0) -> Self:
        """Return a copy with one more shard. Existing weights are unchanged, so documents only move to the new shard.

        The shard takes documents from its own rack. The first shard of a new rack takes them from its region, and the
        first shard of a new region takes them from the whole tree.
        """
        if path in self.weights:
            raise ValueError(f"The tree already has {path}.")
        return type(self)(
            {path[: depth + 1]: weight for depth in range(LEVELS)} | dict(self.weights)
        )

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard id for a key. All null keys map to the same shard."""
        paths = [(), *sorted(self.weights)]
        children = defaultdict(list)
        for node, path in enumerate(paths[1:], start=1):
            children[path[:-1]].append(
                {
                    "node": node,
                    "name": "/".join(map(str, path)),
                    "weight": self.weights[path],
                }
            )
        children_by_node = array_literal(
            (children[path] for path in paths),
            "array<array<struct<node:int,name:string,weight:double>>>",
        )

        def score_child(child: Column) -> Column:
            return F.struct(
                -F.log1p(-uniform("shard tree", key, child["name"])) / child["weight"],
                child["node"],
            )

        node = F.lit(0)
        for _ in range(LEVELS):
            node = F.array_min(F.transform(children_by_node[node], score_child))["node"]
        return array_literal(
            (path[-1] if path else None for path in paths), "array<int>"
        )[node]


def assign_shards(
    docs: DataFrame, tree: ShardTree, order: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard``, determined by ``doc_id``, and ``slot``, the 0-based row number within the shard by ``order``.

    Slots are computed over sorted range partitions, so a shard never has to fit in a single task. Rows with equal or
    null ids share a shard, and rows that tie on ``order`` get consecutive slots. The text does not affect assignment.
    Existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
    """
    packed = pack_columns(
        docs,
        shard=tree.shard_of("doc_id"),
        order=F.struct(*order),
        origin=F.spark_partition_id(),
    )
    # Break ties by input partition id, so that even duplicate rows are spread across range partitions.
    numbered = with_row_number(packed, ["shard", "order", "origin"], "position")
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    return unpack_columns(
        numbered.join(F.broadcast(shard_offsets), "shard"),
        shard=F.col("shard"),
        slot=F.col("position") - F.col("first"),
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned into ``shard=<number>``.

    Needs no additional shuffle, and each file is sorted by ``slot``. Empty input produces a directory with no shards.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
