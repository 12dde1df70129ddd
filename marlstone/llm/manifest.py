"""Merkle manifest for a dataset: a single root digest and a short inclusion proof for each row.

Each source has a tree over its rows, whose root is the source's subroot. A top tree over the subroots gives the root.
Every tree is stored as a ``postorder`` log. Leaves are split into aligned blocks, and each block's log segment is built
independently. The next tier takes the block roots and writes the individual nodes between those segments.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.llm.documents import map_records
from marlstone.llm.postorder import TreeShape, iter_postorder
from marlstone.operators.joins import lookup_join, salted_join
from marlstone.operators.ordering import with_row_number
from marlstone.workspace import (
    create_literal_df,
    materialize,
    get_shuffle_partitions,
    store,
)

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Source trees are numbered from 0 by their leaf index in the top tree.
TOP_TREE = -1

# Each log segment records the level, index and position of its last node.
_LOG_SCHEMA = "tree bigint, size bigint, level int, index bigint, position bigint, is_root boolean, digests binary"
_HEADER_SCHEMA = (
    "fields array<string>, arity int, block_levels int, sources bigint, root string"
)
_PROOF_SCHEMA = "proof array<struct<left: string, right: string>>"
_DIGEST_BYTES = 32
_PROOFS_PER_BATCH = 512


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute a row's SHA-256 digest. Each field is encoded as '<byte length>:<text>', or '-' if null."""
    values = (F.col(f"`{name}`").cast("string") for name in fields)
    return F.sha2(
        F.concat(
            *(
                F.nvl(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
                for v in values
            )
        ),
        256,
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof, which is enough to verify a row against a published root."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, siblings: F.sha2(
            F.concat(siblings["left"], digest, siblings["right"]), 256
        ),
    )


def _last_digest() -> Column:
    return F.lower(F.hex(F.substring("digests", -_DIGEST_BYTES, _DIGEST_BYTES))).alias(
        "digest"
    )


@dataclass(frozen=True)
class MerkleLayout:
    """Tree layout: each node has up to ``arity`` children, and each block is a subtree of height ``block_levels``."""

    arity: int = 16
    block_levels: int = 3

    def block(self) -> Column:
        return F.expr(f"index div {self.arity**self.block_levels}").alias("block")

    def build(self, base_level: int, blocks: Iterator[dict]) -> Iterator[tuple]:
        """Yield the log segments for blocks of ``nodes`` at ``base_level``."""
        for block in blocks:
            shape = TreeShape(block["size"], self.arity)
            start_index = block["block"] * self.arity**self.block_levels
            num_levels = min(self.block_levels, shape.height - base_level)
            nodes = list(iter_postorder(block["nodes"], self.arity, num_levels))
            if base_level:
                # The input nodes are already in the log, and their subtrees lie between the new nodes.
                segments = [node for node in nodes if node[0]]
            elif block["tree"] == TOP_TREE:
                # Store top-tree nodes individually, since every block of every source looks up some of them.
                segments = nodes
            else:
                segments = [(*nodes[-1][:2], "".join(digest for *_, digest in nodes))]
            for level, offset, digests in segments:
                last_node = (
                    base_level + level,
                    (start_index + offset) // self.arity**level,
                )
                is_root = base_level + level == shape.height
                yield block["tree"], shape.size, *last_node, shape.position(
                    *last_node
                ), is_root, bytes.fromhex(digests)

    def trees(self, num_sources: int, block: dict) -> dict[int, TreeShape]:
        """Return the shapes of the two trees on a block's path to the root: its source tree and the top tree."""
        return {
            block["tree"]: TreeShape(block["size"], self.arity),
            TOP_TREE: TreeShape(num_sources, self.arity),
        }

    def addresses(self, num_sources: int, blocks: Iterator[dict]) -> Iterator[tuple]:
        """Yield the log positions of the external nodes required by each block's proofs."""
        for block in blocks:
            trees, start_index = (
                self.trees(num_sources, block),
                block["block"] * self.arity**self.block_levels,
            )
            for tree, *node in _path_to_root(
                trees, block["tree"], start_index, self.block_levels
            ):
                yield from (
                    (block["tree"], block["block"], tree, position)
                    for position in trees[tree].run(*node)
                )

    def proofs(self, num_sources: int, blocks: Iterator[dict]) -> Iterator[tuple]:
        """Yield each of a block's ``entries`` with its proof, built from the block's segment and ``outside`` nodes."""
        for block in blocks:
            trees, segment = (
                self.trees(num_sources, block),
                block["digests"].hex(" ", _DIGEST_BYTES).split(),
            )
            start_position, sibling_cache = block["position"] + 1 - len(segment), {}
            digest_lookup = {
                (block["tree"], position): digest
                for position, digest in enumerate(segment, start_position)
            }
            digest_lookup |= {
                (node["tree"], node["position"]): node["digest"]
                for node in block["outside"] or ()
            }
            for entry in block["entries"]:
                proof = []
                for tree, level, index in _path_to_root(
                    trees, block["tree"], entry["index"]
                ):
                    parent = (tree, level, index // self.arity)
                    child_index = index % self.arity
                    if parent not in sibling_cache:
                        sibling_cache[parent] = [
                            digest_lookup[tree, position]
                            for position in trees[tree].run(level, index)
                        ]
                    proof.append(
                        (
                            "".join(sibling_cache[parent][:child_index]),
                            "".join(sibling_cache[parent][child_index + 1 :]),
                        )
                    )
                yield entry, proof


def _path_to_root(
    trees: dict[int, TreeShape], tree: int, leaf_index: int, min_level: int = 0
) -> list[tuple[int, int, int]]:
    """Return ``(tree, level, index)`` for each node on a leaf's path from ``min_level`` upwards, excluding the root."""
    source_path = [
        (tree, *node) for node in trees[tree].ancestors(leaf_index, min_level)
    ]
    return source_path + [(TOP_TREE, *node) for node in trees[TOP_TREE].ancestors(tree)]


@dataclass(frozen=True)
class Manifest:
    """A manifest stored as ``leaves``, ``log`` and ``header`` tables in a folder. ``root`` is None for an empty dataset."""

    spark: SparkSession
    folder: str
    fields: Sequence[str]
    layout: MerkleLayout
    sources: int
    root: str | None

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        fields: Sequence[str] = FIELDS,
        layout: MerkleLayout = MerkleLayout(),
    ) -> "Manifest":
        """Hash each row's ``fields`` before any shuffle, and write the manifest to a new folder.

        Sources are sorted in ascending byte order, and their leaves by ``doc_id`` and then digest, with nulls first.
        Duplicate rows each get a leaf, and a single leaf or subroot is the root of its tree. Other columns are ignored.
        """
        spark = docs.sparkSession
        hashed = store(
            docs.select(
                "doc_id",
                F.struct("source").alias("group"),
                leaf_digest(fields).alias("leaf"),
            )
        )
        # The last sort key spreads duplicates of a row across range partitions.
        sort_keys = ["group.source", "doc_id", "leaf", "origin"]
        numbered = with_row_number(
            hashed.withColumn("origin", F.spark_partition_id()),
            sort_keys,
            "place",
            first=0,
        )
        source_stats = numbered.groupBy("group").agg(
            F.min("place").alias("first"), F.count("*").alias("size")
        )
        trees = with_row_number(materialize(source_stats), ["first"], "tree", first=0)
        leaf_exprs = (
            "doc_id",
            "group.source",
            "leaf",
            "tree",
            "size",
            "place - first as index",
        )
        lookup_join(numbered, trees, ["group"]).selectExpr(*leaf_exprs).write.parquet(
            f"{folder}/leaves"
        )

        num_sources, max_leaves = trees.agg(
            F.count("*"), F.zeroifnull(F.max("size"))
        ).first()
        leaves = spark.read.parquet(f"{folder}/leaves").withColumnRenamed(
            "leaf", "digest"
        )
        subroots = _write_logs(
            leaves, max_leaves, layout, f"{folder}/log/trees=sources"
        )
        top_tree_cols = {
            "tree": F.lit(TOP_TREE),
            "size": F.lit(num_sources),
            "index": F.col("tree"),
        }
        root_row = _write_logs(
            subroots.withColumns(top_tree_cols),
            num_sources,
            layout,
            f"{folder}/log/trees=top",
        ).first()
        header = (
            list(fields),
            layout.arity,
            layout.block_levels,
            num_sources,
            root_row and root_row.digest,
        )
        # Write the header last so that an incomplete manifest cannot be opened.
        create_literal_df(spark, [header], _HEADER_SCHEMA).write.parquet(
            f"{folder}/header"
        )
        return cls(spark, folder, fields, layout, *header[-2:])

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a manifest saved by ``write``."""
        header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{folder}/header").first()
        return cls(
            spark,
            folder,
            header.fields,
            MerkleLayout(header.arity, header.block_levels),
            header.sources,
            header.root,
        )

    @property
    def leaves(self) -> DataFrame:
        """The leaf table: each row's ``doc_id``, ``source``, ``leaf`` digest, ``tree``, tree ``size`` and leaf ``index``."""
        return self.spark.read.parquet(f"{self.folder}/leaves")

    @property
    def log(self) -> DataFrame:
        """The log segments. Sorted by ``position``, the binary ``digests`` of a ``tree`` list its nodes in postorder."""
        return self.spark.read.schema(_LOG_SCHEMA).parquet(
            f"{self.folder}/log", recursiveFileLookup=True
        )

    def prove(self, entries: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to rows from ``leaves``, which may have additional small columns.

        A proof lists the ``left`` and ``right`` siblings at each level. Proofs can be larger than their documents, so
        they are never shuffled: entries are joined to their block's segment, and the few external nodes are fetched
        once per block. ``entries`` is read twice.
        """
        join_keys, layout = ["tree", "block"], self.layout
        blocks = entries.select("tree", "size", layout.block()).distinct()
        schema = "own_tree bigint, block bigint, tree bigint, position bigint"
        required_nodes = map_records(
            blocks, functools.partial(layout.addresses, self.sources), schema
        )
        segment_roots = materialize(
            self.log.select("tree", "position", "is_root", _last_digest())
        )
        external_nodes = (
            lookup_join(
                required_nodes, segment_roots, ["tree", "position"], costly_rows=True
            )
            .groupBy(F.col("own_tree").alias("tree"), "block")
            .agg(
                F.collect_list(F.struct("tree", "position", "digest")).alias("outside")
            )
        )
        subroots = segment_roots.filter("is_root").select(
            "tree", F.col("digest").alias("subroot")
        )
        entries = lookup_join(entries.drop("subroot", "proof"), subroots, ["tree"])
        block_entries = entries.select(
            "tree", layout.block(), F.struct("*").alias("entry")
        )
        block_entries = block_entries.repartition(
            get_shuffle_partitions(self.spark), *join_keys
        ).groupBy(*join_keys)
        segments = self.log.filter(
            F.col("level") <= layout.block_levels
        ).withColumnRenamed("index", "block")
        proof_inputs = (
            block_entries.agg(F.collect_list("entry").alias("entries"))
            .join(segments.hint("merge"), join_keys)
            .join(external_nodes.hint("merge"), join_keys, "left")
        )
        schema = f"entry struct<{entries.schema.toDDL()}>, {_PROOF_SCHEMA}"
        with_proofs = map_records(
            proof_inputs,
            functools.partial(layout.proofs, self.sources),
            schema,
            _PROOFS_PER_BATCH,
        )
        return with_proofs.select("entry.*", "proof")

    def audit(self, docs: DataFrame) -> DataFrame:
        """Verify each manifest row against the current documents.

        Returns the columns of ``prove`` plus ``presented`` (the leaf being checked), ``folded_root`` (the root
        recomputed from that leaf and the proof) and ``verified`` (whether it equals the manifest root). ``presented``
        is the recorded leaf if any document still hashes to it, otherwise the smallest digest with the same id. If
        neither exists, it is null and verification fails.
        """
        current_leaves = store(
            docs.select(
                F.struct("doc_id").alias("id"), leaf_digest(self.fields).alias("leaf")
            )
        )
        distinct_leaves = (
            current_leaves.select("leaf").distinct().withColumn("same", F.col("leaf"))
        )
        min_leaf_by_id = current_leaves.groupBy("id").agg(F.min("leaf").alias("other"))
        joined_leaves = store(
            salted_join(self.leaves, distinct_leaves, ["leaf"], "left").withColumn(
                "id", F.struct("doc_id")
            )
        )
        entries = salted_join(joined_leaves, min_leaf_by_id, ["id"], "left").withColumn(
            "presented", F.coalesce("same", "other")
        )
        with_proofs = self.prove(store(entries.drop("id", "same", "other")))
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof("presented")
        )
        return with_roots.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.lit(self.root))
        )

    def unrecorded(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of new or modified documents."""
        current_leaves = store(
            docs.select("doc_id", leaf_digest(self.fields).alias("leaf"))
        )
        return salted_join(
            current_leaves, self.leaves.select("leaf").distinct(), ["leaf"], "left_anti"
        ).select(current_leaves.columns)


def _write_logs(
    leaves: DataFrame, max_leaves: int, layout: MerkleLayout, folder: str
) -> DataFrame:
    """Write the logs of trees with up to ``max_leaves`` leaves, tier by tier. Return each ``tree`` and root ``digest``."""
    spark, nodes = leaves.sparkSession, leaves
    for base_level in range(
        0, max(TreeShape(max_leaves, layout.arity).height, 1), layout.block_levels
    ):
        ordered_digests = F.sort_array(F.collect_list(F.struct("index", "digest")))[
            "digest"
        ].alias("nodes")
        blocks = nodes.groupBy("tree", "size", layout.block()).agg(ordered_digests)
        map_records(
            blocks, functools.partial(layout.build, base_level), _LOG_SCHEMA
        ).write.parquet(f"{folder}/base={base_level}")
        log = spark.read.schema(_LOG_SCHEMA).parquet(folder, recursiveFileLookup=True)
        nodes = log.filter(
            f"not is_root and level = {base_level + layout.block_levels}"
        ).select("*", _last_digest())
    return log.filter("is_root").select("tree", _last_digest())
