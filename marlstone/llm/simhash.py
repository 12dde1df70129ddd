"""Near-duplicate detection using SimHash (Charikar 2002) and anchor points (Afrati et al. 2014).

The anchors are the codewords of a covering code, the Hamming code of length 31: every 31-bit string is within one bit
of exactly one anchor. Each fingerprint has a build-side replica at that nearest anchor, and a probe-side replica at
every anchor within the covering radius plus the distance threshold. The two sides are compared at each anchor, so no
pair within the threshold is missed.

Two fingerprints within Hamming distance ``d`` are within ``d // 2`` in at least one half, so each half is covered
separately with that threshold. For ``d = 3`` this needs 32 replicas and 2 ** 27 anchors; a code over all 64 bits would
need thousands of replicas.
"""

import functools
import itertools
import math
import operator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.llm.components import connected_components, replace_with_leader
from marlstone.llm.documents import pack_columns, row_key, text_or_empty, unpack_columns
from marlstone.operators.joins import lookup_join, with_group_totals
from marlstone.operators.ordering import top_per_group
from marlstone.workspace import materialize, get_shuffle_partitions

HASH_SEED = 42
COVERING_RADIUS = 1
TILE_ROWS = 2048
BUCKET_ROWS = 1_000_000

# The code covers bits 1 to 31 of each half. A bit's position is its column in the parity-check matrix.
_BIT_POSITIONS = range(1, 32)
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is set if over half of the shingles' XXH64 hashes have it set.

    A to Z are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. A null, empty or blank text has fingerprint 0.
    """

    def fingerprint_text(data: bytes) -> bytes:
        words = data.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[i:] for i in range(min(shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)),
            np.uint64,
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(fingerprint_text(data.as_py()) for data in texts), np.int64
            )
        )

    return F.arrow_udf(fingerprint_batch, "bigint")(text_or_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the connected component's smallest id) for each row.

    Documents are connected when their fingerprints differ in at most ``most_bits`` bits; texts without words get no
    special handling. Rows with null or duplicate ids are each grouped by their own text, and a group with only null ids
    has a null ``component_id``. Other columns are ignored. Empty input produces empty output.
    """
    grouped = _with_groups(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        most_bits,
    )
    return with_group_totals(grouped, ["group"], component_id=F.min("doc_id")).drop(
        "group"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, most_bits: int = 3
) -> DataFrame:
    """Deduplicate each ``near_duplicate_groups`` group to the one row with the smallest id, keeping all its columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, any one is kept.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    grouped = _with_groups(docs.select(row_key().alias("doc"), fingerprint), most_bits)
    candidates = grouped.groupBy("group", "doc").agg(F.count("*").alias("rows"))
    first_doc = F.min(F.struct(F.col("doc.id").isNull(), "doc", "rows")).alias("first")
    canonical = materialize(
        candidates.groupBy("group").agg(first_doc).select("first.doc", "first.rows")
    )
    packed = pack_columns(docs, doc=row_key())
    unique = lookup_join(packed, canonical.filter("rows = 1"), ["doc"], "left_semi")
    deduped = top_per_group(
        lookup_join(packed, canonical.filter("rows > 1"), ["doc"], "left_semi"),
        ["doc"],
        ["doc"],
        1,
    )
    return unpack_columns(unique.select("row").union(deduped.select("row")))


def anchor_links(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within Hamming distance ``most_bits``.

    ``fingerprints`` must be distinct and materialized. Skewed anchors are split into tiles of ``TILE_ROWS`` rows per
    side. Tiles are hashed into buckets of about ``BUCKET_ROWS`` rows, and each bucket returns a spanning forest of its
    matches instead of every matching pair.
    """
    if not 0 <= most_bits <= 7:
        raise ValueError("The bit distance must be from 0 to 7.")
    build_df = _replicate_to_anchors(fingerprints, COVERING_RADIUS).withColumn(
        "is_home", F.lit(True)
    )
    probe_df = _replicate_to_anchors(
        fingerprints, COVERING_RADIUS + most_bits // 2
    ).withColumn("is_home", F.lit(False))
    replicas = build_df.union(probe_df)
    is_build = F.col("is_home")
    skewed_anchors = materialize(
        replicas.groupBy("anchor")
        .agg(
            F.ceil(F.count_if(is_build) / TILE_ROWS).alias("across"),
            F.ceil(F.count_if(~is_build) / TILE_ROWS).alias("down"),
        )
        .filter("down > 1")
    )

    def explode_tile_indices(count_col: str, is_hashed: Column) -> Column:
        """Assign tile indices along one axis of the anchor's grid.

        A build-side replica is hashed to one column and copied to every row; a probe-side replica is the reverse.
        """
        n_tiles = F.greatest(count_col, F.lit(1))
        hashed_index = F.array(F.pmod(F.xxhash64("fingerprint"), n_tiles))
        return F.explode(
            F.when(is_hashed, hashed_index).otherwise(F.sequence(F.lit(0), n_tiles - 1))
        )

    replication_factor = 2 * (
        1 + max(map(len, _flip_masks_by_syndrome(COVERING_RADIUS + most_bits // 2)))
    )
    extra_tiles = skewed_anchors.agg(
        F.zeroifnull(F.sum(F.col("across") * F.col("down")))
    ).first()[0]
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    estimated_rows = (
        fingerprints.count() * replication_factor + extra_tiles * 2 * TILE_ROWS
    )
    n_buckets = max(n_partitions, math.ceil(estimated_rows / BUCKET_ROWS))
    return (
        lookup_join(replicas, skewed_anchors, ["anchor"])
        .withColumn("column", explode_tile_indices("across", is_build))
        .withColumn("line", explode_tile_indices("down", ~is_build))
        .select(
            F.xxhash64("anchor", "column", "line").alias("tile"),
            "fingerprint",
            "is_home",
        )
        .withColumn("bucket", F.pmod("tile", F.lit(n_buckets)).cast("int"))
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _spanning_forest(rows, most_bits), "a bigint, b bigint"
        )
    )


def _with_groups(rows: DataFrame, most_bits: int) -> DataFrame:
    """Add the near-duplicate ``group`` of each row's ``fingerprint``. Each distinct fingerprint is searched once."""
    rows = materialize(rows)
    distinct_fingerprints = materialize(rows.select("fingerprint").distinct())
    components = connected_components(anchor_links(distinct_fingerprints, most_bits))
    return replace_with_leader(
        rows.withColumn("group", F.col("fingerprint")), "group", components
    )


def _flip_masks_by_syndrome(radius: int) -> list[list[int]]:
    """List, per syndrome, the XOR masks of at most ``radius`` bits that map strings with that syndrome to codewords."""
    masks = [[] for _ in range(len(_BIT_POSITIONS) + 1)]
    for n_bits in range(radius + 1):
        for positions in itertools.combinations(_BIT_POSITIONS, n_bits):
            masks[functools.reduce(operator.xor, positions, 0)].append(
                sum(1 << pos for pos in positions)
            )
    return masks


def _replicate_to_anchors(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Emit ``(fingerprint, anchor)`` for each anchor within ``radius`` of either half. Anchor bit 0 marks the half."""
    code_mask = sum(1 << pos for pos in _BIT_POSITIONS)
    halves = (
        F.shiftrightunsigned("fingerprint", 32 * half)
        .bitwiseAND(code_mask)
        .bitwiseOR(half)
        for half in (0, 1)
    )
    parity_masks = {
        bit: sum(1 << pos for pos in _BIT_POSITIONS if pos & bit)
        for bit in (1, 2, 4, 8, 16)
    }
    syndrome = sum(
        F.bit_count(F.col("half").bitwiseAND(mask)) % 2 * bit
        for bit, mask in parity_masks.items()
    )
    return (
        fingerprints.withColumn("half", F.explode(F.array(*halves)))
        .withColumn(
            "flip",
            F.explode(
                array_literal(_flip_masks_by_syndrome(radius), "array<array<bigint>>")[
                    syndrome
                ]
            ),
        )
        .select("fingerprint", F.col("half").bitwiseXOR(F.col("flip")).alias("anchor"))
    )


def _spanning_forest(rows: pa.Table, most_bits: int) -> pa.Table:
    """Compare each tile's probe and build sides, and link each fingerprint to the smallest in its local component."""
    tiles = rows["tile"].to_numpy()
    is_build = rows["is_home"].to_numpy()
    values, nodes = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    tile_order = np.argsort(tiles[is_build])
    build_nodes = nodes[is_build][tile_order]
    build_tiles = tiles[is_build][tile_order]
    probe_nodes = nodes[~is_build]
    cursors, ends = (
        np.searchsorted(build_tiles, tiles[~is_build], side)
        for side in ("left", "right")
    )
    parents = np.arange(len(values))
    while (is_active := cursors < ends).any():
        probe_nodes = probe_nodes[is_active]
        cursors = cursors[is_active]
        ends = ends[is_active]
        is_match = (
            np.bitwise_count(
                (values[probe_nodes] ^ values[build_nodes[cursors]]).view(np.uint64)
            )
            <= most_bits
        )
        _union(parents, probe_nodes[is_match], build_nodes[cursors[is_match]])
        cursors += 1
    non_roots = np.flatnonzero(parents != np.arange(len(values)))
    return pa.table(
        {"a": values[_find_roots(parents, non_roots)], "b": values[non_roots]}
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents[nodes]], parents[nodes]):
        parents[nodes] = grandparents
    return grandparents


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
