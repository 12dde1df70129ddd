"""One job per operator, each running on the full corpus with production settings and returning per-document results."""

import os
from fractions import Fraction
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.llm.chat import format_chats
from marlstone.llm.chat_events import messages_to_events
from marlstone.llm.decontamination import flag_contaminated
from marlstone.llm.documents import is_in_fold, read_corpus, text_or_empty, word_count
from marlstone.llm.identifiers import IDENTIFIER_KINDS
from marlstone.llm.manifest import Manifest
from marlstone.llm.minhash import MinHasher, to_hex
from marlstone.llm.mixing import cyclic_weights, mix_sources
from marlstone.llm.personal_data import fit_personal_data_model
from marlstone.llm.quality import QualityModel, fit_quality_model
from marlstone.llm.resampling import HashedNgrams, ImportanceModel
from marlstone.llm.sharding import ShardTree, assign_shards
from marlstone.llm.simhash import near_duplicate_groups
from marlstone.llm.suffix_array import remove_duplicate_substrings
from marlstone.llm.suffix_tree import fit_suffix_tree
from marlstone.llm.token_files import read_token_files, write_token_files
from marlstone.workspace import new_shared_path

SOURCE_WEIGHTS = (3, 1, 2)
SHARD_TREE = ShardTree.regular(regions=2, racks_per_region=4, shards_per_rack=5)
NEXT_SHARD = (2, 0, 40)
ROW_OVERHEAD_BYTES = 16
END_ID = 2
QUALITY_THRESHOLD = 0.7
QUALITY_HOLDOUT = {"fold": 2, "folds": 4}
LANGUAGE_HOLDOUT = {"fold": 0, "folds": 10}
RESAMPLING_FEATURES = HashedNgrams(shortest=1, longest=1, buckets=10_000)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix sized at 150% of the corpus, with at most two copies each."""
    docs = read_corpus(spark, data_dir)
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    mix = mix_sources(sizes, cyclic_weights(docs, SOURCE_WEIGHTS), F.col("size"))
    sampled_words = F.col("size") * F.col("copies")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards, and report its shard after a 41st is added in a third region."""
    text = text_or_empty().cast("binary")
    docs = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(docs, SHARD_TREE, order=["doc_id", "text_crc32"])
    return assigned.withColumn(
        "grown_shard", SHARD_TREE.with_shard(NEXT_SHARD).shard_of("doc_id")
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as encoded token ids, and read back each document's offset, length and checksum.

    ``tokenizer_file`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    output_dir = output or new_shared_path(spark, "tokens")
    tokenizer_file = tokenizer_file or str(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    write_token_files(read_corpus(spark, data_dir), output_dir, tokenizer_file, END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's 128-byte MinHash fingerprint as a hex string."""
    return read_corpus(spark, data_dir).select(
        "doc_id", to_hex(MinHasher().fingerprint("text")).alias("fingerprint")
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labels of ``docs``, excluding the 25% holdout set."""
    return fit_quality_model(
        docs,
        read_corpus(spark, data_dir, "labels").filter(~is_in_fold(**QUALITY_HOLDOUT)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 25% of the labels from training."""
    docs = read_corpus(spark, data_dir)
    scored = train_quality_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    held_out = is_in_fold(**QUALITY_HOLDOUT)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its fixed-format identifier spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_corpus(spark, data_dir)
    detected = fit_personal_data_model(docs).find(docs)
    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of three-word shingles and its connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, most_bits=3
    )
    return groups.select(
        "doc_id", to_hex(F.array("fingerprint")).alias("fingerprint"), "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on 90% of the corpus; return each document's log10 probability under it and under its root."""
    docs = read_corpus(spark, data_dir)
    held_out = is_in_fold(**LANGUAGE_HOLDOUT)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = F.lit(tree.n_tokens).cast("long").alias("train_tokens")
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100 bytes or more; report each document's removed bytes and a digest of the rest."""
    cleaned = remove_duplicate_substrings(
        read_corpus(spark, data_dir).select("doc_id", "text"), length=100
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def chat_transcripts(
    spark: SparkSession, data_dir: str, events: str | None = None
) -> DataFrame:
    """Format conversations as training texts with loss masks, reading from the Parquet log ``events`` if given."""
    log = (
        spark.read.parquet(events)
        if events
        else messages_to_events(read_corpus(spark, data_dir, "conversations"))
    )
    return format_chats(log)


def importance_sample(
    spark: SparkSession, data_dir: str, percent: int = 10, seed: int = 2024
) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank a sample of those with at least 20 words."""
    docs = read_corpus(spark, data_dir)
    model = ImportanceModel.fit(
        docs, read_corpus(spark, data_dir, "benchmark"), RESAMPLING_FEATURES
    )
    ranked = model.rank(docs, Fraction(percent, 100), fewest_words=20, seed=seed)
    return ranked.select(
        F.col("doc.id").alias("doc_id"), "n_features", "weight", "score", "rank"
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents, and return each one's leaf hash, inclusion proof and the root hash."""
    manifest = Manifest.write(
        read_corpus(spark, data_dir), output or new_shared_path(spark, "manifest")
    )
    root = F.lit(manifest.root).cast("string").alias("root")
    return manifest.prove(manifest.leaves).select(
        "doc_id", "source", "leaf", "subroot", root, "proof"
    )


def audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Report whether each manifest entry appears unchanged in ``docs``, with a digest in place of its full proof."""
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    digests = F.lit(manifest.root).cast("string").alias("root"), F.sha2(
        siblings, 256
    ).alias("proof_sha256")
    return manifest.audit(docs).select(
        "doc_id", "leaf", "subroot", *digests, "folded_root", "verified"
    )


def manifest_audit(
    spark: SparkSession, data_dir: str, manifest_folder: str
) -> DataFrame:
    """Verify the documents against an existing manifest."""
    return audit_report(
        Manifest.open(spark, manifest_folder), read_corpus(spark, data_dir)
    )


JOBS = (
    source_mix,
    shard_placement,
    token_export,
    benchmark_contamination,
    document_fingerprints,
    quality_scores,
    personal_data_spans,
    near_duplicates,
    language_model_scores,
    repeated_passages,
    chat_transcripts,
    importance_sample,
    dataset_manifest,
    manifest_audit,
)
