"""Document table readers and classifier configuration shared by the document jobs."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.models import forests
from marlstone.models.boosting import BinnedExamples
from marlstone.models.mllib import MIN_PARTITION_ROWS, TrainingFrame, sparse_vector
from marlstone.models.sparse_networks import SparseNetwork
from marlstone.models.trees import TreeGrower
from marlstone.sources.delimited import read_wide_documents
from marlstone.sources.tables import CLASS_COUNT, TERM_COUNT, read_table
from marlstone.workspace import ensure_min_partitions

FOLDS = 40
NOISY_COPIES = 100

# Number of candidate split thresholds per term, matching MLlib's default.
TERM_BINS = 32

ADABOOST_PARAMS = {"rounds": 200, "max_depth": 30, "rate": 1.0}
GRADIENT_BOOSTING_PARAMS = {
    "rounds": 100,
    "max_depth": 6,
    "rate": 0.1,
    "row_share": 0.7,
    "feature_share": 0.6,
}

# The network is expensive per row, so even a small partition justifies the task overhead.
NETWORK_PARTITION_ROWS = 240


def build_term_tree_grower(max_depth: int | None) -> TreeGrower:
    """Build a tree grower that uses Gini impurity and considers ``sqrt(TERM_COUNT)`` features per split."""
    return TreeGrower(
        TERM_COUNT, CLASS_COUNT, max_depth, forests.square_root(TERM_COUNT)
    )


def build_term_network(
    hidden_sizes: tuple[int, ...] = (512, 512), decay: float = 0.0
) -> SparseNetwork:
    """Build a neural network for term weight vectors with an L2 norm of approximately 1."""
    return SparseNetwork(
        tuple(hidden_sizes),
        CLASS_COUNT,
        steps=4,
        input_scale=math.sqrt(TERM_COUNT),
        decay=decay,
    )


def is_labelled() -> Column:
    """Return a predicate that matches documents with a class label."""
    return F.col("class_label").isNotNull()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, with enough partitions to parallelize expensive term processing."""
    return ensure_min_partitions(read_table(spark, data_dir, "term_docs"), "doc_id")


def read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that have a class label."""
    return read_documents(spark, data_dir).filter(is_labelled())


def read_unlabelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled documents to be classified."""
    return read_documents(spark, data_dir).filter(~is_labelled())


def to_examples(documents: DataFrame) -> DataFrame:
    """Rename ``terms`` to ``features`` and copy ``class_label`` to ``label``, the column names that models expect."""
    return documents.withColumnRenamed("terms", "features").withColumn(
        "label", F.col("class_label")
    )


def to_mllib_vectors(examples: DataFrame, num_features: int = TERM_COUNT) -> DataFrame:
    """Convert the sparse ``features`` column to MLlib vectors."""
    return examples.withColumn("features", sparse_vector("features", num_features))


def build_training_frame(
    vectors: DataFrame, partition_rows: int = MIN_PARTITION_ROWS
) -> TrainingFrame:
    """Build an MLlib training frame from labelled vectors."""
    return TrainingFrame.of(vectors, "doc_id", "label", partition_rows=partition_rows)


def build_binned_examples(examples: DataFrame) -> BinnedExamples:
    """Bin the features of labelled examples for boosting."""
    return BinnedExamples(examples, "doc_id", TERM_COUNT, CLASS_COUNT, TERM_BINS)


def load_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the wide CSV files (one column per term) in ``training`` and ``scoring`` into a single sparse table."""
    return read_wide_documents(
        spark, f"{data_dir}/training", f"{data_dir}/scoring"
    ).select(
        "doc_id",
        "origin",
        "class_label",
        F.col("terms.term_id").alias("term_ids"),
        F.col("terms.weight").alias("weights"),
    )


JOBS = (load_wide_files,)
