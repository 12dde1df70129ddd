"""Three classifiers that detect products with an electrical plug. All models are fitted on the train split only."""

import functools
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.arrays import to_sparse
from marlstone.functions.scalars import COMPARISON_DECIMALS, predicted_class
from marlstone.models.bins import Bins
from marlstone.models.mllib import TrainingFrame, sparse_vector
from marlstone.models.networks import EPOCH_SCHEMA, Network
from marlstone.models.selection import TreeGrid
from marlstone.operators import cleaning, metrics
from marlstone.operators.encoding import OneHot, Scaler
from marlstone.operators.reshaping import union_tables
from marlstone.operators.sampling import (
    in_split,
    random_split,
    assign_stratified_folds,
    upsample,
)
from marlstone.operators.search.dense import nearest_neighbours
from marlstone.operators.vocabulary import TopTerms
from marlstone.operators.voting import majority
from marlstone.plans.products import catalogue
from marlstone.plans.products.catalogue import NUMERIC_COLUMNS
from marlstone.sources.outputs import JobOutput
from marlstone.workspace import (
    run_concurrently,
    create_literal_df,
    materialize,
    ensure_min_partitions,
)

TREE_GRID = TreeGrid(
    max_depths=(50, 75, 100, 125, 150, 200, 250),
    min_leaves=(5, 10, 15, 25, 30),
    min_splits=(2, 5, 15, 25, 30, 45, 50),
    folds=5,
    classes=2,
)

# Vocabulary size (number of stems) for each text column used by the neural network.
TEXT_FEATURES = {"item_name": 50, "product_description": 150}
NETWORK = Network(hidden=(64, 64), classes=2, steps=5)
NETWORK_PASSES = 5

_KEYS = ("product_id", "split", "target_label")


def _split_and_impute_products(
    spark: SparkSession, data_dir: str, **holdout_fractions: float
) -> DataFrame:
    """Assign valid products to splits and impute nulls with training means or 'Missing'."""
    products = catalogue.read_valid_products(spark, data_dir).withColumn(
        "split", random_split("product_id", holdout_fractions)
    )
    means = cleaning.means(products.filter(in_split("train")), NUMERIC_COLUMNS)
    return cleaning.fill_nulls(
        catalogue.fill_missing_categories(products),
        {name: mean or 0.0 for name, mean in means.items()},
    )


def _publish(
    job_output: JobOutput, scored: DataFrame, **reports: DataFrame
) -> DataFrame:
    """Write the predictions, the given reports and classification metrics for the test split."""
    predictions = job_output.table("predictions", scored)
    test = predictions.filter(in_split("test")).withColumnRenamed(
        "target_label", "actual"
    )
    job_output.reports(**reports, **metrics.class_reports(test, ["split"]))
    return predictions


def _select_predictions(scored: DataFrame, probabilities_col: str) -> DataFrame:
    scored = scored.withColumn("probability", F.col(probabilities_col)[1])
    return scored.select(*_KEYS, "probability", predicted_class().alias("predicted"))


def plug_neighbour_detection(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 5
) -> DataFrame:
    """Classify a 10% test split by majority vote of the k nearest neighbours on weight and price."""
    products = _split_and_impute_products(spark, data_dir, test=0.1).select(
        *_KEYS,
        F.col("item_package_weight").alias("weight"),
        F.col("list_price").alias("price")
    )
    featurized = products.withColumn("features", F.array("weight", "price"))
    train = featurized.filter(in_split("train"))
    test = featurized.filter(in_split("test"))
    predictions = (
        nearest_neighbours(test, train, ["product_id", "target_label"], k)
        .withColumn(
            "predicted", F.zeroifnull(majority(F.col("neighbours.target_label")))
        )
        .select(
            *products.columns,
            F.coalesce("neighbours.product_id", F.array()).alias("neighbours"),
            "predicted"
        )
    )
    return _publish(
        JobOutput(spark, output),
        predictions.unionByName(train.drop("features"), allowMissingColumns=True),
    )


def plug_tree_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify products with a class-balanced decision tree tuned by cross-validated grid search."""
    products = _split_and_impute_products(spark, data_dir, test=0.1)
    encoder = OneHot.fit(products, catalogue.CATEGORICAL_COLUMNS)
    features = F.concat(
        to_sparse(F.array(*NUMERIC_COLUMNS)),
        encoder.sparse_indicators(first_term_id=len(NUMERIC_COLUMNS)),
    )
    products = materialize(
        ensure_min_partitions(products, "product_id").select(
            *_KEYS, features.alias("features")
        )
    )
    num_features = len(NUMERIC_COLUMNS) + len(encoder.names)
    products = materialize(
        Bins.fit(products.filter(in_split("train")), num_features)
        .apply(products)
        .drop("features")
    )
    train = assign_stratified_folds(
        products.filter(in_split("train")),
        "product_id",
        "target_label",
        TREE_GRID.folds,
    )
    train = train.withColumnRenamed("target_label", "label")
    trees = TREE_GRID.grow(train, num_features, balanced=True)

    column_mapping = {"fold_scores": "fold_accuracies", "mean_score": "mean_accuracy"}
    cv_results = materialize(
        TREE_GRID.scores(trees, train).withColumnsRenamed(column_mapping)
    )
    param_names = ["max_depth", "min_leaf", "min_split"]
    best_params = cv_results.orderBy(
        F.round("mean_accuracy", COMPARISON_DECIMALS).desc(), *param_names
    ).first()
    if best_params is None:
        raise ValueError("There are too few training rows to cross-validate.")
    products_with_tree = products.withColumn(
        "tree", TREE_GRID.tree(best_params.min_leaf)
    )
    predictions = _select_predictions(
        trees.pruned(best_params.max_depth, best_params.min_split).predict(
            products_with_tree
        ),
        "outputs",
    )
    predictions = predictions.withColumns(
        {name: F.lit(best_params[name]) for name in param_names}
    )
    return _publish(JobOutput(spark, output), predictions, candidates=cv_results)


def _build_network_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's ``features`` vector from numeric columns, categorical columns and text stems."""
    products = ensure_min_partitions(
        _split_and_impute_products(spark, data_dir, validation=0.1, test=0.1),
        "product_id",
    )
    stem_columns = {
        name: F.array_remove(catalogue.extract_stems(name), "")
        for name in TEXT_FEATURES
    }
    products = materialize(products.withColumns(stem_columns))
    train = products.filter(in_split("train"))
    fit_tasks = [
        functools.partial(Scaler.standard, train, NUMERIC_COLUMNS),
        functools.partial(
            OneHot.fit, train, ["item_classification", *catalogue.BATTERY_FLAGS]
        ),
        *(
            functools.partial(TopTerms.most_widespread, train, name, size)
            for name, size in TEXT_FEATURES.items()
        ),
    ]
    scaler, encoder, *vocabularies = run_concurrently(spark, fit_tasks)
    feature_arrays = [to_sparse(F.concat(scaler.scaled(), encoder.indicators()))]
    num_features = len(NUMERIC_COLUMNS) + len(encoder.names)
    for name, vocabulary in zip(TEXT_FEATURES, vocabularies, strict=True):
        feature_arrays.append(vocabulary.sparse_flags(name, first_term_id=num_features))
        num_features += len(vocabulary.terms)
    return materialize(
        products.select(
            *_KEYS,
            sparse_vector(F.concat(*feature_arrays), num_features).alias("features")
        )
    )


def plug_network_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify products by name, description and attributes with a neural network, upsampling to balance classes."""
    products = _build_network_inputs(spark, data_dir)
    train = products.filter(in_split("train"))
    balanced = materialize(upsample(train, "product_id", catalogue.has_plug()))
    training = TrainingFrame.of(
        balanced, ["product_id", "draw_no"], "target_label", partition_rows=500
    )
    validation = products.filter(in_split("validation")).withColumnRenamed(
        "target_label", "label"
    )
    history, models = zip(
        *itertools.islice(NETWORK.epochs(training, validation), NETWORK_PASSES),
        strict=True
    )

    job_output = JobOutput(spark, output)
    models[-1].members[0].save(job_output.path("model"))
    train_by_stage = union_tables(
        {"before upsampling": train, "after upsampling": balanced}, "stage"
    )
    return _publish(
        job_output,
        _select_predictions(models[-1].with_probabilities(products), "probabilities"),
        class_counts=train_by_stage.groupBy("stage", "target_label").agg(
            F.count("*").alias("products")
        ),
        passes=create_literal_df(spark, history, EPOCH_SCHEMA),
    )


JOBS = (plug_neighbour_detection, plug_tree_detection, plug_network_detection)
