"""Cleaning, profiling, encoding and sampling jobs for the product catalogue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions import text
from marlstone.functions.scalars import bool_to_string
from marlstone.functions.stemming import stems
from marlstone.operators import cleaning, profiling, sampling
from marlstone.operators.binning import Measure, histogram, value_bins
from marlstone.operators.encoding import OneHot
from marlstone.operators.joins import with_group_totals
from marlstone.sources.delimited import (
    NULL_MARKERS,
    read_exported_csv,
    read_marked_csv,
    write_csv,
)
from marlstone.sources.outputs import JobOutput
from marlstone.sources.snapshots import SnapshotStore
from marlstone.sources.tables import SCHEMAS, read_table
from marlstone.workspace import ensure_min_partitions

# List prices above this threshold are treated as data entry errors.
MAX_PRICE = 3_000_000

NUMERIC_COLUMNS = ("item_package_weight", "list_price")
BATTERY_FLAGS = ("batteries_included", "batteries_required")
CATEGORICAL_COLUMNS = (*BATTERY_FLAGS, "item_classification", "product_group_type")


def _has_valid_price() -> Column:
    return cleaning.is_at_most("list_price", MAX_PRICE)


def read_valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read products, excluding those priced above ``MAX_PRICE``."""
    return read_table(spark, data_dir, "products").filter(_has_valid_price())


def fill_missing_categories(products: DataFrame) -> DataFrame:
    """Convert battery flags to strings and fill null flags, classifications and descriptions with 'Missing'."""
    flags = {
        name: text.fill_missing_text(bool_to_string(F.col(name)))
        for name in BATTERY_FLAGS
    }
    return products.withColumns(flags).fillna(
        text.MISSING, ["item_classification", "product_description"]
    )


def has_plug() -> Column:
    """Return a predicate that matches products labelled as having an electrical plug (the minority class)."""
    return F.col("target_label") == 1


def extract_stems(column: str) -> Column:
    """Tokenize and stem a text column. A leading or trailing space in the cleaned text produces an empty stem."""
    return stems(
        text.without(
            F.split(text.clean(text.fill_missing_text(column)), " "),
            text.BASIC_STOP_WORDS,
        )
    )


def product_cleaning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop price outliers, then impute missing values with the column mean or 'Missing'."""
    products = read_valid_products(spark, data_dir)
    imputed = cleaning.fill_nulls(
        fill_missing_categories(products), cleaning.means(products, NUMERIC_COLUMNS)
    )
    JobOutput(spark, output).reports(
        missing_values=profiling.compare_null_counts(products, imputed)
    )
    return imputed


def product_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop products with any missing value, as an alternative to imputation."""
    return cleaning.drop_null_rows(read_table(spark, data_dir, "products"))


def product_value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bin counts for price (before and after outlier removal) and weight to reveal invalid values."""
    measures = [
        Measure("raw_price", F.col("list_price"), 10),
        Measure("price", F.when(_has_valid_price(), F.col("list_price")), 10),
        Measure("weight", F.when(_has_valid_price(), F.col("item_package_weight")), 5),
    ]
    return value_bins(
        read_table(spark, data_dir, "products"), measures, "product_count"
    )


def product_histograms(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute fine-grained histograms of weight and price to show their distributions without price outliers."""
    measures = [Measure(name, F.col(name), bins) for name in NUMERIC_COLUMNS]
    return histogram(read_valid_products(spark, data_dir), measures, "product_count")


def product_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact weight and price statistics by plug label to show whether they separate the classes."""
    return profiling.describe_numeric_columns(
        read_valid_products(spark, data_dir), NUMERIC_COLUMNS, ["target_label"]
    )


def product_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each label and category level to show class imbalance and category skew."""
    frequencies = profiling.compute_value_frequencies(
        read_table(spark, data_dir, "products"), ["target_label", *CATEGORICAL_COLUMNS]
    )
    return frequencies.withColumnsRenamed({"value": "column_value", "rows": "products"})


def product_quartiles_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price and weight quartiles per product group, for profiling a very large catalogue."""
    products = read_table(spark, data_dir, "products").fillna(
        text.MISSING, ["product_group_type"]
    )
    return profiling.approximate_quartiles(
        products, NUMERIC_COLUMNS, ["product_group_type"]
    )


def product_one_hot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns and write the indicator order to ``indicator_names``."""
    products = fill_missing_categories(read_valid_products(spark, data_dir))
    encoder = OneHot.fit(products, CATEGORICAL_COLUMNS)
    JobOutput(spark, output).table("indicator_names", encoder.to_table(spark))
    return products.select(
        "product_id",
        encoder.indicators().alias("indicators"),
        encoder.active_names().alias("active_names"),
    )


def product_text_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, filter and stem product names and descriptions for bag-of-words features."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "products"), "product_id"
    ).select(
        "product_id",
        F.array_join(extract_stems("item_name"), " ").alias("name_prepared"),
        F.array_join(extract_stems("product_description"), " ").alias(
            "description_prepared"
        ),
    )


def product_three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split products into exact 80/10/10 train, validation and test sets, and count the positives in each."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "target_label"
    )
    split_assignments = sampling.train_validation_test_split(products, "product_id")
    return with_group_totals(
        split_assignments,
        ["split"],
        split_size=F.count("*"),
        split_plugs=F.count_if(has_plug()),
    )


def product_upsampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes by resampling the plug class with replacement to the size of the rest, then shuffle rows."""
    products = read_table(spark, data_dir, "products").select(
        "product_id", "target_label"
    )
    balanced = sampling.upsample(products, "product_id", has_plug())
    return sampling.shuffle_rows(balanced, ["product_id", "draw_no"], "row_no").select(
        "row_no", *products.columns
    )


def product_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the catalogue as a new snapshot of ``products_csv`` and read it back unchanged.

    A snapshot supersedes the previous one only once it is fully written. Files from earlier snapshots are retained.
    """
    products = read_table(spark, data_dir, "products")
    store = SnapshotStore(
        spark, JobOutput(spark, output).path("products_csv"), schemas={}
    )
    snapshot = store.publish_files(
        store.latest().version + 1, lambda folder: write_csv(products, folder)
    )
    return read_exported_csv(spark, snapshot.folder, products.schema)


def load_product_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Load a directory of product CSV files with inconsistent null markers, and report null counts.

    A field that exactly matches a marker, quoted or not, is stored as null in ``products``. ``product_id`` is exempt.
    """
    job_output = JobOutput(spark, output)
    parsed = read_marked_csv(
        spark, data_dir, SCHEMAS["products"], null_markers, verbatim=["product_id"]
    )
    products = job_output.table("products", parsed)
    job_output.reports(missing_values=profiling.count_nulls(products))
    return products


JOBS = (
    product_cleaning,
    product_complete_rows,
    product_value_bins,
    product_histograms,
    product_numeric_summary,
    product_value_shares,
    product_quartiles_approximate,
    product_one_hot,
    product_text_preparation,
    product_three_way_split,
    product_upsampling,
    product_csv_round_trip,
    load_product_export,
)
