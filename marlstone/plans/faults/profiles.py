"""Fault table profiling. Unless a job states otherwise, data is not cleaned and strings are compared exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marlstone.functions import text
from marlstone.operators import cleaning, profiling
from marlstone.operators.ordering import top_per_group
from marlstone.operators.reshaping import get_columns_by_type
from marlstone.plans.faults.features import (
    CODE_COLUMNS,
    NUMERIC_FEATURES,
    FaultFeatures,
    is_accepted,
    parse_reports,
)
from marlstone.sources.tables import read_table

NUMERIC_COLUMNS = ("msn", "frame_from", "cross_from", "cross_to")
CATEGORICAL_COLUMNS = (
    "status",
    "product_type",
    "factory_code",
    "category",
    "side",
    *CODE_COLUMNS,
)
DESCRIPTION_COLUMNS = ("fault_code_description", "cause_code_description")


def _explode_scopes(accepted: Column) -> Column:
    """Explode each fault into two scopes: 'all', and either 'accepted' or 'reworked'."""
    return F.explode(
        F.array(F.lit("all"), F.when(accepted, "accepted").otherwise("reworked"))
    )


def _read_faults_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "faults").withColumn(
        "scope", _explode_scopes(is_accepted())
    )


def fault_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, missing values and distinct values of each column."""
    return profiling.profile_columns(read_table(spark, data_dir, "faults"))


def fault_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each value in every string column."""
    faults = read_table(spark, data_dir, "faults")
    frequencies = profiling.compute_value_frequencies(
        faults, get_columns_by_type(faults, StringType)
    )
    return frequencies.withColumnsRenamed({"value": "column_value", "rows": "faults"})


def fault_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the numeric columns, overall and by disposition."""
    return profiling.describe_numeric_columns(
        _read_faults_by_scope(spark, data_dir), NUMERIC_COLUMNS, ["scope"]
    )


def fault_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the engineered numeric features by outcome to show which ones separate the classes."""
    features = FaultFeatures(read_table(spark, data_dir, "faults"))
    return profiling.describe_numeric_columns(
        features.table(), NUMERIC_FEATURES, ["accepted"]
    )


def fault_position_by_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact frame and cross midpoint statistics, overall and by disposition, to show which is predictive.

    Missing values are imputed over the whole table, so imputation cannot introduce differences between dispositions.
    """
    faults = FaultFeatures(read_table(spark, data_dir, "faults")).rows
    scoped = faults.withColumn("scope", _explode_scopes(F.col("accepted") == 1))
    summary = profiling.describe_numeric_columns(
        scoped, ["frame_avg", "cross_avg"], ["scope"]
    )
    return summary.withColumnRenamed("column_name", "feature").drop("commonest")


def fault_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and reworked faults per calendar month to show seasonality in volume or outcome.

    As in the feature table, a fault without a parseable date is imputed with the median month, which may end in .5,
    and is counted in ``filled``. The result is empty if no date can be parsed.
    """
    parsed = parse_reports(read_table(spark, data_dir, "faults"))
    flagged = parsed.withColumn("is_filled", F.col("created_month").isNull())
    imputed = cleaning.fill_nulls(
        flagged, cleaning.compute_medians(parsed, ["created_month"])
    ).filter("created_month is not null")
    return imputed.groupBy("created_month").agg(
        F.count("*").alias("faults"),
        F.count_if("is_filled").alias("filled"),
        F.count_if(F.col("accepted") == 1).alias("accepted"),
        F.count_if(F.col("accepted") == 0).alias("reworked"),
    )


def fault_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, cardinality and mode of each categorical column, overall and by disposition."""
    return profiling.describe_categorical_columns(
        _read_faults_by_scope(spark, data_dir), CATEGORICAL_COLUMNS, ["scope"]
    )


def fault_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and the outcome to identify redundant features."""
    variables = {name: F.col(name) for name in NUMERIC_COLUMNS} | {
        "accepted": is_accepted()
    }
    return profiling.correlation_matrix(
        read_table(spark, data_dir, "faults"), variables
    )


def fault_description_words(
    spark: SparkSession, data_dir: str, count: int = 900
) -> DataFrame:
    """Return the most frequent words per description column, excluding stop words, e.g. for a word cloud."""
    stop_words = read_table(spark, data_dir, "lexicon").filter("is_stop").select("word")
    # Descriptions contain many duplicates, so tokenize each distinct value only once.
    word_counts = (
        profiling.value_counts(
            read_table(spark, data_dir, "faults"), DESCRIPTION_COLUMNS
        )
        .withColumn("word", F.explode(text.words(F.lower("value"), shortest=2)))
        .groupBy("column_name", "word")
        .agg(F.sum("rows").alias("occurrences"))
        .join(stop_words, "word", "left_anti")
    )
    ranked = top_per_group(
        word_counts, ["column_name"], [F.desc("occurrences"), "word"], count
    )
    return ranked.select("column_name", "place", "word", "occurrences")


JOBS = (
    fault_column_profile,
    fault_value_shares,
    fault_numeric_summary,
    fault_feature_summary,
    fault_position_by_disposition,
    fault_monthly_counts,
    fault_category_summary,
    fault_correlations,
    fault_description_words,
)
