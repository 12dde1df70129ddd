"""Train a model on historical faults and score new raw reports with the saved model."""

import json
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.arrays import to_sparse
from marlstone.functions.scalars import predicted_class
from marlstone.models import forests
from marlstone.models.tree_classifier import TreeClassifier
from marlstone.models.trees import TreeGrower
from marlstone.operators import cleaning
from marlstone.operators.encoding import OneHot
from marlstone.operators.sampling import in_split, ordered_split
from marlstone.plans.faults.features import (
    NUMERIC_FEATURES,
    FaultFeatures,
    derive_features,
    parse_reports,
)
from marlstone.plans.faults.models import FOREST_DEPTH, FOREST_TREES
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import read_table
from marlstone.workspace import create_literal_df, materialize, ensure_min_partitions

HISTORY_SHARE = Fraction(4, 5)

_SCORES_SCHEMA = """
    fault_no bigint, created_month double, frame_avg double, cross_avg double, indicators array<string>,
    probability double, predicted int"""


@dataclass(frozen=True)
class Recipe:
    """Fitted preprocessing state: imputation values (``fills``), numeric features (``numbers``), category ``levels``."""

    fills: dict[str, str | float | None]
    numbers: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, history: DataFrame) -> "Recipe":
        """Fit the preprocessing on historical faults, excluding numeric features that are entirely null."""
        features = FaultFeatures(history)
        non_null_counts = features.rows.agg(*map(F.count, NUMERIC_FEATURES)).first()
        numeric_columns = [
            name
            for name, count in zip(NUMERIC_FEATURES, non_null_counts, strict=True)
            if count
        ]
        return cls(features.fills, numeric_columns, features.encoder.levels)

    @property
    def width(self) -> int:
        return len(self.numbers) + len(OneHot(self.levels).names)

    def apply(self, reports: DataFrame) -> DataFrame:
        """Parse and impute reports, adding ``indicators`` and sparse ``features``. Unseen levels set no indicator."""
        preprocessed = derive_features(
            cleaning.fill_nulls(parse_reports(reports), self.fills)
        )
        encoder = OneHot(self.levels)
        numeric_features = to_sparse(F.array(*self.numbers).cast("array<double>"))
        features = F.concat(
            numeric_features, encoder.sparse_indicators(first_term_id=len(self.numbers))
        )
        return preprocessed.withColumns(
            {"indicators": encoder.active_names(), "features": features}
        )


def train_and_save_fault_model(history: DataFrame, model_folder: str) -> None:
    """Fit a preprocessing recipe and a shallow random forest on labelled faults, and save both to a new directory."""
    recipe = Recipe.fit(history)
    examples = materialize(
        recipe.apply(ensure_min_partitions(history, "fault_no")).withColumnRenamed(
            "accepted", "label"
        )
    )
    grower = TreeGrower(
        recipe.width,
        classes=2,
        max_depth=FOREST_DEPTH,
        tried_features=forests.log2(recipe.width),
    )
    TreeClassifier.forest(examples, "fault_no", grower, FOREST_TREES).save(
        f"{model_folder}/forest"
    )
    create_literal_df(
        history.sparkSession, [(json.dumps(vars(recipe)),)], "value string"
    ).write.text(f"{model_folder}/recipe")


def fault_report_scoring(
    spark: SparkSession, data_dir: str, model_folder: str, reports: str | None = None
) -> DataFrame:
    """Predict the probability that each raw fault is acceptable as is, using only the saved model.

    ``reports`` is an optional Parquet path to score instead. Disposition, fault and cause columns are not required.
    """
    recipe = Recipe(
        **json.loads(spark.read.text(f"{model_folder}/recipe").first().value)
    )
    raw_reports = (
        spark.read.parquet(reports)
        if reports
        else read_table(spark, data_dir, "faults")
    )
    scored = TreeClassifier.load(spark, f"{model_folder}/forest").with_probabilities(
        recipe.apply(raw_reports)
    )
    output_columns = [
        "fault_no",
        "created_month",
        "frame_avg",
        "cross_avg",
        "indicators",
    ]
    return scored.select(
        *output_columns,
        F.col("probabilities")[1].alias("probability"),
        predicted_class().alias("predicted"),
    )


def fault_new_report_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a ``model`` on the earliest 80% of faults, then reload it to score all faults in a separate step.

    Later faults do not leak into imputation values, category levels or trees. An empty training set yields no scores.
    """
    faults = read_table(spark, data_dir, "faults")
    job_output = JobOutput(spark, output)
    split_assignments = ordered_split(
        faults.select("fault_no"), "fault_no", HISTORY_SHARE, "new"
    )
    cutoff_fault_no = (
        split_assignments.filter(in_split("train")).agg(F.max("fault_no")).first()[0]
    )
    is_history = F.col("fault_no") <= F.lit(cutoff_fault_no)
    scored = create_literal_df(spark, [], _SCORES_SCHEMA)
    if cutoff_fault_no is not None:
        train_and_save_fault_model(faults.filter(is_history), job_output.path("model"))
        scored = fault_report_scoring(spark, data_dir, job_output.path("model"))
    split = F.when(is_history, "history").otherwise("new").alias("split")
    return job_output.table(
        "predictions", scored.select("fault_no", split, *scored.columns[1:])
    )


JOBS = (fault_report_scoring, fault_new_report_scoring)
