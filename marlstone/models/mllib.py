"""MLlib estimators, set up to minimize plainly stated objectives on unscaled features.

Rows have a ``features`` array or vector and a ``label``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marlstone.functions.arrays import evaluate_once
from marlstone.functions.randomness import random_key
from marlstone.functions.scalars import predicted_class
from marlstone.workspace import materialize

# Every iteration of a fit is a job, so partitions are few and full, yet small enough to cache.
MIN_PARTITION_ROWS = 2_000
MAX_PARTITION_ROWS = 500_000
TARGET_PARTITIONS = 8

SEED = 0

# A step limit that no solver reaches, so that each stops at its tolerance.
UNLIMITED_ITERATIONS = 2**31 - 1


def sparse_vector(terms: Column | str, width: int) -> Column:
    """Sparse terms, in ascending order, as an MLlib vector. JSON is the one way to make it without leaving the JVM."""

    def fields(own: Column) -> Column:
        vector = {
            "type": F.lit(0),
            "size": F.lit(width),
            "indices": own["term_id"],
            "values": own["weight"],
        }
        return F.struct(
            F.struct(*(value.alias(name) for name, value in vector.items())).alias(
                "vector"
            )
        )

    return F.from_json(
        F.to_json(evaluate_once(terms, fields)), StructType().add("vector", VectorUDT())
    )["vector"]


def with_vectors(rows: DataFrame) -> DataFrame:
    """The rows with dense ``features`` arrays turned into MLlib vectors."""
    given = rows.schema["features"].dataType
    is_dense = isinstance(given, ArrayType) and not isinstance(
        given.elementType, StructType
    )
    return (
        rows.withColumn("features", array_to_vector("features")) if is_dense else rows
    )


@dataclass(frozen=True)
class TrainingFrame:
    """Stored training rows in a fixed layout, with the label statistics that penalties depend on.

    MLlib samples by partition and position. Laying rows out by key makes its fits repeatable.
    """

    rows: DataFrame
    count: int
    label_mean: float
    label_deviation: float

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str | Sequence[str],
        label: str,
        kept: Sequence[str] = (),
        partition_rows: int = MIN_PARTITION_ROWS,
    ) -> "TrainingFrame":
        """``rows`` is read twice. Fewer ``partition_rows`` suit a model that has much to compute for each row."""
        count, mean, deviation = rows.agg(
            F.count("*"), F.avg(label), F.stddev_pop(label)
        ).first()
        if not count:
            raise ValueError("There are no training rows.")
        keys = [key] if isinstance(key, str) else key
        partitions = max(
            min(count // partition_rows, TARGET_PARTITIONS),
            math.ceil(count / MAX_PARTITION_ROWS),
        )
        laid_out = rows.repartition(
            partitions, random_key("layout", *keys)
        ).sortWithinPartitions(*keys)
        examples = with_vectors(laid_out).select(
            "features", F.col(label).cast("double").alias("label"), *kept
        )
        return cls(materialize(examples), count, mean, deviation)

    @cached_property
    def width(self) -> int:
        """The number of features."""
        return self.rows.first().features.size

    @cached_property
    def dense_values(self) -> int:
        """The number of values in all feature vectors if these are dense, else 0."""
        first = self.rows.first().features
        return self.count * first.size if isinstance(first, DenseVector) else 0

    def expanded(self, features: Column) -> "TrainingFrame":
        """The same layout with other ``features``. Wide ones that are derived here never pass through a shuffle."""
        return replace(
            self,
            rows=materialize(with_vectors(self.rows.withColumn("features", features))),
        )

    def class_sizes(self) -> dict[int, int]:
        """The number of rows of each class that occurs."""
        return dict(self.rows.groupBy(F.col("label").cast("int")).count().collect())


@dataclass(frozen=True)
class Penalty:
    """The objective ``(S + ridge * B) / 2n + l1 * A + l2 * B / 2``.

    S sums the squared errors of the n rows, A the absolute weights and B the squared weights.
    """

    ridge: float = 0.0
    l1: float = 0.0
    l2: float = 0.0

    @classmethod
    def elastic_net(cls, strength: float, l1_share: float) -> "Penalty":
        return cls(l1=strength * l1_share, l2=strength * (1 - l1_share))


def fit_linear(training: TrainingFrame, penalty: Penalty) -> LinearRegressionModel:
    """Penalized least squares with a free intercept, from the normal equations: one pass over the rows."""
    # MLlib divides its squared penalty by the deviation of the label.
    l2 = (penalty.l2 + penalty.ridge / training.count) * training.label_deviation
    strength = penalty.l1 + l2
    return LinearRegression(
        regParam=strength,
        elasticNetParam=penalty.l1 / strength if strength else 0.0,
        standardization=False,
        solver="normal",
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-12,
    ).fit(training.rows)


def fit_logistic(
    training: TrainingFrame, strength: float, balanced: bool = False
) -> LogisticRegressionModel:
    """Minimize ``strength * sum(log loss) + B / 2``; if ``balanced``, both classes weigh the same in total."""
    class_share = F.when(F.col("label") == 1, training.label_mean).otherwise(
        1 - training.label_mean
    )
    return LogisticRegression(
        family="binomial",
        regParam=1 / (strength * training.count),
        weightCol="weight",
        standardization=False,
        maxIter=UNLIMITED_ITERATIONS,
        tol=1e-8,
    ).fit(
        training.rows.withColumn(
            "weight", 0.5 / class_share if balanced else F.lit(1.0)
        )
    )


def with_prediction(
    rows: DataFrame, model: Model, name: str = "predicted"
) -> DataFrame:
    """Add a regression model's estimate."""
    return model.transform(with_vectors(rows)).withColumnRenamed("prediction", name)


def with_probability(
    rows: DataFrame, model: Model, name: str = "probability"
) -> DataFrame:
    """Add a binary classifier's probability of class 1."""
    scored = model.transform(
        with_vectors(rows), {model.probabilityCol: "_probabilities"}
    )
    of_class_one = F.coalesce(F.get(vector_to_array("_probabilities"), 1), F.lit(0.0))
    return scored.select(*rows.columns, of_class_one.alias(name))


def with_predicted_class(rows: DataFrame, model: Model) -> DataFrame:
    """Add a binary classifier's ``probability`` and the ``predicted`` class, in place of the features."""
    return (
        with_probability(rows, model)
        .withColumn("predicted", predicted_class())
        .drop("features")
    )
