"""Review model features: binary indicators for the top stems by document frequency, then scaled numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.operators.cleaning import drop_null_rows
from marlstone.operators.encoding import Scaler
from marlstone.operators.vocabulary import TopTerms
from marlstone.plans.reviews.texts import read_reviews, read_stop_words, review_stems
from marlstone.sources.outputs import JobOutput
from marlstone.workspace import create_literal_df, materialize

STEM_FEATURES = 50
NUMERIC_FEATURES = ("rating", "review_time")

_STORED_SCHEMA = """
    stop_words array<string>, vocabulary array<string>,
    scaling array<struct<name: string, origin: double, unit: double>>"""


def with_stems(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Replace the text of each review with its distinct ``stems``."""
    return reviews.withColumn("stems", F.array_distinct(review_stems(stop_words))).drop(
        "review_text"
    )


@dataclass(frozen=True)
class ReviewFeatures:
    """Fitted preprocessing state for computing the same features at training and inference time."""

    stop_words: list[str]
    vocabulary: TopTerms
    scaler: Scaler

    @classmethod
    def fit(
        cls, stemmed: DataFrame, stop_words: list[str], numeric_cols: Sequence[str] = ()
    ) -> "ReviewFeatures":
        """Fit the vocabulary and a min-max scaler for ``numeric_cols`` on stemmed training reviews."""
        scaler = Scaler.min_max(stemmed, numeric_cols) if numeric_cols else Scaler({})
        return cls(
            stop_words,
            TopTerms.most_widespread(stemmed, "stems", STEM_FEATURES),
            scaler,
        )

    @property
    def names(self) -> list[str]:
        """Feature names in vector order."""
        return [
            *(f"stem:{stem}" for stem in self.vocabulary.terms),
            *self.scaler.origin_and_unit,
        ]

    def apply(self, reviews: DataFrame) -> DataFrame:
        """Add dense ``features`` and drop out-of-vocabulary ``stems``. Raw reviews are stemmed first."""
        stemmed = (
            reviews
            if "stems" in reviews.columns
            else with_stems(reviews, self.stop_words)
        )
        with_vocab_stems = stemmed.withColumn("stems", self.vocabulary.present("stems"))
        return with_vocab_stems.withColumn(
            "features", F.concat(self.vocabulary.flags("stems"), self.scaler.scaled())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        scaling = [
            (name, *params) for name, params in self.scaler.origin_and_unit.items()
        ]
        create_literal_df(
            spark, [(self.stop_words, self.vocabulary.terms, scaling)], _STORED_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewFeatures":
        stop_words, terms, scaling = (
            spark.read.schema(_STORED_SCHEMA).parquet(path).first()
        )
        return cls(
            stop_words,
            TopTerms(terms),
            Scaler({name: (offset, scale) for name, offset, scale in scaling}),
        )


def read_rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with a non-null rating and review time, including their text and ``log_votes``."""
    reviews = read_reviews(spark, data_dir).select(
        "review_id", "review_text", *NUMERIC_FEATURES, "log_votes"
    )
    return drop_null_rows(reviews, NUMERIC_FEATURES)


def review_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute review features. Preprocessing is fitted on reviews with known votes and saved to ``features`` for scoring."""
    stop_words = read_stop_words(spark, data_dir)
    stemmed = materialize(with_stems(read_rated_reviews(spark, data_dir), stop_words))
    featurizer = ReviewFeatures.fit(
        stemmed.filter(F.col("log_votes").isNotNull()), stop_words, NUMERIC_FEATURES
    )
    featurizer.save(spark, JobOutput(spark, output).path("features"))
    return featurizer.apply(stemmed).select("review_id", "stems", "features")


JOBS = (review_feature_table,)
