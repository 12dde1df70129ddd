"""Item-based collaborative filtering: recommend popular titles by their rating correlation with a seed title."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.scalars import COMPARISON_DECIMALS
from marlstone.operators.item_correlation import item_correlations, unseen_item_scores
from marlstone.operators.joins import lookup_join
from marlstone.operators.ordering import top_per_group, with_row_number
from marlstone.plans.ratings.summaries import (
    POPULAR_RATING_COUNT_THRESHOLD,
    summarize_titles,
)
from marlstone.sources.delimited import read_csv, read_tsv
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import SCHEMAS, read_table
from marlstone.workspace import materialize, store

DEFAULT_SEEDS = 2


class Recommender:
    """Item-based recommender over the catalogue of rated titles. A user's repeated ratings of a title are averaged."""

    def __init__(self, ratings: DataFrame, titles: DataFrame):
        self.ratings = ratings.filter(F.col("rating").isNotNull())
        self.titles = titles
        # Use integer surrogate keys, assigned in title order, to reduce shuffle size.
        self.catalogue = with_row_number(
            summarize_titles(self.ratings, titles).drop("mean_rating"),
            ["title"],
            "item",
        )

    def most_rated(self, count: int) -> list[str]:
        """Return the ``count`` titles with the most ratings."""
        return [
            row.title
            for row in self.catalogue.orderBy(F.desc("rating_count"), "title").take(
                count
            )
        ]

    def _values(self, seed_titles: Sequence[str] | None) -> DataFrame:
        eligible_titles = self.catalogue.select(
            "title",
            "item",
            (
                F.lit(True)
                if seed_titles is None
                else F.col("title").isin(list(seed_titles))
            ).alias("is_seed"),
            (F.col("rating_count") > POPULAR_RATING_COUNT_THRESHOLD).alias(
                "is_candidate"
            ),
        ).filter(F.col("is_seed") | F.col("is_candidate"))
        return (
            lookup_join(
                self.ratings,
                materialize(self.titles.join(eligible_titles, "title").drop("title")),
                ["item_id"],
                "inner",
            )
            .groupBy(F.col("user_id").alias("user"), "item", "is_seed", "is_candidate")
            .agg(F.avg("rating").alias("value"))
        )

    def recommend(self, seed_titles: Sequence[str] | None, count: int) -> DataFrame:
        """Recommend up to ``count`` titles per seed, which may include the seed. ``None`` uses all titles as seeds."""
        top_items = _get_top_correlated_items(self._values(seed_titles), count)
        seed_lookup = self.catalogue.select(
            F.col("item").alias("seed"), F.col("title").alias("seed_title")
        )
        return (
            top_items.join(seed_lookup, "seed")
            .join(self.catalogue, "item")
            .select(
                "seed_title",
                "place",
                "title",
                "correlation",
                "shared_users",
                "rating_count",
            )
        )

    def recommend_unseen(self, links_per_title: int, count: int) -> DataFrame:
        """Recommend up to ``count`` unrated titles per user, using each rated title's top positive correlations."""
        user_ratings = store(self._values(None))
        similar_items = _get_top_correlated_items(user_ratings, links_per_title).filter(
            F.col("correlation") > 0
        )
        sort_order = [F.round("score", COMPARISON_DECIMALS).desc(), "item"]
        top_items = top_per_group(
            unseen_item_scores(user_ratings, similar_items), ["user"], sort_order, count
        )
        recommendations = lookup_join(
            top_items,
            self.catalogue.select("item", "title"),
            ["item"],
            "inner",
            costly_rows=True,
        )
        return recommendations.select(
            F.col("user").alias("user_id"),
            "place",
            "title",
            F.col("score").cast("double"),
            "links",
        )


def _get_top_correlated_items(user_ratings: DataFrame, count: int) -> DataFrame:
    return top_per_group(
        item_correlations(user_ratings),
        ["seed"],
        [F.desc("correlation"), "item"],
        count,
    )


def similar_title_recommendations(
    spark: SparkSession,
    data_dir: str,
    seed_titles: Sequence[str] = (),
    count: int = 5,
    ratings_tsv: str | None = None,
    titles_csv: str | None = None,
) -> DataFrame:
    """Return the popular titles most correlated with each seed. Seeds default to the two most-rated titles.

    Optionally read ratings from headerless TSV files and titles from CSV files with a header.
    """
    recommender = Recommender(
        (
            read_tsv(spark, ratings_tsv, SCHEMAS["ratings"])
            if ratings_tsv
            else read_table(spark, data_dir, "ratings")
        ),
        (
            read_csv(spark, titles_csv, SCHEMAS["titles"])
            if titles_csv
            else read_table(spark, data_dir, "titles")
        ),
    )
    return recommender.recommend(
        seed_titles or recommender.most_rated(DEFAULT_SEEDS), count
    ).drop("shared_users")


def all_title_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the most correlated popular titles for every title in the catalogue."""
    recommender = Recommender(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles")
    )
    return recommender.recommend(None, count)


def user_unseen_title_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int = 5,
    links_per_title: int = 5,
) -> DataFrame:
    """Write the top-scoring popular titles that each user has not rated to ``recommendations``.

    A title's neighbours are its ``links_per_title`` most correlated titles. A candidate's score is the sum of
    correlation times the user's mean rating, over all titles they rated that have the candidate as a neighbour.
    """
    recommender = Recommender(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "titles")
    )
    return JobOutput(spark, output).table(
        "recommendations", recommender.recommend_unseen(links_per_title, count)
    )


JOBS = (
    similar_title_recommendations,
    all_title_recommendations,
    user_unseen_title_recommendations,
)
