"""Word vector jobs. Distances are Euclidean, unnormalized and in double precision. Words are case-sensitive."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal, squared_distance
from marlstone.functions.text import is_alphabetic
from marlstone.models.projection import PrincipalAxes
from marlstone.operators.search.approximate import find_approximate_neighbours
from marlstone.operators.search.dense import find_nearest_to_vectors
from marlstone.sources.tables import EMBEDDING_SIZE, read_table
from marlstone.workspace import create_literal_df

# Number of results to return per query. 'a:b::c' is the analogy "a is to b as c is to ?".
QUERY_TOP_K = {"blue": 50, "man:woman::boy": 4, "short:tall::shortest": 4}

# Every word is compared with the two anchors. Each triple is a word followed by two candidates to compare it with.
ANCHOR_WORDS = ("red", "blue")
WORD_TRIPLES = (("orb", "ball", "hockey"), ("picked", "lifted", "play"))


def _collect_embeddings(
    vectors: DataFrame, words: Sequence[str]
) -> dict[str, np.ndarray]:
    """Collect the embeddings of the given words to the driver, skipping out-of-vocabulary words."""
    return {
        row.word: np.array(row.embedding)
        for row in vectors.filter(F.col("word").isin(list(words))).collect()
    }


def _filter_alphabetic_words(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_alphabetic(F.col("word"))).withColumnRenamed(
        "embedding", "features"
    )


def _parse_query_terms(query: str) -> list[tuple[int, str]]:
    relation, is_analogy, base_word = query.partition("::")
    if not is_analogy:
        return [(1, query)]
    source, target = relation.split(":")
    return [(1, target), (-1, source), (1, base_word)]


def word_nearest_and_analogies(
    spark: SparkSession, data_dir: str, questions: Mapping[str, int] = QUERY_TOP_K
) -> DataFrame:
    """Find the alphabetic words nearest to each query word, or to ``b - a + c`` for an analogy, in a single scan.

    Results can include the query's own words. A query with an out-of-vocabulary word returns no results.
    """
    vectors = read_table(spark, data_dir, "word_vectors")
    query_terms = {query: _parse_query_terms(query) for query in questions}
    embeddings = _collect_embeddings(
        vectors, [word for terms in query_terms.values() for _, word in terms]
    )
    query_vectors = {
        query: sum(sign * embeddings[word] for sign, word in terms)
        for query, terms in query_terms.items()
        if all(word in embeddings for _, word in terms)
    }
    queries = create_literal_df(
        spark,
        (
            (i, query, questions[query], vector)
            for i, (query, vector) in enumerate(query_vectors.items())
        ),
        "target bigint, question string, answers int, vector array<double>",
    )
    matrix = np.reshape(list(query_vectors.values()), (-1, EMBEDDING_SIZE))
    max_k = max(questions.values(), default=1)
    distance = F.sqrt(squared_distance(F.col("vector"), F.col("col.features")))
    return (
        find_nearest_to_vectors(
            _filter_alphabetic_words(vectors), ["word", "features"], matrix, max_k
        )
        .join(queries, "target")
        .select(
            "question",
            "vector",
            F.posexplode(F.slice("matches.point", 1, F.col("answers"))),
        )
        .select(
            "question",
            (F.col("pos") + 1).alias("place"),
            "col.word",
            distance.alias("distance"),
        )
    )


def word_distance_comparison(
    spark: SparkSession,
    data_dir: str,
    anchors: Sequence[str] = ANCHOR_WORDS,
    triples: Sequence[Sequence[str]] = WORD_TRIPLES,
) -> DataFrame:
    """Find the closer of two anchors for every word, and the closer of two candidates for each triple."""
    vectors = read_table(spark, data_dir, "word_vectors")
    queries = [(None, *anchors), *triples]
    embeddings = _collect_embeddings(
        vectors, [choice for _, *choices in queries for choice in choices]
    )
    comparisons = array_literal(
        [
            {
                "subject": word,
                "choices": choices,
                "vectors": [embeddings[choice].tolist() for choice in choices],
            }
            for word, *choices in queries
            if all(choice in embeddings for choice in choices)
        ],
        "array<struct<subject: string, choices: array<string>, vectors: array<array<double>>>>",
    )
    applicable = F.filter(
        comparisons,
        lambda comparison: F.coalesce(
            comparison["subject"] == F.col("word"), F.lit(True)
        ),
    )
    first, second = (
        F.sqrt(squared_distance(F.col("embedding"), F.col("vectors")[i]))
        for i in (0, 1)
    )
    first_is_closer = F.col("first_distance") < F.col("second_distance")
    return (
        vectors.select("word", "embedding", F.inline(applicable))
        .select(
            "word",
            F.col("choices")[0].alias("first_choice"),
            F.col("choices")[1].alias("second_choice"),
            first.alias("first_distance"),
            second.alias("second_distance"),
        )
        .withColumn(
            "closer",
            F.when(first_is_closer, F.col("first_choice")).otherwise(
                F.col("second_choice")
            ),
        )
    )


def word_vector_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all word vectors onto their first two principal components for 2D visualization."""
    vectors = read_table(spark, data_dir, "word_vectors")
    embedding = F.col("embedding")
    return (
        PrincipalAxes.fit(vectors, embedding, EMBEDDING_SIZE, 2)
        .project(vectors, embedding)
        .drop("embedding")
    )


def word_neighbours_approximate(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find approximate nearest neighbours among all alphabetic words, avoiding an all-pairs comparison."""
    return find_approximate_neighbours(
        _filter_alphabetic_words(read_table(spark, data_dir, "word_vectors")),
        "word",
        count,
    )


JOBS = (
    word_nearest_and_analogies,
    word_distance_comparison,
    word_vector_projection,
    word_neighbours_approximate,
)
