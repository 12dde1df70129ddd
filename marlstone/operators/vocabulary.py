"""Vocabulary fitting and text vectorization: term weights, token ids and document encodings.

Documents are rows with a key and an array of ``tokens``. A size-limited vocabulary is embedded in the query plan
as an array literal. An unbounded one grows with the corpus, so it is kept as a DataFrame and joined.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.arrays import (
    array_literal,
    evaluate_once,
    sparse_entry,
    sparse_squared_norm,
    vector_sum,
)
from marlstone.operators.joins import lookup_join, lookup_join_wide
from marlstone.operators.ordering import with_row_number
from marlstone.workspace import materialize, get_shuffle_partitions

# Out-of-vocabulary token that replaces all rare tokens. Its id is also used to pad short sequences.
UNKNOWN_TOKEN = "<unk>"
UNKNOWN_ID = 0


def count_tokens(documents: DataFrame, tokens: Column | str = "tokens") -> DataFrame:
    """Count the ``occurrences`` of each ``token``."""
    # With a plain explode, the optimizer infers a non-empty array filter that tokenizes every text a second time.
    exploded = documents.select(F.explode_outer(tokens).alias("token"))
    return (
        exploded.groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("token").isNotNull())
    )


@dataclass(frozen=True)
class TopTerms:
    """A size-limited vocabulary, sorted by code point."""

    terms: list[str]

    @classmethod
    def most_frequent(
        cls, documents: DataFrame, tokens: Column | str, vocab_size: int
    ) -> "TopTerms":
        """Select the top terms by corpus frequency, breaking ties by code point order."""
        ranked = count_tokens(documents, tokens).orderBy(F.desc("occurrences"), "token")
        return cls(sorted(row.token for row in ranked.take(vocab_size)))

    @classmethod
    def most_widespread(
        cls, documents: DataFrame, tokens: Column | str, vocab_size: int
    ) -> "TopTerms":
        """Select the top terms by document frequency, breaking ties by code point order."""
        return cls.most_frequent(documents, F.array_distinct(tokens), vocab_size)

    def _terms(self) -> Column:
        return array_literal(self.terms, "array<string>")

    def present(self, tokens: Column | str) -> Column:
        """Return the vocabulary terms present in a document, in vocabulary order."""
        return F.array_intersect(self._terms(), tokens)

    def flags(self, tokens: str) -> Column:
        """Return a dense multi-hot vector of the vocabulary terms present in a document."""
        return evaluate_once(
            tokens,
            lambda doc_tokens: F.transform(
                self._terms(), lambda t: F.array_contains(doc_tokens, t).cast("double")
            ),
        )

    def _index(self, term: Column) -> Column:
        return (F.array_position(self._terms(), term) - 1).cast("int")

    def sparse_flags(self, tokens: str, first_term_id: int = 0) -> Column:
        """Return a sparse multi-hot vector, with term ids starting at ``first_term_id``."""
        return F.transform(
            self.present(tokens),
            lambda term: sparse_entry(first_term_id + self._index(term), F.lit(1)),
        )

    def counts(self, tokens: str, binary: bool = False) -> Column:
        """Return an array of ``(term, term_index, amount)`` for the vocabulary terms present in a document."""

        def build_entry(doc_tokens: Column, term: Column) -> Column:
            term_count = (
                F.lit(1)
                if binary
                else F.size(doc_tokens) - F.size(F.array_remove(doc_tokens, term))
            ).cast("long")
            return F.struct(
                term.alias("term"),
                self._index(term).alias("term_index"),
                term_count.alias("amount"),
            )

        return evaluate_once(
            tokens,
            lambda doc_tokens: F.transform(
                self.present(doc_tokens), lambda term: build_entry(doc_tokens, term)
            ),
        )


def fit_idf(documents: DataFrame) -> DataFrame:
    """Compute the smoothed ``idf`` of each ``term`` and assign a ``term_index`` in code point order."""
    idf = F.log((documents.count() + 1) / (F.col("occurrences") + 1)) + 1
    doc_frequencies = count_tokens(documents, F.array_distinct("tokens"))
    weights = doc_frequencies.select(F.col("token").alias("term"), idf.alias("idf"))
    return with_row_number(weights, ["term"], "term_index", first=0)


def _count_terms(documents: DataFrame, key: str) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` per document. An empty document yields one row with a null term."""
    terms = documents.repartition(
        get_shuffle_partitions(documents.sparkSession), key
    ).select(key, F.explode_outer("tokens"))
    return terms.groupBy(key, F.col("col").alias("term")).agg(
        F.count("col").alias("occurrences")
    )


def compute_tfidf(documents: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and L2-normalized ``tf`` and ``tfidf`` per document and vocabulary term.

    Documents are shuffled once, before exploding. Counting and normalization both reuse that partitioning.
    """
    counts = _count_terms(documents, key)

    def l2_normalize(weight: Column) -> Column:
        return weight / F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))

    return lookup_join(counts, vocabulary, ["term"], "inner", costly_rows=True).select(
        key,
        "term",
        "term_index",
        "occurrences",
        "idf",
        l2_normalize(F.col("occurrences")).alias("tf"),
        l2_normalize(F.col("occurrences") * F.col("idf")).alias("tfidf"),
    )


def encode_terms(documents: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Encode documents as sparse vectors: ascending ``term_indexes``, ``occurrences`` and L2-normalized ``tfidf``.

    ``unknown_terms`` counts out-of-vocabulary tokens. A document with no in-vocabulary tokens gets empty arrays.
    """
    is_known = F.col("idf").isNotNull()
    weight = (F.col("occurrences") * F.col("idf")).alias("weight")
    terms = lookup_join(
        _count_terms(documents, key), vocabulary, ["term"], costly_rows=True
    )
    encoded = terms.groupBy(key).agg(
        F.sort_array(
            F.collect_list(
                F.when(is_known, F.struct("term_index", "occurrences", weight))
            )
        ).alias("known"),
        F.sum(F.when(is_known, 0).otherwise(F.col("occurrences"))).alias(
            "unknown_terms"
        ),
    )
    tfidf = evaluate_once(
        F.sqrt(sparse_squared_norm("known")),
        lambda norm: F.transform("known.weight", lambda x: x / norm),
    )
    array_columns = (
        F.col("known.term_index").alias("term_indexes"),
        "known.occurrences",
        tfidf.alias("tfidf"),
    )
    return encoded.select(key, *array_columns, "unknown_terms")


def fit_token_ids(documents: DataFrame, min_count: int) -> DataFrame:
    """Assign each frequent token a ``token_id`` from 1, by descending frequency. All rare tokens share id 0."""
    counts = materialize(count_tokens(documents))
    is_frequent = F.col("occurrences") >= min_count
    unknown = counts.filter(~is_frequent).agg(
        F.lit(UNKNOWN_ID).cast("long").alias("token_id"),
        F.lit(UNKNOWN_TOKEN).alias("token"),
        F.zeroifnull(F.sum("occurrences")).alias("occurrences"),
    )
    return unknown.unionByName(
        with_row_number(
            counts.filter(is_frequent), [F.desc("occurrences"), "token"], "token_id"
        )
    )


def map_tokens(
    documents: DataFrame, lookup: DataFrame, replacement: Column
) -> DataFrame:
    """Replace each element of ``tokens`` with an expression over ``token`` and its columns in the lookup table.

    Token order and duplicates are preserved. The other columns of ``documents`` must form a unique key and are kept.
    """
    key_columns = [name for name in documents.columns if name != "tokens"]
    tokens = documents.select(
        *key_columns, F.posexplode_outer("tokens").alias("position", "token")
    )
    indexed_value = F.when(
        F.col("position").isNotNull(), F.struct("position", replacement.alias("value"))
    )
    return (
        lookup_join(tokens, lookup, ["token"], costly_rows=True)
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_list(indexed_value))["value"].alias("tokens"))
    )


def encode_sequences(
    documents: DataFrame, key: str, token_ids: DataFrame, length: int
) -> DataFrame:
    """Return each document's ``token_count`` and its ``token_ids``, truncated or padded to exactly ``length``."""
    truncated = documents.select(
        key,
        F.size("tokens").alias("token_count"),
        F.slice("tokens", 1, length).alias("tokens"),
    )
    token_id = F.coalesce(F.col("token_id").cast("int"), F.lit(UNKNOWN_ID))
    encoded = map_tokens(truncated, token_ids.select("token", "token_id"), token_id)
    padding = F.array_repeat(F.lit(UNKNOWN_ID), length - F.size("tokens"))
    return encoded.select(
        key, "token_count", F.concat("tokens", padding).alias("token_ids")
    )


def pool_embeddings(
    documents: DataFrame, embeddings: DataFrame, dimensions: int
) -> DataFrame:
    """Replace ``tokens`` with their mean embedding, ``pooled``. A token without an embedding counts as a zero vector.

    ``embeddings`` has ``token`` and ``embedding`` columns. The other columns of ``documents`` must form a unique
    key and are kept.
    """
    key_columns = [name for name in documents.columns if name != "tokens"]
    tokens = documents.select(*key_columns, F.explode_outer("tokens").alias("token"))
    return (
        lookup_join_wide(tokens, embeddings, "token", dimensions)
        .groupBy(*key_columns)
        .agg(
            F.count("token").cast("int").alias("used_tokens"),
            F.count("embedding").cast("int").alias("known_tokens"),
            vector_sum("embedding", dimensions).alias("pooled"),
        )
        .withColumn(
            "pooled",
            F.transform(
                "pooled",
                lambda x: F.coalesce(F.try_divide(x, "used_tokens"), F.lit(0.0)),
            ),
        )
    )
