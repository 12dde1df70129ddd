"""Review profiling and text preprocessing: tokenization, stemming, lemmatization, TF-IDF and token ID encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions import text
from marlstone.functions.stemming import stems
from marlstone.operators import profiling, vocabulary
from marlstone.operators.ordering import get_head_and_tail
from marlstone.operators.vocabulary import TopTerms
from marlstone.sources.outputs import JobOutput
from marlstone.sources.tables import EMBEDDING_SIZE, read_table
from marlstone.workspace import (
    collect_bounded,
    run_concurrently,
    materialize,
    ensure_min_partitions,
)

# Sequence model limits: maximum tokens per review, and minimum token frequency in the training data.
SEQUENCE_LENGTH = 250
MIN_TOKEN_OCCURRENCES = 5

# Maps a POS tag's first letter to the part of speech used for lemmatization. Other tags default to noun.
POS_BY_TAG_PREFIX = {"J": "adjective", "V": "verb", "R": "adverb"}

MAX_STOP_WORDS = 100_000

LABELS = ("is_positive", "human_tag")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews with enough partitions to parallelize expensive text processing."""
    return ensure_min_partitions(read_table(spark, data_dir, "reviews"), "review_id")


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the lexicon's stop words, excluding negations because they carry meaning in a review."""
    stop_words = (
        read_table(spark, data_dir, "lexicon")
        .filter(F.col("is_stop") & ~F.col("is_negation"))
        .select("word")
    )
    return sorted(
        row.word for row in collect_bounded(stop_words, MAX_STOP_WORDS, "stop words")
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pretrained ``embedding`` for each ``token``."""
    return read_table(spark, data_dir, "word_vectors").withColumnRenamed(
        "word", "token"
    )


def review_stems(stop_words: Sequence[str]) -> Column:
    """Stem the review text after removing markup, numbers, short words and stop words."""
    return stems(
        text.without(
            text.words(text.normalize_text("review_text"), shortest=3), stop_words
        )
    )


def review_tokens() -> Column:
    """Strip markup and tokenize the review text into words and symbols for sequence models."""
    return text.tokenize_words_and_symbols(text.normalize_text("review_text")).alias(
        "tokens"
    )


def review_preview(
    spark: SparkSession, data_dir: str, head: int = 10, tail: int = 5
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` reviews by ID."""
    preview_cols = ["review_id", "review_text", "summary", "rating", "log_votes"]
    return get_head_and_tail(
        read_table(spark, data_dir, "reviews").select(*preview_cols),
        "review_id",
        head,
        tail,
    )


def review_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, missing values and distinct values of each column in the reviews table."""
    return profiling.profile_columns(read_table(spark, data_dir, "reviews"))


def review_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per sentiment and safety label, with each count's share of labelled reviews and of all reviews."""
    frequencies = profiling.compute_value_frequencies(
        read_table(spark, data_dir, "reviews"), LABELS
    )
    frequencies = frequencies.withColumn("value", F.col("value").cast("int"))
    return frequencies.withColumnsRenamed({"value": "label", "rows": "reviews"})


def review_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls per column and the class balance of both labels as a data quality check before modelling."""
    return profiling.audit_labels(read_table(spark, data_dir, "reviews"), LABELS)


def review_text_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, strip markup and punctuation, then remove stop words and stem the remaining words."""
    cleaned = read_reviews(spark, data_dir).select(
        "review_id", text.clean("review_text").alias("cleaned")
    )
    return cleaned.withColumn("words", text.extract_content_words("cleaned")).select(
        *cleaned.columns,
        F.array_join("words", " ").alias("content"),
        F.array_join(stems("words"), " ").alias("stemmed"),
    )


def review_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize review text using each word's most common part of speech."""
    lemma = F.col("lemmas.noun")
    for tag_prefix, part_of_speech in POS_BY_TAG_PREFIX.items():
        lemma = F.when(
            F.col("pos_tag").startswith(tag_prefix), F.col("lemmas")[part_of_speech]
        ).otherwise(lemma)
    lemma_lookup = (
        read_table(spark, data_dir, "lexicon")
        .select(F.col("word").alias("token"), lemma.alias("lemma"))
        .dropna()
    )
    tokenized = read_reviews(spark, data_dir).select(
        "review_id",
        F.col("review_text").isNotNull().alias("has_text"),
        text.extract_content_words(text.clean("review_text")).alias("tokens"),
    )
    lemmatized = vocabulary.map_tokens(
        tokenized, lemma_lookup, F.coalesce("lemma", "token")
    )
    return lemmatized.select(
        "review_id",
        F.when(F.col("has_text"), F.array_join("tokens", " ")).alias("lemmatized"),
    )


def review_text_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem review text for modelling, removing stop words and numbers but keeping negations."""
    stemmed = read_reviews(spark, data_dir).withColumn(
        "stems", review_stems(read_stop_words(spark, data_dir))
    )
    return stemmed.select(
        "review_id",
        F.array_join("stems", " ").alias("prepared"),
        F.size("stems").alias("stem_count"),
    )


def _terms(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return all reviews with raw terms as ``tokens``, and the manually labelled subset used to fit vocabularies."""
    reviews = read_reviews(spark, data_dir).withColumn(
        "tokens", text.terms("review_text")
    )
    return reviews, reviews.filter(F.col("human_tag").isNotNull())


def review_bag_of_words(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Build count and binary vectors for all reviews, using capped vocabularies fitted on the manually labelled ones."""
    reviews, training = _terms(spark, data_dir)
    fit_tasks = [
        lambda: TopTerms.most_frequent(training, "tokens", size),
        lambda: TopTerms.most_widespread(training, "tokens", size),
    ]
    term_freq_vocab, doc_freq_vocab = run_concurrently(spark, fit_tasks)
    variants = F.create_map(
        F.lit("counts"),
        term_freq_vocab.counts("tokens"),
        F.lit("binary"),
        doc_freq_vocab.counts("tokens", binary=True),
    )
    by_variant = reviews.select(
        "review_id", F.explode(variants).alias("variant", "entries")
    )
    return by_variant.select("variant", "review_id", F.inline("entries"))


def review_tfidf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``vocabulary`` on manually labelled reviews, then compute counts, TF and TF-IDF for all reviews."""
    reviews, training = _terms(spark, data_dir)
    idf_vocab = JobOutput(spark, output).table(
        "vocabulary", vocabulary.fit_idf(training)
    )
    return vocabulary.compute_tfidf(reviews, "review_id", idf_vocab)


def review_tfidf_scoring(
    spark: SparkSession, data_dir: str, vocabulary_folder: str
) -> DataFrame:
    """Compute counts, TF and TF-IDF using a saved vocabulary without refitting. Out-of-vocabulary terms are skipped."""
    return vocabulary.compute_tfidf(
        _terms(spark, data_dir)[0], "review_id", spark.read.parquet(vocabulary_folder)
    )


def review_text_encoding(
    spark: SparkSession,
    data_dir: str,
    vocabulary_folder: str,
    texts: str | None = None,
    key: str = "review_id",
    column: str = "summary",
) -> DataFrame:
    """Encode each review's summary as a sparse TF-IDF vector using only a saved vocabulary.

    ``texts`` is an optional path to Parquet files to encode instead, with a unique ``key`` and text in ``column``.
    """
    documents = (
        spark.read.parquet(texts) if texts else read_table(spark, data_dir, "reviews")
    )
    tokenized = documents.select(key, text.terms(column).alias("tokens"))
    return vocabulary.encode_terms(
        tokenized, key, spark.read.parquet(vocabulary_folder)
    )


def review_new_text_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``vocabulary`` on manually labelled review texts, then encode all summaries in a separate step.

    The summaries simulate new text at inference time: they do not affect the vocabulary or its IDF weights.
    """
    job_output = JobOutput(spark, output)
    job_output.table("vocabulary", vocabulary.fit_idf(_terms(spark, data_dir)[1]))
    return review_text_encoding(spark, data_dir, job_output.path("vocabulary"))


def _fit_token_ids(tokenized: DataFrame) -> DataFrame:
    return vocabulary.fit_token_ids(
        tokenized.filter(F.col("is_positive").isNotNull()), MIN_TOKEN_OCCURRENCES
    )


def review_token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tokens from sentiment-labelled reviews by frequency and join pretrained embeddings, defaulting to zeros."""
    zero_vector = F.array_repeat(F.lit(0).cast("float"), EMBEDDING_SIZE)
    embedding = F.coalesce(
        F.when(F.col("token_id") != vocabulary.UNKNOWN_ID, F.col("embedding")),
        zero_vector,
    )
    return (
        _fit_token_ids(
            read_reviews(spark, data_dir).select("is_positive", review_tokens())
        )
        .join(read_embeddings(spark, data_dir), "token", "left")
        .select("token_id", "token", "occurrences", embedding.alias("embedding"))
    )


def review_token_sequences(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode every review as a fixed-length sequence of token IDs for sequence models."""
    tokenized = materialize(
        read_reviews(spark, data_dir).select(
            "review_id", "is_positive", review_tokens()
        )
    )
    return vocabulary.encode_sequences(
        tokenized, "review_id", _fit_token_ids(tokenized), length
    )


def review_pooled_vectors(
    spark: SparkSession, data_dir: str, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Mean-pool the pretrained embeddings of each review's first ``length`` tokens into a dense vector."""
    sequences = read_reviews(spark, data_dir).select(
        "review_id", F.slice(review_tokens(), 1, length).alias("tokens")
    )
    return vocabulary.pool_embeddings(
        sequences, read_embeddings(spark, data_dir), EMBEDDING_SIZE
    )


JOBS = (
    review_preview,
    review_column_profile,
    review_label_balance,
    review_label_audit,
    review_text_cleaning,
    review_lemmas,
    review_text_preparation,
    review_bag_of_words,
    review_tfidf,
    review_tfidf_scoring,
    review_text_encoding,
    review_new_text_encoding,
    review_token_vocabulary,
    review_token_sequences,
    review_pooled_vectors,
)
