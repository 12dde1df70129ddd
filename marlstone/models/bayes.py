"""Naive Bayes over sparse ``terms``.

Fitting is a single aggregation by class and term, so model size depends only on the number of classes and terms. The
model is embedded as a literal in the scoring expression, which reads only non-zero terms and needs no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal


@dataclass(frozen=True)
class TermStatistics:
    """Document counts per class, and the mean and population variance per term and class, including zeros."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(
        cls, documents: DataFrame, label: str, n_features: int, n_classes: int
    ) -> "TermStatistics":
        entries = documents.select(
            F.col(label).alias("label"),
            F.posexplode_outer("terms").alias("position", "term"),
        )
        term_stats = entries.groupBy("label", "term.term_id").agg(
            # Count each document once via its first entry, which is null if the document has no terms.
            F.count_if(F.zeroifnull("position") == 0).alias("documents"),
            F.count("term.weight").alias("present"),
            F.avg("term.weight").alias("mean"),
            F.var_pop("term.weight").alias("variance"),
        )
        term_stats = term_stats.toArrow()
        class_sizes = np.bincount(
            term_stats["label"].to_numpy(),
            term_stats["documents"].to_numpy(),
            n_classes,
        )
        term_stats = term_stats.drop_null()
        doc_freq, mean, variance = np.zeros((3, n_features, n_classes))
        idx = term_stats["term_id"].to_numpy(), term_stats["label"].to_numpy()
        doc_freq[idx], mean[idx], variance[idx] = (
            term_stats[name].to_numpy() for name in ("present", "mean", "variance")
        )
        doc_fraction = doc_freq / np.maximum(class_sizes, 1)
        return cls(
            class_sizes,
            doc_fraction * mean,
            doc_fraction * (variance + (1 - doc_fraction) * mean**2),
        )

    def overall_variances(self) -> np.ndarray:
        """Return each term's population variance across all classes, treating rounding noise as zero."""
        priors = self.sizes / max(self.sizes.sum(), 1)
        variances = (
            self.variances + (self.means - (self.means @ priors)[:, None]) ** 2
        ) @ priors
        return np.where(variances > 1e-24, variances, 0)


def _class_scores(
    class_sizes: np.ndarray,
    biases: np.ndarray,
    tables: list[np.ndarray],
    score_term: Callable[[Column, Column], Column],
) -> Column:
    """Sum the log prior, bias and scores of all present terms per class. Classes with no documents score null.

    ``score_term`` receives the term's weight and an array of the ``tables`` values for that term and class.
    """
    initial_scores = [
        float(np.log(size / class_sizes.sum()) + bias) if size else None
        for size, bias in zip(class_sizes, biases)
    ]
    parameters = array_literal(
        np.stack(tables, axis=-1).tolist(), "array<array<array<double>>>"
    )

    def add_term(scores: Column, term: Column) -> Column:
        params_by_class = parameters[term["term_id"]]
        return F.zip_with(
            scores,
            params_by_class,
            lambda score, params: score + score_term(term["weight"], params),
        )

    return F.aggregate(
        "terms", array_literal(initial_scores, "array<double>"), add_term
    )


def multinomial_scores(statistics: TermStatistics, smoothing: float) -> Column:
    """Return a document's log score per class, treating weights as counts and applying additive smoothing."""
    class_sizes = statistics.sizes
    counts = statistics.means * class_sizes + smoothing
    return _class_scores(
        class_sizes,
        np.zeros_like(class_sizes),
        [np.log(counts / counts.sum(axis=0))],
        lambda x, params: x * params[0],
    )


def gaussian_scores(statistics: TermStatistics, smoothing: float) -> Column:
    """Return a document's log score per class, adding ``smoothing`` times the largest variance to every variance."""
    class_sizes = statistics.sizes
    means = statistics.means
    variances = statistics.variances + (
        smoothing * statistics.overall_variances().max() or 1.0
    )
    empty_doc_scores = (
        -(np.log(2 * np.pi * variances) + means**2 / variances).sum(axis=0) / 2
    )
    return _class_scores(
        class_sizes,
        empty_doc_scores,
        [means, variances],
        lambda x, params: x * (params[0] - x / 2) / params[1],
    )
