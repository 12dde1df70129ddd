"""Brute-force reference implementations used to verify job results."""

import re
import string
from collections import Counter

import numpy as np
import pandas as pd

from marlstone.functions.stemming import stem_word
from marlstone.functions.text import BASIC_STOP_WORDS
from marlstone.sources.tables import TERM_COUNT


def read(data_dir, name: str) -> pd.DataFrame:
    """Read an input table into pandas."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_report(output_dir, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{output_dir}/reports/{name}")


def read_submission(output_dir) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, (output_dir / "submission").glob("*.csv")))


def build_term_matrix(documents: pd.DataFrame) -> np.ndarray:
    matrix = np.zeros((len(documents), TERM_COUNT))
    for row, terms in zip(matrix, documents.terms):
        for term in terms:
            row[term["term_id"]] = term["weight"]
    return matrix


def nearest(query, points: np.ndarray, keys, k: int) -> list[int]:
    """Return the indices of the ``k`` nearest points by rounded squared distance, breaking ties by key."""
    distances = np.square(points - np.asarray(query)).sum(axis=1).round(9)
    return [index for *_, index in sorted(zip(distances, keys, range(len(points))))[:k]]


def roc_area(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        np.mean(np.sign(scores[labels == 1, None] - scores[labels == 0]) + 1) / 2
    )


def clean(text: str) -> str:
    without_tags = re.sub(r"<[^>\n]*>", "", text.lower().strip())
    return re.sub(
        r"\s+",
        " ",
        "".join(" " if c in string.punctuation else c for c in without_tags),
    )


def product_stems(text: str | None) -> str:
    tokens = clean("Missing" if text is None else text).split(" ")
    return " ".join(
        stem_word(token) for token in tokens if token not in BASIC_STOP_WORDS
    )


def reference_review_stems(data_dir, texts) -> list[list[str]]:
    lexicon = read(data_dir, "lexicon")
    stop_words = set(lexicon.word[lexicon.is_stop & ~lexicon.is_negation])
    tokenized = (
        re.findall(
            r"\w+", re.sub("<[^>]*>", "", ("Missing" if t is None else t).lower())
        )
        for t in texts
    )
    return [
        [
            stem_word(t)
            for t in tokens
            if len(t) > 2 and not t.isnumeric() and t not in stop_words
        ]
        for tokens in tokenized
    ]


def reference_review_features(
    data_dir, reviews: pd.DataFrame, is_train, numbers=("rating", "review_time")
):
    """Return the vocabulary and a matrix of binary stem indicators and min-max scaled numeric features."""
    stem_sets = [
        set(stems) for stems in reference_review_stems(data_dir, reviews.review_text)
    ]
    doc_freq = Counter(
        stem
        for stems, in_train in zip(stem_sets, is_train)
        if in_train
        for stem in stems
    )
    vocabulary = sorted(sorted(doc_freq, key=lambda stem: (-doc_freq[stem], stem))[:50])
    indicators = np.array(
        [[stem in stems for stem in vocabulary] for stems in stem_sets], float
    )
    values = reviews[list(numbers)].to_numpy(float)
    train_values = values[np.asarray(is_train)]
    return vocabulary, np.hstack(
        [indicators, (values - train_values.min(axis=0)) / np.ptp(train_values, axis=0)]
    )


def elastic_net(
    x: np.ndarray, y: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by coordinate descent, minimizing ``MSE / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2``."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(x)
    xy_cov = centred.T @ y / len(x)
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        for i in range(len(weights)):
            residual_cov = xy_cov[i] - gram[i] @ weights + gram[i, i] * weights[i]
            weights[i] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1, 0)
                / (gram[i, i] + l2)
            )
    return weights, y.mean() - x.mean(axis=0) @ weights


def reference_balanced_logistic(
    x: np.ndarray, y: np.ndarray, inverse_reg: float, x_test: np.ndarray
) -> np.ndarray:
    """Fit class-balanced logistic regression with Newton's method and return probabilities for ``x_test``."""
    design = np.hstack([x, np.ones((len(x), 1))])
    sample_weight = inverse_reg * 0.5 / np.where(y == 1, y.mean(), 1 - y.mean())
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    coef = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coef))
        hessian = (design.T * sample_weight * p * (1 - p)) @ design + penalty
        coef -= np.linalg.solve(
            hessian, design.T @ (sample_weight * (p - y)) + penalty @ coef
        )
    return 1 / (1 + np.exp(-x_test @ coef[:-1] - coef[-1]))
