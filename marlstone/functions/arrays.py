"""Vector arithmetic on array columns.

A dense vector is an array of numbers. A sparse vector is an array of ``(term_id, weight)`` structs that
lists the non-zero entries.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, data_type: str) -> Column:
    """Build an array literal of any length or nesting depth, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def evaluate_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer inlines the column into any lambda that references it, and it is re-evaluated for
    every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap the value in a generator so it is evaluated once per row and never inlined into lambdas or filters."""
    return F.explode(F.array(value))


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values for use as a shuffle key, since sorting by full vectors is very slow."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(salt), *values)) for salt in (1, 2))
    )


def total(values: Column) -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two dense vectors."""
    return total(F.zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two dense vectors, computed in double precision."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def cosine_similarity(left: Column, right: Column) -> Column:
    """Return the cosine similarity of two dense vectors, or 0 if either is a zero vector."""
    norm_product = F.sqrt(dot(left, left) * dot(right, right))
    return F.coalesce(F.try_divide(dot(left, right), norm_product), F.lit(0.0))


def l2_normalize(vector: Column) -> Column:
    """Scale a dense vector to unit L2 norm. A zero vector is returned unchanged."""
    l2_norm = F.sqrt(dot(vector, vector))
    return evaluate_once(
        l2_norm,
        lambda norm: F.when(
            norm > 0, F.transform(vector, lambda x: x / norm)
        ).otherwise(vector),
    )


def l1_normalize(values: Column) -> Column:
    """Scale non-negative values to sum to 1. Return null if they are all 0."""
    return evaluate_once(
        total(values),
        lambda norm: F.when(norm > 0, F.transform(values, lambda x: x / norm)),
    )


def softmax(scores: Column) -> Column:
    """Return the softmax of the scores. A null score gets probability 0."""
    exp_scores = evaluate_once(
        F.array_max(scores),
        lambda max_score: F.transform(
            scores, lambda x: F.zeroifnull(F.exp(x - max_score))
        ),
    )
    return evaluate_once(
        exp_scores,
        lambda exps: evaluate_once(
            total(exps), lambda norm: F.transform(exps, lambda x: x / norm)
        ),
    )


def argmax(values: Column | str, decimals: int | None = None) -> Column:
    """Return the zero-based index of the first maximum, optionally after rounding to ``decimals`` places."""
    if decimals is not None:
        values = F.transform(values, lambda value: F.round(value, decimals))
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def one_hot(index: Column, length: Column | int) -> Column:
    """Return a one-hot array of size ``length`` with a 1 at the zero-based ``index``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(length) - 1), lambda i: (i == index).cast("int")
    )


def sparse_entry(term_id: Column, weight: Column) -> Column:
    """Build one ``(term_id, weight)`` entry of a sparse vector."""
    return F.struct(
        term_id.cast("int").alias("term_id"), weight.cast("double").alias("weight")
    )


def to_sparse(vector: Column, first_term_id: int = 0) -> Column:
    """Convert a dense vector to a sparse vector, with term ids starting at ``first_term_id``."""

    def get_nonzero_entries(values: Column) -> Column:
        nonzero_indices = F.filter(
            F.sequence(F.lit(0), F.size(values)), lambda i: F.get(values, i) != 0
        )
        return F.transform(
            nonzero_indices, lambda i: sparse_entry(i + first_term_id, values[i])
        )

    return evaluate_once(vector, get_nonzero_entries)


def binarize(terms: Column | str) -> Column:
    """Set every weight of a sparse vector to 1."""
    return F.transform(terms, lambda term: sparse_entry(term["term_id"], F.lit(1.0)))


def sparse_squared_norm(terms: Column | str) -> Column:
    """Return the squared L2 norm of a sparse vector."""
    return F.aggregate(
        terms, F.lit(0.0), lambda acc, term: acc + term["weight"] * term["weight"]
    )


def vector_sum(column: str, length: int, weight_expr: str = "1") -> Column:
    """Aggregate dense vectors into their element-wise sum, weighting each by the SQL expression ``weight_expr``.

    Using one built-in sum per element preserves code generation and partial aggregation before the shuffle.
    """
    sum_exprs = (
        f"sum(double(`{column}`[{i}]) * ({weight_expr}))" for i in range(length)
    )
    return F.expr(f"array({', '.join(sum_exprs)})")
