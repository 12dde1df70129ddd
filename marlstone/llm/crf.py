"""Loopy belief propagation in a pairwise conditional random field. Arrays have one row per label."""

import itertools
from collections.abc import Sequence

import numpy as np

# A document has converged when none of its log-space messages would change by more than this.
TOLERANCE = 1e-4
# Undamped updates are exact on a tree. Damping applies to documents that have not converged after these iterations.
UNDAMPED_ITERATIONS = 8
DAMPING = 0.5
# Loopy belief propagation may never converge. A document that reaches this limit keeps its current beliefs.
MAX_ITERATIONS = 2000


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def propagate_beliefs(
    scores: np.ndarray,
    edges: Sequence[np.ndarray],
    potentials: np.ndarray,
    doc_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's label marginals and the expected label pair counts for each edge type.

    ``scores`` holds the unary log potentials. ``edges`` has one (2, n) array of node indices per edge type, and all
    edges of a type share one matrix of ``potentials``. Sum-product messages are passed in both directions along every
    edge until convergence. ``doc_ids`` maps nodes to documents. Convergence is checked per document, so results do not
    depend on batching.
    """
    factors = np.exp(potentials)
    log_beliefs = scores.copy()
    doc_ids = np.zeros(scores.shape[1], int) if doc_ids is None else doc_ids
    # The incoming message at each endpoint of an edge, sent by the opposite endpoint.
    messages = [np.zeros((len(scores), *endpoints.shape)) for endpoints in edges]
    active_edges = [np.arange(endpoints.shape[1]) for endpoints in edges]
    for iteration in itertools.takewhile(
        lambda _: any(map(len, active_edges)), range(MAX_ITERATIONS)
    ):
        is_unconverged = np.zeros(doc_ids.max() + 1, bool)
        for endpoints, incoming, factor, edge_ids in zip(
            edges, messages, factors, active_edges, strict=True
        ):
            nodes = endpoints[:, edge_ids]
            previous = incoming[:, :, edge_ids]
            cavity = _softmax(log_beliefs.take(nodes, axis=1) - previous)
            delta = (
                np.log(
                    np.stack([factor @ cavity[:, 1], factor.T @ cavity[:, 0]], axis=1)
                )
                - previous
            )
            is_unconverged[
                doc_ids[nodes[0, np.abs(delta).max(axis=(0, 1)) > TOLERANCE]]
            ] = True
            delta *= 1.0 if iteration < UNDAMPED_ITERATIONS else 1 - DAMPING
            incoming[:, :, edge_ids] = previous + delta
            for label_beliefs, label_delta in zip(log_beliefs, delta, strict=True):
                np.add.at(label_beliefs, nodes.ravel(), label_delta.ravel())
        active_edges = [
            edge_ids[is_unconverged[doc_ids[endpoints[0, edge_ids]]]]
            for endpoints, edge_ids in zip(edges, active_edges, strict=True)
        ]
    cavities = (
        _softmax(log_beliefs.take(endpoints, axis=1) - incoming)
        for endpoints, incoming in zip(edges, messages, strict=True)
    )
    pair_counts = [
        factor
        * (
            (cavity[:, 0] / (cavity[:, 0] * (factor @ cavity[:, 1])).sum(axis=0))
            @ cavity[:, 1].T
        )
        for cavity, factor in zip(cavities, factors, strict=True)
    ]
    return _softmax(log_beliefs), np.array(pair_counts)
