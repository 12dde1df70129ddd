"""Tests for PCA, topic models and the reports built from saved topics."""

import numpy as np
import pandas as pd
import pytest
from marlstone.plans.words.vectors import word_vector_projection
from tests import brute_force


def reference_pca_projection(x: np.ndarray, k: int) -> np.ndarray:
    centred = x - x.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:k]
    return centred @ (
        components.T
        * np.sign(components[np.arange(k), np.abs(components).argmax(axis=1)])
    )


def test_word_vector_projection_matches_reference_pca(spark, data_dir):
    actual = word_vector_projection(spark, data_dir).toPandas()
    rows = brute_force.read(data_dir, "word_vectors").merge(actual, how="left")
    expected = reference_pca_projection(np.stack(rows.embedding).astype(float), 2)
    np.testing.assert_allclose(rows[["pc1", "pc2"]], expected, atol=1e-9)
