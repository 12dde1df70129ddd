"""Tests for mean pooling when the embedding table is too large to broadcast."""

import numpy as np

from marlstone.operators import joins, vocabulary
from marlstone.workspace import create_literal_df


def test_pools_frequent_tokens_map_side_and_rare_tokens_in_bounded_tasks(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 3 * 80)
    monkeypatch.setattr(joins, "JOINED_BYTES_PER_TASK", 7 * 80)
    vectors = {f"w{i}": [float(i), 1.0] for i in range(40)}
    token_lists = [
        [],
        ["unheard"],
        *(["w0", "w1", "w1", "?", f"w{i}"] for i in range(2, 40)),
    ]
    embeddings_df = create_literal_df(
        spark, vectors.items(), "token string, embedding array<float>"
    )
    documents_df = create_literal_df(
        spark, enumerate(token_lists), "id int, tokens array<string>"
    )
    pooled_df = vocabulary.pool_embeddings(documents_df, embeddings_df, 2)
    pooled_df.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
    for (_, token_count, matched_count, mean), tokens in zip(
        sorted(pooled_df.collect()), token_lists, strict=True
    ):
        matched_vectors = [vectors[token] for token in tokens if token in vectors]
        assert (token_count, matched_count) == (len(tokens), len(matched_vectors))
        np.testing.assert_allclose(
            mean, np.sum([[0, 0], *matched_vectors], axis=0) / max(token_count, 1)
        )
