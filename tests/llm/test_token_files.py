import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marlstone.llm import rans
from marlstone.llm.queries import token_export
from marlstone.llm.token_files import read_token_files, write_token_files
from marlstone.llm.tokenizing import TextEncoder
from tests.llm.corpora import sort_rows, make_edge_case_docs

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　'saé1.漢😀\x00",
    "  ",
    "'ll",
    "<|endoftext|>",
    "word",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return TextEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


def make_skewed_ids(count: int) -> np.ndarray:
    return np.minimum(np.random.default_rng(count).zipf(1.3, count), 200_000)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, end_offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
    ] == expected


@pytest.mark.parametrize(
    "count", [1, 31, rans.BLOCK_TOKENS, rans.BLOCK_TOKENS + 1, 100_000]
)
def test_rans_round_trip(count):
    for ids in (make_skewed_ids(count), np.zeros(count, int), np.arange(count)):
        assert np.array_equal(rans.decode(rans.encode(ids)), ids)


def test_encoded_size_is_close_to_entropy_bound():
    ids = make_skewed_ids(20 * rans.BLOCK_TOKENS)
    counts = np.unique(ids, return_counts=True)[1]
    assert (
        8 * rans.encode(ids).words.nbytes
        < 1.02 * -(counts * np.log2(counts / len(ids))).sum()
    )


def test_corrupt_block_is_detected_and_does_not_affect_other_blocks():
    ids = make_skewed_ids(3 * rans.BLOCK_TOKENS)
    encoded = rans.encode(ids)
    # Simulate corruption by flipping one bit in the middle block.
    encoded.words[encoded.checkpoints["first_word"][1] + 5] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        rans.decode(encoded)
    assert np.array_equal(
        rans.decode(encoded, slice(2, 3)), ids[2 * rans.BLOCK_TOKENS :]
    )


def test_sample_corpus_round_trip(spark, data_dir, tokenizer, tmp_path):
    texts = (
        pd.read_parquet(f"{data_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    ids = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    result_pdf = (
        token_export(spark, data_dir, f"{tmp_path}/tokens")
        .toPandas()
        .sort_values("doc_id")
    )
    assert result_pdf.ids_crc32.tolist() == list(map(zlib.crc32, ids))
    assert result_pdf.n_tokens.tolist() == list(map(len, ids))
    assert result_pdf.start.tolist() == [0, *itertools.accumulate(map(len, ids[:-1]))]


def test_edge_case_rows_round_trip_across_multiple_segments(
    spark, odd, tokenizer, tmp_path
):
    write_token_files(
        odd, f"{tmp_path}/tokens", get_tokenizer_path(), end_id=7, segment_bytes=1000
    )
    rows = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for i, text, _ in make_edge_case_docs()
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == sort_rows(expected)
    assert [row.doc_id for row in rows] == sorted(
        (i for i, _ in expected), key=lambda i: (i is None, i or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list((tmp_path / "tokens").glob("*.parquet"))) > 16


def test_empty_input(spark, empty, tmp_path):
    write_token_files(empty, f"{tmp_path}/tokens", get_tokenizer_path(), end_id=2)
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 0
