"""Encode texts to token ids with a ``tokenizers`` definition, caching the ids of each distinct word."""

import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marlstone.llm.documents import get_bytes_and_offsets

WORD_CACHE_SIZE = 1_500_000

_WORDS_PER_CALL = 256


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across word boundaries, so a text's ids are the concatenated ids of its words.
    Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._is_wordwise:
            id_lists = pa.array(map(self._ids, texts.to_pylist()), self._word_ids.type)
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_ends(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        # Cached words come first, so they keep their dictionary indices and new words are appended after them.
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._encode_words(dict_array.dictionary[len(self._words) :]),
            ]
        )
        id_lists = word_ids.take(dict_array.indices[len(self._words) :])
        self._words, self._word_ids = (
            dict_array.dictionary[:WORD_CACHE_SIZE],
            word_ids[:WORD_CACHE_SIZE],
        )
        return (
            id_lists.values.to_numpy(),
            id_lists.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets[1:])
            ],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are encoded in chunks, then the ids are split by byte offset."""
        data, offsets = get_bytes_and_offsets(words)
        is_chunk_boundary = ~_word_ends(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in itertools.pairwise(offsets[is_chunk_boundary])
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(map(self._ids, chunks)), np.uint32
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and all(
            not token["lstrip"]
            and not token["rstrip"]
            and all("!" <= char <= "~" for char in token["content"])
            for token in definition["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag each offset up to ``len(data)`` where a space or line feed follows a known non-whitespace character."""
    separators = (
        np.flatnonzero(
            ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (data[:-1] > ord(" "))
        )
        + 1
    )
    # Non-ASCII whitespace in UTF-8 is either two bytes starting with C2 or three bytes starting with E1 to E3.
    two_back = data.take(separators - 2, mode="clip")
    three_back = data.take(separators - 3, mode="clip")
    is_end = np.zeros(len(data) + 1, bool)
    is_end[separators] = (two_back != 0xC2) & (
        (three_back < 0xE1) | (three_back > 0xE3)
    )
    return is_end
