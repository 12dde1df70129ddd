"""Static range asymmetric numeral system (rANS) codec (Duda 2013) with interleaved states (Giesen 2014).

Token ids are split into blocks that share a frequency table but are otherwise independent. Within a block, tokens are
assigned round-robin to ``LANES`` coder states, which share one stream of 32-bit words. Each block's checkpoint stores
those states, its word offset and a checksum of its tokens, which allows random access and parallel decoding.
"""

import zlib
from typing import NamedTuple, Self

import numpy as np

LANES = 32
STEPS = 512
BLOCK_TOKENS = LANES * STEPS

TOKEN_DTYPE = np.dtype("<u4")
WORD_DTYPE = np.dtype("<u4")
TABLE_ENTRY_DTYPE = np.dtype([("token", TOKEN_DTYPE), ("frequency", "<u4")])
CHECKPOINT_DTYPE = np.dtype(
    [
        ("states", "<i8", LANES),
        ("first_word", "<i8"),
        ("n_tokens", "<u4"),
        ("crc32", "<u4"),
    ]
)

_WORD_BITS = 32
_MIN_STATE = 1 << 31


class EncodedTokens(NamedTuple):
    """rANS-encoded token ids. Each field is a flat little-endian array, serialized as raw bytes."""

    table: np.ndarray
    checkpoints: np.ndarray
    words: np.ndarray

    @classmethod
    def from_bytes(cls, table: bytes, checkpoints: bytes, words: bytes) -> Self:
        return cls(
            *map(
                np.frombuffer,
                (table, checkpoints, words),
                (TABLE_ENTRY_DTYPE, CHECKPOINT_DTYPE, WORD_DTYPE),
            )
        )


def frequency_table(tokens: np.ndarray) -> np.ndarray:
    """Return the distinct tokens with their frequencies, normalized to be at least 1 and sum to a power of two."""
    counts = np.bincount(tokens)
    distinct_tokens = np.flatnonzero(counts)
    total = 1 << (len(distinct_tokens).bit_length() + 6)
    frequencies = 1 + counts[distinct_tokens] * (total - len(distinct_tokens)) // len(
        tokens
    )
    frequencies[frequencies.argmax()] += total - frequencies.sum()
    return np.rec.fromarrays([distinct_tokens, frequencies], TABLE_ENTRY_DTYPE)


def _intervals(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the width and start of each table entry's interval, and the number of bits in the total range."""
    widths = table["frequency"].astype(np.int64)
    return widths, np.cumsum(widths) - widths, int(widths.sum()).bit_length() - 1


def encode(tokens: np.ndarray) -> EncodedTokens:
    """Encode a non-empty array of token ids using a frequency table built from that array."""
    tokens = tokens.astype(TOKEN_DTYPE, copy=False)
    table = frequency_table(tokens)
    widths, starts, scale_bits = _intervals(table)
    token_to_entry = np.zeros(table["token"][-1] + 1, np.int32)
    token_to_entry[table["token"]] = np.arange(len(table))
    padded = np.pad(
        token_to_entry[tokens],
        (0, -len(tokens) % BLOCK_TOKENS),
        constant_values=widths.argmax(),
    )
    entries = padded.reshape(-1, STEPS, LANES)

    states = np.full((len(entries), LANES), _MIN_STATE, np.int64)
    low_words = np.empty(entries.shape, WORD_DTYPE)
    is_emitted = np.empty(entries.shape, bool)
    for step in reversed(range(STEPS)):
        entry = entries[:, step].astype(np.intp)
        width = widths[entry]
        needs_renorm = states >> (63 - scale_bits) >= width
        low_words[:, step], is_emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(states >> (needs_renorm * _WORD_BITS), width)
        states = (quotient << scale_bits) + remainder + starts[entry]

    blocks = np.split(tokens, range(BLOCK_TOKENS, len(tokens), BLOCK_TOKENS))
    word_counts = np.count_nonzero(is_emitted, axis=(1, 2))
    checkpoints = np.empty(len(blocks), CHECKPOINT_DTYPE)
    checkpoints["states"], checkpoints["first_word"] = (
        states,
        np.cumsum(word_counts) - word_counts,
    )
    checkpoints["n_tokens"], checkpoints["crc32"] = list(map(len, blocks)), list(
        map(zlib.crc32, blocks)
    )
    return EncodedTokens(table, checkpoints, low_words[is_emitted])


def decode(encoded: EncodedTokens, blocks: slice = slice(None)) -> np.ndarray:
    """Decode one or more blocks (all by default) into token ids. Raises ``ValueError`` on a checksum mismatch."""
    checkpoints = encoded.checkpoints[blocks]
    widths, starts, scale_bits = _intervals(encoded.table)
    slot_to_entry = np.repeat(np.arange(len(widths), dtype=np.int32), widths)
    entry_to_token = np.ascontiguousarray(encoded.table["token"])
    # A corrupt block may read past the end of the stream; it then gets zeros and fails its checksum.
    words = np.append(encoded.words, WORD_DTYPE.type(0))

    states = checkpoints["states"].copy()
    last_offsets = checkpoints["first_word"][:, None] - 1
    tokens = np.empty((len(checkpoints), STEPS, LANES), TOKEN_DTYPE)
    for step in range(STEPS):
        slot = states & ((1 << scale_bits) - 1)
        entry = slot_to_entry[slot].astype(np.intp)
        tokens[:, step] = entry_to_token[entry]
        states = widths[entry] * (states >> scale_bits) + slot - starts[entry]
        needs_renorm = states < _MIN_STATE
        read_offsets = last_offsets + np.cumsum(needs_renorm, axis=1)
        states = np.where(
            needs_renorm,
            states << _WORD_BITS | words.take(read_offsets, mode="clip"),
            states,
        )
        last_offsets = read_offsets[:, -1:]

    decoded = [
        block.ravel()[:size]
        for block, size in zip(tokens, checkpoints["n_tokens"], strict=True)
    ]
    if list(map(zlib.crc32, decoded)) != checkpoints["crc32"].tolist():
        raise ValueError("A block of token ids fails its checksum.")
    return np.concatenate(decoded)
