"""Vectorized CRC-32. Byte strings of equal length are stacked into a matrix and processed column by column."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# The reflected CRC-32 generator polynomial, and the value used to initialize the register and for the final XOR.
POLYNOMIAL = 0xEDB88320
ALL_ONES = 0xFFFFFFFF

# Longer strings are split across several rows to avoid one NumPy call per byte.
MAX_ROW_BYTES = 64


def crc32(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the checksum of the bytes between each pair of consecutive ``offsets``.

    Each string is split into full-width rows, with the remainder in the first row. The register is linear in its
    input, so each row's register is advanced by one zero byte per byte that follows it, and the results are XORed.
    """
    lengths = np.diff(offsets)
    row_counts = np.maximum(-(-lengths // MAX_ROW_BYTES), 1)
    string_ids = np.repeat(np.arange(len(row_counts)), row_counts)
    first_rows = np.cumsum(row_counts) - row_counts
    rows_after = (first_rows + row_counts - 1)[string_ids] - np.arange(len(string_ids))
    row_ends = offsets[1:][string_ids] - MAX_ROW_BYTES * rows_after
    widths = np.minimum(row_ends - offsets[string_ids], MAX_ROW_BYTES).astype(np.uint8)
    registers = np.zeros(len(string_ids), np.uint32)
    table = _build_lookup_table()
    registers[first_rows] = ALL_ONES
    rows_by_width = np.split(
        np.argsort(widths, kind="stable"), np.cumsum(np.bincount(widths))
    )
    for width, rows in enumerate(rows_by_width):
        if len(rows):
            matrix = sliding_window_view(data, width)[row_ends[rows] - width]
            registers[rows] = _update_registers(registers[rows], matrix, table)
    return (
        np.bitwise_xor.reduceat(
            _advance_by_zeros(registers, rows_after, table), first_rows
        )
        ^ ALL_ONES
    )


def _build_lookup_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * POLYNOMIAL
    return table


def _update_registers(
    registers: np.ndarray, matrix: np.ndarray, table: np.ndarray
) -> np.ndarray:
    for column in matrix.T:
        registers = table[registers.astype(np.uint8) ^ column] ^ registers >> 8
    return registers


def _advance_by_zeros(
    registers: np.ndarray, num_zero_rows: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Advance each register over its ``num_zero_rows`` rows of zero bytes, using repeated squaring.

    ``shift_table`` maps each byte of a register to its contribution after one shift.
    """

    def apply_shift(values: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            [shift_table[256 * byte + (values >> 8 * byte & 255)] for byte in range(4)]
        )

    single_bytes = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * byte for byte in range(4)]
    )
    shift_table = _update_registers(
        single_bytes, np.zeros((1, MAX_ROW_BYTES), np.uint8), table
    )
    for bit in range(int(num_zero_rows.max(initial=0)).bit_length()):
        indices = np.flatnonzero(num_zero_rows >> bit & 1)
        registers[indices], shift_table = apply_shift(registers[indices]), apply_shift(
            shift_table
        )
    return registers
