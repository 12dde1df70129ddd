"""Conversion between Arrow batches and NumPy matrices, and aggregation of matrices across tasks."""

import io
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Arrays = Sequence[np.ndarray]
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 32

# Target number of elements per temporary array, small enough to fit in the CPU cache.
CHUNK_CELLS = 1 << 17


def dense_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a float64 matrix."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return np.asarray(list_array.flatten(), dtype=np.float64).reshape(
        len(list_array), -1
    )


def list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    result = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    result += np.arange(len(result))
    return result


def chunk_slices(rows: int, cells_per_row: int) -> Iterator[slice]:
    """Return slices that split ``rows`` rows into chunks of about ``CHUNK_CELLS`` cells."""
    step = max(1, CHUNK_CELLS // max(1, cells_per_row))
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with a total size of about ``size``, buffering only one output batch at a time."""

    def iter_indexed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        offset = 0
        for batch in filter(len, batches):
            row_sizes = get_row_sizes(batch)
            batch_ids, starts = np.unique(
                (offset + row_sizes.cumsum() - row_sizes) // size, return_index=True
            )
            yield from zip(
                batch_ids,
                (
                    batch[start:end]
                    for start, end in itertools.pairwise([*starts, len(batch)])
                ),
            )
            offset += row_sizes.sum()

    for _, slices in itertools.groupby(iter_indexed_slices(), key=itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


@dataclass(frozen=True)
class Chain:
    """A DataFrame and a sequence of batch transforms, fused in one Python worker to avoid JVM round trips."""

    source: DataFrame
    steps: Sequence[BatchTransform] = ()
    schema: str | None = None

    def then(self, step: BatchTransform, schema: str) -> "Chain":
        """Return a new chain with ``step`` appended. ``schema`` is the step's output schema."""
        return Chain(self.source, (*self.steps, step), schema)

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all steps applied."""
        steps = self.steps

        def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return reduce(lambda acc, step: step(acc), steps, batches)

        return (
            self.source.mapInArrow(apply_steps, self.schema) if steps else self.source
        )

    def count(self) -> int:
        """Return the row count after applying all steps."""
        return self.frame.count()


@dataclass(frozen=True)
class SparseRows:
    """A batch of sparse vectors in a CSR-like layout: entries in row order, plus the entry count of each row."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, width: int) -> "SparseRows":
        """Read a column of sparse or dense vectors."""
        list_array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        if not pa.types.is_struct(list_array.type.value_type):
            return cls.from_dense(dense_matrix(list_array))
        columns, values = list_array.flatten().flatten()
        return cls(
            np.asarray(list_array.value_lengths(), np.intp),
            np.asarray(columns, np.intp),
            np.asarray(values),
            width,
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        rows, columns = np.nonzero(matrix)
        return cls(
            np.count_nonzero(matrix, axis=1),
            columns,
            matrix[rows, columns],
            matrix.shape[1],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> "SparseRows":
        entry_indices = concat_ranges(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows],
            self.columns[entry_indices],
            self.values[entry_indices],
            self.width,
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    @cached_property
    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def transposed(self) -> "SparseRows":
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        lengths = np.bincount(self.columns, minlength=self.width)
        return SparseRows(
            lengths, self.entry_rows[order], self.values[order], len(self)
        )

    def dense(self, dtype: type = np.float64) -> np.ndarray:
        matrix = np.zeros((len(self), self.width), dtype)
        matrix[self.entry_rows, self.columns] = self.values
        return matrix

    @cached_property
    def _padded_groups(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows bucketed by length into 2D index and value arrays. Padding uses the row's first index and value 0."""
        padded_lengths = 1 << np.ceil(np.log2(np.maximum(self.lengths, 4))).astype(int)
        groups = []
        for length in np.unique(padded_lengths[self.lengths > 0]):
            rows = np.flatnonzero((padded_lengths == length) & (self.lengths > 0))
            entry_mask = np.arange(length) < self.lengths[rows, None]
            entry_indices = self.starts[rows, None] + np.arange(length) * entry_mask
            groups.append(
                (
                    rows,
                    self.columns[entry_indices],
                    self.values[entry_indices] * entry_mask,
                )
            )
        return groups

    @cached_property
    def _filled(self) -> np.ndarray | None:
        return self.dense() if 8 * len(self.values) > len(self) * self.width else None

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        if self._filled is not None:
            return self._filled @ matrix
        matrix = np.ascontiguousarray(matrix)
        product = np.zeros(
            (len(self), matrix.shape[1]), np.result_type(self.values, matrix, 0.0)
        )
        for rows, columns, values in self._padded_groups:
            for chunk in chunk_slices(len(rows), columns.shape[1] * matrix.shape[1]):
                product[rows[chunk]] = np.einsum(
                    "re,rec->rc", values[chunk], matrix.take(columns[chunk], axis=0)
                )
        return product

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix, the sum of each row's outer product with itself."""
        gram = np.zeros((self.width, self.width))
        for rows, columns, values in self._padded_groups:
            if 32 * columns.shape[1] > self.width:
                dense_rows = self[rows].dense()
                gram += dense_rows.T @ dense_rows
            else:
                np.add.at(
                    gram,
                    (columns[:, :, None], columns[:, None, :]),
                    values[:, :, None] * values[:, None, :],
                )
        return gram


def to_bytes(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to NumPy's ``.npz`` format, which can be loaded safely without executing code."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def from_bytes(payload: bytes) -> dict[str, np.ndarray]:
    """Deserialize the arrays written by ``to_bytes``."""
    return dict(np.load(io.BytesIO(payload), allow_pickle=False))


def _sum_arrays(terms: Iterable[Arrays]) -> list[np.ndarray]:
    sums = []
    for arrays in terms:
        sums = (
            [a + b for a, b in zip(sums, arrays, strict=True)] if sums else list(arrays)
        )
    return sums


def _partial_sum(part: int, terms: Iterable[Arrays]) -> pa.Table:
    sums = _sum_arrays(terms)
    payload = to_bytes(**{str(i): array for i, array in enumerate(sums)})
    return pa.table({"part": [part], "payload": [payload]}).slice(0, 1 if sums else 0)


def _deserialize_partials(partials: pa.Table) -> Iterator[Arrays]:
    return (
        list(from_bytes(payload.as_py()).values())
        for payload in partials.sort_by("part")["payload"]
    )


def sum_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[Arrays]],
    partitions: int,
) -> Arrays:
    """Sum the fixed-size arrays that ``map_batch`` yields for each batch. Return an empty list if ``df`` is empty.

    Each of the DataFrame's ``partitions`` sums its own batches, and the partial sums are merged by tree
    aggregation. They are always added in the same order, so the result is bitwise reproducible.
    """
    schema = "part bigint, payload binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (arrays for batch in batches for arrays in map_batch(batch))
        yield from _partial_sum(TaskContext.get().partitionId(), terms).to_batches()

    def sum_group(key: tuple, group: pa.Table) -> pa.Table:
        return _partial_sum(key[0].as_py(), _deserialize_partials(group))

    partials_df = df.mapInArrow(sum_partition, schema)
    while partitions > FAN_IN:
        grouped = partials_df.withColumn(
            "parent", F.expr(f"part div {FAN_IN}")
        ).groupBy("parent")
        partials_df = grouped.applyInArrow(sum_group, schema)
        partitions = -(-partitions // FAN_IN)
    return _sum_arrays(_deserialize_partials(partials_df.toArrow()))
