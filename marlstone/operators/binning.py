"""Equal-width binning of multiple measures, using one pass for the ranges and one for the counts."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal
from marlstone.workspace import create_literal_df


class Measure(NamedTuple):
    """A named expression to bin and its number of bins. Null values are skipped."""

    name: str
    value: Column
    bins: int


def _equal_width_edges(
    min_value: float, max_value: float, num_bins: int
) -> list[float]:
    return [
        min_value + i * ((max_value - min_value) / num_bins) for i in range(num_bins)
    ] + [max_value]


def histogram(df: DataFrame, measures: Sequence[Measure], count_col: str) -> DataFrame:
    """Count values in left-closed bins; the last includes both edges. A constant measure gets a range of width 1."""

    def compute_edges(min_value: float, max_value: float, num_bins: int) -> list[float]:
        margin = 0.5 if min_value == max_value else 0.0
        return _equal_width_edges(min_value - margin, max_value + margin, num_bins)

    return _count_bins(
        df, measures, count_col, compute_edges, lambda value, edge: value >= edge
    )


def value_bins(df: DataFrame, measures: Sequence[Measure], count_col: str) -> DataFrame:
    """Count values in right-closed bins, widening the first by 0.1% of the range. A constant measure gets one bin."""

    def compute_edges(min_value: float, max_value: float, num_bins: int) -> list[float]:
        if min_value == max_value:
            return [min_value, max_value]
        return [
            min_value - 0.001 * (max_value - min_value),
            *_equal_width_edges(min_value, max_value, num_bins)[1:],
        ]

    return _count_bins(
        df, measures, count_col, compute_edges, lambda value, edge: value > edge
    )


def _count_bins(
    df: DataFrame,
    measures: Sequence[Measure],
    count_col: str,
    compute_edges: Callable[[float, float, int], list[float]],
    is_past_edge: Callable[[Column, Column], Column],
) -> DataFrame:
    values_df = df.select(
        *(measure.value.cast("double").alias(measure.name) for measure in measures)
    )
    ranges = values_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in values_df.columns)
    ).first()
    edges = {
        measure.name: (
            []
            if min_value is None
            else compute_edges(min_value, max_value, measure.bins)
        )
        for measure, (min_value, max_value) in zip(measures, ranges, strict=True)
    }

    def assign_bin(name: str) -> Column:
        # Dividing by the bin width could put a value on the wrong side of a reported edge.
        inner_edges = array_literal(edges[name][1:-1], "array<double>")
        preceding_edges = F.filter(
            inner_edges, lambda edge: is_past_edge(F.col(name), edge)
        )
        return F.when(F.col(name).isNotNull(), F.size(preceding_edges) + 1).alias(name)

    counts_df = (
        values_df.select(*map(assign_bin, edges))
        .unpivot([], list(edges), "measure", "bin")
        .groupBy("measure", "bin")
        .agg(F.count("*").alias(count_col))
    )
    all_bins_df = create_literal_df(
        df.sparkSession,
        (
            (name, i, bounds[i - 1], bounds[i])
            for name, bounds in edges.items()
            for i in range(1, len(bounds))
        ),
        "measure string, bin int, lower_edge double, upper_edge double",
    )
    return all_bins_df.join(counts_df, ["measure", "bin"], "left").fillna(
        {count_col: 0}
    )
