"""Column encoders. Levels and ranges are fixed at fit time, so training and scoring data are encoded consistently."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marlstone.functions.arrays import array_literal, evaluate_once, sparse_entry
from marlstone.operators.reshaping import unpivot_columns
from marlstone.workspace import collect_bounded, create_literal_df

# Each level adds a feature to every row. Above this cardinality, collapse rare levels first.
MAX_LEVELS = 50_000


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder for categorical columns. Null and unseen values are encoded as all zeros."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], drop_first: bool = False
    ) -> "OneHot":
        """Learn each column's levels in code point order, optionally dropping the first as the baseline."""
        distinct_df = unpivot_columns(df, columns, "string").dropna().distinct()
        level_rows = sorted(collect_bounded(distinct_df, MAX_LEVELS, "category levels"))
        return cls(
            {
                name: [value for column, value in level_rows if column == name][
                    drop_first:
                ]
                for name in columns
            }
        )

    @property
    def names(self) -> list[str]:
        """The indicator names in order, e.g. 'side_LEFT'."""
        return [
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        ]

    def _levels_of(self, column: str) -> Column:
        return array_literal(self.levels[column], "array<string>")

    def indicators(self) -> Column:
        """Return a dense array with one 0/1 indicator per entry in ``names``."""

        def encode_column(column: str) -> Column:
            levels = self._levels_of(column)
            return evaluate_once(
                column,
                lambda value: F.transform(
                    levels, lambda level: level.eqNullSafe(value).cast("int")
                ),
            )

        return F.concat(*map(encode_column, self.levels))

    def sparse_indicators(self, first_term_id: int = 0) -> Column:
        """Return the indicators as a sparse vector, with indices starting at ``first_term_id``."""
        entries = []
        for column, levels in self.levels.items():
            position = F.array_position(self._levels_of(column), F.col(column))
            entries.append(
                F.when(
                    position > 0, sparse_entry(first_term_id + position - 1, F.lit(1))
                )
            )
            first_term_id += len(levels)
        return F.array_compact(F.array(*entries))

    def columns(self) -> list[Column]:
        """Return one 0/1 column per indicator. Column names are case-insensitive; collisions get a numeric suffix."""
        conditions = (
            F.col(column).eqNullSafe(level)
            for column, levels in self.levels.items()
            for level in levels
        )
        columns, used_names = [], set()
        for condition, name in zip(conditions, self.names, strict=True):
            candidates = itertools.chain(
                [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
            )
            unique_name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(unique_name.lower())
            columns.append(condition.cast("int").alias(unique_name))
        return columns

    def active_names(self) -> Column:
        """Return the names of the indicators set to 1, in order."""
        names = (
            F.when(
                F.array_contains(self._levels_of(name), F.col(name)),
                F.concat(F.lit(f"{name}_"), name),
            )
            for name in self.levels
        )
        return F.array_compact(F.array(*names))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of indicator names and their zero-based positions."""
        return create_literal_df(
            spark, enumerate(self.names), "position int, indicator string"
        )


@dataclass(frozen=True)
class Scaler:
    """Scales each column to ``(x - origin) / unit`` without clipping. A column whose unit is 0 or None becomes 0."""

    origin_and_unit: dict[str, tuple[float | None, float | None]]

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that maps each column's range to [0, 1]."""
        return cls._fit(df, columns, lambda x: F.array(F.min(x), F.max(x) - F.min(x)))

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that standardizes each column to mean 0 and standard deviation 1."""
        return cls._fit(df, columns, lambda x: F.array(F.avg(x), F.stddev_pop(x)))

    @classmethod
    def _fit(cls, df: DataFrame, columns: Sequence[str], compute_stats) -> "Scaler":
        stats = df.agg(
            *(compute_stats(F.col(name).cast("double")) for name in columns)
        ).first()
        return cls(dict(zip(columns, map(tuple, stats), strict=True)))

    def scaled(self) -> Column:
        """Return the scaled columns as an array."""
        values = (
            (F.col(name).cast("double") - origin) / unit if unit else F.lit(0.0)
            for name, (origin, unit) in self.origin_and_unit.items()
        )
        return F.array(*values).cast("array<double>")
