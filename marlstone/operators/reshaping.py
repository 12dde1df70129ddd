"""Union and unpivot helpers that let a single aggregation cover multiple tables or columns."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def get_columns_by_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that match any of the given data types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source in ``source_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(source).alias(source_col), "*") for source, df in tables.items()
    )
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` rows, casting values to ``data_type``. Nulls are kept."""
    cast_df = df.select(*id_cols, *(F.col(name).cast(data_type) for name in columns))
    return cast_df.unpivot(list(id_cols), list(columns), "column_name", "value")
