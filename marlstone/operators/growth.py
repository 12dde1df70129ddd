"""Period-over-period growth for time series already aggregated by period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marlstone.functions.scalars import percent_change


def with_growth(
    df: DataFrame, by: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Add ``growth_pct`` relative to the previous available period; null for the first period or after a zero."""
    previous_value = F.lag(value_col).over(Window.partitionBy(*by).orderBy(period_col))
    return df.withColumn("growth_pct", percent_change(F.col(value_col), previous_value))


def growth_extremes(
    df: DataFrame, by: Sequence[str], tiebreak_col: str, k: int
) -> DataFrame:
    """Return each group's ``k`` 'highest' and ``k`` 'lowest' rows by ``growth_pct``, plus all 'unchanged' rows.

    ``finding`` holds the category and ``place`` the rank within it. All three rankings share one shuffle.
    """
    growth = F.col("growth_pct")

    def rank_by(*order_cols):
        return F.row_number().over(
            Window.partitionBy(*by).orderBy(*order_cols, tiebreak_col)
        )

    ranks = {
        "highest": rank_by(growth.desc()),
        "lowest": rank_by(growth),
        "unchanged": rank_by(growth != 0),
    }
    is_selected = F.when(F.col("finding") == "unchanged", growth == 0).otherwise(
        F.col("place") <= k
    )
    return (
        df.withColumns(ranks)
        .unpivot(df.columns, list(ranks), "finding", "place")
        .filter(is_selected)
    )
