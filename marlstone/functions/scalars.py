"""Parsing, recoding and ratios. Malformed input and division by zero return null instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metrics used for sorting or thresholds are rounded to this many decimals, so that results do not depend on
# floating-point summation order.
COMPARISON_DECIMALS = 9


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches the pattern; otherwise return null."""
    return F.when(matches(text, pattern), text.try_cast(data_type))


def extract_month(text: Column) -> Column:
    """Return the month (1 to 12) of a yyyy-MM-dd date, or null if the date is invalid."""
    return F.month(cast_if_matches(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"))


def map_values(value: Column, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``. Unmapped values become null."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*pairs), value)


def replace_values(value: Column, mapping: Mapping) -> Column:
    """Look up each value in ``mapping``. Unmapped values are left unchanged."""
    return F.coalesce(map_values(value, mapping), value)


def bool_to_string(flag: Column) -> Column:
    """Convert a boolean to the category 'True' or 'False', so that a third category can represent null."""
    return map_values(flag, {True: "True", False: "False"})


def midpoint(start: str, end: str) -> Column:
    """Return the mean of two columns."""
    return (F.col(start) + F.col(end)) / 2


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``."""
    return F.try_divide(100.0 * numerator, denominator)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return percent(current - previous, previous)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def predicted_class(probability: Column | str = "probability") -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0."""
    probability = F.col(probability) if isinstance(probability, str) else probability
    return (probability > 0.5).cast("int")


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns into their Pearson correlation, or null if either is constant.

    Constant columns are detected by min and max, because merging partial variances can leave a tiny positive value.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.round(coefficient, COMPARISON_DECIMALS))


def commonest(value: Column | str, count_col: str) -> Column:
    """Aggregate value counts into the mode, breaking ties by the smallest value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(
        F.when(value.isNotNull(), F.struct(-F.col(count_col), value.alias("value")))
    )["value"]
