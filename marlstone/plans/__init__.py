"""Spark jobs, grouped by domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. A job that also writes reports,
models or files takes an ``output`` directory, which defaults to a new one under the cluster's shared directory.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def equivalent_sql(job: Callable) -> str:
    """Read the job's reference DuckDB query, stored next to its module as an independent check of its result."""
    return (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
