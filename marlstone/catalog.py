"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from marlstone import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs listed in each batch and streaming module's ``JOBS``, keyed by name."""
    module_names = (
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        job.__name__: job
        for name in module_names
        for job in getattr(importlib.import_module(name), "JOBS", ())
    }


def summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
