"""Registry of built-in jobs for the command line and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tideway.plans import (
    downloads,
    inventory,
    levels,
    logs,
    models,
    quality,
    requests,
    search,
    series,
    stations,
    weather,
)
from tideway.streaming import jobs as streams

_MODULES = (
    requests,
    downloads,
    logs,
    search,
    stations,
    inventory,
    series,
    quality,
    levels,
    weather,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions by name. Each takes ``(spark, data_dir)`` and optional arguments."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
