"""Query discovery for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pairscope.plans import (
    anomalies,
    cluster_reports,
    files,
    joins,
    kmeans,
    loads,
    model_upkeep,
    neighbors,
    scores,
    streams,
    training,
    training_logs,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    joins,
    files,
    loads,
    kmeans,
    cluster_reports,
    neighbors,
    model_upkeep,
    training,
    training_logs,
    scores,
    anomalies,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
