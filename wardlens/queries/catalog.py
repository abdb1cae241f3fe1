"""Registry of all query entry points."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.queries import (
    dashboard,
    intake,
    models,
    readmissions,
    reports,
    streams,
    studies,
    warehouse,
)

MODULES = (
    warehouse,
    intake,
    reports,
    dashboard,
    readmissions,
    studies,
    models,
    streams,
)


def get_entry_points() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
