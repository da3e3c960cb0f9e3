"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fretscope.queries import (
    catalog,
    collection,
    datasets,
    evaluation,
    events,
    logs,
    scoring,
    streams,
    training,
)


def queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            catalog,
            collection,
            scoring,
            logs,
            events,
            evaluation,
            datasets,
            training,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
