"""Named queries: each takes a session and a directory of input tables, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`. To choose the output
path, call the job in `callyield.plans` or `callyield.streaming`, or use the command line.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callyield.queries import (
    bookings,
    costs,
    event_log,
    facts,
    hosts,
    journeys,
    predictions,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    return {
        name: function
        for module in (
            event_log,
            facts,
            bookings,
            costs,
            hosts,
            journeys,
            predictions,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
