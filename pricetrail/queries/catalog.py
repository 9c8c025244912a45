"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetrail.queries import (
    alerts,
    daily,
    files,
    filters,
    history,
    markets,
    models,
    pages,
    searches,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        daily,
        pages,
        searches,
        filters,
        files,
        warehouse,
        alerts,
        history,
        markets,
        models,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
