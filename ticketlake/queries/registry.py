"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ticketlake.queries import (
    change_feed,
    data_quality,
    kpis,
    live,
    modelling,
    network,
    service_levels,
)

_MODULES = (kpis, data_quality, service_levels, change_feed, network, modelling, live)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of the query ``name``, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
