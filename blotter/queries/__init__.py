"""Query entry points: each reads a source, runs one job and returns its result as a DataFrame.

All take `(spark, source)`, where `source` is a folder, `catalog:<database>` or a database URL. Queries that write
tables also take `target`, which defaults to a new folder in the shared checkpoint folder. Queries with a lookback
window also take `run_time`, which defaults to the current time.

Each `*_sql` module contains DuckDB SQL reference implementations of the queries in the matching module. The tests
compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.queries import (
    clustering,
    correlations,
    delivery,
    hotspots,
    ingest,
    maps,
    models,
    quality,
    streams,
    temporal,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points, keyed by name."""
    modules = (
        delivery,
        clustering,
        hotspots,
        temporal,
        correlations,
        maps,
        ingest,
        quality,
        streams,
        models,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
