"""Ready-made entry points: each takes a session and an archive folder and returns a DataFrame.

An entry point starts from the raw inputs and shares nothing with other runs. If it stores tables,
it does so in a new warehouse inside the cluster's checkpoint folder. The ``sql`` folder states most
results once more as plain DuckDB SQL, and the tests hold the two against each other.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yardlake.queries import health, ingestion, live, models, reports, tables, upkeep


def entry_points() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every entry point by name."""
    return {
        name: function
        for module in (ingestion, tables, upkeep, reports, health, models, live)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
