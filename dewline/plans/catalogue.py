"""Registry of predefined queries, used by the CLI to look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewline.plans import (
    alerting,
    alerts,
    estimates,
    feeds,
    models,
    rules,
    sensors,
    streams,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            alerting,
            windows,
            rules,
            alerts,
            feeds,
            sensors,
            streams,
            estimates,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
