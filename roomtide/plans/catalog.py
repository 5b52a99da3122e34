"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomtide.plans import (
    cleaning,
    dashboard,
    history,
    learning,
    legacy,
    replays,
    reports,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (replays, dashboard, cleaning, history, legacy, reports, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
