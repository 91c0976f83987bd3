"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans.archive import queries as archive
from tillstream.plans.counters import queries as counters
from tillstream.plans.estimates import queries as estimates
from tillstream.plans.ingest import queries as ingest
from tillstream.plans.learning import queries as learning
from tillstream.plans.quality import queries as quality
from tillstream.plans.reports import queries as reports
from tillstream.plans.serving import queries as serving
from tillstream.plans.streams import queries as streams
from tillstream.plans.views import queries as views

QUERY_MODULES = (
    ingest,
    views,
    counters,
    serving,
    archive,
    quality,
    reports,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
