"""Catalog of built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from billdock.audits import queries as audits
from billdock.extract import queries as extract
from billdock.matching import queries as matching
from billdock.models import queries as models
from billdock.plans import queries as plans
from billdock.reports import queries as reports
from billdock.streaming import queries as streaming


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    return {
        name: query
        for module in (extract, plans, audits, reports, matching, models, streaming)
        for name, query in vars(module).items()
        if not name.startswith("_")
        and getattr(query, "__module__", None) == module.__name__
    }
