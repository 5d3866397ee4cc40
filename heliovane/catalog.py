"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliovane.functions import queries as function_queries
from heliovane.models import queries as model_queries
from heliovane.operators import queries as operator_queries
from heliovane.plans import queries as batch_queries
from heliovane.quality import queries as quality_queries
from heliovane.reports import queries as report_queries
from heliovane.sources import queries as source_queries
from heliovane.sources.tables import Source
from heliovane.streaming import queries as streaming_queries

Query = Callable[[SparkSession, Source], DataFrame]

_MODULES = (
    batch_queries,
    streaming_queries,
    report_queries,
    quality_queries,
    model_queries,
    operator_queries,
    source_queries,
    function_queries,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
