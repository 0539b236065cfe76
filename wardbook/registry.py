"""Registry of queries by name for the CLI. Each query takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardbook.analyses import queries as analyses
from wardbook.ingest import queries as ingest
from wardbook.models import queries as models
from wardbook.plans import queries as plans
from wardbook.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, ingest, analyses, streaming, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
