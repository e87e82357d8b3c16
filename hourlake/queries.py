"""Discover the built-in queries: the ``<name>_query(spark, data_dir)`` functions in this package."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourlake import audits, models, plans, reports, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    queries = {}
    for package in (plans, audits, reports, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(
                importlib.import_module(module_info.name)
            ).items():
                if name.endswith("_query"):
                    queries[name.removesuffix("_query")] = function
    return queries
