"""Catalog of the built-in queries over a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from balancete.audits import queries as audits
from balancete.models import queries as models
from balancete.operators import queries as operators
from balancete.plans import queries as plans
from balancete.reports import queries as reports
from balancete.sources import queries as sources

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (sources, operators, plans, reports, audits, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
