"""Registry of built-in jobs by name, used by the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import loads, predictions, replays, reports

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (reports, loads, replays, predictions)
    for name, job in getmembers(module, isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
