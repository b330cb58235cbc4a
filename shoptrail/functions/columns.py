"""General-purpose column helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def nulls_last_sort_keys(*names: str) -> list[Column]:
    """Return struct fields that sort by the given columns in ascending order, with nulls last.

    ``min`` over this struct selects a group's first row. Unlike a ranking window, it allows partial aggregation
    before the shuffle.
    """
    return [
        field
        for name in names
        for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
    ]


def timestamp_desc_sort_keys(name: str) -> list[Column]:
    """Return struct fields that sort by the given timestamp column in descending order."""
    return [(-F.unix_micros(name)).alias(f"minus_{name}"), F.col(name)]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, however often it is referenced downstream.

    Predicate pushdown inlines a projected expression into each filter, which would parse the same text two or three
    times. A generator blocks this inlining, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expr))
