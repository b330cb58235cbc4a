"""Decomposable aggregates that can be reapplied to their partial results, allowing large groups to be split."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Aggregation:
    """An input expression and the aggregate function to apply to it. Nulls are ignored."""

    value: Column
    aggregate: Callable[[Column | str], Column]


def total(value: Column | str) -> Aggregation:
    """Return a sum aggregation of ``value``."""
    return Aggregation(_to_column(value), F.sum)


def min_agg(value: Column | str) -> Aggregation:
    """Return a min aggregation of ``value``."""
    return Aggregation(_to_column(value), F.min)


def max_agg(value: Column | str) -> Aggregation:
    """Return a max aggregation of ``value``."""
    return Aggregation(_to_column(value), F.max)


def get_aggregation_inputs(aggs: Mapping[str, Aggregation]) -> dict[str, Column]:
    """Return each aggregation's input expression, keyed by output column name."""
    return {name: agg.value for name, agg in aggs.items()}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
