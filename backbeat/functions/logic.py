"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    isnotnull,
    lit,
    spark_partition_id,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def present(*names: str) -> Column:
    """Return whether all named columns are non-null, in a form that supports Parquet predicate pushdown."""
    return all_of(isnotnull(name) for name in names)


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first case whose condition is true."""
    (name, condition), *remaining_cases = cases.items()
    case_expr = when(condition, name)
    for name, condition in remaining_cases:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that is false or null, or null if all rules pass."""
    return first_matching_case(
        {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    )


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all rules that are false or null, in the order given."""
    names = [when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    return array_compact(array(*names))


def filter_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown through the projection that contains it.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which would
    parse the same text once per condition. It skips this if any of them is nondeterministic.
    """
    return when(spark_partition_id() >= 0, value)
