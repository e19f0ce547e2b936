"""Reuse a subexpression without recomputing it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Catalyst otherwise inlines an expression at every reference. Inside a lambda it is then
    re-evaluated for every array element, which takes quadratic time on long text.
    """
    return get(transform(array(value), lambda x: func(x)), 0)
