"""Avoid repeated evaluation of expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An intermediate column doesn't guarantee this: Spark inlines its expression into filters and into
    the lambdas of higher-order functions, which run once per array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
