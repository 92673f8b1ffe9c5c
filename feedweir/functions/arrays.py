"""Row-level arithmetic on arrays of doubles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit, size


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(
    values: Column | str, transform: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the mean of a non-empty array after applying ``transform`` to each element."""
    return aggregate(
        values, lit(0.0), lambda total, value: total + transform(value)
    ) / size(values)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding re-evaluation for each array element."""
    return F.transform(array(value), body)[0]
