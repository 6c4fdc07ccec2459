"""Small helpers for composing column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote the identifier ``name`` so that its dots and backticks are read literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with SQL AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null."""
    return all_of(F.col(name).isNotNull() for name in names)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace nulls in ``amount`` with 0."""
    return F.coalesce(amount, F.lit(0.0))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that predicate pushdown cannot duplicate it.

    Spark copies a projected expression into every filter that it pushes below the projection. It
    never pushes a filter on a generator's output below the generator.
    """
    return F.explode(F.array(expr))


def search_sorted(value: Column, bounds: Column, size: int) -> Column:
    """Count how many of the ``size`` sorted ``bounds`` are <= ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(offset: Column, step: Column) -> Column:
        return offset + F.when(
            F.get(bounds, offset + step - 1) <= value, step
        ).otherwise(0)

    return F.aggregate(steps, F.lit(0), advance)


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )
