"""Aggregate functions that select the first or last value of a group by a sort order.

They support partial aggregation, so a group of any size shuffles one row per input partition. The
sort key is wrapped in a struct because ``min_by`` and ``max_by`` skip a null ordering value, while
a null inside a struct simply sorts first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def _ordering_key(order_by: Order, where: Column | None) -> Column:
    sort_key = F.struct(*order_by)
    return sort_key if where is None else F.when(where, sort_key)


def earliest(
    value: Column | str, order_by: Order, where: Column | None = None
) -> Column:
    """Return ``value``, even if null, from the first row by ``order_by`` matching ``where``."""
    return F.min_by(value, _ordering_key(order_by, where))


def latest_value(
    value: Column | str, order_by: Order, where: Column | None = None
) -> Column:
    """Return ``value``, even if null, from the last row by ``order_by`` matching ``where``."""
    return F.max_by(value, _ordering_key(order_by, where))


def oldest_known(name: str, time: str, tiebreak: Sequence[str] = ()) -> Column:
    """Return the non-null value of column ``name`` with the earliest ``time``.

    Rows with a null ``time`` take precedence. Ties go to the lowest ``tiebreak``.
    """
    return earliest(name, [time, *tiebreak], where=F.isnotnull(name))


def newest_known(name: str, time: str, tiebreak: Sequence[str] = ()) -> Column:
    """Return the non-null value of column ``name`` with the latest ``time``.

    Rows with a null ``time`` take precedence. Ties go to the lowest (integer) ``tiebreak``.
    """
    order_by = [F.isnull(time), time, *map(F.bitwise_not, tiebreak)]
    return latest_value(name, order_by, where=F.isnotnull(name))
