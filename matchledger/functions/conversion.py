"""Type conversion that is stricter than Spark's cast and independent of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from matchledger.functions.times import format_utc

# Spark's own cast would also accept padded strings, "NaN" and literals such as "25d".
_PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def try_convert(
    value: Column, source: DataType, target: DataType, keep_fraction: bool = False
) -> Column:
    """Convert ``value`` to the ``target`` type, returning null if it cannot be converted.

    Only whole numbers convert to integer types. Timestamps are formatted as UTC strings, truncated
    to seconds unless ``keep_fraction`` is set. Floats are widened via their decimal representation,
    so that a placeholder price of 0.01 is still 0.01 as a double.
    """
    match source, target:
        case _ if source == target:
            return value
        case TimestampType(), StringType():
            return format_utc(value, keep_fraction)
        case TimestampNTZType(), StringType() if not keep_fraction:
            return F.substring_index(value.cast(target), ".", 1)
        case StringType(), IntegralType():
            decimal_type = DecimalType(38, 18)
            return try_convert(
                try_convert(value, source, decimal_type), decimal_type, target
            )
        case FractionalType(), IntegralType():
            return F.when(value % 1 == 0, value.try_cast(target))
        case StringType(), NumericType():
            return F.when(value.rlike(_PLAIN_NUMBER), value.try_cast(target))
        case FloatType(), DoubleType():
            return value.cast("string").cast(target)
    return value.try_cast(target)


def can_fail(source: DataType, target: DataType) -> bool:
    """Return whether converting from ``source`` to ``target`` can fail for some values."""
    match source, target:
        case (
            (_, StringType())
            | (NumericType(), DoubleType())
            | (IntegralType(), LongType())
        ):
            return False
    return source != target


def conversion_error(
    col_name: str, value: Column, source: DataType, target: DataType
) -> Column:
    """Return an error message if ``value`` cannot be converted to ``target``, otherwise null."""
    is_invalid = value.isNotNull() & try_convert(value, source, target).isNull()
    message = f"{col_name} is not a {target.simpleString()}: '"
    return F.when(
        is_invalid, F.concat(F.lit(message), value.cast("string"), F.lit("'"))
    )


def convert(col_name: str, value: Column, source: DataType, target: DataType) -> Column:
    """Convert like :func:`try_convert`, but fail the job if a value cannot be converted."""
    converted = try_convert(value, source, target)
    if not can_fail(source, target):
        return converted
    error = conversion_error(col_name, value, source, target)
    return F.when(error.isNull(), converted).otherwise(F.raise_error(error))
