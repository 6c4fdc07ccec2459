"""Schema validation and type conversion for DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.functions.columns import quoted
from matchledger.functions.conversion import convert


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(0)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


def conform_schema(
    table: DataFrame, schema: StructType, allow_extras: bool = True
) -> DataFrame:
    """Validate ``table`` and return it with the schema's columns in order, followed by any extras.

    Nothing is cast, names are case-sensitive and nullability is ignored. Checks run in order:
    missing columns raise ``ValueError``, type mismatches ``TypeError`` and disallowed extra
    columns ``ValueError``.
    """
    actual = dict(table.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    if missing := sorted(expected.keys() - actual.keys()):
        raise ValueError(f"missing columns: {', '.join(missing)}")
    if mismatches := sorted(expected.items() - actual.items()):
        raise TypeError(
            "; ".join(
                f"{name} is {actual[name]}, not {dtype}" for name, dtype in mismatches
            )
        )
    extras = [name for name in actual if name not in expected]
    if extras and not allow_extras:
        raise ValueError(f"unexpected columns: {', '.join(extras)}")
    return table.selectExpr(*map(quoted, [*expected, *extras]))


def align_types(table: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns shared with ``schema`` to its types; an invalid value fails the job."""
    types = {field.name: field.dataType for field in schema}
    return table.withColumns(
        {
            src.name: convert(
                src.name, F.col(quoted(src.name)), src.dataType, types[src.name]
            )
            for src in table.schema
            if types.get(src.name, src.dataType) != src.dataType
        }
    )
