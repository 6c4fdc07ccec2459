"""Replay a table of historical data through a streaming job."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchledger.sources.scratch import new_scratch_path


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    batches: int = 3,
) -> None:
    """Feed all rows of ``df``, unchanged, to a job in batches of ascending ``order_col``.

    ``start_query(stream, checkpoint)`` must start a query that stops once its input is exhausted.
    It is restarted for each batch, as it would be by a scheduler, and resumes from its checkpoint.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    for batch_df in split_by_range(df, order_col, batches):
        batch_df.write.mode("append").parquet(f"{scratch_dir}/inbox")
        stream = spark.readStream.schema(df.schema).parquet(f"{scratch_dir}/inbox")
        start_query(stream, f"{scratch_dir}/progress").awaitTermination()


def split_by_range(df: DataFrame, order_col: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` similarly sized ranges of ``order_col``.

    ``order_col`` must be a non-null integer column.
    """
    fractions = [i / num_splits for i in range(1, num_splits)]
    quantiles = (
        df.agg(F.percentile_approx(order_col, fractions, 100)).first()[0]
        if fractions
        else None
    )
    if quantiles is None:
        return [df]
    bounds = sorted(set(quantiles))
    key = F.col(order_col)
    inner_ranges = [(key >= low) & (key < high) for low, high in pairwise(bounds)]
    return [
        df.filter(predicate)
        for predicate in (key < bounds[0], *inner_ranges, key >= bounds[-1])
    ]
