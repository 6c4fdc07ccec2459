"""Streaming updates to the match table, from queue messages or by polling the landing area.

The streams carry locations, not feed rows, so one query is the only writer for all three feeds and
a bad file cannot fail a batch. The table is the only state. Nothing expires or is dropped as late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchledger.notifications.attempts import MAX_ATTEMPTS
from matchledger.plans.handler import prepare_messages
from matchledger.plans.match_table import MatchTable
from matchledger.plans.sweep import prepare_attempts, sweep_landing_area
from matchledger.sources.feeds import FeedSource
from matchledger.sources.landing import LandingArea
from matchledger.sources.listing import LOCATION_COLUMNS, filter_known_feeds
from matchledger.sources.snapshots import Draft
from matchledger.streaming.sink import publish_batches


def follow_queue(
    messages: DataFrame,
    checkpoint: str,
    table: MatchTable,
    source: FeedSource,
    prefix: str = "",
    max_attempts: int = MAX_ATTEMPTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the queue handler on every micro-batch of a message stream.

    Each snapshot contains the table, the ``deliveries`` log, the report on queue ``batches``,
    which may span several micro-batches, and the ``dead_letters``.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        prepare_messages(table, draft, batch, source, prefix, max_attempts)

    return publish_batches(messages, table, checkpoint, process_batch, interval)


def follow_landing_area(
    locations: DataFrame,
    checkpoint: str,
    table: MatchTable,
    source: FeedSource,
    max_attempts: int = MAX_ATTEMPTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge the feed files in a stream of ``(bucket, object_key)``, in arrival order.

    Every attempt is logged in ``file_attempts``. A failed file stays in ``waiting_files`` and is
    retried with each later batch, in case it was still being written or has been repaired.
    After ``max_attempts`` failures it is dead-lettered to ``dead_files``.
    """

    def process_batch(draft: Draft, batch: DataFrame) -> None:
        prepare_attempts(table, draft, batch, source, max_attempts)

    feed_files = filter_known_feeds(locations).select(*LOCATION_COLUMNS)
    return publish_batches(feed_files, table, checkpoint, process_batch, interval)


def watch_landing_area(
    area: LandingArea,
    checkpoint: str,
    table: MatchTable,
    interval: str,
    buckets: Sequence[str] | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> StreamingQuery:
    """Run :func:`sweep_landing_area` at every ``interval``, such as ``"30 seconds"``.

    Spark's file source would hide some files and keep all other paths in memory, so a rate source
    is used purely as a trigger.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sweep_landing_area(table, area, buckets, max_attempts)

    rate_stream = table.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    writer = rate_stream.writeStream.foreachBatch(process_batch).trigger(
        processingTime=interval
    )
    return writer.start(checkpointLocation=checkpoint)
