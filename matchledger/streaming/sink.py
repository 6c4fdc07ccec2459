"""Shared streaming sink that publishes one snapshot per micro-batch."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchledger.sources.snapshots import Draft, SnapshotStore

BatchHandler = Callable[[Draft, DataFrame], object]


def publish_batches(
    stream: DataFrame,
    store: SnapshotStore,
    checkpoint: str,
    handler: BatchHandler,
    interval: str | None = None,
    idempotent: bool = True,
) -> StreamingQuery:
    """Start a query that applies each batch to a draft with ``handler`` and publishes the draft.

    Args:
        checkpoint: Checkpoint location where Spark records the stream's progress.
        interval: Trigger interval, such as ``"2 seconds"``. If omitted, the query processes all
            available input and stops.
        idempotent: Whether ``handler`` can safely reprocess rows. If not, a stream with a different
            checkpoint is rejected, because it would start over and double-count its input.
    """
    stream_id: Future[str] = Future()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(store, handler, batch_df, stream_id.result(), batch_id, idempotent)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=checkpoint)
    stream_id.set_result(query.id)
    return query


def apply_batch(
    store: SnapshotStore,
    handler: BatchHandler,
    batch_df: DataFrame,
    stream_id: str,
    batch_id: int,
    idempotent: bool = True,
) -> None:
    """Publish a batch unless it has already been committed to the store.

    Spark replays a batch if it stopped before checkpointing it as complete. The batch ID is
    committed atomically with the batch's changes, so the store can always detect a duplicate.
    """
    with store.draft() as draft:
        last_stream_id = draft.facts.get("stream_id", stream_id)
        if last_stream_id != stream_id and not idempotent:
            raise RuntimeError(
                f"{store.path} was built by a stream with another checkpoint"
            )
        if last_stream_id != stream_id or batch_id > draft.facts.get("batch_id", -1):
            handler(draft, batch_df)
            draft.facts.update(stream_id=stream_id, batch_id=batch_id)
            draft.publish()
