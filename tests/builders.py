"""Builders for small test tables and rows. All IDs, amounts and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchledger.notifications.parsing import MESSAGE_SCHEMA
from matchledger.schema import BETS, FEED_SCHEMAS, FEEDS, MATCH_SCHEMA, ODDS, RESULTS
from matchledger.sources.feeds import FeedTables

BUCKET = "landing"


def _to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


SCHEMAS = {
    BETS: f"""BetId bigint, {_to_ddl(FEED_SCHEMAS[BETS])}, CustomerId bigint, PlacedOn timestamp,
        Remark string, file_seq bigint""",
    ODDS: f"row_id bigint, {_to_ddl(FEED_SCHEMAS[ODDS])}, file_seq bigint",
    RESULTS: f"row_id bigint, {_to_ddl(FEED_SCHEMAS[RESULTS])}, file_seq bigint",
    "match_summary": _to_ddl(MATCH_SCHEMA),
    "bets_text": """MatchId bigint, SportId int, Status string, Actual_Stake string,
        ActualRate string, Winlost string, file_seq bigint""",
    "match_archive": """row_id bigint, matchId bigint, sportId int, homeId bigint, awayId bigint,
        leagueId bigint, eventDate date, kickOffTime timestamp, finalHomeScore smallint,
        finalAwayScore smallint, htHomeScore smallint, htAwayScore smallint, modifiedOn timestamp,
        venue string""",
    "feed_files": """file_seq bigint, bucket string, object_key string, size_bytes bigint,
        landed_at timestamp, file_columns array<struct<name: string, dtype: string>>""",
    "notifications": MESSAGE_SCHEMA,
    "attempts": """attempt_id bigint, messageId string, batch_id bigint, sent_at timestamp,
        attempted_at timestamp, duration_ms bigint, outcome string, error_text string""",
}


class DataFrameFactory:
    """Creates DataFrames from rows without starting a Python worker."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __call__(self, schema: str, rows: Iterable[tuple | Mapping] = ()) -> DataFrame:
        """Create a DataFrame. ``schema`` is DDL or a known table name; omitted fields are null."""
        spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
        return self.spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)

    def feeds(
        self, listing: Iterable[Mapping] = (), **rows: Iterable[Mapping]
    ) -> FeedTables:
        """Create feed tables with a file listing. Omitted feeds are empty."""
        tables = {feed: self(feed, rows.get(feed, ())) for feed in FEEDS}
        return FeedTables(tables, self("feed_files", listing))


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-09-01 00:00:00 UTC."""
    return datetime(2024, 9, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_bet(
    file_seq: int, match: int | None, stake: float | None, **overrides
) -> dict:
    defaults = {"SportId": 1, "Status": "WON", "ActualRate": 1.0, "Winlost": 0.0}
    return (
        {"file_seq": file_seq, "MatchId": match, "Actual_Stake": stake}
        | defaults
        | overrides
    )


def make_tick(
    file_seq: int, row_id: int, match: int | None, time: str | None, **overrides
) -> dict:
    defaults = {
        "oddsId": row_id,
        "betType": 11,
        "liveIndicator": False,
        "odds1": 2.0,
        "odds2": 2.0,
    }
    fields = {
        "file_seq": file_seq,
        "row_id": row_id,
        "matchId": match,
        "modifiedOn": time,
    }
    return fields | defaults | overrides


def result(
    file_seq: int, row_id: int, match: int | None, time: str | None, **overrides
) -> dict:
    fields = {
        "file_seq": file_seq,
        "row_id": row_id,
        "matchId": match,
        "modifiedOn": time,
    }
    return fields | {"sportId": 1} | overrides


def make_object_key(feed: str, file_seq: int) -> str:
    return f"book/{feed}/day=20240901/part {file_seq}.parquet"


def make_feed_columns(feed: str) -> list[dict]:
    return [
        {"name": f.name, "dtype": f.dataType.simpleString()} for f in FEED_SCHEMAS[feed]
    ]


def make_listing_row(feed: str, file_seq: int, **overrides) -> dict:
    location = {
        "file_seq": file_seq,
        "bucket": BUCKET,
        "object_key": make_object_key(feed, file_seq),
    }
    defaults = {
        "size_bytes": 1,
        "landed_at": at(file_seq % 1000),
        "file_columns": make_feed_columns(feed),
    }
    return location | defaults | overrides


def make_message_body(*keys: str, bucket: str = BUCKET) -> str:
    files = (
        {"bucket": {"name": bucket}, "object": {"key": quote_plus(key, "/")}}
        for key in keys
    )
    return json.dumps({"Records": [{"eventName": "Put", "s3": file} for file in files]})


def make_message(delivery_id: int, body: str | None, **overrides) -> dict:
    defaults = {
        "messageId": f"m{delivery_id}",
        "batch_id": 1,
        "received_at": at(delivery_id),
    }
    return {"delivery_id": delivery_id, "body": body} | defaults | overrides


def make_attempt(
    attempt_id: int, message_id: str, seconds: float, outcome: str | None
) -> dict:
    fields = {"attempt_id": attempt_id, "messageId": message_id, "outcome": outcome}
    return fields | {
        "batch_id": attempt_id,
        "sent_at": at(0),
        "attempted_at": at(seconds),
    }
