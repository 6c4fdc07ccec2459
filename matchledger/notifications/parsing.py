"""Parsers that extract file locations from message bodies.

Every function supports batch and streaming DataFrames, preserves the message's other columns and
never fails on a malformed body. A body is valid only if it consists of exactly one strict JSON
object. It may also be passed already parsed, as a struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.functions.columns import evaluate_once
from matchledger.functions.object_keys import decode_key, extract_feed
from matchledger.functions.strict_json import parse_object

MESSAGE_SCHEMA = "delivery_id bigint, messageId string, batch_id bigint, received_at timestamp, body string"

# Partial schemas for the two envelope formats used by object store notifications.
_RECORDS_ENVELOPE_SCHEMA = """
    Records: array<struct<
        eventTime: string,
        eventName: string,
        s3: struct<bucket: struct<name: string>, object: struct<key: string>>>>"""
_EVENT_ENVELOPE_SCHEMA = """
    id: string,
    time: string,
    detail: struct<
        bucket: struct<name: string>,
        object: struct<key: string, size: bigint, etag: string>>"""


def parse_notifications(messages: DataFrame, uri_root: str = "s3://") -> DataFrame:
    """Extract the file location from the first record of each message.

    Adds ``is_object`` and ``has_records``, which describe the body, and ``bucket``, ``raw_key``,
    ``event_time``, ``event_name``, ``decoded_key``, ``uri`` and ``feed``, which are null when
    missing from the body.
    """
    records = F.col("_body.Records")
    body_flags = {
        "is_object": F.isnotnull("_body"),
        "has_records": F.zeroifnull(F.array_size(records)) > 0,
    }
    uri = F.when(
        has_location(), F.concat(F.lit(uri_root), "bucket", F.lit("/"), "decoded_key")
    )
    return (
        _parse_body(messages, _RECORDS_ENVELOPE_SCHEMA)
        .withColumns(body_flags | _extract_record_fields(F.get(records, 0)))
        .withColumns({"uri": uri, "feed": extract_feed("decoded_key")})
        .drop("_body")
    )


def parse_all_records(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per record, with a zero-based ``record_no``."""
    return (
        _parse_body(messages, _RECORDS_ENVELOPE_SCHEMA)
        .select("*", F.posexplode("_body.Records").alias("record_no", "_record"))
        .withColumns(_extract_record_fields(F.col("_record")))
        .drop("_body", "_record")
    )


def parse_event_envelope(messages: DataFrame) -> DataFrame:
    """Parse messages with file metadata under ``detail``. Keys in this format are not encoded."""
    field_paths = {
        "event_id": "id",
        "event_time": "time",
        "bucket": "detail.bucket.name",
        "object_key": "detail.object.key",
        "size_bytes": "detail.object.size",
        "etag": "detail.object.etag",
    }
    return (
        _parse_body(messages, _EVENT_ENVELOPE_SCHEMA)
        .filter(F.isnotnull("_body.detail"))
        .withColumns(
            {name: F.col(f"_body.{path}") for name, path in field_paths.items()}
        )
        .drop("_body")
    )


def has_location() -> Column:
    """Check that a parsed message's bucket and key are neither null nor empty."""
    return (F.col("bucket") != "") & (F.col("raw_key") != "")


def filter_by_prefix(parsed_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return messages with a file location, adding a keep or skip ``decision`` by key prefix."""
    has_prefix = F.col("decoded_key").startswith(prefix)
    decision = F.when(has_prefix, "kept").otherwise("skipped")
    return parsed_df.filter(has_location()).withColumn("decision", decision)


def _parse_body(messages: DataFrame, schema: str) -> DataFrame:
    is_parsed = isinstance(messages.schema["body"].dataType, StructType)
    body = parse_object(
        F.to_json("body") if is_parsed else F.col("body").cast("string"), schema
    )
    return messages.withColumn("_body", evaluate_once(body)).drop("body")


def _extract_record_fields(record: Column) -> dict[str, Column]:
    key = record["s3"]["object"]["key"]
    return {
        "bucket": record["s3"]["bucket"]["name"],
        "raw_key": key,
        "event_time": record["eventTime"],
        "event_name": record["eventName"],
        "decoded_key": decode_key(key),
    }
