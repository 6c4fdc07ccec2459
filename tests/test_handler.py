"""The queue handler. The message bodies are made up, and some are corrupt on purpose."""

from pyspark.sql import functions as F

from matchledger.notifications import attempts, parsing
from matchledger.notifications.triage import triage_messages
from matchledger.plans.handler import BATCHES, DEAD_LETTERS, DELIVERIES, handle_messages
from matchledger.plans.ingest import MISSED_FILES, recover_missed_files
from matchledger.schema import BETS, FEEDS, MATCH_SCHEMA, RESULTS
from matchledger.sources.feeds import DataFolder
from tests.awkward import write_data_folder
from tests.builders import (
    at,
    make_attempt,
    make_bet,
    make_message_body,
    make_object_key,
    make_listing_row,
    make_message,
    result,
)
from tests.compare import assert_same_rows


def test_triage_assigns_each_outcome_and_reason(make):
    expected_by_body = {
        None: ("failed", "bad_body"),
        "not json": ("failed", "bad_body"),
        f"[{make_message_body(make_object_key(BETS, 1))}]": ("failed", "bad_body"),
        '{"Records": []}': ("skipped", "no_records"),
        '{"detail": {}}': ("skipped", "no_records"),
        '{"Records": [{"s3": null}]}': ("failed", "no_location"),
        make_message_body(make_object_key(BETS, 1), bucket=""): (
            "failed",
            "no_location",
        ),
        make_message_body("tmp/bets/x"): ("skipped", "outside_prefix"),
        make_message_body("book.parquet"): ("failed", "no_feed"),
        make_message_body("book/Bets/x", make_object_key(BETS, 1)): (
            "ignored",
            "other_feed",
        ),
        make_message_body(make_object_key(BETS, 1), bucket="other"): (
            "failed",
            "missing_file",
        ),
        make_message_body(make_object_key(BETS, 2)): ("failed", "bad_file"),
        make_message_body(make_object_key(BETS, 1)): ("processed", None),
    }
    messages_df = make(
        "notifications",
        [make_message(*id_and_body) for id_and_body in enumerate(expected_by_body)],
    )
    listing_df = make(
        "feed_files",
        [make_listing_row(BETS, 1), make_listing_row(BETS, 2, file_columns=None)],
    )
    outcomes_df = triage_messages(messages_df, listing_df, prefix="book").orderBy(
        "delivery_id"
    )
    assert outcomes_df.select("outcome", "reason").collect() == list(
        expected_by_body.values()
    )


def test_accepts_preparsed_body_and_default_prefix_matches_any_key(make):
    record_schema = (
        "s3: struct<bucket: struct<name: string>, object: struct<key: string>>"
    )
    body = F.from_json("body", f"Records array<struct<{record_schema}>>")
    messages_df = make(
        "notifications", [make_message(1, make_message_body("a/odds/b c"))]
    ).withColumn("body", body)
    parsed_df = parsing.filter_by_prefix(
        parsing.parse_notifications(messages_df, "file:///")
    )
    expected = [("file:///landing/a/odds/b c", "odds", "kept")]
    assert_same_rows(parsed_df.select("uri", "feed", "decision"), expected)


def test_empty_batch_succeeds(make, table):
    handle_messages(table, make("notifications"), make.feeds())
    assert table.matches().schema == MATCH_SCHEMA
    assert table.matches().isEmpty() and table.read(BATCHES).isEmpty()


def test_merges_files_once_in_delivery_order_and_recovers_missed_files(make, table):
    listing = [
        make_listing_row(RESULTS, 1),
        make_listing_row(RESULTS, 2),
        make_listing_row(BETS, 3),
        make_listing_row(BETS, 4),
    ]
    feeds = make.feeds(
        [*listing, make_listing_row(BETS, 5, file_columns=None)],
        match_result=[result(1, 1, 7, "", homeId=1), result(2, 2, 7, "", homeId=2)],
        bets=[make_bet(3, 7, 1.0), make_bet(4, 7, 10.0), make_bet(5, 7, 100.0)],
    )
    notified_files = [
        (RESULTS, 2),
        (BETS, 5),
        (RESULTS, 1),
        (BETS, 3),
        (BETS, 3),
        (RESULTS, 2),
    ]
    rows = [
        make_message(delivery_id, make_message_body(make_object_key(*file)))
        for delivery_id, file in enumerate(notified_files)
    ]
    messages_df = make("notifications", [*rows, make_message(6, "{", batch_id=2)])

    assert [handle_messages(table, messages_df, feeds).number for _ in range(2)] == [
        1,
        1,
    ]
    assert_same_rows(table.matches().select("HomeId", "TurnOver_SGD"), [(1, 1.0)])
    expected_batches = [
        (1, 6, 5, 1, 3, [1], ["m1"], ["unreadable"]),
        (2, 1, 0, 1, 0, [6], ["m6"], ["bad_body"]),
    ]
    assert_same_rows(table.read(BATCHES), expected_batches)
    assert table.read(DELIVERIES).filter("error_text != ''").count() == 2
    assert table.read(DELIVERIES).count() == 7 and table.read(DEAD_LETTERS).isEmpty()

    assert [
        recover_missed_files(table, feeds.listing, feeds).number for _ in range(2)
    ] == [2, 2]
    assert_same_rows(
        table.read(MISSED_FILES).select("object_key"), [(make_object_key(BETS, 4),)]
    )
    handle_messages(
        table,
        make(
            "notifications",
            [make_message(9, make_message_body(make_object_key(BETS, 4)))],
        ),
        feeds,
    )
    assert_same_rows(table.matches().select("HomeId", "TurnOver_SGD"), [(1, 11.0)])


def test_data_folder_discovers_files_added_between_batches(spark, make, tmp_path):
    source = DataFolder(spark, write_data_folder(tmp_path, dict.fromkeys(FEEDS, [])))
    for file_count in (1, 2):
        new_files_df = make("feed_files", [make_listing_row(BETS, file_count)])
        new_files_df.write.mode("append").parquet(str(tmp_path / "feed_files.parquet"))
        with source.fetch(new_files_df) as feeds:
            assert feeds.checked_files().count() == file_count


def test_max_attempts_and_alert_threshold_are_configurable(make):
    outcomes = {
        "twice": ["failed", "failed", "processed"],
        "thrice": ["failed", "failed", "failed", "processed"],
        "cut off": ["failed", None, "failed", "failed"],
    }
    rows = [
        make_attempt(
            10 * message_idx + attempt_idx, message_id, 60 * attempt_idx, outcome
        )
        for message_idx, message_id in enumerate(outcomes)
        for attempt_idx, outcome in enumerate(outcomes[message_id])
    ]
    rows += [
        make_attempt(98, "early", 0, "failed"),
        make_attempt(99, "early", 1, "failed"),
    ]
    attempts_df = make("attempts", rows * 2)
    assert_same_rows(
        attempts.dead_letters(attempts_df).select("messageId"), [("thrice",)]
    )
    alerts_df = attempts.dead_letter_alerts(
        attempts.dead_letters(attempts_df, max_attempts=2), threshold=2
    )
    assert alerts_df.toArrow().to_pylist() == [
        {"period_start": at(60), "arrivals": 2, "backlog": 3}
    ]
