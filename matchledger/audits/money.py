"""Reconciliation of stored bet totals: running totals, double counting and missing amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import bet_turnover, bet_winlost, is_valid_row
from matchledger.functions.columns import coalesce_zero, quoted
from matchledger.notifications.triage import PROCESSED
from matchledger.operators.joins import lookup_join
from matchledger.operators.ordered import with_window_aggregates, sum_before
from matchledger.operators.upsert import union_by_name
from matchledger.plans.deltas import bet_totals, bets_rollup
from matchledger.schema import BETS, TOTAL_COLUMNS
from matchledger.sources.listing import check_files


def running_match_totals(bets: DataFrame, stored_matches: DataFrame) -> DataFrame:
    """Compute each match's running totals per bets file, starting from its stored totals."""
    # A stored row has a null file_seq, so it sorts before the match's files.
    increments = union_by_name(
        stored_matches.select("MatchId", *TOTAL_COLUMNS), bet_totals(bets)
    )
    window_aggs = {f"{name}_before": sum_before(F.col(name)) for name in TOTAL_COLUMNS}
    keyed_df = increments.filter(F.isnotnull("MatchId"))
    sums_df = with_window_aggregates(
        keyed_df, ["MatchId"], ["file_seq"], window_aggs, like=bets
    )
    totals = (
        (F.col(f"{name}_before") + F.col(name)).alias(name) for name in TOTAL_COLUMNS
    )
    return sums_df.filter(F.isnotnull("file_seq")).select(
        "MatchId", "file_seq", "bet_rows", *totals
    )


def duplicate_delivery_overcount(outcomes: DataFrame, bets: DataFrame) -> DataFrame:
    """Compute how much each match would be overcounted if every processed delivery were merged."""
    deltas = bets_rollup(bets.filter(F.isnotnull("MatchId")))
    duplicate_count = F.col("deliveries") - 1
    return (
        lookup_join(deltas, _count_bets_file_deliveries(outcomes), ["file_seq"])
        .filter(duplicate_count > 0)
        .groupBy("MatchId")
        .agg(
            F.count("*").alias("repeated_files"),
            F.sum(duplicate_count * F.col("TurnOver_SGD")).alias("excess_turnover"),
            F.sum(duplicate_count * F.col("Winlost_SGD")).alias("excess_winlost"),
        )
    )


def unmerged_turnover(
    outcomes: DataFrame, listing: DataFrame, bets: DataFrame
) -> DataFrame:
    """Sum the amounts in bets files with no processed delivery, per match and ``cause``.

    A ``missed`` file is valid and will be merged by recovery. A ``quarantined`` file must be
    resent, and an ``unlisted`` file is not among the bets files in the landing area.
    """
    deltas = bets_rollup(bets.filter(F.isnotnull("MatchId")))
    listed_files = check_files(listing).filter(F.col("feed") == BETS)
    file_statuses = listed_files.join(
        _count_bets_file_deliveries(outcomes), "file_seq", "left"
    )
    verdict = F.col("verdict")
    cause = F.when(verdict == "ok", "missed").when(verdict != "ok", "quarantined")
    return (
        lookup_join(deltas, file_statuses, ["file_seq"])
        .filter(F.isnull("deliveries"))
        .groupBy("MatchId", cause.otherwise("unlisted").alias("cause"))
        .agg(
            F.count("*").alias("files"),
            F.sum("TurnOver_SGD").alias("turnover"),
            F.sum("Winlost_SGD").alias("winlost"),
        )
    )


def bets_net_of_resends(bets: DataFrame) -> DataFrame:
    """Compute each match's totals over all exports (gross) and each bet's latest export (net).

    A bet's current rows are those in the last file that contains it, regardless of status, so a
    later void excludes it. Identical current rows are deduplicated; rows without a bet id are not.
    """
    has_id = F.isnotnull("BetId")
    latest_exports = (
        bets.filter(has_id)
        .groupBy("BetId")
        .agg(F.max("file_seq").alias("file_seq"), F.lit(1).alias("current"))
    )
    # Rows without a bet id are not deduplicated, so they are grouped by keys and amounts only.
    keys = ["BetId", "file_seq", "MatchId"]
    value_cols = [
        _hash_long_strings(name, dtype)
        for name, dtype in bets.dtypes
        if name not in keys
    ]
    amounts = [bet_turnover().alias("turnover"), bet_winlost().alias("winlost")]
    distinct_bets = (
        bets.filter(is_valid_row(BETS) & F.isnotnull("MatchId"))
        .groupBy(*keys, *(F.when(has_id, column) for column in value_cols), *amounts)
        .agg(F.count("*").alias("gross"))
    )
    return (
        distinct_bets.join(latest_exports, ["BetId", "file_seq"], "left")
        .withColumn("net", F.when(has_id, F.col("current")).otherwise(F.col("gross")))
        .groupBy("MatchId")
        .agg(
            *(
                coalesce_zero(F.sum(F.col(weight) * F.col(amount))).alias(
                    f"{weight}_{amount}"
                )
                for weight in ("gross", "net")
                for amount in ("turnover", "winlost")
            )
        )
    )


def _count_bets_file_deliveries(outcomes: DataFrame) -> DataFrame:
    """Count processed ``deliveries`` per bets file, omitting files that have none."""
    processed = outcomes.filter(
        (F.col("outcome") == PROCESSED) & (F.col("feed") == BETS)
    )
    return processed.groupBy("file_seq").agg(F.count("*").alias("deliveries"))


def _hash_long_strings(name: str, dtype: str) -> Column:
    """Replace a column's long strings with their SHA-256 hash to reduce shuffle size."""
    value = F.col(quoted(name))
    if dtype != "string":
        return value
    return F.when(F.octet_length(value) >= 64, F.sha2(value, 256)).otherwise(value)
