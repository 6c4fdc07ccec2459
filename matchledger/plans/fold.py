"""Merge feed deltas into the match table.

:func:`apply_delta` defines the merge semantics for a single file. One join per file does not scale
to millions of files, so :func:`apply_deltas` produces the same table in a single query plan: it
resolves which of a feed's values take precedence for each match and column, and applies only those.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchledger.functions.columns import any_of, coalesce_zero, quoted
from matchledger.operators.conform import align_types, conform_schema
from matchledger.operators.joins import cogroup_by_key
from matchledger.operators.ordered import (
    with_window_aggregates,
    max_before,
    group_aggregate,
)
from matchledger.operators.upsert import (
    union_by_name,
    upsert_additive,
    upsert_by_recency,
    upsert_coalesce,
)
from matchledger.plans.deltas import compute_feed_deltas
from matchledger.schema import (
    BETS,
    FIRST_COLUMNS,
    MATCH_SCHEMA,
    ODDS,
    ODDS_COLUMNS,
    RESULT_COLUMN_MAPPING,
    RESULTS,
    TOTAL_COLUMNS,
)

_QUOTE_COLUMNS = [name for name in ODDS_COLUMNS if name != "ModifiedOn"]


def apply_delta(
    stored: DataFrame | StructType, feed: str, delta: DataFrame
) -> DataFrame:
    """Upsert one file's delta: add bet totals, overwrite results, or merge odds by timestamp."""
    if feed == BETS:
        merged = upsert_additive(stored, delta, "MatchId")
    elif feed == RESULTS:
        merged = upsert_coalesce(stored, delta, "MatchId")
    elif feed == ODDS:
        aligned = align_types(delta, MATCH_SCHEMA)
        merged = upsert_by_recency(
            stored, aligned, "MatchId", "ModifiedOn", oldest=FIRST_COLUMNS
        )
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return conform_schema(merged, MATCH_SCHEMA)


def apply_deltas(
    stored: DataFrame,
    deltas: Mapping[str, DataFrame],
    last_bets_arrival: Column,
    **size_hints,
) -> DataFrame:
    """Merge all ``deltas`` as if applied one file at a time, dropping null match ids.

    Args:
        stored: The match table. Extra columns are preserved.
        deltas: Deltas keyed by feed, with an ``arrival`` column that orders the files. If files
            from different feeds share an arrival, the bets file is applied last.
        last_bets_arrival: The arrival of the last bets file, or null if there is none. Every bets
            file fills null totals with 0 for the matches that exist at that point, even if it
            produces no delta, so this cannot be derived from ``deltas``.
        size_hints: Hints on the number of odds deltas per match; see ``with_window_aggregates``.
    """
    base = conform_schema(stored, MATCH_SCHEMA)
    # Each feed contributes its net change per match and the merge expressions for its columns.
    merge_inputs = {"stored": base}
    exprs = {name: F.col(f"stored.{quoted(name)}") for name in base.columns[1:]}
    if RESULTS in deltas:
        merge_inputs[RESULTS] = _get_latest_results(deltas[RESULTS])
        for name in RESULT_COLUMN_MAPPING:
            exprs[name] = F.coalesce(f"{RESULTS}.{name}", exprs[name])
    if ODDS in deltas:
        merge_inputs[ODDS] = _get_candidate_quotes(deltas[ODDS], base, size_hints)
        for name in _QUOTE_COLUMNS:
            exprs[name] = F.coalesce(
                f"{ODDS}.won_{name}", exprs[name], f"{ODDS}.first_{name}"
            )
        exprs["ModifiedOn"] = F.coalesce(f"{ODDS}.newest", exprs["ModifiedOn"])
    if BETS in deltas:
        merge_inputs[BETS] = _sum_bet_totals(deltas[BETS])
        zero_fill = F.when(
            _match_exists_at(
                last_bets_arrival, [feed for feed in deltas if feed != BETS]
            ),
            0.0,
        )
        for name in TOTAL_COLUMNS:
            updated_total = coalesce_zero(exprs[name]) + F.col(f"{BETS}.{name}")
            exprs[name] = F.coalesce(updated_total, exprs[name], zero_fill)
    merged = cogroup_by_key(merge_inputs, "MatchId")
    return merged.select("MatchId", *exprs.values()).toDF(*base.columns)


def _match_exists_at(arrival: Column, feeds: list[str]) -> Column:
    """Check whether a match was already stored or seen in one of ``feeds`` as of ``arrival``."""
    seen_in_feeds = (F.col(f"{feed}.arrival") <= arrival for feed in feeds)
    return arrival.isNotNull() & any_of([F.isnotnull("stored"), *seen_in_feeds])


def _sum_bet_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("MatchId").agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def _get_latest_results(deltas: DataFrame) -> DataFrame:
    """Return each match's first ``arrival`` and the last non-null value of each result column."""
    last_values = (
        F.max_by(name, _arrival_if_not_null(name)).alias(name)
        for name in RESULT_COLUMN_MAPPING
    )
    return deltas.groupBy("MatchId").agg(
        F.min("arrival").alias("arrival"), *last_values
    )


def _get_candidate_quotes(
    deltas: DataFrame, base: DataFrame, size_hints: Mapping
) -> DataFrame:
    """Return the two candidates for the final value of each odds column, per match.

    Each delta is compared with the maximum timestamp merged for its match before it arrived. It
    overwrites the opening prices if it is older, the other columns if it is newer, and both if
    only the delta's timestamp is null. The last overwrite (``won_*``) takes precedence, followed
    by the stored value and then the first non-null delta value (``first_*``).
    """
    modified_on = F.col("ModifiedOn")
    previous_max = F.col("held")
    # Stored rows have a null arrival, so they sort before the match's deltas.
    history = union_by_name(deltas, base.select("MatchId", modified_on)).filter(
        F.isnotnull("MatchId")
    )
    window_aggs = {
        "held": max_before(modified_on),
        "newest": group_aggregate(F.max, modified_on),
    }
    missing_timestamp = modified_on.isNull() & previous_max.isNotNull()
    compared = (
        with_window_aggregates(
            history, ["MatchId"], ["arrival"], window_aggs, **size_hints
        )
        .filter(F.isnotnull("arrival"))
        .withColumns(
            {
                "is_older": missing_timestamp | (modified_on < previous_max),
                "is_newer": missing_timestamp | (modified_on > previous_max),
            }
        )
    )
    agg_exprs = [F.min("arrival").alias("arrival")]
    for name in _QUOTE_COLUMNS:
        should_overwrite = F.col("is_older" if name in FIRST_COLUMNS else "is_newer")
        arrival = _arrival_if_not_null(name)
        agg_exprs.append(
            F.max_by(name, F.when(should_overwrite, arrival)).alias(f"won_{name}")
        )
        agg_exprs.append(F.min_by(name, arrival).alias(f"first_{name}"))
    # Grouping by the string timestamp keeps every aggregate fixed-width, allowing hash aggregation.
    return compared.groupBy("MatchId", "newest").agg(*agg_exprs)


def _arrival_if_not_null(name: str) -> Column:
    """Return ``arrival`` where column ``name`` is not null, and null otherwise."""
    return F.when(F.isnotnull(name), F.col("arrival"))


def consolidate_feeds(
    stored: DataFrame, feeds: Mapping[str, DataFrame], missing_price: float | None = 0.0
) -> DataFrame:
    """Merge all files in ``feeds`` in ``file_seq`` order, without writing the result."""
    column_mapping = {"file_seq": "arrival", "matchId": "MatchId"}
    deltas = {
        feed: compute_feed_deltas(
            feed, df, missing_price=missing_price
        ).withColumnsRenamed(column_mapping)
        for feed, df in feeds.items()
    }
    last_bets_arrival = (
        feeds[BETS].agg(F.max("file_seq")).scalar() if BETS in feeds else F.lit(None)
    )
    ticks = feeds[ODDS].withColumnsRenamed(column_mapping) if ODDS in feeds else None
    return apply_deltas(stored, deltas, last_bets_arrival, like=ticks)
