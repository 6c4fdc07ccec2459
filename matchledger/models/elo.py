"""Parallel computation of Elo ratings, which are defined sequentially over matches.

Teams mostly play within a league, so each league is a block that one task replays independently.
For a cross-block match, the opponent's rating comes from a message that the other block sent in an
earlier iteration. A block is replayed whenever an incoming message changes. This always converges,
as a match depends only on earlier ones, and does so quickly, as under 3 percent of the error in an
opponent's rating propagates to a team's. A league too large for one task is split into blocks of
teams. A team with too many matches for one task is split into consecutive segments (``spell``),
each initialised by a message from the previous segment.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchledger.operators.conform import empty_table
from matchledger.operators.joins import lookup_join
from matchledger.operators.ordered import BlockSplits, find_block_splits
from matchledger.operators.reduce import get_latest_rows
from matchledger.reports.teams import (
    PLAY_ORDER,
    filter_played_matches,
    team_result,
    explode_by_team,
)
from matchledger.session import get_shuffle_partitions
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

log = logging.getLogger(__name__)

_MATCHES_PER_TASK = 5_000

# A message holds a team's rating before match MatchId or, if that is null, at the end of a segment.
_MESSAGE_SCHEMA = pa.schema(
    {
        "to_block": pa.int64(),
        "team_id": pa.int64(),
        "MatchId": pa.int64(),
        "rating": pa.float64(),
        "from_block": pa.int64(),
        "is_new": pa.bool_(),
        "spell": pa.int32(),
        "played": pa.int64(),
    }
)


class EloConfig(NamedTuple):
    """Initial rating, K-factor (maximum change per match) and scale (rating gap for 10:1 odds)."""

    start: float = 1500.0
    k_factor: float = 20.0
    scale: float = 400.0

    def gain(self, rating_diff: float, result: float) -> float:
        """Return the rating change of a team ``rating_diff`` ahead for a result of 0, 0.5 or 1."""
        # This is 1 / (1 + 10 ** (-rating_diff / scale)) in a form that cannot overflow.
        expected = (1 + math.tanh(math.log(10) * rating_diff / self.scale / 2)) / 2
        return self.k_factor * (result - expected)


def team_elo(
    matches: DataFrame, rules: EloConfig = EloConfig(), tolerance: float = 1e-8
) -> DataFrame:
    """Return each team's ``rating`` after all played matches, ordered by kick-off and match id."""
    played_df = filter_played_matches(matches).where(F.isnotnull("KickOffTime"))
    with temporary_folder(matches.sparkSession, "elo") as scratch_dir:
        replay_fn = partial(_replay_block, rules, tolerance)
        messages = _replay_until_converged(
            _build_schedule(played_df, scratch_dir), replay_fn, scratch_dir
        )
        return materialize(
            messages.where(F.isnull("MatchId"))
            .groupBy("team_id")
            .agg(
                F.sum("played").alias("played"),
                F.max_by("rating", "spell").alias("rating"),
            )
        )


def _replay_until_converged(
    schedule: DataFrame, replay_fn: partial, scratch_dir: str
) -> DataFrame:
    """Replay all blocks, then only those whose incoming messages changed, until none change."""
    spark = schedule.sparkSession
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    schedule, num_rows = materialize_with_metric(schedule, F.count("*"), scratch_dir)
    # Replaying costs far more per byte than Spark assumes when it coalesces small partitions.
    num_partitions = min(
        get_shuffle_partitions(spark), num_rows // _MATCHES_PER_TASK + 1
    )

    def group_by_block(df: DataFrame) -> GroupedData:
        return (
            df.repartition(num_partitions, "block").toDF(*df.columns).groupBy("block")
        )

    retained_messages = empty_table(spark, schema)
    pending_df, inbox = schedule, retained_messages.withColumn(
        "block", F.col("to_block")
    )
    while True:
        outbox = (
            group_by_block(pending_df)
            .cogroup(group_by_block(inbox))
            .applyInArrow(replay_fn, schema)
        )
        messages = outbox.unionByName(retained_messages)
        messages, num_changed = materialize_with_metric(
            messages, F.count_if("is_new"), scratch_dir
        )
        log.debug("this sweep changed %d notes", num_changed)
        if not num_changed:
            return messages
        active_blocks = (
            messages.where("is_new").select(F.col("to_block").alias("block")).distinct()
        )
        active_blocks = materialize(active_blocks, scratch_dir)
        # Also route each message back to its sender, which needs it to detect changes.
        recipient = F.explode(F.array("to_block", "from_block"))
        inbox = messages.where(F.isnotnull("to_block")).withColumn("block", recipient)
        pending_df, inbox = (
            df.join(active_blocks, "block", "left_semi") for df in (schedule, inbox)
        )
        inactive_messages = messages.join(
            active_blocks.toDF("from_block"), "from_block", "left_anti"
        )
        retained_messages = inactive_messages.withColumn("is_new", F.lit(False))


def _build_schedule(matches: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per match for each distinct block that its two teams belong to."""
    home_result = F.when(F.col("team_id") == F.col("HomeId"), team_result()).alias(
        "home_result"
    )
    appearances = explode_by_team(matches).select(
        "team_id", "LeagueId", *PLAY_ORDER, home_result
    )
    league_counts = appearances.groupBy(
        "team_id", F.col("LeagueId").alias("league")
    ).count()
    primary_leagues = get_latest_rows(
        league_counts, ["team_id"], ["count", "league"], ["league"]
    )
    assigned_df = materialize(
        lookup_join(appearances, primary_leagues, ["team_id"]), scratch_dir
    )

    splits = find_block_splits(
        assigned_df, ["league"], ["team_id", *PLAY_ORDER]
    ) or BlockSplits(F.lit(0), F.lit(False))
    side = F.struct(
        "team_id",
        F.xxhash64("league", splits.block).alias("block"),
        F.when(splits.is_cut, F.xxhash64("league", splits.block + 1)).alias(
            "next_block"
        ),
        splits.block.alias("spell"),
    )
    return (
        assigned_df.groupBy(*PLAY_ORDER)
        .agg(
            F.max("home_result").alias("home_result"),
            F.max(F.when(F.isnotnull("home_result"), side)).alias("home"),
            F.max(F.when(F.isnull("home_result"), side)).alias("away"),
        )
        .withColumn(
            "block", F.explode(F.array_distinct(F.array("home.block", "away.block")))
        )
    )


def _replay_block(
    rules: EloConfig, tolerance: float, key: tuple, matches: pa.Table, notes: pa.Table
) -> pa.Table:
    """Replay a block's matches in order, given the previous messages, and return the new ones."""
    known = {
        message[:3]: message[3]
        for message in _iter_tuples(notes.select(_MESSAGE_SCHEMA.names[:4]))
    }
    block = _Block(key[0].as_py(), rules, tolerance, known)
    sorted_matches = matches.sort_by([(name, "ascending") for name in PLAY_ORDER])
    flattened = sorted_matches.select(
        ["MatchId", "home_result", "home", "away"]
    ).flatten()
    for match_id, home_result, *fields in _iter_tuples(flattened):
        block.play(match_id, _Side(*fields[:4]), _Side(*fields[4:]), home_result)
    return block.finish()


class _Side(NamedTuple):
    team_id: int
    block: int
    next_block: int | None
    spell: int


class _Block:
    """One block's team ratings and outgoing messages (``notes``) during an iteration."""

    def __init__(
        self, number: int, rules: EloConfig, tolerance: float, known: dict[tuple, float]
    ):
        self.number = number
        self.rules = rules
        self.tolerance = tolerance
        self.known = defaultdict(lambda: rules.start, known)
        self.ratings: dict[_Side, float] = {}
        self.played: Counter[_Side] = Counter()
        self.notes: list[tuple] = []
        # Each team's cumulative gain from matches shared with another block. Both blocks replay
        # those, so messages exclude these gains and each block adds its own, more recent value.
        self.shared_gains: dict[tuple[int, int], float] = defaultdict(float)

    def play(self, match_id: int, home: _Side, away: _Side, home_result: float) -> None:
        other_block = away.block if home.block == self.number else home.block
        rating_diff = self._enter(home, match_id, other_block) - self._enter(
            away, match_id, other_block
        )
        home_gain = self.rules.gain(rating_diff, home_result)
        for side, gain in ((home, home_gain), (away, -home_gain)):
            self.shared_gains[side.team_id, other_block] += gain
            if side.block == self.number:
                self.ratings[side] += gain
                self.played[side] += 1

    def finish(self) -> pa.Table:
        for side, rating in self.ratings.items():
            self._note(
                (side.next_block, side.team_id, None),
                rating,
                side.spell,
                self.played[side],
            )
        return (
            pa.table(list(zip(*self.notes)), _MESSAGE_SCHEMA)
            if self.notes
            else _MESSAGE_SCHEMA.empty_table()
        )

    def _enter(self, side: _Side, match_id: int, other_block: int) -> float:
        """Return a team's pre-match rating, emitting a message if the other block needs it."""
        shared_gain = self.shared_gains[side.team_id, other_block]
        if side.block != self.number:
            return self.known[self.number, side.team_id, match_id] + shared_gain
        rating = self.ratings.setdefault(
            side, self.known[self.number, side.team_id, None]
        )
        if other_block != self.number:
            self._note(
                (other_block, side.team_id, match_id), rating - shared_gain, None, None
            )
        return rating

    def _note(
        self, message_key: tuple, rating: float, spell: int | None, played: int | None
    ) -> None:
        """Emit a message. Reuse the last rating if within tolerance, to avoid undetected drift."""
        has_recipient = message_key[0] is not None
        is_new = (
            has_recipient and abs(rating - self.known[message_key]) > self.tolerance
        )
        rating = self.known[message_key] if has_recipient and not is_new else rating
        self.notes.append((*message_key, rating, self.number, is_new, spell, played))


def _iter_tuples(table: pa.Table) -> Iterator[tuple]:
    for batch in table.to_batches(10_000):
        yield from zip(*(column.to_pylist() for column in batch.columns))
