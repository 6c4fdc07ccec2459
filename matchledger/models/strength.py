"""Match graph analysis: connected components of comparable teams, and team strength ratings."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.operators.components import connected_components
from matchledger.operators.joins import lookup_join
from matchledger.operators.ordered import get_min_block_rows
from matchledger.reports.teams import (
    filter_played_matches,
    team_result,
    explode_by_team,
)
from matchledger.sources.scratch import (
    materialize,
    materialize_with_metric,
    temporary_folder,
)

_STEPS_PER_CYCLE = 8


def team_groups(matches: DataFrame) -> DataFrame:
    """Find the connected components of the match graph, each labelled by its lowest team id."""
    edges = matches.filter(F.isnotnull("MatchId"))
    teams = connected_components(edges, "HomeId", "AwayId").toDF("team_id", "group_id")
    group_sizes = teams.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup_join(teams, group_sizes, ["group_id"]).select(
        "team_id", "group_id", "group_size"
    )


def team_strength(
    matches: DataFrame, weight: float = 0.5, tolerance: float = 1e-8
) -> DataFrame:
    """Solve ``strength = mean_result + weight * mean strength of the opponents`` for all teams.

    Uses Richardson iteration. The system's eigenvalues lie within ``weight`` of 1, and deriving
    step sizes from that interval's Chebyshev nodes roughly halves the iteration count. Each cycle
    ends with a step size of 1, so the magnitude of its last update bounds the remaining error.
    """
    if not 0 <= weight < 1:
        raise ValueError("the opponents' weight must be at least 0 and below 1")
    with temporary_folder(matches.sparkSession, "strength") as scratch_dir:
        return materialize(_solve_strengths(matches, weight, tolerance, scratch_dir))


def _solve_strengths(
    matches: DataFrame, weight: float, tolerance: float, scratch_dir: str
) -> DataFrame:
    # A self-loop with zero meetings lets one join fetch both a team's and its opponents' strengths.
    is_opponent = F.col("opponent_id") != F.col("team_id")
    edges = materialize(
        explode_by_team(filter_played_matches(matches))
        .withColumn("opponent_id", F.explode(F.array("opponent_id", "team_id")))
        .groupBy("team_id", "opponent_id")
        .agg(
            F.count_if(is_opponent).alias("meetings"),
            F.sum(F.when(is_opponent, team_result())).alias("results"),
        ),
        scratch_dir,
    )
    teams, max_degree = materialize_with_metric(
        edges.groupBy("team_id").count(), F.max("count"), scratch_dir
    )
    is_skewed = (max_degree or 0) > get_min_block_rows(matches.sparkSession)
    angles = (math.pi * (i + 0.5) / _STEPS_PER_CYCLE for i in range(_STEPS_PER_CYCLE))
    step_sizes = [*(1 / (1 - weight * math.cos(angle)) for angle in angles), 1.0]

    meetings = F.col("meetings")
    strength = F.col("strength")
    played = F.sum(meetings).alias("played")
    mean_result = (F.sum("results") / played).alias("mean_result")
    own_strength = F.max(F.when(meetings == 0, strength))
    residual = (
        mean_result + weight * F.sum(meetings * strength) / played - own_strength
    ).alias("gap")

    def update_ratings(ratings: DataFrame, step_size: float) -> DataFrame:
        opponents = ratings.select(F.col("team_id").alias("opponent_id"), strength)
        if is_skewed:
            joined_df = lookup_join(edges, opponents, ["opponent_id"])
        else:
            # The ratings are already partitioned by the join key, so a step takes one shuffle.
            joined_df = edges.join(
                opponents.hint("shuffle_hash"), "opponent_id", "left"
            )
        new_strength = (own_strength + step_size * residual).alias("strength")
        return joined_df.groupBy("team_id").agg(
            played, mean_result, new_strength, residual
        )

    ratings = teams.withColumn("strength", F.lit(0.5 / (1 - weight)))
    while True:
        updated_df = reduce(update_ratings, step_sizes, ratings)
        ratings, max_residual = materialize_with_metric(
            updated_df, F.max(F.abs("gap")), scratch_dir
        )
        if max_residual is None or max_residual * weight / (1 - weight) <= tolerance:
            return ratings.drop("gap")
