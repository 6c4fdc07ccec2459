"""K-means clustering of matches by their opening and last implied home win probability."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import implied_probability
from matchledger.reports.prices import get_price_columns
from matchledger.session import run_concurrently
from matchledger.sources.scratch import materialize_with_metric

_FEATURE_COLUMNS = ("first_home_chance", "last_home_chance")
_GRID_SIZES = (2**7, 2**12, 2**24, 2**48)
_NEGLIGIBLE_FRACTION = 0.01


def cluster_odds_movement(
    matches: DataFrame, num_clusters: int = 6, num_restarts: int = 8
) -> DataFrame:
    """Assign a ``cluster_id`` to every match with valid opening and last three-way prices."""
    home_probs = (
        implied_probability(get_price_columns(stage)) for stage in ("First", "Last")
    )
    points = (
        matches.select("MatchId", *home_probs)
        .toDF("MatchId", *_FEATURE_COLUMNS)
        .dropna()
    )
    model = _fit(points, num_clusters, num_restarts)
    if model is None:
        return points.withColumn("cluster_id", F.lit(0))
    return model.transform(points.withColumn("features", _features())).drop("features")


def _fit(points: DataFrame, num_clusters: int, num_restarts: int) -> KMeansModel | None:
    """Return the best of several k-means fits, or None with fewer than two distinct points.

    Points are binned into grid cells in one pass, and k-means iterates over the weighted cells.
    The grid is refined unless the within-cell squared error is negligible relative to the model's.
    """
    kmeans = KMeans(
        k=num_clusters, weightCol="matches", predictionCol="cluster_id", tol=1e-3
    )
    param_maps = [{kmeans.seed: seed} for seed in range(num_restarts)]
    best_model = None
    for grid_size in _GRID_SIZES:
        cells = points.groupBy(
            *(F.floor(F.col(name) * grid_size) for name in _FEATURE_COLUMNS)
        ).agg(
            *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS),
            F.count("*").alias("matches"),
            (F.count("*") * sum(map(F.var_pop, _FEATURE_COLUMNS))).alias("scatter"),
        )
        weighted_df = cells.select(_features().alias("features"), "matches", "scatter")
        metrics = F.struct(F.count("*"), F.zeroifnull(F.sum("scatter")))
        weighted_df, (num_cells, binning_error) = materialize_with_metric(
            weighted_df, metrics
        )
        if num_cells > 1:
            models = run_concurrently(
                points.sparkSession, partial(kmeans.fit, weighted_df), param_maps
            )
            best_model = min(models, key=lambda model: model.summary.trainingCost)
        if binning_error <= _NEGLIGIBLE_FRACTION * (
            best_model.summary.trainingCost if best_model else 0
        ):
            break
    return best_model


def _features() -> Column:
    return array_to_vector(F.array(*_FEATURE_COLUMNS))
