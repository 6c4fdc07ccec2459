"""Gradient-boosted trees for binary classification, trained and scored with SQL expressions only.

Features are binned and identical rows are aggregated once up front. Each level of each tree then
needs one aggregation over all rows, and only a fixed-size histogram is collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.columns import quoted
from matchledger.sources.scratch import materialize, temporary_folder

# Added to each leaf's Hessian sum to shrink the values of leaves with little supporting data.
_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass
class Tree:
    """A decision tree rooted at node 1. Values <= threshold go to ``2n``, others to ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_expr: Callable[[int], str] | None = None, node: int = 1) -> str:
        """Build the SQL for a row's leaf value, or for ``leaf_expr`` applied to its leaf id."""
        if node not in self.splits:
            return leaf_expr(node) if leaf_expr else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(leaf_expr, 2 * node)
        right = self.sql(leaf_expr, 2 * node + 1)
        return f"IF({quoted(feature)} <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """A binary classifier whose log odds are the ``prior`` plus one leaf value from each tree."""

    prior: float
    trees: list[Tree] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        trees: int = 10,
        depth: int = 3,
        learning_rate: float = 0.5,
        num_bins: int = 16,
    ) -> BoostedTrees:
        """Minimise the logistic loss on all rows whose boolean ``label`` is not null.

        Null feature values sort above all others. With no training rows, the model predicts 0.5.
        """
        train_df = rows.filter(F.isnotnull(label))
        # Rounding limits the number of distinct values an exact percentile keeps in memory.
        quantiles = [i / num_bins for i in range(num_bins)]
        edge_aggs = (
            F.percentile(F.round(quoted(name), 3), quantiles) for name in features
        )
        count, positives, *edges = train_df.agg(
            F.count("*"), F.count_if(label), *edge_aggs
        ).first()
        model = cls(math.log((positives + 1) / (count - positives + 1)))
        if not count:
            return model
        binned_df = train_df.groupBy(*map(_bin_upper_edge, features, edges)).agg(
            F.count("*").alias("_rows"), F.count_if(label).alias("_positive")
        )
        with temporary_folder(rows.sparkSession, "boosting") as scratch_dir:
            binned_df = materialize(binned_df, scratch_dir)
            for _ in range(trees):
                tree = _grow(
                    binned_df, features, model.probability(), depth, learning_rate
                )
                if not tree.splits:
                    break
                model.trees.append(tree)
        return model

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        log_odds = " + ".join(
            [f"{self.prior!r}D", *(tree.sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def _bin_upper_edge(feature: str, edges: list[float] | None) -> Column:
    """Map a value to its bin's upper edge, so thresholds split raw and binned values alike."""
    value = F.col(quoted(feature))
    bins = (F.when(value <= edge, edge) for edge in sorted(set(edges or ())))
    return F.coalesce(*bins, F.lit(math.inf)).alias(feature)


def _grow(
    binned_df: DataFrame,
    features: Sequence[str],
    prob: Column,
    depth: int,
    learning_rate: float,
) -> Tree:
    gradients_df = binned_df.withColumn("_chance", prob).selectExpr(
        "*",
        "_positive - _rows * _chance AS _residual",
        "_rows * _chance * (1 - _chance) AS _curvature",
    )
    explode_expr = (
        f"posexplode(array({', '.join(map(quoted, features))})) AS (feature, edge)"
    )
    tree, frontier = Tree(), [1]
    while frontier and frontier[0] < 2**depth:
        histograms = defaultdict(list)
        histogram_df = (
            gradients_df.selectExpr(f"{tree.sql(str)} AS node", "*")
            .selectExpr("node", explode_expr, "_residual", "_curvature")
            .groupBy("node", "feature", "edge")
            .sum("_residual", "_curvature")
        )
        for node, feature, *bin_stats in sorted(histogram_df.collect()):
            histograms[node, features[feature]].append(bin_stats)
        parents, frontier = frontier, []
        for node in parents:
            splits = (
                (*split, feature)
                for feature in features
                for split in _candidate_splits(histograms[node, feature])
            )
            gain, edge, values, feature = max(
                splits, default=(0, 0, (), ""), key=lambda s: s[0]
            )
            if gain >= _MIN_GAIN:
                tree.splits[node] = feature, edge
                for child, value in enumerate(values, 2 * node):
                    tree.values[child] = round(learning_rate * value, 9)
                    frontier.append(child)
    return tree


def _candidate_splits(
    histogram: list[list[float]],
) -> list[tuple[float, float, list[float]]]:
    """Return the gain, threshold and two leaf values for each split of the sorted bins."""
    residual, hessian = (sum(bin_stats[i] for bin_stats in histogram) for i in (1, 2))
    splits, left_residual, left_hessian = [], 0.0, 0.0
    for edge, bin_residual, bin_hessian in histogram[:-1]:
        left_residual = left_residual + bin_residual
        left_hessian = left_hessian + bin_hessian
        children = (left_residual, left_hessian), (
            residual - left_residual,
            hessian - left_hessian,
        )
        gain = sum(resid**2 / (hess + _L2_PENALTY) for resid, hess in children)
        gain -= residual**2 / (hessian + _L2_PENALTY)
        # Floating-point sums vary slightly between runs, so round to keep tie-breaking stable.
        gain = float(f"{gain:.9g}")
        splits.append(
            (gain, edge, [resid / (hess + _L2_PENALTY) for resid, hess in children])
        )
    return splits
