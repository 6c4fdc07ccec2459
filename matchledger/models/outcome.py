"""Model of home win, draw and away win probabilities, trained on opening prices and results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.betting import implied_probability, has_valid_prices
from matchledger.reports.prices import SELECTIONS, get_price_columns, winning_selection

# Implied probabilities get the same weight as a regression fitted on this many matches.
MARKET_WEIGHT = 300


@dataclass(frozen=True)
class OutcomeModel:
    """A multinomial regression that corrects the biases of the opening three-way prices.

    Its predictions are weighted by ``trust`` and blended with the implied probabilities, so that
    a small training set cannot produce extreme forecasts and no probability is ever 0.
    """

    regression: LogisticRegressionModel | None
    trust: float

    @classmethod
    def fit(cls, matches: DataFrame) -> OutcomeModel:
        """Fit the model on ``matches`` that have valid opening prices and a final score."""
        # The metadata keeps all three classes in the model even if one never occurred.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(SELECTIONS)}}
        label = (
            winning_selection().cast("double").alias("label", metadata=label_metadata)
        )
        priced_df = matches.filter(has_valid_prices(get_price_columns("First")))
        train_df = priced_df.select(_features(), label).filter(F.isnotnull("label"))
        num_rows = train_df.count()
        estimator = LogisticRegression(family="multinomial", maxIter=50, tol=1e-5)
        return cls(
            estimator.fit(train_df) if num_rows else None,
            num_rows / (num_rows + MARKET_WEIGHT),
        )

    def score(self, matches: DataFrame) -> DataFrame:
        """Predict ``p_home``, ``p_draw`` and ``p_away`` for matches with valid opening prices."""
        priced_df, probs = (
            matches.filter(has_valid_prices(get_price_columns("First"))),
            _market_probabilities(),
        )
        if self.regression is not None:
            priced_df = self.regression.transform(priced_df.select("*", _features()))
            priced_df = priced_df.withColumn("fitted", vector_to_array("probability"))
            probs = [
                self.trust * F.col("fitted")[i] + (1 - self.trust) * market_prob
                for i, market_prob in enumerate(probs)
            ]
        return priced_df.select("MatchId", *probs).toDF(
            "MatchId", *(f"p_{s}" for s in SELECTIONS)
        )


def _market_probabilities() -> list[Column]:
    return [
        implied_probability(get_price_columns("First"), i)
        for i in range(len(SELECTIONS))
    ]


def _features() -> Column:
    """Build a vector of log probability ratios: home versus away, and draw versus both."""
    log_home, log_draw, log_away = map(F.ln, _market_probabilities())
    return array_to_vector(
        F.array(log_home - log_away, log_draw - (log_home + log_away) / 2)
    ).alias("features")
