"""Allow or block URLs by rule, falling back to boosted trees trained on lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.llm.boosting import BoostedTrees
from matchledger.llm.spans import ascii_lower
from matchledger.llm.tasks import broadcast_if_small
from matchledger.sources.scratch import materialize, temporary_folder

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Pseudocount that smooths each suffix's block rate towards 0.5.
_SUFFIX_PRIOR = 20


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_part(url, 1))


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the matching ``rule`` and its ``verdict``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule``
    and ``verdict`` are null. A null URL, or one without ``://``, has an empty host and path.
    Existing columns with these four names are replaced.
    """
    host, path = F.col("host"), F.col("path")
    best_match = F.coalesce(
        *(
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                F.lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ),
        F.lit(None).cast("array<string>"),
    )
    parsed = urls.withColumns({"host": extract_host("url"), "path": _part("url", 2)})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


@dataclass(frozen=True)
class UrlClassifier:
    """A URL classifier: boosted ``trees`` and the host ``suffixes`` statistics used in training."""

    trees: BoostedTrees
    suffixes: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, **boosting_params: float) -> UrlClassifier:
        """Train on all ``(url, blocked)`` rows with a non-null label, including duplicates.

        ``boosting_params`` are forwarded to :meth:`BoostedTrees.fit`.
        """
        examples = labelled.filter(F.isnotnull("blocked")).select("url", "blocked")
        with temporary_folder(labelled.sparkSession, "urls") as scratch_dir:
            train_df = materialize(
                _with_lexical_features(examples).drop("url"), scratch_dir
            )
            block_rate = (F.count_if("blocked") + _SUFFIX_PRIOR / 2) / (
                F.count("*") + _SUFFIX_PRIOR
            )
            suffix_stats = broadcast_if_small(
                train_df.groupBy("suffix").agg(
                    F.round(block_rate, 3).alias("suffix_block_rate"),
                    F.round(F.log1p(F.count("*")), 3).alias("suffix_log_count"),
                )
            )
            train_df = _with_suffix_statistics(train_df, suffix_stats)
            feature_cols = [name for name in train_df.columns if name != "blocked"]
            return cls(
                BoostedTrees.fit(train_df, feature_cols, "blocked", **boosting_params),
                suffix_stats,
            )

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_probability`` column. A null ``url`` is scored as an empty string."""
        packed = urls.select("url", F.struct("*").alias("row"))
        features_df = _with_suffix_statistics(
            _with_lexical_features(packed), self.suffixes
        )
        scored_row = F.col("row").withField(
            "block_probability", self.trees.probability()
        )
        return features_df.select(scored_row.alias("row")).select("row.*")


def filter_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    labelled: DataFrame | None = None,
    max_probability: float = 0.5,
) -> DataFrame:
    """Add the :func:`apply_rules` columns and a ``block_probability``, keeping all rows.

    If no rule matches, the ``verdict`` is block when the probability exceeds ``max_probability``.
    The classifier is trained on the ``labelled`` rows ``(url, blocked)`` or, by default, on the
    rule verdicts for ``urls``. With no training data, it allows unmatched URLs.
    """
    with_verdicts = apply_rules(urls, rules)
    if labelled is None:
        labelled = with_verdicts.select(
            "url", (F.col("verdict") == BLOCK).alias("blocked")
        )
    predicted_verdict = F.when(
        F.col("block_probability") > max_probability, BLOCK
    ).otherwise(ALLOW)
    scored = UrlClassifier.fit(labelled).score(with_verdicts)
    return scored.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _with_lexical_features(df: DataFrame) -> DataFrame:
    url, host, path, query = F.coalesce("url", F.lit("")), *map(
        F.col, ("host", "path", "query")
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / F.greatest(F.length(text), F.lit(1))

    tld = F.substring_index(host, ".", -1)
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
        "extension_length": F.length(
            F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)
        ),
        "suffix_length": F.length(tld),
        "suffix": F.xxhash64(tld),
    }
    url_parts = {
        "host": extract_host("url"),
        "path": _part("url", 2),
        "query": _part("url", 3),
    }
    return df.withColumns(url_parts).withColumns(features).drop(*url_parts)


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - probability * F.log2(probability)

    return F.when(
        text != "",
        F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add_entropy_term),
    )


def _with_suffix_statistics(df: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    unseen_defaults = {"suffix_block_rate": 0.5, "suffix_log_count": 0.0}
    return (
        df.join(suffix_stats, "suffix", "left").drop("suffix").fillna(unseen_defaults)
    )
