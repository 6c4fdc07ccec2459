"""Document quality filtering with count-based heuristics and per-language perplexity bounds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.llm import arrays
from matchledger.llm.kneser_ney import NgramModel
from matchledger.llm.near_duplicates import drop_near_duplicates
from matchledger.llm.tasks import (
    broadcast_if_small,
    map_texts,
    releasing_shuffles,
    with_fields,
)
from matchledger.llm.texts import WHITE_SPACE, Texts
from matchledger.sources.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Texts with this shingle similarity would lower each other's perplexity, so train on only one.
NEAR_DUPLICATE_PERCENT = 50

_SIGNALS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint"""
# UTF-8 continuation bytes.
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def with_signals(docs: DataFrame) -> DataFrame:
    """Add quality signals counted over each full ``text``; all are 0 for null text.

    The signals are ``n_words``, split on whitespace; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words in any 5-gram that occurs more than once in the text.
    """
    return with_fields(docs, map_texts(docs, _compute_signals, _SIGNALS_SCHEMA))


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    upper_multiplier: float = 3.0,
    lower_multiplier: float = 3.0,
) -> DataFrame:
    """Evaluate each row of ``docs``, which must have ``doc_id``, ``text`` and ``lang``.

    Returns ``doc_id``, the counts of :func:`with_signals`, ``base_failed`` (too short or too
    repetitive), ``kept``, ``lang``, ``perplexity``, and the bounds ``min_perplexity`` and
    ``max_perplexity``. A document is kept if it passes the rules and is within the bounds: very
    high perplexity indicates noise, and very low perplexity indicates boilerplate shared by
    otherwise different texts.

    The bounds are computed per language from the log perplexities of documents that pass the
    rules. On either side, the spread is the distance from the median to the quartile. The bounds
    lie ``lower_multiplier`` and ``upper_multiplier`` spreads beyond the quartiles, and widen for
    short documents, whose mean has a larger standard error. Without a ``model``, one is trained on
    ``docs`` after removing exact and near duplicates, so that duplication cannot lower a text's
    perplexity.

    Text that is null or has no words fails the rules and has a null perplexity. A null language
    forms its own group. Duplicate rows are each evaluated, and other columns are ignored.
    """
    texts = docs.select("doc_id", "lang", F.col("text").cast("string"))
    model = model or NgramModel.count(_deduplicate_texts(texts))
    n_words = F.col("n_words")
    log_perplexity = F.log("perplexity")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics = model.with_perplexity(
        texts, signals=map_texts(texts, _compute_signals, _SIGNALS_SCHEMA)
    )
    scored = materialize(
        metrics.select("doc_id", "lang", "perplexity", "signals.*")
    ).withColumns({"base_failed": failed, "language": F.xxhash64("lang")})
    # Rounding limits the number of distinct values that an exact percentile holds in memory.
    language_stats = (
        scored.filter(~F.col("base_failed"))
        .groupBy("language")
        .agg(
            F.percentile(F.round(log_perplexity, 3), [0.25, 0.5, 0.75]).alias(
                "quartiles"
            ),
            F.exp(F.median(F.round(F.log(n_words), 2))).alias("usual_words"),
        )
    )
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    length_factor = F.sqrt(F.greatest(F.try_divide("usual_words", n_words), F.lit(1.0)))
    # Enforce a minimum spread, so that a language with near-identical scores still has a margin.
    low_margin = lower_multiplier * F.greatest(median - q1, F.lit(0.1)) * length_factor
    high_margin = upper_multiplier * F.greatest(q3 - median, F.lit(0.1)) * length_factor
    bounds = {
        "min_perplexity": F.exp(q1 - low_margin),
        "max_perplexity": F.exp(q3 + high_margin),
    }
    in_bounds = F.coalesce(F.col("perplexity").between(*bounds.values()), F.lit(False))
    return scored.join(broadcast_if_small(language_stats), "language", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & in_bounds).alias("kept"),
        "lang",
        "perplexity",
        *(bound.alias(name) for name, bound in bounds.items()),
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Keep one row per group of exact and near duplicates, even if ids are null or not unique."""
    doc_id = F.col("doc_id").try_cast("bigint")
    # Duplicate ids would link unrelated texts, but unique ids compress far better than hashes.
    ids_are_unique = texts.select(F.count_distinct(doc_id) == F.count("*")).first()[0]
    keyed = texts.select(
        (doc_id if ids_are_unique else F.xxhash64("text")).alias("doc_id"), "text"
    )
    with releasing_shuffles(texts.sparkSession):
        return drop_near_duplicates(keyed, percent=NEAR_DUPLICATE_PERCENT)


def _compute_signals(column: pa.Array) -> pa.Array:
    texts = Texts.of(column)
    words = texts.split(WHITE_SPACE)
    lines = texts.split(b"\n")

    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    keys = np.sort((lines.owners() << 32 | lines.numbered()[0])[has_word])
    duplicate_lines = np.bincount(
        keys[~arrays.is_run_start(keys)] >> 32, minlength=len(texts)
    )

    starts, text_idx = words.windows(REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[starts] + arrays.mix64(text_idx)
    order = np.argsort(keys)
    _, lengths = arrays.find_runs(keys[order])
    repeat_starts = starts[order[np.repeat(lengths > 1, lengths)]]
    in_repeat = arrays.coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
    )
    return arrays.as_struct(
        n_words=words.counts,
        word_chars=texts.sizes - texts.count(WHITE_SPACE + _CONTINUATION_BYTES),
        n_symbols=texts.count(SYMBOLS),
        n_dup_lines=duplicate_lines,
        n_repeat_words=arrays.segment_sums(in_repeat, words.offsets),
    )
