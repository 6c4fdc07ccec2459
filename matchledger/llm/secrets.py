"""Detect and redact credentials using only built-in DataFrame functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with
no required trigrams runs on every document.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.columns import evaluate_once
from matchledger.llm import trigrams
from matchledger.llm.spans import let, replace_spans, running_totals
from matchledger.llm.tasks import broadcast_if_small, unique_column_name

SECRETS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class SecretRule(NamedTuple):
    """A detection rule that reports the leftmost, non-overlapping matches of ``pattern``.

    A match counts only if capture group ``group`` has at least ``min_length`` characters.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and token assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the published formats of widely used keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)(?<![a-z])bearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of every match in ``text``.

    Offsets are in code points and end-exclusive. Matches are sorted by start, then by rule order,
    and matches of different rules may overlap. An existing ``secrets`` column is replaced. A null
    text has no secrets. Rows with a null or duplicate ``doc_id`` share postings but are verified
    individually.

    Args:
        rules: One or more rules.
        index: An optional precomputed :func:`trigrams.trigram_index` of these documents.
    """
    queries = {rule: trigrams.trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    block_col = unique_column_name(docs, "block")
    bitmaps_col = unique_column_name(docs, "bitmaps")
    if indexed_rules:
        index = trigrams.trigram_index(docs) if index is None else index
        index_hits = trigrams.search(index, [queries[rule] for rule in indexed_rules])
        candidates = broadcast_if_small(index_hits.toDF(block_col, bitmaps_col))
        docs = docs.join(
            candidates,
            trigrams.posting_block(F.col("doc_id")) == F.col(block_col),
            "left",
        )

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return F.lit(True)
        return (
            F.col(bitmaps_col)[indexed_rules.index(rule)].bitwiseAND(
                trigrams.posting_bit(F.col("doc_id"))
            )
            != 0
        )

    text = F.col("text").cast("string")
    matches_by_rule = (
        F.when(
            is_candidate(rule),
            F.when(
                text.rlike(rule.pattern), _find_rule_matches(text, rule, rule_index)
            ),
        )
        for rule_index, rule in enumerate(rules)
    )
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.flatten(F.array_compact(F.array(*matches_by_rule)))),
        lambda match: F.struct(kinds[match["rule"]], match["start"], match["end"]),
    )
    return docs.withColumn("secrets", evaluate_once(secrets.cast(SECRETS_TYPE))).drop(
        block_col, bitmaps_col
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each merged span of secrets in ``text`` with ``marker``, keeping all rows."""
    scanned = find_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("row")), rules
    )
    redacted_text = replace_spans(F.col("text"), F.col("secrets"), marker)
    return scanned.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return the ``(start, rule, end)`` of each match of ``rule``.

    End offsets are the cumulative lengths of the matches and the gaps that precede them.
    """

    def build_spans(whole: Column, tested: Column) -> Column:
        segment_lengths = F.zip_with(
            F.slice(F.split(text, rule.pattern), 1, F.size(whole)),
            whole,
            lambda gap, match: F.length(gap) + F.length(match),
        )

        def build_span(end: Column, i: Column) -> Column:
            start = (end - F.length(whole[i])).alias("start")
            span = F.struct(start, F.lit(rule_index).alias("rule"), end.alias("end"))
            return F.when(F.length(tested[i]) >= rule.min_length, span)

        return F.array_compact(F.transform(running_totals(segment_lengths), build_span))

    pattern = F.lit(rule.pattern)
    full_matches, captures = (
        F.regexp_extract_all(text, pattern, group) for group in (0, rule.group)
    )
    return let(build_spans, whole=full_matches, tested=captures)
