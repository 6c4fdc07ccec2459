"""A trigram index of documents, searched with Boolean queries derived from regular expressions.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). Every text that
matches a regex also satisfies its query, so the index produces no false negatives.
"""

from __future__ import annotations

import operator
import re
import sys
from collections.abc import Iterable, Sequence
from functools import reduce
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_parser = import_module("re._parser" if sys.version_info >= (3, 11) else "sre_parse")

# Maximum number of matching strings to enumerate for a subexpression.
_MAX_STRINGS = 32
# Syntax that Python parses differently from Java, which evaluates the regexes.
_AMBIGUOUS = re.compile(r"&&|\[[^\]]*\[|\\[v0]|\(\?[a-zA-Z]*[uUx]")
# Long texts are indexed in chunks of this many bytes.
_CHUNK_BYTES = 4096


class Clause(NamedTuple):
    """An AND of ``parts`` if ``needs_all``, otherwise an OR. An empty AND matches every text."""

    needs_all: bool
    parts: frozenset[Clause | str]


Query = Clause | str
MATCH_ALL = Clause(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query for the lowercase trigrams ``pattern`` requires, or ``MATCH_ALL`` if none."""
    if _AMBIGUOUS.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_to_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def posting_block(doc_id: Column) -> Column:
    """Return the document's block: 64 consecutive ids share a bitmap. A null id is treated as 0."""
    return F.shiftright(_numeric_doc_id(doc_id), 6)


def posting_bit(doc_id: Column) -> Column:
    """Return the document's bitmask within the bitmaps of its block."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        _numeric_doc_id(doc_id).bitwiseAND(63).cast("int"),
    )


def trigram_index(docs: DataFrame) -> DataFrame:
    """Index the lowercased texts, with one posting ``bitmap`` per byte ``trigram`` and ``block``.

    The index can be persisted for reuse across searches. Otherwise, Spark pushes a search's
    trigram filter down below the shuffle, so only the requested postings are computed.
    """

    def explode_positions(text_col: str, step: int) -> Column:
        last_start = F.greatest(F.length(text_col) - 2, F.lit(1))
        return F.explode(F.sequence(F.lit(1), last_start, F.lit(step))).alias("place")

    doc_id = F.col("doc_id")
    lowercase_bytes = F.lower(F.col("text").cast("string")).cast("binary")
    chunk = F.substring("folded", F.col("place"), _CHUNK_BYTES + 2)
    return (
        docs.select(posting_block(doc_id), posting_bit(doc_id), lowercase_bytes)
        .toDF("block", "bit", "folded")
        .select("*", explode_positions("folded", _CHUNK_BYTES))
        .select("block", "bit", chunk.alias("piece"))
        .select("*", explode_positions("piece", 1))
        .withColumn("trigram", F.substring("piece", F.col("place"), 3).cast("string"))
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("bitmap"))
    )


def search(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with its candidate ``bitmaps``, one per query."""
    query_trigrams = sorted(set().union(*map(_collect_trigrams, queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "bitmap")))
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*map(_query_bitmap, queries)).alias("bitmaps"))
        .filter(F.exists("bitmaps", lambda bitmap: bitmap != 0))
    )


def _numeric_doc_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(0))


def _collect_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_collect_trigrams, query.parts))
    )


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0))
    combine = Column.bitwiseAND if query.needs_all else Column.bitwiseOR
    return reduce(combine, map(_query_bitmap, sorted(query.parts, key=repr)))


def _build_clause(needs_all: bool, parts: Iterable[Query]) -> Query:
    parts = set(parts)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    same_op_clauses = {
        part
        for part in parts
        if isinstance(part, Clause) and part.needs_all == needs_all
    }
    parts = reduce(
        operator.or_,
        (part.parts for part in same_op_clauses),
        frozenset(parts - same_op_clauses),
    )
    return next(iter(parts)) if len(parts) == 1 else Clause(needs_all, parts)


def _strings_to_query(strings: set[str]) -> Query:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in strings
    )
    return _build_clause(
        False, (_build_clause(True, trigrams) for trigrams in trigram_lists)
    )


def _sequence_to_query(items: Iterable[tuple]) -> Query:
    """Convert a sequence of parsed regex items to an AND query.

    Each run of enumerable items requires one of its strings; other items add their own subqueries.
    """
    conjuncts, run_strings = [], {""}
    for opcode, argument in items:
        strings = _expand_item(opcode, argument)
        if extended := _cross_concat(run_strings, strings):
            run_strings = extended
            continue
        conjuncts.append(_strings_to_query(run_strings))
        run_strings = strings or {""}
        if opcode is _parser.SUBPATTERN:
            conjuncts.append(_sequence_to_query(argument[-1]))
        elif opcode is _parser.BRANCH:
            conjuncts.append(_build_clause(False, map(_sequence_to_query, argument[1])))
        elif opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT):
            conjuncts.append(
                _sequence_to_query(list(argument[2]) * min(argument[0], 3))
            )
    return _build_clause(True, [*conjuncts, _strings_to_query(run_strings)])


def _expand_item(opcode: object, argument: object) -> set[str] | None:
    """Return all ASCII strings a regex item can match, lowercased, or None if not enumerable."""
    if opcode is _parser.LITERAL:
        return _expand_item(_parser.RANGE, (argument, argument))
    if opcode is _parser.RANGE and argument[1] < 128:
        return _union_alternatives(
            {chr(code).lower()} for code in range(argument[0], argument[1] + 1)
        )
    if opcode is _parser.IN:
        return _union_alternatives(_expand_item(*member) for member in argument)
    if opcode is _parser.BRANCH:
        return _union_alternatives(map(_expand_sequence, argument[1]))
    if opcode is _parser.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT) and argument[1] <= 3:
        min_count, max_count, items = argument
        return _union_alternatives(
            _expand_sequence([*items] * count)
            for count in range(min_count, max_count + 1)
        )
    if opcode in (_parser.AT, _parser.ASSERT, _parser.ASSERT_NOT):
        return {""}
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return reduce(_cross_concat, (_expand_item(*item) for item in items), {""})


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_STRINGS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_alternatives(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives:
        return None
    strings = set().union(*alternatives)
    return strings if len(strings) <= _MAX_STRINGS else None
