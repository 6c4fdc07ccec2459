"""Test repeated passage removal against a brute-force sliding-window implementation."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import Row

from matchledger.llm import queries
from matchledger.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    prose,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)


def brute_force_repeated_passages(docs, width):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(text) - width + 1):
            min_rank_by_window.setdefault(text[start : start + width], rank)
    for doc_id, rank, text in docs:
        removal_mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                removal_mask[start : start + width] = [True] * width
        runs = groupby(range(len(text)), removal_mask.__getitem__)
        removed_runs = (list(run) for is_removed, run in runs if is_removed)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [
            Row(start=run[0], end=run[-1] + 1) for run in removed_runs
        ], kept_bytes


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "occurrences_per_shard": 3}),
        (9, {"block_bytes": 90_000}),
    ],
)
def test_removed_passages_match_brute_force(make, relays, width, sizes):
    rng = random.Random(2)
    shared_passage = prose(rng, 40)
    base = prose(rng, 400)
    texts = [
        f"{prose(rng, rng.randrange(9))} {shared_passage} {prose(rng, 3)}"
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, base, n_edits) for n_edits in range(12)
    ] + EDGE_CASE_TEXTS * 2
    texts += [
        "q" * 49,
        "q" * 49,
        "q" * 50,
        "q" * 51,
        base[:30],
        base[30:60],
        prose(rng, 30) * 3,
    ]
    texts += ["é" + "w" * 49, "ĩ" + "w" * 49, prose(rng, 30_000) + base]
    rng.shuffle(texts)
    docs = [*numbered(texts), (5, texts[5]), (5, base), (None, base), (None, "z" * 60)]
    docs += [(None, "z" * 60), (-(2**63), shared_passage), (2**63 - 2, shared_passage)]
    cleaned = remove_repeated_passages(
        with_conflicting_columns(make(DOCS_SCHEMA, docs)), width, **sizes
    )
    assert_same_rows(cleaned, brute_force_repeated_passages(docs, width))


def test_handles_empty_input_and_texts_shorter_than_window(make):
    assert remove_repeated_passages(make(DOCS_SCHEMA)).isEmpty()
    cleaned = remove_repeated_passages(make(DOCS_SCHEMA, [(1, None), (2, "ab")]))
    assert_same_rows(cleaned, [(1, 0, [], b""), (2, 2, [], b"ab")])


def test_repeated_bytes_query_on_sample_data(spark, sample):
    cleaned = brute_force_repeated_passages(
        read_sample_rows(sample, "documents", "doc_id", "text"), 50
    )
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in cleaned
    ]
    assert_same_rows(queries.repeated_bytes(spark, str(sample)), expected)
