"""Test per-document near-duplicate link counts against a brute-force pairwise comparison."""

import random

from matchledger.llm import queries
from matchledger.llm.near_duplicates import groups_with_link_counts
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    numbered,
    prose,
    split_words,
)


def make_corpus():
    rng = random.Random(21)
    base_texts = [prose(rng, 100) for _ in range(2)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(4))
        for base in base_texts
        for _ in range(30)
    ]
    return [*texts, *texts[:7], prose(rng, 100), *EDGE_CASE_TEXTS * 2]


def brute_force_link_counts(texts):
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {(*words[i : i + 5],) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    neighbors = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if left and 4 * len(left & right) >= 3 * len(left | right)
        }
        for left in shingle_sets
    ]
    roots = list(range(len(shingle_sets)))
    for _ in shingle_sets:
        roots = [
            min(roots[j] for j in adjacent | {i})
            for i, adjacent in enumerate(neighbors)
        ]
    return [
        (i, len(shingles), roots[i], len(neighbors[i] - {i}))
        for i, shingles in enumerate(shingle_sets)
    ]


def test_pair_in_multiple_cells_is_counted_once(make):
    texts = make_corpus()
    docs = make(DOCS_SCHEMA, [*numbered(texts), (None, "x")])
    expected = [*brute_force_link_counts(texts), (None, 1, None, 0)]
    assert_same_rows(groups_with_link_counts(docs, block_sets=6), expected)


def test_near_duplicates_query_counts_links(spark, make, tmp_path):
    texts = make_corpus()
    make(DOCS_SCHEMA, numbered(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(
        queries.near_duplicates(spark, str(tmp_path)), brute_force_link_counts(texts)
    )
