"""Test decontamination against a brute-force n-gram search. Benchmark items are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from matchledger.llm import queries
from matchledger.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    numbered,
    prose,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - 9)):
                ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 900, "block_bytes": 400}])
def test_hits_match_brute_force_search(make, sizes):
    rng = random.Random(1)
    passages = [prose(rng, num_words) for num_words in (30, 10, 11, 9, 3, 60)]
    items = [
        *zip((2, 10, 9, 100, 7, 8), passages),
        (11, passages[0]),
        (11, passages[0]),
    ]
    items += [(None, "naïve Éa"), (12, None), (13, "?!"), (14, "ab ab")]
    texts = [
        f"{prose(rng, 20)} {text.upper().replace(' ', ',  ')}." for text in passages
    ]
    texts += [
        *passages,
        *(text[: len(text) // 2] for text in passages),
        " ".join(passages * 2),
    ]
    texts += [
        *passages[1].rsplit(" ", 1),
        prose(rng, 60_000) + " " + passages[2],
        *EDGE_CASE_TEXTS,
    ]
    docs = [*numbered(texts), (0, texts[0]), (None, passages[0])]
    contamination = find_contamination(
        make(DOCS_SCHEMA, docs), make(ITEMS_SCHEMA, items), **sizes
    )
    hits = contamination.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_same_rows(hits, brute_force_contamination(docs, items))


def test_removes_contaminated_spans_or_drops_documents(make):
    docs = with_conflicting_columns(
        make(DOCS_SCHEMA, [(1, "é😀 One, two three! x"), (2, "one x"), (3, None)])
    )
    items = make(ITEMS_SCHEMA, [(1, "one two"), (2, "two three")])
    redacted = remove_contaminated_spans(docs, items)
    filtered = drop_contaminated(docs, items)
    assert redacted.columns == filtered.columns == docs.columns
    assert_same_rows(
        redacted.select("doc_id", "text"), [(1, "é😀 ! x"), (2, "one x"), (3, None)]
    )
    assert_same_rows(filtered, docs.filter("doc_id > 1").collect())
    assert find_contamination(docs, items).first().hits == "mine"


def test_handles_empty_documents_or_benchmark(make):
    assert find_contamination(
        make(DOCS_SCHEMA), make(ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()
    contamination = find_contamination(
        make(DOCS_SCHEMA, [(1, "a b")]), make(ITEMS_SCHEMA)
    )
    assert_same_rows(contamination, [(1, "a b", 2, 0, [], [])])


def test_benchmark_contamination_on_sample_data(spark, sample):
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    hits = brute_force_contamination(
        docs, read_sample_rows(sample, "benchmark", "item_id", "text")
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), bool(ids)) for *counts, ids in hits
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, str(sample)), expected)
