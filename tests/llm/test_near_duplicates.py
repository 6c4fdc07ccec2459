"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from matchledger.llm import queries
from matchledger.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    numbered,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_link_counts import brute_force_link_counts


def shingles(text):
    words = tuple(split_words(ascii_lower(text)))
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(docs):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            overlap
            and None not in (left_id, right_id)
            and 4 * overlap >= 3 * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_set), min(groups[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ]


def make_edge_case_documents():
    rng = random.Random(3)
    base = prose(rng, 150)
    common_prefix = prose(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(70)]
    texts += [f"{common_prefix} {prose(rng, rng.randrange(30))}" for _ in range(30)]
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    # Pairs with Jaccard similarity of exactly 3/4 and 5/7.
    texts += [
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "a b c d e f g h i",
        "a b c d e f g h i j k",
    ]
    long_text = prose(rng, 40_000)
    texts += [
        *chain,
        *EDGE_CASE_TEXTS * 2,
        "Short  text",
        "short\ntext",
        "É",
        "é",
        long_text,
        long_text + " end",
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (7, texts[7]),
        (900, base),
        (900, chain[3]),
        (None, base),
        (-5, common_prefix),
    ]
    return numbered(texts) + id_edge_cases


@pytest.mark.parametrize("sizes", [{}, {"block_sets": 6, "screen_bytes": 30_000}])
def test_groups_match_brute_force(make, relays, request, sizes):
    if sizes:
        request.getfixturevalue("no_broadcasts")
    docs = make_edge_case_documents()
    assert_same_rows(
        near_duplicate_groups(make(DOCS_SCHEMA, docs), **sizes),
        brute_force_near_duplicates(docs),
    )


@pytest.mark.parametrize("sizes", [{}, {"block_sets": 12}])
def test_jaccard_join_finds_all_similar_pairs_of_distinct_texts(make, sizes):
    docs = make_edge_case_documents()
    valid_docs = [
        (doc_id, text)
        for doc_id, text in docs
        if doc_id is not None and split_words(text)
    ]
    min_id_by_text = {text: doc_id for doc_id, text in sorted(valid_docs, reverse=True)}
    shingle_sets = [(doc_id, shingles(text)) for text, doc_id in min_id_by_text.items()]
    max_similarities = {}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap, pair = len(left & right), (
            min(left_id, right_id),
            max(left_id, right_id),
        )
        similarity = overlap / (len(left) + len(right) - overlap)
        if left_id != right_id and similarity >= max_similarities.get(pair, 0.75):
            max_similarities[pair] = similarity
    assert {0.75, 1.0} <= set(max_similarities.values())

    joined = jaccard_join(with_conflicting_columns(make(DOCS_SCHEMA, docs)), **sizes)
    assert_same_rows(
        joined.pairs,
        [(*pair, similarity) for pair, similarity in max_similarities.items()],
    )
    duplicates = [
        (doc_id, min_id_by_text[text])
        for doc_id, text in valid_docs
        if doc_id != min_id_by_text[text]
    ]
    assert_same_rows(joined.copies, duplicates)


def test_blank_texts_do_not_link_existing_groups(make):
    docs = [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "b"),
        (1, ""),
        (3, ""),
        (2, " \n"),
        (4, " \n"),
    ]
    assert_same_rows(
        near_duplicate_groups(make(DOCS_SCHEMA, docs)),
        brute_force_near_duplicates(docs),
    )


def test_shuffle_bytes_per_word_are_bounded_for_near_duplicates(
    make, no_broadcasts, shuffled_bytes
):
    rng = random.Random(17)
    originals = [prose(rng, 1000) for _ in range(100)]
    docs = numbered(
        [
            text
            for original in originals
            for text in (original, apply_random_edits(rng, original, 2))
        ]
    )
    groups = near_duplicate_groups(make(DOCS_SCHEMA, docs), percent=50)
    assert shuffled_bytes() < 40 * 1000 * len(docs)
    expected = [(doc_id, doc_id - doc_id % 2) for doc_id, _ in docs]
    assert_same_rows(groups.select("doc_id", "component_id"), expected)


def test_deduplication_keeps_one_row_per_group(make):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (4, None),
        (5, None),
        (None, "c"),
    ]
    docs = with_conflicting_columns(make(DOCS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_empty_input_returns_empty_results(make):
    assert drop_near_duplicates(make(DOCS_SCHEMA)).isEmpty()
    assert all(df.isEmpty() for df in jaccard_join(make(DOCS_SCHEMA)))


def test_near_duplicates_query_on_sample_data(spark, sample):
    docs = read_sample_rows(sample, "documents", "doc_id", "text")
    link_counts = brute_force_link_counts([text for _, text in docs])
    expected = [
        (*row, n_links)
        for row, (*_, n_links) in zip(brute_force_near_duplicates(docs), link_counts)
    ]
    assert_same_rows(queries.near_duplicates(spark, str(sample)), expected)
