"""Test quality signals and Kneser-Ney perplexity against reference implementations."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from matchledger.llm import queries
from matchledger.llm.kneser_ney import NgramSpec, NgramModel
from matchledger.llm.quality_rules import evaluate_quality, with_signals
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    numbered,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)

DOCS_WITH_LANGUAGE_SCHEMA = f"{DOCS_SCHEMA}, lang string"


def signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        i + offset
        for i, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceNgramModel:
    def __init__(self, texts, order, prune):
        self.order = order
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            count_of_counts, discounts = Counter(counts.values()), [0.5, 1.0, 1.5]
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * scale * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                discounts = estimates if min(estimates) > 0 else discounts
            self.discounts[n] = [
                0,
                1 if prune and n > 1 else discounts[0],
                *discounts[1:],
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = (
            [None] * (self.order - 1)
            + split_words(text)
            + [None] * bool(split_words(text))
        )
        return [
            tuple(padded[i : i + self.order])
            for i in range(len(padded) - self.order + 1)
        ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not counts:
            return self.chance(ngram[1:])
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(counts.values())

    def perplexity(self, text):
        log_probs = [math.log(self.chance(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None


@pytest.mark.parametrize(("order", "prune"), [(2, True), (3, False), (3, True)])
def test_perplexity_matches_reference_with_and_without_broadcast(
    make, relays, order, prune
):
    rng = random.Random(4)
    texts = [prose(rng, rng.randrange(200)) for _ in range(40)] + EDGE_CASE_TEXTS
    reference = ReferenceNgramModel(texts, order, prune)
    context = ("ba", "be")[: order - 1]
    vocabulary = [*reference.following[()], "unseen"]
    assert sum(
        reference.chance((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = NgramModel.count(
        make(DOCS_SCHEMA, numbered(texts)), order, prune, shard_bytes=7000
    )
    eval_texts = [*texts, "ba unseen words be", prose(rng, 50)]
    docs = with_conflicting_columns(make(DOCS_SCHEMA, numbered(eval_texts)))
    for sizes in ({}, {"broadcast_bytes": 0, "block_bytes": 9000}):
        rows = sorted(model.with_perplexity(docs, **sizes).collect())
        expected = list(map(reference.perplexity, eval_texts))
        assert [row.perplexity for row in rows] == pytest.approx(expected)
        assert {row.block for row in rows} == {"mine"}


def test_large_vocabulary_has_few_hash_collisions():
    spec = NgramSpec(order=2, shards=1)
    words = [f"word{i}" for i in range(100_000)]
    keys, _ = spec.of(pa.array([" ".join(words)]))
    word_hashes = spec.suffix(keys, 1)[:-1]
    # About one 32-bit hash collision is expected at this vocabulary size.
    assert len(words) - len(set(word_hashes)) <= 10
    assert (spec.context(spec.suffix(keys, 2))[1:] == word_hashes).all()


def test_signals_match_reference(make):
    rng = random.Random(5)
    texts = [
        "a\n\n \n \na\na \na\r\nb#<>|",
        "a b c d e x a b c d e",
        *["a b c d"] * 2,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["".join(rng.choices("aé# \n", k=400)) for _ in range(20)] + [
        prose(rng, 50_000)
    ]
    actual = with_signals(make(DOCS_SCHEMA, numbered(texts))).drop("text")
    assert_same_rows(
        actual, [(doc_id, *signals(text)) for doc_id, text in numbered(texts)]
    )


def test_applies_upper_and_lower_perplexity_bounds_per_language(make):
    rng = random.Random(6)

    def make_noise():
        return " ".join(str(rng.random()) for _ in range(120))

    boilerplate = " ".join(f"clause{i}" for i in range(120))
    groups = {
        ("prose", "xx", True): [prose(rng, 120) for _ in range(100)],
        ("noise", "xx", False): [make_noise()],
        ("boilerplate", "xx", False): [boilerplate] * 8,
        ("only noise", None, True): [make_noise() for _ in range(3)],
        ("too short or repetitive", "yy", False): EDGE_CASE_TEXTS,
    }
    rows = [
        (i, text, group[1]) for i, group in enumerate(groups) for text in groups[group]
    ]
    results = evaluate_quality(
        with_conflicting_columns(make(DOCS_WITH_LANGUAGE_SCHEMA, rows))
    )
    expected = [(i, list(groups)[i][2]) for i, _, _ in rows]
    assert_same_rows(results.select("doc_id", "kept"), expected)


@pytest.mark.parametrize("has_ids", [True, False])
def test_duplicates_do_not_affect_filtering_of_junk_or_prose(make, has_ids):
    rng = random.Random(7)
    cases = [("prose", prose(rng, 120)) for _ in range(100)]
    for n_copies in range(2, 6):
        for n_edits in (0, 2):
            # Synthetic symbol spam.
            junk = " ".join("".join(rng.choices("#*$%&|<>", k=8)) for _ in range(120))
            for kind, text in (("junk", junk), ("prose", prose(rng, 120))):
                cases += [
                    (kind, apply_random_edits(rng, text, n_edits))
                    for _ in range(n_copies)
                ]
    rows = [(i if has_ids else None, text, "xx") for i, (_, text) in enumerate(cases)]
    results = evaluate_quality(make(DOCS_WITH_LANGUAGE_SCHEMA, rows))
    expected = [(kind == "junk", kind == "prose") for kind, _ in cases]
    assert_same_rows(results.select(results.n_symbols > 0, "kept"), expected)


def test_frequently_quoted_notice_falls_below_min_perplexity(make):
    rng = random.Random(8)
    notice = " ".join(f"clause{i}" for i in range(30))
    texts = [notice] + [prose(rng, 120) + f" {notice}" * (i < 4) for i in range(100)]
    rows = [(*row, "xx") for row in numbered(texts)]
    notice_row, *other_rows = sorted(
        evaluate_quality(make(DOCS_WITH_LANGUAGE_SCHEMA, rows)).collect()
    )
    assert notice_row.perplexity < notice_row.min_perplexity and not notice_row.kept
    assert all(
        row.kept and row.min_perplexity > row.perplexity / 2 for row in other_rows[4:]
    )


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_corpus_without_words(make, rows):
    results = evaluate_quality(make(DOCS_WITH_LANGUAGE_SCHEMA, rows))
    expected = [(True, False, None)] * len(rows)
    assert_same_rows(results.select("base_failed", "kept", "perplexity"), expected)


def test_quality_verdicts_query_keeps_high_quality_sample_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    results = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, str(data_dir)).collect()
    }
    for doc_id, text in read_sample_rows(data_dir, "documents", "doc_id", "text"):
        counts = signals(text)
        assert results[doc_id][1:7] == (
            *counts,
            counts[0] < 10 or 5 * counts[4] > counts[0],
        )
    labels = read_sample_rows(data_dir, "labels", "doc_id", "quality")
    high_quality_rows = [results[doc_id] for doc_id, quality in labels if quality]
    kept_flags = [row.kept for row in high_quality_rows if not row.base_failed]
    assert sum(kept_flags) >= 0.95 * len(kept_flags)
