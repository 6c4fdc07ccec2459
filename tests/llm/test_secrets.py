"""Test secret detection against a brute-force regex scan. All credentials here are fake."""

import random
import re

import pytest

from matchledger.llm import queries
from matchledger.llm.secrets import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from matchledger.llm.trigrams import (
    MATCH_ALL,
    Clause,
    search,
    trigram_index,
    trigram_query,
)
from matchledger.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    numbered,
    read_sample_rows,
    sha256,
    with_conflicting_columns,
)

FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "İ",
    ],
    *[
        "0123456789abcdef",
        "abc",
        "AKIA",
        "EXAMPLE0EXAMPLE0",
        "ghp_" + "x" * 36,
        "Bearer ",
    ],
    *[
        "xoxb-0000000000",
        "://user:word@",
        "-----BEGIN RSA PRIVATE KEY-----",
        "eyJexample0.",
    ],
]


def brute_force_secrets(text, rules=DEFAULT_RULES):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize("stored_index", [False, True])
def test_detected_secrets_match_brute_force(make, request, stored_index):
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "token=secret: abcdefghijklmn",
        "x" * 4093 + "token=abcdefghijkl",
        *EDGE_CASE_TEXTS,
    ]
    texts += ["é 0123456789abcdef" * 30_000, "eyJexample0." * 3, "sk_live_" + "x" * 16]
    rows = [*numbered(texts), *zip([3, None, -1, 2**63 - 1], texts[4:])]
    docs = with_conflicting_columns(make(DOCS_SCHEMA, rows))
    index = None
    if stored_index:
        request.getfixturevalue("no_broadcasts")
        index = materialize(trigram_index(docs))
    results = find_secrets(docs, index=index).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.secrets == brute_force_secrets(row.text)
    kinds = {secret.kind for row in results for secret in row.secrets}
    assert kinds == {rule.kind for rule in DEFAULT_RULES}


def test_trigram_queries_have_no_false_negatives():
    rng = random.Random(10)
    atoms = r"a b ab abc [ab] [^a] . (ab|c) (a|) (?:abc|b+) \b (?=a)".split()
    quantifiers = ["", "", "", "?", "+", "*", "{2}", "{1,4}", "+?"]
    for _ in range(1500):
        pattern = "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}" for _ in range(4)
        )
        query = trigram_query(pattern)
        for match in re.finditer(pattern, "".join(rng.choices("abc", k=12))):
            assert matches_query(query, match[0]), pattern


def test_index_prefilters_only_for_rules_with_required_trigrams(make):
    assert trigram_query("AKIA[A-Z0-9]+") == Clause(True, frozenset({"aki", "kia"}))
    for pattern in ("[0-9a-f]{16,}", "ab|cde", r"\p{L}abc", "[a-z&&[^b]]cde"):
        assert trigram_query(pattern) == MATCH_ALL
    docs = make(DOCS_SCHEMA, [(0, "aki"), (1, "kia aki"), (66, "AKIA"), (200, "none")])
    assert_same_rows(
        search(trigram_index(docs), [trigram_query("AKIA")]), [(0, [2]), (1, [4])]
    )
    assert (
        find_secrets(docs, [SecretRule("any", "n.")])
        .filter("size(secrets) = 2")
        .count()
        == 1
    )


def test_redaction_merges_overlaps_without_python_udfs(make):
    rows = [
        (1, '😀 token="0123456789abcdef" é'),
        (2, "0123456789abcdef"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make(DOCS_SCHEMA, rows))
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns and not re.search(
        "Python|Arrow", get_physical_plan(redacted)
    )
    expected = [(1, '😀 [SECRET]" é'), (2, "[SECRET]"), *rows[2:]]
    assert_same_rows(redacted.select("doc_id", "text"), expected)
    assert redact_secrets(make(DOCS_SCHEMA)).isEmpty()


def test_secret_spans_query_on_sample_data(spark, sample):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in brute_force_secrets(text)
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    assert_same_rows(queries.secret_spans(spark, str(sample)), expected)
