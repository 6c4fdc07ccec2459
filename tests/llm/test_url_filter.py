"""Test URL rules on handwritten cases and boosted trees on held-out URLs. All URLs are synthetic."""

import random
import re

import pytest

from matchledger.llm.boosting import BoostedTrees
from matchledger.llm.queries import URL_RULES
from matchledger.llm.url_filter import BLOCK, Rule, apply_rules, filter_urls
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import prose, with_conflicting_columns

URL_FILTER_CASES = [
    (
        "https://A.Example.NET/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net?/en/", "example.net", "", None, None),
    ("https://example.net:80/", "example.net:80", "/", None, None),
    (
        "x://example.com/de/\n://org/",
        "example.com",
        "/de/\n://org/",
        "example.com/de/",
        "block",
    ),
    ("://org/fr/#", "org", "/fr/", "org/fr/", "allow"),
    ("http://É.example/" + "x" * 100_000, "É.example", "/" + "x" * 100_000, None, None),
    ("example.net/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(make):
    urls = make("url string", [case[:1] for case in URL_FILTER_CASES])
    assert_same_rows(apply_rules(urls, URL_RULES), URL_FILTER_CASES)


def test_model_classifies_held_out_urls_and_rules_override_predictions(make):
    rng = random.Random(12)

    def make_labelled_url():
        name = prose(rng, 2).replace(" ", "")
        path = prose(rng, rng.randint(1, 3)).replace(" ", "/")
        blocked_urls = [
            f"http://{name}{rng.getrandbits(40)}.example/{path}",
            f"http://{name}.invalid/{path}",
            f"http://{name}.example/{path}?a&b&c&d",
        ]
        suffix = rng.choice(["example", "test"])
        query = rng.choice(["", "?page=2"])
        allowed_url = f"http://{name}.{suffix}/{path}{query}"
        return (
            (rng.choice(blocked_urls), True)
            if rng.random() < 0.4
            else (allowed_url, False)
        )

    schema = "url string, blocked boolean"
    rules = [Rule("ruled.test", "", BLOCK)]
    training = make(
        schema, [*(make_labelled_url() for _ in range(600)), (None, True), ("x", None)]
    )
    held_out = [
        *(make_labelled_url() for _ in range(300)),
        *[("http://ruled.test/ba", True)] * 2,
    ]
    urls = with_conflicting_columns(
        make(schema, held_out + [case[:1] for case in URL_FILTER_CASES])
    )
    classified = filter_urls(urls, rules, training)
    assert not re.search("Python|Arrow", get_physical_plan(classified))
    rows = classified.collect()
    assert len(rows) == len(held_out) + len(URL_FILTER_CASES)
    assert all(0 < row.block_probability < 1 for row in rows)
    assert sum(row.blocked == (row.verdict == BLOCK) for row in rows) >= 0.98 * len(
        held_out
    )
    assert [row.block_probability < 0.5 for row in rows if row.rule] == [True] * 2


def test_boosting_fits_positive_rates_of_feature_interaction(make):
    positive_rates = {(0, 0): 0.1, (0, 1): 0.8, (None, 0): 0.6, (None, 1): 0.3}
    rows = [
        (*features, i < 100 * rate)
        for features, rate in positive_rates.items()
        for i in range(100)
    ]
    df = make("a int, `b.c` int, label boolean", rows)
    model = BoostedTrees.fit(
        df, ["a", "b.c"], "label", trees=4, depth=2, learning_rate=1.0
    )
    predictions = df.select("a", "`b.c`", model.probability()).distinct().collect()
    assert {row[:2]: row[2] for row in predictions} == pytest.approx(
        positive_rates, abs=0.01
    )


@pytest.mark.parametrize("urls", [[], [(None,), ("http://a.example/",)]])
def test_defaults_to_allow_without_training_data(make, urls):
    verdicts = filter_urls(make("url string", urls), URL_RULES).select("verdict")
    assert_same_rows(verdicts, [("allow",)] * len(urls))
