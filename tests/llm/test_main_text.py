"""Test article extraction on synthetic sites with known expected output."""

import html
import random
import re
from contextlib import nullcontext

import pytest

from matchledger.llm import main_text, queries
from matchledger.llm.html_blocks import Page
from matchledger.llm.main_text import extract_main_text
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, read_sample_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<header><p>{motto}</header><nav>{menu}</nav><main><article>{article}
        <div class="ad-slot">{unique}</div><footer>{unique}</footer></article>
        <section id="comments"><article><p>{unique}</article></section></main>
        <aside>{unique}</aside><form><label>{motto}</label></form><footer>{legal}</footer>""",
    "classes": """<div id="topMenu">{menu}</div><div class="cookie-notice">{motto}</div>
        <div class="wrap has-sidebar"><div class="post">{article}</div>
        <div class="sidebar">{unique}</div><div class="comment">{unique}</div></div><p>{legal}""",
    "unlabelled": """<div class="a">{motto}</div><div class="b">{menu}</div>
        <div class="c">{article}</div><div class="d">{rotating}</div>
        <div class="e">{legal}</div>""",
    "table": "<table><tr><td>{menu}<td>{motto}<tr><td>{article}<td>{rotating}</table>{legal}",
    "flat": "<p>{motto}</p>{article}<p>{rotating}</p><p>{legal}</p>",
}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt;&#233;&amp;amp; &am",
            ["a bc d", "<e>é&amp; &am"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->x",
            ["x"],
        ),
        ("a<br>b<br> <br>c<hr>d<div>e</div>f", ["a b", "c", "d", "e", "f"]),
        (
            "<p>a<span hidden>b</span><span class=ad>c</span><a title='>'>d</a> 1 < 2",
            ["ad 1 < 2"],
        ),
        (
            "</p></div><![x]><b><p>a</b>b</p><pre><i class=comment>c</i></pre>",
            ["ab", "c"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_parses_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 60_000}])
def test_extracts_exact_article_from_each_layout(make, sizes):
    rng, rows, expected = random.Random(13), [], []
    for host, layout in LAYOUTS.items():
        site_fields = {"motto": prose(rng, 12), "legal": prose(rng, 150)}
        site_fields["menu"] = "".join(
            f"<li><a href=/>{word}</a>" for word in prose(rng, 6).split()
        )
        banners = [prose(rng, 25) for _ in range(3)]
        quote = prose(rng, 30)
        for i in range(70):
            lines = [
                prose(rng, 6),
                *(prose(rng, rng.randint(15, 40)) for _ in range(3)),
            ]
            if i % 4 == 0:
                lines.insert(2, quote)
            article = f"<h1>{lines[0]}</h1>" + "".join(
                f"<p>{line}</p>" for line in lines[1:]
            )
            page_fields = {
                "article": article,
                "unique": prose(rng, 200),
                "rotating": rng.choice(banners),
            }
            page = (
                len(rows),
                f"http://{host}.example/{i}",
                layout.format(**site_fields, **page_fields),
            )
            for _ in range(1 + (i == 5)):
                rows.append(page)
                expected.append((*page[:2], "\n".join(lines)))
    extracted = extract_main_text(
        with_conflicting_columns(make(PAGES_SCHEMA, rows)), **sizes
    )
    assert_same_rows(extracted.select("page_id", "url", "text"), expected)


def test_output_is_independent_of_shard_size(make):
    rng = random.Random(16)
    boilerplate = prose(rng, 12)
    notices = [prose(rng, 25) for _ in range(10)]
    articles = [[prose(rng, 40), prose(rng, 40)] for _ in range(20)]
    # Each notice appears on two distinct pages and the boilerplate on all. Each page has three URLs.
    site_pages = [
        f"<p>{first}<p>{boilerplate}<p>{second}<p>{notices[i // 2]}"
        for i, (first, second) in enumerate(articles)
    ]
    html_pages = [*site_pages * 3, None, "<p>brief"]
    pages = make(
        PAGES_SCHEMA,
        [(i, f"http://a.example/{i}", markup) for i, markup in enumerate(html_pages)],
    )
    expected = [(i, "\n".join(article), 2) for i, article in enumerate(articles * 3)]
    expected += [(60, "", 0), (61, "brief", 0)]
    for shard_bytes in (10**6, 8000, 500):
        extracted = extract_main_text(pages, shard_bytes=shard_bytes)
        assert_same_rows(extracted.select("page_id", "text", "n_repeated"), expected)


def test_shuffle_bytes_per_word_are_bounded_for_large_host(
    make, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(main_text, "releasing_shuffles", nullcontext)
    rng = random.Random(17)
    articles = list(enumerate(prose(rng, 1000) for _ in range(200)))
    pages = make(
        PAGES_SCHEMA,
        [(i, f"http://a.example/{i}", f"<p>{text}") for i, text in articles],
    )
    extracted = extract_main_text(pages, shard_bytes=200_000)
    assert_same_rows(extracted.select("page_id", "text"), articles)
    assert shuffled_bytes() < 14 * 1000 * len(articles)


def test_repeats_are_detected_per_host_in_shared_shards(make, relays, no_broadcasts):
    rng, rows, expected = random.Random(18), [], []
    boilerplate = prose(rng, 12)
    for i in range(40):
        article = prose(rng, 60)
        for host in "ab" if i < 12 else "a":
            rows.append(
                (
                    len(rows),
                    f"http://{host}.example",
                    f"<article><p>{article}<p>{boilerplate}",
                )
            )
            expected.append((rows[-1][0], article, 1))
    extracted = extract_main_text(make(PAGES_SCHEMA, rows), shard_bytes=2000)
    assert_same_rows(extracted.select("page_id", "text", "n_repeated"), expected)


def test_removes_boilerplate_but_keeps_near_duplicate_articles(make):
    rng = random.Random(14)
    boilerplate = prose(rng, 12)
    article = prose(rng, 200)
    unique_texts = [prose(rng, 50) for _ in range(8)]
    rows = [
        (1, "http://a.example", f"<article><p>{text}<p>{boilerplate}")
        for text in unique_texts
    ]
    rows += [(2, "http://b.example", f"<article><p>{article}<p>{i}") for i in range(8)]
    expected = [(text, 1) for text in unique_texts] + [
        (f"{article}\n{i}", 1) for i in range(8)
    ]
    assert_same_rows(
        extract_main_text(make(PAGES_SCHEMA, rows)).select("text", "n_repeated"),
        expected,
    )


def test_handles_edge_case_pages_and_empty_input(make):
    long_text = prose(random.Random(15), 100_000)
    rows = [
        (1, None, None),
        (None, "", ""),
        (3, "x", "plain"),
        (4, "a://b", "<nav>only</nav>"),
    ]
    rows += [(5, "a://c", f"<p>{long_text}"), (6, "a://d", None)]
    expected = zip([1, None, 3, 4, 5, 6], ["", "", "plain", "", long_text, ""])
    assert_same_rows(
        extract_main_text(make(PAGES_SCHEMA, rows)).select("page_id", "text"), expected
    )
    assert extract_main_text(make(PAGES_SCHEMA)).isEmpty()


def test_page_articles_query_on_sample_data(spark, data_root):
    expected = []
    for page_id, url, markup in read_sample_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    articles = queries.page_articles(spark, str(data_root / "sf0.1"))
    assert_same_rows(articles.select("page_id", "url", "text", "n_chars"), expected)
