"""Tests for main-text extraction. All sites, comments and malformed markup are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storelens.llm.dom import Page
from storelens.llm.queries import page_main_text
from storelens.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    build_site_style_tree,
)
from tests.comparing import sorted_tuples
from tests.llm.texts import PAGES_SCHEMA, random_text, read_table_rows

HTML_FRAGMENTS = [
    *"<>/='\" &x",
    *"<p> </p> <div> </div> <a href> </a> <li> &# <!--".split(),
]


def telling(markup):
    return [block.text for block in Page(markup).blocks if block.telling]


def make_unmarked_page(page_id):
    """Build a page whose boilerplate can only be detected from other pages on the same site."""
    return f"""<div>Welcome to the gazette, your daily paper</div>
        <div><div><div>Opening hours are nine to five. Ring the bell twice and wait.</div>
                  <div>{random_text(50 + page_id, 2)}</div></div>
             <div><p>{random_text(page_id, 4)}</p><p>{random_text(page_id + 20)}<p>All rights reserved.
        </div></div>
        <div>Printed on 2024-03-{page_id:02d} | Visitor {page_id * 977} | {random_text(page_id, 1)}</div>"""


def make_site_pages(page_ids, host="gazette.example"):
    return [(n, f"https://{host}/{n}", make_unmarked_page(n)) for n in page_ids]


def article(page_id):
    return (
        f"{random_text(page_id, 4)}\n{random_text(page_id + 20)}\nAll rights reserved."
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;lt; b&#33;&nbsp; c\n d<br>e<P>f<b>g</b> h",
            ["a &lt; b! c d", "e", "fg h"],
        ),
        ('<script>s="</p>"</script><!-- <p>x --><p title="a>b">1 < 2</p>', ["1 < 2"]),
        (
            "<title>t</title><nav>n</nav><header>h</header>x<aside>s</aside><footer>f",
            ["x"],
        ),
        (
            "<p>out<article><header><h1>T</h1></header>in<footer>f</footer></article>",
            ["T", "in"],
        ),
        (
            "<main><p>x</p><div id=comments><article>long long</article></div></main>y",
            ["x"],
        ),
        (
            "<div class=ad-layout><h1>T</h1><p>body<div class=sideBar>s</div></div>",
            ["T", "body"],
        ),
        ("<ul><li><a href=/>Home</a></ul><p>See <a href=x>it</a>", ["See it"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<button>d</button><form>e</form>",
            ["c"],
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul>",
            [*"abcde"],
        ),
        (
            "<article class='post tag-social has-comments'><h2>T</h2>body</article>",
            ["T", "body"],
        ),
        ("<div>x<div class=k><h3>12 Comments</h3><div>y</div></div></div>", ["x"]),
        ("<div>x<h3>Comments</h3>y</div>", ["x", "Comments", "y"]),
        (
            "<p>a<svg/>b<svg><text>c</text></svg></div>d<a href='never closed",
            ["ab", "d"],
        ),
    ],
)
def test_extracts_content_blocks_from_single_page(markup, blocks):
    assert telling(markup) == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in telling("".join(fragments))
    )


def test_parses_deeply_nested_and_adversarial_markup_in_linear_time():
    assert telling("<div>" * 20_000 + "deep" + "</b>" * 20_000) == ["deep"]
    assert telling("<a b='" * 50_000 + "<script" * 50_000) == []
    assert telling("&#" + "9" * 10_000 + ";") == ["�"]


def test_query_extracts_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page_id, url, markup in read_table_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_tuples(page_main_text(spark, sample_dir)) == sorted(expected)


def test_learns_templates_per_host_and_ignores_duplicate_pages(frame):
    duplicates = [
        (20 + n, f"http://mirror.example/{n}", make_unmarked_page(0)) for n in range(3)
    ]
    pages_df = frame(
        make_site_pages(range(3))
        + make_site_pages(range(3, 6), "user@GAZETTE.example:80")
        + duplicates,
        PAGES_SCHEMA,
    )
    texts = dict(sorted_tuples(extract_main_text(pages_df), "page_id", "text"))
    assert [texts[n] for n in range(6)] == [article(n) for n in range(6)]
    assert texts[20] == "\n".join(telling(make_unmarked_page(0)))


def test_removes_unmarked_comments_and_ads_around_article(frame):
    layouts = [
        "<div class=a1>{ad}</div><div class=b2><h1>{title}</h1><p>{one}<p>{two}</div><div>{talk}",
        "<h1>Site</h1><div><div><h1>{title}</h1></div><div>{one}<p>{two}</div></div>{talk}",
        "<table><tr><td>{ad}<td><h2>{title}</h2>{one}<br>{two}<tr><td><h2>Talk</h2>{talk}",
        "<div><section><h1>{title}</h1>{one}</section><section>{two}</section></div><p>{talk}",
    ]
    rows, expected = [], []
    for n in range(20):
        word_counts = {"title": 5, "one": 90, "two": 20, "ad": 12, "talk": 60}
        parts = {
            name: random_text(100 * n + count, count)
            for name, count in word_counts.items()
        }
        rows.append(
            (
                n,
                f"//{n if n < 4 else 4 + n % 4}.example",
                layouts[n % 4].format(**parts),
            )
        )
        expected.append((n, "{title}\n{one}\n{two}".format(**parts)))
    assert (
        sorted_tuples(extract_main_text(frame(rows, PAGES_SCHEMA)), "page_id", "text")
        == expected
    )


def test_uniform_presentation_lowers_branch_importance(frame):
    rows = [
        (
            n,
            "//a.example",
            f"<div>{random_text(n)}</div>{'<div>' * 9}{random_text(n + 9, 3)}",
        )
        for n in range(3)
    ]
    for attenuation, expected_line_count in [(0.9, 1), (1.0, 2)]:
        result_df = extract_main_text(
            frame(rows, PAGES_SCHEMA), PruningConfig(attenuation=attenuation)
        )
        assert {len(row.text.split("\n")) for row in result_df.collect()} == {
            expected_line_count
        }


def test_importance_is_entropy_with_page_count_as_log_base(frame):
    markups = ["<p>same<p>aaaa", "<p>same<p>bbbb", "<p>cccc", "<p>dddd"]
    [root] = build_site_style_tree(
        frame([(1, "//a.example", m) for m in markups], PAGES_SCHEMA)
    ).collect()
    entropy = math.log(2, 4)
    assert (root.pages, root.presentation) == (4, pytest.approx(entropy))
    assert root.content == pytest.approx(1 - 8 / 24 * entropy)


def test_extracts_text_for_every_edge_case_row(cluttered):
    paragraphs = [random_text(seed) for seed in range(3000)]
    expected = [
        (None, None, "<p>alone<p>shared", "alone\nshared"),
        (1, None, "<p>also alone<p>shared", "also alone\nshared"),
        (2, "//a.example", None, ""),
        *[(3, "not a url", "twice", "twice")] * 2,
        (4, "//a.example", "", ""),
        (5, "//a.example", "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages_df = cluttered([row[:3] for row in expected], PAGES_SCHEMA).withColumn(
        "text", F.lit(0)
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert sorted_tuples(result_df, "page_id", "url", "html", "text") == expected


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame([], PAGES_SCHEMA)).collect() == []
