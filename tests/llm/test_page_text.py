"""Test main-text extraction on synthetic sites, using markup and diffs of neighbouring pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import run_with_both_plans, pages, random_text, sample_rows
from tillhouse.llm import queries, subsequence
from tillhouse.llm.markup import FURNITURE, visible_lines
from tillhouse.llm.page_text import main_text


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a \n <b>b</b>c &amp;lt; &#233;&nbsp;d<p>e<br>f",
            ["a bc &lt; é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!--<p>c-->a < b',
            ["a < b"],
        ),
        ('<p title="a > b">c</p></div></p><img src=x>d<script>cut off', ["c", "d"]),
        (
            "<header>h</header><nav><ul><li>n</nav>a<aside>s</aside><form>f</form><footer>z",
            ["a"],
        ),
        (
            '<div class="cookieNotice">c</div><p class="has-sidebar shadow">a<p hidden>h',
            ["a"],
        ),
        (
            'x<article><header><h1>T</h1>by</header><p>a<div id="comments"><p>c</div>',
            ["T", "a"],
        ),
        (
            '<div><a href="/">Home</a> | <a href=b>Blog</a></div>See <a href="/">it</a>',
            ["See it"],
        ),
        ('<form><input>f<main>a<div class="ad">b</div></main></form>c', ["a"]),
        ("<div>" * 20_000 + "deep&#" + "9" * 5000 + ";", ["deep\ufffd"]),
    ],
    ids=range(9),
)
def test_visible_lines_splits_blocks_and_flags_boilerplate(page, lines):
    assert [line for line, role in visible_lines(page) if role != FURNITURE] == lines


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", max_size=14), st.text("abc", max_size=14))
def test_lcs_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row = row[:]
        for i, right_char in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if left_char == right_char
                else max(row[i], prev_row[i + 1])
            )
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(subsequence, "_STRIP", 4)
        positions = subsequence.lcs_positions(left, right)
        right_iter = iter(right)
        assert subsequence.lcs_length(left, right) == len(positions) == row[-1]
    assert positions == sorted(set(positions)) and all(
        left[i] in right_iter for i in positions
    )


def test_detects_template_without_semantic_markup_by_diffing_pages(spark):
    def render_page(section, body):
        lines = [
            f"Welcome to our {section}",
            "We bake daily",
            *body.split("\n"),
            "All rights kept",
        ]
        return "".join(f"<div>{line}</div>" for line in lines)

    def make_article(seed):
        return f"{random_text(30, seed)}\n{random_text(20, 1000 + seed)}"

    site = [
        (f"http://a.example/blog/{n}", "blog", make_article(n)) for n in range(1, 40)
    ]
    site += [
        (f"https://A.example/shop/{n}", "shop", make_article(100 + n)) for n in range(3)
    ]
    site += [
        (f"http://a.example/blog/7?copy={n}", "blog", make_article(7)) for n in range(4)
    ]
    site += [("http://a.example/blog/8/print", "blog", make_article(8) + "\nPrinted")]
    cases = [(url, render_page(section, body), body) for url, section, body in site]
    full_text = "Welcome to our blog\nWe bake daily\nx\nAll rights kept"
    cases += [
        (url, render_page("blog", "x"), full_text)
        for url in ("http://alone.example/", None)
    ]
    cases += [("http://a.example/blog/", markup, "") for markup in (None, "", "<br>")]
    for n in range(3):
        article_html = (
            f"<article><p>Own {n}<div>Share this</div><p>Both say this</article>"
        )
        cases.append((f"http://b.example/{n}", article_html, f"Own {n}\nBoth say this"))
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    cases.append(
        ("http://a.example/blog/9/all", render_page("blog", long_text), long_text)
    )

    ids = [None, *range(1, len(cases))]
    rows = [(id, url, markup) for id, (url, markup, _) in zip(ids, cases, strict=True)]
    expected = [
        (id, url, text, len(text))
        for id, (url, _, text) in zip(ids, cases, strict=True)
    ]

    def extract(session):
        return collect_rows(
            main_text(pages(session, rows + rows[:2])).drop("n_shared_lines")
        )

    for actual in run_with_both_plans(spark, extract):
        assert_rows_equal(actual, expected + expected[:2])
    assert main_text(pages(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, data_root):
    data_dir, expected = f"{data_root}/sf0.1", []
    for id, url, page in sample_rows(data_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((id, url, text, len(text)))
    assert_rows_equal(
        queries.page_texts(spark, data_dir).drop("n_shared_lines"), expected
    )
