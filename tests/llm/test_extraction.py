"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from newsbeat.llm import ordering
from newsbeat.llm.extraction import longest_common_subsequence, extract_main_text
from newsbeat.llm.markup import parse_page_lines
from newsbeat.llm.queries import page_text
from tests.llm.corpora import (
    collect_by_id,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_non_semantic_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = f"<div class=x1>All about {section}</div>"
    footer = f"<div class=x2>{section} Inc</div>"
    return f"{header}<div>{body}</div>{footer}"


def run_extraction(spark, pages):
    rows = collect_by_id(
        extract_main_text(
            table(spark, [(n, *page) for n, page in enumerate(pages)], PAGE_SCHEMA)
        ),
        "page_id",
    )
    return [rows[page_id].text for page_id in range(len(pages))]


@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_lcs_returns_common_subsequence_of_maximum_length(left, right):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        diagonal = lcs_length(i - 1, j - 1) + (left[i - 1] == right[j - 1])
        return max(diagonal, lcs_length(i - 1, j), lcs_length(i, j - 1))

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)
    assert len(indices) == lcs_length(len(left), len(right))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a <b>b</b>c\n d<p>&lt;e&gt; &amp;amp; &#233;", ["a bc d", "<e> &amp; é"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<nav><ul><li>a<li>b</nav>text<br>more<footer>c", ["text", "more"]),
        ('<div class="top-ad">a</div><div class="head road">b</div><p hidden>c', ["b"]),
        (
            '<form><div class="sidebar-layout"><main>a<form>b</form></main></div></form>',
            ["a"],
        ),
        (
            "<header>a</header><article><header>b</header><div id=comments><article>c",
            ["b"],
        ),
        (
            '<p>a<span class="ad"> b</span> c</div><div class="has-sidebar">d<a href="',
            ["a c", "d"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_parse_page_lines_separates_content_from_boilerplate(page, expected):
    assert [
        line.text for line in parse_page_lines(page) if not line.block.furniture
    ] == expected


def test_detects_unmarked_template_from_nearest_page(spark, monkeypatch, many_tasks):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 4)
    articles = {
        (section, n): generate_text(f"{section}{n}", 30)
        for section in "abcdefg"
        for n in range(3)
    }
    pages = [
        (
            f"https://site.example/{section}/{n}",
            make_non_semantic_page(section, article, "A shared note."),
        )
        for (section, n), article in articles.items()
    ]
    assert run_extraction(spark, pages) == [
        f"{text}\nA shared note." for text in articles.values()
    ]


def test_template_detection_ignores_duplicate_pages_and_other_hosts(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    pages = [
        ("http://a.example/1", make_non_semantic_page("a", text_a)),
        ("HTTP://A.example:80/1?again", make_non_semantic_page("a", text_a)),
        ("http://a.example/2", make_non_semantic_page("a", text_b)),
        ("http://b.example/3", make_non_semantic_page("a", "alone")),
        ("http://c.example/1", "<p>Welcome<p>first<p>Bye"),
        ("http://c.example/2", "<p>Welcome<p>second<p>Bye"),
        (
            "http://d.example/1",
            "<article><p>first<p>Same<div class=x3>Tell a friend</div>",
        ),
        (
            "http://d.example/2",
            "<article><p>second<p>Same<div class=x3>Tell a friend</div>",
        ),
    ]
    full_text = "All about a\nalone\na Inc"
    expected = [
        text_a,
        text_a,
        text_b,
        full_text,
        "first",
        "second",
        "first\nSame",
        "second\nSame",
    ]
    assert run_extraction(spark, pages) == expected


def test_removes_template_paragraph_inside_article(spark):
    boilerplate = "Please support our work."
    pages = []
    expected = []

    def add_page(url, *paragraphs, template=()):
        body = "".join(
            f"<p>{text}</p>" for text in (paragraphs[0], *template, *paragraphs[1:])
        )
        pages.append((f"http://{url}", f"<article>{body}</article>"))
        expected.append("\n".join(paragraphs))

    for n in range(3):
        add_page(
            f"everywhere.example/{n}",
            generate_text(n, 30),
            generate_text(n + 50, 30),
            template=[boilerplate],
        )
    for n in range(10):
        add_page(
            f"sections.example/blog/{n}", generate_text(n, 30), template=[boilerplate]
        )
    for n in range(12):
        add_page(
            f"sections.example/news/{n:02}",
            generate_text(n + 50, 30),
            *["A quotation."] * (n < 3),
        )
    for n in range(5):
        add_page(
            f"growing.example/live?v={n}",
            *(generate_text(part, 30) for part in range(n + 1)),
        )
    add_page("elsewhere.example/1", generate_text(1, 30), boilerplate)
    assert run_extraction(spark, pages) == expected


def get_article_text(page):
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    rows = collect_by_id(page_text(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        text = get_article_text(page)
        assert rows[page["page_id"]] == (page["page_id"], page["url"], text, len(text))


def test_page_diff_extracts_articles_without_semantic_markup(spark, sample_dir):
    def strip_semantic_markup(page_html):
        generic_html = re.sub(
            r"<(nav|article|footer)>",
            lambda tag: f"<div class=c{len(tag[1])}>",
            page_html,
        )
        return re.sub(r"</(nav|article|footer)>", "</div>", generic_html).replace(
            '"ad"', '"c0"'
        )

    pages = read_sample_rows(sample_dir, "pages")
    texts = run_extraction(
        spark, [(page["url"], strip_semantic_markup(page["html"])) for page in pages]
    )
    exact_matches = [
        text == get_article_text(page) for text, page in zip(texts, pages, strict=True)
    ]
    assert sum(exact_matches) > 0.9 * len(pages)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.example/", None),
        (3, "::", ""),
        (None, "x", "y"),
    ]
    rows += [
        (4, f"http://a.example/{n}", make_non_semantic_page("a", *lines[n:]))
        for n in (0, 0, 1)
    ]
    pages = add_conflicting_columns(
        table(spark, rows, PAGE_SCHEMA), "text", "shared", "_page"
    )
    result = extract_main_text(pages).orderBy("page_id", "url").collect()
    expected = ["y", "no url", "", "", *("\n".join(lines[n:]) for n in (0, 0))]
    assert [row.text for row in result[:-1]] == expected
    assert result[0].shared == result[0]["_page"] == "theirs"
    assert extract_main_text(pages.limit(0)).collect() == []
