"""Tests for main text extraction with site style trees. All pages are synthetic."""

import pytest

from aerowake.llm.page_outline import outline
from aerowake.llm.style_tree import (
    extract_main_text,
    parse_page_outlines,
    build_site_style_tree,
)
from tests.llm.corpora import (
    PAGES_SCHEMA,
    normalize_rows,
    random_text,
    table,
    with_conflicting_columns,
)


def collect_main_text(spark, rows):
    return extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    ).collect()


def make_paragraphs(seed):
    return [random_text(100 * seed + k, 25) for k in range(1 + seed % 4)]


def make_page_without_markup_hints(seed):
    """Build a page whose markup does not distinguish boilerplate from content."""
    article = "".join(f"<p>{text}</p>" for text in make_paragraphs(seed))
    return (
        "<div><div>The Daily Example, since long ago</div>"
        f"<div><a href=a>{random_text(seed, 3)}</a> <a href=b>{random_text(seed + 1, 3)}</a></div>"
        f"<div><h2>Background</h2>{article}<div class=k7>Please tell your friends</div></div>"
        f"<div><p>{random_text(seed % 2, 12)}</p></div></div>"
    )


def make_page_with_markup_hints(seed):
    """Build a page whose boilerplate is identified by markup and has different text on every page."""
    noise = (random_text(1000 * seed + k, 30) for k in range(20))
    article = "".join(f"<p>{text}" for text in make_paragraphs(seed))
    return (
        f"<html><head><title>{next(noise)}</title><script>let p = '</p>';</script></head><body>"
        f"<header>{next(noise)}</header><nav><ul><li>{next(noise)}</ul></nav>"
        f'<div class="page has-sidebar"><div id="cookieNotice">{next(noise)}</div>'
        f'<article>{article}<div class="ad-slot">{next(noise)}</div><form>{next(noise)}</form>'
        f'<section class="comments"><article><p>{next(noise)}</article></section></article>'
        f"<div>{next(noise)}</div><aside><p>{next(noise)}</aside></div><footer>{next(noise)}"
    )


def test_removes_boilerplate_using_entropy_and_markup_hints(spark, any_size):
    without_hints = [
        (n, f"https://plain.example/{n}", make_page_without_markup_hints(n))
        for n in range(20)
    ]
    with_hints = [
        (n, f"http://site{n // 29}.example/{n}", make_page_with_markup_hints(n))
        for n in range(20, 30)
    ]
    texts = {
        row.page_id: row.text
        for row in collect_main_text(spark, without_hints + with_hints)
    }
    assert texts == {
        n: " ".join(["Background"] * (n < 20) + make_paragraphs(n)) for n in range(30)
    }


def test_finds_main_content_subtree_on_single_page_sites(spark):
    paragraphs = [random_text(n, 60) for n in range(3)]
    aside = random_text(9, 40)
    body = "<h1>Title</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    sectioned_body = "<h1>Title</h1>" + "".join(
        f"<section><p>{text}</section>" for text in paragraphs
    )
    remaining_text = " ".join(paragraphs[1:])
    layouts = [
        f"<div class=a>{aside}</div><div class=b>{body}</div><div class=c><div><p>{aside}",
        f"<table><tr><td class=a><a href=x>{aside}</a><td>{body}<td class=c>{aside}</table>",
        f"<form><div class='page sidebar-left'>{body}<footer>{aside}</footer></div></form>",
        f"<main><article>{body}</article><div><article>{aside}</article></div></main>",
        f"<div><h1 id=t>Title</h1><p class=lead>{paragraphs[0]}<p class=b>{remaining_text}</div>",
        f"<div><h1>Title</h1><div>{paragraphs[0]}</div><div id=b>{remaining_text}</div></div>{aside}",
        f"<div>{sectioned_body}</div><div><a href=x>{aside}</a></div>",
    ]
    actual = collect_main_text(
        spark, [(n, f"//{n}.example", html) for n, html in enumerate(layouts)]
    )
    assert [row.text for row in actual] == [" ".join(["Title", *paragraphs])] * len(
        layouts
    )


def test_removes_notice_longer_than_article_and_keeps_repeated_table_header(spark):
    def make_page(n):
        table_html = f"<table><tr><th>Figure<tr><td>{n}</table>"
        return f"<div class=a>{random_text(99, 80)}</div><div class=b><p>{random_text(n, 30)}{table_html}</div>"

    actual = sorted(
        collect_main_text(spark, [(n, "//a.example", make_page(n)) for n in range(5)])
    )
    assert [row.text for row in actual] == [
        f"{random_text(n, 30)} Figure {n}" for n in range(5)
    ]


def test_style_tree_merges_pages_by_host(spark):
    rows = [
        (n, f"HTTP://user@Plain.example:80/{n}", make_page_without_markup_hints(n))
        for n in range(20)
    ]
    tree = build_site_style_tree(
        parse_page_outlines(table(spark, PAGES_SCHEMA, rows))
    ).collect()
    assert {(node.host, node.pages) for node in tree} == {("plain.example", 20)}
    content_scores = sorted(
        node.content for node in tree if node.label in ("p", "div k7")
    )
    assert content_scores == pytest.approx([0, 0.2314, 1], abs=1e-4)


def test_preserves_text_of_duplicate_and_edge_case_pages(spark):
    article = random_text(1, 40)
    long_text = random_text(2, 250_000)
    cases = [
        (n, "//copies.example", f"<div>{article}</div><!-- {n} -->", article)
        for n in range(9)
    ]
    cases += [
        (10, None, None, ""),
        (11, "", "", ""),
        (None, "http://a.example", "bare text", "bare text"),
        (None, "http://a.example", "bare text", "bare text"),
        (12, "http://[broken", "<nav>only a menu</nav>", ""),
        (13, "http://b.example", f"<p>{long_text}", long_text),
        (14, "http://c.example", "<div>" * 3000 + "deep", "deep"),
    ]
    expected = [(page_id, url, text) for page_id, url, _, text in cases]
    assert normalize_rows(collect_main_text(spark, cases)) == normalize_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_main_text(spark, []) == []


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p> a\n\t b<br>c</p><p>d<b>e</b>f</p>", ["a b c", "def"]),
        ("<p>&lt;x&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2", ["<x> &amp; ééé 1 < 2"]),
        ("<p><b>a<br><p>b</p>c</p>d</div></b>", ["a", "b", "c", "d"]),
        ("a<div>b</div>c<hr>d", ["a", "b", "c d"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (
            "a<style>p{}</style><!-- <p>x --><i hidden>y</i><svg><text>z</text></svg>b",
            ["ab"],
        ),
        ("<p title='>'>a</p><p hidden>x<p>b<script>never closed", ["a", "b"]),
        ("<![weird[ x ]]><?pi?>a", ["a"]),
    ],
)
def test_block_parsing_tolerates_malformed_html(html, blocks):
    assert [block.text for block in outline("host", html)[1]] == blocks
