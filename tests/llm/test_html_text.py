import random
import re
from html import unescape

import pytest

from buyerlens.llm import queries
from buyerlens.llm.html_text import extract_text, extract_visible_text
from buyerlens.sources.tables import create_local_df
from tests.llm.corpora import (
    clashing_columns_preserved,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

LAYOUT_CASES = {
    "<h1>Title</h1><p>One  <b>bo</b>ld\n word<p>Two<br>lines": (
        "Title\n\nOne bold word\n\nTwo\nlines"
    ),
    "<div>a</div><div><div>b</div></div>c<hr>d</p>e": "a\nb\nc\n\nd\n\ne",
    "a<br><br>b</br>c <i> </i> d<br>": "a\n\nb\nc d",
    "<p>x</p><pre>\n  a  b\n\n c\n</pre>y": "x\n\n  a  b\n\n c\n\ny",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>g": (
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\ng"
    ),
    "<ol reversed><li>a<li><p>b</p><li value=7>c</ol>": "3. a\n\n2. b\n\n7. c",
    "<ul><li></li></ul>after": "after",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": (
        "term\n  meaning\nnext\n\n  said"
    ),
    "<b><p>one</b> piece</p><span style='display:block'>own</span>line": "one piece\n\nown\nline",
    "1 < 2 &amp; &lt;b&gt; &copy &#x1F600; <a title='>' href=x>link</a><": "1 < 2 & <b> © 😀 link<",
    "<h1>one<h2>two</h1>three": "one\n\ntwo\n\nthree",
}

TABLE_CASES = {
    "<table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3</table>": "Name       Qty\nApple pie  3",
    "<table><td>中文<td>x<tr><td>a<br>b<td>y</table>": "中文  x\na     y\nb",
    "<table><tr><td colspan=2>wide cell<td>z<tr><td>a<td>b<td>c</table>": (
        "wide cell  z\na  b       c"
    ),
    "<table><tr><td rowspan=2>tall<td>a<tr><td>b<tr><td><td>c</table>": "tall  a\n      b\n      c",
    "<table><caption>Cap<tfoot><tr><td>end<tbody><tr><td>mid</td>stray</table>": (
        "Cap\nstray\nmid\nend"
    ),
    "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><td>f</table>": (
        "a  b   c  f\n   dd  e"
    ),
    "<table><tr><td><div>a</td><td>b</div></table><td>c<td>d": "a  b\n\nc d",
    "<table><thead><tr><td rowspan=3>a<td>b<tbody><tr><td rowspan=0>c<td>d<tr><td>e<tfoot><td>f": (
        "a  b\nc  d\n   e\nf"
    ),
}

HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><meta charset=x><style>p{}</style>yes",
    "<script>document.write('</p><p>no')</script>yes<!-- no --><?no?><![CDATA[no]]>",
    "<p hidden>no<p>yes<template><p>no</p></template><noscript>no</noscript>",
    "<div STYLE='color:red; Display : None'>no<p style='display:block'>no</div>yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>",
    "<style>.a, #b {display:none} @media print {p {display:none}}</style>"
    "<i class='x a'>no</i><i id=b>no</i><p>yes",
    "<style>i{display:none}</style><i>no</i><i style='display:inline'>yes</i>",
    "<details><summary>yes</summary>no<p>no</details><dialog>no</dialog>",
    "<svg><title/><desc>no</desc></svg><video>no</video>yes<!-- never closed",
    "<span hidden><div>no</span>yes<p title='never closed",
]

CSS_CASCADE_CASES = [
    "<style>.tab{display:none} .tab.on{display:block}</style><p class='on tab'>yes<p class=tab>no",
    "<style>.a{display:none} .b{display:block}</style><p class='b a'>yes<p class=a>no",
    "<style>#b{display:block} P.a.c{display:none}</style><p class='a c' id=b>yes<p class='c a'>no",
    "<style>.a{display:none ! important}</style><p class=a style='display:block'>no</p>yes",
    "<style>p{display:none!important}</style><p style='display:block!important;display:none'>yes",
    "<style media=print>p{display:none}</style><style media='print, screen'>i{display:none}</style>"
    "<p>yes<i>no</i>",
    "<template><style>p{display:none}</style></template><p>yes",
    "<style>p{display:none}</style><p>yes<i>no</i><style>p{display:block} i{display:none}</style>",
    "<style>div p, p:hover, p[lang], , p.a.b {display:none}</style><p class=a>yes",
]


@pytest.mark.parametrize(
    ("html", "text"), [*LAYOUT_CASES.items(), *TABLE_CASES.items()]
)
def test_renders_blocks_lists_and_tables(html, text):
    assert extract_visible_text(html) == text


def test_long_text_row_preserves_alignment_of_other_rows():
    long_text = "word " * 13 + "end"
    long_row = f"<tr><td>Pie<td>{long_text}<br>more<td>2"
    html = f"<table><tr><th>Name<th>Note<th>Qty{long_row * 2}<tr><td>Apple<td>red<td>3</table>"
    expected_rows = [
        "Name   Note  Qty",
        *[f"Pie\n{long_text}\nmore\n2"] * 2,
        "Apple  red   3",
    ]
    assert extract_visible_text(html) == "\n\n".join(expected_rows)


def test_heavily_padded_row_preserves_alignment_of_other_rows():
    wide_cell = "w" * 60
    tall_row = f"<tr><td>{wide_cell}<td>{wide_cell}<td>" + "x<br>" * 500
    html = f"<table><tr><td>a<td>b<td>c{tall_row}<tr><td>dd<td>e<td>f</table>"
    assert (
        extract_visible_text(html)
        == f"a   b  c\n\n{wide_cell}\n{wide_cell}\n" + "x\n" * 500 + "\ndd  e  f"
    )


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_content(html):
    assert extract_visible_text(html) == "yes"


@pytest.mark.parametrize("html", CSS_CASCADE_CASES)
def test_css_cascade_resolves_by_importance_then_specificity_then_order(html):
    assert extract_visible_text(html) == "yes"


def test_handles_thousands_of_stylesheets_and_rules_for_one_class():
    template = "<p class='a b{0}'>w{0}<style>.a.b{1}{{display:none}}</style>"
    html = "".join(template.format(i, 2 * i) for i in range(20_000))
    assert extract_visible_text(html).split() == [f"w{i}" for i in range(1, 20_000, 2)]


def test_malformed_html_does_not_drop_or_duplicate_words():
    rng = random.Random(0)
    tag_names = "a b br caption dd div dl h1 h2 li ol option p pre table tbody td tfoot th tr ul".split()
    for _ in range(1000):
        tags = [
            f"<{rng.choice(['', '', '/'])}{rng.choice(tag_names)}>" for _ in range(40)
        ]
        word_ids = {i for i in range(40) if rng.random() < 0.6}
        html = "".join(
            f"{tag} w{i} " if i in word_ids else tag for i, tag in enumerate(tags)
        )
        assert sorted(
            map(int, re.findall(r"w(\d+)", extract_visible_text(html)))
        ) == sorted(word_ids), html


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x ",
        "<b>x ",
        "<ul><li>x",
        "<table><td>x",
        "<td colspan=999999999>x<tr>",
        "x </",
    ],
)
def test_deep_nesting_preserves_text_with_bounded_output_size(piece):
    text = extract_visible_text(
        "<table>" + (piece + "<i></i>") * 10_000 + "&#" + "1" * 5000
    )
    assert text.count("x") == 10_000
    assert len(text) < 200 * 10_000


@pytest.mark.parametrize("unclosed", ["<div>", "<font>", "<table><td>"])
def test_layout_is_independent_of_nesting_depth(unclosed):
    html = "<ol><li>a<ul><li>b</ul><li>c</ol><table><td>dd<td>e<tr><td>f<td>g</table><pre> h  i"
    assert (
        extract_visible_text(unclosed * 5000 + html)
        == "1. a\n   * b\n2. c\n\ndd  e\nf   g\n\n h  i"
    )


@pytest.mark.parametrize("piece", ["<ul><li>x", "<table><td><ul><li>x"])
def test_deeply_nested_lists_cap_indentation_and_keep_markers(piece):
    lines = [line for line in extract_visible_text(piece * 2000).split("\n") if line]
    assert lines == [" " * min(2 * depth, 128) + "* x" for depth in range(2000)]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (3, "<p>a"), (3, "<p>a"), (None, "<p>word " * 200_000)]
    pages_df = create_local_df(spark, rows, "page_id bigint, html string")
    texts_df = extract_text(with_clashing_columns(pages_df, "text"))
    long_text = "\n\n".join(["word"] * 200_000)
    expected = [(1, ""), (2, ""), (3, "a"), (3, "a"), (None, long_text)]
    assert collect_sorted_rows(texts_df, "page_id", "text") == expected
    assert clashing_columns_preserved(texts_df.drop("text").collect())
    assert extract_text(pages_df.limit(0)).count() == 0


def test_page_texts_preserves_all_visible_words_in_order(spark, sample_dir):
    result_df = queries.page_texts(spark, sample_dir)
    texts = dict(collect_sorted_rows(result_df, "page_id", "text"))
    for page_id, html in read_table_rows(sample_dir, "pages", "page_id", "html"):
        body = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->", "", html).replace(
            "<li>", " * "
        )
        assert texts[page_id].split() == unescape(re.sub("<[^>]*>", " ", body)).split()
    assert "Exchange" not in get_executed_plan(result_df)
