import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shockframe.llm.html_text import extract_text, render
from shockframe.llm.queries import page_texts, read_table
from shockframe.workspace import create_small_df
from tests.support import get_sample_dir, collect_sorted_tuples

RENDERING_CASES = {
    "inline spacing": (" a <b> b</b>c\n\t<i> </i> d ", "a bc d"),
    "blocks": ("<div>a</div>b<div><div>c</div></div>", "a\nb\nc"),
    "collapsed margins": ("<h1>a</h1><div><p>b</p></div><p></p><hr>c", "a\n\nb\n\nc"),
    "line breaks": ("a<br>b<br/><br></br>c<p>d<br></p><p>e", "a\nb\n\n\nc\n\nd\n\ne"),
    "references": (
        "&lt;p&gt; &amp;amp; &copy &#x1F642; a&nbsp;&nbsp;b &nosuch;",
        "<p> &amp; © 🙂 a  b &nosuch;",
    ),
    "bare signs": ("1 < 2 > 0 <3", "1 < 2 > 0 <3"),
    "preformatted": ("<pre>\n a  b\n\n\t<b>c </b> d</pre>e", " a  b\n\n\tc  d\n\ne"),
    "quotation": ("a<blockquote><p>b<p>c</blockquote>d", "a\n\n  b\n\n  c\n\nd"),
    "implied paragraph ends": ("<p><b>a<p>b<div>c</div></p>d", "a\n\nb\n\nc\n\nd"),
    "implied head end": ("<head><title>t</title><meta charset=x><p>a", "a"),
    "text ends the head": ("<head><title>t</title>a", "a"),
    "wrong heading end": ("<h1>a</h2>b", "a\n\nb"),
    "stray end tags": ("a</div></span></td></body></html>b", "ab"),
    "implied items": (
        "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>",
        "- a\n- b\n  9. c\n  10. d\n      e\n- f",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>",
        "3. a\n2. b\n7. c",
    ),
    "letters": (
        "<ol type=a start=26><li>a<li>b<li type=A>c<li value=0>d</ol>",
        "z. a\naa. b\nAB. c\n0. d",
    ),
    "Roman numerals": (
        "<ol type=I start=4><li>a<li value=1994>b<li value=4000>c</ol>",
        "IV. a\nMCMXCIV. b\n4000. c",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c</dl>", "a\n  b\nc"),
    "scripts": (
        "a<script>if (1<2) x='</p><p>'</SCRIPT ><style>p{}</style><!-- <p>x --><!--->b",
        "ab",
    ),
    "hidden": (
        "a<p hidden>x<p style='color:red; DISPLAY : none'>y</p><template><p>z</template>b",
        "ab",
    ),
    "visibility": (
        "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div>",
        "a",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
        "ab\nc",
    ),
    "details": (
        "<details><summary>a</summary>x<p>y</details><details open>b</details><dialog>z</dialog>",
        "a\nb",
    ),
    "attribute values": (
        "<a title='> hidden' href=x/ class=\"hidden\">a</a><svg><title>t</title><g hidden /></svg>b",
        "ab",
    ),
    "table": (
        "<table><tr><th>name<th>n<tr><td>ab<td>123<tr><td><td>4</table>",
        "name  n\nab    123\n      4",
    ),
    "wide and combining characters": (
        "<table><tr><td>日本<td>a<tr><td>e\u0301<td>b<tr><td>🙂x<td>c</table>",
        "日本  a\ne\u0301     b\n🙂x   c",
    ),
    "implied row": (
        "<table><caption>c<td>a<td>b<tbody hidden><tr><td>x<tfoot><td>ccc<td>d</table>",
        "c\na    b\nccc  d",
    ),
    "spans": (
        "<table><tr><td colspan=2>wide cell<td rowspan=2>r<td>e<tr><td>a<td>b<td>f</table>",
        "wide cell  r  e\na  b          f",
    ),
    "tall and nested cells": (
        "<table><td>a<br>bb<td><table><td>c<td>d<tr><td>e</table><td>f</table>",
        "a   c  d  f\nbb  e",
    ),
    "text outside cells": ("<table><tr>x<td>a</td></tr></table>", "x\na"),
    "cut off in a tag": ("a<a href='b>c", "a"),
    "cut off in a comment": ("a<!-- b", "a"),
}


@pytest.mark.parametrize("name", RENDERING_CASES)
def test_renders_expected_text(name):
    page, expected = RENDERING_CASES[name]
    assert render(page) == expected


VISIBLE_TAGS = "p div ul ol li table tr td th tbody caption b span pre br h1 dl dd blockquote button".split()


@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=60,
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    page = "".join(
        f"{prefix}{tag}> w{index} " for index, (prefix, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render(page)))) == list(
        range(len(tags))
    )


@given(st.text("<>/!-=&#;'\" \n\0atdp1x", max_size=80))
def test_arbitrary_input_renders_without_null_characters(page):
    assert "\0" not in render(page)


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "</p>", "<td colspan=999999999>"],
)
def test_preserves_words_in_deeply_nested_and_wide_pages(unit):
    assert render("<table>" + f"{unit}w " * 5000).count("w") == 5000


def test_output_is_bounded_for_oversized_cells_and_markup():
    assert (
        len(render(f"<table><tr><td>{'x' * 100_000}<td>a" + "<tr><td>b<td>c" * 1000))
        < 200_000
    )
    assert render(f"a&#{'9' * 9000};" + "<a b='" * 50_000) == "a\ufffd"


def test_extract_text_handles_nulls_and_empty_input(spark):
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, "<p>a", "old"),
        (None, "<p>a", None),
    ]
    pages_df = create_small_df(spark, rows, "page_id bigint, html string, text string")
    assert collect_sorted_tuples(extract_text(pages_df).drop("html")) == [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
    ]
    assert extract_text(pages_df.limit(0)).count() == 0


def test_sample_page_text_matches_visible_words(spark):
    sample_dir = get_sample_dir("sf0.01")
    for row in (
        page_texts(spark, sample_dir)
        .join(read_table(spark, sample_dir, "pages"), "page_id")
        .collect()
    ):
        body = re.sub(
            r"<[^>]*>?", " ", row.html.partition("<body>")[2].replace("<li>", " - ")
        )
        assert row.text.split() == html.unescape(body).split()
