import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import read_rows
from tests.support import assert_same_rows
from tillhouse.llm.html_text import extract_text, render_page
from tillhouse.llm.queries import extract_page_texts

LAYOUT_CASES = {
    "spacing": (
        "<h1>A</h1><div>b  <i>c</i>d\n e</div><div>f</div><p>g<br>h",
        "A\n\nb cd e\nf\n\ng\nh",
    ),
    "implied paragraph ends": ("<p><b>a<p>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied body": ("<head><title>t</title><meta x>a</html>b", "ab"),
    "misnested inline": ("<b>a<p>b</b>c</p>", "a\n\nbc"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li><p>d</ol><li>e</ul>f",
        "- a\n  9. b\n     c\n\n  10. d\n\n- e\n\nf",
    ),
    "empty and hidden items": (
        "<ol><li><li hidden>x<li>a<li value=7>b</ol>c",
        "2. a\n7. b\n\nc",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("<pre>\n a  b\r\n\n  <b>c</b></pre>", " a  b\n\n  c"),
    "scripts and comments": (
        "<script>a='</p><p>'</script><style>p{}</style><!-- <p>b -->c<![x]><?y?>",
        "c",
    ),
    "hidden": (
        "<p hidden>a<p style='DISPLAY: none !important'>b<p>c<template><p>d</template><dialog>e",
        "c",
    ),
    "hidden inline around a block": ("<span hidden><div>a</span>b", "b"),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>",
        "b",
    ),
    "references": (
        "a&nbsp;&amp;&lt;b&gt; &#233;&#x1F600; &#" + "9" * 5000 + ";",
        "a &<b> é😀 �",
    ),
    "odd brackets": ('1 < 2 <a title="x>y">b</a> <a href="cut', "1 < 2 b"),
    "drawings": ("<svg><title/><desc>x</desc><path/></svg>a", "a"),
    "table": (
        "<table><caption>Menu<tr><th>Dish<th align=right>Price<tr><td>Soup of the day<td align=right>4</table>",
        "Menu\nDish             Price\nSoup of the day      4",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>a wide one<td>f",
        "a  bb       c\n   d        e\na wide one  f",
    ),
    "wide characters and tall cells": (
        "<table><tr><td>语言<td>a<br>b<tr><td>x<td>c",
        "语言  a\n      b\nx     c",
    ),
    "nested tables and strays": (
        "<table>s<tr><td>a<td><table><td>b<td>c<tr><td>d</table></table>",
        "s\na  b  c\n   d",
    ),
}
STYLED_PAGE = (
    "<div>a</div><div class='x y'>b</div><div id=z class=x>c<span>d</span></div>"
)
STYLE_SHEET_CASES = {
    "class": (".x { display: none }", "a"),
    "compound and list": ("DIV.x.y, span {display:none}", "a\nc"),
    "classes keep their case": (".X {display:none}", "a\nb\ncd"),
    "an id beats a later class": ("#z {display:block} .x {display:none}", "a\ncd"),
    "the later of equals wins": (".x {display:none} .y {display:block}", "a\nb"),
    "important beats an id": (".x {display:none ! important} #z {display:block}", "a"),
    "inherited visibility": (
        ".x {visibility:hidden} span {visibility:visible}",
        "a\nd",
    ),
    "blocks and inlines swap": (
        "div {display:inline} span {display:block}",
        "a b c\nd",
    ),
    "a condition never hides": (
        "@media print { .x {display:none} } p span, div:hover {display:none}",
        "a\nb\ncd",
    ),
    "a condition may reveal": (
        ".x {display:none} @media (min-width: 9em) { .y {display:block} }",
        "a\nb",
    ),
    "surroundings may reveal": (
        ".x {display:none} body > .y:not(.p, .q) {display:block}",
        "a\nb",
    ),
    "comments and strings": (
        "@import 'a;b'; /* div {display:none} */ .y {content:'}'; display:none",
        "a\ncd",
    ),
    "stray braces": ("}} {display:none} .y {display:none}", "a\ncd"),
}
VISIBLE_TAGS = "p div b a ul ol li table tbody tr td th caption pre h1 br dl dd blockquote select option".split()
TAGS = st.builds(
    "<{}{}>".format, st.sampled_from(["", "", "/"]), st.sampled_from(VISIBLE_TAGS)
)


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_renders_expected_layout(name):
    markup, expected = LAYOUT_CASES[name]
    assert render_page(markup)[1] == expected


@pytest.mark.parametrize("name", STYLE_SHEET_CASES)
def test_style_sheet_applies_regardless_of_position(name):
    css, expected = STYLE_SHEET_CASES[name]
    assert render_page(f"<style>{css}</style>{STYLED_PAGE}")[1] == expected
    assert (
        render_page(f"{STYLED_PAGE}<style media='print, Screen'>{css}</style>")[1]
        == expected
    )


@pytest.mark.parametrize(
    "holder",
    [
        "<style media=print>{}</style>",
        "<!-- <style>{}</style> -->",
        "<template><style>{}</style></template>",
    ],
)
def test_ignores_inactive_style_sheet(holder):
    assert render_page(holder.format("p {display:none}") + "<p>a")[1] == "a"


def test_only_important_rules_override_inline_styles():
    style_sheet = "<style>#a {display:none} .b {display:none !important}</style>"
    assert (
        render_page(
            f"{style_sheet}<p id=a style=display:block>a<p class=b style=display:block>b"
        )[1]
        == "a"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"{}()[];:,.#*>'@\\ ",
                "/*",
                "*/",
                "p",
                "b",
                "display:block",
                "display:inline",
            ]
        )
    )
)
def test_style_sheet_without_hiding_rules_preserves_all_words(css_tokens):
    assert render_page(f"<style>{''.join(css_tokens)}</style><p>a <b>b</b><p>c")[
        1
    ].split() == ["a", "b", "c"]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TAGS, max_size=30))
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render_page("".join(f"{tag}w{index}x" for index, tag in enumerate(tags)))[1]
    assert sorted(map(int, re.findall(r"w(\d+)x", text))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b> ",
        "<table><td>",
        "<ul><li>",
        "<b><p></i>",
        "<b style=display:grid>",
    ],
)
def test_deeply_nested_page_preserves_word_order(opening):
    text = render_page(
        "".join(f"{opening}w{index}" for index in range(5000)) + "<p hidden>w0"
    )[1]
    assert re.findall(r"w(\d+)", text) == [str(index) for index in range(5000)]


@pytest.mark.parametrize("wrapper", ["<div>", "<font>", "<table><td>"])
@pytest.mark.parametrize(
    "name", ["lists", "definitions and quotes", "preformatted", "table", "spans"]
)
def test_layout_is_independent_of_nesting_depth(name, wrapper):
    markup, expected = LAYOUT_CASES[name]
    assert render_page(wrapper * 3000 + markup)[1] == expected


def test_deeply_nested_list_has_bullet_and_indent_at_every_level():
    assert render_page("<ul><li>a" * 1500)[1].split("\n") == [
        "  " * level + "- a" for level in range(1500)
    ]


def test_handles_null_empty_and_duplicate_pages(spark):
    markups = [None, "", "<title> A &amp;\nB</title>c", "<p>d", "<p>d"]
    pages = spark.createDataFrame(
        [(markup, 1) for markup in markups], "html string, text int"
    )
    expected = [(None, None), (None, ""), ("A & B", "c"), (None, "d"), (None, "d")]
    assert_same_rows(extract_text(pages).select("title", "text"), expected)
    assert extract_text(pages.limit(0)).collect() == []


def test_query_renders_every_page_and_excludes_scripts(spark, data_root):
    texts = dict(
        extract_page_texts(spark, str(data_root / "sf0.001"))
        .select("page_id", "text")
        .collect()
    )
    for page_id, markup in read_rows(data_root / "sf0.001", "pages", "page_id", "html"):
        assert texts[page_id] and not any(
            code in texts[page_id] for code in re.findall("<script>(.+?)<", markup)
        )
