"""Tests for HTML-to-text rendering rules and parity with a reference parser on shared data. All pages are synthetic."""

from html import escape
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table, add_extra_columns
from tests.support import get_shared_data_dir
from wearline.llm import queries, tables
from wearline.llm.html_text import extract_text, render

TAGS = "p div b a ul ol li table tr td caption br pre dd".split()

PAGES = {
    "inline": (
        "a <b> b</b>c\n<i>d </i> e&nbsp;&amp;&#x41;&copy 1 < 2",
        "a bc d e &A© 1 < 2",
    ),
    "blocks": (
        "a<div>b<div>c</div></div><h1>d</h1><p>e</p><p></p>f",
        "a\nb\nc\n\nd\n\ne\n\nf",
    ),
    "line breaks": ("<br>a <br> b<br><br>c</br>d<br><p>e<br>", "a\nb\n\nc\nd\n\ne"),
    "preformatted": (
        "a<pre>\n x  y\r\n\n<b>\tz</b>\n</pre>b",
        "a\n\n x  y\n\n\tz\n\nb",
    ),
    "implied ends": (
        "<p hidden>a<p>b<h1 hidden>c<h2>d</h1><p hidden><b>e<div>f</div>g</p>h",
        "b\n\nd\n\nf\ng\n\nh",
    ),
    "head": (
        "<!doctype html><head><title>t <b></title><meta a=b><style>p{}</style>a</html>b",
        "ab",
    ),
    "raw text": (
        '<script>"</p><!--"</SCRIPT >a<!-- <p> -->b<textarea><i>&lt;</textarea>',
        "ab <i><",
    ),
    "quoted brackets": (
        "<a title='>' href=/x?a=b>a</a><img alt=\"<p>\">b<a title=' hidden'>c",
        "abc",
    ),
    "hidden": (
        "a<span hidden>b</span><div style='DISPLAY : none'><p>c</div><template><td>d</template>e",
        "ae",
    ),
    "visibility": (
        "<p style='visibility:hidden'>a<b style='color:red;visibility:visible'>b</b>c",
        "b",
    ),
    "display": (
        "<p style='display:inline'>a</p>b<span style='display:block'>c</span>",
        "a b\nc",
    ),
    "style sheet": (
        "a <b class='x off'>b</b><i id=ad>c</i><u class=Off>d</u><s>e</s><style>.off,i#ad, S{display:none}</style>",
        "a d",
    ),
    "cascade": (
        "<style>#a{display:inline}.x{display:none}.y{display:inline}.z{display:none!important}b{display:block}</style>"
        "<b id=a class=x>a</b><b class='y x'>b</b><b class=x style=display:inline>c</b><b class=x>d</b>"
        "<b class=z style=display:inline>e</b>",
        "abc",
    ),
    "uncertain rules hide nothing": (
        "<style>@media print{.a{display:none}} nav .b, .c:hover, .d[e='f,.g'], :not(i,.g,u){display:none}"
        "html{display:none}</style><style media=print>b{display:none}</style>"
        "<template><style>b{display:none}</style></template><b class='a b c d g'>a",
        "a",
    ),
    "uncertain rules may show": (
        "<style>.a,.b,.c,.d{display:none} .open>.a, .b.on{display:block} @media (width>9px){.c{display:flex}}</style>"
        "<p class=a>a<p class=b>b<p class=c>c<p class=d>d",
        "a\n\nb\n\nc",
    ),
    "odd style sheet": (
        "<style>}@import 'x';/* i{display:none} */b{content:'}';visibility:hidden}i{white-space:pre</style>"
        "<b>a</b><i>b  c</i>",
        "b  c",
    ),
    "dialogs and drawings": (
        "<dialog>a</dialog><dialog open>b</dialog><svg><title/><text>c</text></svg>",
        "b\nc",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li hidden>x<li>c<br>d</ol><li><li><p>e<p>f</ul>g",
        "- a\n  9. b\n  10. c\n      d\n- e\n\n  f\n\ng",
    ),
    "numbering": (
        "<ol reversed><li>a<li>b</ol><ol><li>c<li value=7>d<li>e</ol>",
        "2. a\n1. b\n\n1. c\n7. d\n8. e",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "options": ("a<select><option>b<option>c</select>", "a\nb\nc"),
    "table": (
        "<table><caption>t<thead><tr><th>name<th>n<tbody><td>日本語<td>1<tr><td><td>22</table>z",
        "t\nname    n\n日本語  1\n        22\n\nz",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e<tr><td>f<br>g<td>h</table>",
        "a  wide cell  b\n   c  d       e\nf  h\ng",
    ),
    "nested table": (
        "<table>x<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "x\na  b   c  f\n   dd  e",
    ),
    "layout table": ("<table><tr><td><p>a<p>b<td>c</table>", "a\n\nb\n\nc"),
    "stray ends": ("<div hidden><table><td></div>a</table></div></span></td>b", "b"),
    "cut off": ("a<p>b<a href='c", "a\n\nb"),
    "huge character number": (
        "a&#" + "9" * 5000 + ";b&#" + "0" * 5000 + "65;",
        "a\ufffdbA",
    ),
}


@pytest.mark.parametrize(("page", "text"), PAGES.values(), ids=PAGES)
def test_renders_visible_text(page, text):
    assert render(page) == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS))))
def test_arbitrary_tags_do_not_drop_or_duplicate_words(tags):
    page = "".join(
        f"<{slash}{tag} colspan=2 rowspan=2> w{i} "
        for i, (slash, tag) in enumerate(tags)
    )
    assert sorted(
        int(word[1:]) for word in render(page).split() if word[0] == "w"
    ) == list(range(len(tags)))


@settings(deadline=None, database=None)
@given(st.text("<>/!-=\"' &#;abp\n"))
def test_renders_any_string_and_round_trips_escaped_text(text):
    render(text)
    assert render(escape(text)) == " ".join(text.split())


@pytest.mark.parametrize(
    "tags",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<td rowspan=9999 colspan=9999>",
        "<i></p>",
    ],
)
def test_deep_and_wide_pages_keep_all_words_with_bounded_output(tags):
    text = render(f"{tags}w " * 10_000)
    assert text.count("w") == 10_000 and len(text) < 600_000


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"{}[]();,'\"@ .#*>i", "/*", "*/", "display:none", "display:block"]
        )
    ).map("".join)
)
def test_stylesheet_does_not_hide_unreferenced_elements(stylesheet):
    assert render(f"<style>{stylesheet}</style><p class=a>a") == "a"


def test_extract_text_handles_edge_case_rows(spark):
    expected = [
        (None, None),
        ("", ""),
        ("<p>", ""),
        ("<p>a", "a"),
        ("<p>a", "a"),
        ("x " * 10**6, "x " * 999_999 + "x"),
    ]
    pages_df = table(
        spark, [(None, page) for page, _ in expected], "page_id long, html string"
    )

    extracted_df = extract_text(add_extra_columns(pages_df, "Text"))

    assert sorted(
        map(tuple, extracted_df.select("html", "text").collect()), key=str
    ) == sorted(expected, key=str)
    assert extract_text(pages_df.limit(0)).collect() == []


class VisibleWordsParser(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.words, self.open_tag = [], None
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.open_tag = tag
        self.words += ["-"] * (tag == "li")

    def handle_endtag(self, tag):
        self.open_tag = None

    def handle_data(self, data):
        if self.open_tag not in ("script", "style", "title"):
            self.words += data.split()


def test_query_returns_all_visible_words_from_shared_pages(spark):
    data_dir = get_shared_data_dir("sf0.01")
    expected = {
        row.page_id: VisibleWordsParser(row.html).words
        for row in tables.read_pages(spark, data_dir).collect()
    }
    assert {
        row.page_id: row.text.split()
        for row in queries.page_texts(spark, data_dir).collect()
    } == expected
