"""Test that HTML extraction preserves visible text and layout. All pages are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tillwatch.llm import jobs
from tillwatch.llm.html_text import extract_text, render

LAYOUT_CASES = {
    "<h1>Title</h1>loose<p>one\n  two<p>3<div>4</div><div>5</div>": "Title\n\nloose\n\none two\n\n3\n\n4\n5",
    "a<b>b</b> <i> c </i>d<br>e<br><br>f</br>g": "ab c d\ne\n\nf\ng",
    "<ul><li>a<ul><li>b<li>c<br>d</ul><li>e</ul>after": "* a\n  * b\n  * c\n    d\n* e\n\nafter",
    "<ol start=9><li>a<li><p>b<li value='20'>c<li>d</ol>": "9. a\n\n10. b\n\n20. c\n21. d",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>a<br>b</blockquote>": "term\n  meaning\nnext\n\n  a\n  b",
    "x<pre>\n  if a:\n\n     b</pre>y": "x\n\n  if a:\n\n     b\n\ny",
    "<table><caption>Stock</caption><tr><th>Item<th>N<tr><td>Teapot<td>12</table>": "Stock\nItem    N\nTeapot  12",
    "<table><td>a<br>bb<td>c<tr><td>\u65e5\u672c<td>d</table>": "a     c\nbb\n\u65e5\u672c  d",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>": "a  b  c\n   d  e\nf     g",
    "<table>stray<tbody><tr><td><table><td>a<td>b</table><td>c<tr hidden><td>no</table>": "stray\na  b  c",
    "<script>var t='</p>';</script><style>p{}</style><!-- <p>no --><template><p>no</template>yes": "yes",
    "<p hidden>no<p>yes<span style='color:red; DISPLAY : none !important'>no</span>": "yes",
    "<div style=visibility:hidden>no <b style=visibility:visible>yes</b></div><dialog>no</dialog>": "yes",
    "<ul><li hidden>no<li>yes</ul><svg><path/><title>no</title></svg>end": "* yes\n\nend",
    "<head><title>no</title><meta charset=utf-8><p>1 < 2 &amp; 3&nbsp;&#x21;&copy &bogus;": "1 < 2 & 3 !\u00a9 &bogus;",
    '<a title="a > b" href=x>link</a></span></div> <img alt="no">end <b class="cut': "link end",
    "<b>one<p>two</b> three</p>four": "one\n\ntwo three\n\nfour",
    "": "",
}


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize(
    "css, shown",
    [
        (".ad{display:none}", "c"),
        (
            "@charset 'x'; /* b{display:none} */ I.ad.wide, #Last { color:red; DISPLAY: none }",
            "a",
        ),
        (".AD, #last, .ad.other, [hidden]{display:none}", "a b c"),
        (".ad{display:none} .wide{display:inline}", "b c"),
        ("i.wide{display:inline} .ad{display:none}", "b c"),
        ("i.wide{display:inline} .ad{display:none!important}", "c"),
        ("p{visibility:hidden} .wide{visibility:visible}", "b c"),
        ("u{visibility:hidden}", "a b c"),
        ("u{visibility:hidden !important}", "a b"),
        (".ad{display:block}", "a\nb\nc"),
        ("@media print{.ad{display:none}} u{content:'}';display:none", "a b"),
        ("nav .ad, .ad:hover, .ad::before, p:not(.x, .ad, .y){display:none}", "a b c"),
        (
            ".ad{display:none} @media (min-width:9px){p > .md\\:on{display:inline}}",
            "b c",
        ),
    ],
)
def test_stylesheets_remove_only_invisible_text(css, shown):
    page = "<p><b class=ad>a</b> <i class='ad wide md:on'>b</i> <u id=Last style='visibility:visible'>c</u></p>"
    assert render(f"{page}<style>{css}</style>")[1] == shown
    assert (
        render(
            f"<style media=print>{css}</style><template><style>{css}</style></template>{page}"
        )[1]
        == "a b c"
    )


@pytest.mark.parametrize(
    "unit", ["a{", "}", "/*", "'", "(", "a,", "a", "\\", ".x.y{display:none}"]
)
def test_pathological_stylesheets_do_not_hide_text(unit):
    assert (
        render(
            f"<style>{unit * 20_000}:x{{display:none}}</style>"
            + "<b class=x>x</b>" * 5_000
        )[1]
        == "x" * 5_000
    )


def test_preserves_visible_words_in_malformed_html():
    rng = random.Random(1)
    tags = "p div b a li ul ol table tr td th tbody caption h1 pre br dd dt form select option span colgroup".split()
    for _ in range(500):
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> w{index}x "
            for index in range(60)
        )
        assert sorted(re.findall(r"w\d+x", render(html)[1])) == sorted(
            re.findall(r"w\d+x", html)
        ), html


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<table><td>x",
        "<ul><li>x",
        "<b><div></b>x",
        "<td colspan=999 rowspan=999>x",
        "x<!--",
        "x<a b='",
    ],
)
def test_output_size_is_bounded_for_pathological_html(unit):
    text = render("<table>" + unit * 5_000 + "&#" + "9" * 5_000)[1]
    assert "x" in text and len(text) < 200 * 5_000


def test_null_and_empty_pages(spark):
    rows = [(None, "old"), ("", "old"), ("<title> A\n&amp; B</title>hi", "old")]
    pages_df = spark.createDataFrame(rows, "html string, TEXT string")
    assert extract_text(pages_df).drop("html").collect() == [
        (None, None),
        (None, ""),
        ("A & B", "hi"),
    ]


def test_job_keeps_all_pages_and_strips_scripts(spark, sample_dir):
    rows = jobs.html_extraction(spark, sample_dir).collect()
    assert len(rows) == jobs.read_corpus(spark, sample_dir, "pages").count()
    assert all(
        row.text.startswith("* ") and "track(" not in row.text and "<p>" not in row.text
        for row in rows
    )
