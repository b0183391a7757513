import html
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.texts import collect_by_id, make_prose, table
from tickloom.llm.jobs import page_texts, read_table
from tickloom.llm.page_tree import PageTree
from tickloom.llm.site_templates import extract_main_text


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def extract_texts(spark, pages, host="site{}.test"):
    rows = [
        (page_id, f"http://{host.format(page_id)}/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    return [
        row.text
        for row in extract_main_text(make_pages_df(spark, rows))
        .orderBy("page_id")
        .collect()
    ]


def test_page_texts_job_extracts_article_text(spark, corpus):
    extracted = collect_by_id(page_texts(spark, corpus), "page_id")
    for page in read_table(spark, corpus, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(extracted[page.page_id])[1:4] == (
            page.url,
            expected,
            len(expected),
        )


def test_removes_template_by_frequency_without_semantic_markup(spark):
    layout = "<div>Acme daily</div><div><p>{}</p><p>Tell a friend.</p></div><table><td>Made by Acme</table>"
    rows = [
        (
            n,
            f"https://{'ACME' if n else 'other'}.test/{n}",
            layout.format(make_prose(n, 30)),
        )
        for n in range(4)
    ]
    extracted = collect_by_id(extract_main_text(make_pages_df(spark, rows)), "page_id")
    assert all(
        (extracted[n].text, extracted[n].template_chars) == (make_prose(n, 30), 36)
        for n in (1, 2, 3)
    )
    assert (
        extracted[0].text
        == f"Acme daily {make_prose(0, 30)} Tell a friend. Made by Acme"
    )


def test_removes_section_template_but_keeps_quotes_and_duplicate_articles(spark):
    section_pages = [
        f"<div>Sports desk</div><div><p>{make_prose(n, 30)}<p>A famous quote.</div>"
        for n in range(3)
    ]
    duplicate_pages = [
        f"<div>day {n}</div><article><p>{make_prose(9, 30)}</article>"
        for n in range(30)
    ]
    other_pages = [f"<p>{make_prose(n, 30)}" for n in range(10, 13)]
    expected = [f"{make_prose(n, 30)} A famous quote." for n in range(3)] + [
        make_prose(9, 30)
    ] * 30
    assert extract_texts(
        spark, section_pages + duplicate_pages + other_pages, "one.test"
    ) == expected + [make_prose(n, 30) for n in range(10, 13)]


def test_extracts_single_page_sites_using_markup(spark):
    expected = {
        "<title>T</title><script>a='</p><p>'</script><style>p{}</style>shown": "shown",
        "<p>a<b>b</b>\n c<br>d<!-- <p>x --><li>e": "ab c d e",
        "<p title='1>2'>1 < 2</i></div>end": "1 < 2 end",
        "&amp;&#x41;&eacute; &lt;p&gt; &amp;lt; &nosuch;": "&Aé <p> &lt; &nosuch;",
        "<HEADER>h</HEADER><article><header><h1>Title</h1></header>Body<aside>s</aside><form>f</form>"
        "<div class='adSlot'>buy</div><p hidden>h<footer>f</footer></article>rest": "Title Body",
        "<div class=with-sidebar><div role=navigation>n</div><div><h1>Title</h1><p>Short body.</div>"
        f"<div id=comments><article>{make_prose(1, 90)}</article></div><p class=notice>c</div>": "Title Short body.",
        "<form><ul><li><a href=/>Home</a><li><a href=/x>More</a></ul><p>See <a>this</a> page.</form>": "See this page.",
        "<main><article>One</article><article>Two</article></main><div>other</div>": "One Two",
        f"<div><h1>Title</h1><p>{make_prose(2, 40)}</div><div><p>{make_prose(3, 50)}</div>": f"Title {make_prose(2, 40)}",
        "<div><h1>Title</h1>By me</div><p>A longer body follows.": "Title By me A longer body follows.",
        "<article class=tag-ads>Body<article class=comment>First!</article></article>other": "Body",
        "<div><h1>Title</h1><p>The real body.</div><article>Teaser</article>": "Title The real body.",
        "<nav>only a menu</nav>": "",
        "no markup at all": "no markup at all",
        "<p>cut off <a href='x": "cut off",
    }
    assert extract_texts(spark, expected) == list(expected.values())


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 30_000 + make_prose(1, 200_000)
    rows = [
        (0, "http://a.test/", None),
        (1, None, ""),
        (2, "http://a.test/", nested_html),
        (None, None, "<p>é😀"),
    ]
    pages_df = make_pages_df(spark, rows + [(3, "http://a.test/3", "<p>same")] * 3)
    pages_df = pages_df.withColumns(
        {"text": F.lit(1), "key": F.lit("k"), "found": F.lit(None)}
    )
    extracted = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [row.text for row in extracted] == [
        "é😀",
        "",
        "",
        make_prose(1, 200_000),
        "same",
        "same",
        "same",
    ]
    assert all((row.n_chars, row.key) == (len(row.text), "k") for row in extracted)
    assert extract_main_text(pages_df.limit(0)).collect() == []


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <b> </b> <div> </div> </html> <tr> <td> <br/> x".split()
        )
    )
)
def test_preserves_text_for_arbitrary_tag_nesting(parts):
    assert "".join(PageTree("".join(parts)).texts).count("x") == parts.count("x")


@pytest.mark.parametrize(
    "part",
    [
        "<a ",
        "<a b='",
        '<a b="c>',
        "<!--",
        "<script>",
        "<b>",
        "</b>",
        "<",
        "&#",
        "&#1",
        "1",
    ],
)
def test_parses_pathological_markup_in_linear_time(part):
    start_time = time.process_time()
    PageTree("&#" + part * 50_000)
    assert time.process_time() - start_time < 5
