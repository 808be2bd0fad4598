"""All HTML pages in this module, including the malformed ones, are synthetic test data."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowgate.llm.html_text import LineBlockConfig, extract_main_text
from rowgate.llm.queries import page_texts
from tests.llm.support import assert_extra_columns_preserved, prose, with_clashes
from tests.support import get_query_plan, read_rows, tuples

main_text = LineBlockConfig().main_text

ARTICLE_BLOCKS = ["A title", prose(1, 60), "Yes.", prose(2, 80), "The end."]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
LINKS_HTML = "<ul>" + f"<li><a href='/x'>{prose(3, 9)}</a></li>" * 12 + "</ul>"


def test_extracts_article_by_text_density_without_semantic_tags():
    comment = f"<div><div>Ann</div><div>{prose(4, 20)}</div></div>"
    page = f"""<div>The Daily Page</div><div>{LINKS_HTML}</div><div>Buy two and pay for three.</div>
        <div>{ARTICLE_HTML}</div><div>{comment * 3}</div>
        <div><h3>About</h3><p>{prose(5, 25)}</p></div><div>All rights reserved.</div>"""
    assert main_text(page) == " ".join(ARTICLE_BLOCKS)


def test_extracts_article_from_table_layout_with_inline_ad():
    advert = "<div class=ad><div><div>Buy now</div></div></div>"
    sidebar = f"<td><b>Weather</b><br>{prose(4, 15)}"
    page = f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}{advert}<p>Bye.</td>{sidebar}</table>Imprint"
    assert main_text(page) == " ".join([*ARTICLE_BLOCKS, "Bye."])


@pytest.mark.parametrize("wrapper", ["<form>", "<div class='page sidebar-right'>"])
def test_wrapper_containing_headline_is_not_treated_as_boilerplate(wrapper):
    comments = f"<div id=comments><h1>Remarks</h1><p>{prose(4, 500)}</div>"
    assert main_text(f"{wrapper}<div>{ARTICLE_HTML}</div>{comments}") == " ".join(
        ARTICLE_BLOCKS
    )


def test_keeps_text_between_first_and_last_dense_blocks():
    page = f"<div>{ARTICLE_HTML}</div>{LINKS_HTML}<div>A caption</div>{LINKS_HTML}<div>{ARTICLE_HTML}</div>{LINKS_HTML}<p>Imprint"
    assert main_text(page) == " ".join([*ARTICLE_BLOCKS, "A caption", *ARTICLE_BLOCKS])


@pytest.mark.parametrize(
    "element",
    [
        "<nav>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer><div><p>{}</div></footer>",
        "<form><label>{}</label><input></form>",
        "<div class='box ad-slot'><div>x</div>{}</div>",
        "<section id=readerComments>{}</section>",
        '<p class="cookie_notice">{}',
        "<div hidden>{}</div>",
        "<script>if (a < b) write('</p>{}')</script>",
        "<STYLE>{}</STYLE>",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_inside_and_outside_article(element):
    boilerplate = element.format(prose(6, 300))
    page = f"{boilerplate}<article>{ARTICLE_HTML}{boilerplate}<p>Bye.</article>"
    assert main_text(page) == " ".join([*ARTICLE_BLOCKS, "Bye."])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#x20AC;&nbsp;\n\t c", "a &amp; <b> é€ c"),
        (
            "<p>un<b>bro</b>ken<br>next</p><ul><li>one<li>two</ul>",
            "unbroken next one two",
        ),
        ("<p title='a > b' id=\"it's\">1 < 2 > 0</p>", "1 < 2 > 0"),
        (
            "<header>Site</header><article><header><h1><a>Own</a></h1></header>Hi",
            "Own Hi",
        ),
        ("<body class='nav-open'><div class='has-sidebar shadow'><p>kept", "kept"),
        ("<nav><a href=/x/>never closed<main>rescued</main>", "rescued"),
        (f"<title>Only a title</title>{LINKS_HTML}", ""),
        ("</div></p>plain text<a href='cut off", "plain text"),
    ],
)
def test_small_pages(page, text):
    assert main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &a", "<p>", "</p>", "<div>", "</div>", "<!--", "<a>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = main_text("".join(parts))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "part", ["<", "<a b='", "<div>", "</div>", "<!--", "<script>", "<p x= "]
)
def test_parses_adversarial_markup_in_linear_time(part):
    assert main_text(f"<article>text</article>{part * 100_000}") == "text"


def test_extracts_text_for_every_edge_case_page(spark):
    paragraphs = [prose(n, 50) for n in range(3_000)]
    sources = [
        None,
        "",
        ARTICLE_HTML,
        ARTICLE_HTML,
        "".join(f"<p>{line}" for line in paragraphs),
    ]
    pages = spark.createDataFrame(
        [(None, page) for page in sources], "page_id long, html string"
    )
    result = extract_main_text(with_clashes(pages).withColumn("text", pages.page_id))
    expected = [
        "",
        "",
        " ".join(ARTICLE_BLOCKS),
        " ".join(ARTICLE_BLOCKS),
        " ".join(paragraphs),
    ]
    assert sorted(row.text for row in result.collect()) == sorted(expected)
    assert_extra_columns_preserved(result)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_query_returns_exact_article_text(spark, medium_dir, capsys):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_texts(spark, medium_dir)
    assert tuples(result) == tuples(expected) and "Exchange" not in get_query_plan(
        result, capsys
    )
