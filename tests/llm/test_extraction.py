"""Test main-text extraction on synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm.extraction import (
    max_sum_span,
    extract_main_text,
    label_by_markup,
    learn_weights,
    extract_page_content,
)
from deedbook.llm.queries import main_texts, read_table
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import make_df, collect_tuples

LINKS = "<ul>" + "<li><a href='/a>b'>Section name</a></li>" * 6 + "</ul>"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
BODY = f"<h1>Title</h1>\n<p>{FIRST}</p><div class='ad-slot'><p>Buy it now</p></div><p>{SECOND}<p>End."
COMMENT = f"<div><b>A reader</b><p>{generate_text(4, 25)}</p></div>"
TEXT = f"Title {FIRST} {SECOND} End."
PAGES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>Legal</footer>",
    "unnamed comments": f"<main><article>{BODY}</article><div><p>{generate_text(3, 300)}</p></div></main>",
    "named parts": f"<div id=menu>{LINKS}</div><div>{BODY}</div><div class='x comments'><p>{generate_text(3, 300)}</div>",
    "nothing named": f"<div>Welcome back</div>{LINKS}<div>{BODY}</div>{LINKS}<div><p>All rights reserved</p></div>",
    "comments and teasers": f"<div>{BODY}</div><div>{COMMENT * 9}</div><article><p>Read on</p></article>",
    "split body": f"<div><h1>Title</h1><div class=k>{FIRST}</div><div class=k><p>{SECOND}<p>End.</div></div>{COMMENT}",
    "table": f"<table><tr><td>{LINKS}<td><b>Title</b><br>{FIRST}<br><br>{SECOND}<br>End.<td>Open daily</table>",
    "wrapped in a form": f"<body class=nav-open><form>{LINKS}<div class=has-sidebar>{BODY}</div></form>",
    "hidden parts": f"<article>{BODY}<p hidden>No<p style='display: none'>No<form>No</form><svg><text>No</svg>",
    "code": f"<title>No</title><script>a = '</p><p>no'</script><style>p{{}}</style><article><!-- <p>no -->{BODY}",
}


@pytest.fixture(scope="module")
def weights(spark):
    return learn_weights(
        label_by_markup(make_df(spark, "html string", [(PAGES["semantic"],)] * 30))
    )


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_max_sum_span_matches_brute_force(scores):
    subarrays = [
        scores[start:stop]
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[max_sum_span(scores)]) == max(map(sum, subarrays))


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(weights, layout):
    assert extract_page_content(PAGES[layout], weights)[0] == TEXT


def test_decodes_html_entities_and_adds_spaces_only_between_blocks(weights):
    page = "<ARTICLE><P>  caf&eacute;&#32;&amp;lt; un<b>break</b>able\n\t1 < 2<br>&#x1F3E0;</P><p>a</p></ARTICLE>"
    text, start, end = extract_page_content(page, weights)
    assert text == "café &lt; unbreakable 1 < 2 🏠 a"
    assert page[start:end].startswith("  caf") and page[start:end].endswith("<p>a")


def test_weights_are_negative_only_for_tags_and_fit_labels(spark, weights):
    assert all((weight < 0) == is_tag for (is_tag, _, _), weight in weights.items())
    page = f"<p>{FIRST}</p>{LINKS}"
    rows = [(page, page.index("<ul>"), len(page))] * 50 + [
        (None, 0, 1),
        (page, None, 1),
    ]
    link_weights = learn_weights(
        make_df(spark, "html string, content_start int, content_end int", rows)
    )
    assert extract_page_content(page, weights)[0] == FIRST
    assert extract_page_content(page, link_weights)[0] == " ".join(["Section name"] * 6)


def test_extracts_text_from_edge_case_pages(spark):
    long_text = generate_text("long", 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<a href='", ""),
        ("<!--", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases += [
        ("<div>" * 20_000 + long_text, long_text),
        ("<div>one</div><td>two", "one"),
        ("<nav>menu", ""),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "html string, wanted string", cases)
    )
    untrained_weights = learn_weights(label_by_markup(pages_df))
    extracted_df = extract_main_text(pages_df, untrained_weights).select(
        "content.text", "wanted"
    )
    assert collect_tuples(extracted_df) == [
        (expected, expected) for _, expected in cases
    ]
    assert (
        collect_tuples(
            extract_main_text(
                pages_df.limit(0), learn_weights(label_by_markup(pages_df.limit(0)))
            )
        )
        == []
    )


def test_main_texts_extracts_sample_articles(spark, sample):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = collect_tuples(read_table(spark, sample, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(collect_tuples(main_texts(spark, sample))) == sorted(expected)
