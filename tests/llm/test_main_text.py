"""Tests for main-text extraction: sum-product inference against enumeration, and accuracy on held-out pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from cohort_catalog.llm.dom import parse
from cohort_catalog.llm.main_text import (
    generate_synthetic_pages,
    extract_main_text,
    fit_extractor,
)
from cohort_catalog.llm.page_layouts import compose_page
from cohort_catalog.llm.queries import page_main_text
from cohort_catalog.llm.tree_model import Forest
from tests.llm.corpus import PAGE_SCHEMA, table
from tests.support import assert_same_rows

# A synthetic article embedded in several hand-written site layouts.
TITLE = "Ferry service resumes"
FIRST_PARAGRAPH = "The ferry across the estuary ran again on Monday, after three weeks in which storms kept it in the harbour."
SECOND_PARAGRAPH = "Commuters had faced a detour of forty miles. The operator says season tickets will be extended by a month."
OPINION = (
    "I have taken this ferry for twenty years and cannot remember a longer break. " * 4
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
SITES = {
    "semantic": f"""<header><h1>The Daily Tide</h1><nav>{NAV_LINKS}</nav></header><main><article><h1>{TITLE}</h1>{BODY}
        </article><aside><h2>About</h2><p>{OPINION}</p></aside></main><footer><p>Made by the sea.</p></footer>""",
    "comments": f"""<div id=cookie-bar><p>We store things on your device.</p></div><article><header><h1>{TITLE}</h1>
        </header>{BODY}</article><section id=comments><h2>2 comments</h2><article><p>{OPINION}</p></article>
        <article><p>{OPINION}</p></article></section>""",
    "insets": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><div class="inline-ad">Buy a boat of your own today.</div>
        <p>{SECOND_PARAGRAPH}</p><form><p>Get our stories by mail.</p><input><button>Go</button></form>
        <div class=userComments><p>{OPINION}</p></div></article>""",
    "named boxes": f"""<body class="single has-sidebar"><div id=menu>{NAV_LINKS}</div><div class=post><h2>{TITLE}</h2>
        <div class=post-body>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div></div><div class=sidebar><p>{OPINION}</p></div>
        <div id=footer>Made by the sea.</div>""",
    "anonymous boxes": f"""<div>{NAV_LINKS}</div><div><div><h1>{TITLE}</h1>{BODY}</div><div><h3>More</h3>{NAV_LINKS}</div></div>
        <div>&copy; The Daily Tide</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td><h1>{TITLE}</h1>{BODY}<tr><td>&copy; The Daily Tide</table>",
    "headed comments": f"<div><h1>{TITLE}</h1>{BODY}</div><div><h3>Reader comments</h3><p>{OPINION}<p>{OPINION}</div>",
    "inline advert": f"""<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <span class=sponsored>Buy a boat.</span><p>{SECOND_PARAGRAPH}</article>""",
    "page in a form": f"<form><input><div id=nav>{NAV_LINKS}</div><div id=content><h1>{TITLE}</h1>{BODY}</div></form>",
    "bare": f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, model, html_pages):
    pages_df = table(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(html_pages)],
        PAGE_SCHEMA,
    )
    return [
        row.text
        for row in extract_main_text(pages_df, model).orderBy("page_id").collect()
    ]


def test_message_passing_computes_exact_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    potentials = np.random.default_rng(0).normal(0, 2, (3, 3, 7))
    expected = np.zeros_like(potentials)
    for states in map(np.array, product(range(3), repeat=7)):
        indices = np.append(states, 0)[parents], states, np.arange(7)
        expected[indices] += np.exp(potentials[indices].sum())
    marginals = Forest(parents, np.array([0, 1, 2, 2, 1, 0, 1])).edge_marginals(
        potentials
    )
    np.testing.assert_allclose(
        marginals, expected / expected.sum(axis=(0, 1)), atol=1e-12
    )


def test_parse_decodes_entities_and_repairs_malformed_html():
    page = """<title>t</title><script>x = "</p><p>"</script><!-- <p>c</p> --><p title="a > b">1 <B>t</B>wo &amp;lt;
        &#233;&#x1F600; a < b<p>open<br>next</div></p><svg/><ul><li>x<li>y</ul>end<a href="""
    assert [node.text for node in parse(page) if node.text] == [
        "1 two &lt; é😀 a < b",
        "open",
        "next",
        "x",
        "y",
        "end",
    ]
    assert parse(f"&#{'9' * 5000};")[-1].text == "\N{REPLACEMENT CHARACTER}"


def test_extracts_article_from_hand_written_sites(spark, model):
    text_by_site = dict(zip(SITES, extract_texts(spark, model, SITES.values())))
    assert text_by_site == dict.fromkeys(
        SITES, f"{TITLE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_held_out_layouts_are_extracted_accurately(spark, model):
    html_pages, expected = zip(*map(compose_page, range(10_000, 10_300)))
    actual, expected = (
        {
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (extract_texts(spark, model, html_pages), expected)
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", page, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(page_main_text(spark, sample_dir), expected)


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{BODY * 10_000}</article>"
    deep_page = f"{'<div>' * 3000}<article>{BODY}"
    texts = extract_texts(
        spark,
        model,
        [
            None,
            "",
            " <",
            f"<nav>{NAV_LINKS}</nav>",
            FIRST_PARAGRAPH,
            long_page,
            deep_page,
        ],
    )
    assert texts[:2] == ["", ""] and texts[3:] == [
        "",
        FIRST_PARAGRAPH,
        "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ]
    assert_same_rows(
        extract_main_text(table(spark, [(None, None, None)] * 2, PAGE_SCHEMA), model),
        [(None, None, "", 0)] * 2,
    )
    assert extract_texts(spark, model, []) == []
