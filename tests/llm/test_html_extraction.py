"""Tests for HTML parsing, main-text accuracy on unseen layouts and tree-consistent decoding."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from modelyard.llm.html import extraction
from modelyard.llm.html.dom import hint_mask, parse_pages
from modelyard.llm.html.layouts import generate_pages
from tests.llm.samples import generate_text


@pytest.fixture(scope="module")
def model():
    return extraction.fit_to_examples(generate_pages(1200))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n &amp;\t<b>b</b>c&#233;&#x41; <p>&lt;p&gt;<br>d",
            ["a & bcéA", "<p>", "d"],
        ),
        (
            '<script>"</p><p>no"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">c',
            ["c"],
        ),
        ("<head><title>no</title><body>a<div>b</div>c</i></div>", ["a", "b", "c"]),
        ("<p>a<span hidden><span>no</span>no</span>b<button>no</button>", ["ab"]),
        ("<p>a<p hidden>no<p>c", ["a", "c"]),
        ("<ul><li>a<li>b</ul>", ["a", "b"]),
        ("<table><tr><td>c<td>1 < 2</table><a href='cut", ["c", "1 < 2"]),
        ("&#" + "9" * 5000 + ";&#0000000065;&amp;amp;", ["�A&amp;"]),
    ],
)
def test_parses_blocks_from_malformed_html(html, blocks):
    assert list(filter(None, parse_pages([html]).texts)) == blocks


MARKUP_FRAGMENTS = [
    "</div>",
    "<p>",
    "</p>",
    "<li>",
    "<a href>",
    "<svg>",
    "<br>",
    "<",
    "<!--",
    "&",
]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(MARKUP_FRAGMENTS + ["<div>", "a "] * 4), max_size=12),
    st.integers(0, 99),
)
def test_decode_finds_optimal_ancestor_closed_selection(markup, seed):
    forest = parse_pages(["".join(markup)])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.texts))
    selections = np.array(list(itertools.product([False, True], repeat=len(log_odds))))
    valid_selections = selections[
        (selections <= selections[:, forest.parents]).all(axis=1)
    ]
    best_selection = valid_selections[(valid_selections @ log_odds).argmax()]
    np.testing.assert_array_equal(extraction.decode(forest, log_odds), best_selection)


def test_exact_match_rate_on_held_out_layouts(model):
    pages, expected = zip(*generate_pages(300, seed=1))
    assert (
        np.mean(np.equal(extraction.predict_main_texts(pages, model), expected)) >= 0.93
    )


# Synthetic page templates: {0} to {3} are the article text and {4} is boilerplate.
HANDWRITTEN_PAGES = [
    """<header><a href=/>Site</a><nav><a href=/>News</a></nav></header>
    <div role=dialog>{4}<button>Accept</button></div><main><article><h1>{0}</h1><p>{1}
    <div class=adSlot>{4}</div><h2 id=social-life>{2}</h2><p>{3}<section id=comments><article>
    <p>{4}</article></section></article><aside><p>{4}</aside></main><footer>{4}</footer>""",
    """<body class=has-sidebar><form id=page><div id=masthead>Site</div><div class=entry>
    <h1>{0}</h1><div class=entry-content><p>{1}</p><ul><li>{2}</ul><p>{3}</p></div></div>
    <ol class=commentlist><li><p>{4} {4}<li><p>{4} {4}</ol>
    <div class=widget-area>{4}</div></form>""",
    """<table><tr><td><a href=/a>One</a><br><a href=/b>Two</a><br><a href=/c>Three</a>
    <td><h1>{0}</h1><p>{1}<h2>{2}</h2><p>{3}</table><div><a href=/>About</a> <a href=/>Terms</a>""",
    """<nav><a href=/>News</a></nav><article class="post tag-news category-social"><h2>{0}</h2>
    <div class="border-bottom margin-bottom"><p>{1}<h2><span id=Legal_status>{2}</span></h2><p>{3}
    </div></article><footer>{4}</footer>""",
    """<nav><a href=/>News</a></nav><article><h1>{0}</h1><p>{1}</p><ins class=adsbygoogle>{4}</ins>
    <h2>{2}</h2><span class=ad><p>{3}</p><span class=share-buttons>Share this</span></article>""",
]


@pytest.mark.parametrize(
    "layout", HANDWRITTEN_PAGES, ids="semantic named table styled inline".split()
)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    rng = random.Random(0)
    parts = [generate_text(rng, count) for count in (6, 60, 3, 40, 50)]
    assert extraction.predict_main_texts([layout.format(*parts)], model) == [
        "\n".join(parts[:4])
    ]


@pytest.mark.parametrize("layout", ["{}", "<p>{}</p>", "<html><body><p>{}"])
def test_single_paragraph_page_is_extracted_in_full(model, layout):
    texts = [generate_text(random.Random(count), count) for count in (5, 30, 200)]
    assert (
        extraction.predict_main_texts(list(map(layout.format, texts)), model) == texts
    )


def test_inline_hint_applies_only_when_element_wraps_all_block_text():
    html = "<p> <i class=ad>a <b>b</b></i> <p><i class=ad>c</i> d<p><i class=ad><p>e"
    forest = parse_pages([html])
    assert forest.texts[1:] == ["a b", "c d", "e"]
    assert forest.hints[1:].tolist() == [hint_mask("advert"), 0, 0]


def test_extractor_learns_custom_layout_from_labelled_pages(spark):
    rng = random.Random(1)
    texts = [(generate_text(rng, 40), generate_text(rng, 40)) for _ in range(60)]
    rows = [
        (f"<article>{boilerplate}</article><aside>{main}</aside>", main)
        for main, boilerplate in texts
    ]
    pages_df = spark.createDataFrame(rows, "html string, gold string")
    custom_model = extraction.fit_extractor(
        pages_df, "gold", max_pages=30, n_generated=0
    )
    assert (
        extraction.extract_main_text(pages_df, custom_model)
        .where("text != gold")
        .isEmpty()
    )


def test_handles_edge_case_rows(awkward, model):
    html_col = F.concat(F.lit("<nav>Menu</nav><article><h1>Title</h1><p>"), "text")
    pages_df = awkward.withColumns({"html": html_col, "given": F.col("text")})
    rows = extraction.extract_main_text(pages_df, model).collect()
    assert len(rows) == awkward.count()
    for row in rows:
        expected = (
            "" if row.given is None else f"Title\n{' '.join(row.given.split())}".strip()
        )
        assert row.text == expected
    assert extraction.predict_main_texts(["", "<div>" * 20_000], model) == ["", ""]
    assert len(extraction.predict_main_texts(["<div>a" * 20_000], model)) == 1
    minimal_model = extraction.fit_extractor(pages_df.limit(0), n_generated=5)
    assert extraction.extract_main_text(pages_df.limit(0), minimal_model).isEmpty()
