"""Test main text extraction on synthetic pages with unambiguous expected output. Some are deliberately malformed."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editlife.llm.decision_tree import Split, fit_tree
from editlife.llm.html_blocks import PageRegion, BlockRole, extract_text_blocks
from editlife.llm.html_extraction import (
    extract_main_text,
    load_sample_blocks,
    train_block_tree,
)
from tests.comparing import assert_same_rows

LONG_PARAGRAPH = " ".join(
    ["The river rose slowly through the night and nobody in the town slept."] * 4
)
OTHER = " ".join(["Somebody else has a good deal to say here as well."] * 5)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
STORY = (
    f"<h1>The flood</h1><p>{LONG_PARAGRAPH}</p><p>It fell.</p><p>{LONG_PARAGRAPH}</p>"
)
TOLD = f"The flood {LONG_PARAGRAPH} It fell. {LONG_PARAGRAPH}"

PAGES = {
    "sectioning elements": (
        f"<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{STORY}</article>"
        f"<section id=comments><article><p>{OTHER}</article></section></main><aside>{OTHER}</aside>"
        f"<form><label>{OTHER}</label><textarea><p>x</textarea></form><footer>{OTHER}</footer>",
        TOLD,
    ),
    "named boxes": (
        f'<body class="comments-open"><div class="cookie-bar">{OTHER}</div><div class="wrap has-sidebar">'
        f'<div id="mainContent">{STORY}<div class="post-comments"><p>{OTHER}</div></div><div>{OTHER}</div></div>',
        TOLD,
    ),
    "names that only describe": (
        f'<div class="layout-sidebar"><div class="post tag-social">{STORY}',
        TOLD,
    ),
    "no marks at all": (
        f"<ul>{MENU}</ul>{STORY}<ul>{MENU}</ul><div>&copy; 2020 Example</div>",
        TOLD,
    ),
    "a form around everything": (
        f"<form><div>Sign in</div><article>{STORY}</article></form>",
        TOLD,
    ),
    "an advert between paragraphs": (
        f'<article><p>One.<p class="ad">{OTHER}<p>Two.<ul>{MENU}</ul></article>',
        "One. Two.",
    ),
    "the article's own header": (
        "<article><header><h1>Title</h1></header><p>Short.</article>",
        "Title Short.",
    ),
    "links and inline markup": (
        '<article><p>un<b>bro</b>ken <a href="/x" title="a > b">link</a><br>next<p><a href=/y>Only a link</a>',
        "unbroken link next Only a link",
    ),
    "references and white space": (
        "<ARTICLE><P> caf&eacute; &#x1D11E; &#38;lt; a &lt;p&gt;\n\t b &amp c &nosuch; 1 < 2 </P></ARTICLE>",
        "café 𝄞 &lt; a <p> b & c &nosuch; 1 < 2",
    ),
    "things that are not shown": (
        '<title>No</title><style>p{}</style><article><p>Yes<script>var t="</p>no";</script><!-- <p>no -->'
        '<span hidden>no</span><svg/>.<p style="display: none">no<noscript>no</noscript></article>',
        "Yes.",
    ),
    "cut off in a tag": ('<article><p>Kept<a href="/never', "Kept"),
    "an absurd reference": (f"<article><p>a&#{'9' * 5000};b", "a�b"),
    "deep nesting": (
        "<article>" + "<div><b>" * 20_000 + "Deep" + "</i>" * 20_000,
        "Deep",
    ),
    "a very long article": (
        "<article>" + f"<p>{LONG_PARAGRAPH}" * 5000,
        " ".join([LONG_PARAGRAPH] * 5000),
    ),
    "only furniture": (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_sample_blocks(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree):
    pages_df = spark.createDataFrame(
        [(0, name, html) for name, (html, _) in PAGES.items()], PAGE_SCHEMA
    )
    return {row.url: row.text for row in extract_main_text(pages_df, tree).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_handles_nulls_duplicates_and_column_name_collisions(spark, tree):
    pages_df = spark.createDataFrame([(None, None, "<article>Text")] * 2, PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["text", "blocks", "n_chars"], F.lit(1))
    )
    assert_same_rows(extract_main_text(pages_df, tree), [(None, None, "Text")] * 2)
    assert extract_main_text(pages_df.limit(0), tree).collect() == []


def test_blocks_have_word_counts_and_link_densities():
    assert extract_text_blocks(
        '<nav><li><a href="/">Home</a></nav><p>abc <a href="/">d</a></p>'
    ) == [
        ("Home", 1, 1.0, BlockRole.ITEM, PageRegion.FURNITURE),
        ("abc d", 2, 0.25, BlockRole.PARAGRAPH, PageRegion.UNMARKED),
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'&#; a",
                "<p",
                "</p>",
                "<a href",
                "<!--",
                "-->",
                "<script",
                "<td>",
                "<tr>",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_blocks(fragments):
    for block in extract_text_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


def test_tree_learns_neighbour_features_from_custom_training_data(spark):
    densities = [0.0, 1.0, 0.0, 0.0, 1.0, 1.0, 0.0] * 3
    rows = [
        ("page", pos, 1, density, 2, 2, pos > 0 and densities[pos - 1] == 1)
        for pos, density in enumerate(densities)
    ]
    schema = "page string, position int, words int, link_density double, role int, place int, is_content boolean"
    custom_tree = train_block_tree(spark.createDataFrame(rows, schema))
    assert custom_tree == Split("previous_link_density", 0.5, False, True)
    pages_df = spark.createDataFrame(
        [(1, "", "<p>one<p><a href=x>two</a><p>three<p>four")], PAGE_SCHEMA
    )
    assert extract_main_text(pages_df, custom_tree).first().text == "three"


def test_fit_tree_returns_leaf_for_empty_input_or_constant_features():
    assert fit_tree({"x": np.array([])}, np.array([], bool), 3) is True
    assert fit_tree({"x": np.ones(3)}, np.array([True, False, False]), 3) is False
