"""Test main-text extraction and tree CRF inference. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from onsetflow.llm.extraction import (
    PRIOR,
    extract_main_text,
    fit_extractor,
    extract_text_batch,
)
from onsetflow.llm.jobs import page_texts, read_table
from onsetflow.llm.tree_crf import Potentials, Trees, marginals
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

FIRST, SECOND, OTHER = (f"{generate_text(seed, 50)}." for seed in range(3))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}<p>No.<ul><li>one<li>two</ul><h2>More</h2><p>{SECOND}</p>"
)
ARTICLE_TEXT = f"Title {FIRST} No. one two More {SECOND}"
MENU_HTML = "".join(f'<li><a href="/{n}">Page {n}</a>' for n in range(6))
LAYOUTS = [
    f"<header>Site</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
    f"<main><article>{ARTICLE_HTML}<aside>{OTHER}</aside><div class='shareButtons'>Share</div></article>"
    f"<section id=comments><article><p>{OTHER}</article></section></main>",
    f"<body class=sidebar><div class=cookie-notice>{OTHER}</div><div id=content>{ARTICLE_HTML}</div>"
    f"<div class=comments><p>{OTHER}<p>{OTHER}<p>{OTHER}</div><form>Name <input></form>",
    f"<div><ul>{MENU_HTML}</ul></div><div>Buy now</div><div>{ARTICLE_HTML}</div><div>&copy; Site</div>",
    f"<form><div class=has-sidebar><article>{ARTICLE_HTML}</article><div>{OTHER}</div></div></form>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved</table>",
    f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}<p hidden>x<p hidden>y</article>",
]


@pytest.fixture(scope="module")
def trained(spark, sample):
    return fit_extractor(read_table(spark, sample, "pages"))


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 1, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1])
    trees = Trees(rng.normal(size=(8, 3)), parents, depths, rng.integers(2, size=8))
    potentials = Potentials(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    states = np.array(list(itertools.product((0, 1), repeat=8)))
    has_parent = depths > 0
    pairwise_scores = potentials.pairwise[trees.edge_kinds, states[:, parents], states][
        :, has_parent
    ]
    weights = np.exp(
        states @ trees.features @ potentials.unary + pairwise_scores.sum(axis=1)
    )
    node_marginals, edge_marginals = marginals(trees, potentials)
    assert node_marginals == pytest.approx(weights @ states / weights.sum())
    child_only_probs = weights @ (states * (1 - states[:, parents])) / weights.sum()
    assert edge_marginals[:, 0, 1] == pytest.approx(child_only_probs * has_parent)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(trained, layout):
    assert extract_text_batch([LAYOUTS[layout]], trained) == [ARTICLE_TEXT]


def test_decodes_entities_and_normalizes_whitespace_like_a_browser(trained):
    page = (
        "<title>no</title><article><p>a&amp;b &lt;i&gt; caf&eacute; &#x1F600; un<b>broken</b>\n\t x"
        "<br>y<!-- no --><script>'</p>no'</script><div>inner</div>tail<style>no</style></article>"
    )
    assert extract_text_batch([page], trained) == [
        "a&b <i> café 😀 unbroken x y inner tail"
    ]


@given(st.lists(st.sampled_from("<,>,</,<![,<!,p,li ,a href,svg,&#,9".split(","))))
def test_handles_malformed_html(fragments):
    assert len(extract_text_batch(["".join(fragments)], PRIOR)) == 1


def test_handles_edge_case_pages_and_empty_input(spark, trained):
    long_article = f"<article>{f'<p>{FIRST}' * 5000}</article>"
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        long_article: " ".join([FIRST] * 5000),
    }
    expected |= {"<div>" * 5000 + ARTICLE_HTML: ARTICLE_TEXT, FIRST: FIRST}
    expected |= {f"<main>&#{'9' * 5000};</main>": "\ufffd"}
    rows = [(page, "old") for page in expected] * 2
    pages = with_conflicting_columns(
        make_dataframe(spark, rows, "html string, text string")
    )
    actual = collect_sorted_rows(
        extract_main_text(pages, trained), "text", "n_chars", "_result"
    )
    assert_rows_equal(
        actual, [(text, len(text), "extra") for text in expected.values()] * 2
    )
    assert fit_extractor(pages.limit(0)) is PRIOR
    assert extract_main_text(pages.limit(0), PRIOR).collect() == []


def test_supervised_training_learns_site_specific_boilerplate(spark):
    # On this site, headings contain ads.
    def make_page(seed):
        text = f"{generate_text(seed, 30)}."
        return f"<div><h2>Offer {seed}</h2><p>{text}</p></div>", text

    pages = make_dataframe(
        spark, [*map(make_page, range(30)), ("<p>x", None)], "html string, gold string"
    )
    markup, text = make_page(99)
    assert extract_text_batch([markup], PRIOR) != [text]
    assert extract_text_batch([markup], fit_extractor(pages, main_text="gold")) == [
        text
    ]


def test_job_extracts_article_from_every_page(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        pq.read_table(input_dir / "pages.parquet")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(collect_sorted_rows(page_texts(spark, input_dir)), expected)
