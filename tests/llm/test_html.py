"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import re
from html import unescape
from random import Random

import numpy as np
import pytest

from gaugehouse.llm import queries
from gaugehouse.llm.html.blocks import parse_page
from gaugehouse.llm.html.extraction import extract_main_text, fit_labeller
from gaugehouse.llm.html.features import BlockVectors
from gaugehouse.llm.html.labeller import UNLABELLED, BlockLabeller
from gaugehouse.llm.html.layouts import generate_example
from gaugehouse.llm.html.regions import labels_from_markup
from tests.llm.corpus import prose, collect_records, with_conflicting_columns
from tests.llm.sites import SITES, generate_page
from tests.support import frame, read_rows

PAGES_SCHEMA = "page_id long, html string"


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return fit_labeller(queries.read_table(spark, small_dir, "pages"))


def extract_main_texts(spark, labeller, html_pages):
    pages = with_conflicting_columns(
        frame(spark, list(enumerate(html_pages)), PAGES_SCHEMA)
    )
    rows = sorted(
        collect_records(extract_main_text(pages, labeller)),
        key=lambda row: row["page_id"],
    )
    assert all(
        row["n_chars"] == len(row["text"]) and row["result"] == "theirs" for row in rows
    )
    return [row["text"] for row in rows]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>un<b>believ</b>able<br>news<p>more", ["unbelievable news", "more"]),
        ("<P> a &amp;lt; b&nbsp;&#233;\n&#xE9; &bogus; </P>", ["a &lt; b é é &bogus;"]),
        ('<script>"</p><p>x"</SCRIPT ><style>p{}</style>a<!-- <p>b</p> -->c', ["ac"]),
        ('<a title="x > y" href=/a/>1 < 2</a> <![if x]>3', ["1 < 2 3"]),
        ("<div>a<div>b</div>c</div></div></li>d", ["a", "b", "c", "d"]),
        (
            "<p>a<span hidden>b<div>c</div></span>d<p style='display: none'>e<p>f",
            ["ad", "f"],
        ),
        ("<div><button>OK</div>kept<svg/><select><option>no</select>", ["kept"]),
        ("<h1>a</h2>b<!-- never closed <p>c", ["a", "b"]),
        ("﻿<title>T</title>text<img src='cut", ["text"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(10),
)
def test_parse_page_extracts_visible_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_labels_from_markup_leaves_ambiguous_blocks_unlabelled():
    page = parse_page(
        """<nav>menu</nav><article><header><h1>head</h1></header><p>prose</p><div>box</div>
        <div class="adSlot">buy</div></article><div>other</div><footer>end</footer>"""
    )
    assert labels_from_markup(page) == [0, UNLABELLED, 1, UNLABELLED, 0, UNLABELLED, 0]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    pages, labels = zip(
        *(generate_example(parse_page(prose(0, 99)), n) for n in range(3))
    )
    blocks, labels = BlockVectors.of(pages), np.concatenate(labels)
    initial = BlockLabeller.untrained(rng).weights
    weights = {
        name: array + rng.normal(0, 0.1, array.shape) for name, array in initial.items()
    }
    gradients, buckets = BlockLabeller(weights).gradients(blocks, labels)

    def loss(name, offset):
        probs = BlockLabeller(weights | {name: weights[name] + offset}).probabilities(
            blocks
        )
        return -np.log(np.where(labels == 1, probs, 1 - probs)).mean()

    for name, array in weights.items():
        delta = rng.normal(0, 1e-7, array.shape)
        expected = (
            gradients[name] * (delta[buckets] if name == "paths" else delta)
        ).sum()
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            expected, rel=1e-3
        )


def test_labeller_context_is_bidirectional_and_stops_at_page_boundaries():
    model = BlockLabeller.untrained(np.random.default_rng(0))
    blocks = BlockVectors.of(
        [parse_page("<p>a" * 5), parse_page(""), parse_page("<p>b" * 3)]
    )
    baseline = model.probabilities(blocks)
    blocks.shapes[2] += 1
    assert list(model.probabilities(blocks) != baseline) == [True] * 5 + [False] * 3


def test_extracts_articles_from_unseen_sample_pages(
    spark, labeller, medium_dir, monkeypatch
):
    monkeypatch.setattr(queries, "fit_labeller", lambda pages: labeller)
    actual = {
        row.page_id: row.text
        for row in queries.html_extraction(spark, medium_dir).collect()
    }
    for page in read_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        assert actual[page["page_id"]] == " ".join(
            unescape(re.sub("<.*?>", " ", article)).split()
        )


@pytest.mark.parametrize("site", SITES)
def test_exact_match_rate_on_unseen_sites(spark, labeller, site):
    words, rng = prose(1, 5000).split(), Random(2)
    html_pages, expected = zip(
        *(generate_page(site, words, rng) for _ in range(40)), strict=True
    )
    assert (
        np.mean(np.equal(extract_main_texts(spark, labeller, html_pages), expected))
        >= 0.9
    )


def test_edge_case_pages(spark, labeller):
    paragraphs = [prose(seed, 50) for seed in range(3000)]
    cases = {
        None: "",
        "": "",
        "<html><script>only()</script>": "",
        "<nav><a href=/>Home</a></nav><footer>All rights reserved.</footer>": "",
        paragraphs[0]: paragraphs[0],
        "<div>" * 5000 + f"<p>{paragraphs[1]}": paragraphs[1],
        f"<nav>Home</nav><article><p>{'<p>'.join(paragraphs)}</article>": " ".join(
            paragraphs
        ),
    }
    assert (
        extract_main_texts(spark, labeller, [*cases, *cases]) == [*cases.values()] * 2
    )


def test_empty_input(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert (
        extract_main_text(pages, fit_labeller(pages, layouts=8, steps=2)).collect()
        == []
    )


def test_labeller_save_load_round_trip(labeller, tmp_path):
    labeller.save(tmp_path / "labeller.npz")
    loaded = BlockLabeller.load(tmp_path / "labeller.npz")
    assert all(
        np.array_equal(loaded.weights[name], w) for name, w in labeller.weights.items()
    )
