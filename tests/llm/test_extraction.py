"""Tests for main text extraction. All pages, articles and reader comments are synthetic."""

import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotick.llm.corpus import read_pages
from isotick.llm.extraction import network
from isotick.llm.extraction.blocks import split_blocks
from isotick.llm.extraction.features import concat_features
from isotick.llm.extraction.layouts import SyntheticPageGenerator
from isotick.llm.extraction.main_text import (
    extract_texts,
    build_labelled_example,
    extract_main_text,
    train_labeller,
)
from tests.building import make_df
from tests.llm.corpora import to_multiset, make_prose, sample_rows

ARTICLE = [
    "A title of some words",
    *(make_prose(n, 25 + 10 * n) + "." for n in range(4)),
]
PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE[1:]]
TITLE = f"<h1>{ARTICLE[0]}</h1>"
BODY = "".join(PARAGRAPHS)
LINKS = "".join(f'<li><a href="/{n}">{make_prose(n, 2)}</a>' for n in range(5))
OTHER = make_prose(9, 45) + "."
LAYOUTS = {
    "semantic": f"<header><h1>Daily Example</h1><nav><ul>{LINKS}</ul></nav></header><main><article>"
    f"<header>{TITLE}</header>{BODY}</article><section id=comments><h2>3 comments</h2>"
    f"<article class=comment><p>{OTHER}</p></article></section></main>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
    "classes": f'<div class="cookie-banner">{OTHER}</div><div id="topMenu"><ul>{LINKS}</ul></div>'
    f'<div class="post-content">{TITLE}{BODY}</div><div class="sidebar"><p>{OTHER}</p></div>'
    f'<div class="comment-list"><div><b>Sam</b><p>{OTHER}</p></div></div>',
    "insets": f"<article>{TITLE}{PARAGRAPHS[0]}<div class=ad><p>{OTHER}</p></div>{PARAGRAPHS[1]}"
    f"<aside>{OTHER}</aside>{PARAGRAPHS[2]}<form><label>Your address</label><input></form>"
    f"{PARAGRAPHS[3]}<div class=comments><p>{OTHER}</p></div></article>",
    "nameless": f"<div><ul>{LINKS}</ul></div><div>{TITLE}{BODY}</div><div><ul>{LINKS}</ul></div>"
    "<div>© Example</div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{BODY}<td><ul>{LINKS}</ul></table>",
    "bare": TITLE + BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, small_archive):
    return train_labeller(read_pages(spark, small_archive))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;<p>e<br>f",
            ["a bc d &lt; é", "e", "f"],
        ),
        (
            "<title>t</title>a<script>'</p>'</SCRIPT >b<style>p{}</style><!-- <p>c -->",
            ["ab"],
        ),
        ("<p title='a>b'>1 < 2 > 0</i></div>", ["1 < 2 > 0"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><svg><g>d</g></svg>e",
            ["be"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul>d</ul><select><option>e</select>",
            ["a", "b", "c", "d"],
        ),
        ("a<script>never closed", ["a"]),
        ("<div>" * 20_000 + "a" + "</i>" * 20_000 + '<a b="' * 20_000, ["a"]),
        ("<!DOCTYPE html> <p> </p>", []),
    ],
    ids=range(8),
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_gradients_match_finite_differences():
    generator = SyntheticPageGenerator([], seed=1)
    rng = np.random.default_rng(0)
    page_features, labels = zip(
        *(build_labelled_example(generator.page()) for _ in range(3))
    )
    features, labels = concat_features(page_features), np.concatenate(labels)
    shapes = (array.shape for array in network.init_weights(rng))
    weights = network.Weights(*(rng.normal(0, 0.3, shape) for shape in shapes))

    def compute_loss(weights: network.Weights) -> float:
        logits = network.predict_logits(weights, features)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in (
        network.compute_gradients(weights, features, labels)._asdict().items()
    ):
        delta, array = rng.normal(0, 1e-6, gradient.shape), getattr(weights, name)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: array + sign * delta}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(labeller, layout):
    assert extract_texts([LAYOUTS[layout]], labeller)[0].split("\n") == ARTICLE


def test_accuracy_on_held_out_pages_with_different_vocabulary(labeller):
    generator = SyntheticPageGenerator(make_prose(0, 5000).split(), seed=99)
    page_features, labels = zip(
        *(build_labelled_example(generator.page()) for _ in range(300))
    )
    is_main = network.predict_logits(labeller, concat_features(page_features)) > 0
    assert np.mean(is_main == np.concatenate(labels)) > 0.98


def test_extracts_exact_articles_from_unseen_sample_pages(labeller, medium_archive):
    def get_article_text(page: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    pages = [page for (page,) in sample_rows(medium_archive, "pages", "html")]
    assert extract_texts(pages, labeller) == list(map(get_article_text, pages))


def test_handles_edge_case_pages(spark, labeller):
    long_text = "\n".join(ARTICLE[1:] * 1000)
    cases = [
        (None, ""),
        ("", ""),
        ("<", "<"),
        (f"<article>{BODY * 1000}</article>", long_text),
    ] * 2
    pages_df = make_df(spark, cases, "html string, text string")
    assert to_multiset(
        pages_df.select("html", extract_main_text(F.col("html"), labeller))
    ) == to_multiset(cases)


def test_training_and_extraction_handle_empty_input(spark):
    pages_df = make_df(spark, [], "html string")
    labeller = train_labeller(pages_df, training_pages=5, steps=3)
    assert pages_df.select(extract_main_text(F.col("html"), labeller)).isEmpty()
