"""Tests for HTML parsing, tree inference (checked against enumeration) and text extraction from unseen pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_sample_data_path
from tillmart.llm.extraction import (
    extract_main_text,
    label_pages_by_markup,
    generate_labelled_pages,
    train_extractor,
    with_blocks,
)
from tillmart.llm.html_tree import parse_page
from tillmart.llm.queries import read_corpus_table
from tillmart.llm.tree_model import NodeFeatures, Forest, TreeModel

# Synthetic page templates: {article} is the main content and {other} is any other prose.
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
LAYOUTS = [
    "<nav>{links}</nav><article>{article}</article><footer>{other}</footer>",
    "<header><h1>Daily</h1><p>{other}</p></header><main>{article}<aside><p>{other}</p></aside></main>",
    "<div id=cookieBar>{other}</div><div class='post-body'>{article}</div><div class=sidebar><p>{other}</div>",
    "<article>{article}<section id=comments><h2>Replies</h2>"
    + "<div><p>{other}</div>" * 40
    + "</section></article>",
    "<div class=x1>{links}</div><div class=x2><div class=x3>{article}</div></div><div class=x4>&copy; 2020 Daily</div>",
    "<div class='page with-sidebar'><div>{article}</div><div class=sidebar>{other}</div></div>",
    "<form><table><tr><td>{links}<td>{article}</table></form>",
    "<article>{article}<form><p>{other}</p><input></form><div class=ad>{other}</div></article>",
    "<div><div>{article}</div><div><h3>12 Comments</h3>"
    + "<p>{other}" * 12
    + "</div></div>",
    "<article>{article}<section><h2>Kommentare (2)</h2><p>{other}<p>{other}</section></article>",
]


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    return train_extractor(generate_labelled_pages(spark))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<title>t</title><script>a='</p>'</SCRIPT><style>p{}</style><!-- <p>x --><p>one",
            ["one"],
        ),
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&#x41;",
            ["ab c d", "<e> &amp; éA"],
        ),
        ("<div>a<p title='1 > 0'>b</p>c</div>1 < 2", ["a", "b", "c", "1 < 2"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<button><i>d</i></button><svg><text>e</svg>f",
            ["cf"],
        ),
        ("</div></b><b><p>a</b>b</p><![odd]><p>c<a href='never closed", ["ab", "c"]),
        (
            "<pre>x <span class=comment># y</span></pre>&#" + "9" * 5000,
            ["x # y", "\ufffd"],
        ),
        (
            "\ufeff<!doctype html><script src=/a/>x = 1</script><script src='b'/><p>a<svg/>b",
            ["ab"],
        ),
    ],
)
def test_parses_blocks_from_malformed_html(page, blocks):
    assert parse_page(page).blocks == blocks


def test_marginals_and_gradient_match_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1])
    forest = Forest(parents, np.array([0, 1, 2, 2, 1, 0]))
    features = NodeFeatures(forest, np.arange(6)[:, None], rng.integers(0, 2, 6))
    model = TreeModel(rng.standard_normal((6, 3)), rng.standard_normal((2, 3, 3)))
    expected = np.zeros((6, 3))
    for states in map(np.array, product(range(3), repeat=6)):
        parent_states = np.where(parents < 0, 0, states[parents])
        if (states >= parent_states).all():
            score = (
                model.unary[range(6), states].sum()
                + model.pairwise[features.kinds, parent_states, states].sum()
            )
            expected[range(6), states] += np.exp(score)
    expected /= expected.sum(axis=1, keepdims=True)
    assert model.marginals(features) == pytest.approx(expected)
    labels = np.array([0, 1, 1, 2, 2, 1])
    assert model.gradient(features, labels).unary == pytest.approx(
        expected - np.eye(3)[labels]
    )


def test_marginals_with_many_children_match_enumeration():
    """Eight leaves are weighted as six, so each edge potential is divided by the fourth root of its leaf's message."""
    rng = np.random.default_rng(1)
    nodes = np.arange(9)
    forest = Forest(np.minimum(nodes, 1) - 1, np.minimum(nodes, 1))
    model = TreeModel(rng.standard_normal((9, 3)), rng.standard_normal((1, 3, 3)))
    potentials = np.triu(np.exp(model.pairwise[0] + model.unary[:, None]))
    potentials[1:] /= potentials[1:].sum(axis=2, keepdims=True) ** 0.25
    expected = np.zeros((9, 3))
    for states in map(np.array, product(range(3), repeat=9)):
        expected[nodes, states] += potentials[
            nodes, states[0] * (nodes > 0), states
        ].prod()
    actual = model.marginals(NodeFeatures(forest, nodes[:, None], np.zeros(9, int)))
    assert actual == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


def test_comments_heading_in_article_body_is_not_boilerplate(spark, model):
    parts = [
        "A headline",
        f"{generate_text(1, 60)}.",
        "Comments on the ruling",
        f"{generate_text(2, 40)}.",
        "Comments",
        f"{generate_text(3)}.",
    ]
    page = "<article><h1>{}</h1><p>{}<section><h2>{}</h2><p>{}<h3>{}</h3><p>{}</section></article>".format(
        *parts
    )
    assert extract_main_text(
        spark.createDataFrame([(page,)], "html string"), model
    ).first().text == " ".join(parts)


def test_extracts_article_from_all_layouts(spark, model):
    parts = [
        "A headline",
        f"{generate_text(1, 60)}.",
        "Short.",
        "first",
        "second",
        f"{generate_text(2, 40)}.",
    ]
    article = "<h1>{}</h1><p>{}<p>{}<ul><li>{}<li>{}</ul><p>{}</p>".format(*parts)
    pages = [
        (layout.format(links=LINKS, article=article, other=f"{generate_text(3, 50)}."),)
        for layout in LAYOUTS
    ]
    rows = extract_main_text(
        spark.createDataFrame(pages, "html string"), model
    ).collect()
    assert [row.text for row in rows] == [" ".join(parts)] * len(LAYOUTS)


def test_extracts_articles_from_unseen_sample_pages(spark, model):
    for row in extract_main_text(
        read_corpus_table(spark, get_sample_data_path("sf0.01"), "pages"), model
    ).collect():
        article = re.search("<article>(.*)</article>", row.html, re.S)[1]
        assert (
            row.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_handles_edge_case_pages(spark, model):
    long_page = "<article>" + "<p>A few words." * 30_000
    nested_page = "<div>" * 3000 + f"{generate_text(1)}."
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}": "",
        long_page: " ".join(["A few words."] * 30_000),
        nested_page: f"{generate_text(1)}.",
    }
    pages = with_conflicting_columns(
        spark.createDataFrame([(page,) for page in [*expected, None]], "html string"),
        "text",
    )
    rows = extract_main_text(pages, model).collect()
    assert [row.text for row in rows] == [*expected.values(), ""]
    assert_conflicting_columns_preserved(rows)
    assert (
        extract_main_text(pages.limit(0), model).collect()
        == label_pages_by_markup(pages.limit(0)).collect()
        == []
    )


def test_markup_labels_only_pages_with_one_article(spark):
    pages = spark.createDataFrame(
        [("<p>a<article><p>b<aside>c</aside></article>",), ("<p>a",), (None,)],
        "html string",
    )
    labelled_df = with_blocks(label_pages_by_markup(pages))
    assert labelled_df.select("blocks", "main_blocks").collect() == [
        (["a", "b", "c"], [False, True, False])
    ]
    with pytest.raises(ValueError, match="one label for each"):
        train_extractor(pages.selectExpr("html", "array(true) AS main_blocks"))
