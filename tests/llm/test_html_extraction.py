"""Tests for parsing arbitrary HTML into text blocks and extracting main text from unseen pages."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokewise.llm import jobs
from spokewise.llm.decision_tree import predict_tree, fit_tree
from spokewise.llm.html_blocks import parse_text_blocks
from spokewise.llm.html_extraction import (
    block_features,
    extract_main_text,
    labelled_pages,
    train_block_classifier,
)
from tests.llm.corpus import generate_text, read_sorted_rows
from tests.support import make_df, rows

# The pages in this file are synthetic, and some are intentionally malformed.
FIRST, SECOND, CHATTER = (generate_text(seed, 40) for seed in range(3))
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">All the news</a></ul>'
PAGES = {
    None: "",
    "": "",
    MENU: "",
    f"""<body class="has-sidebar"><header>{CHATTER}</header>{MENU}<div id="cookies">{CHATTER}</div>
    <main><article><header><h1>Title</h1></header><p>{FIRST}<p class="ad">{CHATTER}<p>Yes.
    <form>{CHATTER}</form><p hidden>{CHATTER}</p><p>{SECOND}</p><section class="comments">
    <article>{CHATTER}</article></section></article><p>{CHATTER}</p></main>
    <aside>{CHATTER}</aside><footer>{CHATTER}</footer>""": f"Title\n{FIRST}\nYes.\n{SECOND}",
    f"""{MENU}<div>Signed out</div>{MENU}<div>{FIRST}</div><div>Part two</div><div>{SECOND}</div>
    {MENU}<div>Imprint</div>""": f"{FIRST}\nPart two\n{SECOND}",
    f"<form>{MENU}<article>{FIRST}</article><p>{CHATTER}</form>": FIRST,
    f'<p>{FIRST}<p>{SECOND}{MENU}<article><a href="/">Next</a></article>': f"{FIRST}\n{SECOND}",
    "<article>" + f"<div><p>{FIRST}" * 5_000: "\n".join(5_000 * [FIRST]),
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(labelled_pages(spark))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n\tb <B>c</b>d</p>e<br/>f", ["a b cd", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; &am &#00000000065;",
            ["<p> &amp; ééé &am A"],
        ),
        (
            "a<script>x = '</p><p>'</SCRIPT >b<style>p{}</style><!-- <p>c</p> -->d",
            ["abd"],
        ),
        (
            "<!DOCTYPE html><?xml v?><title>t</title><![CDATA[x]]><![if]>a < b > c",
            ["a < b > c"],
        ),
        ("""<a href="a>b" title='"'>x</a> <i class=it's>y</i>""", ["x y"]),
        (
            "<svg/>a<svg><text>b</text></svg><div style='display: none'><p>c</div>d",
            ["a", "d"],
        ),
        ("</div></p>a<div><b>b</div></b>c<p cut='off", ["a", "b", "c"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed", ["a"]),
        pytest.param("&#" + "9" * 5_000 + ";", ["�"], id="endless reference"),
        pytest.param("x" + '<a b="' * 50_000, ["x"], id="endless tag"),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in parse_text_blocks(html)] == texts


@given(
    st.lists(
        st.sampled_from([*"<>/=\"'&#; a", "<p", "</p>", "<a href", "<!--", "<script>"])
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    blocks = parse_text_blocks("".join(fragments))
    assert all(block.words and 0 <= block.link_density <= 1 for block in blocks)


def test_block_features_include_adjacent_blocks():
    blocks = parse_text_blocks(
        '<p><a href="/">one two</a><p>abc <a href="/">d</a><p>x y z'
    )
    assert block_features(blocks)[1] == (0, 0.25, 2, 1.0, 2, 0.0, 3, False)


def test_extracts_main_text_from_unseen_pages(spark, classifier):
    pages_df = make_df(spark, "html STRING", [(html,) for html in PAGES])
    assert dict(rows(extract_main_text(pages_df, classifier))) == PAGES


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page_id, url, html):
        parts = re.split(
            "<[^>]*>", html[html.index("<article>") : html.index("</article>")]
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )
        return page_id, url, text, len(text)

    expected = [
        build_expected_row(**page) for page in read_sorted_rows(sample_dir, "pages")
    ]
    assert rows(jobs.page_texts(spark, sample_dir)) == expected


def test_leave_one_page_out_accuracy_meets_threshold(spark):
    dataset = np.array(
        [
            (page_id, block.text in main_text.splitlines(), *features)
            for page_id, (html, main_text) in enumerate(rows(labelled_pages(spark)))
            for block, features in zip(
                parse_text_blocks(html), block_features(parse_text_blocks(html))
            )
        ]
    )
    page_ids = dataset[:, 0]
    labels = dataset[:, 1] > 0
    features = dataset[:, 2:]
    trees = {
        page_id: fit_tree(features[page_ids != page_id], labels[page_ids != page_id], 8)
        for page_id in set(page_ids)
    }
    predictions = [
        predict_tree(trees[page_id], feature_row)
        for page_id, feature_row in zip(page_ids, features)
    ]
    assert np.mean(predictions == labels) >= 0.88


def test_training_labels_determine_extracted_blocks(spark):
    examples = [(f"{MENU}<p>Text", "Text"), (None, "")]
    labelled_df = make_df(spark, "html STRING, main_text STRING", examples)
    inverted_df = labelled_df.replace("Text", "Home\nAll the news")
    for train_df, expected in [
        (labelled_df, "b"),
        (inverted_df, "a"),
        (labelled_df.limit(0), "a\nb"),
    ]:
        page_df = make_df(spark, "html STRING", [('<a href="/">a</a><p>b',)])
        assert (
            extract_main_text(page_df, train_block_classifier(train_df)).first().text
            == expected
        )
