"""Tests for main text extraction. All pages here are synthetic, some deliberately malformed."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluebook.llm import queries
from fluebook.llm.boosting import fit_boosted_trees
from fluebook.llm.dom import parse
from fluebook.llm.dom_features import Forest, extract_node_features
from fluebook.llm.main_text import decode, extract_main_text, fit_extractor
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import collect_records, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, html string"
TITLE = "The harbour reopens"
BODY = [
    "After a winter of repairs, the harbour reopened on Monday, and the first ferry left at dawn. "
    "Crews had replaced two piers, dredged the channel and repainted the old lighthouse.",
    "It was a short speech.",
    "Traders, who lost a season's custom, hope that visitors return. The council has promised "
    "lower fees, a weekly market and a shuttle from the station, though no date has been set.",
]
ARTICLE = f"<h1>{TITLE}</h1><p>{'</p><p>'.join(BODY)}</p>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(6))
    + "</ul>"
)
READER_COMMENT = (
    "I took that ferry, and I must say that it was late, cold and crowded. Never again. "
    * 4
)
FRAGMENTS = "< > </ <! <![ &# ; p li a td <p> </p> <a> <div> <svg> = ' x".split()
LAYOUTS = {
    "landmarks": f"<header><h2>Daily Tide</h2>{LINKS}</header><main><article>{ARTICLE}</article>"
    f"<aside><p>{READER_COMMENT}</p></aside></main><footer><p>All rights reserved.</p></footer>",
    "named": f"<div id='top-menu'>{LINKS}</div><div class='cookieBanner'>We use cookies.</div>"
    f"<div class='post-content'>{ARTICLE}</div><div class='sidebar'><p>{READER_COMMENT}</p></div>"
    "<div id='footer'>Printed on recycled pixels.</div>",
    "unnamed": f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div>{LINKS}</div></div>",
    "unnamed notice and comments": f"<div>Allow cookies? <button>Yes</button></div>{LINKS}"
    f"<div>{ARTICLE}</div><div><h3>Replies</h3>{f'<div>A reader<p>{READER_COMMENT}</p></div>' * 3}</div>"
    "<div>&copy; Daily Tide</div>",
    "comments": f"<article>{ARTICLE}<section id='comments'><h3>Replies</h3>"
    + f"<article class='comment'><div class='content'><p>{READER_COMMENT}</p></div></article>"
    * 5
    + "</section></article>",
    "advert inside": f"<article><h1>{TITLE}</h1><p>{BODY[0]}<div class='ad-slot'>Buy boats, now."
    f"</div><p>{BODY[1]}<p>{BODY[2]}<form><p>Get our letter.</p><input></form></article>",
    "misleading wrapper": f"<div class='page has-sidebar'><nav>{LINKS}</nav>"
    f"<div class='story'>{ARTICLE}</div></div>",
    "table": f"<table><tr><td>{LINKS}</td><td>{ARTICLE}</td></tr></table>",
    "bare": f"<html><body>{ARTICLE}</body></html>",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_extractor(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a &amp;\n <b>b</b>c&#33;<br>d<p>&lt;e&gt;", ["a & bc! d", "<e>"]),
        ("<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->x", ["x"]),
        ("<div>a<p>b</p>c</div>d</span></div>", ["a", "b", "c", "d"]),
        ("<p>a<span hidden>b<span>c</span>d</span>e<p style='display: none'>f", ["ae"]),
        ("<ul><li>a<li>b</ul><![odd[x]]><p>&#" + "9" * 5000 + ";", ["a", "b", "�"]),
    ],
)
def test_parse_extracts_text_blocks(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_features_are_finite_for_malformed_html(fragments):
    assert np.isfinite(
        extract_node_features(Forest(["".join(fragments), " ".join(fragments)]))
    ).all()


def test_decode_selects_highest_scoring_rooted_subtree():
    forest = Forest(["<div><p>a</p><p>b</p></div><p>c</p>d"])
    candidate_masks = [
        np.array([True, *rest]) for rest in product([False, True], repeat=8)
    ]
    valid_masks = [
        mask for mask in candidate_masks if (mask <= mask[forest.parent]).all()
    ]
    for log_odds in np.random.default_rng(0).normal(size=(50, 9)):
        best_mask = max(valid_masks, key=lambda mask: log_odds[mask].sum())
        assert np.array_equal(decode(forest, log_odds), best_mask)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((6000, 4), np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_boosted_trees(features[:5000], labels[:5000])
    assert ((trees.log_odds(features[5000:]) > 0) == labels[5000:]).mean() > 0.96


def test_extracts_main_text_from_unseen_layouts(spark, model):
    pages_df = create_df(spark, "layout string, html string", LAYOUTS.items())
    text_by_layout = dict(
        collect_sorted_rows(extract_main_text(model, pages_df), "layout", "main_text")
    )
    assert text_by_layout == dict.fromkeys(LAYOUTS, "\n\n".join([TITLE, *BODY]))


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{BODY[0]}' * 20_000}"
    nested_page = "<div>" * 3000 + f"<article>{ARTICLE}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, long_page),
        (4, nested_page),
        (4, nested_page),
    ]
    pages_df = with_clashing_columns(create_df(spark, PAGES_SCHEMA, rows))
    article = "\n\n".join([TITLE, *BODY])
    assert collect_sorted_rows(
        extract_main_text(model, pages_df), "page_id", "main_text"
    ) == [
        (None, "\n\n".join([BODY[0]] * 20_000)),
        *((page_id, "") for page_id in (1, 2, 3)),
        *[(4, article)] * 2,
    ]
    assert len(fit_extractor(pages_df, layouts=12, max_nodes=5000).leaves)


def test_untrained_model_keeps_all_text(spark):
    untrained = fit_extractor(create_df(spark, PAGES_SCHEMA, []))
    assert (
        collect_records(
            extract_main_text(untrained, create_df(spark, PAGES_SCHEMA, []))
        )
        == []
    )
    pages_df = create_df(spark, PAGES_SCHEMA, [(1, "<nav>a</nav><p>b")])
    assert collect_sorted_rows(extract_main_text(untrained, pages_df), "main_text") == [
        ("a\n\nb",)
    ]


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        pq.read_table(f"{sample_dir}/pages.parquet")
    ):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_main_text(spark, sample_dir)) == expected
