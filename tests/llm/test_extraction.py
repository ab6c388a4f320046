"""Tests for main text extraction. The hand-written pages here differ from the model's generated training pages."""

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from ridelens.llm import boosting, dom, extraction, queries
from ridelens.llm.dom_features import Forest
from ridelens.llm.page_examples import generate_labelled_pages
from tests.llm.corpora import documents, prose, with_clashing_columns

TITLE = "Ferry timetable changes"
FIRST, SECOND, THIRD = (
    f"{prose(num_words, num_words).capitalize()}." for num_words in (45, 70, 25)
)
ASIDE, REMARK = (
    f"{prose(num_words, num_words).capitalize()}." for num_words in (30, 90)
)
NAV_LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in "Home World Sport Weather".split()
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}<p>{SECOND}<p>{THIRD}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">The Post</a></h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h3>2 comments</h3>
        <article><b>Kim</b><p>{REMARK}</p></article><article><b>Lou</b><p>{ASIDE}</p></article></section></main>
        <aside><h3>About us</h3><p>{ASIDE}</p></aside><footer><p>{ASIDE}</p></footer>""",
    "named divs": f"""<div id="cookieBanner"><p>{ASIDE}</p><button>Accept</button></div>
        <div class="topNav"><ul>{NAV_LINKS}</ul></div><div id="wrap"><div class="left-sidebar"><p>{ASIDE}</p></div>
        <div class="entry-content">{ARTICLE_HTML}</div><div class="commentlist"><div class="c"><p>{REMARK}</p></div></div>
        </div><div class="pageFooter">{ASIDE}</div>""",
    "opaque divs": f"""<div class="x1"><ul>{NAV_LINKS}</ul></div><div class="x2"><div class="x3">{ARTICLE_HTML}</div>
        <div class="x4"><h4>More</h4><ul>{NAV_LINKS}</ul></div></div><div class="x5">&copy; 2026 The Post</div>""",
    "layout table": f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/a">Archive</a>
        <tr><td><ul>{NAV_LINKS}</ul><td><h2>{TITLE}</h2>{FIRST}<br><br>{SECOND}<br> <br>{THIRD}
        <tr><td colspan=2>&copy; The Post &middot; <a href="/i">Imprint</a></table>""",
    "intruders": f"""<nav><ul>{NAV_LINKS}</ul></nav><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot"><p>{ASIDE}</p></div><script>document.write("<p>x</p>")</script><p>{SECOND}</p>
        <form><p>{ASIDE}</p><input name="mail"></form><p style="DISPLAY: none">{ASIDE}</p><p>{THIRD}</p>
        <aside><p>{ASIDE}</p></aside><div class="comments"><p>{REMARK}</p><p>{REMARK}</p></div></article>""",
    "page in a form": f"""<form id="all"><input type="hidden"><div class="menu"><ul>{NAV_LINKS}</ul></div>
        <div class="story">{ARTICLE_HTML}</div><div class="footer">{ASIDE}</div></form>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train(generate_labelled_pages(spark))


def extract_text_blocks(page):
    return [node.text for node in dom.parse(page) if node.text]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(model, layout):
    assert extraction.extract_main_text_batch([LAYOUTS[layout]], model)[0].split(
        "\n\n"
    ) == [TITLE, FIRST, SECOND, THIRD]


@pytest.mark.parametrize(
    "section",
    [
        '<section id="discussion"><h2>{}</h2><p>{}</p></section>',
        '<section id="related-work"><h2>{}</h2><p>{}</p></section>',
        '<h2 id="binary-search">{}</h2><p>{}</p>',
        '<h3 id="comments">{}</h3><p>{}</p>',
    ],
)
def test_keeps_section_with_boilerplate_like_anchor_id(model, section):
    comments = (
        f"<div><div><a href='/kim'>Kim</a></div><div><p>{REMARK}</p></div></div>" * 3
    )
    boilerplate = f'<section id="related"><h2>More</h2><ul>{NAV_LINKS}</ul></section><section id="comments">{comments}</section>'
    page = f"<nav>{NAV_LINKS}</nav><article>{ARTICLE_HTML}{section.format('Findings', ASIDE)}{boilerplate}</article>"
    assert extraction.extract_main_text_batch([page], model)[0].split("\n\n") == [
        TITLE,
        FIRST,
        SECOND,
        THIRD,
        "Findings",
        ASIDE,
    ]


def test_precision_and_recall_on_held_out_pages(spark, model):
    pages = generate_labelled_pages(spark, count=300, seed=1).collect()
    extracted_texts = extraction.extract_main_text_batch(
        [page.html for page in pages], model
    )
    actual, expected = (
        {(i, block) for i, text in enumerate(texts) for block in text.split("\n\n")}
        for texts in (extracted_texts, [page.text for page in pages])
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;lt; b&#x21;&nbsp;\n <i>c</i>d<br>e</p>", ["a &lt; b! cd e"]),
        (
            "<title>t</title><style>p{}</style><!-- <p>no --><script>'</p>'</script>yes",
            ["yes"],
        ),
        ("<div>a<p>b<div>c</div>d</span></li></div>e", ["a", "b", "c", "d", "e"]),
        (
            '<p title="a>b">1 < 2<svg><svg/><text>no</text></svg><span hidden>no<span>no</span></span>',
            ["1 < 2"],
        ),
        (
            "<p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold",
            ["Let x=2 hold"],
        ),
        (
            "<div><relative-time>Today</relative-time> it<x-box><p>rains</p></x-box></div>",
            ["Today it", "rains"],
        ),
        ("<div>a<button><div>never</div>closed</div><p>b", ["a", "b"]),
        (f"<![odd]>a &#{'9' * 5000}; &#{'0' * 5000}65;", ["a � A"]),
    ],
)
def test_parses_irregular_and_malformed_html(page, expected):
    assert extract_text_blocks(page) == expected


def test_unclosed_items_and_cells_are_siblings():
    nodes = dom.parse(
        "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>"
    )
    depths = {
        node.text: depth
        for node, depth in zip(nodes, Forest.of_pages([nodes]).depth)
        if node.text
    }
    assert depths == {"a": 3, "b": 5, "c": 3, "d": 4, "e": 4, "f": 4}


@pytest.mark.parametrize("seed", range(12))
def test_decode_returns_highest_scoring_consistent_mask(seed):
    forest = Forest.of_pages(
        [dom.parse("<div><p>a</p><p>b</p><div></div></div><div>c<p>d</div>")]
    )
    log_odds = np.random.default_rng(seed).normal(size=len(forest.nodes))
    is_text = np.array([bool(node.text) for node in forest.nodes])

    def is_consistent(mask):
        has_child = np.isin(np.arange(len(mask)), forest.parent[1:][mask[1:]])
        return (mask <= mask[forest.parent]).all() and (
            mask <= (has_child | is_text)
        ).all()

    candidates = filter(
        is_consistent,
        map(np.array, itertools.product([False, True], repeat=len(log_odds))),
    )
    assert list(extraction.decode(forest, log_odds)) == list(
        max(candidates, key=lambda mask: log_odds[mask].sum())
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 5)).astype(np.float32)
    labels = (features[:, 0] > 0.5) != (features[:, 1] > features[:, 2])
    model = boosting.fit(features[:3000], labels[:3000], feature_share=0.8)
    assert np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.93


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    long_page = f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1>{f'<p>{FIRST}' * 5000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, " <br> "),
        (4, ARTICLE_HTML),
        (4, ARTICLE_HTML),
        (None, long_page),
        (5, "<div>" * 3000),
    ]
    pages = with_clashing_columns(
        documents(spark, rows, "page_id long, html string")
    ).selectExpr("*", "1 AS text")
    extracted_df = extraction.extract_main_text(pages, model)
    article_text = "\n\n".join([TITLE, FIRST, SECOND, THIRD])
    assert [row.text for row in extracted_df.orderBy("page_id").collect()] == [
        *["\n\n".join([TITLE, *[FIRST] * 5000]), "", "", ""],
        *[article_text, article_text, ""],
    ]
    assert extraction.extract_main_text(pages.limit(0), model).isEmpty()
    pytest.raises(
        ValueError, extraction.train, documents(spark, [], "html string, text string")
    )


def test_extracts_articles_from_sample_pages(spark, sample_folder):
    def extract_article(page):
        parts = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page, re.DOTALL).group(1),
        )
        words = (html.unescape(re.sub("<.*?>", " ", part)).split() for part in parts)
        return "\n\n".join(map(" ".join, filter(None, words)))

    pages = pq.read_table(sample_folder / "pages.parquet").to_pylist()
    expected = {page["page_id"]: extract_article(page["html"]) for page in pages}
    rows = queries.page_texts(spark, sample_folder).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
