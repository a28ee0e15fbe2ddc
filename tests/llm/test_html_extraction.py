"""Tests for HTML extraction. The synthetic pages are handwritten to keep them independent of the training layouts."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from earlytally.llm import queries
from earlytally.llm.chain_crf import ChainCrf
from earlytally.llm.html_extraction import extract_main_text, train_extractor
from earlytally.llm.page_blocks import page_blocks
from earlytally.llm.page_layouts import generate_synthetic_pages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from tests.support import read_column, data_folder, in_order, collect_sorted_rows

FIRST_PARAGRAPH = "The council met on Monday and agreed, after a long debate, to repair the old bridge before the winter comes."
SECOND_PARAGRAPH = "Work starts in May. Traffic will be sent along the river road, and the ferry will run twice as often as now."
READER_COMMENT = "I have crossed that bridge every day for thirty years, and I tell you it is about time they fixed it."
PAGES = {
    "semantic": f"""<body><header><h1>Town News</h1><nav><a href="/">Home</a></nav></header><main><article>
        <h1>Bridge</h1><p>{FIRST_PARAGRAPH}<aside class="related"><p>{READER_COMMENT}</p></aside><div class="ad">Buy now.</div><p>{SECOND_PARAGRAPH}
        <footer>Filed under roads</footer></article><section id="comments"><h2>2 comments</h2>
        <article class="comment"><p>{READER_COMMENT}</p></article>
        <form><label>Name</label><button>Send</button></form></section>
        </main><aside><p>{READER_COMMENT}</p></aside><footer>&copy; Town News</footer>""",
    "named": f"""<div id="cookieBanner">We use cookies to improve this site. Please accept them.</div>
        <div class="top-menu"><a href=/a>News</a> <a href=/b>Sport</a></div>
        <div class="wrapper"><div class="post-content">
        <h1 class="title">Bridge</h1><p>{FIRST_PARAGRAPH}</p><div class="advertisement"><p>{READER_COMMENT}</p></div><p>{SECOND_PARAGRAPH}</p></div>
        <div class="sidebar"><p>{READER_COMMENT}</p></div>
        <div class="user-comments"><div><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div></div>
        </div><div id="footer">All rights reserved.</div>""",
    "unmarked": f"""<div><a href=/a>News</a> | <a href=/b>Sport</a></div><div class="x1"><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p></div><div class="x2"><ul><li><a href=/c>Older story</a><li><a href=/d>Newer story</a></ul></div>
        <div>&copy; 2020 Town News</div>""",
    "table layout": f"""<table><tr><td class="menu"><a href=/a>News</a><br><a href=/b>Sport</a><td class="content">
        <h1>Bridge</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td class="footer">Contact us</table>""",
    "hidden parts": f"""<article><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><p hidden>{READER_COMMENT}</p>
        <div style="display: none">{READER_COMMENT}</div><p class="ad">Buy now.</p><p>{SECOND_PARAGRAPH}</p></article>""",
    "unnamed clutter around an article": f"""<div class="q7"><p>{READER_COMMENT}</p></div><article><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p></article><div class="z9"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>""",
    "frame named after its clutter": f"""<div class="layout has-sidebar sticky-header"><nav><a href=/>Home</a></nav>
        <article><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></article>
        <div class="sidebar"><p>{READER_COMMENT}</p></div></div>""",
    "article named after its topics": f"""<article class="post tag-roads category-social comments-open">
        <h1>Bridge</h1><div class="entry-content"><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div></article>
        <div id="comments"><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>""",
    "form around the page": f"""<form id="form1" method="post"><div class="menu"><a href=/a>News</a></div>
        <div class="story"><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div>
        <div class="newsletter"><label>Your address</label><button>Join</button></div>
        <div class="footer">Contact us</div></form>""",
    "comments with headlines": f"""<div class="menu-closed"><article><h1>Bridge</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>
        </article><div class="comments"><article><h1>At last</h1><p>{READER_COMMENT}</p></article></div></div>""",
}


@pytest.fixture(scope="module")
def crawl(spark, sample):
    return queries.table(spark, sample, "pages")


@pytest.fixture(scope="module")
def model(crawl):
    return train_extractor(generate_synthetic_pages(crawl))


def test_extracts_article_from_handwritten_layouts(spark, model):
    result = extract_main_text(
        make_df(spark, "pages", [(1, *page) for page in PAGES.items()]), model
    )
    assert dict(result.select("url", "text").collect()) == dict.fromkeys(
        PAGES, f"Bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_accuracy_on_held_out_layouts(crawl, model):
    holdout_df = generate_synthetic_pages(crawl, 3_500).exceptAll(
        generate_synthetic_pages(crawl)
    )
    assert (
        extract_main_text(holdout_df, model)
        .selectExpr("avg(int(text = main_text))")
        .first()[0]
        >= 0.95
    )


def test_extracts_exact_article_from_every_sample_page(spark):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    data_dir = data_folder("sf0.1")
    expected = zip(
        read_column(data_dir, "pages", "page_id"),
        map(extract_article, read_column(data_dir, "pages", "html")),
    )
    assert collect_sorted_rows(
        queries.html_extraction(spark, data_dir), "page_id", "text"
    ) == in_order(expected)


def test_parses_blocks_from_malformed_html():
    html = """<title>no</title><SCRIPT>a<b;"</p>"</Script>
        <p title="a>b">1 < 2 &amp;lt; &#233;&nbsp;t<!-- <p> --><b>w</b>o
        </span></div><p>next<br/>line<style>p{}</style><li>open <a href='x"""
    assert [block.text for block in page_blocks(html)] == [
        "1 < 2 &lt; é two",
        "next",
        "line",
        "open",
    ]


def test_viterbi_finds_highest_scoring_labels():
    rng = random.Random(0)
    for _ in range(100):
        transitions = [
            [[rng.gauss() for _ in range(2)] for _ in range(2)] for _ in range(2)
        ]
        crf = ChainCrf({name: rng.gauss() for name in "abcd"}, transitions)
        features, links = [rng.sample("abcd", 2) for _ in range(6)], rng.choices(
            (False, True), k=6
        )

        def score(labels: tuple[bool, ...]) -> float:
            steps = zip(features, links, (False, *labels), labels)
            return sum(
                transitions[link][a][b] + b * sum(map(crf.weights.get, names))
                for names, link, a, b in steps
            )

        assert score(crf.decode(features, links)) == pytest.approx(
            max(map(score, product((False, True), repeat=6)))
        )


def test_fit_minimizes_regularized_negative_log_likelihood():
    rng, l2_penalty = random.Random(0), 0.1
    items = [
        (rng.sample("abcd", 2), rng.random() < 0.5, rng.random() < 0.5)
        for _ in range(80)
    ]
    chains = [[], *(items[start : start + 4] for start in range(0, len(items), 4))]

    def loss(parameters: np.ndarray) -> float:
        weights = dict(zip("abcd", parameters))
        transitions = parameters[4:].reshape(2, 2, 2).tolist()

        def score(chain: list[tuple], labels: tuple[bool, ...]) -> float:
            steps = zip(chain, (False, *labels), labels)
            return sum(
                transitions[link][a][b] + b * sum(map(weights.get, names))
                for (names, link, _), a, b in steps
            )

        total = l2_penalty * parameters @ parameters / 2
        for chain in chains:
            all_scores = [
                score(chain, labels)
                for labels in product((False, True), repeat=len(chain))
            ]
            total += np.log(np.exp(all_scores).sum()) - score(
                chain, tuple(label for *_, label in chain)
            )
        return total

    crf = ChainCrf.fit(chains, l2_penalty)
    fitted = np.append([crf.weights[name] for name in "abcd"], crf.transitions)
    assert all(
        loss(fitted + sign * delta) > loss(fitted)
        for delta in 0.02 * np.eye(12)
        for sign in (1, -1)
    )


def test_handles_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}</p>' * 20_000}</article>"
    pages = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", long_page),
        (3, "u", f"<nav>&#{'9' * 5_000};</nav>"),
    ]
    rows = extract_main_text(
        with_conflicting_columns(make_df(spark, "pages", pages), "text"), model
    ).collect()
    assert in_order((row.page_id, row.text) for row in rows) == [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, "\n".join([FIRST_PARAGRAPH] * 20_000)),
        (3, ""),
    ]
    assert_conflicting_columns_preserved(rows)
