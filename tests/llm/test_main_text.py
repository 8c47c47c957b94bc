"""Main text of pages whose article is known; all pages but those of the table are made up for the test."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from ledgerlight.llm.main_text import INPUT_SIZE, Labeller, blocks_of, fit, main_text
from tests.llm.documents import prose

SCHEMA = "page_id long, url string, html string, text string"


def test_blocks():
    page = "<html><head><title>T</title><script>'</p>'</script></head><body><p>a &amp;amp; <b>b<br>c</b>\n d<p>e<ul><li>x <a href=1>yy</a><li>z</ul><!-- no --><style>s</style>end"
    found = blocks_of(page)
    assert [text for _, text, _ in found] == ["a &amp; b c d", "e", "x yy", "z", "end"]
    assert found[2][2] == pytest.approx(0.5)
    assert blocks_of(None) == blocks_of("") == blocks_of("<p> </p>") == []


def test_slopes_match_small_changes():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((2, 5, INPUT_SIZE)).astype(np.float32)
    model = Labeller()
    w = model.p[0].astype(float)
    aim = rng.standard_normal((2, 5, 16))
    states, kept = model._run(x, w)
    slope = model._back(aim, kept, w)
    for at in [(0, 3), (50, 20), (110, 60)]:
        near = w.copy()
        near[at] += 1e-3
        assert ((model._run(x, near)[0] - states) * aim).sum() / 1e-3 == pytest.approx(slope[at], rel=0.05, abs=1e-3)


@pytest.fixture(scope="module")
def labeller(spark, sf001):
    return fit(spark.read.parquet(f"{sf001}/pages.parquet"), sample=200)


def test_articles_of_landed_pages(spark, sf001, labeller):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    got = {r.page_id: r.text for r in main_text(pages, labeller).collect()}
    right = 0
    for r in pages.collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        parts = [html.unescape(re.sub("<[^>]*>", " ", p)) for p in re.split("</?(?:p|h1)>", article)]
        right += got[r.page_id] == "\n".join(t for p in parts if (t := " ".join(p.split())))
    assert right == len(got) == pages.count()


def test_other_layouts_and_odd_pages(spark, labeller):
    text = [prose(k, 60) + "." for k in range(6)]
    article = "".join(f"<p>{t}</p>" for t in text)
    menu = "".join(f"<li><a href='/'>{w}</a></li>" for w in prose(9, 6).split())
    pages = [
        f"<body><div class='menu'><ul>{menu}</ul></div><div class='post-content'>{article}</div><div class='footer'>&copy; {prose(8, 5)}</div>",
        f"<body><header><p>{prose(7, 4)}</p></header><main>{article}<div class='comments'><p>{prose(6, 40)}</p></div></main>",
        f"<body><div class='cookie'>{prose(5, 8)}</div><section class='entry'>{article}</section><aside><p>{prose(4, 20)}</p></aside>",
    ]
    rows = [(k, "u", p, "mine") for k, p in enumerate(pages)] + [(7, None, None, None), (8, "u", "", None), (8, "u", "", None), (None, "u", "<p>", "")]
    got = main_text(spark.createDataFrame(rows, SCHEMA), labeller).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert [texts[k] for k in range(3)] == ["\n".join(text)] * 3
    assert texts[7] == texts[8] == texts[None] == ""


def test_names_around_the_whole_article_do_not_hide_it(spark, labeller):
    text = [prose(k, 60) + "." for k in range(6)]
    article = "".join(f"<p>{t}</p>" for t in text)
    menu = "".join(f"<li><a href='/'>{w}</a></li>" for w in prose(9, 6).split())
    parts = f"<nav><ul>{menu}</ul></nav><article>{article}</article><div class='comments'><article><p>{prose(6, 40)}</p></article></div>"
    pages = [
        f"<body><form id='page'>{parts}</form></body>",
        f"<body class='search sidebar'>{parts}</body>",
        f"<body><header><p>{prose(7, 4)}</p></header><div id='main'><form>{parts}</form></div><footer><p>{prose(8, 5)}</p></footer></body>",
        f"<body>{parts}<aside><article><p>{prose(5, 20)}</p></article></aside></body>",
    ]
    got = main_text(spark.createDataFrame([(k, "u", p, "mine") for k, p in enumerate(pages)], SCHEMA), labeller).collect()
    assert {r.page_id: r.text for r in got} == dict.fromkeys(range(4), "\n".join(text))
