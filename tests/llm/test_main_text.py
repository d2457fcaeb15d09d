"""Blocks of broken markup, gradients, and held-out pages for the block labeller."""

from __future__ import annotations

import re
from html import unescape
from random import Random

import numpy as np
import pytest

from duelstat.llm import main_text
from duelstat.llm.page_blocks import blocks_of, invented_page


@pytest.fixture(scope="module")
def model():
    return main_text.learn_labeller()


def test_blocks_of_broken_markup():
    html = ("<head><title>t</title></head><body><nav><li><a href=x>Home</a></nav><!-- x <p> --><script>var t='</p>';</script>"
            "<article class='post'><p><b>One&amp;two &copy\n three<br><p>four<br/>five</b><style>p{}</style> six</article>tail &am")
    found = blocks_of(html)
    assert [b.text for b in found] == ["Home", "One&two © three", "four five six", "tail &am"]
    assert found[0].linked and not found[1].linked
    assert found[1].path == ("body", "article post", "p") == found[2].path
    assert blocks_of("") == blocks_of("<") [:0] == blocks_of("<!-- open <p>x") == []


@pytest.mark.parametrize("before", [
    "<body><script>for(i=0;i<n;i++){f(i)}</script>", "<body><style>a>b{c:'<d'}</STYLE >", "<body><svg width='1'/>",
    "<body><svg><title/><g/></svg>", "<body><svg><script>a<b</script></svg>", "<head><title>t</title><meta name=x>",
    "<head><title>t</title><script>if(a<b)c()</script>", "<head><title>t</head><body>"])
def test_hidden_elements_end_where_they_should(before):
    assert [b.text for b in blocks_of(f"<html>{before}<article><p>One</p><p>two</p></article>")] == ["One", "two"]


def test_gradients_match_differences():
    blocks = [invented_page(Random(i)) for i in range(4)]
    pages, labels = [main_text.block_vectors(b) for b, _ in blocks], [l for _, l in blocks]
    model = main_text.learn_labeller(pages=30)

    def loss():
        chance, (_, real, *_) = main_text.chances(pages, model)
        truth, _ = main_text.padded([np.array(l, dtype=np.float32)[:, None] for l in labels])
        right = np.where(truth[..., 0] > 0, chance, 1 - chance)
        return -(np.log(right.astype(np.float64)) * real[..., 0]).sum() / real.sum()

    for weight, slope in zip(main_text.weights_of(model), main_text.weights_of(main_text.gradients(pages, labels, model))):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 0.01
        up = loss()
        weight[at] -= 0.02
        down = loss()
        weight[at] += 0.01
        assert (up - down) / 0.02 == pytest.approx(slope[at], rel=0.05, abs=1e-4)


def test_held_out_pages(model):
    right = total = 0
    for seed in range(1000, 1200):
        blocks, labels = invented_page(Random(seed))
        chance, _ = main_text.chances([main_text.block_vectors(blocks)], model)
        right += sum((c >= 0.5) == bool(l) for c, l in zip(chance[:, 0], labels))
        total += len(labels)
    assert right / total > 0.97


def test_articles_of_the_pages_table(spark, corpus_dir, model):
    pages = spark.read.parquet(f"{corpus_dir}/../sf0.01/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    rows = main_text.extract_main_text(pages, model).collect()
    assert len(rows) == len(html)
    for r in rows:
        article = re.search("<article>(.*?)</article>", html[r.page_id], re.S)[1]
        parts = [" ".join(unescape(re.sub("<[^>]+>", " ", p)).split()) for p in re.split("</?(?:p|h1)>", article)]
        assert r.text == "\n\n".join(filter(None, parts)) and r.n_chars == len(r.text)


def test_odd_pages(spark, model):
    rows = [(1, None, None, 5), (2, "u", "", 5), (3, "u", "no markup", 5), (3, "u", "no markup", 5),
            (4, "u", "<article>" + "<p>a b</p>" * 20_000, 5)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long")
    got = {r.page_id: r for r in main_text.extract_main_text(frame, model).collect()}
    assert got[1].text == got[2].text == "" and got[1].url is None
    assert got[4].n_chars == 20_000 * 5 - 2
    assert main_text.extract_main_text(frame.where("false"), model).count() == 0
