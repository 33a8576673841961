"""The main text of pages whose markup is common but loose.  Pages are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from touchline.llm import pages

SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize("html,text", [
    ("<html><head><title>t</title><body><article><p>One</article>", "One"),
    ("<head><title>t</title><p>One &amp; <i>two</i>", "One & two"),
    ('<div class="layout sidebar-left"><nav>n</nav><article>One</article><aside>x</aside></div>', "One"),
    ('<div class="with-sidebar"><article>One</article><section id="comments"><article>no</article></section></div>', "One"),
    ('<div class="sidebar"><article>no</article></div><article>One</article>', "One"),
    ('<article><p class="ad"><b>buy<p>One<div class="promo"><p>buy</div><p>two</article>', "One\ntwo"),
    ("<article><header><p>Site name</p><h1>Title</h1><nav>n</nav></header><p>One</article>", "Title\nOne"),
    ("<article><ul><li>a<li><b>b<li>c</ul></article>", "a\nb\nc"),
    ('<section class="comments"><article>no</article></section>', ""),
])
def test_loose_markup(html, text):
    blocks = pages.page_blocks(html)
    kinds = {k for k, _ in blocks}
    wanted = next((k for k in ("main", "inner", "body") if k in kinds), None)
    assert "\n".join(t for k, t in blocks if k == wanted) == text


def test_any_two_pages_of_a_large_host_are_compared(spark):
    rnd = random.Random(1)

    def words(n):
        return " ".join(f"w{rnd.randrange(10**9)}" for _ in range(n))

    notices, own = [words(9) for _ in range(500)], [words(30) for _ in range(1_000)]
    # Each notice stands on two of the host's thousand pages, in the midst of a block.
    rows = [(i, "http://a/x", f"<p>{own[i]} {notices[i % 500]}</p><p>{i} end</p>") for i in range(1_000)]
    rows += [(2_000, "http://a/x", rows[0][2]), (2_001, "http://b/x", f"<p>{notices[1]}</p>"),
             (2_002, None, None), (2_003, "http://a/y", "<article>" + notices[2] + "</article>"), (2_003, "http://a/y", "<p>few words")]
    got = [(r.page_id, r.text) for r in pages.main_text(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()]
    want = [(i, f"{own[i]}\n{i} end") for i in [*range(1_000)]] + [
        (2_000, f"{own[0]}\n0 end"), (2_001, notices[1]), (2_002, ""), (2_003, notices[2]), (2_003, "few words")]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("together", [200, 8])
def test_notice_in_nearly_every_article_of_a_host_is_left_out(spark, monkeypatch, together):
    monkeypatch.setattr(pages, "PAGES_TOGETHER", together)
    notice, shared = "Write to the desk if you find a mistake here", "Some of these articles quote this one long sentence"

    def rows(host, first, n):
        return [(first + i, f"http://{host}/{i}", f"<article><p>Page {first + i} of many</p><p>{notice}</p><p>{shared if i % 2 else i}</p>"
                 f"<p>{i} said: {notice}</p></article>") for i in range(n)]

    large, small = rows("a", 0, 40), rows("b", 100, 10)
    copies = [(200 + i, "http://b/x", small[0][2]) for i in range(50)]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(large + small + copies, SCHEMA)).collect()}

    def text(page, i, *kept):
        return "\n".join([f"Page {page} of many", *kept, shared if i % 2 else str(i), f"{i} said: {notice}"])

    assert got == ({i: text(i, i) for i in range(40)} | {100 + i: text(100 + i, i, notice) for i in range(10)}
                   | {200 + i: text(100, 0, notice) for i in range(50)})


def test_no_pages(spark):
    assert pages.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_runs_match_brute_force():
    rng = np.random.default_rng(2)
    streams = [rng.integers(0, 3, n).astype(np.uint64) for n in (0, 3, 6, 40, 90, 90)]
    streams.append(streams[3])
    held = {}
    for i, s in enumerate(streams[:6]):
        for k in range(len(s) - pages.RUN_WORDS + 1):
            held.setdefault(tuple(s[k:k + pages.RUN_WORDS]), set()).add(i)
    got = pages.shared_runs(streams)
    assert len(got) == len(held) and (got["low"] < got["high"]).sum() == sum(len(v) > 1 for v in held.values())
