"""Main text of pages: made-up sites in several layouts, and the suffix array against brute force."""

import numpy as np
import pytest

from passage_engine.llm import html_text, page_text

PAGES = "page_id bigint, url string, html string, host string, section int"


def texts(spark, rows):
    found = page_text.extract_main_text(spark.createDataFrame([(i, url, html, "x", 1) for i, url, html in rows], PAGES)).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {r.page_id: r.text for r in found}


def words(seed, count=30):
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 10_000, count))


def test_marked_articles_keep_text_that_other_pages_repeat(spark):
    shared = words(0)
    rows = [(i, f"https://a.example/{i}", f"<html><head><title>t</title><script>var a = '<p>no</p>';</script></head><body><nav><ul><li>Home<li>About</ul></nav>"
             f"<div class='cookie-notice'>We use cookies {i}</div><article><h1>Title&nbsp;{i} &amp;amp; more</h1><p><b>{shared}<br><p>One\n two</p>"
             f"<div class='share'>Tell friends {i}</div></article><section id=comments><article>Nice {i}</article></section>"
             f"<form>Name <input></form><footer>&copy; {words(i)}</footer>") for i in range(1, 6)]
    assert texts(spark, rows) == {i: f"Title {i} &amp; more\n{shared}\nOne two" for i in range(1, 6)}


def test_pages_without_marks_lose_what_the_host_repeats(spark):
    menu, legal = words(1, 12), words(2, 20)
    rows = [(i, f"http://B.example:80/{i}?q", f"<table><tr><td>{menu}</td></tr></table><div>{words(i)}</div><div>{legal} {words(-i % 99, 9)}</div>") for i in range(3, 9)]
    assert texts(spark, rows) == {i: f"{words(i)}\n{words(-i % 99, 9)}" for i in range(3, 9)}


def test_copied_pages_are_no_boilerplate(spark):
    page = f"<div>{words(5)}</div>"
    assert texts(spark, [(1, "http://c.example/1", page), (2, "http://c.example/2", page)]) == {1: words(5), 2: words(5)}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "no url", "plain < text &lt;b&gt;"), (4, "http://d.example", "<!-- open <p>gone"), (None, None, "<p>no id"),
            (5, "http://d.example/x", "<div " * 2000 + "x='"), (6, "http://d.example/y", "<p>a</p>" * 20_000), (7, "http://e.example", "</div></p><hr/>left</main>")]
    assert texts(spark, rows) == {1: "", 2: "", 3: "plain < text <b>", 4: "", None: "no id", 5: "", 6: "\n".join("a" * 20_000), 7: "left"}
    assert page_text.extract_main_text(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_repeated_tokens_equal_brute_force(seed):
    rng = np.random.default_rng(seed)
    tokens, page = rng.integers(0, 3, 400).astype(np.uint64), np.sort(rng.integers(0, 12, 400))
    for run, least in ((3, 4), (5, 2), (8, 2)):
        runs = {}
        for k in range(len(tokens) - run + 1):
            if page[k] == page[k + run - 1]:
                runs.setdefault(tuple(tokens[k:k + run]), []).append(k)
        want = np.zeros(len(tokens), bool)
        for starts in runs.values():
            if len({page[k] for k in starts}) >= least:
                for k in starts:
                    want[k:k + run] = True
        assert (page_text.repeated_tokens(tokens, page, run, least) == want).all()


def test_closing_tags_end_the_elements_inside():
    blocks = html_text.page_blocks("<main><div class=ad>x<p>y</main>z")
    assert [(b.region, b.text) for b in blocks] == [("apart", "x"), ("apart", "y"), ("open", "z")]
