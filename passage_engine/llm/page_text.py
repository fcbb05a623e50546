"""The main text of web pages: what the pages of a host repeat is found with a suffix array and taken out."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passage_engine.llm.html_text import APART, ARTICLE, Block, page_blocks
from passage_engine.llm.storage import free_memory, sent_if_small, stored
from passage_engine.llm.words import WordIds

#: Characters of the pages that share a suffix array; larger hosts are dealt into several.
SECTION_CHARS = 2_000_000
#: A repeated run has at least so many tokens, and stands on at least this share of a section's different pages.
RUN, PAGES_SHARE = 8, 0.05


def repeated_tokens(tokens: np.ndarray, page: np.ndarray, run: int, least_pages: int) -> np.ndarray:
    """Marks the tokens that lie in a run of ``run`` tokens found on ``least_pages`` pages or more.

    ``tokens`` are the streams of all pages, one after the other, and ``page`` the page of each
    token. Suffixes are sorted by their first ``run`` tokens in steps that double their length;
    equal neighbours in this order are a repeated substring. Longer ones show as overlapping runs.
    """
    _, rank = np.unique(tokens, return_inverse=True)
    rank, length = rank.astype(np.int64), 1
    while length < run:
        step = min(length, run - length)
        after = np.full(len(rank), -1, np.int64)
        after[:-step] = rank[step:]
        _, rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)
        length += step
    within = np.zeros(len(rank), bool)  # suffixes that reach over the end of their page don't count
    within[:len(rank) - run + 1] = page[:len(rank) - run + 1] == page[run - 1:]
    order = np.lexsort((page, rank))
    order = order[within[order]]
    new = np.ones(len(order), bool)
    new[1:] = (rank[order][1:] != rank[order][:-1]) | (page[order][1:] != page[order][:-1])
    pages_with = np.bincount(rank[order][new], minlength=len(rank) + 1)
    starts = order[pages_with[rank[order]] >= least_pages]
    edges = np.bincount(starts, minlength=len(rank) + run) - np.bincount(starts + run, minlength=len(rank) + run)
    return np.cumsum(edges)[:len(rank)] > 0


def _repeats(pages: list[list[Block]]) -> list[list[np.ndarray]]:
    """For every block the words that the host repeats; each of several equal pages gets the marks of the first."""
    ids, first = WordIds(), {}
    streams, sizes = [], []
    for blocks in pages:
        key = tuple(blocks)
        if key not in first:
            first[key] = len(streams)
            parts = [ids.of([block.kind.encode(), *block.text.encode("utf-8", "replace").split()]) for block in blocks]
            sizes.append([len(part) for part in parts])
            streams.append(np.concatenate(parts) if parts else np.empty(0, np.uint64))
    tokens = np.concatenate(streams) if streams else np.empty(0, np.uint64)
    least = max(2, int(np.ceil(PAGES_SHARE * len(streams))))
    if len(tokens) >= RUN:
        marks = repeated_tokens(tokens, np.repeat(np.arange(len(streams)), [len(s) for s in streams]), RUN, least)
    else:
        marks = np.zeros(len(tokens), bool)
    ends = np.cumsum([len(s) for s in streams])
    cut = [np.split(marks[end - len(s):end], np.cumsum(size)[:-1]) if size else [] for s, end, size in zip(streams, ends, sizes)]
    return [cut[first[tuple(blocks)]] for blocks in pages]


def main_text(pages: list[list[Block]]) -> list[str]:
    """The article of each of a host's ``pages``, its blocks joined by line feeds.

    Repeated runs are taken out of every block but the plain paragraphs of a marked article,
    which other pages may quote. An article's block with a name of its own goes when the host
    mostly repeats blocks of that name. Then what the markup sets apart goes too, though its
    text may be unique, and with a marked article all that stands outside of it.
    """
    repeats = _repeats(pages)
    words, repeated = Counter(), Counter()
    for blocks, marks in zip(pages, repeats):
        for block, mark in zip(blocks, marks):
            words[block.kind] += len(mark)
            repeated[block.kind] += int(mark.sum())
    texts = []
    for blocks, marks in zip(pages, repeats):
        marked = any(block.region == ARTICLE for block in blocks)
        kept = []
        for block, mark in zip(blocks, marks):
            text = block.text
            if block.region == ARTICLE:
                text = "" if " " in block.kind and 2 * repeated[block.kind] > words[block.kind] else text
            elif mark.any():
                text = " ".join(word for word, again in zip(text.split(" "), mark[1:]) if not again)
            if text and block.region != APART and (block.region == ARTICLE or not marked):
                kept.append(text)
        texts.append("\n".join(kept))
    return texts


def _extracted(section: pa.Table) -> pa.Table:
    texts = main_text([page_blocks(html.as_py() or "") for html in section["html"]])
    free_memory()
    return pa.table({"page_id": section["page_id"], "url": section["url"], "text": pa.array(texts, pa.string()),
                     "n_chars": pa.array(map(len, texts), pa.int64())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Pages are compared within their host; rows without a host, or with a NULL url, are one
    host. A host of more than ``SECTION_CHARS`` characters is dealt into sections by page, each
    large enough to show what the host repeats. NULL and empty pages, and pages without an
    article, have an empty text. Repeated rows are each returned, and don't count as repeats.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages["url"], F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)).alias("host")
    sizes = pages.select(host, F.length(pages["html"]).alias("size")).groupBy("host").agg(F.ceil(F.sum("size") / SECTION_CHARS).cast("int").alias("sections"))
    large = sent_if_small(stored(sizes.where("sections > 1"), "large-hosts"))
    dealt = pages.select(host, pages["page_id"].cast("bigint").alias("page_id"), pages["url"], pages["html"]).join(large, "host", "left")
    dealt = dealt.withColumn("section", F.expr("pmod(xxhash64(page_id, url), coalesce(sections, 1))")).drop("sections")
    return dealt.groupBy("host", "section").applyInArrow(_extracted, "page_id bigint, url string, text string, n_chars bigint")
