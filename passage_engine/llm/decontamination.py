"""Benchmark passages inside training documents, found by greedy string tiling.

Documents and tests meet where they share a run of ``min_match`` words. The longest common
run is marked in both, then the longest of what is left, and so on, so a passage is found
even when its parts are reordered or a few words differ. A document is contaminated by a test
when the marked runs cover enough of the test's words.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passage_engine.llm.storage import free_memory, sent_if_small, stored
from passage_engine.llm.words import WordIds, bare_word, gram_hashes

#: Bytes of test text that are sent to the tasks at once; more tests take more scans.
BLOCK_BYTES = 16_000_000


def tiles(test: np.ndarray, starts: np.ndarray, places: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (start in the test, start in the document, words), longest first.

    ``starts`` and ``places`` are the pairs of positions whose runs of ``size`` words have equal
    rolling hashes. Neighbouring pairs join to longer matches. Of equally long ones the
    first in the test, then the first in the document, is marked.
    """
    order = np.lexsort((starts, places - starts))
    starts, places = starts[order], places[order]
    cuts = np.flatnonzero((np.diff(starts) != 1) | (np.diff(places) != 1)) + 1
    begins = np.concatenate([[0], cuts])
    lengths = np.diff(np.concatenate([begins, [len(starts)]])) + size - 1
    heap = [(-int(n), int(starts[b]), int(places[b])) for b, n in zip(begins, lengths)]
    heapq.heapify(heap)
    in_test, in_doc, found = np.zeros(len(test), bool), set(), []
    while heap:
        n, p, q = heapq.heappop(heap)
        free = [not in_test[p + k] and q + k not in in_doc for k in range(-n)]
        if all(free):
            in_test[p:p - n] = True
            in_doc.update(range(q, q - n))
            found.append((p, q, -n))
            continue
        at = 0
        while at < -n:  # what is left of a match that overlaps marked words competes again
            end = at
            while end < -n and free[end]:
                end += 1
            if end - at >= size:
                heapq.heappush(heap, (at - end, p + at, q + at))
            at = end + 1
    return found


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _matcher(items: list[tuple[int, bytes]], min_match: int, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(bare_word)
        tests = [(item, words) for item, text in items if len(words := ids.of(text.split()))]
        lengths = np.array([len(words) for _, words in tests], np.int64)
        indexes = []
        for size in sorted({min(min_match, len(words)) for _, words in tests}):
            rows = [(k, gram_hashes(words, size)) for k, (_, words) in enumerate(tests) if min(min_match, len(words)) == size]
            grams = np.concatenate([g for _, g in rows])
            owner = np.concatenate([np.full(len(g), k) for k, g in rows])
            at = np.concatenate([np.arange(len(g)) for _, g in rows])
            order = np.argsort(grams, kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[grams >> np.uint64(42)] = True
            indexes.append((size, grams[order], owner[order], at[order], seen))
        for batch in batches:
            out = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = ids.of((text.as_py() or b"").split())
                for size, grams, owner, at, seen in indexes:
                    own = gram_hashes(words, size)
                    places = np.flatnonzero(seen[own >> np.uint64(42)])
                    lo, hi = (np.searchsorted(grams, own[places], side) for side in ("left", "right"))
                    places, lo, many = places[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
                    if not len(places):
                        continue
                    # a phrase may occur in many tests: keep the runs of those that the document could cover
                    first, once = np.unique(lo, return_index=True)
                    shared = _ranges(first, many[once])
                    owners, runs = np.unique(owner[shared], return_counts=True)
                    shared = shared[np.isin(owner[shared], owners[size * runs >= coverage * lengths[owners]])]
                    lo, hi = (np.searchsorted(grams[shared], own[places], side) for side in ("left", "right"))
                    hits, where = shared[_ranges(lo, hi - lo)], np.repeat(places, hi - lo)
                    order = np.argsort(owner[hits], kind="stable")
                    hits, where = hits[order], where[order]
                    cuts = np.flatnonzero(np.diff(owner[hits])) + 1
                    for mine, at_doc in zip(np.split(hits, cuts), np.split(where, cuts)) if len(hits) else ():
                        item, test = tests[owner[mine[0]]]
                        found = tiles(test, at[mine], at_doc, size)
                        share = sum(n for _, _, n in found) / len(test)
                        if share >= coverage:
                            out.append({"doc_id": doc, "item_id": item, "coverage": share,
                                        "tiles": [{"test_word": p, "doc_word": q, "words": n} for p, q, n in sorted(found)]})
            yield pa.RecordBatch.from_pylist(out, schema=_FOUND)
        del ids
        free_memory()
    return run


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(
    pa.struct([("test_word", pa.int32()), ("doc_word", pa.int32()), ("words", pa.int32())])))])


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.8) -> DataFrame:
    """(doc_id, item_id, coverage, tiles) for every document and test that it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are compared in lower
    case without punctuation at their ends. A test shorter than ``min_match`` words must occur as
    one run; a test without words, a NULL text or an empty one matches nothing. Repeated rows
    are reported as often as they occur. Tests are read in blocks of ``BLOCK_BYTES``, so any
    number of them fits the tasks.
    """
    tests = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = None
    for block in range(blocks):
        items = [(r[0], bytes(r[1])) for r in tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
            _matcher(items, min_match, coverage),
            "doc_id bigint, item_id bigint, coverage double, tiles array<struct<test_word:int,doc_word:int,words:int>>")
        result = found if result is None else result.union(found)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no test; rows whose doc_id is NULL stay."""
    found = find_contamination(docs, benchmark, min_match, coverage).select(F.col("doc_id").alias("_found")).distinct()
    found = sent_if_small(stored(found, "leaks"))
    return docs.join(found, docs["doc_id"] == found["_found"], "left_anti")
