"""Documents linked by the Jaccard similarity of their word n-grams, joined transitively.

The document by n-gram incidence matrix is multiplied by its transpose in blocks: documents
that could be linked are brought together, and each block counts shared n-grams column by
column. Sizes alone rule out most pairs: sets of sizes x <= y can only be linked when
x >= threshold * y, and only when they share threshold / (1 + threshold) * (x + y) n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passage_engine.llm.components import connected_components
from passage_engine.llm.storage import free_memory, sent_if_small, stored
from passage_engine.llm.words import WordIds, mixed, shingle_set

#: Row-block keys per document and minima in each. Two sets of similarity s share no key with
#: probability (1 - s ** MINIMA) ** KEYS: 3e-12 at 0.85 and 4e-8 at 0.8. By chance they share one
#: with about KEYS * s ** MINIMA: 6e-5 at 0.1.
KEYS, MINIMA = 56, 6
#: n-grams that one block holds at most (about 80 MB); larger blocks are cut into tiles.
BLOCK_NGRAMS = 2_000_000

_SKETCH = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"


def _block_keys(grams: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Keys from the least n-grams under many orders; equal sets have equal keys."""
    small = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(small), 2048):
        np.minimum(least, (small[start:start + 2048, None] * factors).min(axis=0), out=least)
    total = np.arange(1, KEYS + 1, dtype=np.uint64)
    for column in least.reshape(KEYS, MINIMA).T:
        total = mixed(total * np.uint64(0xD6E8FEB86659FD93) + column)
    return total


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        factors = np.random.default_rng(7).integers(0, 2**31, KEYS * MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column("text"):
                grams = shingle_set(ids.of((text.as_py() or b"").lower().split()), size)
                counts.append(len(grams))
                digests.append(grams.sum().tobytes() + np.bitwise_xor.reduce(mixed(grams)).tobytes() if len(grams) else None)
                keys.append(_block_keys(grams, factors).view(np.int64) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "digest", "keys"])
        del ids
        free_memory()
    return run


def linked_in_block(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that join all sets which are linked, directly or not.

    Walks from set to set: each step counts what one set shares with all sets not reached yet
    and of a fitting size, so a large group of copies costs a few passes and not all pairs.
    """
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sizes = np.array([len(sets[k]) for k in order])
    _, columns = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    columns = columns.astype(np.int32)
    own = np.split(columns, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(columns.max(initial=-1)) + 1, bool)
    left, starts, links = np.arange(len(order)), np.concatenate([[0], np.cumsum(sizes)[:-1]]), []
    done = np.zeros(len(order), bool)
    for first in range(len(order)):
        if done[first]:
            continue
        done[first] = True
        walk = [first]
        while walk:
            at = walk.pop()
            if 2 * np.count_nonzero(~done[left]) < len(left):  # forget the sets already reached
                left = left[~done[left]]
                columns = np.concatenate([own[k] for k in left]) if len(left) else columns[:0]
                starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]]) if len(left) else left
            if not len(left):
                break
            lo = np.searchsorted(sizes[left], -(-percent * sizes[at] // 100))
            hi = np.searchsorted(sizes[left], 100 * sizes[at] // percent, "right")
            if lo >= hi:
                continue
            end = starts[hi] if hi < len(left) else len(columns)
            marked[own[at]] = True
            shared = np.add.reduceat(marked[columns[starts[lo]:end]], starts[lo:hi] - starts[lo], dtype=np.int64)
            marked[own[at]] = False
            near = left[lo:hi]
            near = near[((100 + percent) * shared >= percent * (sizes[at] + sizes[near])) & ~done[near]]
            done[near] = True
            walk += near.tolist()
            links += [(order[at], order[k]) for k in near.tolist()]
    return links


def _linked(size: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        ids, docs = WordIds(), block.column("doc_id").to_pylist()
        sets = [shingle_set(ids.of(text.as_py().lower().split()), size) for text in block.column("text")]
        links = linked_in_block(sets, percent)
        del sets, ids
        free_memory()
        return pa.table({"a": pa.array([docs[i] for i, _ in links], pa.int64()), "b": pa.array([docs[j] for _, j in links], pa.int64())})
    return run


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Lower-cases A-Z, takes words between white space (space, 0x09-0x0D) and the distinct runs
    of ``size`` words; a shorter text is one run. Documents are linked when 100 * shared >=
    ``percent`` * union. ``component_id`` is the smallest doc_id reachable over links, itself
    included. NULL, empty and blank texts have no n-grams and no links. Rows that share a
    doc_id are one node; a row whose doc_id is NULL gets a NULL component.
    """
    text = docs["text"].cast("binary").alias("text")
    sketches = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), text).mapInArrow(_sketches(size), _SKETCH)
    sketches = stored(sketches, "ngram-sketches")

    # documents with the same set of n-grams are one row of the matrix
    classes = sketches.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("head"))
    classes = stored(classes, "ngram-classes")
    heads = sketches.join(classes.select(F.col("head").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    keys = heads.select(F.col("doc_id").alias("a"), F.explode("keys").alias("key"))
    first = keys.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").select("key", "b")
    first = stored(first, "ngram-keys")
    blocks = connected_components(keys.join(first, "key").select("a", "b"))

    # a block too large for one task is cut into parts, and every two parts meet in a tile
    sized = blocks.withColumnRenamed("node", "doc_id").join(heads.groupBy("doc_id").agg(F.sum("n_shingles").alias("n")), "doc_id")
    sized = stored(sized, "ngram-blocks")
    parts = sized.groupBy("component").agg(F.ceil(2 * F.sum("n") / BLOCK_NGRAMS).cast("int").alias("parts"))
    parts = parts.withColumn("parts", F.expr("if(parts <= 2, 1, parts)"))
    placed = sized.join(parts, "component").select(
        "doc_id", "component", F.expr("CAST(pmod(xxhash64(doc_id), parts) AS INT)").alias("own"), F.explode(F.expr("sequence(0, parts - 1)")).alias("other"), "parts").where("parts = 1 OR own <> other")
    placed = placed.select("doc_id", "component", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"))
    texts = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), text).where("text IS NOT NULL")
    links = texts.join(sent_if_small(stored(placed, "ngram-tiles")), "doc_id").groupBy("component", "row", "col").applyInArrow(_linked(size, percent), "a bigint, b bigint")
    linked = connected_components(links)

    grouped = classes.join(linked, F.col("head") == F.col("node"), "left").select("digest", F.coalesce("component", "head").alias("component_id"))
    return sketches.drop("keys").join(stored(grouped, "ngram-groups"), "digest", "left").select(
        "doc_id", "n_shingles", F.expr("if(doc_id IS NULL, NULL, coalesce(component_id, doc_id))").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its component; NULL ids stay too."""
    copies = ngram_components(docs, size, percent).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    copies = sent_if_small(stored(copies, "near-copies"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
