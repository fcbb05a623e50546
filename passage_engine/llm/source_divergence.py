"""How the sources of a language differ in their words, from joint tables of term counts.

The divergence of two sources is a sum over all terms, but its summand depends only on how
often either source has the term. Terms with equal counts are priced together: indicator
columns for every (source, count level), multiplied by their transpose, say how many terms
stand at each pair of levels.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from passage_engine.llm.storage import free_memory, sent_if_small, stored

#: Distinct terms that a task counts before it passes its counts on.
TASK_TERMS = 200_000
#: Terms of one block, sources of one tile, and indicator columns multiplied at a time.
BLOCK_TERMS, TILE_SOURCES, COLUMNS = 512, 32, 2_048

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64()), ("docs", pa.int64())])
#: Lower-cases A-Z and turns every other ASCII character into a space; bytes of other characters stay.
_LETTERS = bytes(c if c >= 0x80 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def _pieces(text: bytes, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The terms of ``text``, a bounded number of bytes at a time."""
    text, at = text.translate(_LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def flushed() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            size = len(found)
            yield pa.RecordBatch.from_arrays([
                pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size), pa.array(found.keys(), pa.binary()),
                pa.array(found.values(), pa.int64()), pa.array(map(docs[lang, source].__getitem__, found), pa.int64())], schema=_COUNTS)
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            found, terms = counts[lang, source], set()
            held -= len(found)
            for words in _pieces(text.as_py()):
                found.update(words)
                terms.update(words)
            docs[lang, source].update(terms)
            held += len(found)
            if held > TASK_TERMS:
                yield from flushed()
                held = 0
    yield from flushed()
    free_memory()


def kept_terms(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """(lang, source, term, n, total, head) for terms in at least ``least_docs`` documents of a language.

    ``n`` counts the term in the source, ``total`` in the language; ``head`` is true in one row of each term.
    """
    counted = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term binary, n bigint, docs bigint")
    # one exchange serves the sums by source and by language
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    rows = by_source.select("lang", "source", "term", "n", F.sum("docs").over(term).alias("docs"), F.sum("n").over(term).alias("total"),
                            (F.col("source") == F.min("source").over(term)).alias("head"))
    return rows.where(F.col("docs") >= least_docs).drop("docs")


def _share(count: str, whole: str) -> Column:
    """Smoothed share of a term in billionths; decimals keep the product exact."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div ({whole} + 2 * terms)")


def _priced(tile: pa.Table) -> pa.Table:
    """Summed divergence of every two sources over the terms of one block.

    Rows without a term give a source's share of terms that it lacks; all others are levels above that.
    """
    sources, source = np.unique(tile["source"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    share, side = tile["share"].to_numpy(), np.zeros(len(sources), np.int32)
    side[source] = tile["own"].to_numpy()
    term = tile["term"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    given = term >= 0
    seen = int(term.max(initial=-1)) + 1
    # one column for every source and share that occurs in it, in order of source
    levels, column = np.unique(source << 31 | share, return_inverse=True)  # shares are below 2**31
    level_source, level_share = levels >> 31, levels & (1 << 31) - 1
    absent = np.empty(len(sources), np.int64)
    absent[source[~given]] = column[~given]
    at = np.tile(absent, (seen, 1))
    at[term[given], source[given]] = column[given]
    unseen = tile["block_terms"][0].as_py() - seen  # terms that none of these sources has

    def indicators(start: int) -> np.ndarray:
        table = np.zeros((seen, min(COLUMNS, len(level_share) - start)), np.float32)
        row, which = np.nonzero((at >= start) & (at < start + table.shape[1]))
        table[row, at[row, which] - start] = 1
        return table

    value = np.zeros(len(sources) ** 2)  # whole numbers far below 2**53

    def price(a: np.ndarray, b: np.ndarray, count: np.ndarray) -> None:
        p, q = level_share[a], level_share[b]
        value[:] += np.bincount(level_source[a] * len(sources) + level_source[b], (p - q) ** 2 // (p + q) * count, len(value))

    starts = range(0, len(level_share), COLUMNS)
    for left in starts:
        first = indicators(left)
        for right in starts:
            joint = first.T @ (first if left == right else indicators(right))
            a, b = np.nonzero(joint)
            price(a + left, b + right, joint[a, b].astype(np.int64))
    a, b = np.repeat(absent, len(sources)), np.tile(absent, len(sources))
    price(a, b, np.int64(unseen))

    a, b = np.divmod(np.arange(len(value)), len(sources))
    row, col = tile["row"][0].as_py(), tile["col"][0].as_py()
    wanted = (a != b) if row == col else (side[a] != side[b])
    return pa.table({"lang": pa.repeat(tile["lang"][0], int(wanted.sum())), "source": pa.array(sources[a[wanted]], pa.string()),
                     "item": pa.array(sources[b[wanted]], pa.string()), "value": pa.array(value[wanted].astype(np.int64))})


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language with kept terms.

    ``terms`` has the ``share`` of each term in each source, ``groups`` the sources with their
    share of ``absent`` terms. Terms of like frequency share a block, so that it has few levels.
    """
    size = F.expr("CAST(log2(total) AS INT)").alias("size")
    blocks = terms.where("head").groupBy("lang", size).agg(F.ceil(F.count("*") / BLOCK_TERMS).cast("int").alias("parts"))
    blocks = sent_if_small(stored(blocks, "term-blocks"))
    placed = terms.select("*", size).join(blocks, ["lang", "size"]).withColumn("part", F.expr("CAST(pmod(xxhash64(term), parts) AS INT)"))
    block = ["lang", "size", "part"]
    sizes = placed.where("head").groupBy(*block).agg(F.count("*").alias("block_terms"))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count("*") / TILE_SOURCES).cast("int").alias("tiles"))
    absent = groups.join(sizes, "lang").select(*block, "source", F.lit(None).cast("binary").alias("term"), F.col("absent").alias("share"))
    rows = placed.select(*block, "source", "term", "share").unionByName(absent).join(sizes, block).join(tiles, "lang")
    rows = rows.withColumn("own", F.expr("CAST(pmod(xxhash64(source), tiles) AS INT)")).withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
    rows = rows.select(*block, F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"), "own", "source", "term", "share", "block_terms")
    priced = rows.groupBy(*block, "row", "col").applyInArrow(_priced, "lang string, source string, item string, value bigint")
    return priced.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased; NULL text,
    lang and source are ''. A share is 1 + floor(10^9 * (count + 2) / (all + 2 * terms)), the
    distance of two shares floor((p - q)^2 / (p + q)). Part ``pair`` ranks every other source of
    the language by its summed distance over all kept terms; part ``term`` ranks the ``top``
    terms that the source uses more than the language does. Ties rank by item. Sources without
    terms have pairs too; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(kept_terms(docs, least_docs), "kept-terms")
    used = terms.groupBy("lang", "source").agg(F.sum("n").alias("source_all"))
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_all"), F.count_if("head").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = sent_if_small(stored(groups.fillna(0, ["source_all", "lang_all", "terms"]), "source-sizes"))
    terms = terms.join(groups, ["lang", "source"]).withColumn("share", _share("n", "source_all"))

    rank = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = terms.withColumn("q", _share("total", "lang_all")).where("share > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), F.expr("(share - q) * (share - q) div (share + q)").alias("value"))
    marks = marks.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top)

    priced = source_distances(terms, groups.where("terms > 0").withColumn("absent", _share("0", "source_all")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(priced, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", F.row_number().over(rank))
    return pairs.unionByName(marks)
