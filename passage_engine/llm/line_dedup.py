"""Removing lines that many documents repeat, with an index that documents can leave again.

The index holds exact reference counts: for each line, how many documents hold it and which has
the largest id. Lines that count as repeated are also kept in cuckoo filters, one per shard of
the key space. A filter takes insertions and deletions in a few bytes a line, so it can go to
every task and spare the exact tables all lines that occur in few documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from passage_engine.llm.storage import sent_if_small, stored

#: Filters are sent to the tasks in parts of about this size, each with its own pass over its lines.
FILTER_BYTES = 64_000_000


class CuckooFilter:
    """A set of 64-bit hashes in 16-bit fingerprints, four to a bucket; it may say yes wrongly, never no.

    Each hash has two buckets. When both are full, a fingerprint there moves to its other bucket,
    and so on. When that fails, a table twice as large is added, so no insertion is refused.
    """

    def __init__(self, tables: list[np.ndarray] | None = None, buckets: int = 64):
        self.tables = tables if tables is not None else [np.zeros((buckets, 4), np.uint16)]

    @staticmethod
    def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.int64)
        first = (hashes & np.uint64(buckets - 1)).astype(np.int64)
        return prints, first, first ^ (prints * 0x5BD1E995 & (buckets - 1))

    def insert(self, hashes: np.ndarray) -> None:
        for value in np.asarray(hashes, np.uint64):
            if not self._put(value):
                self.tables.append(np.zeros((2 * len(self.tables[-1]), 4), np.uint16))
                self._put(value)

    def _put(self, value: np.uint64) -> bool:
        table = self.tables[-1]
        mark, here, there = (int(x) for x in self._places(value, len(table)))
        moved = []
        for step in range(200):
            for at in (here, there):
                free = np.flatnonzero(table[at] == 0)
                if len(free):
                    table[at, free[0]] = mark
                    return True
            slot = (mark + step) % 4
            moved.append((there, slot))
            mark, table[there, slot] = int(table[there, slot]), mark
            here = there
            there ^= mark * 0x5BD1E995 & (len(table) - 1)
        for at, slot in reversed(moved):  # leave everything as it was
            mark, table[at, slot] = int(table[at, slot]), mark
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Only for hashes that were inserted."""
        for value in np.asarray(hashes, np.uint64):
            for table in reversed(self.tables):
                mark, *places = (int(x) for x in self._places(value, len(table)))
                found = next(((at, slot) for at in places for slot in range(4) if table[at, slot] == mark), None)
                if found:
                    table[found] = 0
                    break

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            prints, first, second = self._places(hashes, len(table))
            found |= (table[first] == prints[:, None]).any(axis=1) | (table[second] == prints[:, None]).any(axis=1)
        return found

    def to_bytes(self) -> bytes:
        return np.array([len(self.tables), *map(len, self.tables)], np.int64).tobytes() + b"".join(t.tobytes() for t in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        sizes = np.frombuffer(data, np.int64, int(np.frombuffer(data, np.int64, 1)[0]) + 1)[1:]
        cells = np.frombuffer(data, np.uint16, offset=8 * (len(sizes) + 1)).copy()
        return cls([part.reshape(-1, 4) for part in np.split(cells, np.cumsum(sizes * 4)[:-1])])


def line_key(line: bytes, least: int) -> bytes | None:
    """128-bit key of a line without white space at its ends and in lower case (A-Z); None when short."""
    line = line.strip(b" \t\n\x0b\f\r").lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode("utf-8", "replace")) < least:
        return None
    return xxhash.xxh3_128_digest(line)


def _keys(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, docs = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {line_key(line, least) for line in text.as_py().split(b"\n")} - {None}
                keys += found
                docs += [doc] * len(found)
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "doc_id": pa.array(docs, pa.int64())})
    return run


def _hashes(keys: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist() if isinstance(keys, pa.Array) else keys), np.uint64)[::2]


class LineIndex:
    """Which lines occur in at least ``least_documents`` documents, kept over batches.

    Each change writes new files under ``path`` and then one small record that makes them
    current, so a change that breaks off is as if it never began. Lines shorter than
    ``least_chars`` characters are never counted.
    """

    def __init__(self, spark: SparkSession, path: str, least_documents: int = 3, least_chars: int = 20, shards: int = 16):
        self.spark, self.path = spark, path.rstrip("/")
        self.least_documents, self.least_chars, self.shards = least_documents, least_chars, shards
        self.batches: list[str] = []

    @classmethod
    def reopen(cls, spark: SparkSession, path: str, **settings: int) -> LineIndex:
        """The index as its last complete change left it."""
        index = cls(spark, path, **settings)
        index.batches = max((r["batches"] for r in spark.read.parquet(f"{index.path}/commits").collect()), key=len)
        return index

    def _read(self, table: str, schema: str) -> DataFrame:
        if not self.batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}/{self.batches[-1]}")

    def holders(self) -> DataFrame:
        """(key, doc_id) for every counted line of every document that is in the index."""
        if not self.batches:
            return self.spark.createDataFrame([], "key binary, doc_id bigint")
        log = self.spark.read.schema("key binary, doc_id bigint, change int").parquet(*(f"{self.path}/holders/{b}" for b in self.batches))
        if len(self.batches) == 1:
            return log.select("key", "doc_id")
        return log.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").select("key", "doc_id")

    def counts(self) -> DataFrame:
        """(key, documents, last_doc): the exact reference counts."""
        return self._read("counts", "key binary, documents bigint, last_doc bigint")

    def filters(self) -> DataFrame:
        return self._read("filters", "shard int, filter binary")

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of ``docs`` (doc_id, text); rows without a doc_id or a text are ignored.

        Rows that share a doc_id are one document. Lines that the index already has of a document
        count once, so inserting a batch again changes nothing. A document whose text has changed
        has to be deleted first.
        """
        rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        lines = rows.mapInArrow(_keys(self.least_chars), "key binary, doc_id bigint").distinct()
        if self.batches:
            lines = lines.join(self.holders(), ["key", "doc_id"], "left_anti")
        self._change(lines.withColumn("change", F.lit(1)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Take the documents of ``doc_ids`` (doc_id) out, as if they had never been inserted."""
        self._change(self.holders().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi").select("key", "doc_id", F.lit(-1).alias("change")))

    def _change(self, changes: DataFrame) -> None:
        before, filters, first = self.counts(), self.filters(), not self.batches
        name = f"{len(self.batches):06d}-{hashlib.sha256(str(self.batches).encode()).hexdigest()[:8]}"
        changes.write.mode("overwrite").parquet(f"{self.path}/holders/{name}")
        changes = self.spark.read.schema("key binary, doc_id bigint, change int").parquet(f"{self.path}/holders/{name}")
        self.batches = [*self.batches, name]
        if first:
            after = changes.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        else:  # only lines that the change touches are counted again
            touched = self.holders().join(changes.select("key").distinct(), "key", "left_semi")
            after = before.join(changes.select("key").distinct(), "key", "left_anti").unionByName(
                touched.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")))
        after.write.mode("overwrite").parquet(f"{self.path}/counts/{name}")

        often = F.col("documents") >= self.least_documents
        old, new = before.where(often).select("key", F.lit(1).alias("was")), self.counts().where(often).select("key", F.lit(1).alias("is"))
        turned = old.join(new, "key", "full").where("was IS NULL OR is IS NULL").select(F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard"), "key", F.col("is").isNotNull().alias("enters"))
        filters.groupBy("shard").cogroup(turned.groupBy("shard")).applyInPandas(_turn, "shard int, filter binary").write.mode("overwrite").parquet(f"{self.path}/filters/{name}")
        self.spark.createDataFrame([(self.batches,)], "batches array<string>").write.mode("append").parquet(f"{self.path}/commits")

    def repeated(self) -> DataFrame:
        """(doc_id, keys): lines that each document has to lose; the largest doc_id keeps its own."""
        sizes = self.filters().select("shard", F.length("filter").alias("size")).orderBy("shard").collect()
        parts, size = [[]], 0
        for row in sizes:
            if parts[-1] and size + row["size"] > FILTER_BYTES:
                parts.append([])
                size = 0
            parts[-1].append(row["shard"])
            size += row["size"]
        holders = reduce(DataFrame.unionByName, map(self._likely_repeated, parts))
        often = self.counts().where(F.col("documents") >= self.least_documents)
        return holders.join(often, "key").where("doc_id < last_doc").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))


    def _likely_repeated(self, shards: list[int]) -> DataFrame:
        """Lines of some shards that their filters don't clear."""
        sent = self.spark.sparkContext.broadcast([bytes(r["filter"]) for r in self.filters().where(F.col("shard").isin(shards)).collect()])
        lines = self.holders().where(F.pmod(F.xxhash64("key"), F.lit(self.shards)).isin(shards))
        return lines.mapInArrow(_likely(sent), "key binary, doc_id bigint")


def _turn(filters: pd.DataFrame, turned: pd.DataFrame) -> pd.DataFrame:
    kept = CuckooFilter.from_bytes(filters["filter"].iloc[0]) if len(filters) else CuckooFilter()
    if len(turned):
        kept.delete(_hashes(turned.loc[~turned["enters"], "key"]))
        kept.insert(_hashes(turned.loc[turned["enters"], "key"]))
    return pd.DataFrame({"shard": [(filters if len(filters) else turned)["shard"].iloc[0]], "filter": [kept.to_bytes()]})


def _likely(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [CuckooFilter.from_bytes(data) for data in sent.value]
        for batch in batches:
            hashes, found = _hashes(batch.column("key")), np.zeros(batch.num_rows, bool)
            for one in filters:
                found |= one.contains(hashes)
            yield batch.filter(pa.array(found))
    return run


def _without(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, keys in zip(batch.column("_text"), batch.column("_keys")):
                lines, out = (text.as_py() or b"").split(b"\n"), set(keys.as_py() or ())
                left = [line for line in lines if line_key(line, least) not in out] if out else lines
                texts.append(b"\n".join(left))
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
            names = batch.schema.names[:-2]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())],
                                             names=[*names, "text", "n_lines", "n_dropped"])
    return run


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for each row of ``docs``, repeated lines taken out.

    A line is cut at newlines only; a NULL or empty text is one empty line. The lines that
    stay are joined by newlines, unchanged. Rows without a doc_id lose nothing.
    """
    drops = sent_if_small(stored(index.repeated(), "line-drops"), rows=300_000).select(F.col("doc_id").alias("_doc"), F.col("keys").alias("_keys"))
    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].cast("binary").alias("_text"))
    joined = rows.join(drops, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "_text", "_keys")
    return joined.mapInArrow(_without(index.least_chars), "doc_id bigint, text string, n_lines bigint, n_dropped bigint")
