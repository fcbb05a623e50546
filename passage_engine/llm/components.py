"""Connected components of a graph."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from passage_engine.llm.storage import stored

#: Up to this many links (16 bytes each) are joined up in one task; more are joined in rounds.
ONE_TASK_LINKS = 3_000_000


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) of the links of one task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = top(a), top(b)
            if a != b:
                above[max(a, b)] = min(a, b)
    nodes = list(above)
    for start in range(0, len(nodes), 100_000):
        part = nodes[start:start + 100_000]
        yield pa.RecordBatch.from_pydict({"node": pa.array(part, pa.int64()), "component": pa.array(map(top, part), pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each task first joins up the links that it has, which leaves at most one per node. What is
    left is finished in one task when it fits there, and else in rounds over the whole cluster.
    Links with a NULL end are ignored.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    trees = stored(links.mapInArrow(_joined, "node bigint, component bigint"), "trees")
    if trees.count() <= ONE_TASK_LINKS:
        return stored(trees.selectExpr("node AS a", "component AS b").coalesce(1).mapInArrow(_joined, "node bigint, component bigint"), "components")
    return components_in_rounds(trees.selectExpr("node AS a", "component AS b"))


def components_in_rounds(links: DataFrame) -> DataFrame:
    """As ``connected_components``, by joins and aggregations on node ids only.

    Two rewrites that keep the components alternate: every node's larger neighbours are hung on
    its smallest neighbour, then every node and its smaller neighbours on the smallest of them.
    A round halves the longest chain or better; the loop ends when one changes nothing.
    """
    links = links.distinct()
    loops = links.where("a = b").selectExpr("a AS node", "a AS component")
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v"), "links")
    before = None
    while True:
        both = edges.union(edges.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = stored(both.where("v > u").join(least, "u").selectExpr("v AS u", "m AS v").distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").selectExpr("explode(array(struct(v AS u, m AS v), struct(u, m AS v))) AS e")
        edges = stored(small.select("e.*").where("u > v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    hung = edges.selectExpr("u AS node", "v AS component")
    return hung.union(edges.selectExpr("v AS node", "v AS component")).union(loops).groupBy("node").agg(F.min("component").alias("component"))
