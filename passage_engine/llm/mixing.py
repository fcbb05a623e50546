"""Mixing sources to target weights over a domain > language > source tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from passage_engine.llm.storage import sent_if_small, stored

LEVELS = ("domain", "lang", "source")
#: Documents that share one sort task when a leaf is put in order.
BUCKET_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Words between white space (space, 0x09-0x0D); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def tree_budgets(leaves: DataFrame, budget: float, weights: dict[str, dict[str | tuple[str, ...], float]], levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Share ``budget`` over the tree; adds ``granted`` to ``leaves`` (levels, tokens, supply).

    Every level divides its parent's budget by weight. A node cannot take more than the supply
    of its leaves; what it leaves is shared by its siblings, again by weight, and only when all
    of them are full does the parent pass the rest to its own siblings. A level without
    ``weights`` is weighed by tokens; in one with weights, a value that is not listed weighs as the
    least one. A weight may be given for a path: in ``{"lang": {"en": 1, ("notes", "en"): 9}}`` it
    is 9 under the domain ``notes`` and 1 elsewhere.
    """
    done: tuple[str, ...] = ()
    granted = leaves.withColumn("granted", F.lit(float(budget)))
    for level in levels:
        node = (*done, level)
        nodes = granted.groupBy(*node).agg(F.sum("supply").alias("_supply"), F.sum("tokens").alias("_weight"), F.first("granted").alias("_budget"))
        if level in weights:
            weight = F.lit(float(min(weights[level].values())))
            paths = {value if isinstance(value, tuple) else (value,): share for value, share in weights[level].items()}
            for path in sorted(paths, key=len):  # the longest path that fits counts
                same = _all([F.col(c) == value for c, value in zip(node[-len(path):], path)])
                weight = F.when(same, float(paths[path])).otherwise(weight)
            nodes = nodes.withColumn("_weight", weight)
        nodes = nodes.where("_weight > 0")
        # In order of supply per weight, the nodes before the water line are full. The line is the
        # highest of: what the nodes before one leave, per weight of it and those after it.
        siblings = Window.partitionBy(*done) if done else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("_supply") / F.col("_weight"), level)
        before = F.sum("_supply").over(order.rowsBetween(Window.unboundedPreceding, -1))
        line = (F.col("_budget") - F.coalesce(before, F.lit(0.0))) / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_line", line).withColumn("_line", F.max("_line").over(siblings))
        nodes = nodes.select(*[F.col(c).alias("_" + c) for c in node], F.least("_supply", F.col("_weight") * F.col("_line")).alias("_granted"))
        same = [granted[c].eqNullSafe(nodes["_" + c]) for c in node]
        joined = granted.join(nodes, _all(same))
        granted = joined.select(*[granted[c] for c in leaves.columns], F.col("_granted").alias("granted"))
        done = node
    return granted


def _all(conditions: list[Column]) -> Column:
    whole = conditions[0]
    for condition in conditions[1:]:
        whole = whole & condition
    return whole


def mix_documents(
    docs: DataFrame, weights: dict[str, dict[str | tuple[str, ...], float]], budget_share: float = 1.0, max_epochs: int = 4, seed: int = 17
) -> DataFrame:
    """(doc_id, domain, lang, source, tokens, copies): how often each document is used.

    ``docs`` has doc_id, text and the three levels. The budget is ``budget_share`` times the
    tokens of all documents. Each source passes over its documents in epochs, each in an own
    seeded order, at most ``max_epochs`` times; the last epoch ends with the document of which half
    still fits the budget. NULL levels are values of their own. Texts without words cost
    nothing and come along with any source that is used. Documents left out are not returned.
    """
    rows = stored(docs.select("doc_id", *LEVELS, word_count(docs["text"]).alias("tokens")), "mix-tokens")
    leaves = stored(rows.groupBy(*LEVELS).agg(F.sum("tokens").cast("double").alias("tokens"), F.count("*").alias("documents")), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    budgets = tree_budgets(leaves.withColumn("supply", F.col("tokens") * max_epochs), total * budget_share, weights)
    budgets = stored(budgets.where("tokens > 0 AND granted > 0").select(
        *[F.col(c).alias("_" + c) for c in LEVELS], F.floor(F.col("granted") / F.col("tokens") + 1e-9).cast("int").alias("full"),
        F.expr("greatest(0.0D, granted - floor(granted / tokens + 1e-9) * tokens)").alias("rest"),
        F.ceil(F.col("documents") / BUCKET_ROWS).alias("buckets"), F.xxhash64(*LEVELS).alias("leaf")), "mix-budgets")

    # prefix sums in two steps: over the buckets of a source, then inside each bucket
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full", "doc_id"), 1) / F.lit(2.0 ** 63)
    placed = rows.join(budgets, _all([rows[c].eqNullSafe(budgets["_" + c]) for c in LEVELS])).withColumn("place", place)
    placed = placed.withColumn("bucket", F.floor(F.col("place") * F.col("buckets"))).drop(*["_" + c for c in LEVELS])
    sums = placed.groupBy("leaf", "bucket").agg(F.sum("tokens").alias("inside"))
    sums = sums.withColumn("before", F.sum("inside").over(Window.partitionBy("leaf").orderBy("bucket")) - F.col("inside")).drop("inside")
    upto = F.sum("tokens").over(Window.partitionBy("leaf", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    taken = placed.withColumn("upto", upto).join(sums, ["leaf", "bucket"])
    copies = F.least(F.lit(max_epochs), F.col("full") + (F.col("before") + F.col("upto") - F.col("tokens") / 2 <= F.col("rest")).cast("int"))
    return taken.select("doc_id", *LEVELS, "tokens", copies.alias("copies")).where("copies > 0")


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Each row of ``docs`` as many times as ``mix`` says, numbered by ``epoch``; rows that share a doc_id alike."""
    uses = sent_if_small(stored(mix.groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies")), "mix"))
    kept = [docs[c] for c in docs.columns if c != "epoch"]
    return docs.join(uses, docs["doc_id"].eqNullSafe(uses["_doc"])).select(*kept, F.explode(F.sequence(F.lit(1), uses["_copies"])).alias("epoch"))
