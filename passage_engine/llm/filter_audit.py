"""How quality filters act together: what each one removes in every order, and what only it removes."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, functions as F

from passage_engine.llm.storage import sent_if_small, stored

#: Counters of one row of the sketch; both counters of a text lie in the same row.
ROW_COUNTERS = 32_768
#: Rows of the sketch at most: 4 KB each when sent, so 32 MB in all.
MOST_ROWS = 8_192


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions on a text: A short, B repetitive, C shouting, D holds special characters."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def _places(rows: int) -> list[Column]:
    """Row and two counters of the sketch for a 64-bit hash."""
    return [F.expr(f"pmod(shiftright(hash, 30), {rows})").alias("row"), F.expr(f"array(hash & {ROW_COUNTERS - 1}, shiftright(hash, 15) & {ROW_COUNTERS - 1})").alias("counters")]


def repeat_sketch(hashes: DataFrame, per_text: int = 16, most_rows: int = MOST_ROWS) -> tuple[DataFrame, int]:
    """A counting Bloom filter of ``hashes`` (hash), as (row, bits) and its number of rows.

    Every task counts its own texts and the counts are added up. A bit is set where a counter
    stands at two or more; a text with an unset bit occurs once. The sketch has ``per_text``
    counters for each text up to ``most_rows`` rows. With more texts it clears fewer of them,
    which costs time and changes no result.
    """
    rows = max(1, min(most_rows, -(-hashes.count() * per_text // ROW_COUNTERS)))
    counts = hashes.select(*_places(rows)).select("row", F.explode("counters").alias("counter")).groupBy("row", "counter").count()
    words = counts.where("count > 1").groupBy("row", F.expr("CAST(shiftright(counter, 6) AS INT)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(counter & 63 AS INT)))").alias("bits"))
    filled = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    sketch = words.groupBy("row").agg(filled.alias("filled")).select(
        "row", F.expr(f"transform(sequence(0, {ROW_COUNTERS // 64 - 1}), w -> coalesce(filled[w], 0L))").alias("bits"))
    return stored(sketch, "repeat-sketch"), rows


def _possible_repeats(hashed: DataFrame, sketch: DataFrame, rows: int) -> DataFrame:
    """``hashed`` with ``possible``: false for texts that the sketch proves to occur once."""
    placed = hashed.select("*", *_places(rows)).join(F.broadcast(sketch), "row", "left")
    twice = F.expr("forall(counters, c -> (shiftrightunsigned(bits[CAST(shiftright(c, 6) AS INT)], CAST(c & 63 AS INT)) & 1L) = 1L)")
    return placed.withColumn("possible", F.coalesce(twice, F.lit(False))).drop("row", "counters", "bits")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) for every row of ``docs`` (doc_id, text, lang).

    ``failed`` holds the letters of the filters that the text fails, in alphabetical order. E
    fails when a smaller doc_id has the identical text. NULL texts are empty texts, and a NULL
    lang is the part ''. A row without a doc_id never fails E and makes no other row fail it.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    letters = [F.when(fails, letter).otherwise("") for letter, fails in text_failures(text).items()]
    marks = docs.select(docs["doc_id"], F.coalesce(docs["lang"], F.lit("")).alias("part"), F.concat(*letters).alias("failed"), F.xxhash64(text).alias("hash"))
    marks = stored(marks, "filter-marks")
    sketch, rows = repeat_sketch(marks)
    texts = _possible_repeats(docs.select(docs["doc_id"], text.alias("text"), F.xxhash64(text).alias("hash")), sketch, rows)
    first = texts.where("possible").groupBy("text").agg(F.min("doc_id").alias("first"), F.first("hash").alias("first_hash")).drop("text")
    first = sent_if_small(stored(first.where("first IS NOT NULL").distinct(), "first-texts"))
    marks = _possible_repeats(marks, sketch, rows)
    joined = marks.join(first, (marks["doc_id"] == first["first"]) & (marks["hash"] == first["first_hash"]), "left")
    repeated = F.expr("possible AND doc_id IS NOT NULL AND first IS NULL")
    return joined.select("doc_id", "part", F.concat("failed", F.when(repeated, "E").otherwise("")).alias("failed"))


def filter_interactions(failed: DataFrame, labels: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``failed`` has (doc_id, part, failed); ``labels`` (doc_id, quality, toxic) may lack
    documents, and of several labels the largest counts. Returns part, filter_order, step and
    document counts: kept after the step, removed by it, redundant (failing its filter but gone
    before), unique_fails (failing no other filter), good_lost and toxic_lost (removed by it
    though of quality 1, or toxic), shapley (removed by its filter, over all orders). Documents
    are counted once per set of failed filters; the orders only add these counts up.
    """
    labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = failed.join(labels, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.expr("quality = 1")).alias("good"), F.count_if(F.expr("toxic = 1")).alias("toxic"))
    orders = ["".join(order) for order in permutations(filters)]
    steps = counts.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ",")))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    fails = F.expr("contains(failed, substr(filter_order, step, 1))")
    reached = F.expr("translate(failed, substr(filter_order, 1, step - 1), '') = failed")

    def total(column: str | Column, condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column) if isinstance(column, str) else column).otherwise(0)).cast("bigint").alias(name)

    return steps.groupBy("part", "filter_order", "step").agg(
        total("n", reached & ~fails, "kept"), total("n", reached & fails, "removed"), total("n", ~reached & fails, "redundant"),
        total("n", fails & (F.length("failed") == 1), "unique_fails"), total("good", reached & fails, "good_lost"),
        total("toxic", reached & fails, "toxic_lost"), total(F.expr(f"n * ({len(orders)} div length(failed))"), fails, "shapley"))
