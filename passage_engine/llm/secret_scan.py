"""Secrets in text: known forms by pattern, unknown ones by character Markov models.

Everything is a column expression, so the scan runs inside Spark's own operators.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from passage_engine.llm.storage import stored

#: kind: pattern, the group that must be long enough (0: the whole match), its least length, and
#: a quick pattern that occurs in every text with such a match
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12,
               r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18, r"AKIA[A-Z0-9]{14}"),
    "hex": (r"[0-9a-f]{16,}", 0, 16, r"[0-9a-f]{16}"),
}
#: Strings that the Markov models judge: 12 or more letters, digits and signs.
CANDIDATE = r"[A-Za-z0-9+/_=-]{12,}"
#: Shorter strings than this need a higher mean ratio, so that their sum is as high.
FULL_LENGTH = 16
#: Characters that the models know; others count as one more.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STATES = len(LETTERS) + 1
#: How programmers write identifiers of several words: the form of each word, and the sign between them.
IDENTIFIERS = [(F.initcap, ""), (F.upper, "_"), (F.lower, "_"), (F.lower, "-")]
#: Ids of things, which are public though they look random.
UUID = r"^[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}$"
_NO_MATCH = "CAST(array() AS array<struct<start:int,end:int,value:string>>)"


def find_all(text: Column, pattern: str, group: int = 0, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Every leftmost, non-overlapping match: array of (start, end, value), in code points.

    ``value`` is the given group; matches whose value is not ``wanted`` are left out. The text is cut into pieces that each end with a match;
    adding up their lengths gives the positions.
    """
    pieces = rf"(?s)(.*?)(?:({pattern})|\z)"
    cut = F.arrays_zip(*(F.regexp_extract_all(text, F.lit(pieces), F.lit(k)).alias(n) for k, n in ((1, "gap"), (2, "hit"), (2 + group, "value"))))
    none = F.expr("CAST(struct(0 AS at, array() AS found) AS struct<at:int,found:array<struct<start:int,end:int,value:string>>>)")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        hit = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("at"), F.when((start < end) & wanted(piece["value"]), F.concat(state["found"], hit)).otherwise(state["found"]).alias("found"))

    return F.aggregate(cut, none, step)["found"]


#: A space between a letter or digit and another one lies in no secret, so a text can be cut there.
#: Spans are compared with each other within a part only, so the time grows with the length of a text.
_PARTS = r"(?s).{4096}(?:.*?(?<=[A-Za-z0-9])\x20(?=[A-Za-z0-9])|.*)|.+"


def parts_of(text: Column) -> Column:
    """``text`` in parts of some 4,000 characters; put together they are the text again."""
    return F.regexp_extract_all(text, F.lit(_PARTS), F.lit(0))


def known_secrets(text: Column, kind: str) -> Column:
    """Matches of one kind of ``KINDS`` that are long enough."""
    pattern, group, least, quick = KINDS[kind]
    found = F.filter(find_all(text, pattern, group), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(quick), found).otherwise(F.expr(_NO_MATCH))


def _states(value: Column) -> Column:
    """Number of each character in ``LETTERS``, from 1; 0 for others."""
    return F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(LETTERS), c)))


def train_secret_model(docs: DataFrame, documents: int = 2_000) -> list[float]:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary words.

    ``docs`` has a text. The values of known secrets are the labelled random strings, taken from
    about 20 * ``documents`` documents; ordinary are all words of four or more letters, digits and
    signs in about ``documents`` documents without secrets, and identifiers made of every two words
    that follow each other there. A hash of the text chooses the documents.
    Pairs never seen weigh by smoothing.
    """
    total = max(1, docs.count())
    rows = docs.where("text IS NOT NULL").select("text", F.pmod(F.xxhash64("text"), F.lit(1_000_000)).alias("place"))
    secrets = F.flatten(F.array(*(F.transform(known_secrets(F.col("text"), k), lambda s: s["value"]) for k in KINDS)))
    quick = "|".join(kind[3] for kind in KINDS.values())
    found = rows.where(F.col("place") < int(2e7 * documents / total)).where(F.col("text").rlike(quick))
    found = found.select(F.explode(parts_of(F.col("text"))).alias("text")).select(F.explode(secrets).alias("value"))
    plain = rows.where(F.col("place") < int(1e6 * documents / total)).where(~F.col("text").rlike(quick))
    plain = plain.select("text", F.regexp_extract_all("text", F.lit(r"[A-Za-z]{3,}"), F.lit(0)).alias("words"))
    pairs = plain.where("size(words) > 1").select(F.explode(F.expr("transform(sequence(0, size(words) - 2), i -> slice(words, i + 1, 2))")).alias("pair"))
    names = pairs.select(F.explode(F.array(*(F.array_join(F.transform("pair", form), sign) for form, sign in IDENTIFIERS))).alias("value"))
    plain = plain.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value")).union(names)
    words = found.select(F.lit(1).alias("random"), "value").union(plain.select(F.lit(0), "value"))
    words = words.groupBy("random", "value").agg(F.least(F.count("*"), F.lit(1000)).alias("n"))
    states = words.select("random", "n", _states(F.col("value")).alias("s"))
    pairs = states.select("random", "n", F.explode(F.expr("transform(sequence(1, greatest(1, size(s) - 1)), i -> s[i - 1] * 1000 + coalesce(get(s, i), 0))")).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect()}  # at most 2 * states ** 2
    rates = []
    for kind in (1, 0):
        sums = [sum(counts.get((kind, a * 1000 + b), 0) for b in range(_STATES)) for a in range(_STATES)]
        rates.append([math.log((counts.get((kind, a * 1000 + b), 0) + 0.5) / (sums[a] + 0.5 * _STATES)) for a in range(_STATES) for b in range(_STATES)])
    return [random - plain for random, plain in zip(*rates)]


def _randomness(value: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio over the pairs of characters of ``value``."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
    total = F.aggregate(_states(value), start, lambda a, s: F.struct(
        s.alias("last"), F.when(a["last"] < 0, 0.0).otherwise(a["sum"] + F.get(ratios, a["last"] * _STATES + s)).alias("sum")))
    return total["sum"] / (F.length(value) - 1)


def scan_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 1.0) -> DataFrame:
    """``docs`` with ``secrets``: array of (start, rank, kind, end) ordered by start, then kind.

    Kinds are those of ``KINDS`` and ``random``: a string of 12 or more letters, digits and signs
    with a letter, outside all other kinds, whose characters follow each other as in random
    strings: their mean ratio is ``least_ratio``, or more in strings under ``FULL_LENGTH``. Positions are code points, the end exclusive. NULL is an empty text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def spans(found: Column, kind: str, rank: int) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    def is_random(value: Column) -> Column:
        least = least_ratio * F.greatest(F.lit(1.0), FULL_LENGTH / F.length(value))
        return value.rlike("[A-Za-z]") & ~value.rlike(UUID) & (_randomness(value, table) >= least)

    def in_part(part: Column) -> Column:
        known = F.concat(*(spans(known_secrets(part, kind), kind, k) for k, kind in enumerate(KINDS)))
        free = spans(find_all(part, CANDIDATE, wanted=is_random), "random", len(KINDS))
        both = F.transform(F.array(known), lambda known: F.concat(  # one variable, so that the known ones are found once
            known, F.filter(free, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))
        return F.get(both, F.lit(0))

    def add(state: Column, part: Column) -> Column:
        moved = F.transform(in_part(part), lambda s: F.struct((s["start"] + state["at"]).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end")))
        return F.struct((state["at"] + F.length(part)).alias("at"), F.concat(state["found"], moved).alias("found"))

    none = "array<struct<start:int,rank:int,kind:string,end:int>>"
    start = F.expr(f"CAST(struct(0 AS at, array() AS found) AS struct<at:int,found:{none}>)")
    quick = text.rlike("|".join([*(kind[3] for kind in KINDS.values()), CANDIDATE]))
    found = F.array_sort(F.aggregate(parts_of(text), start, add)["found"])
    return docs.withColumn("secrets", F.when(quick, found).otherwise(F.expr(f"CAST(array() AS {none})")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
