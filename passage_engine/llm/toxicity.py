"""Toxicity scores from weak supervision.

Labelled documents yield voters: lexicons (whole words) and patterns (word beginnings) that
mark toxic text. A generative label model then estimates from the votes alone how often each
voter fires on toxic and on clean text and which voters repeat each other, and gives each
sample document a probability. A linear classifier is fitted to these probabilities and scores
every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from passage_engine.llm.storage import stored
from passage_engine.llm.words import WordIds, bare_word, shingle_set

#: Lengths of the word beginnings that can become patterns, and how many different words of a
#: text have to share one for a pattern to fire.
BEGINNINGS, REPEATS = (4, 5, 6, 7), (1, 2, 3)
#: A term becomes part of a voter when at least this share of the documents that hold it is toxic:
#: the lower end of a 95 % interval, as if there were as many clean as toxic documents.
LEAST_PRECISION = 0.75
#: Fewer toxic documents than this are never enough evidence for ``LEAST_PRECISION``.
LEAST_DOCUMENTS = 12


def _beginnings(word: str) -> list[str]:
    return [word[:n] + "*" for n in BEGINNINGS if len(word) > n]


def _terms(text: bytes) -> set[str]:
    """Words of four or more letters, and beginnings with the number of words that share them."""
    words = {bare_word(word).decode() for word in set(text.split())}
    shared = Counter(b for word in words for b in _beginnings(word))
    return {w for w in words if len(w) >= BEGINNINGS[0]} | {f"{b}{m}" for b, n in shared.items() for m in REPEATS if n >= m}


class Voters(dict):
    """Maps a raw word to what it can make fire: the word, its lexicon voters, its beginnings."""

    def __init__(self, number_of: dict[str, int], limit: int = 120_000):
        super().__init__()
        self.number_of, self.limit = number_of, limit
        self.count = 1 + max(number_of.values(), default=-1)
        self.known = {term[:-1] for term in number_of if term[-2:-1] == "*"}

    def __missing__(self, raw: bytes) -> tuple | None:
        if len(self) >= self.limit:
            self.clear()
        word = bare_word(raw).decode()
        beginnings = [b for b in _beginnings(word) if b in self.known]
        self[raw] = found = (word, self.number_of.get(word), beginnings) if beginnings or word in self.number_of else None
        return found

    def features(self, texts: Iterable[bytes]) -> np.ndarray:
        """One row per text: 0 or 1 for each voter, then the logarithm of one plus those that fire."""
        rows = []
        for text in texts:
            row = np.zeros(self.count + 1, np.float32)
            hits = {hit[0]: hit for hit in map(self.__getitem__, set(text.split())) if hit}
            fired = {number for _, number, _ in hits.values() if number is not None}
            shared = Counter(b for _, _, beginnings in hits.values() for b in beginnings)
            fired |= {self.number_of[t] for b, n in shared.items() for m in REPEATS if n >= m and (t := f"{b}{m}") in self.number_of}
            row[list(fired)] = 1
            row[-1] = np.log1p(len(fired))
            rows.append(row)
        return np.array(rows, np.float32).reshape(len(rows), self.count + 1)


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of being toxic for each row of 0/1 votes, without any label.

    Expectation maximisation: how often each voter fires on either class follows from the current
    probabilities, and these from the rates. A silent voter says nothing, as it may not know the
    language; that all of them are silent counts as one vote more. Voters that still move
    together within a class repeat each other, and share one voter's evidence.
    """
    silent = ~votes.any(axis=1)
    p = np.where(silent, prior / 10, 0.9)
    for _ in range(rounds):
        toxic = np.clip((p @ votes + 0.5) / (p.sum() + 1), 1e-4, 1)
        clean = np.clip(((1 - p) @ votes + 0.05) / ((1 - p).sum() + 1), 1e-5, 1)
        clean = np.minimum(clean, toxic * (1 - LEAST_PRECISION) / LEAST_PRECISION)  # what each voter was chosen for
        rest = votes - np.outer(p, toxic) - np.outer(1 - p, clean)
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-6
        together = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        repeats = np.maximum(1, np.where(together > 0.3, together, 0).sum(axis=0))
        quiet = np.log((p @ silent + 0.05) / (p.sum() + 1) / (((1 - p) @ silent + 0.5) / ((1 - p).sum() + 1)))
        score = np.log(prior / (1 - prior)) + votes @ (np.log(toxic / clean) / repeats) + silent * quiet
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return p


def fit_linear(features: np.ndarray, targets: np.ndarray, ridge: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft targets, the constant last; Newton steps."""
    x = np.concatenate([features, np.ones((len(features), 1))], axis=1).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - targets) / len(x) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    return w


@dataclass
class ToxicityModel:
    number_of: dict[str, int]
    weights: np.ndarray

    def scores(self, voters: Voters, texts: Iterable[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(voters.features(texts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def _with_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds three least word n-grams, of which near copies nearly always share one."""
    ids = WordIds(bare_word)
    for batch in batches:
        grams = [shingle_set(ids.of(text.as_py().split()), 5) for text in batch.column("text")]
        least = [[int((g * np.uint64(odd)).min().astype(np.int64)) if len(g) else 0 for g in grams] for odd in (1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)]
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("toxic").cast(pa.int32()), *(pa.array(v, pa.int64()) for v in least)],
                                         names=["text", "toxic", "a", "b", "c"])


def _term_counts(wanted: set[str] | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                terms = _terms(text.as_py())
                counts.update(terms if wanted is None else terms & wanted)
        yield pa.RecordBatch.from_pydict({"term": pa.array(counts.keys(), pa.string()), "documents": pa.array(counts.values(), pa.int64())})
    return run


def _voters(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, most: int) -> dict[str, int]:
    """Terms with enough evidence, numbered by voter: words and beginnings of one stem apart.

    With more than ``most`` voters, the rarer ones share the last tenth of the numbers, each with
    others of like precision and frequency.
    """
    chosen = []
    for term, hits in toxic.items():
        misses = clean.get(term, 0) * n_toxic / max(1, n_clean)
        n, share, z = hits + misses, hits / (hits + misses), 2.0
        low = (share + z * z / (2 * n) - z * np.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        if low >= LEAST_PRECISION:
            chosen.append((-hits, term, low))
    voters: dict[str, tuple[float, int]] = {}
    voter_of: dict[str, str] = {}
    patterns = {term[:-1] for _, term, _ in chosen if term[-2:-1] == "*"}
    for hits, term, low in sorted(chosen):
        stem = next((b for b in _beginnings(term) if b in patterns), term)
        voter = (term[-1] if term[-2:-1] == "*" else "lexicon") + " " + stem
        voters.setdefault(voter, (round(low, 1), hits))
        voter_of[term] = voter
    shared = max(1, most // 10) if len(voters) > most else 0
    own = list(voters)[:most - shared] if shared else list(voters)
    numbers = {voter: k for k, voter in enumerate(own)}
    rest = sorted(voters.keys() - numbers.keys(), key=lambda voter: (voters[voter], voter))
    numbers |= {voter: len(own) + k * shared // len(rest) for k, voter in enumerate(rest)}
    return {term: numbers[voter] for term, voter in voter_of.items()}


def train_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 6_000, most_voters: int = 200) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) covers.

    The sample is about ``documents`` documents of each class, chosen by a hash of their doc_id.
    Labels that are NULL are not used. Without any toxic document every score is low.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL")
    sizes = {int(r["toxic"]): r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, int(1e6 * min(1, documents / sizes.get(1, 1)))).otherwise(int(1e6 * min(1, documents / sizes.get(0, 1))))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("doc_id", "toxic")  # at most about 2 * documents small rows
    sample = docs.where("text IS NOT NULL").join(F.broadcast(picked), "doc_id").select(F.col("text").cast("binary").alias("text"), "toxic")
    # copies of one text would make its rare words look like evidence
    sample = sample.mapInArrow(_with_signatures, "text binary, toxic int, a bigint, b bigint, c bigint")
    sample = stored(sample.dropDuplicates(["a"]).dropDuplicates(["b"]).dropDuplicates(["c"]).select("text", "toxic"), "toxicity-sample")

    def count(toxic: int, wanted: set[str] | None, least: int) -> dict[str, int]:
        rows = sample.where(F.col("toxic") == toxic).select("text").mapInArrow(_term_counts(wanted), "term string, documents bigint")
        rows = rows.groupBy("term").agg(F.sum("documents").alias("n")).where(F.col("n") >= least)
        return {r["term"]: r["n"] for r in rows.collect()}

    found = {int(r["toxic"]): r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic = count(1, None, LEAST_DOCUMENTS)
    number_of = _voters(toxic, count(0, set(toxic), 1), found.get(1, 0), found.get(0, 0), most_voters)
    parts = sample.select("text").mapInArrow(_feature_rows(number_of), "features binary").collect()
    width = Voters(number_of).count + 1
    features = np.concatenate([np.frombuffer(r[0], np.float32) for r in parts] or [np.zeros(0, np.float32)]).reshape(-1, width)
    if not number_of:
        return ToxicityModel({}, np.array([0.0, -5.0]))
    prior = min(0.5, max(0.001, found.get(1, 0) / max(1, len(features))))
    return ToxicityModel(number_of, fit_linear(features, label_model(features[:, :-1], prior)))


def _feature_rows(number_of: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(number_of)
        for batch in batches:
            rows = voters.features(text.as_py() for text in batch.column("text"))
            yield pa.RecordBatch.from_pydict({"features": pa.array([rows.tobytes()], pa.binary())})
    return run


def _scorer(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(model.number_of)
        for batch in batches:
            scores = model.scores(voters, (text.as_py() or b"" for text in batch.column("_text")))
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(scores, pa.float64())], names=[*names, "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns of ``keep`` and ``score`` (0 to 1) of the whole text; NULL is an empty text."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, docs[text].cast("binary").alias("_text")).mapInArrow(_scorer(model), f"{fields}, score double")
