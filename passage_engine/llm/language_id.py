"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of one word at a time in both directions and gives every
byte position a probability for each language. A document's probabilities are the mean over
all of its positions. As a word's positions depend on that word alone, each task runs the
network once per distinct word and weighs the result by the word's occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from passage_engine.llm.storage import free_memory, stored

#: Bytes of a word that the network reads at once; a longer word is read in pieces.
PIECE = 24
#: Turns all ASCII bytes but a-z into spaces.
_LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters and other characters beyond ASCII, in lower case."""
    return text.decode("utf-8", "replace").lower().encode().translate(_LETTERS).split()


def pieces_of(word: bytes) -> list[bytes]:
    return [word[at:at + PIECE] for at in range(0, len(word), PIECE)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteTagger:
    """The network: one gated recurrent layer per direction, a softmax over their joint states."""

    def __init__(self, languages: list[str], hidden: int = 12, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": rng.normal(0, 0.2, (2 * hidden, len(languages))), "bias": np.zeros(len(languages))}
        for way in "fb":
            self.weights |= {way + "in": rng.normal(0, 0.3, (256, 3 * hidden)), way + "state": rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, way: str, data: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
        """States (steps, rows, hidden) of one direction; ``keep`` collects what training needs."""
        h, w, steps = self.hidden, self.weights, range(len(data))
        state, states = np.zeros((data.shape[1], h), np.float32), np.zeros((*data.shape, h), np.float32)
        for t in steps if way == "f" else reversed(steps):
            x, u = w[way + "in"][data[t]], state @ w[way + "state"]
            gates = _sigmoid(x[:, :2 * h] + u[:, :2 * h])
            update, reset = gates[:, :h] * there[t][:, None], gates[:, h:]
            new = np.tanh(x[:, 2 * h:] + reset * u[:, 2 * h:])
            if keep is not None:
                keep.append((t, state, update, gates[:, :h], reset, new, u[:, 2 * h:]))
            state = states[t] = state + update * (new - state)
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        return scores / scores.sum(-1, keepdims=True)

    def train_step(self, words: list[bytes], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all positions and its gradients, by backpropagation through time."""
        data, there = _padded(words)
        kept: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate([self._read(way, data, there, kept[way]) for way in "fb"], axis=-1)
        p, n, h = self._probabilities(states), there.sum(), self.hidden
        rows = np.arange(len(labels))
        loss = -(np.log(p[:, rows, labels] + 1e-9) * there).sum() / n
        p[:, rows, labels] -= 1
        p *= there[..., None] / n
        grads = {"out": np.einsum("tnh,tnc->hc", states, p), "bias": p.sum((0, 1))}
        back = p @ self.weights["out"].T
        for way, own in (("f", back[..., :h]), ("b", back[..., h:])):
            into, over = np.zeros_like(self.weights[way + "in"]), np.zeros_like(self.weights[way + "state"])
            d, inputs = np.zeros((data.shape[1], h), np.float32), np.zeros((*data.shape, 3 * h), np.float32)
            for t, before, update, gate, reset, new, u in reversed(kept[way]):
                d = d + own[t]
                d_new = d * update * (1 - new ** 2)
                d_update = d * (new - before) * there[t][:, None] * gate * (1 - gate)
                d_reset = d_new * u * reset * (1 - reset)
                inputs[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                over += before.T @ d_u
                d = d * (1 - update) + d_u @ self.weights[way + "state"].T
            order = np.argsort(data, axis=None, kind="stable")  # sum the inputs' gradients by byte
            seen, starts = np.unique(data.reshape(-1)[order], return_index=True)
            into[seen] = np.add.reduceat(inputs.reshape(-1, 3 * h)[order], starts)
            grads |= {way + "in": into, way + "state": over}
        return float(loss), grads

    def fit(self, words: list[bytes], labels: np.ndarray, steps: int = 400, rows: int = 128, rate: float = 0.02) -> ByteTagger:
        """Adam over random batches; the rate falls to zero along a cosine."""
        rng = np.random.default_rng(5)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(words), rows)
            _, grads = self.train_step([words[k] for k in pick], labels[pick])
            pace = rate * (1 + np.cos(np.pi * step / steps)) / 2
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self

    def sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the sum of its positions' probabilities; the last column counts positions."""
        pieces = [(k, piece) for k, word in enumerate(words) for piece in pieces_of(word)]
        pieces.sort(key=lambda p: len(p[1]))
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        for start in range(0, len(pieces), 2048):
            part = pieces[start:start + 2048]
            data, there = _padded([piece for _, piece in part])
            p = self._probabilities(np.concatenate([self._read(way, data, there, None) for way in "fb"], axis=-1))
            total = np.einsum("tnc,tn->nc", p, there)
            np.add.at(out, [k for k, _ in part], np.concatenate([total, there.sum(0)[:, None]], axis=1))
        return out


def _padded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(steps, rows) of bytes, a space at either end of each word, and 1 where a word has a byte."""
    longest = max(map(len, words)) + 2
    data = np.frombuffer(b"".join((b" " + w + b" ").ljust(longest, b"\0") for w in words), np.uint8).reshape(-1, longest).T
    return data, (data != 0).astype(np.float32)


def train_tagger(docs: DataFrame, documents_per_language: int = 300, words_per_language: int = 15_000) -> ByteTagger:
    """Fit a network on ``docs`` (text, lang): rows without a language are not used.

    The sample is about ``documents_per_language`` whole documents of each language, chosen by
    a hash of their text, and at most ``words_per_language`` of their distinct words. When no row
    has a language and a letter, the network calls every text ``und``.
    """
    untaught = ByteTagger(["und"])
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return untaught
    share = F.lit(0)
    for lang, count in sizes.items():
        share = F.when(F.col("lang") == lang, min(1000, -(-1000 * documents_per_language // count))).otherwise(share)
    sample = docs.where(F.pmod(F.xxhash64(F.substring("text", 1, 200), F.length("text")), F.lit(1000)) < share)
    plain = F.split(F.lower(F.regexp_replace("text", r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", " ")), " ")
    found = stored(sample.select("lang", F.explode(plain).alias("word")).where("word <> ''").groupBy("lang", "word").count(), "words")
    words, labels, languages = [], [], sorted(sizes)
    for k, lang in enumerate(languages):
        # frequent words first: they carry most positions of a text
        for row in found.where(F.col("lang") == lang).orderBy(F.desc("count"), F.xxhash64("word")).limit(words_per_language).collect():
            copies = int(np.ceil(np.sqrt(row["count"])))
            pieces = pieces_of(row["word"].encode()) * copies
            words += pieces
            labels += [k] * len(pieces)
    if not words:
        return untaught
    # every language weighs the same
    labels = np.array(labels)
    least = np.bincount(labels, minlength=len(languages)).max()
    order = np.concatenate([np.resize(np.flatnonzero(labels == k), least) for k in set(labels.tolist())])
    return ByteTagger(languages).fit([words[k] for k in order], labels[order])


#: Allowance for the certainty of a text, divided by the square root of its number of words.
SHORT_TEXT = 0.5


class _Reader:
    """Predicts texts one after the other and remembers the words that it has read."""

    def __init__(self, model: ByteTagger, remembered: int = 150_000):
        self.model, self.remembered = model, remembered
        self.known: dict[bytes, int] = {}
        self.table = np.zeros((0, len(model.languages) + 2), np.float32)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[float]]:
        """Language, score and certainty of each text.

        The certainty is the mean probability of each word's own best language, so a text that mixes
        known languages has a high one and a text in another language a low one. As it varies more
        in short texts, they get an allowance.
        """
        names, scores, certain, part, size = [], [], [], [], 0
        for k, text in enumerate(texts.cast(pa.binary())):
            text = text.as_py() or b""
            part.append((words_of(text), any(map(str.isalpha, text.decode("utf-8", "replace")))))
            size += len(text)
            if size < 2_000_000 and k + 1 < len(texts):
                continue
            if len(self.known) > self.remembered:
                self.known, self.table = {}, self.table[:0]
            new = list(set().union(*(words for words, _ in part)) - self.known.keys())
            if new:
                self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
                sums = self.model.sums(new)
                self.table = np.concatenate([self.table, np.column_stack([sums[:, :-1].max(1), sums])])
            for words, letters in part:
                total = self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0, dtype=np.float64)
                best, known = int(total[1:-1].argmax()), letters and total[-1] > 0
                names.append(self.model.languages[best] if known else "und")
                scores.append(min(1.0, float(total[1 + best] / total[-1])) if known else 0.0)
                certain.append(float(total[0] / total[-1]) + SHORT_TEXT / len(words) ** 0.5 if known else 0.0)
            part, size = [], 0
        return names, scores, certain


def identify_language(docs: DataFrame, model: ByteTagger, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns of ``keep`` with lang_pred and score (0 to 1) from the whole text.

    A text that is NULL or has no letter is ``und`` with score 0. Ties go to the language that
    is first in the alphabet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            names, scores, _ = reader.predict(batch.column("_text"))
            kept = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*kept, "lang_pred", "score"])
        del reader
        free_memory()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, f"{fields}, lang_pred string, score double")


def least_certainty(docs: DataFrame, model: ByteTagger, lost: float = 0.002) -> float:
    """A certainty that documents in the learned languages reach, measured on all labelled ones (text, lang).

    It lies below that of all but a share ``lost`` of them, by half the distance to the median, so
    that unlabelled documents stay too. Certainties are rounded to four decimals, which bounds the
    number of values to count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(reader.predict(batch.column("text"))[2], pa.float64())], names=["certainty"])
        del reader
        free_memory()

    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text")
    found = labelled.mapInArrow(run, "certainty double").where("certainty > 0").select(F.round("certainty", 4).alias("certainty"))
    low, middle = found.agg(F.percentile("certainty", F.lit(lost)), F.percentile("certainty", F.lit(0.5))).first()
    return 0.0 if low is None else low - (middle - low) / 2


def keep_known_languages(docs: DataFrame, model: ByteTagger, least: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in languages of ``model``, unchanged: its certainty is at least ``least``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            names, _, certain = reader.predict(batch.column(text))
            yield batch.filter(pa.array([name != "und" and c >= least for name, c in zip(names, certain)], pa.bool_()))
        del reader
        free_memory()

    return docs.mapInArrow(run, docs.schema)
