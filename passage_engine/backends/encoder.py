"""Text encoders: ``list[str] -> float32 matrix (n x dim)``, one row per text, in order."""

from __future__ import annotations

import hashlib

import numpy as np


class HashingEncoder:
    """Signed feature hashing of whitespace words (Weinberger et al., 2009).

    For each word, h is the first 4 bytes of the MD5 of its UTF-8 bytes read big-endian;
    position ``h mod dim`` gets +1 when h < 2^31 and -1 otherwise, once per occurrence. The
    counts are divided by their L2 norm in double and rounded to float32; a text without
    words gives the zero vector. It is lexical, not semantic. With ``longest_word`` a call fails
    if any of its texts has a longer word, as calls to models with an input limit do.
    """

    def __init__(self, dim: int = 64, longest_word: int | None = None):
        if dim <= 0:
            raise ValueError("dim must be positive")
        self.dim = int(dim)
        self.longest_word = longest_word
        self._cache: dict[str, int] | None = None

    @property
    def name(self) -> str:
        return f"hashing-{self.dim}"

    def __getstate__(self):
        return {"dim": self.dim, "longest_word": self.longest_word}

    def __setstate__(self, state):
        self.dim, self.longest_word = state["dim"], state["longest_word"]
        self._cache = None

    def _slot(self, word: str) -> int:
        """Signed slot code: bucket + 1 for +1, -(bucket + 1) for -1."""
        cache = self._cache
        if cache is None:
            cache = self._cache = {}
        code = cache.get(word)
        if code is None:
            h = int.from_bytes(hashlib.md5(word.encode("utf-8")).digest()[:4], "big")
            bucket = h % self.dim
            code = bucket + 1 if h < 2**31 else -(bucket + 1)
            if len(cache) < 2_000_000:
                cache[word] = code
        return code

    def __call__(self, texts: list[str]) -> np.ndarray:
        n, dim = len(texts), self.dim
        if self._cache is None:
            self._cache = {}
        get = self._cache.get
        lengths = np.zeros(n, dtype=np.int64)
        flat: list[int] = []
        for i, text in enumerate(texts):
            ws = text.split()
            if self.longest_word and ws and max(map(len, ws)) > self.longest_word:
                raise ValueError(f"a word has more than {self.longest_word} characters")
            codes = list(map(get, ws))
            if None in codes:
                codes = [c if c is not None else self._slot(w) for c, w in zip(codes, ws)]
            lengths[i] = len(codes)
            flat.extend(codes)
        c = np.fromiter(flat, dtype=np.int64, count=len(flat))
        rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
        counts = np.bincount(
            rows * dim + np.abs(c) - 1, weights=np.sign(c).astype(np.float64), minlength=n * dim
        ).reshape(n, dim)
        norms = np.sqrt(np.einsum("ij,ij->i", counts, counts))
        safe = np.where(norms > 0, norms, 1.0)
        return (counts / safe[:, None]).astype(np.float32)


class OnnxSentenceEncoder:
    """Sentence-transformers style encoder exported to ONNX: mean pooling, then unit length.

    A text of more than ``max_length`` tokens is read in windows of that length, each sharing a
    quarter with the one before; the mean goes over the tokens of all its windows.
    ``model_dir`` holds ``model.onnx`` and ``tokenizer.json``; nothing is downloaded. The
    session loads once per Python worker.
    """

    #: Windows that the model reads at once.
    BATCH = 64

    def __init__(self, model_dir: str, max_length: int = 256):
        self.model_dir = model_dir
        self.max_length = max_length
        self._session = None
        self._tokenizer = None

    def __getstate__(self):
        return {"model_dir": self.model_dir, "max_length": self.max_length}

    def __setstate__(self, state):
        self.__init__(state["model_dir"], state["max_length"])

    @property
    def name(self) -> str:
        return "onnx-" + self.model_dir.rstrip("/").rsplit("/", 1)[-1]

    def _load(self):
        if self._session is None:
            import onnxruntime
            from tokenizers import Tokenizer

            tok = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
            tok.enable_truncation(self.max_length, stride=self.max_length // 4)
            tok.enable_padding()
            self._tokenizer = tok
            self._session = onnxruntime.InferenceSession(
                f"{self.model_dir}/model.onnx", providers=["CPUExecutionProvider"]
            )

    def __call__(self, texts: list[str]) -> np.ndarray:
        self._load()
        enc = self._tokenizer.encode_batch(list(texts))
        windows = [(i, w) for i, e in enumerate(enc) for w in (e, *e.overflowing)]
        names = {i.name for i in self._session.get_inputs()}
        sums, tokens = 0.0, np.zeros((len(enc), 1), dtype=np.float32)
        for start in range(0, len(windows), self.BATCH):
            rows, part = zip(*windows[start : start + self.BATCH])
            ids = np.array([w.ids for w in part], dtype=np.int64)
            mask = np.array([w.attention_mask for w in part], dtype=np.int64)
            feeds = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feeds["token_type_ids"] = np.zeros_like(ids)
            hidden = self._session.run(None, feeds)[0]
            m = mask[:, :, None].astype(np.float32)
            if start == 0:
                sums = np.zeros((len(enc), hidden.shape[2]), dtype=np.float32)
            np.add.at(sums, list(rows), (hidden * m).sum(axis=1))
            np.add.at(tokens, list(rows), m.sum(axis=1))
        pooled = sums / np.clip(tokens, 1e-9, None)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        return (pooled / np.clip(norms, 1e-12, None)).astype(np.float32)
