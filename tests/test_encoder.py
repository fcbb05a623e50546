"""The sentence encoder with a small vocabulary and a stand-in for the model."""

import types

import numpy as np
import pytest

from passage_engine.backends.encoder import OnnxSentenceEncoder


class OneHot:
    """Gives each token its own direction."""

    def __init__(self, *args, **kwargs):
        pass

    def get_inputs(self):
        return [types.SimpleNamespace(name=n) for n in ("input_ids", "attention_mask")]

    def run(self, _, feeds):
        assert feeds["input_ids"].shape[1] <= 256
        return [np.eye(4, dtype=np.float32)[feeds["input_ids"]]]


def test_words_after_the_first_window_count(tmp_path, monkeypatch):
    tokenizers, onnxruntime = pytest.importorskip("tokenizers"), pytest.importorskip("onnxruntime")
    model = tokenizers.models.WordLevel({"[PAD]": 0, "a": 1, "b": 2, "c": 3}, unk_token="[PAD]")
    tokenizer = tokenizers.Tokenizer(model)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    monkeypatch.setattr(onnxruntime, "InferenceSession", OneHot)
    encoder = OnnxSentenceEncoder(str(tmp_path))
    start = "a " * 300
    ends_b, ends_c, short, long = encoder([start + "b " * 50, start + "c " * 50, "a b", "b " * 40_000 + "c"])
    assert ends_b[2] > 0.1 and ends_b[3] == 0 and ends_c[3] > 0.1 and ends_c[2] == 0
    assert np.allclose(short, [0, 0.5**0.5, 0.5**0.5, 0]) and long[3] > 0
    assert np.allclose(encoder(["a b"])[0], short)
