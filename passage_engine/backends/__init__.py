"""Pluggable parser, encoder and generator backends.

A backend is a picklable object that Spark ships to Python workers; heavy state (models)
is loaded lazily on first use, once per worker process. The offline stand-ins prove the
dataflow only: form-feed text instead of PDF parsing, feature hashing instead of a sentence
model, and an extractive answer instead of a language model.
"""

from passage_engine.backends.encoder import HashingEncoder, OnnxSentenceEncoder

__all__ = [
    "HashingEncoder",
    "OnnxSentenceEncoder",
]
