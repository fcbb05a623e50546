"""Column functions: words, names, ids, vector distances and prompts."""
from passage_engine.functions.text import normalize_question, source_name, word_count, words
from passage_engine.functions.vectors import squared_l2, vector_is_finite

__all__ = [
    "normalize_question",
    "source_name",
    "squared_l2",
    "vector_is_finite",
    "word_count",
    "words",
]
