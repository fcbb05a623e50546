"""The certainty below which a text counts as being in no known language."""

import numpy as np
import pyarrow as pa

from passage_engine.llm import language_id


def test_every_labelled_document_counts(spark):
    rng = np.random.default_rng(1)
    words = {"aa": ["kato", "mori", "tanaki", "sora"], "bb": ["schrift", "zwölf", "pflug", "strumpf"]}
    # made up for the test: most texts are in one of two languages, a few hold letters at random
    rows = [(" ".join(rng.choice(words[lang], 6)) + f" {''.join(rng.choice(list('aeiorstfz'), 7))}", lang) for lang in words for _ in range(12_000)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train_tagger(docs)
    certain = np.array(language_id._Reader(model).predict(pa.array([text for text, _ in rows]))[2])
    low, middle = np.quantile(certain, [0.002, 0.5])
    assert abs(language_id.least_certainty(docs, model) - (low - (middle - low) / 2)) < 1e-4
