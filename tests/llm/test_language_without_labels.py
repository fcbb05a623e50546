"""Language identification where there is nothing to learn from."""

import pytest

from passage_engine.llm import language_id


@pytest.mark.parametrize("rows", [[], [("some words", None), (None, "en")], [("1 2 3", "en")]])
def test_texts_are_undetermined(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train_tagger(docs)
    assert [r.lang_pred for r in language_id.identify_language(docs, model, ["lang"]).collect()] == ["und"] * len(rows)
    assert language_id.keep_known_languages(docs, model, language_id.least_certainty(docs, model)).count() == 0
