"""String tiling against a plain version, weights for paths, and one reading of capitals."""

import random

from passage_engine.llm import decontamination, language_id, mixing


def plain_tiles(test, doc, size):
    """Mark the longest common run of words not yet marked, until none has ``size`` words."""
    in_test, in_doc, found = set(), set(), []
    while True:
        best = (0, 0, 0)
        for p in range(len(test)):
            for q in range(len(doc)):
                n = 0
                while p + n < len(test) and q + n < len(doc) and test[p + n] == doc[q + n] and p + n not in in_test and q + n not in in_doc:
                    n += 1
                best = max(best, (n, -p, -q))
        n, p, q = best[0], -best[1], -best[2]
        if n < size:
            return sorted(found)
        in_test |= set(range(p, p + n))
        in_doc |= set(range(q, q + n))
        found.append((p, q, n))


def test_tiling_equals_the_plain_version(spark):
    rng = random.Random(4)
    phrase = [f"common{n}" for n in range(6)]  # most tests hold it
    tests = [[f"w{rng.randrange(9)}" for _ in range(rng.choice([2, 4, 9, 14]))] + phrase * (k % 3 > 0) for k in range(40)]
    docs = []
    for _ in range(25):
        parts = [part for test in rng.sample(tests, 2) for part in (test[len(test) // 2:], test[:len(test) // 2], phrase)]
        rng.shuffle(parts)
        docs.append([word for part in parts for word in part])
    want = {}
    for d, doc in enumerate(docs):
        for t, test in enumerate(tests):
            found = plain_tiles(test, doc, min(3, len(test)))
            if sum(n for *_, n in found) >= 0.8 * len(test):
                want[d, t] = found
    frames = [spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], f"{name} bigint, text string") for texts, name in ((docs, "doc_id"), (tests, "item_id"))]
    got = decontamination.find_contamination(*frames, min_match=3, coverage=0.8).collect()
    assert {(r.doc_id, r.item_id): [tuple(t) for t in r.tiles] for r in got} == want and len(want) > 50


def test_weights_for_a_path(spark):
    leaves = [(domain, lang, "web", 100.0, 1000.0) for domain in ("articles", "notes") for lang in ("en", "de")]
    leaves = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens double, supply double")
    weights = {"domain": {"articles": 1, "notes": 1}, "lang": {"en": 1, "de": 1, ("notes", "en"): 9}}
    granted = {(r.domain, r.lang): round(r.granted, 6) for r in mixing.tree_budgets(leaves, 200.0, weights).collect()}
    assert granted == {("articles", "en"): 50, ("articles", "de"): 50, ("notes", "en"): 90, ("notes", "de"): 10}


def test_capitals_are_read_as_small_letters():
    assert language_id.words_of("ÉTÉ Über ЖИЗНЬ 12 O'Neil".encode()) == [w.encode() for w in ("été", "über", "жизнь", "o", "neil")]
    long = "жизнь" * 9
    assert b"".join(language_id.pieces_of(long.encode())) == long.encode()
