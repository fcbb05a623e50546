"""Very long texts take time in proportion to their length, and saved indexes go on as they were. All secrets and names are made up."""

import hashlib
import os
import re
import time

import pytest

from passage_engine.llm import exact_dedup, jobs, line_dedup, secret_scan, surrogates
from passage_engine.session import scratch_path

TEXTS = "doc_id bigint, text string"


@pytest.fixture(scope="module")
def ratios(spark):
    return secret_scan.train_secret_model(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")))


HASHES = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(20_000))


@pytest.mark.parametrize("text, secrets, replaced", [
    ("a1B2" * 250_000, None, 0), ("x@a" + ".b" * 20_000, None, 1), ("a.b@c.de " + "q" * 400_000, None, 1), (HASHES, 20_000, None)], ids=["base64", "mail", "run", "hashes"])
def test_long_texts_end_in_time(spark, ratios, text, secrets, replaced):
    docs = spark.createDataFrame([(1, text)], TEXTS)
    start = time.monotonic()
    found = secret_scan.scan_secrets(docs, ratios).selectExpr("size(secrets) AS n").first().n
    count = surrogates.replace_personal_data(docs, "k").first().n_replaced
    assert time.monotonic() - start < 90
    assert secrets in (None, found) and replaced in (None, count)


def test_spans_are_right_across_parts(spark, ratios):
    secret = "password = 'Zx81kQpLm29vTr'"
    text = "\n".join(f"{'word ' * (k % 977)}é {secret}" for k in range(60))
    got = secret_scan.scan_secrets(spark.createDataFrame([(1, text)], TEXTS), ratios).first().secrets
    assert [(s.start, s.end) for s in got if s.kind == "assign"] == [m.span() for m in re.finditer(r"password = 'Zx81kQpLm29vTr", text)]


def test_identifiers_are_no_secrets(spark, ratios):
    names = ("FLAG_ACTIVITY_NEW_TASK AbstractSingletonProxyFactoryBean kubectl-config-set-context getElementsByClassName max_position_embeddings "
             "content-security-policy 123e4567-e89b-42d3-a456-426614174000 HttpServletRequestWrapper").split()
    strings = [hashlib.sha256(str(k).encode()).digest() for k in range(40)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = [(k, name) for k, name in enumerate(names)] + [(100 + k, "".join(letters[b % 64] for b in s[:24])) for k, s in enumerate(strings)]
    got = {r.doc_id for r in secret_scan.scan_secrets(spark.createDataFrame(rows, TEXTS), ratios).where("size(secrets) > 0").collect()}
    assert len([k for k in got if k < 100]) <= 2
    assert len([k for k in got if k >= 100]) >= 38


def test_names_with_signs_go_and_numbers_that_name_nobody_stay(spark):
    text = "Mr McDonald, Frau Müller-Lüdenscheidt and Mr O'Brien's dog; 1700000000000, 9783161484100, version 1.2.3.4, 300.1.2.3"
    got = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], TEXTS), "k").first()
    assert got.n_replaced == 3 and "'s dog; 1700000000000, 9783161484100, version 1.2.3.4, 300.1.2.3" in got.text
    assert not re.search("Donald|denscheidt|Brien|Müller", got.text)


def test_a_digest_index_goes_on_with_other_settings(spark):
    path = scratch_path(spark, "test-digests")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(40)], TEXTS)
    assert exact_dedup.DigestIndex(spark, path, 8).add(docs).where("kept").count() == 40
    reopened = exact_dedup.DigestIndex(spark, path, 4)
    assert reopened.buckets == 8
    assert reopened.add(docs.selectExpr("doc_id + 100 AS doc_id", "text")).where("kept").count() == 0


@pytest.mark.parametrize("filter_bytes", [64_000_000, 100])
def test_a_batch_inserted_twice_can_be_deleted(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)
    docs = spark.createDataFrame([(i, "a line that many documents hold\nline of document number %d" % i) for i in range(5)], TEXTS)
    index = line_dedup.LineIndex(spark, scratch_path(spark, "test-lines"))
    index.insert(docs)
    index.insert(docs)
    assert sorted(r.n_dropped for r in line_dedup.drop_repeated_lines(docs, index).collect()) == [0, 1, 1, 1, 1]
    index.delete(docs)
    assert index.holders().count() == 0 and line_dedup.drop_repeated_lines(docs, index).where("n_dropped > 0").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_known_secrets_copies_and_lines_equal_plain_python(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data}/documents.parquet").collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def known(text):
        found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A) if len(m[1]) >= 12]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        return sha(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)))

    assert {r.doc_id: r.base_sha256 for r in jobs.document_secrets(spark, data).collect()} == {k: known(t) for k, t in texts.items()}

    plain = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t) for k, t in texts.items()}
    first = {}
    for k in sorted(plain):
        first.setdefault(plain[k], k)
    assert {r.doc_id: (r.keep_id, r.text_sha256) for r in jobs.exact_copies(spark, data).collect()} == {k: (first[t], sha(t)) for k, t in plain.items()}

    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = {}
    for k, text in texts.items():
        for line in {key(line) for line in text.split("\n")}:
            holders.setdefault(line, set()).add(k)
    left = {k: [line for line in t.split("\n") if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == k] for k, t in texts.items()}
    got = {r.doc_id: (r.n_dropped, r.kept_sha256) for r in jobs.documents_without_repeated_lines(spark, data).collect()}
    assert got == {k: (len(texts[k].split("\n")) - len(lines), sha("\n".join(lines))) for k, lines in left.items()}
