"""Page reconstruction, re-chunking and embedding repair against plain-Python models."""

import os

import pytest

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators.embedding import embed
from passage_engine.plans import store_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rebuild(chunks):
    """Python model of page reconstruction from {chunk_index: content}."""
    idx = sorted(chunks)
    ws = [chunks[i].split() for i in idx]
    if idx != list(range(len(idx))):
        return False, None
    out = list(ws[0])
    for j in range(1, len(ws)):
        prev, cur = ws[j - 1], ws[j]
        tail = prev[150:]
        if len(prev) <= 150 or cur[: len(tail)] != tail:
            return False, None
        out += cur[50:]
    if len(ws[-1]) > 150:  # trailing windows are missing
        return False, None
    return True, out


def test_reconstruct_pages(spark, data):
    latest = store_jobs.latest_chunks_by_position(spark, data).collect()
    pages = {}
    for r in latest:
        pages.setdefault((r.source, r.page_num), {})[r.chunk_index] = r.content
    got = {(r.source, r.page_num): (r.n_chunks, r.complete, r.n_words, r.text)
           for r in store_jobs.reconstruct_pages(spark, data).collect()}
    want = {}
    for key, chunks in pages.items():
        ok, words = rebuild(chunks)
        want[key] = (len(chunks), ok, len(words) if ok else None, " ".join(words) if ok else None)
    assert got == want
    assert any(v[1] for v in want.values())


def test_rechunk_at_stored_size_reproduces_the_store(spark, data):
    complete = {(r.source, r.page_num) for r in store_jobs.reconstruct_pages(spark, data).collect() if r.complete}
    stored = {(r.source, r.page_num, r.chunk_index): r.content
              for r in store_jobs.latest_chunks_by_position(spark, data).collect() if (r.source, r.page_num) in complete}
    again = {(r.source, r.page_num, r.chunk_index): r.content for r in store_jobs.rechunk_store(spark, data).collect()}
    assert again == stored


def test_rechunk_other_size(spark, data):
    pages = {(r.source, r.page_num): r.text.split() for r in store_jobs.reconstruct_pages(spark, data).collect()
             if r.complete}
    got = {(r.source, r.page_num, r.chunk_index): (r.content, r.n_words)
           for r in store_jobs.rechunk_store(spark, data, size=64, overlap=16).collect()}
    want = {}
    for (s, p), w in pages.items():
        j = 0
        while 48 * j < len(w):
            part = w[48 * j : 48 * j + 64]
            want[(s, p, j)] = (" ".join(part), len(part))
            j += 1
    assert got == want


def test_repair_failed_embeddings(spark, data):
    rejected = {r.chunk_id: (r.reason, r.dim) for r in store_jobs.validate_vectors(spark, data).collect()}
    rows = store_jobs.repair_failed_embeddings(spark, data).collect()
    assert {r.chunk_id: r.reason for r in rows} == {k: v[0] for k, v in rejected.items()}
    dim = next(iter(rejected.values()))[1]
    enc = HashingEncoder(dim)
    for r in rows:
        assert list(r.embedding) == [float(x) for x in enc([r.content])[0]]


@pytest.mark.parametrize("batch_size", [1, 3, 256])
def test_one_refused_text_loses_one_vector(spark, batch_size):
    encoder = HashingEncoder(16, longest_word=9)
    texts = [f"word {i}" for i in range(256)]
    texts[77], texts[200] = "a muchtoolong word", None
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(1)
    got = {r.id: r.embedding for r in embed(rows, "text", encoder, batch_size=batch_size, on_error="isolate").collect()}
    assert (got[77], got[200]) == ([], None)
    assert all(got[i] == HashingEncoder(16)([texts[i]])[0].tolist() for i in range(256) if i not in (77, 200))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_reembedded_store_keeps_every_chunk(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    chunks = {r.chunk_id: r.content for r in spark.read.parquet(f"{data}/chunk_vectors.parquet").collect()}
    rows = store_jobs.reembed_store(spark, data).collect()
    assert len(rows) == len(chunks)
    for r in rows:
        assert r.refused == any(len(word) >= 1000 for word in chunks[r.chunk_id].split())
        assert list(r.embedding) == ([] if r.refused else HashingEncoder(384)([chunks[r.chunk_id]])[0].tolist())
