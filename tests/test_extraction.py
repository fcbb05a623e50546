"""Upload, scan, page, word and window jobs against a plain-Python model of the same rules."""

import math
import os

import pyarrow.parquet as pq
import pytest

from passage_engine.plans import ingest_jobs


def model(data_dir):
    """Pages, failures and windows computed row by row in Python from the uploads table."""
    t = pq.read_table(os.path.join(data_dir, "uploads.parquet"), columns=["seq", "filename", "content"]).to_pylist()
    latest = {}
    for r in t:
        if r["filename"] not in latest or r["seq"] > latest[r["filename"]]["seq"]:
            latest[r["filename"]] = r
    docs = {}
    for name, r in latest.items():
        if name.endswith(".pdf") and "/" not in name and not name.startswith(("_", ".")) and len(r["content"]) > 0:
            docs[name] = r["content"]
    pages, failures, windows = {}, {}, {}
    for src, content in docs.items():
        for i, raw in enumerate(content.split(b"\x0c"), start=1):
            try:
                text = raw.decode("utf-8")
            except UnicodeDecodeError:
                failures[src] = i
                break
            pages[(src, i)] = text
    for (src, p), text in pages.items():
        w = text.split()
        for j in range(math.ceil(len(w) / 150)):
            part = w[150 * j : 150 * j + 200]
            windows[(src, p, j)] = (" ".join(part), len(part))
    return docs, pages, failures, windows


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def case(request):
    data = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return data, model(data)


def test_scan(spark, case):
    data, (docs, _, _, _) = case
    got = {r.source: (r.path, bytes(r.content), r.n_bytes) for r in ingest_jobs.scan_documents(spark, data).collect()}
    assert got == {s: ("/data/" + s, c, len(c)) for s, c in docs.items()}


def test_pages_and_failures(spark, case):
    data, (_, pages, failures, _) = case
    got = {(r.source, r.page_num): r.text for r in ingest_jobs.extract_pages(spark, data).collect()}
    assert got == pages
    fails = {r.source: (r.failed_page, r.pages_kept) for r in ingest_jobs.parse_failures(spark, data).collect()}
    assert fails == {s: (p, p - 1) for s, p in failures.items()}


def test_words_and_windows(spark, case):
    data, (_, pages, _, windows) = case
    counts = {(r.source, r.page_num): (r.n_words, r.n_chunks) for r in ingest_jobs.page_word_counts(spark, data).collect()}
    assert counts == {k: (len(t.split()), math.ceil(len(t.split()) / 150)) for k, t in pages.items()}
    got = {(r.source, r.page_num, r.chunk_index): (r.content, r.n_words) for r in ingest_jobs.chunk_pages(spark, data).collect()}
    assert got == windows


def test_document_stats(spark, case):
    data, (docs, pages, failures, _) = case
    got = {r.source: (r.n_pages, r.n_blank_pages, r.n_words, r.n_chunks, r.failed)
           for r in ingest_jobs.document_stats(spark, data).collect()}
    want = {}
    for src in docs:
        texts = [t for (s, _), t in pages.items() if s == src]
        n = [len(t.split()) for t in texts]
        want[src] = (len(texts), sum(1 for c in n if c == 0), sum(n), sum(math.ceil(c / 150) for c in n), src in failures)
    assert got == want


def test_ingest_matches_windows_and_encoder(spark, case):
    from passage_engine.backends.encoder import HashingEncoder

    data, (_, _, _, windows) = case
    rows = ingest_jobs.ingest_uploads(spark, data).collect()
    assert {(r.source, r.page_num, r.chunk_index): r.content for r in rows} == {k: v[0] for k, v in windows.items()}
    assert len({r.chunk_id for r in rows}) == len(rows)
    enc = HashingEncoder(64)
    sample = rows[:50]
    for r, v in zip(sample, enc([r.content for r in sample])):
        assert list(r.embedding) == [float(x) for x in v]


def test_chunk_log_survives_a_run_stopped_before_its_commit(spark, tmp_path):
    from passage_engine.streaming.chunk_log import ChunkLog, incremental_ingest

    # made-up uploads in two runs; the first run stops after writing chunks, before its commit
    first = [(1, "a.pdf", b"one two"), (2, "b.pdf", b"three")]
    later = first + [(3, "a.pdf", b"four five"), (4, "c.pdf", b"six")]
    schema = "seq bigint, filename string, content binary"
    root = str(tmp_path / "log")
    log = ChunkLog(spark, root)
    log.apply(spark.createDataFrame(first, schema), key=2)
    # simulate the stop: keep the chunk folder, drop the commit record of batch 2
    import shutil

    shutil.rmtree(tmp_path / "log" / "files" / "key=2")
    assert log.current().count() == 0 and log.last_seq() is None
    table = incremental_ingest(spark.createDataFrame(later, schema), root)
    got = sorted((r.source, r.content) for r in table.collect())
    assert got == [("a.pdf", "four five"), ("b.pdf", "three"), ("c.pdf", "six")]
