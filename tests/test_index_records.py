"""Index tables that change together, and the encoder an index names."""

import pytest

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators import index as I
from passage_engine.operators.search import valid_requests
from passage_engine.plans import search_jobs
from passage_engine.session import scratch_path

CHUNKS = ("chunk_id string, chunk_int_id bigint, source string, page_num int, chunk_index int, content string, "
          "embedding array<float>, ingested_at timestamp")
QUESTIONS = "query_id bigint, endpoint string, query string, top_k int"


def store(spark, rows):
    """Chunks as (id, position, vector, day); the day orders ingestion runs."""
    import datetime as dt

    return spark.createDataFrame([(f"c{i:03}", i, "a.pdf", 1, at, f"text {i}", vector, dt.datetime(2026, 1, day)) for i, at, vector, day in rows], CHUNKS)


def ids(spark, paths):
    vectors, metadata = I.load_index(spark, paths)
    return sorted(r.chunk_int_id for r in vectors.collect()), sorted(r.chunk_int_id for r in metadata.collect())


def test_sync_adds_replaces_keeps_and_removes(spark):
    paths = I.IndexPaths(scratch_path(spark, "sync"))
    # an index of an older builder: id 1 is current, 2 was replaced in the store, 3 is stored twice, 4 has other values, 9 is unknown
    old = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (3, [3.0, 0.0]), (4, [9.0, 9.0]), (9, [0.0, 0.0])]
    spark.createDataFrame(old, "chunk_int_id bigint, embedding array<float>").write.parquet(paths.vectors)
    store(spark, [(1, 0, [1.0, 0.0], 1)]).select(*I.METADATA_COLUMNS).write.parquet(paths.metadata)
    chunks = store(spark, [(1, 0, [1.0, 0.0], 1), (2, 1, [2.0, 0.0], 1), (5, 1, [5.0, 0.0], 2), (3, 2, [3.0, 0.0], 1), (4, 3, [4.0, 0.0], 1),
                           (6, 4, [6.0], 1), (7, 5, [7.0, 0.0], 1), (8, 5, [], 2), (-8, 6, [8.0, 0.0], 1), (-8, 6, [8.0, 0.0], 1)])
    done = {r.chunk_int_id: (r.action, r.embedding) for r in I.sync_index(chunks, paths).collect()}
    assert done == {1: ("keep", [1.0, 0.0]), 2: ("remove", None), 3: ("replace", [3.0, 0.0]), 4: ("replace", [4.0, 0.0]), 5: ("add", [5.0, 0.0]),
                    9: ("remove", None), -8: ("add", [8.0, 0.0])}
    assert ids(spark, paths) == ([-8, 1, 3, 4, 5],) * 2
    assert {r.action for r in I.sync_index(chunks, paths).collect()} == {"keep"}


@pytest.mark.parametrize("table", ["metadata", "vectors", "record"])
def test_a_stop_during_a_build_leaves_the_old_index(spark, monkeypatch, table):
    paths = I.IndexPaths(scratch_path(spark, "stopped"))
    I.build_index(store(spark, [(1, 0, [1.0], 1), (2, 1, [2.0], 1)]), paths)
    write = I.write_new

    def stopped(df, paths, name):
        folder = write(df, paths, name)
        if name == table:
            raise KeyboardInterrupt
        return folder

    def no_record(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(I, "write_new", stopped)
        patch.setattr(I, "publish", no_record)
        for change in (I.build_index, I.sync_index, I.append_index):
            with pytest.raises(KeyboardInterrupt):
                change(store(spark, [(3, 0, [3.0], 2)]), paths)
            assert ids(spark, paths) == ([1, 2],) * 2
    I.build_index(store(spark, [(3, 0, [3.0], 2)]), paths)
    assert ids(spark, paths) == ([3],) * 2


def test_questions_use_the_encoder_of_the_index(spark):
    paths = I.IndexPaths(scratch_path(spark, "named"))
    requests = valid_requests(spark.createDataFrame([(1, "search", "text 2", 1)], QUESTIONS), "search")
    for encoder in (HashingEncoder(16), HashingEncoder(40)):
        chunks = store(spark, [(i, i, encoder([f"text {i}"])[0].tolist(), 1) for i in range(-3, 4)])
        I.build_index(chunks, paths, encoder=encoder.name)
        record = I.current_record(spark, paths)
        assert (record.encoder, record.dimension) == (encoder.name, encoder.dim)
        assert [(r.chunk_int_id, r.rank, r.score) for r in search_jobs.search_saved_index(requests, paths).collect()] == [(2, 1, 0.0)]


@pytest.mark.parametrize("name", ["onnx-sentences", None])
def test_an_unknown_encoder_fails_before_the_search(spark, name, monkeypatch):
    paths = I.IndexPaths(scratch_path(spark, "unknown"))
    I.build_index(store(spark, [(1, 0, [1.0], 1)]), paths, encoder=name)
    monkeypatch.setattr(search_jobs, "search_requests", lambda *_, **__: pytest.fail("searched"))
    with pytest.raises(LookupError, match="encoder"):
        search_jobs.search_saved_index(spark.createDataFrame([(1, "q", 1)], "query_id bigint, query string, top_k int"), paths)


def test_unreadable_rejects_are_an_error(spark, tmp_path):
    paths = I.IndexPaths(str(tmp_path / "index"))
    I.build_index(store(spark, [(1, 0, [1.0], 1)]), paths)
    for part in (tmp_path / "index" / "rejects").glob("part-*"):
        part.write_bytes(b"no parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        I.merge_index(store(spark, [(2, 1, [], 1)]), paths)
