"""The chunk log and its errors don't depend on how uploads are split into runs."""

import random

import pytest

from passage_engine.plans.ingest_jobs import ingest
from passage_engine.session import scratch_path
from passage_engine.streaming.chunk_log import ChunkLog, incremental_ingest

UPLOADS = "seq bigint, filename string, content binary"


def made_up_uploads():
    """Six files saved again and again: pages come and go, some versions are damaged, blank or empty; three records are replayed."""
    rng = random.Random(5)
    rows = []
    for seq in range(1, 61):
        pages = [b" ".join(b"w%d" % rng.randrange(50) for _ in range(rng.choice([0, 3, 160]))) for _ in range(rng.randint(1, 3))]
        if seq % 4 == 0:
            pages[rng.randrange(len(pages))] += b" \xff"
        rows.append((seq, rng.choice(["a.pdf", "b.pdf", "B.pdf", "c.PDF", "_d.pdf", "weekly.pdf"]), b"" if seq % 11 == 0 else b"\x0c".join(pages)))
    return rows + [rows[3], rows[20], rows[59]]


def expected(rows):
    latest = {name: max(s for s, n, _ in rows if n == name) for _, name, _ in rows}
    chunks, errors = {}, set()
    for seq, name, content in set(rows):
        if not name.endswith(".pdf") or name[0] == "_" or not content:
            continue
        for number, page in enumerate(content.split(b"\x0c"), 1):
            try:
                words = page.decode().split()
            except UnicodeDecodeError:
                errors.add((name, seq, number, number - 1, latest[name] == seq))
                break
            if latest[name] == seq:
                chunks |= {(name, number, at // 150): (seq, " ".join(words[at:at + 200])) for at in range(0, len(words), 150)}
    return chunks, errors


def found(log):
    chunks, errors = log.current_versions().collect(), log.errors().collect()
    by_place = {(r.source, r.page_num, r.chunk_index): (r.seq, r.content) for r in chunks}
    assert len(by_place) == len(chunks) and all(r.error for r in errors)
    listed = [(r.source, r.seq, r.failed_page, r.pages_kept, r.is_latest) for r in errors]
    assert len(set(listed)) == len(listed)
    return by_place, set(listed)


@pytest.mark.parametrize("cuts, compact_after", [([60], {60}), ([7, 30, 60], {30, 60}), ([20, 21, 44, 60], {20, 44}), ([50, 60], set())])
def test_any_split_gives_the_same_log(spark, cuts, compact_after):
    rows = made_up_uploads()
    log = ChunkLog(spark, scratch_path(spark, "versions"))
    for cut in cuts:
        landed = spark.createDataFrame([r for r in rows if r[0] <= cut], UPLOADS)
        incremental_ingest(landed, log.root)
        if cut in compact_after:
            before = found(log)
            log.compact()
            assert found(log) == before
    assert found(log) == expected(rows)
    log.apply(spark.createDataFrame(rows[40:], UPLOADS), key=99)  # records that arrive again
    assert found(log) == expected(rows)


def test_compacted_logs_are_read_without_replaced_versions(spark, tmp_path):
    log = ChunkLog(spark, str(tmp_path / "log"))
    for key in range(1, 5):
        log.apply(spark.createDataFrame([(key, "a.pdf", b"version %d" % key)], UPLOADS), key)
    log.compact()
    for part in (tmp_path / "log" / "chunks").glob("key=*/part-*"):
        part.write_bytes(b"damaged")  # whoever reads these files fails
    assert [(r.seq, r.content) for r in log.current_versions().collect()] == [(4, "version 4")]


def test_batch_ingestion_leaves_the_same_errors(spark):
    rows, root = made_up_uploads(), scratch_path(spark, "batch")
    for _ in range(2):
        ingest(spark.createDataFrame(rows, UPLOADS), f"{root}/chunks", f"{root}/errors")
        errors = spark.read.parquet(f"{root}/errors").collect()
        assert {(r.source, r.seq, r.failed_page, r.pages_kept, r.is_latest) for r in errors} == expected(rows)[1]
        assert len(errors) == len(expected(rows)[1])
