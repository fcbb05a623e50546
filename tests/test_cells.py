"""Nearest neighbours among many entries: most pairs are never compared, and none of the nearest is lost."""

import numpy as np
import pytest

from passage_engine.operators import knn
from passage_engine.plans.store_jobs import nearest_index_vectors, nearest_other_chunk

N = 20_000


def vectors(seed=0):
    """Made-up vectors in 100 groups; a tenth of them are copies of one vector."""
    rng = np.random.default_rng(seed)
    vec = rng.normal(size=(100, 16))[rng.integers(0, 100, N)] + rng.normal(scale=0.1, size=(N, 16))
    vec[rng.choice(N, N // 10, replace=False)] = vec[0]
    return vec.astype(np.float32)


@pytest.mark.parametrize("exclude_self", [False, True])
def test_cells_lose_nothing_and_compare_few_pairs(monkeypatch, exclude_self):
    vec, ids = vectors(), np.random.default_rng(1).permutation(N)
    asked = np.arange(0, N, 4)
    ks = np.resize([1, 5, 200], len(asked))
    compared = []

    class Counted(knn.Shortlist):
        def __init__(self, q, x):
            compared.append(len(q) * len(x))
            super().__init__(q, x)

    monkeypatch.setattr(knn, "Shortlist", Counted)
    query, rank, entry, score = knn.topk_block(vec[asked], ids[asked], ks, vec, ids, exclude_self)
    assert sum(compared) < 0.3 * len(asked) * N
    assert len(query) == ks.sum()
    for at in range(0, len(asked), 97):
        exact = np.add.accumulate((vec[asked[at]].astype(np.float64) - vec) ** 2, axis=1)[:, -1]
        order = np.lexsort((ids, exact))
        order = order[ids[order] != ids[asked[at]]] if exclude_self else order
        mine = np.flatnonzero(query == ids[asked[at]])
        mine = mine[np.argsort(rank[mine])]
        assert entry[mine].tolist() == ids[order[: ks[at]]].tolist()
        assert score[mine].tolist() == exact[order[: ks[at]]].tolist()


def test_copies_of_a_vector_are_searched_by_their_first_ids(spark, tmp_path, monkeypatch):
    sent = []
    plain = knn._collect_side
    monkeypatch.setattr(knn, "_collect_side", lambda df, with_k: sent.append(df.count()) or plain(df, with_k))
    rows = [(f"c{n:03}", n, "text" if n % 2 else "other", [1.0, 0.0] if n < 90 else [0.0, float(n)]) for n in range(100)]
    chunks = spark.createDataFrame(rows, "chunk_id string, chunk_int_id bigint, content string, embedding array<float>")
    chunks.write.parquet(f"{tmp_path}/chunk_vectors.parquet")
    chunks.select("chunk_int_id", "embedding").write.parquet(f"{tmp_path}/index_vectors.parquet")
    found = {r.chunk_id: r for r in nearest_other_chunk(spark, str(tmp_path)).collect()}
    assert len(found) == 100 and sent == [12]
    assert [found[c].nearest_chunk_id for c in ("c000", "c001", "c089", "c090", "c099")] == ["c001", "c000", "c000", "c091", "c098"]
    assert found["c001"].score == 0 and not found["c001"].same_content
    sent.clear()
    near = nearest_index_vectors(spark, str(tmp_path)).where("chunk_id = 'c050'").orderBy("rank").collect()
    assert [r.index_int_id for r in near] == [0, 1, 2, 3, 4] and sent == [15]
