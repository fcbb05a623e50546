"""Exact k-nearest-neighbour join between a table of query vectors and a table of entries.

The score of a (query, entry) pair is the squared Euclidean distance: the sum over positions
of (q_i - x_i)^2, with float32 values widened to double and added in position order. Lower is
better; ties go to the smaller entry id. Entries are a bag: a repeated entry row is ranked
again.

Physical plan, chosen from the measured size of both sides:

* ``broadcast_entries``: the entry matrix fits the broadcast budget and is the smaller side.
  It is broadcast once per executor; query partitions are scored in ``mapInArrow`` and emit
  their final, ranked top-k. No shuffle.
* ``broadcast_queries``: the query matrix fits the budget. Entry partitions are scored in
  ``mapInArrow`` and emit a local top-k per query; only those candidates are shuffled, and a
  window keeps the global top-k. Entry vectors never cross a shuffle. Queries that ask for more
  than ``LONG_LIST`` entries get a largest score first, from counts of all scores, so that all
  tasks together emit little more than k candidates for them, and keep none in memory.
* ``blocked``: neither side fits. Both sides are cut into blocks of bounded size, each query
  block meets each entry block in one ``cogroup().applyInArrow`` task (an equi-join on block
  numbers, so no group holds more than one block of each side), and candidates are merged by
  the same window. Queries that ask for more than ``LONG_LIST`` entries are broadcast even then:
  a block returns all its candidates at once, and those of long lists would fill the memory.

Inside a task, distances are shortlisted with a float32 matrix product
(|q|^2 + |x|^2 - 2 q.x), every pair within a safe tolerance of the k-th score so far is
rescored exactly in position order, and the exact scores decide the order. Where a task holds
many entries it sorts them into ``Cells`` first, and compares a query only with those cells that
may hold one of its nearest entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passage_engine.session import default_parallelism, spread

RESULT_SCHEMA = "query_id bigint, rank int, entry_id bigint, score double"
CANDIDATE_SCHEMA = "query_id bigint, entry_id bigint, score double"

DEFAULT_BROADCAST_BYTES = 256 << 20
UNKNOWN_SIZE = 1 << 60  # planner estimates at or above this mean "no statistics"
QUERY_BLOCK_ELEMENTS = 1 << 22  # pairs scored at once: 4M floats = 16 MB per buffer
RESCORE_PAIRS = 1 << 14
ENTRY_BLOCK_ROWS = 8192
LONG_LIST = 256  # queries that ask for more entries are ranked apart
SCORE_STEPS = 1024  # steps in which the scores of a long list are counted
CELL_ENTRIES = 16_384  # entries from which on cells are worth their making
MAX_CELLS = 1024
CELL_QUERIES = 4096  # queries compared with the cells at once
CELL_PAIRS = 1 << 20  # pairs found before only the nearest are kept


# ---------------------------------------------------------------------------------------------
# NumPy kernel


def vectors_to_matrix(col: pa.Array | pa.ChunkedArray, dim: int | None = None, dtype=np.float64) -> np.ndarray:
    """A list<float> Arrow column of equal-length, non-NULL vectors as an (n, d) matrix."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    n = len(col)
    if n == 0:
        return np.zeros((0, dim or 0), dtype=dtype)
    if col.null_count:
        raise ValueError("a vector is NULL; validate vectors before searching")
    lengths = col.value_lengths().to_numpy(zero_copy_only=False)
    d = int(lengths[0]) if dim is None else dim
    if not np.all(lengths == d):
        raise ValueError(f"vectors of different lengths (expected {d}); validate vectors before searching")
    values = col.flatten()
    if values.null_count:
        raise ValueError("a vector holds a NULL element; validate vectors before searching")
    return values.to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(n, d)


def exact_pair_scores(q: np.ndarray, x: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Exact scores of the pairs (q[rows[i]], x[cols[i]]).

    ``accumulate`` adds (q_j - x_j)^2 left to right in float64, the same rounding as a
    sequential sum; pairs are taken in slices, so memory is bounded.
    """
    out = np.zeros(len(rows), dtype=np.float64)
    if q.shape[1] == 0:
        return out
    for s in range(0, len(rows), RESCORE_PAIRS):
        diff = q[rows[s : s + RESCORE_PAIRS]].astype(np.float64)
        diff -= x[cols[s : s + RESCORE_PAIRS]]
        diff *= diff
        out[s : s + RESCORE_PAIRS] = np.add.accumulate(diff, axis=1)[:, -1]
    return out


class Shortlist:
    """Scores of all pairs of a query block and an entry block, and how far they may be off."""

    def __init__(self, q: np.ndarray, x: np.ndarray):
        if x.shape[1] != q.shape[1]:
            raise ValueError(f"query dimension {q.shape[1]} differs from entry dimension {x.shape[1]}")
        qn = np.einsum("ij,ij->i", q, q, dtype=np.float64)
        xn = np.einsum("ij,ij->i", x, x, dtype=np.float64)
        size = qn.max() + xn.max()
        # float32 is twice as fast; vectors near its limits are compared in float64
        dtype = np.float32 if 1e-20 < size < 1e30 else np.float64
        self.scores = q.astype(dtype, copy=False) @ (-2 * x.astype(dtype, copy=False)).T
        self.scores += xn.astype(dtype)
        self.scores += qn.astype(dtype)[:, None]
        self.tolerance = 2 * (q.shape[1] + 4) * float(np.finfo(dtype).eps) * size + 1e-30

    def below(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of every pair whose exact score may be at most its row's limit."""
        bound = (limits + self.tolerance).astype(self.scores.dtype)
        near = np.flatnonzero(self.scores <= np.nextafter(bound, np.inf, dtype=bound.dtype)[:, None])
        return np.divmod(near, self.scores.shape[1])


def _same_ids(qids: np.ndarray, xids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the pairs of a query and an entry with one id."""
    order = np.argsort(xids, kind="stable")
    first = np.searchsorted(xids, qids, "left", sorter=order)
    n = np.searchsorted(xids, qids, "right", sorter=order) - first
    rows = np.repeat(np.arange(len(qids)), n)
    return rows, order[np.arange(len(rows)) + np.repeat(first - (np.cumsum(n) - n), n)]


class RunningTopK:
    """Top-k by (score, entry id) for a block of queries, updated one entry block at a time."""

    def __init__(self, qvec: np.ndarray, qids: np.ndarray, ks: np.ndarray, exclude_self: bool = False):
        self.q = qvec
        self.qids = qids
        self.ks = ks.astype(np.int64)
        self.exclude_self = exclude_self
        self.rows = np.zeros(0, dtype=np.int64)
        self.scores = np.zeros(0, dtype=np.float64)
        self.ids = np.zeros(0, dtype=np.int64)
        self.kth = np.full(len(qids), np.inf)  # exact k-th kept score, inf while fewer than k are kept
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # not yet settled
        self.n_found = 0

    def update(self, xvec: np.ndarray, xids: np.ndarray) -> None:
        self.collect(np.arange(len(self.qids)), xvec, xids)
        self.settle()

    def collect(self, queries: np.ndarray, xvec: np.ndarray, xids: np.ndarray) -> None:
        """Compare some of the queries with entries; ``settle`` then keeps the nearest."""
        if len(queries) == 0 or len(xids) == 0:
            return
        q, qids = self.q[queries], self.qids[queries]
        near = Shortlist(q, xvec)
        if self.exclude_self:
            near.scores[_same_ids(qids, xids)] = np.inf
        limits = self.kth[queries]
        unfilled = np.flatnonzero(np.isinf(limits) & (self.ks[queries] < len(xids)))
        if len(unfilled):
            ks = self.ks[queries[unfilled]]
            first = np.sort(np.partition(near.scores[unfilled], int(ks.max()) - 1, axis=1)[:, : int(ks.max())], axis=1)
            limits[unfilled] = first[np.arange(len(ks)), ks - 1] + near.tolerance
        rows, cols = near.below(limits)
        if self.exclude_self:
            other = xids[cols] != qids[rows]
            rows, cols = rows[other], cols[other]
        if len(rows):
            self.found.append((queries[rows], exact_pair_scores(q, xvec, rows, cols), xids[cols]))
            self.n_found += len(rows)
            if self.n_found > CELL_PAIRS:
                self.settle()

    def settle(self) -> None:
        if not self.found:
            return
        rows, scores, ids = (np.concatenate(parts) for parts in zip((self.rows, self.scores, self.ids), *self.found))
        self.found, self.n_found = [], 0
        order = np.lexsort((ids, scores, rows))
        rows, scores, ids = rows[order], scores[order], ids[order]
        keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < self.ks[rows]
        self.rows, self.scores, self.ids = rows[keep], scores[keep], ids[keep]
        full = np.bincount(self.rows, minlength=len(self.qids)) >= self.ks
        last = np.searchsorted(self.rows, np.flatnonzero(full), side="right") - 1
        self.kth[full] = self.scores[last]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(query ids, 1-based ranks, entry ids, scores), ordered by query row then rank."""
        first = np.searchsorted(self.rows, self.rows, side="left")
        rank = (np.arange(len(self.rows)) - first + 1).astype(np.int32)
        return self.qids[self.rows], rank, self.ids, self.scores


class Cells:
    """Entries sorted into cells around centres, so that a query is compared with few of them.

    No entry of a cell is nearer to a query than the cell's centre less its radius, nor nearer than
    the plane halfway between this centre and the query's own. A cell is passed over only if that
    puts all its entries beyond the k nearest ones found so far, so the result is exact.

    Distances to centres are never too small; ``error`` is how much too large their squares may be.
    """

    def __init__(self, xvec: np.ndarray, xids: np.ndarray):
        n = min(MAX_CELLS, math.isqrt(len(xids)))
        sample = xvec[np.linspace(0, len(xids) - 1, min(len(xids), 16 * n)).astype(np.int64)]
        centres = sample[np.linspace(0, len(sample) - 1, n).astype(np.int64)]
        for _ in range(3):
            order, first, _ = self._sorted(sample, centres)
            centres = np.add.reduceat(sample[order], first, axis=0) / np.diff(first, append=len(order))[:, None]
        order, first, distance = self._sorted(xvec, centres)
        self.vec, self.ids, self.edges = xvec[order], xids[order], np.append(first, len(order))
        self.radius = np.maximum.reduceat(distance, first)
        self.apart = np.maximum(self._distances(self.centres, self.centres)[0], 1e-30)

    @staticmethod
    def _distances(vec: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
        near = Shortlist(vec, centres)
        return np.sqrt(np.maximum(near.scores, 0) + near.tolerance), 2 * near.tolerance

    def _sorted(self, vec: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of vectors by their nearest centre, where each cell starts, and the sorted distances."""
        cell, distance, self.error = np.empty(len(vec), np.int64), np.empty(len(vec)), 0.0
        for s in range(0, len(vec), CELL_QUERIES):
            far, error = self._distances(vec[s : s + CELL_QUERIES], centres)
            cell[s : s + CELL_QUERIES], distance[s : s + CELL_QUERIES] = far.argmin(axis=1), far.min(axis=1)
            self.error = max(self.error, error)
        order = np.argsort(cell, kind="stable")
        held, first = np.unique(cell[order], return_index=True)
        self.centres = centres[held]
        return order, first, distance[order]

    def update(self, best: RunningTopK) -> None:
        """As ``best.update`` with all entries, for queries that ask for few."""
        far, error = self._distances(best.q, self.centres)
        own, rows = far.argmin(axis=1), np.arange(len(far))
        for cell in np.unique(own):
            self._compare(best, np.flatnonzero(own == cell), cell)
        best.settle()
        for row in np.flatnonzero(np.isinf(best.kth)):  # too few entries in the own cell: take the cells whose far edge is nearest
            edge = far[row] + self.radius
            order = np.argsort(edge)
            same = np.count_nonzero(self.ids == best.qids[row]) if best.exclude_self else 0
            enough = np.searchsorted(np.cumsum(np.diff(self.edges)[order]), best.ks[row] + same)
            if enough < len(order):
                best.kth[row] = (float(edge[order[enough]]) * (1 + 1e-5)) ** 2
        squares = far * far
        floor = (squares - squares[rows, own][:, None] - error - self.error) / (2 * self.apart[own])
        np.maximum(floor, np.sqrt(np.maximum(squares - error, 0)) - self.radius, out=floor)
        floor[rows, own] = np.inf
        for cell in np.argsort(floor.min(axis=0)):
            self._compare(best, np.flatnonzero(floor[:, cell] <= np.sqrt(best.kth) * (1 + 1e-5)), cell)
        best.settle()

    def _compare(self, best: RunningTopK, rows: np.ndarray, cell: int) -> None:
        start, end = self.edges[cell : cell + 2]
        step = QUERY_BLOCK_ELEMENTS // max(1, len(rows))  # a cell may hold most of the entries
        for s in range(start, end if len(rows) else start, step):
            part = slice(s, min(s + step, end))
            best.collect(rows, self.vec[part], self.ids[part])


def cells_of(xvec: np.ndarray, xids: np.ndarray) -> Cells | None:
    """Cells of many entries; None for few, or if a value isn't finite and distances say nothing."""
    return Cells(xvec, xids) if len(xids) >= CELL_ENTRIES and np.isfinite(xvec).all() else None


def _query_blocks(ks: np.ndarray, rows: int = QUERY_BLOCK_ELEMENTS // ENTRY_BLOCK_ROWS) -> Iterator[np.ndarray]:
    """Row groups of queries, sorted by k, so that those of a group keep about as many entries."""
    order = np.argsort(ks, kind="stable")
    for start in range(0, len(order), rows):
        yield order[start : start + rows]


def _long_list(qvec: np.ndarray, qid: int, k: int, xvec: np.ndarray, xids: np.ndarray, exclude_self: bool):
    """As ``RunningTopK`` for one query that asks for many entries: all are scored and sorted once."""
    if exclude_self:
        xvec, xids = xvec[xids != qid], xids[xids != qid]
    scores = exact_pair_scores(qvec[None], xvec, np.zeros(len(xids), np.int64), np.arange(len(xids)))
    order = np.lexsort((xids, scores))[:k]
    return np.full(len(order), qid), np.arange(1, len(order) + 1, dtype=np.int32), xids[order], scores[order]


def topk_parts(
    qvec: np.ndarray,
    qids: np.ndarray,
    ks: np.ndarray,
    xvec: np.ndarray,
    xids: np.ndarray,
    exclude_self: bool,
    cells: Cells | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ranked top-k of every query against all given entries, a bounded number of queries at a time.

    ``cells`` are those of the entries, if they were made.
    """
    kept = np.minimum(ks, len(xids))
    short = np.flatnonzero(kept <= LONG_LIST)
    if cells is not None:
        for block in _query_blocks(ks[short], CELL_QUERIES):
            sel = short[block]
            acc = RunningTopK(qvec[sel], qids[sel], ks[sel], exclude_self)
            cells.update(acc)
            yield acc.result()
        short = short[:0]
    for block in _query_blocks(ks[short]):
        sel = short[block]
        acc = RunningTopK(qvec[sel], qids[sel], ks[sel], exclude_self)
        for s in range(0, len(xids), ENTRY_BLOCK_ROWS):
            acc.update(xvec[s : s + ENTRY_BLOCK_ROWS], xids[s : s + ENTRY_BLOCK_ROWS])
        yield acc.result()
    for row in np.flatnonzero(kept > LONG_LIST):
        yield _long_list(qvec[row], qids[row], int(ks[row]), xvec, xids, exclude_self)


def topk_block(
    qvec: np.ndarray,
    qids: np.ndarray,
    ks: np.ndarray,
    xvec: np.ndarray,
    xids: np.ndarray,
    exclude_self: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranked top-k of every query against all given entries, at once."""
    cells = cells_of(xvec, xids) if len(qids) >= CELL_QUERIES else None
    outs = list(topk_parts(qvec, qids, ks, xvec, xids, exclude_self, cells))
    if not outs:
        e = np.zeros(0, dtype=np.int64)
        return e, e.astype(np.int32), e, e.astype(np.float64)
    qid, rank, eid, score = (np.concatenate(parts) for parts in zip(*outs))
    return qid, rank, eid, score


def _result_batch(qid, rank, eid, score, with_rank: bool) -> pa.RecordBatch:
    cols = [pa.array(qid, pa.int64())]
    names = ["query_id"]
    if with_rank:
        cols.append(pa.array(rank, pa.int32()))
        names.append("rank")
    cols += [pa.array(eid, pa.int64()), pa.array(score, pa.float64())]
    names += ["entry_id", "score"]
    return pa.RecordBatch.from_arrays(cols, names=names)


# ---------------------------------------------------------------------------------------------
# Spark plans


def _prepare(df: DataFrame, id_col: str, vec_col: str, k=None) -> DataFrame:
    cols = [F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).cast("array<float>").alias("vec")]
    if k is not None:
        kc = F.col(k) if isinstance(k, str) else F.lit(int(k))
        cols.append(kc.cast("bigint").alias("k"))
    return df.select(*cols)


def _vector_bytes(n: int, dim: int) -> int:
    return n * (dim * 4 + 24)


def _estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan (from file sizes for scans; nothing is read)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString()))
    except Exception:
        return 1 << 62


def _stats(df: DataFrame) -> tuple[int, int, int]:
    """Row count and the smallest and largest vector length, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("vec")).alias("lo"), F.max(F.size("vec")).alias("hi")).first()
    return int(row["n"]), int(row["lo"] or 0), int(row["hi"] or 0)


def knn_join(
    queries: DataFrame,
    entries: DataFrame,
    k: int | str,
    *,
    query_id: str = "query_id",
    query_vector: str = "embedding",
    entry_id: str = "chunk_int_id",
    entry_vector: str = "embedding",
    exclude_self: bool = False,
    strategy: str = "auto",
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Exact top-k entries of every query: ``query_id, rank, entry_id, score``.

    ``k`` is a literal or the name of a per-query column (rows with k <= 0 get no hits; a k
    above the entry count returns every entry, unpadded). With ``exclude_self`` an entry whose
    id equals the query id is never returned. Every vector must have the same length.
    """
    spark = queries.sparkSession
    q = _prepare(queries, query_id, query_vector, k).where(F.col("k") > 0)
    e = _prepare(entries, entry_id, entry_vector)
    n_q, q_lo, q_hi = _stats(q)
    if n_q == 0:
        return spark.createDataFrame([], RESULT_SCHEMA)
    if q_lo != q_hi:
        raise ValueError(f"question vectors have lengths {q_lo}..{q_hi}; validate vectors first")
    dim = q_hi
    q_bytes = _vector_bytes(n_q, dim)
    # The entry side is usually a large index: decide from the planner's size estimate (file
    # sizes, no scan) and count it exactly only when it might fit the broadcast budget. The
    # kernel checks every entry's length against the question dimension as it scores.
    e_bytes = _estimated_bytes(e)
    if e_bytes <= 4 * broadcast_bytes or e_bytes >= UNKNOWN_SIZE:
        n_e, e_lo, e_hi = _stats(e)
        if n_e == 0:
            return spark.createDataFrame([], RESULT_SCHEMA)
        if (e_lo, e_hi) != (dim, dim):
            raise ValueError(f"entry vectors have lengths {e_lo}..{e_hi}, questions {dim}; validate vectors first")
        e_bytes = _vector_bytes(n_e, dim)
    if strategy == "auto":
        if e_bytes <= broadcast_bytes and (e_bytes <= q_bytes or q_bytes > broadcast_bytes):
            strategy = "broadcast_entries"
        elif q_bytes <= broadcast_bytes:
            strategy = "broadcast_queries"
        else:
            strategy = "blocked"
    parallelism = default_parallelism(spark)
    kmax = None if isinstance(k, str) else int(k)
    if strategy == "broadcast_entries":
        return _broadcast_entries(q, e, exclude_self, parallelism)
    if strategy == "broadcast_queries":
        return _rank_candidates(_broadcast_queries(q, e, exclude_self, parallelism), F.broadcast(q.select("id", "k")), kmax)
    if strategy == "blocked":
        n_qb = max(1, math.ceil(q_bytes / block_bytes))
        n_eb = max(1, math.ceil(e_bytes / block_bytes))
        many = q.where(F.col("k") > LONG_LIST)
        n_many = many.count()
        if n_many == 0 or _vector_bytes(n_many, dim) > broadcast_bytes:
            return _rank_candidates(_blocked(q, e, exclude_self, n_qb, n_eb), q, kmax)
        found = _blocked(q.where(F.col("k") <= LONG_LIST), e, exclude_self, n_qb, n_eb)
        return _rank_candidates(found.unionByName(_broadcast_queries(many, e, exclude_self, parallelism)), q, kmax)
    raise ValueError(f"unknown strategy {strategy!r}")


def _collect_side(df: DataFrame, with_k: bool):
    table = df.toArrow()
    ids = table.column("id").to_numpy().astype(np.int64)
    vec = vectors_to_matrix(table.column("vec"), dtype=np.float32)
    ks = table.column("k").to_numpy().astype(np.int64) if with_k else None
    return ids, vec, ks


def _broadcast_entries(q: DataFrame, e: DataFrame, exclude_self: bool, parallelism: int) -> DataFrame:
    spark = q.sparkSession
    eids, evec, _ = _collect_side(e, with_k=False)
    cells = cells_of(evec, eids)
    if cells is not None:
        eids, evec = cells.ids, cells.vec  # the same arrays, which are sent once
    bc = spark.sparkContext.broadcast((eids, evec, cells))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xids, xvec, cells = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            qids = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            qvec = vectors_to_matrix(b.column(1), dtype=np.float32)
            ks = b.column(2).to_numpy(zero_copy_only=False).astype(np.int64)
            for qid, rank, eid, sc in topk_parts(qvec, qids, ks, xvec, xids, exclude_self, cells):
                yield _result_batch(qid, rank, eid, sc, with_rank=True)

    return spread(q, parallelism).mapInArrow(score, RESULT_SCHEMA)


def _entry_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for b in batches:
        if b.num_rows:
            ids = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            vec = vectors_to_matrix(b.column(1), dtype=np.float32)
            for s in range(0, len(ids), ENTRY_BLOCK_ROWS):
                yield ids[s : s + ENTRY_BLOCK_ROWS], vec[s : s + ENTRY_BLOCK_ROWS]


def _largest_scores(queries: tuple[np.ndarray, np.ndarray, np.ndarray], e: DataFrame, exclude_self: bool) -> np.ndarray:
    """For every query, a score that at least k entries don't exceed, and few more than k.

    Each task counts all scores of its entries in steps; a query's counts are added up in order
    of the steps' ends until they reach k. Infinite when there are fewer entries than k.
    """
    spark = e.sparkSession
    qids, qvec, ks = queries
    bc = spark.sparkContext.broadcast((qids, qvec))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vec = bc.value
        counts = np.zeros((len(ids), SCORE_STEPS + 1), dtype=np.int64)
        step, tolerance = None, 0.0
        for xids, xvec in _entry_blocks(batches):
            if step is None:
                longest = np.sqrt(np.einsum("ij,ij->i", xvec, xvec, dtype=np.float64).max())
                step = (np.sqrt(np.einsum("ij,ij->i", vec, vec, dtype=np.float64)) + longest) ** 2 / SCORE_STEPS + 1e-30
            for s in range(0, len(ids), QUERY_BLOCK_ELEMENTS // ENTRY_BLOCK_ROWS):
                rows = slice(s, s + QUERY_BLOCK_ELEMENTS // ENTRY_BLOCK_ROWS)
                near = Shortlist(vec[rows], xvec)
                tolerance = max(tolerance, near.tolerance)
                near.scores /= step[rows, None].astype(near.scores.dtype)
                at = np.clip(near.scores, 0, SCORE_STEPS).astype(np.int64)
                at += np.arange(len(at))[:, None] * (SCORE_STEPS + 1)
                if exclude_self:
                    own = _same_ids(ids[rows], xids)
                    np.subtract.at(counts[rows], (own[0], at[own] % (SCORE_STEPS + 1)), 1)
                counts[rows] += np.bincount(at.ravel(), minlength=counts[rows].size).reshape(-1, SCORE_STEPS + 1)
        row, at = np.nonzero(counts)
        if len(row):
            # a hundredth of a step covers the rounding of the division
            ends = np.where(at < SCORE_STEPS, (at + 1.01) * step[row] + tolerance, np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.astype(np.int32)), pa.array(ends), pa.array(counts[row, at])], names=["row", "score", "n"])

    counted = spread(e, default_parallelism(spark)).mapInArrow(count, "row int, score double, n bigint")
    wanted = spark.createDataFrame(pa.table({"row": pa.array(np.arange(len(ks), dtype=np.int32)), "k": pa.array(ks)}))
    reached = counted.withColumn("n", F.sum("n").over(Window.partitionBy("row").orderBy("score"))).join(F.broadcast(wanted), "row")
    limits = np.full(len(ks), np.inf)
    found = reached.where(F.col("n") >= F.col("k")).groupBy("row").agg(F.min("score").alias("score")).toArrow()
    limits[found.column("row").to_numpy()] = found.column("score").to_numpy()
    return limits


def _broadcast_queries(q: DataFrame, e: DataFrame, exclude_self: bool, parallelism: int) -> DataFrame:
    spark = q.sparkSession
    qids, qvec, ks = _collect_side(q, with_k=True)
    long = ks > LONG_LIST
    many = (qids[long], qvec[long], ks[long])
    limits = _largest_scores(many, e, exclude_self) if long.any() else np.zeros(0)
    bc = spark.sparkContext.broadcast((qids[~long], qvec[~long], ks[~long], *many[:2], limits))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vec, kk, long_ids, long_vec, largest = bc.value
        blocks = [RunningTopK(vec[sel], ids[sel], kk[sel], exclude_self) for sel in _query_blocks(kk)]
        for xids, xvec in _entry_blocks(batches):
            for acc in blocks:
                acc.update(xvec, xids)
            for s in range(0, len(long_ids), QUERY_BLOCK_ELEMENTS // ENTRY_BLOCK_ROWS):
                part = slice(s, s + QUERY_BLOCK_ELEMENTS // ENTRY_BLOCK_ROWS)
                rows, cols = Shortlist(long_vec[part], xvec).below(largest[part])
                sc = exact_pair_scores(long_vec[part], xvec, rows, cols)
                keep = sc <= largest[part][rows]
                if exclude_self:
                    keep &= long_ids[part][rows] != xids[cols]
                yield _result_batch(long_ids[part][rows[keep]], None, xids[cols[keep]], sc[keep], with_rank=False)
        for acc in blocks:
            qid, _, eid, sc = acc.result()
            if len(qid):
                yield _result_batch(qid, None, eid, sc, with_rank=False)

    return spread(e, parallelism).mapInArrow(score, CANDIDATE_SCHEMA)


def _blocked(q: DataFrame, e: DataFrame, exclude_self: bool, n_qb: int, n_eb: int) -> DataFrame:
    qb = q.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(n_qb)).cast("int")).withColumn(
        "eb", F.explode(F.sequence(F.lit(0), F.lit(n_eb - 1)))
    )
    # spread entries by row position, not by id, so one hot id cannot fill a block; each
    # partition is sorted first, so positions (and blocks) are the same on every task attempt
    # even when the input comes out of a shuffle in another order
    eb = (
        e.sortWithinPartitions("id", "vec")
        .withColumn("eb", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_eb)).cast("int"))
        .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(n_qb - 1))))
    )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return pa.Table.from_batches([], schema=pa.schema(
                [("query_id", pa.int64()), ("entry_id", pa.int64()), ("score", pa.float64())]))
        qids = left.column("id").to_numpy().astype(np.int64)
        qvec = vectors_to_matrix(left.column("vec"), dtype=np.float32)
        ks = left.column("k").to_numpy().astype(np.int64)
        xids = right.column("id").to_numpy().astype(np.int64)
        xvec = vectors_to_matrix(right.column("vec"), dtype=np.float32)
        qid, _, eid, sc = topk_block(qvec, qids, ks, xvec, xids, exclude_self)
        return pa.Table.from_batches([_result_batch(qid, None, eid, sc, with_rank=False)])

    return (
        qb.groupBy("qb", "eb")
        .cogroup(eb.groupBy("qb", "eb"))
        .applyInArrow(score, CANDIDATE_SCHEMA)
    )


def _rank_candidates(cands: DataFrame, q: DataFrame, kmax: int | None) -> DataFrame:
    """Global top-k per query from local candidate lists (at most k per task and query)."""
    ks = q.select(F.col("id").alias("query_id"), "k")
    w = Window.partitionBy("query_id").orderBy("score", "entry_id")
    ranked = cands.withColumn("rank", F.row_number().over(w))
    if kmax is not None:
        # a literal bound lets Spark cut each group before and after the shuffle
        ranked = ranked.where(F.col("rank") <= kmax)
    return (
        ranked.join(ks, "query_id")
        .where(F.col("rank") <= F.col("k"))
        .select("query_id", F.col("rank").cast("int"), "entry_id", "score")
    )
