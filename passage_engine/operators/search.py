"""Question validation, exact search over the vector index, and hit shaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passage_engine.operators.embedding import embed
from passage_engine.operators.knn import knn_join

SEARCH_TOP_K = 5
ANSWER_TOP_K = 3
DEFAULT_TOP_K = {"search": SEARCH_TOP_K, "answer": ANSWER_TOP_K}

TEXT_COLUMNS = ["source", "page_num", "chunk_index", "content"]
HIT_COLUMNS = ["query_id", "rank", "score", "chunk_int_id", *TEXT_COLUMNS]
# ranked hits (four numbers, about 40 bytes each) that may be shipped to every metadata task
HIT_BROADCAST_ROWS = 4_000_000


def validate_requests(questions: DataFrame, defaults: dict[str, int] | None = None) -> DataFrame:
    """Fill the endpoint's default ``top_k`` and flag bad requests.

    error is 'missing_query' for a NULL query, else 'bad_top_k' when top_k <= 0, else NULL.
    Empty queries are valid and top_k has no upper limit.
    """
    defaults = defaults or DEFAULT_TOP_K
    default = F.lit(None).cast("int")
    for endpoint, k in defaults.items():
        default = F.when(F.col("endpoint") == endpoint, F.lit(int(k))).otherwise(default)
    top_k = F.coalesce(F.col("top_k").cast("int"), default)
    return questions.select(
        "query_id",
        "endpoint",
        "query",
        top_k.alias("top_k"),
    ).withColumn(
        "error",
        F.when(F.col("query").isNull(), F.lit("missing_query")).when(F.col("top_k") <= 0, F.lit("bad_top_k")),
    )


def valid_requests(questions: DataFrame, endpoint: str) -> DataFrame:
    checked = validate_requests(questions)
    return checked.where((F.col("endpoint") == endpoint) & F.col("error").isNull())


def embed_questions(questions: DataFrame, encoder, batch_size: int = 256) -> DataFrame:
    """query_id plus the encoder's vector of the query exactly as typed (NULL queries dropped)."""
    q = questions.where(F.col("query").isNotNull())
    return embed(q, "query", encoder, batch_size=batch_size, on_error="raise")


def rank_entries(question_vectors: DataFrame, index_vectors: DataFrame, k: str | int = "top_k", **kw) -> DataFrame:
    """Every index entry (repeats included) ranked per question by (score, id): top k kept."""
    ranked = knn_join(
        question_vectors,
        index_vectors,
        k,
        query_id="query_id",
        query_vector="embedding",
        entry_id="chunk_int_id",
        entry_vector="embedding",
        **kw,
    )
    return ranked.withColumnRenamed("entry_id", "chunk_int_id")


def hit_bound(question_vectors: DataFrame, k: str | int = "top_k") -> int:
    """Most ranked hits a search can give: the sum over questions of their positive k."""
    if isinstance(k, int):
        n = F.count(F.lit(1)) * F.lit(max(0, k))
    else:
        n = F.sum(F.greatest(F.col(k).cast("bigint"), F.lit(0)))
    row = question_vectors.agg(n.alias("n")).first()
    return int(row["n"] or 0) if row is not None else 0


def one_per_chunk(metadata: DataFrame, columns: list[str]) -> DataFrame:
    """chunk_int_id and ``h``, a struct of ``columns``; the smallest chunk_id wins a shared id."""
    return metadata.groupBy("chunk_int_id").agg(F.min_by(F.struct(*columns), "chunk_id").alias("h"))


def attach_metadata(ranked: DataFrame, metadata: DataFrame, *, max_hits: int | None = None,
                    columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Inner join of ranked entries with ``columns`` of the metadata; the smallest chunk_id wins a shared id.

    The metadata is reduced to one row per id before the join, so no text is shuffled once per
    hit. When ``max_hits`` proves the hits small (at most ``HIT_BROADCAST_ROWS``), only the
    metadata of ranked ids is read on, and the hits are broadcast to it.
    """
    meta = metadata.select("chunk_int_id", *dict.fromkeys(["chunk_id", *columns]))
    small = max_hits is not None and max_hits <= HIT_BROADCAST_ROWS
    if small:
        ranked = F.broadcast(ranked)
        meta = meta.join(ranked.select("chunk_int_id"), "chunk_int_id", "left_semi")
    return ranked.join(one_per_chunk(meta, columns), "chunk_int_id").select("query_id", "rank", "score", "chunk_int_id", "h.*")


def search_hits(
    question_vectors: DataFrame,
    index_vectors: DataFrame,
    metadata: DataFrame,
    *,
    skip_negative_ids: bool = True,
    **kw,
) -> DataFrame:
    """Hits in the order top-k, rank, id filter, metadata lookup; dropped ranks are not refilled.

    ``skip_negative_ids=True`` drops entries with a negative id after ranking, as the original
    service does (about half of all hashed ids); False treats every id as valid.
    """
    ranked = rank_entries(question_vectors, index_vectors, **kw)
    if skip_negative_ids:
        ranked = ranked.where(F.col("chunk_int_id") >= 0)
    return attach_metadata(ranked, metadata, max_hits=hit_bound(question_vectors, kw.get("k", "top_k")))


def nest_hits(listed: DataFrame) -> DataFrame:
    """One row per request: error and its hits as a rank-ordered list (NULL when error)."""
    passage = ("content", "source", "chunk_int_id", "page_num", "chunk_index")
    items = F.transform("hits", lambda h: F.struct(h["rank"].alias("rank"), h["score"].alias("score"), *(h["passage"][c].alias(c) for c in passage)))
    return listed.select("query_id", "error", F.when(F.col("error").isNull(), F.array_sort(items)).alias("results"))


#: Added to every rank when lists are fused, so that first places don't outweigh being in both lists.
FUSION_RANK = 60


def fuse_hits(requests: DataFrame, keyword: DataFrame, vector: DataFrame) -> DataFrame:
    """One list from two: query_id, rank, score, chunk_id, keyword_rank, vector_rank.

    Both lists have query_id, rank and chunk_id; the lowest rank of a chunk counts. The score sums
    1 / (60 + rank) over the lists with the chunk. Ranks order by the score rounded to 12 decimals,
    then chunk_id, up to the request's ``top_k``.
    """
    names = ("keyword_rank", "vector_rank")
    lists = [hits.select("query_id", "chunk_id", *(F.when(F.lit(n == name), F.col("rank").cast("int")).alias(n) for n in names))
             for hits, name in zip((keyword, vector), names)]
    # dealt by request once, which serves the fusing, the ranking and the limit
    both = lists[0].unionByName(lists[1]).repartition("query_id").groupBy("query_id", "chunk_id").agg(*(F.min(n).alias(n) for n in names))
    share = [F.coalesce(1 / (FUSION_RANK + F.col(name)), F.lit(0.0)) for name in names]
    both = both.withColumn("score", share[0] + share[1])
    order = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "chunk_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).join(requests.select("query_id", "top_k"), "query_id")
    return ranked.where(F.col("rank") <= F.col("top_k")).select("query_id", "rank", "score", "chunk_id", "keyword_rank", "vector_rank")


PASSAGE = ["source", "page_num", "chunk_index", "content"]


def with_passage_digest(metadata: DataFrame) -> DataFrame:
    """The metadata with ``passage``: 16 bytes that tell passages apart by place and text."""
    parts = [F.coalesce(F.sha2(F.col(c).cast("string"), 256), F.lit("-")) for c in PASSAGE]
    return metadata.withColumn("passage", F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16))


def compare_hits(requests: DataFrame, before: DataFrame, after: DataFrame, passage: list[str] = PASSAGE) -> DataFrame:
    """How the passages of each request differ between two searches.

    A passage is its place and text, whatever its id; ``passage`` names the columns that tell it. Returns query_id, n_before, n_after and
    n_common (distinct passages), and first_change: the lowest rank at which the searches
    differ, NULL when they don't.
    """
    def passages(hits: DataFrame, name: str) -> DataFrame:
        return hits.select("query_id", "rank", F.struct(*passage).alias(name))

    ranks = passages(before, "old").join(passages(after, "new"), ["query_id", "rank"], "full")
    changes = ranks.where("NOT (old <=> new)").groupBy("query_id").agg(F.min("rank").alias("first_change"))
    found = passages(before, "passage").withColumn("was", F.lit(1)).unionByName(passages(after, "passage").withColumn("was", F.lit(0)))
    found = found.groupBy("query_id", "passage").agg(F.max("was").alias("before"), F.max(1 - F.col("was")).alias("after"))
    counts = found.groupBy("query_id").agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"), F.sum(F.col("before") * F.col("after")).alias("n_common"))
    joined = requests.select("query_id").join(counts, "query_id", "left").join(changes, "query_id", "left")
    return joined.select("query_id", *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_before", "n_after", "n_common")), F.col("first_change").cast("int"))
