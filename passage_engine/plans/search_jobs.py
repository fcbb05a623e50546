"""Search jobs: validate and embed question tables, search the saved index, shape the hits."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators import diagnostics as D
from passage_engine.operators import index as I
from passage_engine.operators import search as S
from passage_engine.operators.approximate import InvertedLists, ivf_search
from passage_engine.operators.file_search import search_in_files
from passage_engine.operators.hit_lists import listed_hits
from passage_engine.operators.keywords import build_keyword_index, keyword_hits
from passage_engine.plans.common import DIMENSION, chunk_store, default_encoder, named_encoder, saved_index, write_side_table
from passage_engine.plans.ingest_jobs import ingest
from passage_engine.session import default_parallelism, scratch_path, spread
from passage_engine.sources.tables import read_table


def questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions", ["query_id", "endpoint", "query", "top_k", "asked_at"])


def validate_requests(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Requests with defaults filled; rows with an error also go to a side table of rejects."""
    checked = S.validate_requests(questions(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    write_side_table(checked.where(F.col("error").isNotNull()), spark, "rejected_requests", target)
    return checked


def embed_questions(spark: SparkSession, data_dir: str, encoder=None) -> DataFrame:
    q = spread(questions(spark, data_dir).select("query_id", "query"), default_parallelism(spark))
    return S.embed_questions(q, encoder or default_encoder()).select("query_id", "embedding")


def question_vectors(requests: DataFrame, encoder=None, cached: list | None = None) -> DataFrame:
    """Vectors of requests (query_id, top_k, embedding), kept for the several passes of search.

    The persisted frame is appended to ``cached`` when given, so a caller that runs many
    batches (a stream) can release it.
    """
    spark = requests.sparkSession
    q = spread(requests.select("query_id", "query", "top_k"), default_parallelism(spark))
    vec = S.embed_questions(q, encoder or default_encoder())
    kept = vec.select("query_id", "top_k", "embedding").persist(StorageLevel.MEMORY_AND_DISK)
    if cached is not None:
        cached.append(kept)
    return kept


def ranked_requests(requests: DataFrame, vectors: DataFrame, *, skip_negative_ids: bool = True, encoder=None,
                    cached: list | None = None) -> DataFrame:
    """Ranked entries of requests (query_id, query, top_k): query_id, rank, score, chunk_int_id.

    Each distinct query text is embedded and ranked once, with the largest k asked for it; every
    request then keeps the ranks up to its own k. The grouping aggregates partially before its
    shuffle, so a question repeated by a tenth of all requests costs one kernel row instead of
    thousands. Ranks and filters depend only on the vector, so the hits are exactly those of
    searching every request on its own.
    """
    reqs = requests.select("query_id", "query", "top_k")
    groups = reqs.groupBy("query").agg(F.min("query_id").alias("rep_id"), F.max("top_k").alias("top_k"))
    reps = groups.select(F.col("rep_id").alias("query_id"), "query", "top_k")
    ranked = S.rank_entries(question_vectors(reps, encoder, cached), vectors)
    if skip_negative_ids:
        ranked = ranked.where(F.col("chunk_int_id") >= 0)
    members = reqs.join(groups.select("query", "rep_id"), "query").select("query_id", "top_k", "rep_id")
    return (
        ranked.withColumnRenamed("query_id", "rep_id")
        .join(members, "rep_id")
        .where(F.col("rank") <= F.col("top_k"))
        .select("query_id", "rank", "score", "chunk_int_id")
    )


def search_requests(
    requests: DataFrame,
    vectors: DataFrame,
    metadata: DataFrame,
    *,
    skip_negative_ids: bool = True,
    encoder=None,
    dedupe: bool = True,
    cached: list | None = None,
    columns: list[str] = S.TEXT_COLUMNS,
) -> DataFrame:
    """Hits of requests (query_id, query, top_k) against a loaded index.

    With ``dedupe`` each distinct query text is searched once (``ranked_requests``). ``columns`` of
    the metadata are looked up last, when every request has its hits.
    """
    reqs = requests.select("query_id", "query", "top_k")
    if not dedupe:
        return S.search_hits(question_vectors(reqs, encoder, cached), vectors, metadata,
                             skip_negative_ids=skip_negative_ids).select("query_id", "rank", "score", "chunk_int_id", *columns)
    hits = ranked_requests(reqs, vectors, skip_negative_ids=skip_negative_ids, encoder=encoder, cached=cached)
    return S.attach_metadata(hits, metadata, max_hits=S.hit_bound(reqs), columns=columns)


def listed_requests(requests: DataFrame, valid: DataFrame, vectors: DataFrame, metadata: DataFrame, columns: list[str], **search) -> DataFrame:
    """All ``requests``, each with the list of its hits; those of ``valid`` (query_id, query, top_k) are searched."""
    ranked = ranked_requests(valid, vectors, **search)
    most = S.hit_bound(valid.select(F.least("top_k", F.lit(vectors.count())).alias("top_k")))
    return listed_hits(requests, ranked, metadata, columns, most)


def _hits(spark: SparkSession, data_dir: str, endpoint: str, skip_negative_ids: bool, columns: list[str] = S.TEXT_COLUMNS) -> DataFrame:
    vectors, metadata = saved_index(spark, data_dir)
    requests = S.valid_requests(questions(spark, data_dir), endpoint)
    return search_requests(requests, vectors, metadata, skip_negative_ids=skip_negative_ids, columns=columns)


def search_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-k hits of every valid search request, with the original negative-id rule."""
    return _hits(spark, data_dir, "search", skip_negative_ids=True)


def search_questions_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """As search_questions, but negative ids are valid hits."""
    return _hits(spark, data_dir, "search", skip_negative_ids=False)


def search_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, metadata = saved_index(spark, data_dir)
    checked = S.validate_requests(questions(spark, data_dir)).where(F.col("endpoint") == "search")
    return S.nest_hits(listed_requests(checked.select("query_id", "error"), checked.where("error IS NULL"), vectors, metadata, S.TEXT_COLUMNS))


def lost_hit_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid search request: slots ranked, lost to negative ids, lost to missing metadata."""
    vectors, metadata = saved_index(spark, data_dir)
    requests = S.valid_requests(questions(spark, data_dir), "search")
    # every ranked entry is counted once, in one pass that keeps none of them
    described = metadata.select("chunk_int_id").distinct().withColumn("described", F.lit(1))
    counts = S.rank_entries(question_vectors(requests), vectors).join(described, "chunk_int_id", "left").groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_ranked"),
        F.count(F.when(F.col("chunk_int_id") < 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("chunk_int_id") >= 0, F.col("described"))).alias("n_returned"),
    )
    out = requests.select("query_id", F.col("top_k").alias("k")).join(counts, "query_id", "left")
    z = F.lit(0)
    n_ranked = F.coalesce("n_ranked", z)
    n_negative = F.coalesce("n_negative", z)
    n_returned = F.coalesce("n_returned", z)
    return out.select(
        "query_id",
        F.col("k").cast("int"),
        n_ranked.cast("int").alias("n_ranked"),
        n_negative.cast("int").alias("n_negative"),
        (n_ranked - n_negative - n_returned).cast("int").alias("n_orphan"),
        n_returned.cast("int").alias("n_returned"),
    )


def source_retrieval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, metadata = saved_index(spark, data_dir)
    return D.source_retrieval_counts(_hits(spark, data_dir, "search", skip_negative_ids=True, columns=["source"]), metadata)


def question_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.question_groups(questions(spark, data_dir))


def approximate_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid search requests answered from an inverted-file index over the saved vectors."""
    vectors, _ = saved_index(spark, data_dir)
    requests = S.valid_requests(questions(spark, data_dir), "search")
    return ivf_search(question_vectors(requests), vectors, "top_k")


def keyword_search(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Valid search requests answered by shared words, from an inverted index built at ``target``."""
    root = target or scratch_path(spark, "keyword_index")
    _, metadata = saved_index(spark, data_dir)
    build_keyword_index(metadata, root)
    requests = S.valid_requests(questions(spark, data_dir), "search")
    hits = keyword_hits(requests, root)
    return hits.join(metadata.dropDuplicates(["chunk_id"]), "chunk_id").select(
        "query_id", "rank", "score", "chunk_id", "source", "page_num", "chunk_index", "content")


def search_saved_index(requests: DataFrame, paths: I.IndexPaths, columns: list[str] = S.TEXT_COLUMNS) -> DataFrame:
    """Hits of requests (query_id, query, top_k), encoded as the index at ``paths`` was.

    The index names its encoder. An index without a name, or with one that this session lacks,
    fails here, before anything is searched. Every indexed chunk can be a hit.
    """
    spark = requests.sparkSession
    record = I.current_record(spark, paths)
    if record.encoder is None:
        raise LookupError(f"the index at {paths.root} doesn't name its encoder")
    encoder = named_encoder(spark, record.encoder)
    return search_requests(requests, *I.load_index(spark, paths), skip_negative_ids=False, encoder=encoder, columns=columns)


def index_uploads(spark: SparkSession, data_dir: str, root: str, encoder=None) -> I.IndexPaths:
    """Ingest all uploads and build an index of their chunks, both under ``root``."""
    encoder = encoder or HashingEncoder(384)
    chunks = ingest(read_table(spark, data_dir, "uploads"), f"{root}/chunk_vectors", f"{root}/parse_errors", f"{root}/folder_state", encoder=encoder)
    paths = I.IndexPaths(f"{root}/index")
    I.build_index(chunks, paths, encoder=encoder.name)
    return paths


def search_uploads(spark: SparkSession, data_dir: str, target: str | None = None, encoder=None) -> DataFrame:
    """From landed files to hits: ingest all uploads, index their chunks, answer the valid search requests."""
    paths = index_uploads(spark, data_dir, target or scratch_path(spark, "search_uploads"), encoder)
    return search_saved_index(S.valid_requests(questions(spark, data_dir), "search"), paths)


def search_growing_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Save the index as inverted lists at ``target``, add the chunk store to them, and search the valid requests.

    The recall after the addition is recorded in ``recall`` under ``target``.
    """
    lists = InvertedLists(spark, target or scratch_path(spark, "inverted_lists"))
    lists.build(saved_index(spark, data_dir)[0], DIMENSION)
    lists.add(chunk_store(spark, data_dir))
    asked = question_vectors(S.valid_requests(questions(spark, data_dir), "search"))
    lists.record_recall(asked)
    return lists.search(asked)


def search_within_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best passages of every logged request with a question, from the files that it names."""
    requests = read_table(spark, data_dir, "request_log", ["log_id", "query", "sources"]).withColumnRenamed("log_id", "query_id")
    asked = S.embed_questions(spread(requests, default_parallelism(spark)), default_encoder()).withColumn("top_k", F.lit(S.SEARCH_TOP_K))
    vectors, metadata = saved_index(spark, data_dir)
    hits = search_in_files(asked.persist(StorageLevel.MEMORY_AND_DISK), I.repaired_vectors(vectors, metadata).drop("n_dropped"), metadata)
    return hits.withColumnRenamed("query_id", "log_id")


def hybrid_search(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Valid search requests answered from shared words and vectors together."""
    root = target or scratch_path(spark, "keyword_index")
    _, metadata = saved_index(spark, data_dir)
    build_keyword_index(metadata, root)
    requests = S.valid_requests(questions(spark, data_dir), "search")
    fused = S.fuse_hits(requests, keyword_hits(requests, root), _hits(spark, data_dir, "search", skip_negative_ids=False, columns=["chunk_id"]))
    texts = metadata.dropDuplicates(["chunk_id"]).select("chunk_id", "source", "content")
    return fused.join(texts, "chunk_id").select("query_id", "rank", "score", "chunk_id", "keyword_rank", "vector_rank", "source", "content")


def preview_index_change(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Per valid search request, which of its passages an index in line with the chunk store would change.

    The new index is built at ``target``, beside the saved one, which stays as it is.
    """
    paths = I.IndexPaths(target or scratch_path(spark, "index_preview"))
    I.build_index(I.latest_valid_chunks(chunk_store(spark, data_dir)), paths)
    requests = S.valid_requests(questions(spark, data_dir), "search")
    # texts are digested once per chunk: a request may have 100,000 hits
    before, after = (
        search_requests(requests, vectors, S.with_passage_digest(metadata), skip_negative_ids=False, columns=["passage"])
        for vectors, metadata in (saved_index(spark, data_dir), I.load_index(spark, paths))
    )
    return S.compare_hits(requests, before, after, ["passage"])
