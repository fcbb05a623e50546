"""Search within the files that a request names."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passage_engine.operators import search as S
from passage_engine.operators.grouped_knn import knn_in_groups


def search_in_files(questions: DataFrame, vectors: DataFrame, metadata: DataFrame) -> DataFrame:
    """Hits of questions (query_id, embedding, top_k, sources) among the chunks of their files.

    NULL ``sources`` search everything, an empty list nothing. NULL entries, repeats and unknown
    names change nothing; names compare byte for byte. A chunk belongs to the file that its
    metadata names, that of the smallest chunk_id if several chunks share the id. ``vectors``
    holds ids that have metadata, so ranks have no gaps. Negative ids are valid.
    """
    everywhere = questions.where(F.col("sources").isNull()).select("query_id", "embedding", "top_k")
    named = questions.where(F.col("sources").isNotNull()).select("query_id", "embedding", F.col("top_k").alias("k"), F.col("sources").alias("groups"))
    files = metadata.groupBy("chunk_int_id").agg(F.min_by("source", "chunk_id").alias("group"))
    ranked = S.rank_entries(everywhere, vectors).select("query_id", "rank", "chunk_int_id", "score")
    ranked = ranked.unionByName(knn_in_groups(named, vectors.join(files, "chunk_int_id"))).persist(StorageLevel.MEMORY_AND_DISK)
    return S.attach_metadata(ranked, metadata, max_hits=S.hit_bound(questions))
