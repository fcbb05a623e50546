"""Answering a stream in which clients send requests again: each request is answered once.

The state holds, for each request_id, when it was last answered. It outlives batches and
restarts, and is dropped once no later arrival can depend on it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from passage_engine.backends.encoder import HashingEncoder
from passage_engine.operators import generation as G
from passage_engine.operators import search as S
from passage_engine.operators.file_search import search_in_files
from passage_engine.session import default_parallelism, spread

DAY = 24 * 3600
REQUEST = "log_id bigint, request_id bigint, query string, sources array<string>"


def to_answer(requests: DataFrame, again_after: int = DAY, late: str = "10 minutes") -> DataFrame:
    """Requests of a stream (log_id, request_id, query, sources, received_at) that are due an answer.

    A request is due unless one with the same request_id was answered less than ``again_after``
    seconds before. Requests without a question pass through and count for nothing. Arrivals may
    be up to ``late`` behind the latest one of earlier batches; Spark drops those further behind.
    """
    period = again_after * 1_000_000

    def decide(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        answered = state.get[0] if state.exists else None
        rows = pd.concat(frames).sort_values(["received_us", "log_id"])
        due = []
        for received, query in zip(rows["received_us"], rows["query"]):
            again = query is not None and (answered is None or received - answered >= period)
            if again:
                answered = int(received)
            due.append(again or query is None)
        if answered is not None:
            forget_at = (answered + period) // 1000 + 1
            if forget_at > state.getCurrentWatermarkMs():
                state.update((answered,))
                state.setTimeoutTimestamp(forget_at)
            elif state.exists:
                state.remove()
        yield rows.loc[due, ["log_id", "request_id", "query", "sources"]]

    timed = requests.withWatermark("received_at", late).select(
        "log_id", "request_id", "query", "sources", "received_at", F.unix_micros("received_at").alias("received_us"))
    return timed.groupBy("request_id").applyInPandasWithState(
        decide, REQUEST, "answered bigint", "append", GroupStateTimeout.EventTimeTimeout)


def answer_once_stream(requests: DataFrame, vectors: DataFrame, metadata: DataFrame, out: str, checkpoint: str, *,
                       top_k: int = S.ANSWER_TOP_K, encoder=None) -> StreamingQuery:
    """Answer what has arrived, by quotation from the files each request names, and stop.

    Writes ``out/answers/key=E`` and, for requests without a question, ``out/rejected/key=E``. A
    batch that is replayed after a stop replaces its own folders.
    """
    encoder = encoder or HashingEncoder(64)

    def batch(due: DataFrame, epoch: int) -> None:
        due = spread(due, default_parallelism(due.sparkSession)).persist(StorageLevel.MEMORY_AND_DISK)
        due.where("query IS NULL").select("log_id", "request_id").write.mode("overwrite").parquet(f"{out}/rejected/key={epoch}")
        asked = S.embed_questions(due.withColumnRenamed("log_id", "query_id"), encoder)
        asked = asked.withColumn("top_k", F.lit(top_k)).persist(StorageLevel.MEMORY_AND_DISK)
        contexts = G.collect_contexts(search_in_files(asked, vectors, metadata))
        found = asked.join(contexts, "query_id", "left").select(
            F.col("query_id").alias("log_id"), "request_id", "query",
            F.coalesce("retrieved_contexts", F.array().cast("array<string>")).alias("contexts"))
        answers = found.select("log_id", "request_id", "contexts", G.quote_column("query", "contexts")["answer"].alias("answer"))
        answers.write.mode("overwrite").parquet(f"{out}/answers/key={epoch}")
        asked.unpersist()
        due.unpersist()

    return to_answer(requests).writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint).queryName("answer_once").trigger(availableNow=True).start()
