"""Scoring requests as they arrive, with Structured Streaming.

A request may arrive several times (retries, stored copies), at any distance; only its
first copy counts. Spark's state store remembers every request id with the time of the
batch that brought it. There is no watermark, so nothing is lost or repeated however late
it comes, and the cost of a batch depends on its own requests, not on the age of the stream.

Results are appended as *attempts*. A batch counts once its attempt is noted in the
table of commits; of a batch that was retried after a failure only one attempt counts.
Nothing is ever deleted. Progress lives in a checkpoint folder, so a stopped stream
resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import scoring

REQUEST_SCHEMA = "request_id bigint, sent_at timestamp, received_at timestamp, body string"
REJECT_SCHEMA = "request_id bigint, received_at timestamp, reason string"
SCORE_SCHEMA = "request_id bigint, prediction double, predicted_probability double"
COMMIT_SCHEMA = "batch_id bigint, attempt string"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of requests from the Parquet files in ``source``, which may also be a glob."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


class ResultTable:
    """An append-only table in which every batch counts exactly once."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        for folder, columns in ((f"{path}/rows", f"{schema}, attempt string"), (f"{path}/commits", COMMIT_SCHEMA)):
            spark.createDataFrame([], columns).write.mode("append").parquet(folder)

    def read(self) -> DataFrame:
        """The rows of all committed batches."""
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        counted = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).select("attempt")
        rows = self.spark.read.schema(f"{self.schema}, attempt string").parquet(f"{self.path}/rows")
        return rows.join(counted, "attempt", "left_semi").drop("attempt")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        rows.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{self.path}/rows")
        commit = self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def first_arrivals(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, body) of every request, in the batch that brings it first.

    Of several copies in that batch the earliest received one counts. All rows of a batch
    carry the batch's time, which a repeated batch keeps. An id whose first and latest
    time are equal has therefore arrived in this batch only.
    """
    timed = requests.withColumn("batch_time", F.current_timestamp())
    seen = timed.groupBy("request_id").agg(
        F.min("batch_time").alias("first_time"),
        F.max("batch_time").alias("latest_time"),
        F.min("received_at").alias("received_at"),
        F.min_by("body", "received_at").alias("body"),
    )
    return seen.filter("first_time = latest_time").select("request_id", "received_at", "body")


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hands each batch's new requests to ``handle``, until all that has arrived is done."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    # Keeps the state on the executors' disks, where it may outgrow their memory.
    conf.set(STATE_STORE, ROCKS_DB)
    try:
        writer = first_arrivals(stream).writeStream.outputMode("update").foreachBatch(handle)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("request_id", "received_at", "reason")


def quarantine_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Appends (request_id, received_at, reason) of rejected requests to ``out``; returns all of them."""
    rejects = ResultTable(spark, out, REJECT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rejects.append(_rejected(scoring.parse_requests(batch)), batch_id)

    _run(request_stream(spark, source, files_per_batch), checkpoint, handle)
    return rejects.read()


def score_stream(
    spark: SparkSession, model, source: str, scores_out: str, rejects_out: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Scores accepted requests with ``model`` (loaded once by the caller) and quarantines the rest.

    Returns all scores. The rejects are read with ``ResultTable(spark, rejects_out, REJECT_SCHEMA).read()``.
    """
    scores, rejects = ResultTable(spark, scores_out, SCORE_SCHEMA), ResultTable(spark, rejects_out, REJECT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = scoring.parse_requests(batch).persist()
        accepted = parsed.filter(F.col("reason").isNull()).select("request_id", "received_at", *scoring.REQUEST_FIELDS)
        scores.append(scoring.score_requests(accepted, model), batch_id)
        rejects.append(_rejected(parsed), batch_id)
        parsed.unpersist()

    _run(request_stream(spark, source, files_per_batch), checkpoint, handle)
    return scores.read()
