"""Request validation as a Structured Streaming query.

Requests are read as a stream of appended Parquet files. Resent copies are
dropped with streaming de-duplication on ``request_id`` (its state lives in the
checkpoint, so a copy arriving in any later batch, or late by ``received_at``,
adds nothing). The Parquet file sink commits each micro-batch through its own
log, and the checkpoint records progress, so the query can stop and restart at
any point without losing or repeating a row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardguard.operators import requests as rq
from cardguard.session import local_dir


def stream_folder(source: str) -> tuple[str, str | None]:
    """A stream reads a folder; a single local file is read as its folder filtered to that file's name."""
    local = local_dir(source)
    if local and os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return source, None


def validation_stream(stream: DataFrame, contract: list[rq.Field]) -> DataFrame:
    """One row per distinct request in the stream: request_id and its first failing check (or null)."""
    distinct = stream.dropDuplicates(["request_id"])
    parsed = rq.with_values(rq.parse_requests(distinct), contract)
    return parsed.select("request_id", rq.validation_error(contract).alias("error"))


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests as a stream, from a folder of Parquet files that grows or from a single file."""
    folder, pattern = stream_folder(source)
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select("request_id", "received_at", "body")


def start_decisions(spark: SparkSession, source: str, decide: Callable[[DataFrame], DataFrame], target: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decide requests as they arrive, into the tables ``target/table`` and ``target/log``.

    Each micro-batch has a folder of its own in both tables. If the job stops between the two
    writes, the restarted query runs the same micro-batch again and overwrites both, so
    nothing is lost or doubled. ``decide`` returns ``request_id``, ``received_at``,
    ``result`` and what else the log keeps, with the ``day`` it is partitioned by.
    """
    requests = request_stream(spark, source, max_files_per_trigger).dropDuplicates(["request_id"])

    def land(batch: DataFrame, number: int) -> None:
        decided = decide(batch).persist()
        try:
            decided.select("request_id", "received_at", "result").write.mode("overwrite").parquet(f"{target}/table/batch={number}")
            decided.write.mode("overwrite").partitionBy("day").parquet(f"{target}/log/batch={number}")
        finally:
            decided.unpersist()

    return (requests.writeStream.foreachBatch(land).option("checkpointLocation", f"{target}/checkpoint")
            .trigger(availableNow=True).start())


def start_validation(spark: SparkSession, source: str, contract: list[rq.Field], out_path: str,
                     checkpoint: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the validation stream from a folder of request files into a Parquet table."""
    out = validation_stream(request_stream(spark, source, max_files_per_trigger), contract)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)
