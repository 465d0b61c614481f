"""The decision log: each request once, newest first from the last days, and exactly once from a stream."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cardguard.plans.serving import append_decisions, log_rows, newest_decisions
from cardguard.streaming.requests import start_decisions

START = datetime.datetime(2018, 1, 1)


def requests(spark, ids):
    return spark.createDataFrame([(i, START + datetime.timedelta(hours=6 * i), f"r{i}") for i in ids],
                                 "request_id long, received_at timestamp_ntz, body string")


def decide(batch):
    return log_rows(batch.withColumnRenamed("body", "result"))


def test_appending_again_adds_only_new_requests(spark, tmp_path):
    log = str(tmp_path / "log")
    (tmp_path / "log").mkdir()
    decisions = lambda *ids: requests(spark, ids).withColumnRenamed("body", "result")
    for batch in ((1, 2), (1, 2), (2, 3)):
        append_decisions(decisions(*batch), log)
    assert sorted(r["request_id"] for r in spark.read.parquet(log).collect()) == [1, 2, 3]
    append_decisions(decisions(1), str(tmp_path / "new"))
    assert spark.read.parquet(str(tmp_path / "new")).count() == 1


def test_a_short_listing_reads_the_last_days_only(spark, tmp_path):
    log = str(tmp_path / "log")
    append_decisions(requests(spark, range(20)).withColumnRenamed("body", "result"), log)
    assert [r["request_id"] for r in newest_decisions(spark, log).collect()] == list(range(19, -1, -1))
    assert len(newest_decisions(spark, log, 50).collect()) == 20
    for old in (tmp_path / "log" / "day=2018-01-01").glob("*.parquet"):
        old.write_bytes(b"unreadable")
        old.with_name(f".{old.name}.crc").unlink()
    assert [r["request_id"] for r in newest_decisions(spark.newSession(), log, 6).collect()] == list(range(19, 13, -1))


def test_a_stop_between_the_two_writes_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    source, target = str(tmp_path / "in"), str(tmp_path / "out")
    requests(spark, range(5)).coalesce(1).write.parquet(source)
    start_decisions(spark, source, decide, target).awaitTermination()
    requests(spark, range(3, 9)).coalesce(1).write.mode("append").parquet(source)   # 3 and 4 are resent
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if "/log/" in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(0).write), "parquet", stop)
    with pytest.raises(StreamingQueryException):
        start_decisions(spark, source, decide, target).awaitTermination()
    monkeypatch.undo()
    assert spark.read.parquet(f"{target}/table").count() == 9 and spark.read.parquet(f"{target}/log").count() == 5
    for _ in range(2):
        start_decisions(spark, source, decide, target).awaitTermination()
    for table in ("table", "log"):
        rows = spark.read.parquet(f"{target}/{table}").groupBy("request_id", "result").count().orderBy("request_id").collect()
        assert [tuple(r) for r in rows] == [(i, f"r{i}", 1) for i in range(9)]
