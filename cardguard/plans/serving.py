"""The two served models and everything scored with them.

``train_served_models`` prepares the features (the fitted recipe), trains
models A and B on the train split and saves, under one folder: the recipe,
both models with their feature order, the target-rate lookups, the scored
train and test tables and CSV statistics of features and predictions. The
scoring jobs load those artefacts (training them first when absent) so that
transactions and requests are encoded by exactly the encoders the models were
trained with. Both models score a row in one pass over Arrow batches.

The decision log is append-only, never receives a request twice and is
partitioned by day, so a short listing of the newest decisions reads only the
last days.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.functions.columns import col
from cardguard.functions.time import TIME_ORIGIN
from cardguard.operators import models as ml
from cardguard.operators import requests as rq
from cardguard.operators.ensembles import Trees, load_trees, score_with
from cardguard.operators.lookup import map_column
from cardguard.plans.evaluation import SERVED_THRESHOLD, cascade_result
from cardguard.plans.features import fit_target_lookups
from cardguard.plans.modeling import data_signature, preset_key
from cardguard.plans.profiling import describe_frame
from cardguard.plans.recipe import Preparation, fit_preparation, joined_transactions
from cardguard.session import path_exists, save_table, work_path
from cardguard.sources.lookups import write_lookups
from cardguard.sources.tables import (KEY, LABEL, TIME, email_domain_map, identity_schema, request_fields,
                                      score_requests, table_path, transaction_schema)
from cardguard.streaming.requests import start_decisions

MODELS = {"proba_a": ml.PRESET_A, "proba_b": ml.PRESET_B}


def artefact_path(spark: SparkSession, data_dir: str, presets: Mapping[str, ml.Preset] = MODELS) -> str:
    """Where the artefacts of these tables and presets are kept."""
    made_of = [*(data_signature(spark, data_dir, t) for t in ("card_txn", "card_identity", "email_domain_map")),
               *map(preset_key, presets.values())]
    return work_path(spark, f"served/{hashlib.sha1('|'.join(made_of).encode()).hexdigest()[:16]}")


def _ready(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_complete/_SUCCESS")


def train_served_models(spark: SparkSession, data_dir: str, out_path: str | None = None,
                        presets: Mapping[str, ml.Preset] = MODELS) -> DataFrame:
    """Train both models on prepared train features, save all artefacts, and return scored test rows."""
    path = out_path or artefact_path(spark, data_dir, presets)
    if not _ready(spark, path):
        joined, boundary = joined_transactions(spark, data_dir)
        joined = save_table(joined, "joined")
        prep = fit_preparation(joined, email_domain_map(spark, data_dir))
        prep.save(f"{path}/recipe")
        prepared, features = save_table(prep.transform(joined), "prepared"), prep.features
        train = prepared.filter(F.col("split") == "train")
        train = ml.with_weight(train, LABEL, ml.positive_weight(train, LABEL))
        for name, preset in presets.items():
            ml.save_model(ml.fit_boosted(train, features, LABEL, preset, KEY), features, f"{path}/{name}")
        models = {n: load_trees(spark, f"{path}/{n}")[0] for n in presets}
        score_prepared(models, prepared, features, [KEY, LABEL, "split"]) \
            .write.mode("overwrite").partitionBy("split").parquet(f"{path}/scored")
        write_lookups(fit_target_lookups(joined, boundary), f"{path}/lookups")
        describe_frame(prepared.filter(F.col("split") == "test"), features) \
            .write.mode("overwrite").option("header", True).csv(f"{path}/stats/features")
        describe_frame(spark.read.parquet(f"{path}/scored"), ["proba_a", "proba_b", "pred_a", "pred_b"]) \
            .write.mode("overwrite").option("header", True).csv(f"{path}/stats/predictions")
        spark.createDataFrame([(_dt.datetime.now(_dt.timezone.utc).isoformat(),)], "done string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/_complete")
    out = spark.read.parquet(f"{path}/scored")
    return out.filter(F.col("split") == "test").select(KEY, LABEL, "proba_a", "proba_b", "pred_a", "pred_b")


def score_prepared(models: Mapping[str, Trees], prepared: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Both models' fraud probabilities and 0/1 decisions (``> 0.5``) for prepared rows."""
    scored = score_with(models, prepared, features, keep)
    return scored.select("*", *[(F.col(f"proba_{m}") > SERVED_THRESHOLD).cast("int").alias(f"pred_{m}") for m in ("a", "b")])


def load_served(spark: SparkSession, data_dir: str, presets: Mapping[str, ml.Preset] = MODELS
                ) -> tuple[str, Preparation, dict[str, Trees], list[str]]:
    """The saved recipe and models (trained first when the folder is not complete)."""
    path = artefact_path(spark, data_dir, presets)
    if not _ready(spark, path):
        train_served_models(spark, data_dir, path, presets)
    prep = Preparation.load(spark, f"{path}/recipe")
    return path, prep, {n: load_trees(spark, f"{path}/{n}")[0] for n in presets}, prep.features


def score_transactions_batch(spark: SparkSession, data_dir: str, out_path: str | None = None,
                             presets: Mapping[str, ml.Preset] = MODELS) -> DataFrame:
    """Score the test split with the saved models and write each transaction's decision."""
    path, prep, models, features = load_served(spark, data_dir, presets)
    joined, _ = joined_transactions(spark, data_dir)
    test = prep.transform(joined.filter(F.col("split") == "test"))
    scored = score_with(models, test, features, [KEY, LABEL])
    target = out_path or f"{path}/decisions/transactions"
    scored.withColumn("result", cascade_result(F.col("proba_a"), F.col("proba_b"))).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- requests

def request_rows(reqs: DataFrame, contract: list[rq.Field], prep: Preparation) -> DataFrame:
    """Requests (after ``with_values``) as raw transaction rows: contract fields typed as the tables declare.

    A code with a fitted lookup is matched as written, else with '.0' added;
    the request's receive time stands in for the transaction time.
    """
    types = {f.name: f.dataType for f in list(transaction_schema().fields) + list(identity_schema().fields)}
    buckets = prep.settings.get("buckets", {})
    cols = {}
    for f in contract:
        if f.name not in types:
            continue
        value = F.col(rq.value_col(f))
        if f.name in buckets:
            known = buckets[f.name]
            dotted = F.concat(value, F.lit(".0"))
            value = (F.when(map_column(value, known).isNotNull(), value)
                     .when(map_column(dotted, known).isNotNull(), dotted).otherwise(value))
        typ = types[f.name]
        if typ.simpleString() in ("double", "float", "bigint"):
            value = F.col(rq.number_col(f)).cast(typ)
        cols[f.name] = value.cast(typ)
    seconds = (F.unix_timestamp(F.col("received_at").cast("timestamp")) -
               F.unix_timestamp(F.lit(TIME_ORIGIN).cast("timestamp"))).cast("long")
    missing = [F.lit(None).cast(t).alias(n) for n, t in types.items() if n not in cols and n not in (KEY, TIME)]
    return reqs.select("request_id", "received_at", "error", "__line",
                       *[v.alias(k) for k, v in cols.items()], seconds.alias(TIME),
                       F.col("request_id").alias(KEY), *missing)


def decide_requests(reqs: DataFrame, contract: list[rq.Field], prep: Preparation, models: Mapping[str, Trees],
                    features: list[str]) -> DataFrame:
    """One row per request of ``(request_id, received_at, body)``: its result, raw field line and encoded record as JSON."""
    parsed = rq.with_values(rq.parse_requests(reqs), contract)
    checked = parsed.withColumn("error", rq.validation_error(contract)).withColumn("__line", rq.log_line(contract))
    kept = ("request_id", "received_at", "error", "__line")
    prepared = prep.transform(request_rows(checked, contract, prep), keep=kept)
    record = F.to_json(F.struct(*[col(c).alias(c) for c in features]))
    scored = score_with(models, prepared.withColumn("__record", record), features, [*kept, "__record"])
    failed = F.col("error").isNotNull()
    return scored.select(
        "request_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.when(failed, F.concat(F.lit("ERROR: "), "error")).otherwise(cascade_result(F.col("proba_a"), F.col("proba_b"))).alias("result"),
        F.col("__line").alias("raw_line"), F.when(~failed, F.col("__record")).alias("encoded"))


def append_decisions(decisions: DataFrame, log_path: str) -> None:
    """Append decisions to the log, skipping requests it already holds (so reruns add nothing)."""
    spark = decisions.sparkSession
    fresh = decisions
    if path_exists(spark, log_path):
        logged = spark.read.schema(decisions.select("request_id").schema).parquet(log_path)
        fresh = decisions.join(logged, "request_id", "left_anti")
    log_rows(fresh).write.mode("append").partitionBy("day").parquet(log_path)


def log_rows(decisions: DataFrame) -> DataFrame:
    """Decisions with the time of scoring and the day that the log is partitioned by."""
    return decisions.withColumn("scored_at", F.current_timestamp()).withColumn("day", F.to_date("received_at"))


def newest_decisions(spark: SparkSession, log_path: str, limit: int | None = None) -> DataFrame:
    """The log newest first. With ``limit``, only the last days that hold as many rows are read."""
    log = spark.read.schema("request_id long, received_at timestamp_ntz, result string, day date").parquet(log_path)
    if limit is not None:
        days = sorted({m[1] for f in log.inputFiles() if (m := re.search("/day=([0-9-]+)/", f))}, reverse=True)
        found, since = 0, None
        for since in days:
            found += log.filter(F.col("day") == since).count()
            if found >= limit:
                break
        log = log.filter(F.col("day") >= since) if found >= limit else log
    rows = log.select("request_id", "received_at", "result").orderBy(F.desc("received_at"), F.desc("request_id"))
    return rows if limit is None else rows.limit(limit)


def score_requests_batch(spark: SparkSession, data_dir: str, log_path: str | None = None,
                         presets: Mapping[str, ml.Preset] = MODELS) -> DataFrame:
    """Validate, encode and score each distinct request with both served models; log every decision."""
    path, prep, models, features = load_served(spark, data_dir, presets)
    contract = rq.load_contract(request_fields(spark, data_dir))
    decisions = save_table(decide_requests(score_requests(spark, data_dir), contract, prep, models, features), "decisions")
    append_decisions(decisions, log_path or f"{path}/decision_log")
    return decisions.select("request_id", "received_at", "result")


def recent_decisions(spark: SparkSession, data_dir: str, limit: int | None = None,
                     presets: Mapping[str, ml.Preset] = MODELS) -> DataFrame:
    """Score the requests that the log lacks, then list it newest first."""
    log_path = f"{artefact_path(spark, data_dir, presets)}/decision_log"
    score_requests_batch(spark, data_dir, log_path, presets)
    return newest_decisions(spark, log_path, limit)


def score_requests_stream(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          presets: Mapping[str, ml.Preset] = MODELS) -> DataFrame:
    """Score requests as they arrive; each one lands in the output and the log exactly once."""
    path, prep, models, features = load_served(spark, data_dir, presets)
    contract = rq.load_contract(request_fields(spark, data_dir))
    target = out_path or f"{path}/stream"
    start_decisions(spark, table_path(data_dir, "score_requests"),
                    lambda batch: log_rows(decide_requests(batch, contract, prep, models, features)), target).awaitTermination()
    return spark.read.parquet(f"{target}/table").select("request_id", "received_at", "result")
