"""Request jobs: parse, validate, normalise, derive and encode scoring requests against the field contract."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.functions.text import composite_key
from cardguard.operators import encode as enc
from cardguard.operators import requests as rq
from cardguard.operators.lookup import lookup
from cardguard.plans.common import split_transactions
from cardguard.plans.features import ADDR_COMBINED_LIMIT, ADDR_LIMITS, CARD_LIMITS, _fit_card_buckets
from cardguard.sources.tables import LABEL, request_fields, score_requests

LOOKUP_LIMITS = {**CARD_LIMITS, **ADDR_LIMITS}


def parsed_requests(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[rq.Field]]:
    """Distinct requests with their parsed ``fields`` map, and the field contract."""
    contract = rq.load_contract(request_fields(spark, data_dir))
    parsed = rq.parse_requests(score_requests(spark, data_dir))
    return rq.with_values(parsed, contract), contract


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request's body as a map of field name to value text; unparseable bodies give null."""
    reqs, _ = parsed_requests(spark, data_dir)
    return reqs.select("request_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"), "fields")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request's first failing check against the contract (null when it passes)."""
    reqs, contract = parsed_requests(spark, data_dir)
    return reqs.select("request_id", rq.validation_error(contract).alias("error"))


def check_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-typed fields of each request whose value holds a decimal point or a comma."""
    reqs, contract = parsed_requests(spark, data_dir)
    return reqs.select("request_id", rq.integer_format_violations(contract).alias("fields"))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request and contract field: output name, raw text and number where allowed."""
    reqs, contract = parsed_requests(spark, data_dir)
    return reqs.select("request_id", F.inline(rq.normalized_fields(contract)))


def format_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's raw field values as the decision log's text line, in contract order."""
    reqs, contract = parsed_requests(spark, data_dir)
    return reqs.select("request_id", rq.log_line(contract).alias("raw_line"))


def derived_values(reqs: DataFrame, contract: list[rq.Field], spark: SparkSession) -> DataFrame:
    """``(request_id, encoded_name, result)`` for fields with a formula, evaluated over the raw value.

    Each formula is a SQL expression over ``value``; one that does not analyse, or
    fails on a value, gives null. Absent or empty values give null.
    """
    # Expressions take over from the session, when they are built, whether a failure ends the query.
    strict = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        return _derived_values(reqs, contract, spark)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", strict)


def _derived_values(reqs: DataFrame, contract: list[rq.Field], spark: SparkSession) -> DataFrame:
    usable = []
    for f in contract:
        if not f.encoded_func:
            continue
        try:
            spark.range(1).select(F.lit("x").alias("value")).select(F.expr(f.encoded_func)).schema
            usable.append(f)
        except Exception:  # a formula that does not analyse yields null for that field
            usable.append(replace(f, encoded_func=None))
    entries = [F.struct(F.lit(f.output_name).alias("encoded_name"), F.col(rq.value_col(f)).alias("value"),
                        F.lit(f.name).alias("field")) for f in usable]
    if not entries:
        return reqs.select("request_id").limit(0).select(
            "request_id", F.lit(None).cast("string").alias("encoded_name"), F.lit(None).cast("int").alias("result"))
    long = reqs.select("request_id", F.inline(F.array(*entries)))
    result = F.lit(None).cast("int")
    for f in usable:
        if f.encoded_func:
            expr = F.expr(f.encoded_func).try_cast("int")
            result = F.when(F.col("field") == F.lit(f.name), F.when(F.col("value").isNotNull(), expr)).otherwise(result)
    return long.select("request_id", "encoded_name", result.alias("result"))


def derive_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract formula evaluated on the request's raw value of its field."""
    reqs, contract = parsed_requests(spark, data_dir)
    return derived_values(reqs, contract, spark)


def fit_request_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup column and train value: the fraud rate of its bucket (rare values share 'other')."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *LOOKUP_LIMITS])
    return enc.target_rate_table(_fit_card_buckets(txn, boundary, LOOKUP_LIMITS))


def lookup_encodings(reqs: DataFrame, contract: list[rq.Field], rates: DataFrame) -> DataFrame:
    """``(request_id, encoded_name, encoded)`` for fields with a lookup: the rate of v, else of v + '.0'."""
    fields = [f for f in contract if f.encoded_list]
    entries = [F.struct(F.lit(f.output_name).alias("encoded_name"), F.lit(f.encoded_list).alias("list"),
                        F.col(rq.value_col(f)).alias("v")) for f in fields]
    long = reqs.select("request_id", F.inline(F.array(*entries)))
    table = rates.select(F.struct("column", "value").alias("k"), "rate")
    first = lookup(long, F.struct(F.col("list").alias("column"), F.col("v").alias("value")), table, "k",
                   ["rate"]).withColumnRenamed("rate", "r1")
    second = lookup(first, F.struct(F.col("list").alias("column"), F.concat(F.col("v"), F.lit(".0")).alias("value")),
                    table, "k", ["rate"]).withColumnRenamed("rate", "r2")
    return second.select("request_id", "encoded_name", F.coalesce("r1", "r2").alias("encoded"))


def encode_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and address codes of each request encoded with fraud-rate lookups learned from train."""
    reqs, contract = parsed_requests(spark, data_dir)
    return lookup_encodings(reqs, contract, fit_request_lookups(spark, data_dir))


def fit_address_lookup(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train buckets of addr1 and addr2, and per train ``addr2_addr1`` key its bucket and fraud rate."""
    txn, boundary = split_transactions(spark, data_dir, [LABEL, *ADDR_LIMITS])
    parts = _fit_card_buckets(txn, boundary, ADDR_LIMITS)
    bucketed = enc.bucket_columns(txn, parts, list(ADDR_LIMITS)).withColumn(
        "addr", composite_key("addr2", "addr1"))
    combined = enc.target_rate_table(_fit_card_buckets(bucketed, boundary, {"addr": ADDR_COMBINED_LIMIT}))
    return parts, combined.select("value", "bucket", "rate")


def composite_address_encoding(reqs: DataFrame, parts: DataFrame, addr_table: DataFrame) -> DataFrame:
    """``(request_id, addr_key, encoded)``: the request's ``addr2_addr1`` key and its train fraud rate."""
    table = parts.select(F.struct("column", "value").alias("k"), "bucket")
    out = reqs.select("request_id", rq.present_value("addr1").alias("v1"), rq.present_value("addr2").alias("v2"))
    for i, col in ((1, "addr1"), (2, "addr2")):
        v = F.col(f"v{i}")
        out = lookup(out, F.struct(F.lit(col).alias("column"), v.alias("value")), table, "k", ["bucket"]) \
            .withColumnRenamed("bucket", f"b{i}a")
        out = lookup(out, F.struct(F.lit(col).alias("column"), F.concat(v, F.lit(".0")).alias("value")), table, "k",
                     ["bucket"]).withColumnRenamed("bucket", f"b{i}b")
        out = out.withColumn(f"p{i}", F.coalesce(f"b{i}a", f"b{i}b", F.lit("nan")))
    out = out.withColumn("addr_key", F.when(~((F.col("p1") == "nan") & (F.col("p2") == "nan")),
                                            F.concat(F.col("p2"), F.lit("_"), F.col("p1"))))
    kept = addr_table.select("value", "rate")
    # the shared rate of rare and unseen keys: one number
    other_row = addr_table.filter(F.col("bucket") == enc.RARE).select("rate").first()
    other_value = other_row["rate"] if other_row else None
    out = lookup(out, "addr_key", kept, "value", ["rate"])
    encoded = F.when(F.col("addr_key").isNotNull(), F.coalesce(F.col("rate"), F.lit(other_value).cast("double")))
    return out.select("request_id", "addr_key", encoded.alias("encoded"))


def encode_composite_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's two-part address encoded by the train fraud rate of the combined address."""
    reqs, _ = parsed_requests(spark, data_dir)
    parts, addr_table = fit_address_lookup(spark, data_dir)
    return composite_address_encoding(reqs, parts, addr_table)


def stream_request_validation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Validate requests as a stream with a checkpoint; return the output table once the input is drained.

    A rerun resumes from the checkpoint: requests already written are not
    written again, and copies seen before are dropped.
    """
    from cardguard.session import work_path
    from cardguard.sources.tables import table_path
    from cardguard.streaming.requests import start_validation

    contract = rq.load_contract(request_fields(spark, data_dir))
    from cardguard.plans.modeling import data_signature

    target = out_path or work_path(spark, f"streams/request_validation-{data_signature(spark, data_dir, 'score_requests')}")
    query = start_validation(spark, table_path(data_dir, "score_requests"), contract, f"{target}/table",
                             f"{target}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{target}/table")
