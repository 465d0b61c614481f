import json
import math
import re

import pandas as pd
import pytest

from cardguard.operators import requests as rq
from cardguard.plans import requests as rp


def expected_error(body, contract):
    """Brute-force statement of the contract check, written independently of the Spark job."""
    try:
        obj = json.loads(body, object_pairs_hook=lambda pairs: pairs, parse_float=str, parse_int=str,
                         parse_constant=str)
    except ValueError:
        return "Invalid Body"
    if not isinstance(obj, list):
        return "Invalid Body"
    values = {}
    for k, v in obj:
        if isinstance(v, list):
            v = "[]" if not v else "x"
        values[k] = v
    names = [f.name for f in contract]
    order = []
    for k, _ in obj:
        if k not in order:
            order.append(k)
    unknown = [k for k in order if k not in names]
    if unknown:
        return "Unknown Parameters: " + ", ".join(unknown)

    def empty(v):
        return v is None or (isinstance(v, str) and (re.fullmatch(r"[ \t\n\r\f\v]*", v) or
                                                     re.sub(r"\s", "", v) in ("[]", "{}")))

    def number(v):
        if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", v):
            return None
        x = float(v)
        return x if math.isfinite(x) else None

    req = [f.name for f in contract if f.required and empty(values.get(f.name))]
    if req:
        return "Required Parameters: " + ", ".join(req)
    bad = [f.name for f in contract if f.type in ("number", "decimal") and not empty(values.get(f.name))
           and number(values[f.name]) is None]
    if bad:
        return "Invalid Number Parameters: " + ", ".join(bad)
    out = []
    for f in contract:
        if f.type in ("number", "decimal") and not empty(values.get(f.name)):
            x = number(values[f.name])
            if (f.min_value is not None and x < f.min_value) or (f.max_value is not None and x > f.max_value):
                out.append(f.name)
    if out:
        return "Out of Range Parameters: " + ", ".join(out)
    return None


def test_validation_matches_brute_force(spark, data01):
    reqs, contract = rp.parsed_requests(spark, data01)
    got = {r.request_id: r.error for r in rp.validate_requests(spark, data01).collect()}
    bodies = {r.request_id: r.body for r in reqs.select("request_id", "body").collect()}
    assert len(got) == len(bodies)
    mismatched = [i for i, b in bodies.items() if expected_error(b, contract) != got[i]]
    assert not mismatched, [(i, got[i], expected_error(bodies[i], contract)) for i in mismatched[:3]]


def test_parse_keeps_number_text_order_and_null():
    # made-up request bodies for the test
    assert rq.parse_object('{"b": 12.50, "a": "x ", "c": null, "d": [], "e": {"k": 1}}') == {
        "b": "12.50", "a": "x ", "c": None, "d": "[]", "e": '{"k": 1}'}
    assert rq.parse_object('{"a": 1, "a": 2}') == {"a": "2"}
    assert rq.parse_object("[1, 2]") is None
    assert rq.parse_object("nope") is None
    assert rq.parse_object("{}") == {}
    assert rq.parse_object('{"a": 1} x') is None


def test_edge_values(spark):
    # made-up contract and requests for the test
    fields = spark.createDataFrame(
        [("amt", 1, "decimal", "true", 0.0, 100.0, None, None, None),
         ("code", 2, "number", "false", None, None, None, None, None),
         ("kind", 3, "radio", "True", None, None, None, None, None)],
        "name string, position int, type string, required string, min_value double, max_value double, "
        "encoded_name string, encoded_list string, encoded_func string")
    contract = rq.load_contract(fields)
    assert [f.required for f in contract] == [True, False, False]
    reqs = spark.createDataFrame(
        [(1, '{"amt": " "}'), (2, '{"amt": "0"}'), (3, '{"amt": "7,5"}'), (4, '{"amt": "100.5"}'),
         (5, '{"amt": "5", "foo": "x"}'), (6, '{"amt": "NaN"}'), (7, '{"amt": "5", "code": "1.5"}'),
         (8, '{"amt": "\\t"}'), (9, 'not json'), (10, '{"amt": []}')],
        "request_id long, body string")
    parsed = rq.with_values(rq.parse_requests(reqs), contract)
    got = {r.request_id: r.error for r in parsed.select("request_id", rq.validation_error(contract).alias("error")).collect()}
    assert got == {1: "Required Parameters: amt", 2: None, 3: "Invalid Number Parameters: amt",
                   4: "Out of Range Parameters: amt", 5: "Unknown Parameters: foo",
                   6: "Invalid Number Parameters: amt", 7: None, 8: "Required Parameters: amt",
                   9: "Invalid Body", 10: "Required Parameters: amt"}
    ints = {r.request_id: r.fields for r in parsed.select("request_id", rq.integer_format_violations(contract)
                                                           .alias("fields")).collect()}
    assert ints[7] == ["code"] and ints[2] == []
    lines = {r.request_id: r.line for r in parsed.select("request_id", rq.log_line(contract).alias("line")).collect()}
    assert lines[3] == "7;5, -, -"


def test_stream_survives_restart(spark, data01, tmp_path):
    from cardguard.streaming.requests import start_validation
    src = tmp_path / "requests"
    raw = spark.read.parquet(f"{data01}/score_requests.parquet")
    ids = sorted(r.request_id for r in raw.select("request_id").distinct().collect())
    cut = ids[len(ids) // 2]
    raw.filter(f"request_id <= {cut}").write.parquet(str(src / "part1"))
    contract = rq.load_contract(spark.read.parquet(f"{data01}/request_fields.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    pattern_src = str(src)
    spark.conf.set("spark.sql.streaming.fileSource.cleaner.numThreads", "1")
    q = start_validation(spark, pattern_src + "/*", contract, out, ckpt)
    q.awaitTermination()
    first = spark.read.parquet(out).count()
    # the second delivery repeats every request of the first (resent copies) and adds the rest
    raw.write.parquet(str(src / "part2"))
    q = start_validation(spark, pattern_src + "/*", contract, out, ckpt)
    q.awaitTermination()
    final = spark.read.parquet(out)
    assert first > 0
    assert final.count() == final.select("request_id").distinct().count() == len(ids)
    batch = {r.request_id: r.error for r in rp.validate_requests(spark, data01).collect()}
    assert {r.request_id: r.error for r in final.collect()} == batch


def test_few_parsed_bodies_are_held_at_once():
    bodies = pd.Series(['{"a": 1}'] * (2 * rq.PARSED_AT_ONCE + 1))
    parts = list(rq.parse_body.func(iter([bodies])))
    assert [len(p) for p in parts] == [rq.PARSED_AT_ONCE, rq.PARSED_AT_ONCE, 1]
    assert all(fields == {"a": "1"} for p in parts for fields in p)
