"""Request encodings, column pruning and the projection against plain pandas versions on whole tables."""

import json
import math
import re

import numpy as np
import pandas as pd
import pytest

from cardguard.plans import requests

LIMITS = {"card2": 200, "card3": 200, "card5": 200, "addr1": 1000, "addr2": 50}


def split(data_dir, columns):
    """Distinct transactions in time order, and how many of them are train."""
    txn = pd.read_parquet(f"{data_dir}/card_txn.parquet", columns=["TransactionID", "TransactionDT", "isFraud", *columns])
    txn = txn.drop_duplicates("TransactionID").sort_values(["TransactionDT", "TransactionID"])
    return txn, 3 * len(txn) // 4


@pytest.fixture(scope="module")
def coded(data01):
    txn, n = split(data01, LIMITS)
    return txn[:n]


@pytest.fixture(scope="module")
def bodies(data01):
    """Each request's values as text; arrays and objects are left out, as only a parser keeps their exact text."""
    table = pd.read_parquet(f"{data01}/score_requests.parquet").drop_duplicates("request_id")
    read = lambda body: json.loads(body, parse_int=str, parse_float=str, parse_constant=str)
    return {i: {k: v for k, v in read(body).items() if not isinstance(v, bool)} for i, body in zip(table["request_id"], table["body"])}


def filled(value):
    return isinstance(value, str) and bool(value.strip(" \t\n\r\f\v")) and re.sub(r"\s", "", value) not in ("[]", "{}")


def known(value, values):
    """The request's code as train spells it, with or without a decimal."""
    return next((w for w in (value, f"{value}.0") if w in values), None) if filled(value) else None


def same(got, want):
    return got == want or (got is not None and want is not None and math.isclose(got, want, rel_tol=1e-9))


def test_normalized_values(spark, data01, bodies):
    fields = pd.read_parquet(f"{data01}/request_fields.parquet").set_index("name")
    rows = requests.normalize_records(spark, data01).collect()
    assert len(rows) == len(bodies) * len(fields) == len({(r["request_id"], r["field"]) for r in rows})
    for r in rows:
        field, value = fields.loc[r["field"]], bodies[r["request_id"]].get(r["field"])
        assert r["encoded_name"] == (field["encoded_name"] or r["field"])
        if isinstance(value, (list, dict)):
            continue
        raw = value if filled(value) else None
        number = raw and not field["encoded_list"] and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", raw, re.A)
        assert (r["raw"], r["number"]) == (raw, float(raw) if number else None)


def test_codes_take_their_train_fraud_rate(spark, data01, bodies, coded):
    fields = pd.read_parquet(f"{data01}/request_fields.parquet").dropna(subset=["encoded_list"])
    rates = {}
    for column, limit in LIMITS.items():
        groups = coded.groupby(column)["isFraud"].agg(["size", "sum"])
        rare = groups[groups["size"] < limit].sum()
        rates[column] = {v: g["sum"] / g["size"] if g["size"] >= limit else rare["sum"] / rare["size"] for v, g in groups.iterrows()}
    got = {(r["request_id"], r["encoded_name"]): r["encoded"] for r in requests.encode_by_lookup(spark, data01).collect()}
    assert len(got) == len(bodies) * len(fields)
    for f in fields.itertuples():
        for i, body in bodies.items():
            want = rates[f.encoded_list].get(known(body.get(f.name), rates[f.encoded_list]))
            assert same(got[i, f.encoded_name or f.name], want)


def test_addresses_take_their_combined_fraud_rate(spark, data01, bodies, coded):
    buckets = {c: {v: v if n >= LIMITS[c] else "other" for v, n in coded[c].value_counts().items()} for c in ("addr1", "addr2")}
    keys = coded["addr2"].map(buckets["addr2"]).fillna("nan") + "_" + coded["addr1"].map(buckets["addr1"]).fillna("nan")
    groups = coded.groupby(keys)["isFraud"].agg(["size", "mean", "sum"])
    rare = groups[groups["size"] < 50].sum()
    other = rare["sum"] / rare["size"] if rare["size"] else None
    rows = requests.encode_composite_address(spark, data01).collect()
    assert len(rows) == len(bodies)
    for r in rows:
        one, two = (buckets[c].get(known(bodies[r["request_id"]].get(c), buckets[c]), "nan") for c in ("addr1", "addr2"))
        key = None if one == two == "nan" else f"{two}_{one}"
        common = key in groups.index and groups.loc[key, "size"] >= 50
        assert r["addr_key"] == key
        assert same(r["encoded"], None if key is None else groups.loc[key, "mean"] if common else other)
