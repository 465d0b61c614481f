import math
import os
import tempfile
from datetime import datetime

import duckdb
import pytest

from cardguard.session import build_session

TABLES = ["card_txn", "card_identity", "model_scores", "score_requests",
          "request_fields", "email_domain_map"]


def data_root():
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf="0.01"):
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", app_name="cardguard-tests", shuffle_partitions=8,
                      **{"spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data01():
    return sf_dir("0.01")


@pytest.fixture(scope="session")
def data001():
    return sf_dir("0.001")


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck01(data01):
    return duck(data01)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalize(rows):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def assert_matches_sql(df, con, sql, ordered=False):
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in con.sql(sql).fetchall()]
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g, w = [tuple(_norm(x) for x in r) for r in got], [tuple(_norm(x) for x in r) for r in want]
    else:
        g, w = normalize(got), normalize(want)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
