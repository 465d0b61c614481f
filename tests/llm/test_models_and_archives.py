"""Learned operators by held-out accuracy, embeddings by brute force, archives by round trip."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardguard.llm import embedding_dedup, language_id, toxicity, warc
from cardguard.llm.common import class_sample, components

# Syllables of two invented languages.
TONGUES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["scht", "ung", "eit", "ö"]}


def invented(rng, tongue, n):
    return " ".join("".join(rng.choices(TONGUES[tongue], k=rng.randint(1, 4))) for _ in range(n))


# Components

def test_components_of_chains_stars_and_pairs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 400)] + [(900, 800), (800, 900), (5, 5), (None, 3)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 400)} | {800: 800, 900: 800}
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


# Language

def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layer = language_id.Layer(3, rng)
    layer.inputs, layer.state = layer.inputs.astype(np.float64), layer.state.astype(np.float64)
    x, want = rng.integers(0, 5, (6, 4)), rng.normal(size=(6, 3, 4))
    loss = lambda: sum(float((k[-1] * w).sum()) for k, w in zip(layer.forward(x), want))
    for weights, found in zip((layer.inputs, layer.state), layer.backward(x, layer.forward(x), want)):
        for at in [(0, 0), (4, 1), (8, 2)]:
            base, step = weights[at], 1e-6
            weights[at] = base + step
            up = loss()
            weights[at] = base - step
            down = loss()
            weights[at] = base
            assert found[at] == pytest.approx((up - down) / (2 * step), abs=1e-3)


def test_languages_are_learned_and_odd_texts_are_unknown(spark, make_docs):
    rng = random.Random(1)
    langs = [rng.choice("ab") * 2 for _ in range(300)]
    texts = [invented(rng, tongue, rng.randint(3, 120)) for tongue in langs] + [None, "", "12 !! 34"]
    docs = make_docs(texts, langs=[*langs, "aa", None, "bb"])
    tagger = language_id.fit_tagger(docs.where("doc_id < 200").select("text", "lang", docs["doc_id"].alias("id")), steps=120)
    got = {r["id"]: r for r in language_id.identify(docs, tagger).collect()}
    assert np.mean([got[i]["lang_pred"] == langs[i] for i in range(200, 300)]) > 0.95
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (300, 301, 302)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language_id.identify(docs, None).collect()} == {"und"}


def test_rare_classes_are_sampled_like_common_ones(spark):
    rows = spark.range(20_000).selectExpr("id", "concat('text ', id) text", "if(id < 19990, 'aa', 'bb') lang")
    taken = {r["lang"]: (r["n"], r["all"]) for r in class_sample(rows.union(rows), "lang", 200).groupBy("lang").agg(
        F.count("*").alias("n"), F.sum("weight").alias("all")).collect()}
    assert taken["bb"] == (10, 10) and 150 < taken["aa"][0] < 300 and abs(taken["aa"][1] / 19_990 - 1) < 0.3
    assert language_id.fit_tagger(rows, fit_docs=200, steps=1).languages == ["aa", "bb"]


def test_a_language_of_short_texts_only_is_learned(spark):
    rng = random.Random(6)
    rows = [(i, invented(rng, "ab"[i % 2] * 2, 60)[:40 if i % 2 else None], "ab"[i % 2] * 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    tagger = language_id.fit_tagger(docs.where("id < 200"), steps=120)
    got = {r["id"]: r["lang_pred"] for r in language_id.identify(docs, tagger, id_col="id").collect()}
    assert np.mean([got[i] == lang for i, _, lang in rows[200:]]) > 0.95


def test_long_texts_are_read_to_the_end():
    rng = random.Random(2)
    pieces = [(invented(rng, t, 40).encode(), i) for _ in range(60) for i, t in enumerate(TONGUES)]
    tagger = language_id.ByteTagger(list(TONGUES)).fit([p for p, _ in pieces], np.array([i for _, i in pieces]), steps=120)
    mostly_second = (invented(rng, "aa", 300) + " " + invented(rng, "bb", 3_000)).encode()
    p = tagger.predict([mostly_second, b"", mostly_second[:700]])
    assert p[0, 1] > 0.7 and p[2, 0] > 0.7 and (p[1] == 0).all()
    assert np.allclose(p[[0, 2]].sum(1), 1, atol=1e-4)


# Toxicity. The insults are made up for the test.

def test_toxic_documents_are_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words, bad = invented(rng, "aa", rng.randint(20, 80)).split(), rng.random() < 0.25
        for _ in range(rng.randint(2, 5) if bad else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["you idiot", "zorgface", "scum", "Moron!"]))
        rows.append((i, " ".join(words), int(bad)))
    table = spark.createDataFrame([*rows, (600, None, 0), (601, "", None)], "id long, text string, toxic int")
    model = toxicity.ToxicityModel(table, table.where("id < 400 or id >= 600").select("id", "toxic"), trees=5)
    assert "zorgface" in model.lexicon
    score = {r["id"]: r["score"] for r in model.score(table).collect()}
    assert len(score) == 602 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= 0.3) == bool(bad) for i, _, bad in rows[400:]]) > 0.97


def test_without_labels_every_score_is_zero(spark):
    table = spark.createDataFrame([(1, "a", None)], "id long, text string, toxic int")
    assert [r["score"] for r in toxicity.ToxicityModel(table, table).score(table).collect()] == [0.0]


def test_disguised_insults_count():
    insults, none = frozenset([b"idiot", b"scum"]), frozenset()
    at = toxicity.FEATURES.index("disguised")
    assert toxicity.measure("an 1d10t and s.c.u.m", {}, insults, none)[at] == 2
    assert toxicity.measure("an idiot", {}, insults, none)[at] == 0


# Embeddings

def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(500, 16))
    base[100:160] = base[0] + 0.25 * rng.normal(size=(60, 16))
    base[200:230] = base[1]
    labels = [int(i % 2) for i in range(500)]
    rows = [(i, labels[i], [float(x) for x in v]) for i, v in enumerate(base)]
    odd = [(500, 1, None), (501, 1, [0.0] * 16), (502, 1, [float("nan")] * 16), (503, None, rows[0][2]), (504, 1, [1.0, None]),
           (505, 0, [float("inf")] * 16), (None, 0, rows[0][2])]
    table = spark.createDataFrame([*rows, *odd], "id long, label int, vector array<double>")
    got = {r["id"]: r for r in embedding_dedup.link_vectors(table, cell_rows=20, group_rows=25).collect()}
    unit = base / np.linalg.norm(base, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    found = np.array([got[i]["n_links"] for i in range(500)])
    assert (found <= near.sum(1)).all() and found.sum() >= 0.9 * near.sum()
    assert {got[i]["component"] for i in range(201, 230, 2)} == {got[1]["component"]}
    assert all(got[i]["n_links"] == 0 and got[i]["component"] == i for i in [*range(500, 506), None])
    assert embedding_dedup.link_vectors(table.limit(0)).collect() == []


def test_vectors_of_every_length_link(spark):
    rows = [(i, 1, [1.0 + i, 2.0, 3.0]) for i in range(0, 90, 30)] + [(100, 1, [1.0, 5.0]), (101, 1, [1.0, 5.0]), (102, 1, [7.0]), (103, 1, [8.0])]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows, "id long, label int, vector array<double>"))
    assert {r["id"]: r["component"] for r in got.collect() if r["n_links"]} == {30: 30, 60: 30, 100: 100, 101: 100, 102: 102, 103: 102}


# Archives

def parse_warc(record):
    """Fields and content of one record, read as a WARC file is."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    size = int(fields[b"Content-Length"])
    assert rest[size:] == b"\r\n\r\n"
    return fields, rest[:size]


def test_archive_round_trip(spark, tmp_path):
    long, short = "é" * 40_000, "same short page"
    pages = [(1, "http://a/", long), (2, None, long), (3, "http://b/\r\nX: y", short), (4, "http://c/", short), (5, "", None),
             (6, "http://d/", "x" * 1000), (7, "http://d/", "x" * 1000), (8, "http://d/", "x" * 999), (9, "u", "x" * 999)]
    table = spark.createDataFrame(pages, "id long, url string, html string")
    warc.write_archive(table.selectExpr("id", "url", "encode(html, 'UTF-8') as payload"), f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 5
    rows = warc.read_archive(spark, f"{tmp_path}/archive").withColumn("record", warc.record_bytes()).collect()
    assert len(rows) == len(pages)
    html = {i: (h or "").encode() for i, _, h in pages}
    revisits = {1: b"<urn:record:2>", 6: b"<urn:record:7>"}
    for r in rows:
        fields, content = parse_warc(bytes(r["record"]))
        assert bytes(r["payload"]) == html[r["id"]]
        assert fields[b"WARC-Payload-Digest"].decode() == "sha1:" + hashlib.sha1(html[r["id"]]).hexdigest()
        assert fields.get(b"WARC-Refers-To") == revisits.get(r["id"])
        body = content.split(b"\r\n\r\n", 1)[1]
        assert body == (b"" if r["id"] in revisits else html[r["id"]])
