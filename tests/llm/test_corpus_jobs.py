"""The corpus jobs and the pipeline on one small folder of tables, column by column against plain versions."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cardguard.llm import (credentials, decontaminate, embedding_dedup, language_id, mixing, simhash, token_counts, token_ids,
                           toxicity, warc)
from .test_models_and_archives import invented
from .test_text_operators import BYTE_BPE, WORD_BPE, brute_fingerprint, brute_hits, library_ids, reachable

TOXIC = "you idiot moron scum"
PAGES = ["<p>" + "x" * 1_200, "<p>" + "x" * 1_200, "short", "short", None, "é" * 500, "é" * 500, "é" * 499]


def texts():
    rng = random.Random(8)
    plain = [invented(rng, ("aa", "bb")[i % 2], 40) for i in range(300)]
    plain = [f"{t} {TOXIC}" if i % 7 == 0 else t for i, t in enumerate(plain)]
    passage = " ".join(plain[2].split()[5:25])
    # The password is made up for the test.
    odd = [None, "", "?! ...", plain[0], plain[8].upper(), f"{plain[5]} {passage}", f"{plain[9]} password=hunter2hunter2",
           "word " * 3_000]
    return plain + odd, passage


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows, passage = texts()
    langs = [("aa", "bb")[i % 2] if i < 300 else None for i in range(len(rows))]
    vectors = np.random.default_rng(5).normal(size=(40, 8))
    vectors[7] = vectors[3] * 2
    vectors[9] = vectors[3] + 0.01
    tables = {
        "documents": ([(i, t, lang, "web", len(t or "")) for i, (t, lang) in enumerate(zip(rows, langs))],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 7 == 0)) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(4, passage), (12, passage), (3, None)], "item_id long, text string"),
        "pages": ([(i, f"https://example.com/{i}", html) for i, html in enumerate(PAGES)], "page_id long, url string, html string"),
        "embeddings": ([(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(40, None, 1), (41, [0.0] * 8, 1)],
                       "vec_id long, embedding array<double>, label int"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def by_key(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


def test_token_jobs(spark, corpus):
    rows = texts()[0]
    counts = [len(ids) for ids in library_ids(BYTE_BPE, rows)]
    assert by_key(token_counts.document_token_counts(spark, corpus)) == {
        i: (len((t or "").encode()), n, n > 1_024) for i, (t, n) in enumerate(zip(rows, counts))}
    want, start = {}, 0
    for i, ids in enumerate(library_ids(WORD_BPE, rows)):
        ids = np.array([*ids, 1], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert by_key(token_ids.document_token_ids(spark, corpus)) == want


def test_duplicates_and_contamination(spark, corpus):
    rows, passage = texts()
    codes = np.array([brute_fingerprint(t) for t in rows], dtype=np.uint64)
    assert by_key(simhash.near_duplicates(spark, corpus)) == {
        i: (f"{c:016x}", root) for i, (c, root) in enumerate(zip(codes.tolist(), reachable(codes, 3)))}
    hits = brute_hits(rows, [(4, passage), (12, passage)])
    digest = lambda items: hashlib.sha256(",".join(items).encode()).hexdigest()
    got = by_key(decontaminate.document_contamination(spark, corpus))
    assert got == {i: (n, hit, len(items), digest(items), hit > 0) for i, (n, hit, items) in enumerate(hits)}
    assert got[305][2:] == (2, digest(["12", "4"]), True)


def test_secrets_and_mix(spark, corpus):
    rows = texts()[0]
    got = by_key(credentials.document_secrets(spark, corpus))
    place = re.search("password=.*", rows[306]).span()
    span = f"assign:{place[0]}:{place[1]}"
    nothing = (0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert got.pop(306) == (1, 0, 0, hashlib.sha256(span.encode()).hexdigest(), span)
    assert len(got) == len(rows) - 1 and set(got.values()) == {nothing}
    sizes = [len((t or "").split()) for t in rows]   # one source: its target is all there is, so each document comes once
    mixed = by_key(mixing.source_mix(spark, corpus))
    assert {i: (r[0], r[1], r[3]) for i, r in mixed.items()} == {i: (n, sum(sizes), n) for i, n in enumerate(sizes)}
    assert {r[2] for r in mixed.values()} == {float(sum(sizes))}


def test_archive_and_vectors(spark, corpus):
    payloads = [(p or "").encode() for p in PAGES]
    revisits = {0: 1, 5: 6}
    assert by_key(warc.archived_pages(spark, corpus)) == {
        i: (len(p), hashlib.sha1(p).hexdigest(), "revisit" if i in revisits else "response", revisits.get(i))
        for i, p in enumerate(payloads)}
    near = by_key(embedding_dedup.embedding_duplicates(spark, corpus))
    assert {i: near.pop(i) for i in (3, 7, 9)} == {3: (2, 3, True), 7: (2, 3, False), 9: (2, 3, False)}
    vectors = {r["vec_id"]: (r["label"], np.array(r["embedding"])) for r in
               spark.read.parquet(f"{corpus}/embeddings.parquet").where("vec_id < 40").collect()}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    assert not any(cosine(v, w) >= 0.93 for i, (x, v) in vectors.items() for j, (y, w) in vectors.items()
                   if i < j and x == y and not {i, j} <= {3, 7, 9})
    assert near == {i: (0, i, True) for i in range(42) if i not in (3, 7, 9)}


def test_learned_labels(spark, corpus):
    rows = texts()[0]
    held = lambda i, parts, rest: zlib.crc32(str(i).encode()) % parts == rest
    toxic = by_key(toxicity.document_toxicity(spark, corpus))
    assert len(toxic) == len(rows)
    assert all(r[0] == held(i, 4, 2) and 0 <= r[1] <= 1 and r[2] == int(r[1] >= 0.3) for i, r in toxic.items())
    assert np.mean([toxic[i][2] == int(i % 7 == 0) for i in range(300) if held(i, 4, 2)]) > 0.95
    langs = by_key(language_id.document_languages(spark, corpus))
    assert len(langs) == len(rows)
    assert all(r[0] == held(i, 3, 1) and 0 <= r[2] <= 1 for i, r in langs.items())
    assert [langs[i][1] for i in (300, 301, 302)] == ["und"] * 3
    assert np.mean([langs[i][1] == ("aa", "bb")[i % 2] for i in range(300) if held(i, 3, 1)]) > 0.95


def test_pipeline_keeps_clean_documents_once(spark, corpus):
    rows = texts()[0]
    got = by_key(corpus_pipeline.run(spark, corpus))
    clean = set(range(300)) - {2}            # document 2 holds the benchmark's passage
    assert clean <= set(got)
    assert set(got) & {2, 300, 301, 302, 303, 304, 305} == set()   # no letters, copies, and the passage again
    lengths = dict(enumerate(len(ids) + 1 for ids in library_ids(WORD_BPE, rows)))
    assert {i: r[1] for i, r in got.items()} == {i: lengths[i] for i in got}
