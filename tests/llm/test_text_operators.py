"""Operators over texts against brute-force versions, on small rows that include odd ones."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardguard.llm import credentials, decontaminate, language_id, mixing, simhash, token_counts, token_ids
from .conftest import sentence

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path, texts):
    from tokenizers import Tokenizer
    return [x.ids for x in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


# Token counts

@pytest.mark.parametrize("block_chars", [300, 24_000_000])
def test_token_counts_equal_the_library(make_docs, odd_texts, block_chars):
    got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in
           token_counts.count_tokens(make_docs(odd_texts), BYTE_BPE, block_chars=block_chars, buckets=5).collect()}
    want = {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(odd_texts, library_ids(BYTE_BPE, odd_texts)))}
    assert got == want


def test_token_counts_keep_repeated_rows_and_empty_tables(make_docs):
    docs = make_docs(["one two", "three"])
    assert len(token_counts.count_tokens(docs.union(docs), BYTE_BPE).collect()) == 4
    assert token_counts.count_tokens(docs.limit(0), BYTE_BPE).collect() == []


def test_token_counts_keep_rows_without_an_id(make_docs):
    docs = make_docs(["one two", "three", None]).withColumn("doc_id", F.expr("if(doc_id = 1, 9007199254740993, null)"))
    got = [(r["id"], r["n_bytes"]) for r in token_counts.count_tokens(docs, BYTE_BPE).collect()]
    assert sorted(got, key=str) == sorted([(None, 7), (2 ** 53 + 1, 5), (None, 0)], key=str)


# Token-id files

def test_token_files_round_trip(spark, make_docs, odd_texts, tmp_path):
    path = f"{tmp_path}/ids"
    token_ids.write_token_files(make_docs(odd_texts).repartition(3), path, WORD_BPE, block_ids=500)
    got = token_ids.read_token_files(spark, path).orderBy("start").collect()
    want = [ids + [1] for ids in library_ids(WORD_BPE, odd_texts)]
    assert [r["id"] for r in got] == list(range(len(odd_texts)))
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == want
    assert [r["start"] for r in got] == [0, *np.cumsum([len(x) for x in want])[:-1]]
    flat = [i for ids in want for i in ids]
    assert token_ids.read_window(spark, path, 777, 1234).tolist() == flat[777:777 + 1234]


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 31, 32])
def test_packing_any_width(width):
    ids = np.random.default_rng(1).integers(0, 2 ** width, 1001).astype("<u4")
    packed = token_ids.pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (token_ids.unpack(packed, width, 1001) == ids).all()
    assert (token_ids.unpack(packed, width, 20, 333) == ids[333:353]).all()


def test_token_files_of_an_empty_table(spark, make_docs, tmp_path):
    token_ids.write_token_files(make_docs(["x"]).limit(0), f"{tmp_path}/none", WORD_BPE)
    assert token_ids.read_token_files(spark, f"{tmp_path}/none").collect() == []


# SimHash

def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def reachable(codes, radius):
    """Smallest position reachable from each, over pairs within the radius."""
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= radius
    label = np.arange(len(codes))
    while True:
        new = np.where(near, label[None], len(codes)).min(1)
        if (new == label).all():
            return label.tolist()
        label = new


def test_simhash_groups(make_docs, odd_texts):
    got = {r["id"]: r for r in simhash.simhash_groups(make_docs(odd_texts)).collect()}
    codes = np.array([brute_fingerprint(t) for t in odd_texts], dtype=np.uint64)
    assert [got[i]["code"] % 2 ** 64 for i in range(len(codes))] == codes.tolist()
    assert [got[i]["component"] for i in range(len(codes))] == reachable(codes, 3)


@pytest.mark.parametrize("tree_rows", [40, 20_000])
def test_tree_search_finds_what_all_pairs_do(spark, tree_rows):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2 ** 63, 30, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64))
    codes = np.unique(np.r_[centres, centres[rng.integers(0, 4, 400)] ^ np.bitwise_xor.reduce(flips, axis=1)])
    links = simhash.near_links(spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long"), 3, tree_rows)
    place, label = {int(c): i for i, c in enumerate(codes.view(np.int64))}, np.arange(len(codes))
    pairs = np.array([(place[r["a"]], place[r["b"]]) for r in links.collect()])
    assert (np.bitwise_count(codes[pairs[:, 0]] ^ codes[pairs[:, 1]]) >= 1).all()
    assert simhash.merge_labels(label, pairs[:, 0], pairs[:, 1]).tolist() == reachable(codes, 3)


def test_one_document_of_each_group_stays(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    codes = np.array([brute_fingerprint(t) for t in odd_texts], dtype=np.uint64)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(reachable(codes, 3)))


# Documents that an id does not tell apart

@pytest.mark.parametrize("number", [None, 7])
def test_stages_judge_documents_that_share_an_id_by_their_text(spark, make_docs, number):
    rng = random.Random(6)
    texts = [sentence(rng, 80) for _ in range(6)]
    docs = make_docs([*texts, texts[0], "", None]).withColumn("doc_id", F.lit(number).cast("long"))
    left = lambda kept: sorted(r["text"] or "" for r in kept.collect())
    assert left(simhash.keep_one_per_group(docs)) == sorted([*texts, ""])
    items = spark.createDataFrame([(1, texts[2])], "item_id long, text string")
    assert left(decontaminate.drop_contaminated(docs, items)) == sorted([*texts[:2], *texts[3:], texts[0], "", ""])
    assert left(language_id.keep_identified(docs, min_score=0)) == sorted([*texts, texts[0]])


# Credentials. All keys and passwords below are made up for the tests.

ACCESS = "AKIA" + "Q7" * 8
WEAK = "aB3/" * 10
SECRETS = [None, "", f"password = 'hunter2hunter2' {ACCESS} then {WEAK} at https://store.example.com:8443/x",
           f"{WEAK} alone, https://example.com alone", "token=short, secret=token: longenough1 API-KEY",
           "é😀 apikey:abcdefgh " + "0f" * 20, f"{ACCESS} " + "far " * 300 + WEAK, "secret='12345678' " * 3_000]


def test_credentials(spark, make_docs):
    found = credentials.find_credentials(make_docs(SECRETS)).collect()
    got = {r["id"]: [(credentials.KINDS[s["kind"]], s["start"], s["end"]) for s in r["spans"]] for r in found}
    rules = {"assign": (re.compile(credentials.ASSIGN), lambda m: len(m[2]) >= 8),
             "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
             "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)}
    for i, text in enumerate(SECRETS):
        want = {(k, m.start(), m.end()) for k, (rule, ok) in rules.items() for m in rule.finditer(text or "") if ok(m)}
        assert {s for s in got[i] if s[0] in rules} == want
    linked = {i: [s[0] for s in spans if s[0] in credentials.LINKED] for i, spans in got.items()}
    assert linked[2] == ["weak", "endpoint"]       # an identifier, a secret and an address together
    assert not linked[3] and not linked[6]         # nothing beside them, or too far away


def test_unquoted_settings_are_linked(make_docs):
    # Made up for the test, like the keys above.
    text = f"AWS_ACCESS_KEY_ID={ACCESS}\nAWS_SECRET_ACCESS_KEY={WEAK}\nENDPOINT=https://store.example.com\n"
    spans = credentials.find_credentials(make_docs([text])).first()["spans"]
    assert [(credentials.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in spans] == [
        ("access", ACCESS), ("weak", WEAK), ("endpoint", "https://store.example.com")]


def test_credentials_of_an_empty_table(make_docs):
    assert credentials.find_credentials(make_docs(["x"]).limit(0)).collect() == []


# Decontamination

def brute_hits(texts, items, size=10):
    def words(text):
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    windows = collections.defaultdict(set)
    for item, text in items:
        for i in range(max(1, len(words(text)) - size + 1) if words(text) else 0):
            windows[tuple(words(text)[i:i + size])].add(item)
    for text in texts:
        run, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(run) - n + 1):
                if tuple(run[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(run[i:i + n])]
        yield len(run), len(hit), sorted(map(str, found))


def test_contamination(spark, make_docs, odd_texts):
    items = [(10, odd_texts[5]), (9, odd_texts[5]), (1, "Two WORDS!"), (2, None), (3, " .. "), (4, "a a a a a a a a a a a a"),
             (5, " ".join(odd_texts[8].split()[500:540])), (6, "nowhere in any of the texts that the corpus holds at all")]
    texts = [*odd_texts, "a " * 31, "x two words two words"]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_contamination(make_docs(texts), table.union(table)).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found}
    assert len(found) == len(texts)
    assert [got[i] for i in range(len(texts))] == list(brute_hits(texts, items))
    clean = decontaminate.drop_contaminated(make_docs(texts), table).collect()
    assert sorted(r["doc_id"] for r in clean) == [i for i in range(len(texts)) if not got[i][1]]


def test_items_without_an_id_count(spark, make_docs):
    items = spark.createDataFrame([(None, "one two"), (None, "three four"), (5, "one two")], "item_id long, text string")
    found = decontaminate.find_contamination(make_docs(["One two three four five"]), items).first()
    assert found["n_hit"] == 4 and set(found["items"]) == {"5", None}


def test_contamination_of_empty_tables(spark, make_docs):
    docs, none = make_docs(["a b", None]), spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in decontaminate.find_contamination(docs, none).collect()] == [0, 0]
    assert decontaminate.find_contamination(docs.limit(0), none).collect() == []


# Mixing

def test_mix_meets_targets(make_docs):
    sizes = [(s, 1 + (i * 7) % 40) for s, n in (("b", 900), ("a", 300), ("é", 40), (None, 200), ("B", 5)) for i in range(n)]
    docs = make_docs(["w " * n for _, n in sizes] + [None, ""], sources=[s for s, _ in sizes] + ["a", "b"])
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(sizes) + 2
    total = sum(n for _, n in sizes)
    own = {s: sum(n for x, n in sizes if x == s) for s in ("B", "a", "b", "é", None)}
    weight, target, open_ = dict(zip(own, (1, 2, 3, 1, 2))), {}, set(own)
    while True:  # share out what is left by weight, and fix the sources that this puts above their cap
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * own[s]}
        if not over:
            target |= share
            break
        target |= {s: 3 * own[s] for s in over}
        open_ -= over
    for source in own:
        mine = [r for r in rows if r["source"] == source]
        assert abs(mine[0]["target"] - target[source]) < 1e-6 * total
        assert abs(sum(r["copies"] * r["size"] for r in mine) - target[source]) <= 40
        assert all(0 <= r["copies"] <= 3 for r in mine)
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted((r["id"], r["copies"]) for r in again) == sorted((r["id"], r["copies"]) for r in rows)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_documents_without_an_id_are_mixed_one_by_one(make_docs):
    docs = make_docs([f"w{i} " + "w " * 9 for i in range(900)], sources=["a"] * 300 + ["b"] * 600)
    mixed = mixing.mixed_documents(docs.withColumn("doc_id", F.lit(None).cast("long")))
    taken = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(taken["a"] - 300) <= 1 and abs(taken["b"] - 600) <= 1
    half = mixing.mixed_documents(docs.withColumn("doc_id", F.lit(None).cast("long")), weights=(1, 1))
    taken = {r["source"]: r["count"] for r in half.groupBy("source").count().collect()}
    assert abs(taken["a"] - 450) <= 1 and abs(taken["b"] - 450) <= 1


def test_mix_of_an_empty_table(make_docs):
    assert mixing.mix(make_docs(["x"]).limit(0)).collect() == []
