"""Exact token counts of a byte-level BPE without producing token ids per document.

A byte-level BPE first cuts a text into pre-tokens and merges bytes only inside one.
So each distinct pre-token is encoded once, and a document's count is the sum over its
pre-tokens of frequency times pieces.

Documents are grouped into blocks of bounded text size. A block lists its distinct
pre-tokens once, each under a small number (its slot), and keeps per document the slots
with their frequencies. The lists are dealt out by the hash of the pre-token, so equal
ones of all blocks meet and are encoded once; their piece counts go back to the blocks and
are joined to the frequencies. A word that every document holds thus costs one entry per
block, not one per document. Lists and frequencies travel as compressed arrays.

Defined cases: a null or empty text has 0 tokens; special-token strings inside a text
count as the single token that the library gives them; repeated rows and rows without
an id stay; other columns are not read.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import documents, saved

# The split rule of byte-level BPE vocabularies.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_CHARS = 24_000_000  # text of one block
ROW_ENTRIES = 500_000     # frequencies packed into one row
# Rows with a bucket list pre-tokens, rows without one hold frequencies.
BLOCKS = "block string, bucket int, data binary"


def _splitter(tokenizer_file: str):
    """Function that cuts a text into pre-tokens, special tokens being pieces of their own."""
    with open(tokenizer_file, encoding="utf-8") as f:
        special = [t["content"] for t in json.load(f)["added_tokens"]]
    words = regex.compile(PRE_TOKENS)
    between = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

    def split(text: str) -> list[str]:
        if not any(s in text for s in special):
            return words.findall(text)
        parts = between.split(text)
        return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else words.findall(part))]

    return split


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays as one compressed value; bytes of equal weight lie together, which compresses well."""
    planes = [np.ascontiguousarray(np.ascontiguousarray(a, "<i8").view(np.uint8).reshape(-1, 8).T).tobytes() for a in arrays]
    head = np.array([len(arrays), *map(len, arrays)], "<i8").tobytes()
    return zstandard.compress(head + b"".join(planes), 3)


def unpack(packed: bytes) -> list[np.ndarray]:
    raw = zstandard.decompress(packed)
    count = int(np.frombuffer(raw, "<i8", 1)[0])
    sizes, at, out = np.frombuffer(raw, "<i8", count, 8), 8 * (count + 1), []
    for n in map(int, sizes):
        planes = np.frombuffer(raw, np.uint8, 8 * n, at).reshape(8, n)
        out.append(np.ascontiguousarray(planes.T).view("<i8").reshape(-1))
        at += 8 * n
    return out


class Block:
    """Documents whose pre-tokens share one list of slots."""

    def __init__(self, buckets: int):
        self.name, self.buckets, self.slots, self.chars = uuid.uuid4().hex, buckets, {}, 0
        self.clear()

    def clear(self) -> None:
        self.docs, self.steps, self.freqs, self.entries = [], [], [], 0

    def add(self, number: int, unnamed: bool, text: str, pieces: list[str]) -> None:
        counts, slots = Counter(pieces), self.slots
        at = np.fromiter((slots.setdefault(w, len(slots)) for w in counts), np.int64, len(counts))
        order = np.argsort(at)
        self.steps.append(np.diff(at[order], prepend=0))
        self.freqs.append(np.fromiter(counts.values(), np.int64, len(counts))[order])
        self.docs.append((number, unnamed, len(text.encode("utf-8", "surrogatepass")), len(counts)))
        self.entries, self.chars = self.entries + len(counts), self.chars + len(text)

    def frequencies(self) -> pd.DataFrame:
        """The documents since the last call: ids, whether they are missing, bytes, distinct pre-tokens; slots as steps; frequencies."""
        data = pack(*np.array(self.docs, dtype=np.int64).T, np.concatenate(self.steps), np.concatenate(self.freqs))
        self.clear()
        return pd.DataFrame({"block": [self.name], "bucket": pd.array([None], "Int32"), "data": [data]})

    def lists(self) -> pd.DataFrame:
        """Per bucket the slots and their pre-tokens."""
        words = [w.encode("utf-8", "surrogatepass") for w in self.slots]
        bucket = np.fromiter((zlib.crc32(w) % self.buckets for w in words), np.int64, len(words))
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        rows = []
        for b, at in zip(used, np.split(order, first[1:])):
            slots = pack(np.diff(at, prepend=0), np.array([len(words[i]) for i in at]))
            text = zstandard.compress(b"".join(words[i] for i in at), 3)
            rows.append((self.name, b, len(slots).to_bytes(4, "little") + slots + text))
        return pd.DataFrame(rows, columns=["block", "bucket", "data"]).astype({"bucket": "Int32"})


def piece_blocks(rows: DataFrame, tokenizer_file: str, buckets: int, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Blocks of ``rows (id long, unnamed boolean, text)``, ids being filled in where missing: lists of distinct pre-tokens, and documents' frequencies."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, block = _splitter(tokenizer_file), Block(buckets)
        for batch in batches:
            for number, unnamed, text in zip(batch["id"], batch["unnamed"], batch["text"]):
                block.add(number, unnamed, text or "", split(text or ""))
                if block.entries >= ROW_ENTRIES or block.chars >= block_chars:
                    yield block.frequencies()
                if block.chars >= block_chars:
                    yield block.lists()
                    block = Block(buckets)
        if block.docs:
            yield block.frequencies()
        if block.slots:
            yield block.lists()

    return rows.mapInPandas(run, BLOCKS)


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def count_pieces(lists: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(block, counts)``: slots and the tokens of their pre-tokens, each distinct one encoded once."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        tokenizer, of, held = _tokenizer(tokenizer_file), {}, []
        for data in rows["data"]:
            cut = 4 + int.from_bytes(data[:4], "little")
            steps, sizes = unpack(data[4:cut])
            text, ends = zstandard.decompress(data[cut:]), np.cumsum(sizes).tolist()
            words = [text[a:b] for a, b in zip([0, *ends], ends)]
            held.append((np.cumsum(steps), np.fromiter((of.setdefault(w, len(of)) for w in words), np.int64, len(words))))
        words, counts = list(of), np.zeros(len(of), dtype=np.int64)
        for i in range(0, len(words), 20_000):
            part = [w.decode("utf-8", "replace") for w in words[i:i + 20_000]]
            counts[i:i + len(part)] = [len(x) for x in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return pd.DataFrame({"block": rows["block"], "counts": [pack(slots, counts[w]) for slots, w in held]})

    return lists.groupBy("bucket").applyInPandas(run, "block string, counts binary")


def _sum_block(freqs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    slots, pieces = (np.concatenate(x) for x in zip(*map(unpack, counts["counts"]), (np.zeros(1, int),) * 2))
    weight = np.zeros(slots.max() + 1, dtype=np.int64)
    weight[slots[:-1]] = pieces[:-1]
    out = []
    for data in freqs["data"]:
        ids, unnamed, n_bytes, sizes, steps, times = unpack(data)
        ends = np.cumsum(sizes)
        # Steps restart with each document: take off what the ones before it add up to.
        total = np.concatenate([[0], np.cumsum(steps)])
        at = total[1:] - np.repeat(total[ends - sizes], sizes)
        sums = np.concatenate([[0], np.cumsum(weight[at] * times)])
        out.append(pd.DataFrame({"id": pd.arrays.IntegerArray(ids, unnamed > 0), "n_bytes": n_bytes, "n_tokens": sums[ends] - sums[ends - sizes]}))
    return pd.concat(out)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 block_chars: int = BLOCK_CHARS, buckets: int | None = None) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` per document; n_bytes is the size of the text in UTF-8.

    ``buckets`` is the number of groups that distinct pre-tokens are dealt into; by
    default four for each of the session's shuffle partitions, so it follows the input.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    number = F.col(id_col).cast("long")
    rows = docs.select(F.coalesce(number, F.lit(0)).alias("id"), number.isNull().alias("unnamed"), F.col(text_col).alias("text"))
    blocks = saved(piece_blocks(rows, tokenizer_file, buckets, block_chars), "blocks")
    counts = count_pieces(blocks.where("bucket is not null"), tokenizer_file).withColumnRenamed("block", "of")
    return (blocks.where("bucket is null").select("block", "data").groupBy("block").cogroup(counts.groupBy("of"))
            .applyInPandas(_sum_block, "id long, n_bytes long, n_tokens long"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, data_dir), tokenizer_file).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
