"""Token-id files: bit-packed blocks with offsets for vectorised unpacking and random access.

Documents are encoded in ascending id order. A block holds the ids of whole documents,
each id in the fewest bits that the vocabulary needs, beside the documents' ids and where
each begins. Blocks are rows of a Parquet table, so writing is atomic and any store that
Spark reaches will do; a small second table holds how many ids precede each part.

Encoding meets every distinct word once per task, not once per occurrence: vocabularies of
this kind drop white space and never merge across it, so a document's ids are those of its
words in order. Words beyond simple Latin, or with a special token, go through the whole
tokenizer; for the others its normalisation is lower-casing and its model does the rest.

Defined cases: a null or empty text holds only the end id; rows that repeat an id follow
each other; rows without an id come first; other columns are not read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardguard.llm.common import documents
from cardguard.session import work_path

END_ID = 1
BLOCK_IDS = 500_000       # ids after which a block ends with its document
CACHED_WORDS = 500_000    # words after which a worker forgets those it has not met lately
BLOCK = "part int, block int, first long, n_ids long, width int, ids array<{}>, starts array<int>, packed binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as a run of ``width``-bit numbers, highest bit first."""
    if width == 16:
        return ids.astype(">u2").tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width:]).tobytes()


def unpack(packed: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from position ``start`` on; only their bytes are touched."""
    first = start * width // 8
    data = np.frombuffer(packed, np.uint8)[first:((start + count) * width + 7) // 8]
    at = np.arange(start, start + count, dtype=np.int64) * width - first * 8
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    word = np.zeros(count, dtype=np.uint64)
    for i in range(5):  # a number of up to 32 bits lies in 5 bytes
        word = (word << np.uint64(8)) | data[(at >> 3) + i]
    return ((word >> (40 - width - (at & 7)).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype("<u4")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of whole texts under a tokenizer that drops white space, by way of distinct words."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.whole = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            rules = json.load(f)
        self.special = [t["content"] for t in rules["added_tokens"]]
        steps = [n["type"] for n in (rules["normalizer"] or {}).get("normalizers", [])]
        split = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if steps != ["NFC", "Replace", "Lowercase"] or split.get("type") != "Split" or not split.get("invert"):
            raise ValueError("this tokenizer does not drop white space and case; its words cannot be encoded apart")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.between = self.letters[ord("\n")]
        self.model = Tokenizer(self.whole.model)
        self.model.pre_tokenizer = pre_tokenizers.Split(self.between, "isolated")
        self.between_id = self.model.encode(self.between).ids[0]
        self.unusual = regex.compile("|".join(["[\u0300-\U0010FFFF]", *map(regex.escape, self.special)])).search
        self.width = (self.whole.get_vocab_size(with_added_tokens=True) - 1).bit_length()
        self.words: dict[bytes, bytes] = {}     # ids of the words met last
        self.older: dict[bytes, bytes] = {}     # and of those before; what is met again moves up
        self.known: dict[str, bytes] = {}       # ids of the pieces between punctuation

    def split(self, text: str) -> list[bytes]:
        """Words between ASCII white space; lower-cased at once where that is safe for the whole text."""
        try:
            text.encode("latin-1")
            text = text if any(s[:2] in text for s in self.special) else text.lower()
        except UnicodeEncodeError:
            pass
        return text.encode("utf-8", "replace").split()

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not met lately."""
        if len(self.words) > CACHED_WORDS:
            self.words, self.older = {}, self.words
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = words - self.words.keys()
        again = new & self.older.keys()
        self.words.update({w: self.older[w] for w in again})
        new = list(new - again)
        if self.unusual(b"\n".join(new).decode()):
            hard = [w for w in new if self.unusual(w.decode())]
            for word, got in zip(hard, self.whole.encode_batch_fast([w.decode() for w in hard], add_special_tokens=False)):
                self.words[word] = np.array(got.ids, "<u4").tobytes()
            new = [w for w in new if w not in self.words]
        lower = b"\n".join(new).decode().lower().split("\n") if new else []
        mixed = {w: self.pieces(w) for w in lower if not w.isalpha()}
        self._learn_pieces({w for w in lower if w not in mixed}.union(*mixed.values()))
        known = self.known
        self.words.update({word: b"".join([known[p] for p in mixed[w]]) if w in mixed else known[w] for word, w in zip(new, lower)})

    def _learn_pieces(self, pieces: set[str]) -> None:
        """Encode pieces many at a time, with a letter between them that none holds, so that one call does."""
        fresh = sorted(pieces - self.known.keys(), key=str.isascii)
        parts = [fresh[i:i + 500] for i in range(0, len(fresh), 500)]
        texts = ["".join([p + "\n" for p in part]) for part in parts]
        texts = [t.replace("\n", self.between) if t.isascii() and t.replace("\n", "").isprintable()
                 else t.encode().decode("latin-1").translate(self.letters) for t in texts]
        for part, got in zip(parts, self.model.encode_batch_fast(texts)):
            ids = np.array(got.ids, "<u4")
            raw, ends = ids.tobytes(), 4 * np.flatnonzero(ids == self.between_id)
            self.known.update(zip(part, map(raw.__getitem__, map(slice, [0, *(ends + 4).tolist()], ends.tolist()))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        self.learn(set().union(*split))
        get = self.words.__getitem__
        return [b"".join(map(get, words)) for words in split]


_encoders: dict[str, WordEncoder] = {}  # kept by a worker from task to task


def encoder(tokenizer_file: str) -> WordEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of all documents, in ascending id order, under the new folder ``path``."""
    kind = docs.schema[id_col].dataType.simpleString()
    schema = BLOCK.format(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, part = encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        names, held, size, first, block = [], [], 0, 0, 0

        def full():
            sizes = np.array([len(h) // 4 for h in held])
            flat = np.frombuffer(b"".join(held), "<u4")
            columns = [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first]), pa.array([len(flat)]),
                       pa.array([encode.width], pa.int32()), pa.array([names], pa.list_(id_type)),
                       pa.array([np.cumsum(sizes) - sizes], pa.list_(pa.int32())), pa.array([pack(flat, encode.width)], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "block", "first", "n_ids", "width", "ids", "starts", "packed"])

        for rows in batches:
            id_type = rows["id"].type
            for at in range(0, len(rows), 1_000):
                some = rows.slice(at, 1_000)
                for name, ids in zip(some["id"].to_pylist(), encode.encode([t or "" for t in some["text"].to_pylist()])):
                    names.append(name)
                    held.append(ids + end)
                    size += len(held[-1]) // 4
                    if size >= block_ids:
                        yield full()
                        first, block, names, held, size = first + size, block + 1, [], [], 0
        if names:
            yield full()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(run, schema).write.parquet(f"{path}/blocks")
    parts = docs.sparkSession.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a token file set; ``first`` counts from the start of the whole corpus."""
    blocks, parts = spark.read.parquet(f"{path}/blocks"), spark.read.parquet(f"{path}/parts")
    return blocks.join(parts, "part").withColumn("first", F.col("first") + F.col("before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)`` per document; ids as little-endian unsigned 32-bit integers."""
    blocks = token_blocks(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for i in range(len(rows)):
                row = {c: rows[c][i].as_py() for c in ("first", "n_ids", "width", "starts", "packed")}
                flat = unpack(row["packed"], row["width"], row["n_ids"]).tobytes()
                ends = row["starts"][1:] + [row["n_ids"]]
                ids = [flat[4 * a:4 * b] for a, b in zip(row["starts"], ends)]
                starts = row["first"] + np.array(row["starts"], dtype=np.int64)
                yield pa.RecordBatch.from_arrays([rows["ids"][i].values, pa.array(starts), pa.array(ids, pa.binary())],
                                                 ["id", "start", "ids"])

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.select("first", "n_ids", "width", "ids", "starts", "packed").mapInArrow(
        run, f"id {kind}, start long, ids binary")


def read_window(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from corpus position ``start`` on, reading only the blocks that hold them."""
    near = token_blocks(spark, path).where((F.col("first") < start + count) & (F.col("first") + F.col("n_ids") > start))
    out = []
    for row in near.select("first", "n_ids", "width", "packed").orderBy("first").toLocalIterator():
        low, high = max(start - row["first"], 0), min(start + count - row["first"], row["n_ids"])
        out.append(unpack(bytes(row["packed"]), row["width"], high - low, low))
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def written_token_ids(spark: SparkSession, docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the documents' ids, read the files back and report each document."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_path(spark, "token-ids", unique=True)
    write_token_files(docs, path, tokenizer_file)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, as read back from the files."""
    return written_token_ids(spark, documents(spark, data_dir))
