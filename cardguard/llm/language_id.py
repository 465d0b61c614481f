"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read a text's UTF-8 bytes forwards and backwards. Together they
label every position with language probabilities, and a document's probabilities are the
mean over its positions. Texts are read whole, as segments of fixed length that are
processed side by side, so a long text needs no more steps than a short one.

The network is trained here with numpy, by backpropagation through time, on a bounded
sample of segments from all parts of a bounded sample of each language's documents, so a
rare one is learned like the others. Gates are piecewise linear and the candidate state
is softsign, which cost a fraction of exponentials on whole arrays.

Defined cases: a text that is null or has no letter is ``und`` with score 0; without any
labelled document, so is every text; repeated rows stay; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import class_sample, document_key, documents, saved, without

UNKNOWN = "und"
SEGMENT = 128         # bytes that the network reads in one go
BATCH = 4_096         # segments side by side
FIT_DOCS = 1_500      # labelled documents of each language to learn from, about
MIN_SCORE = 0.3       # mean probability of the best language below which a text is in none
FIT_SEGMENTS = 6_000  # segments of these documents to learn from, about, for each language
FIT_BYTES = 64        # bytes of such a segment, but for a text's last


def segments(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into rows of ``length`` bytes, zero-padded: (rows, bytes in each row, text of each row)."""
    counts = np.array([-(-len(t) // length) for t in texts], dtype=np.int64)
    rows = np.frombuffer(b"".join(t.ljust(int(n) * length, b"\0") for t, n in zip(texts, counts)), np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    used = np.full(len(owner), length)
    last = np.cumsum(counts)[counts > 0] - 1
    used[last] = np.array([len(t) for t in texts])[counts > 0] - (counts[counts > 0] - 1) * length
    return rows.reshape(-1, length), used, owner


class Layer:
    """A gated recurrent layer in one direction; arrays are (feature, segment)."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.hidden = hidden
        self.inputs = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        self.inputs[:2 * hidden] += 0.5
        self.state = rng.normal(0, 0.4 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32)

    def steps(self, columns: Iterator[np.ndarray], width: int) -> Iterator[np.ndarray]:
        """The state after each column of bytes; the same array is reused."""
        n = self.hidden
        h = np.zeros((n, width), np.float32)
        a, g, m = np.empty((3 * n, width), np.float32), np.empty((3 * n, width), np.float32), np.empty((n, width), np.float32)
        for x in columns:
            np.take(self.inputs, x, axis=1, out=a, mode="clip")
            np.matmul(self.state, h, out=g)
            gates, new = a[:2 * n], a[2 * n:]
            gates += g[:2 * n]
            np.maximum(gates, 0, out=gates)
            np.minimum(gates, 1, out=gates)
            g[2 * n:] *= gates[n:]
            new += g[2 * n:]
            np.abs(new, out=m)
            m += 1
            new /= m
            h -= new
            h *= gates[:n]
            h += new
            yield h

    def forward(self, x: np.ndarray) -> list[tuple]:
        """States with what backpropagation needs; ``x`` is (step, segment)."""
        n, h, kept = self.hidden, np.zeros((self.hidden, x.shape[1]), np.float32), []
        for column in x:
            a, g = self.inputs[:, column], self.state @ h
            gates = np.clip(a[:2 * n] + g[:2 * n], 0, 1)
            m = a[2 * n:] + gates[n:] * g[2 * n:]
            new = m / (1 + np.abs(m))
            after = new + gates[:n] * (h - new)
            kept.append((h, gates, g[2 * n:], m, new, after))
            h = after
        return kept

    def backward(self, x: np.ndarray, kept: list[tuple], errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``state``; ``errors`` are those of each step's state."""
        n, carry = self.hidden, 0
        d_steps, d_state = np.empty((3 * n, *x.shape), np.float32), np.zeros_like(self.state)
        for t in range(len(x) - 1, -1, -1):
            h, gates, q, m, new, _ = kept[t]
            dh = errors[t] + carry
            inside = (gates > 0) & (gates < 1)
            dm = dh * (1 - gates[:n]) / (1 + np.abs(m)) ** 2
            da = np.concatenate([dh * (h - new) * inside[:n], dm * q * inside[n:], dm])
            dg = da.copy()
            dg[2 * n:] *= gates[n:]
            d_state += dg @ h.T
            d_steps[:, t] = da
            carry = dh * gates[:n] + self.state.T @ dg
        flat = x.ravel()
        d_inputs = np.stack([np.bincount(flat, d.ravel(), minlength=256) for d in d_steps]).astype(np.float32)
        return d_inputs, d_state


class ByteTagger:
    """Two layers, one per direction, and a softmax over languages at every position."""

    def __init__(self, languages: list[str], hidden: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.layers = [Layer(hidden, rng), Layer(hidden, rng)]
        self.out = rng.normal(0, 0.3, (len(languages), 2 * hidden)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def fit(self, pieces: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 256, length: int = FIT_BYTES,
            rate: float = 0.02, seed: int = 5) -> ByteTagger:
        """Train on single segments of the pieces with Adam; the loss is cross-entropy at every position of the text."""
        rng = np.random.default_rng(seed)
        rows, used, owner = segments(pieces, length)
        labels = labels[owner]
        if not len(rows):
            return self
        weight = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)
        chance = weight[labels] / weight[labels].sum()
        weights = [p for layer in self.layers for p in (layer.inputs, layer.state)] + [self.out, self.bias]
        first, second = [np.zeros_like(p) for p in weights], [np.zeros_like(p) for p in weights]
        n = self.layers[0].hidden
        for step in range(1, steps + 1):
            pick = rng.choice(len(rows), batch, p=chance)
            x, y = np.ascontiguousarray(rows[pick].T), labels[pick]
            ahead, back = self.layers[0].forward(x), self.layers[1].forward(x[::-1])
            states = np.stack([np.concatenate([a[-1], b[-1]]) for a, b in zip(ahead, reversed(back))])
            logits = self.out @ states + self.bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[:, y, np.arange(batch)] -= 1
            text = np.arange(len(x))[:, None] < used[pick]
            p *= text[:, None] / text.sum()
            errors = self.out.T @ p
            gradients = [*self.layers[0].backward(x, ahead, errors[:, :n]),
                         *self.layers[1].backward(x[::-1], back, errors[::-1, n:]),
                         np.einsum("tcb,thb->ch", p, states), p.sum((0, 2))[:, None]]
            norm = np.sqrt(sum(float((g ** 2).sum()) for g in gradients))
            now = rate * min(1, 4 * (1 - step / (steps + 1)))
            for w, g, a, b in zip(weights, gradients, first, second):
                g = g * min(1, 1 / (norm + 1e-9))
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= now * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
        return self

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text: (text, language)."""
        total = np.zeros((len(texts), len(self.languages)))
        rows, used, owner = segments(texts, SEGMENT)
        n = self.layers[0].hidden
        for start in range(0, len(rows), BATCH):
            x, size = np.ascontiguousarray(rows[start:start + BATCH].T), used[start:start + BATCH]
            logits = np.empty((len(x), len(self.languages), x.shape[1]), np.float32)
            for t, h in enumerate(self.layers[0].steps(x, x.shape[1])):
                np.matmul(self.out[:, :n], h, out=logits[t])
            found = np.zeros(logits.shape[1:], np.float32)
            for t, h in zip(range(len(x) - 1, -1, -1), self.layers[1].steps(x[::-1], x.shape[1])):
                p = logits[t]
                p += self.out[:, n:] @ h
                p += self.bias
                np.minimum(p, 60, out=p)
                np.exp(p, out=p)
                p /= p.sum(0)
                if t >= size.min():
                    p *= t < size
                found += p
            np.add.at(total, owner[start:start + BATCH], found.T)
        return total / np.maximum([[len(t)] for t in texts], 1)


def fit_tagger(labelled: DataFrame, fit_docs: int = FIT_DOCS, fit_segments: int = FIT_SEGMENTS, steps: int = 400) -> ByteTagger | None:
    """Train on rows ``(id, text, lang)``; about ``fit_segments`` pieces of ``fit_docs`` texts of each language are used."""
    known = labelled.select("id", "text", "lang").where("lang is not null and length(text) > 0")
    whole = F.encode("text", "UTF-8")
    cut = F.transform(F.sequence(F.lit(0), F.octet_length("text") - 1, F.lit(FIT_BYTES)), lambda i: F.substring(whole, i + 1, F.lit(FIT_BYTES)))
    pieces = saved(class_sample(known, "lang", fit_docs).select("id", "lang", F.posexplode(cut).alias("at", "piece")), "segments")
    rows = class_sample(pieces, "lang", fit_segments, key=("id", "at", "piece")).select("lang", "piece").collect()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    pieces = sorted((bytes(r["piece"]), languages.index(r["lang"])) for r in rows)
    return ByteTagger(languages).fit([p for p, _ in pieces], np.array([y for _, y in pieces]), steps)


def identify(docs: DataFrame, tagger: ByteTagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, len(rows), 2_000):
                some = rows.slice(at, 2_000)
                texts = [(t or "").encode("utf-8", "replace") if ok else b"" for t, ok in
                         zip(some["text"].to_pylist(), some["letters"].to_pylist())]
                p = tagger.predict(texts) if tagger else np.zeros((len(texts), 1))
                names = [tagger.languages[i] if t and tagger else UNKNOWN for t, i in zip(texts, p.argmax(1))]
                yield pa.RecordBatch.from_arrays([some["id"], pa.array(names, pa.string()), pa.array(np.clip(p.max(1), 0, 1))],
                                                 ["id", "lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), letters.alias("letters"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(column: str = "doc_id") -> Column:
    """The documents that no model learns from, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in a known language: those without any letter go, and those that could be in any language."""
    tagger = fit_tagger(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    found = identify(docs.select(document_key().alias("key"), "text"), tagger, id_col="key")
    return without(docs, found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score)).select("id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = documents(spark, data_dir)
    tagger = fit_tagger(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs, tagger).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "lang_pred", "score")
