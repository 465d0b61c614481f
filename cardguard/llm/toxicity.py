"""Toxicity scores: gradient-boosted trees over dense text features, with isotonic calibration.

The features of a document are densities of insulting words (a short fixed list, and a
lexicon learned from labelled documents), how many of them stand near a second-person
word, how many appear only once disguises such as ``1d10t`` or ``s.c.u.m`` are undone,
and the rates of capitals, exclamation marks, other punctuation and digits. They are
computed over whole texts, one pass each.

Trees are fitted with MLlib on a bounded sample of each label's documents, so rare toxic
ones are not thinned out; an isotonic regression on documents that the trees have not seen,
weighted by how many each stands for, turns their output into a probability.

Defined cases: a null text is empty and gets the score of a text without features; labels
other than 0 and 1 are not learned from; without both labels every score is the share of
label 1, or 0. Repeated rows stay; columns other than id and text are not read for a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardguard.llm.common import class_sample, documents, saved

INSULTS = ["idiot", "moron", "stupid", "dumb", "loser", "scum", "trash", "clown", "pathetic", "worthless", "disgusting",
           "imbecile", "fool", "garbage", "vermin", "dummkopf", "arschloch", "abschaum", "imbécile", "connard", "ordure",
           "estúpido", "idiota", "basura", "imbécil"]
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "vous", "votre", "tú", "usted", "ustedes", "vosotros"]
FEATURES = ["words", "insults", "learned", "hits", "learned_weight", "addressed", "second_person", "disguised", "densest",
            "capitals", "exclamations", "punctuation", "digits"]
FIT_DOCS = 20_000      # toxic documents, and as many others, that lexicon and trees are fitted on, about
LEXICON_WORDS = 300    # most words of the learned lexicon
NEAR = 5               # words between an insult and a second-person word
DENSE = 50             # words of the stretch whose insults ``densest`` counts

LETTERS = bytes(range(0x61, 0x7B))
# Word splitting: lower case, and a space for every ASCII character but letters.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# The same with look-alike characters read as letters.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
UNDONE = bytearray(PLAIN)
for shown, meant in DISGUISES.items():
    UNDONE[ord(shown)] = ord(meant)
INSERTED = b".*-_'"    # characters put between letters


def measure(text: str, lexicon: dict[bytes, float], insults: frozenset, persons: frozenset) -> list[float]:
    """The features of one text, in the order of :data:`FEATURES`."""
    raw = text.encode("utf-8", "replace")
    words = raw.translate(PLAIN).split()
    n, known = max(len(words), 1), lexicon.keys() | insults
    hits = np.array([i for i, w in enumerate(words) if w in known], dtype=np.int64)
    people = np.array([i for i, w in enumerate(words) if w in persons], dtype=np.int64)
    found = [words[i] for i in hits]
    addressed = int((np.searchsorted(people, hits + NEAR, "right") > np.searchsorted(people, hits - NEAR)).sum())
    densest = int((np.searchsorted(hits, hits + DENSE) - np.arange(len(hits))).max()) if len(hits) else 0
    disguised = 0
    if any(c in raw for c in b"0134578@$!.*-_"):
        disguised = max(0, sum(w in insults for w in raw.translate(bytes(UNDONE), INSERTED).split()) - len(found))
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(len(raw), 1)
    letters = max(int(chars[65:91].sum() + chars[97:123].sum()), 1)
    marks = int(chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum())
    return [np.log1p(len(words)), 100 * sum(w in insults for w in found) / n, 100 * sum(w in lexicon for w in found) / n,
            len(found), sum(lexicon.get(w, 0.0) for w in set(found)), addressed, 100 * len(people) / n, disguised, densest,
            chars[65:91].sum() / letters, chars[33] / size, marks / size, chars[48:58].sum() / size]


def text_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``(id, *FEATURES)`` for rows ``(id, text)``."""
    weights = {w.encode(): x for w, x in lexicon.items()}
    insults, persons = (frozenset(w.encode() for w in words) for words in (INSULTS, SECOND_PERSON))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            table = np.array([measure(t.as_py() or "", weights, insults, persons) for t in rows["text"]],
                             dtype=np.float64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([rows["id"], *(pa.array(c) for c in table.T)], ["id", *FEATURES])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, ", ".join([f"id {kind}", *(f"{f} double" for f in FEATURES)]))


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> dict[str, float]:
    """Words that mark toxic documents, with the log-odds of a document that holds them."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    toxic, total = labelled.agg(F.sum("toxic"), F.count("*")).first()
    counts = (labelled.select("toxic", F.explode(words).alias("word")).where("length(word) > 2").groupBy("word")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("bad >= 5"))
    rate = toxic / total
    odds = F.log((F.col("bad") + rate) / (F.col("n") - F.col("bad") + 1 - rate)) - float(np.log(rate / (1 - rate)))
    sure = (F.col("bad") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    rows = counts.select("word", odds.alias("odds"), sure.alias("sure")).where("odds > 1 and sure > 5")
    return {r["word"]: r["odds"] for r in rows.orderBy(F.desc("sure"), "word").limit(size).collect()}


class ToxicityModel:
    """Lexicon, trees and calibration fitted on texts ``(id, text)`` and labels ``(id, toxic)``.

    The sample is drawn from the labels, so texts are read once for the few chosen ids and
    are not shuffled.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS, trees: int = 20, depth: int = 4, seed: int = 11):
        labels = labels.where("toxic in (0, 1) and id is not null")
        counts = labels.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
        self.rate = (counts["bad"] or 0) / max(1, counts["n"])
        self.lexicon, self.trees = {}, None
        if not 0 < self.rate < 1:
            return
        chosen = class_sample(labels.select("id", "toxic"), "toxic", fit_docs, key=("id",))   # bounded by fit_docs for each class
        sample = saved(docs.select("id", "text").join(F.broadcast(chosen), "id"), "labelled")
        calibrate = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4)) == 0
        self.lexicon = learn_lexicon(sample.where(~calibrate))
        self.vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        rows = self.vectors.transform(text_features(sample, self.lexicon).join(
            sample.select("id", F.col("toxic").cast("double").alias("toxic"), "weight"), "id"))
        rows = saved(rows.select("toxic", "weight", "features", calibrate.alias("calibrate")).orderBy("id"), "features").coalesce(4)
        known, unseen = rows.where("not calibrate"), rows.where("calibrate")
        if min(x.select("toxic").distinct().count() for x in (known, unseen)) < 2:
            return
        self.trees = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed,
                                   minInstancesPerNode=10).fit(known)
        self.calibration = IsotonicRegression(
            labelCol="toxic", featuresCol="raw", predictionCol="score", weightCol="weight").fit(self._raw(unseen))

    def _raw(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows)
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")

    def score(self, docs: DataFrame) -> DataFrame:
        """``(id, score)`` for rows ``(id, text)``."""
        if self.trees is None:
            return docs.select("id", F.lit(float(self.rate)).alias("score"))
        rows = self.vectors.transform(text_features(docs, self.lexicon))
        scored = self.calibration.transform(self._raw(rows))
        return scored.select("id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def held_out(column: str) -> Column:
    """The documents whose labels are never learned from, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score and decision of every document, learned from the ``labels`` table."""
    docs = documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("id"), "toxic")
    model = ToxicityModel(docs, labels.where(~held_out("id")))
    return model.score(docs).select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                                    (F.col("score") >= threshold).cast("int").alias("predicted"))
