import random

import pytest

WORDS = ["river", "stone", "quiet", "market", "yellow", "signal", "harbour", "copper", "winter", "ladder", "candle",
         "orchard", "velvet", "engine", "summit", "paper", "garden", "Éclair", "straße", "mañana", "7", "x9"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with clashing extra columns: ``id``, ``key``, ``words`` and ``size`` are names that operators use too."""
    def make(texts, sources=None, langs=None):
        rows = [(i, t, (langs or ["en"] * len(texts))[i], (sources or ["web"] * len(texts))[i], None if t is None else len(t),
                 "a", "b", "c", 1) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, id string, key string, words string, size int")
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank and very long texts, repeats and special strings, among ordinary ones."""
    rng = random.Random(3)
    long = sentence(rng, 30_000)
    base = sentence(rng, 60)
    return [None, "", "  \n\t ", "word", "two words", base, base, base + " end", long, "!!! ... ###", "a<|endoftext|>b  c",
            "ΑΣ ΣΑΣ İi éé  x\x1cy\x85z", "it's I'LL 12345 ½", *(sentence(rng, n) for n in (3, 10, 11, 200, 400))]
