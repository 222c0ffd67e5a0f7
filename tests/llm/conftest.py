import random

import pytest

WORDS = "red blue green house river stone cloud window paper music garden winter summer bridge candle forest".split()


@pytest.fixture
def prose():
    """Invented prose, different for each seed."""

    def make(seed, words=60):
        draw = random.Random(seed)
        return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ly", "er", str(draw.randrange(99))]) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from (id, text) pairs, with extra columns whose names the operators use themselves."""

    def make(*rows):
        table = [(i, t, "extra", 1, "x") for i, t in rows]
        return spark.createDataFrame(table, "doc_id long, text string, part string, at int, spans string").repartition(3)

    return make
