import os
import random

import pytest

WORDS = "the of and river stone house green walks slowly under many bright old trees while people sing about summer rain and winter light".split()


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Invented sentences of a given number of words, the same for one seed."""

    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + (str(rng.randrange(40)) if rng.random() < 0.5 else "") for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Made-up rows with nulls, repeats, white space, other scripts, a long text and columns whose names clash."""
    long = prose(30_000, 1)
    near = prose(200, 2)
    rows = [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, near), (6, near + " end"), (7, near), (7, near), (8, long), (9, "Ünïcödé 漢字 🎉 ½"),
        (10, "a" * 5000), (11, "1" * 5000), (12, long), (None, near), (13, "x\x00y"),
    ]
    full = [(i, t, "en", 1, 2, 3) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, component long, row int, n int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
