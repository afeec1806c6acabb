"""Documents built for these tests, with the odd cases that every operator must take."""

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents():
    """(doc_id, text): copies, near copies, shared passages and lines, and nulls. All text is made up."""
    rng = random.Random(7)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(300)]
    passage = " ".join(rng.choices(words, k=80))
    texts = [None, "", "   \n ", "one", "one", "a b", passage, f"{passage} tail", "x" * 3000, "same " * 500, "\n\nsame line\n SAME line \n"]
    for k in range(60):
        own = rng.choices(words, k=rng.randint(1, 260))
        for _ in range(rng.randint(1, 3)):
            copy = list(own)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            text = " ".join(copy) + ("\nsame line" if k % 3 == 0 else "")
            texts.append(f"{text}\n{passage}" if k % 7 == 0 else text)
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def docs(spark, documents):
    """The documents with a column whose name operators use for their own results."""
    rows = [(i, text, "mine", i) for i, text in documents]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_words STRING, extra BIGINT").repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """A null id, repeated rows and nulls in every column."""
    rows = [(None, None), (None, "alone"), (1, None), (2, "twice " * 50), (2, "twice " * 50)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
