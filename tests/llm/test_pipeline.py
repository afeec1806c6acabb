"""What each stage of the corpus pipeline keeps. All text and labels are made up for these tests."""

import random

import pytest

import corpus_pipeline as pipeline
from lodestar.llm.corpus import SCHEMAS

SHARED = "Subscribe to our letter"


def prose(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents 0 to 11 are clean; the others each have one fault, and 30 is very long."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose("item", 20)
    texts = {k: " ".join(prose(k, 60)) + f"\n{SHARED}" for k in range(12)}
    texts[20] = " ".join(prose(0, 60)[:-1] + ["changed"])  # like document 0
    texts[21] = " ".join(prose(21, 40) + item)
    texts[22] = "too short"
    texts[23] = "again and " * 100
    texts[24] = None
    texts[25] = ""
    texts[30] = " ".join(prose(30, 60_000))
    rows = [(k, text, "en", "web", None if text is None else len(text)) for k, text in texts.items()]
    rows.append(rows[3])  # a repeated row
    tables = {"documents": rows, "benchmark": [(1, " ".join(item)), (2, None)],
              "labels": [(k, int(k < 12), 0) for k in (*range(12), 22, 23)]}
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


CLEAN = [*range(12), 30]


def test_each_stage_keeps_clean_documents(spark, folder):
    docs = pipeline.read(spark, folder, "documents")
    good = pipeline.good_documents(spark, docs, folder)
    assert ids(good) == sorted([*CLEAN, 3, 20, 21]) and good.columns == docs.columns

    own = {r.doc_id: r for r in pipeline.own_lines(spark, docs, folder).collect()}
    assert len(own) == docs.count() - 1  # only the repeated row shares its id
    assert own[5].text == " ".join(prose(5, 60)) and own[5].n_chars == len(own[5].text)
    assert own[21].text.split()[-20:] == prose("item", 20)

    distinct = pipeline.distinct_documents(spark, docs, folder)
    assert ids(distinct) == sorted([*CLEAN, 21, 22, 23, 24, 25]) and distinct.columns == docs.columns

    clean = pipeline.clean_documents(spark, docs, folder)
    assert ids(clean) == sorted([*CLEAN, 3, 20, 22, 23, 24, 25]) and clean.columns == docs.columns


def test_whole_run(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(CLEAN)
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


def test_stages_take_an_empty_table(spark, folder):
    empty = pipeline.read(spark, folder, "documents").limit(0)
    assert [stage(spark, empty, folder).count() for _, stage in pipeline.STAGES] == [0] * 5
