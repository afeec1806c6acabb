"""The quality classifier, the manifest and the source audit, against held-out labels and plain Python."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from lodestar.llm import compression, divergence, manifest
from pyspark.sql import functions as F

WORDS = ["harbour", "light", "over", "the", "river", "stones", "are", "cold", "morning", "ferry", "waits", "again"]


def made_up(rng, good):
    """Plain sentences, or the same words shouted and full of symbols."""
    words = rng.choices(WORDS, k=rng.randint(20, 400))
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!$" for w in words)


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 3 > 0)) for i in range(900)]
    odd = [(None, None), (5000, ""), (5001, None), (5002, "short"), (5003, made_up(rng, True) * 500), (5003, made_up(rng, False) * 500)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows + odd], "doc_id BIGINT, text STRING, score STRING")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, 1), (None, 0), (7, None), (5001, 0)],
                                   "doc_id BIGINT, quality INT")
    model = compression.learn_classifier(docs, labels, documents_per_label=150)
    scored = compression.classify(docs, model).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    by_id = {r.doc_id: r for r in scored if r.doc_id is not None and r.doc_id < 900}
    assert sum(by_id[i].predicted == (i % 3 > 0) for i in range(600, 900)) >= 297
    assert sorted(r.predicted for r in scored if r.doc_id == 5003) == [0, 1]


@pytest.mark.parametrize("labels,expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_classifier_without_both_labels(spark, docs, labels, expected):
    labels = spark.createDataFrame(labels, "doc_id BIGINT, quality INT")
    texts = docs.withColumn("text", F.lit("some text"))
    scores = {round(r.score, 9) for r in compression.classify(texts, compression.learn_classifier(texts, labels)).collect()}
    assert scores == {expected}


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings from the leaf up."""
    paths, own, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, at in enumerate(own):
            if at ^ 1 < len(nodes):
                paths[k].append(nodes[at ^ 1])
            own[k] = at // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("bits", [10, 2])
def test_manifest(spark, bits, monkeypatch):
    monkeypatch.setattr(manifest, "BITS", bits)
    rng = random.Random(11)
    ids = [None, None, -(2**63), -65, -64, -1, 0, 2**63 - 1, 5, 5, 5] + rng.sample(range(-500, 2**40), 60) + list(range(100, 190))
    rows = [(i, rng.choice(["en", "en", "en", "é", "zz", None]), str(rng.random())) for i in ids] + [(3, "", "x"), (4, "alone", None)]
    df = spark.createDataFrame(rows, "doc_id BIGINT, lang STRING, root STRING").repartition(5)
    leaves = df.withColumn("leaf", manifest.row_hash(F.col("doc_id"), F.col("root")))
    built = manifest.build_manifest(leaves).withColumns(
        {"folded": manifest.fold(F.col("leaf"), F.col("path")), "wrong": manifest.fold(F.sha2(F.lit("x"), 256), F.col("path")),
         "proof": manifest.proof_hash(F.col("path"))}).collect()

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((-(2**64) if row[0] is None else row[0], leaf(row)))
    langs = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = [tree([x[1] for x in sorted(groups[g])]) for g in langs]
    root, above = tree([t[0] for t in trees])
    expected = Counter((g, x[1], subroot, root, digest(*path, *high)) for g, (subroot, paths), high in zip(langs, trees, above)
                       for x, path in zip(sorted(groups[g]), paths))
    assert Counter((r.lang, r.leaf, r.subroot, r.root, r.proof) for r in built) == expected
    assert all(r.folded == root != r.wrong for r in built)


def test_manifest_without_rows(spark):
    empty = spark.createDataFrame([], "doc_id BIGINT, lang STRING, leaf STRING")
    assert manifest.build_manifest(empty).collect() == []


def test_source_audit(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Über", "stone", "river", "ñu", "x") for b in "abcdefghij"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "é", None]),
             " ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(50)], k=rng.randint(0, 90))) + "!7") for _ in range(150)]
    rows += [("en", "silent", None), ("fr", "only", "one"), ("fr", "other", ""), ("en", "a", "long " * 200_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang STRING, source STRING, text STRING, rank INT").repartition(4)
    monkeypatch.setattr(divergence, "_PART_ROWS", 40)
    monkeypatch.setattr(divergence, "_BLOCK", 2)
    got = {tuple(r) for r in divergence.audit_sources(docs, min_docs=10, top=4).collect()}

    counts, seen = {}, {}
    for lang, source, text in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(words)
        seen.setdefault(lang or "", Counter()).update(set(words))
    expected = set()
    for lang, sources in counts.items():
        kept = [t for t, n in seen[lang].items() if n >= 10]

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            p = shares(count)
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode())
                     for other in sources if other != source for q in [shares(sources[other])]]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if count[t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
                expected |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    assert got == expected


def test_shares_of_very_large_counts(spark):
    count, size = 7 * 10**15 + 3, 9 * 10**16 + 1
    row = spark.range(1).select(divergence.share(F.lit(count), F.lit(size), F.lit(1000)).alias("p")).first()
    assert row.p == 1 + 10**9 * (count + 2) // (size + 2000)
