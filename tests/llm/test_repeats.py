"""Repeated passages, strings and similar documents against brute force."""

import re
from collections import Counter

import numpy as np
import pytest

from lodestar.llm import jaccard, repeats, substrings, suffixes


def covered_elsewhere(sequences, window):
    seen = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    result = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i:i + window])] > 1:
                gone[i:i + window] = [True] * window
        result.append(gone)
    return result


def test_word_passages(docs, documents):
    got = {r.doc_id: r for r in substrings.drop_repeated_passages(docs, window=12).collect()}
    words = [(text or "").split() for _, text in documents]
    for (i, _), own, gone in zip(documents, words, covered_elsewhere(words, 12)):
        assert (got[i].n_words, got[i].n_removed) == (len(own), sum(gone))
        assert got[i].text == " ".join(w for w, g in zip(own, gone) if not g)


def test_byte_strings(docs, documents):
    got = {r.doc_id: r for r in suffixes.drop_repeated_bytes(docs, window=90).collect()}
    data = [(text or "").encode() for _, text in documents]
    for (i, _), own, gone in zip(documents, data, covered_elsewhere(data, 90)):
        assert (got[i].n_bytes, got[i].n_removed) == (len(own), sum(gone))
        assert bytes(got[i].kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert got[i].n_spans == len(re.findall("1+", "".join("01"[g] for g in gone)))


def test_many_equal_rows(spark):
    text = " ".join(f"v{k}" for k in range(120))
    same = spark.createDataFrame([(7, text)] * 2000 + [(None, text)] * 1000 + [(8, text[:-1] + "x y z")], "doc_id BIGINT, text STRING").repartition(4)
    rows = substrings.drop_repeated_passages(same, window=35).collect()
    assert len(rows) == 3001 and Counter((r.n_words, r.n_removed) for r in rows) == {(120, 120): 3000, (122, 119): 1}
    assert {(r.n_bytes, r.n_removed) for r in suffixes.drop_repeated_bytes(same.where("doc_id = 7"), window=400).collect()} == {(len(text), len(text))}


@pytest.mark.parametrize("windows,search", [(repeats.Windows("words", 12, 4), substrings.search_words(12)),
                                            (repeats.Windows("bytes", 90, 32), suffixes.search_bytes(90))])
def test_crowded_routes_are_split(docs, windows, search):
    keyed = repeats.keyed(docs).select("_key", "text")

    def places(crowd):
        rows = repeats.repeated_runs(keyed, windows, search, crowd=crowd).collect()
        return {r._key.id: {i for s in r._repeated for i in range(s.start, s.end)} for r in rows}

    assert places(1) == places(10_000)


@pytest.mark.parametrize("windows", [repeats.Windows("words", 12, 8), repeats.Windows("bytes", 90, 32)])
def test_only_the_search_finds_repeats(docs, windows):
    def nothing(segments, twice):
        return [np.zeros(0, np.int64)] * len(segments)

    assert repeats.repeated_runs(repeats.keyed(docs), windows, nothing).isEmpty()


def test_longest_previous_factors():
    rng = np.random.default_rng(3)
    for _ in range(50):
        text = rng.integers(0, 2, rng.integers(20, 60)).astype(np.uint8)
        order = suffixes.Suffixes(text, 16)
        starts = np.arange(len(text) - 15)
        places = order.order(starts)
        common = np.append(0, order.common(starts[places[:-1]], starts[places[1:]]))
        length, source = suffixes.longest_previous(places, common)
        for i in starts:
            shared = [next((k for k in range(16) if text[i + k] != text[j + k]), 16) for j in range(i)]
            assert min(length[i], 16) == max(shared, default=0)
            assert source[i] < i and (length[i] == 0 or min(length[i], 16) == shared[source[i]])


@pytest.mark.parametrize("n,percent,crowd", [(3, 90, 4000), (5, 80, 4000), (1, 70, 3)])
def test_similar_documents(docs, documents, n, percent, crowd):
    sets = {}
    for i, text in documents:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = jaccard.join_similar(docs, n, percent, crowd).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_odd_rows(odd_docs):
    assert substrings.drop_repeated_passages(odd_docs).count() == 5
    assert suffixes.drop_repeated_bytes(odd_docs).count() == 5
    assert jaccard.join_similar(odd_docs).count() == 5
    assert jaccard.drop_similar(odd_docs).count() == 4  # the repeated row goes
    empty = odd_docs.limit(0)
    assert [f(empty).count() for f in (substrings.drop_repeated_passages, suffixes.drop_repeated_bytes,
                                       jaccard.join_similar)] == [0, 0, 0]


def test_negative_and_null_ids_in_groups(spark):
    text = "some words that three documents share"
    rows = [(-1, text), (5, text), (None, text), (None, "words of a document on its own")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = {(r.doc_id, r.text == text): r.component_id for r in jaccard.join_similar(docs).collect()}
    assert got == {(-1, True): -1, (5, True): -1, (None, True): -1, (None, False): None}


def test_two_sets_are_compared_through_the_tree(monkeypatch):
    asked = []

    def candidates(tree, point, like, work=jaccard.CountTree.candidates):
        asked.append(work(tree, point, like).tolist())
        return np.array(asked[-1], np.int64)

    monkeypatch.setattr(jaccard.CountTree, "candidates", candidates)
    like, first = jaccard.Likeness(5, 80), np.arange(90, dtype=np.uint64)
    for shift, linked in ((10, True), (11, False), (90, False)):  # 80 of 100, 79 of 101 and none in common
        assert jaccard.link([first, first + np.uint64(shift)], like).tolist() == [0, 0 if linked else 1]
    assert len(asked) == 6
    first = np.arange(0, 32 * 90, 32, dtype=np.uint64)
    assert jaccard.link([first, first + np.uint64(1)], like).tolist() == [0, 1]
    assert asked[-2:] == [[0], [1]]  # the group counts rule the pair out
