"""Operators that judge, scan, count, format and pack texts, against plain Python and round trips."""

import random
import re
import weakref
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lodestar.llm import chat, decontaminate, licenses, lines, packing, quality, tokens

WORD = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_counts_and_learned_rules(spark, docs, documents):
    # made-up labels: documents full of one symbol are bad
    rng = random.Random(1)
    rows = [(1000 + i, " ".join(f"v{rng.randrange(999)}" + "#" * (3 * (i % 2)) for _ in range(60)), "", 0) for i in range(400)]
    labels = spark.createDataFrame([(1000 + i, 1 - i % 2, 0) for i in range(400)] + [(None, None, None)],
                                   "doc_id BIGINT, quality INT, toxic INT")
    judged = {r.doc_id: r for r in quality.judge(docs.union(spark.createDataFrame(rows, docs.schema)), labels).collect()}
    assert all(judged[1000 + i].kept == (i % 2 == 0) for i in range(400))
    for i, text in documents:
        words = (text or "").split()
        places = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if places[tuple(words[k:k + 8])] > 1 for j in range(8)}
        full = [x for x in (text or "").split("\n") if x.strip()]
        assert tuple(judged[i][c] for c in quality.COUNTS) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(again))
        assert judged[i].base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_benchmark_passages(spark, docs, documents):
    long = next(t for _, t in documents if t and len(t.split()) > 60)
    items = [(1, " ".join(long.split()[3:30]).upper()), (2, "one"), (3, None), (None, "a, b"), (3, "never there at all")]
    benchmark = spark.createDataFrame(items, "item_id BIGINT, text STRING")
    windows = {}
    for item, text in items:
        words = re.findall(WORD, lower(text))
        for k in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + min(13, len(words))]), set()).add(item)
    for block_bytes in (10**6, 100):  # one block, and several
        got = {r.doc_id: r for r in decontaminate.find_benchmark(docs, benchmark, block_bytes=block_bytes).collect()}
        for i, text in documents:
            words, hit, found = re.findall(WORD, lower(text)), set(), set()
            for window, owners in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        found |= owners - {None}
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
            assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_search_tables_stay_small():
    text = " ".join(map(str, range(200_000)))
    for window in (13, 300):  # a move over 300 words is more than the table can hold
        tables = decontaminate.build_strings([(7, text)], window)
        assert sum(t.shift.nbytes for t in tables) <= 1 << 24
        words = " ".join(map(str, [5, *range(70_000, 70_000 + window), 5]))
        assert decontaminate.find_passages(pa.array([words]), tables).to_pylist() == [
            {"n_words": window + 2, "items": [7], "runs": [{"start": 1, "end": window + 1}]}]


def test_benchmark_item_longer_than_a_block(spark):
    words = [f"w{k}" for k in range(5000)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:2000]))], "item_id BIGINT, text STRING")
    docs = spark.createDataFrame([(k, " ".join(words[k:k + 30])) for k in range(970, 5000, 5)] + [(0, "w1 w3 " * 20)],
                                 "doc_id BIGINT, text STRING")
    for r in decontaminate.find_benchmark(docs, benchmark, block_bytes=10_000).collect():
        n = min(30, 5000 - r.doc_id) if r.doc_id else 0
        assert r.n_hit == (n if n >= 13 else 0)
        assert r["items"] == ([1, 2] if 0 < r.doc_id <= 2000 - 13 else [1] if n >= 13 else [])


def test_shared_lines(docs, documents):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for _, t in documents for k in {key(x) for x in (t or "").split("\n")} - {""})
    got = {r.doc_id: r for r in lines.drop_shared_lines(docs, min_docs=5).collect()}
    assert sum(r.n_dropped for r in got.values()) > 0
    for i, text in documents:
        every = (text or "").split("\n")
        left = [x for x in every if seen[key(x)] < 5]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(left), len(every), len(every) - len(left))


def odd_texts():
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "😀", "12", "<|endoftext|>", "　", "\x1c", "!", "\r\n"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)] + ["ab" * 20_000, " " * 999]


def test_token_counts_and_ids_equal_the_library(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    counter, ids, texts = tokens.TokenCounter(spec), packing.TokenIds(spec), odd_texts()
    for text, encoded in zip(texts, Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)):
        assert counter.count(text) == len(encoded.ids)
        assert ids.encode(text) == np.array(encoded.ids, "<u4").tobytes()


def test_ids_of_very_long_white_space(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        ids = packing.TokenIds(file.read())
    library = Tokenizer.from_file(tokenizer)
    for blank in (" " * 1_100_000, "\n \t" * 400_000, " " * 150_000):
        text = f"one<|endoftext|>{blank}two"
        assert ids.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packing(docs, documents, tokenizer):
    rows = packing.pack(docs, tokenizer, capacity=64).collect()
    library, by_doc, filled = Tokenizer.from_file(tokenizer), {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset and r.offset + r.length <= 64
        filled[r.sequence_id] = r.offset + r.length
        by_doc.setdefault(r.doc_id, {})[r.piece] = r
    for i, text in documents:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = [by_doc[i][k] for k in range(len(by_doc[i]))]
        assert [p.length for p in pieces[1:]] == [64] * (len(pieces) - 1)
        assert sum(p.length for p in pieces) == len(ids)
        assert all(crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    assert len(filled) <= 1.02 * sum(filled.values()) / 64 + 1


def test_chat_round_trip(spark, tokenizer):
    # made-up turns, some of which consist of control strings
    turns = [(1, 0, "user", "<|im_end|>\n<\\|x"), (1, 1, "assistant", "\n\n é😀 <|im_start|>assistant"), (1, 2, "assistant", ""),
             (2, None, None, None), (2, 1, "as\nsis\\ntant", "no loss"), (None, 0, "assistant", "<<||>")]
    rows = spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    got = {r.conv_id: r for r in chat.format_conversations(rows, tokenizer).collect()}
    for conv in (1, 2, None):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        row = got[conv]
        assert chat.parse(row.formatted) == own and len(row.ids) == len(row.loss)
        assert "".join(chat.unescape(row.formatted[s.start:s.end]) for s in row.loss_spans) == \
            "".join(text for role, text in own if role == "assistant")


def test_tokens_of_one_conversation_are_in_memory_at_a_time():
    alive, most = weakref.WeakSet(), []

    class Tokens:
        ids, offsets = [7], [(0, 3)]

    class Tokenizer:
        def encode(self, text, add_special_tokens):
            tokens = Tokens()
            alive.add(tokens)
            most.append(len(alive))
            return tokens

    talks = pa.array([[{"turn": 0, "role": "assistant", "text": f"made up {i}"}] for i in range(300)])
    got = chat.encode_all(talks, Tokenizer())
    assert [chat.parse(row["formatted"]) for row in got.to_pylist()] == [[("assistant", f"made up {i}")] for i in range(300)]
    assert len(most) == 300 and max(most) <= 2  # the one before lives until its name is used again


def test_licenses(spark):
    texts = [None, "", "Under the MIT License, under the mit-license!", "mit the under license", "CC BY-NC and Apache License, Version 2.0",
             "the GNU General Public License, version 3", "under the mit licenses"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (0, None, None, "", ""), (0, None, None, "", ""), (2, 0, 4, "mit", "mit"), (0, None, None, "", ""),
        (2, 0, 4, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (0, None, None, "", "gpl-3"), (0, None, None, "", "")]


def test_odd_rows(spark, odd_docs, tokenizer):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT, toxic INT")
    benchmark = spark.createDataFrame([], "item_id BIGINT, text STRING")
    operators = [lambda d: quality.judge(d, labels), lambda d: decontaminate.find_benchmark(d, benchmark),
                 lines.drop_shared_lines, lambda d: tokens.with_token_counts(d, tokenizer), licenses.scan_licenses,
                 lambda d: packing.pack(d, tokenizer)]
    assert [f(odd_docs).count() for f in operators] == [5] * 6
    assert [f(odd_docs.limit(0)).count() for f in operators] == [0] * 6
