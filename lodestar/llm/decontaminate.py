"""Finding benchmark passages in documents with the Wu-Manber search for many strings.

The strings are windows of benchmark words. A table over pairs of neighbouring
words says how far the search may move on without passing over a string; where
it may not move, a hash of the last pair selects the strings to test, and these
are compared word by word. Many places of a batch are searched at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.llm.words import ALNUM, covered, mix, split_words
from lodestar.session import ship_package

_STRETCH = 512  # words of a document that one cursor searches
_BATCH = 500  # documents searched together
_MOST_BITS = 24  # of a place in the shift table, which takes a byte for each
_PASSAGE = 1000  # windows of a benchmark item that stay together when there are many blocks


@dataclass
class Strings:
    """Search tables for strings of one length in words."""

    words: np.ndarray  # a row of word fingerprints for each string, ordered by the hash of its end
    owners: np.ndarray  # (string, benchmark item) pairs in order
    shift: np.ndarray = field(init=False)  # by hash of a block: how far it is safe to move
    ends: np.ndarray = field(init=False)  # hash of each string's last block

    def __post_init__(self) -> None:
        n, self.length = self.words.shape
        self.block = min(2, self.length)
        self.bits = np.uint64(64 - min(_MOST_BITS, max(16, int(np.ceil(np.log2(16 * n * self.length))))))
        blocks = self.length - self.block + 1
        # blocks that share a place, and moves that a byte cannot hold, only make moves shorter
        self.shift = np.full(1 << (64 - int(self.bits)), min(blocks, 255), np.uint8)
        for at in range(blocks):
            self.ends = self.hash(*[self.words[:, at + k] for k in range(self.block)])
            np.minimum.at(self.shift, self.ends, np.uint8(min(blocks - 1 - at, 255)))
        self.order = np.argsort(self.ends, kind="stable")
        self.words, self.ends = self.words[self.order], self.ends[self.order]
        self.first = np.searchsorted(self.owners[:, 0], np.arange(n + 1))

    def items(self, string: int) -> np.ndarray:
        """The benchmark items that hold a string."""
        at = self.order[string]
        return self.owners[self.first[at]:self.first[at + 1], 1]

    def hash(self, *block: np.ndarray) -> np.ndarray:
        value = reduce(lambda a, b: a * np.uint64(0x9E3779B97F4A7C15) + b, block)
        return (mix(value) >> self.bits).astype(np.int64)

    def search(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (start, string) pairs where a string stands in ``text``, within the parts that ``bounds`` cuts."""
        sizes = np.maximum(np.diff(bounds) - self.length + 1, 0)
        stretches = -(-sizes // _STRETCH)
        part = np.repeat(np.arange(len(sizes)), stretches)
        nth = np.arange(len(part)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = bounds[part] + nth * _STRETCH  # where the string under test would start
        stop = np.minimum(at + _STRETCH, bounds[part] + sizes[part])
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(at):
            last = at + self.length - self.block
            hashes = self.hash(*[text[last + k] for k in range(self.block)])
            move = self.shift[hashes]
            test = np.flatnonzero(move == 0)
            if len(test):
                low, high = (np.searchsorted(self.ends, hashes[test], side) for side in ("left", "right"))
                string = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
                start = np.repeat(at[test], high - low)
                for k in range(self.length):  # direct comparison, as long as any string is left
                    same = text[start + k] == self.words[string, k]
                    start, string = start[same], string[same]
                starts.append(start)
                found.append(string)
            at = at + np.maximum(move, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate(starts), np.concatenate(found)


def build_strings(items: list[tuple[int | None, str | None]], window: int) -> list[Strings]:
    """Search tables for all windows of the items; an item of fewer words is one string by itself."""
    words = split_words(pa.array([text for _, text in items], pa.string()), ALNUM, lower=True)
    ids = np.array([item or 0 for item, _ in items], np.int64)
    named = np.array([item is not None for item, _ in items], bool)
    n_words = np.diff(words.bounds)
    sizes = np.minimum(n_words, window)
    tables = []
    for size in np.unique(sizes[sizes > 0]).tolist():
        chosen = np.flatnonzero(sizes == size)
        n = n_words[chosen] - size + 1
        item = np.repeat(chosen, n)
        at = np.repeat(words.bounds[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        rows = words.prints[at[:, None] + np.arange(size)].view(np.dtype((np.void, 8 * size))).ravel()
        strings, string = np.unique(rows, return_inverse=True)
        owners = np.stack([string, ids[item]], axis=1)[named[item]]
        tables.append(Strings(strings.view(np.uint64).reshape(-1, size), np.unique(owners, axis=0)))
    return tables


@lru_cache(maxsize=1)
def _tables(items: Broadcast, window: int) -> list[Strings]:
    return build_strings(items.value, window)


_FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.int64())),
                    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def find_passages(texts: pa.Array, tables: list[Strings]) -> pa.Array:
    """For each text its number of words, the items found and the runs of words covered by found strings."""
    words = split_words(texts, ALNUM, lower=True)
    size = len(words.prints)
    hit = np.zeros(size + 1, bool)
    pairs = []
    for strings in tables:
        starts, found = strings.search(words.prints, words.bounds)
        hit[:size] |= covered(starts, strings.length, size)
        text = np.searchsorted(words.bounds, starts, "right") - 1
        pairs += [(t, i) for t, s in np.unique(np.stack([text, found]), axis=1).T for i in strings.items(s)]
    items: list[list[int]] = [[] for _ in range(len(texts))]
    for text, item in sorted(set(pairs)):
        items[text].append(int(item))
    rows = []
    for own, first, end in zip(items, words.bounds.tolist(), words.bounds[1:].tolist()):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first:end].view(np.int8), [0]]))) if hit[first:end].any() else []
        rows.append({"n_words": end - first, "items": own,
                     "runs": [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]})
    return pa.array(rows, _FOUND)


def _search(items: Broadcast, window: int):
    """A function on the text column that searches for one block of the benchmark."""
    @F.arrow_udf("struct<n_words:bigint,items:array<bigint>,runs:array<struct<start:bigint,end:bigint>>>")
    def search(texts: pa.Array) -> pa.Array:
        tables = _tables(items, window)
        parts = [find_passages(texts.slice(k, _BATCH), tables) for k in range(0, len(texts), _BATCH)]
        return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)

    return search.asNondeterministic()  # else a filter on the result would search again


def _passages(benchmark: DataFrame, window: int) -> DataFrame:
    """The items cut into passages that together have the same windows, each passage once."""
    step = max(_PASSAGE, window)

    @F.arrow_udf("array<string>")
    def cut(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALNUM)
        return pa.array([[words.data[words.start[at]:words.end[min(at + step + window - 1, end) - 1]].tobytes().decode()
                          for at in range(first, max(end - window, first) + 1 if end > first else first, step)]
                         for first, end in zip(words.bounds.tolist(), words.bounds[1:].tolist())], pa.list_(pa.string()))

    return benchmark.select("item_id", F.explode(cut("text")).alias("text")).distinct()


def _covered_words(runs: Column) -> Column:
    """How many places lie in at least one of ``runs``, which may overlap."""
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(F.sort_array(runs), zero, lambda a, run: F.struct(
        (a["total"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["start"], a["reach"]))).alias("total"),
        F.greatest(a["reach"], run["end"]).alias("reach")), lambda a: a["total"])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5,
                   block_bytes: int = 2_000_000) -> DataFrame:
    """``docs`` with what it shares with ``benchmark`` items, in place of columns of the added names.

    Words are ASCII letters and digits and non-ASCII characters, without ASCII
    case. A document's word is hit where any ``window`` consecutive words of an
    item (an item of fewer words: all of them) stand over it. ``n_words`` and
    ``n_hit`` count words, ``items`` lists the ids of the items found, and
    ``contaminated`` says whether at least ``min_percent`` percent of the words,
    and at least one, are hit. Texts that are null or without words hit
    nothing; items with a null id count as hits but are not listed. Every row
    is searched by itself.

    The benchmark goes to the executors in blocks of about ``block_bytes``. All
    documents are searched for one block before the next, so a Python worker
    holds the tables of one block and builds them once, however many there are.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    items = benchmark.select("item_id", "text")
    if n_blocks > 1:
        items = materialize(_passages(items, window))

    def search(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        return _search(context.broadcast([tuple(r) for r in rows]), window)("text")

    found = docs.drop("n_words", "n_hit", "items", "contaminated").withColumn("_found", search(0))
    runs, ids = F.col("_found.runs"), F.col("_found.items")
    if n_blocks > 1:
        found = materialize(found.withColumn("_row", F.monotonically_increasing_id()))
        hits = [materialize(found.select("_row", search(block).alias("_more")).where(F.size("_more.runs") > 0))
                for block in range(1, n_blocks)]
        more = reduce(DataFrame.union, hits).groupBy("_row").agg(
            F.flatten(F.collect_list("_more.runs")).alias("_runs"), F.flatten(F.collect_list("_more.items")).alias("_items"))
        found = found.join(more, "_row", "left")
        runs, ids = (F.concat(own, F.coalesce(F.col(name), F.array())) for own, name in ((runs, "_runs"), (ids, "_items")))
    return (found.withColumns({"n_words": F.col("_found.n_words"), "n_hit": _covered_words(runs),
                               "items": F.array_sort(F.array_distinct(ids))})
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))
            .drop("_found", "_row", "_runs", "_items"))
