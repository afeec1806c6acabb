"""Removal of word passages that stand more than once in a corpus, found with FM-indexes.

Each shard holds an FM-index: the Burrows-Wheeler transform of its words in a
wavelet tree whose levels are packed bits. Backward search extends a match one
word to the left at a time, for many segments at once, and gives matching
statistics: the longest passage that ends at a word and occurs at least twice.
Those of at least the window's length are reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.llm.repeats import Windows, keyed, repeated_runs
from lodestar.llm.words import NOT_SPACE, covered, split_words


class WaveletTree:
    """Counts of a symbol before a place, from one packed bit row for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.rows, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level & 1).astype(bool)
            packed = np.packbits(~bit, bitorder="little")
            packed = np.concatenate([packed, np.zeros(16 - len(packed) % 8, np.uint8)]).view(np.uint64)
            self.rows.append(packed)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed))]).astype(np.int64))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each place ends up below the last level; its distance from that of place 0 is the count."""
        for k, level in enumerate(reversed(range(self.bits))):
            block, rest = at >> 6, (at & 63).astype(np.uint64)
            below = self.rows[k][block] & ((np.uint64(1) << rest) - np.uint64(1))
            zeros = self.counts[k][block] + np.bitwise_count(below)
            at = np.where(symbols >> level & 1, self.zeros[k] + at - zeros, zeros)
        return at


class FmIndex:
    """An index for backward search of passages of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, width = text.astype(np.int64), 1
        while width < depth:
            following = np.concatenate([rank[width:], np.full(min(width, len(rank)), -1)])[:len(rank)]
            distinct, rank = np.unique(rank * (len(text) + 1 + int(text.max())) + following + 1, return_inverse=True)
            width *= 2
            if len(distinct) == len(text):
                break
        order = np.argsort(rank, kind="stable")
        before = text[order - 1]  # the text begins with a separator, so going round is harmless
        self.tree = WaveletTree(before)
        counts = np.bincount(text)
        symbols = np.arange(len(counts))
        self.first = np.cumsum(counts) - counts - self.tree.descend(symbols, np.zeros(len(counts), np.int64))
        self.size = len(text)

    def match_back(self, text: np.ndarray, ends: np.ndarray, most: np.ndarray) -> np.ndarray:
        """For each end the length, up to ``most``, of the longest passage before it that occurs at least twice."""
        length = np.zeros(len(ends), np.int64)
        active = np.flatnonzero(most > 0)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size)
        while len(active):
            symbol = text[ends[active] - length[active] - 1]
            both = self.tree.descend(np.tile(symbol, 2), np.concatenate([low, high])) + np.tile(self.first[symbol], 2)
            low, high = both[:len(active)], both[len(active):]
            twice = high - low > 1
            active, low, high = active[twice], low[twice], high[twice]
            length[active] += 1
            more = length[active] < most[active]
            active, low, high = active[more], low[more], high[more]
        return length


def search_words(window: int):
    """A search of segments for windows of ``window`` words that occur elsewhere, by an FM-index over all of them."""
    def search(segments: list[bytes], twice: np.ndarray) -> list[np.ndarray]:
        words = split_words(pa.array(segments, pa.binary()), NOT_SPACE)
        _, symbols = np.unique(words.prints, return_inverse=True)
        firsts, sizes = words.bounds[:-1], np.diff(words.bounds)
        # a segment that is there more than once goes in twice; 0 separates segments
        chosen = np.concatenate([np.arange(len(segments)), np.flatnonzero(twice)])
        start = np.cumsum(sizes[chosen] + 1) - sizes[chosen]
        text = np.zeros(int(sizes[chosen].sum()) + len(chosen), np.int64)
        inside = np.arange(sizes[chosen].sum()) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
        text[np.repeat(start, sizes[chosen]) + inside] = symbols[np.repeat(firsts[chosen], sizes[chosen]) + inside] + 1
        index = FmIndex(text, int(sizes.max()))

        start, repeated = start[:len(segments)], np.zeros(len(text), bool)  # by the start of a window
        ends, least = start + sizes, start
        whole = index.match_back(text, ends, sizes)
        rest = np.flatnonzero(whole < sizes)
        for k in np.flatnonzero(whole >= window):
            repeated[ends[k] - whole[k]:ends[k] - window + 1] = True
        # the other windows of segments that are not repeated as a whole
        n = np.maximum(sizes[rest] - np.maximum(whole[rest], window - 1), 0)
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = np.repeat(least[rest], n) + nth
        at = at[at + window <= np.repeat(ends[rest], n)]
        repeated[at[index.match_back(text, at + window, np.full(len(at), window)) == window]] = True
        return [np.flatnonzero(repeated[a:b]) for a, b in zip(start, ends)]

    return search


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` without the words covered by ``window`` consecutive words that also start anywhere else.

    Words are runs of anything but ASCII white space. ``text`` becomes the
    words that stay, joined by one space, and ``n_words`` (before) and
    ``n_removed`` are added in place of columns of those names. No copy is kept;
    passages are judged on the input, and a repeat within one document counts.
    A null or empty text gives an empty one. Every row is returned, and rows
    that repeat are copies of each other like any other documents.
    """
    docs = keyed(docs.drop("n_words", "n_removed"))
    runs = repeated_runs(docs, Windows("words", window, 8), search_words(window))
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])

    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def remove(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, repeated):
            words, spans = text.as_py().encode().split(), found.as_py() or []
            gone = covered(np.array([s["start"] for s in spans], np.int64),
                           np.array([s["end"] - s["start"] for s in spans], np.int64), len(words))
            kept = [w for w, g in zip(words, gone) if not g] if spans else words
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept).decode()})
        return pa.array(rows, kind)

    return (docs.join(runs, "_key", "left").withColumn("_left", remove("text", "_repeated"))
            .withColumns({c: F.col(f"_left.{c}") for c in ("n_words", "n_removed", "text")})
            .drop("_key", "_repeated", "_left"))
