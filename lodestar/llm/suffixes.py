"""Removal of byte strings that stand more than once in a corpus, found with suffix arrays.

Each shard sorts the places of its segments by the text that follows them. Of the places
that stand earlier in the text, the nearest ones on either side in this order share the most
bytes with a place: its longest previous factor. Where that is as long as the
window, the place and the earlier one are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.llm.repeats import Windows, keyed, repeated_runs
from lodestar.llm.words import covered


def order_by(values: np.ndarray, limit: int) -> np.ndarray:
    """The order of numbers below ``limit``; packed with their places where 63 bits hold both, which sorts faster."""
    bits = len(values).bit_length()
    if limit.bit_length() + bits > 63:
        return np.argsort(values)
    packed = values << bits | np.arange(len(values))
    packed.sort()
    return packed & (1 << bits) - 1


class Suffixes:
    """Places of a text ranked by the 4, 8, 16 ... bytes that follow, up to half of ``most`` or more."""

    def __init__(self, text: np.ndarray, most: int):
        if most < 4:
            raise ValueError("at least four bytes are compared")
        self.most = most
        padded = np.concatenate([text, np.zeros(2 * most + 4, np.uint8)]).astype(np.int64)
        pairs = padded[:-1] << 8 | padded[1:]
        fours = pairs[:-2] << 16 | pairs[2:]
        self.size, self.width = len(fours), 4
        rank, among = self._refined(np.zeros(self.size, np.int64), np.arange(self.size), fours, 1 << 32)
        self.ranks = [padded, pairs, rank]  # equal where the next 1, 2, 4 ... bytes are
        while 2 * self.width <= most:
            among = among[among < len(text)]
            rank, among = self._refined(rank, among, rank[among + self.width], self.size)
            self.ranks.append(rank)
            self.width *= 2

    def _refined(self, rank: np.ndarray, among: np.ndarray, following: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks that tell apart equal ones by what follows, and the places that still share theirs.

        A rank is the number of places with a smaller text, so those of other places stay as they are.
        """
        order = order_by(rank[among] * limit + following, (int(rank.max()) + 1) * limit)
        among, following = among[order], following[order]
        old, place = rank[among], np.arange(len(among))
        group = np.append(True, old[1:] != old[:-1])[:len(among)]
        part = group | np.append(True, following[1:] != following[:-1])[:len(among)]
        rank = rank.copy()
        rank[among] = old + np.maximum.accumulate(place * part) - np.maximum.accumulate(place * group)
        return rank, among[~(part & np.append(part[1:], True)[:len(among)])]

    def order(self, starts: np.ndarray) -> np.ndarray:
        """The order of ``starts`` by the ``most`` bytes that follow."""
        rank = self.ranks[-1]
        return order_by(rank[starts] * self.size + rank[starts + self.most - self.width], self.size ** 2)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the texts from ``a`` and ``b`` have in common, up to ``most`` or more."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.ranks))):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]) * (1 << k)
        return length


def nearest_smaller(values: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest place before it with a smaller value, else -1, and the least of ``common`` on the way.

    ``common`` belongs to a place and the one before it. All places look at once and
    jump over what the place they look at has passed already.
    """
    seen, least = np.arange(-1, len(values) - 1), common.copy()
    todo = np.flatnonzero(seen >= 0)
    while len(todo):
        todo = todo[values[seen[todo]] >= values[todo]]
        jump = seen[todo]
        least[todo] = np.minimum(least[todo], least[jump])
        seen[todo] = seen[jump]
        todo = todo[seen[todo] >= 0]
    return seen, np.where(seen >= 0, least, 0)


def longest_previous(order: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place the length of its longest previous factor and the earlier place that has it (-1 if none).

    ``order`` holds all places in suffix order, ``common`` what each shares with the one before it there.
    """
    left, most = nearest_smaller(order, common)
    right, other = nearest_smaller(order[::-1], np.append(0, common[:0:-1])[:len(order)])
    right, other = len(order) - 1 - right[::-1], other[::-1]
    near = np.where(other > most, right, left)
    length, source = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    length[order] = np.maximum(most, other)
    source[order] = np.where(length[order] > 0, order[np.minimum(near, len(order) - 1)], -1)
    return length, source


def search_bytes(window: int):
    """A search of segments for windows of ``window`` bytes that occur elsewhere, by their longest previous factors."""
    def search(segments: list[bytes], twice: np.ndarray) -> list[np.ndarray]:
        text = np.frombuffer(b"".join(segments), np.uint8)
        sizes = np.array([len(s) for s in segments])
        n = np.maximum(sizes - window + 1, 0)
        own = np.repeat(np.arange(len(sizes)), n)
        inside = np.arange(len(own)) - np.repeat(np.cumsum(n) - n, n)
        starts = (np.cumsum(sizes) - sizes)[own] + inside
        suffixes = Suffixes(text, window)
        order = suffixes.order(starts)
        common = np.append(0, suffixes.common(starts[order[:-1]], starts[order[1:]]))[:len(order)]
        # a segment that is there more than once stands behind the others again; its places are sorted once
        times = 1 + twice[own[order]]
        again = np.zeros(times.sum(), bool)
        again[np.cumsum(times)[times > 1] - 1] = True
        order, common = np.repeat(order, times), np.repeat(common, times)
        common[again] = (sizes[own] - inside)[order[again]]
        number = np.cumsum(np.append(False, twice[own])[1:]) - 1 + len(starts)
        place = np.where(again, number[order], order)
        length, source = longest_previous(place, common)
        found = np.flatnonzero(length >= window)
        start_of = np.append(np.arange(len(starts)), np.flatnonzero(twice[own]))
        repeated = np.zeros(len(starts), bool)
        repeated[start_of[found]] = repeated[start_of[source[found]]] = True
        return [np.flatnonzero(part) for part in np.split(repeated, np.cumsum(n)[:-1])]

    return search


def drop_repeated_bytes(docs: DataFrame, window: int = 400) -> DataFrame:
    """``docs`` without the bytes covered by ``window`` bytes of UTF-8 that also start anywhere else.

    Adds ``kept`` (binary, since a character can lose a part), ``n_bytes``
    (before), ``n_removed`` and ``n_spans`` (maximal removed runs) in place of
    columns of those names; ``text`` stays as it is. No copy is kept; strings are judged on
    the input, and a repeat within one document counts. A null or empty text
    has no bytes. Every row is returned, and rows that repeat are copies of each
    other like any other documents.
    """
    added = ("kept", "n_bytes", "n_removed", "n_spans")
    docs = keyed(docs.drop(*added))
    runs = repeated_runs(docs, Windows("bytes", window, 32), search_bytes(window), shard_bytes=500_000)
    kind = pa.struct([("kept", pa.binary()), *[(c, pa.int64()) for c in added[1:]]])

    @F.arrow_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def remove(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, repeated):
            data, spans = text.as_py().encode(), found.as_py() or []
            kept, n_spans = data, 0
            if spans:
                gone = covered(np.array([s["start"] for s in spans]), np.array([s["end"] - s["start"] for s in spans]), len(data))
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n_spans})
        return pa.array(rows, kind)

    return (docs.join(runs, "_key", "left").withColumn("_left", remove("text", "_repeated"))
            .select(*[c for c in docs.columns if c != "_key"], *[F.col(f"_left.{c}").alias(c) for c in added]))
