"""Token counts by byte-pair merging, without making token ids.

A word starts as one symbol a byte. The adjacent pair with the lowest rank is
taken from a heap again and again and its two symbols, held in a linked list,
become one; a text has as many tokens as initial symbols minus merges.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from lodestar.llm.pretokens import PATTERN, byte_symbols, check_vocabulary, stands_alone
from lodestar.session import ship_package

_MOST_PIECES = 1_000_000


class TokenCounter:
    """Counts tokens of texts under the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        check_vocabulary(loaded)
        merges = (m if isinstance(m, list) else m.split(" ") for m in loaded["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        added = [regex.escape(t["content"]) for t in loaded.get("added_tokens", [])]
        self.added = regex.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)")
        self.after_space = _Counts(lambda piece: self.whole(" " + piece) if stands_alone(piece) else None)
        self.words = _Counts(self.merge)

    def merge(self, word: str) -> int:
        """Tokens of one word of the split pattern."""
        symbols: list[str | None] = [self.symbols[b] for b in word.encode()]
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        count = size
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= size or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two has become part of another symbol
            symbols[i] += symbols[j]
            symbols[j] = None
            after[i] = k = after[j]
            count -= 1
            if k < size:
                before[k] = i
                if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(heap, (new, h))
        return count

    def whole(self, text: str) -> int:
        """Tokens of any text; each added token in it counts as one."""
        n_added = len(self.added.findall(text))
        return n_added + sum(self.words[w] for part in self.added.split(text) for w in PATTERN.findall(part))

    def count(self, text: str) -> int:
        """As ``whole``, through the pieces between single spaces where they stand alone."""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            counts = [self.after_space[piece] for piece in rest]
            if None not in counts:
                return self.whole(first) + sum(counts)
        return self.whole(text)


class _Counts(dict):
    """Remembered results of ``work``, forgotten when they become too many."""

    def __init__(self, work):
        self.work = work

    def __missing__(self, key: str):
        if len(self) >= _MOST_PIECES:
            self.clear()
        result = self[key] = self.work(key)
        return result


@lru_cache(maxsize=1)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, in place of columns of those names.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library; its content travels to the executors. No begin or end tokens are
    counted. A null text counts as empty and has no tokens; every row is
    counted by itself.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(spec.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return (docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
            .withColumn("n_tokens", count("text"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
