"""Packing documents into training sequences of a fixed number of tokens.

The plan is made over the histogram of lengths, not over documents: best fit
places whole runs of equally long pieces at once, so its cost depends on the
sequence length only. Each piece then takes the planned slot of its rank among
the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from functools import cached_property, lru_cache
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from lodestar.functions.lineage import materialize
from lodestar.llm.pretokens import PATTERN, byte_symbols, check_vocabulary
from lodestar.session import ship_package

_BLANK = 100_000  # length of the blocks searched for white space; tiktoken fails on a million in a row


class Slots(NamedTuple):
    """``n`` pieces of one length, from a rank on, take a sequence each, all at the same offset."""

    length: int
    first_rank: int
    n: int
    first_sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Slots for ``counts[length]`` pieces of each length, longest first, each in the fullest sequence it fits.

    Sequences with equal room are handled as runs of consecutive numbers. The
    number of slots depends on ``capacity``, not on how many pieces there are.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence, how many
    rooms: list[int] = []
    opened = 0
    slots: list[Slots] = []

    def keep(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                insort(rooms, room)
            runs[room].append((first, n))

    for length in sorted(counts, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit {capacity}")
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, n = runs[room].pop()
                if not runs[room]:
                    del runs[room], rooms[at]
            else:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = min(room // length, left)  # the fullest sequence stays the fullest while more fit
            used = min(n, left // each)
            for level in range(each):
                slots.append(Slots(length, rank, used, first, capacity - room + level * length))
                rank += used
            left -= each * used
            keep(room - each * length, first, used)
            keep(room, first + used, n - used)
    return slots


class TokenIds:
    """Token ids of texts as unsigned 32-bit bytes (little-endian, as on all common machines)."""

    def __init__(self, spec: str):
        loaded = json.loads(spec)
        check_vocabulary(loaded)
        vocabulary, merges = loaded["model"]["vocab"], loaded["model"]["merges"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in merges]
        if merged != sorted(merged):
            raise ValueError("ids must follow the order of merges")
        byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
        added = {t["content"]: t["id"] for t in loaded.get("added_tokens", [])}
        # the same ids as the tokenizers library gives, in a quarter of the time
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=PATTERN.pattern, special_tokens=added,
            mergeable_ranks={bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in added})
        self.added = tuple(added)
        self.spec = spec

    @cached_property
    def library(self) -> Tokenizer:
        library = Tokenizer.from_str(self.spec)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, text: str) -> bytes:
        # a run of twice the length or more holds a whole block of white space
        if any(text[k:k + _BLANK].isspace() for k in range(0, len(text) - _BLANK + 1, _BLANK)):
            ids = self.library.encode(text, add_special_tokens=False).ids  # any run, but more slowly
        elif any(token in text for token in self.added):
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def _token_ids(spec: str) -> TokenIds:
    return TokenIds(spec)


_PIECES = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def _cut(ids: bytes, capacity: int) -> list[dict]:
    """Pieces of at most ``capacity`` tokens; only the first may be shorter."""
    size = len(ids) // 4
    ends = range(size - (size - 1) // capacity * capacity, size + 1, capacity)
    return [{"start": start, "length": end - start, "ids_crc32": zlib.crc32(ids[4 * start:4 * end])}
            for start, end in zip([0, *ends], ends)]


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32."""
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf("array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = _token_ids(spec.value)
        return pa.array([_cut(encoder.encode(t.as_py() or "") + end, capacity) for t in texts], _PIECES)

    return docs.select("doc_id", F.posexplode(pieces("text")).alias("piece", "_at")).select("doc_id", "piece", "_at.*")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes when all are packed into few sequences.

    A document is its token ids and then ``end_id``; a null text has the end
    only. Documents longer than ``capacity`` are cut into full pieces, of which
    the first may be shorter. Returns doc_id, piece, start (tokens of the
    document before it), length, ids_crc32, sequence_id and offset; pieces of a
    sequence follow each other without gaps. Every row is a document of its
    own, also where ids repeat or are null; other columns are not used.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenized_pieces(docs, tokenizer, capacity, end_id))
    placed = pieces.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    by_part = placed.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_part").orderBy("_row")
    ranked = (placed.withColumn("_rank", F.row_number().over(inside) - 1)
              .join(offsets, ["length", "_part"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(best_fit(counts, capacity),
                                  "length long, _first long, _slots long, _sequence long, offset long")
    return (ranked.join(F.broadcast(slots), "length")  # as many slots as the capacity allows, for any corpus
            .where("_rank >= _first AND _rank < _first + _slots")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset"))
