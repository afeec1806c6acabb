"""Bringing equal passages of a corpus together without comparing all documents.

A passage is a window of consecutive units (words or bytes). Each window is
routed by the smallest fingerprint among the short runs of units in it, so
equal windows always have the same route, and neighbouring windows mostly share
one and travel together as a segment. Routes that occur once are dropped, equal
segments of a route are merged, and what is left of it meets in one shard, where
a text index finds the repeated windows. A run that very many different segments
have, such as a common phrase, would crowd a shard; these segments are routed again by longer runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.llm.corpus import document_key
from lodestar.llm.words import NOT_SPACE, mix, slices, split_words, text_buffer
from lodestar.session import ship_package

#: Given distinct segments and whether each is there twice or more: for each the starts of windows that occur elsewhere.
Search = Callable[[list[bytes], np.ndarray], list[np.ndarray]]
_KEY = pa.struct([("id", pa.int64()), ("print", pa.int64())])
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units, routed by runs of ``gram`` units."""

    unit: str  # "words" or "bytes"
    length: int
    gram: int

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A fingerprint of each unit, and where each text's units start; one more start ends the last."""
        if self.unit == "words":
            words = split_words(texts, NOT_SPACE)
            return words.prints, words.bounds
        data, bounds = text_buffer(texts)
        return mix(np.arange(1, 257, dtype=np.uint64))[data], bounds

    def longer(self) -> Windows:
        """The same windows, routed by runs twice as long."""
        return replace(self, gram=min(2 * self.gram, self.length))

    def cut(self, data: bytes) -> Callable[[int, int], bytes]:
        """A function that gives the content of a run of units; words are joined by one space."""
        if self.unit == "bytes":
            return lambda start, end: data[start:end]
        words = data.split()
        return lambda start, end: b" ".join(words[start:end])


def _route(texts: pa.Array, windows: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows with one route: text, first window, how many windows, route, whether it may repeat itself.

    A run repeats itself only if its smallest fingerprint stands at two places of it.
    """
    prints, bounds = windows.units(texts)
    size, inner = len(prints) - windows.length + 1, windows.length - windows.gram + 1
    if size <= 0:
        return (np.zeros(0, np.int64),) * 5
    grams, width = prints, 1
    while width < windows.gram:
        step = min(width, windows.gram - width)  # the halves of the last run overlap unless it is a power of two
        grams = grams[:-step] * np.uint64(pow(0x9E3779B97F4A7C15, width, 2**64)) + grams[step:]
        width += step
    grams = mix(grams)
    low = np.uint64(2**32 - 1)
    placed = grams & ~low | np.arange(len(grams), dtype=np.uint64)  # the first of equal ones is the smallest
    padded = np.concatenate([placed, np.full(-len(grams) % inner, ~np.uint64(0))]).reshape(-1, inner)
    up_to = np.minimum.accumulate(padded, axis=1).ravel()  # smallest from the block's start
    onward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()  # smallest to the block's end
    place = (np.minimum(onward[:size], up_to[inner - 1:inner - 1 + size]) & low).astype(np.int64)
    least = grams[place]
    edge = np.ones(size, bool)
    edge[1:] = least[1:] != least[:-1]
    edge[bounds[:-1][bounds[:-1] < size]] = True
    first = np.flatnonzero(edge)
    text = np.searchsorted(bounds, first, "right") - 1
    moves = np.append(0, np.cumsum(place[1:] != place[:-1]))
    last = np.minimum(np.append(first[1:], size), bounds[text + 1] - windows.length + 1)
    first, last, text, most = first[last > first], last[last > first], text[last > first], windows.length
    itself = moves[last - 1] > moves[first]
    parts = -(-(last - first) // most)  # text that repeats itself has long runs; they may be cut anywhere
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + nth * most
    text = np.repeat(text, parts)
    return text, start - bounds[text], np.minimum(np.repeat(last, parts) - start, most), least[start].view(np.int64), \
        np.repeat(itself, parts)


def _routes(docs: DataFrame, windows: Windows) -> DataFrame:
    kind = pa.schema([("_key", _KEY), ("first", pa.int32()), ("n", pa.int32()), ("route", pa.int64()),
                      ("itself", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2_000_000):
                text, first, n, route, itself = _route(part.column("text"), windows)
                yield pa.RecordBatch.from_arrays([part.column("_key").take(pa.array(text)).cast(_KEY),
                                                  pa.array(first, pa.int32()), pa.array(n, pa.int32()),
                                                  pa.array(route, pa.int64()), pa.array(itself, pa.bool_())], schema=kind)

    return docs.mapInArrow(run, "_key struct<id:bigint,print:bigint>, first int, n int, route bigint, itself boolean")


def _segments(docs: DataFrame, windows: Windows) -> DataFrame:
    """The content of each run in ``_runs``."""
    kind = pa.schema([("_key", _KEY), ("first", pa.int32()), ("route", pa.int64()), ("crowded", pa.bool_()),
                      ("content", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 500_000):
                rows = []
                for key, text, runs in zip(*(part.column(c).to_pylist() for c in ("_key", "text", "_runs"))):
                    cut = windows.cut(text.encode())
                    rows += [(key, r["first"], r["route"], r["crowded"], cut(r["first"], r["first"] + r["n"] + windows.length - 1))
                             for r in runs]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), kind)], schema=kind)

    return docs.mapInArrow(run, "_key struct<id:bigint,print:bigint>, first int, route bigint, crowded boolean, content binary")


def _split(segments: DataFrame, windows: Windows) -> DataFrame:
    """Segments (seen, content, n) cut into shorter ones by the routes of ``windows``: (whole, first, route, content, n)."""
    kind = pa.schema([("whole", pa.int64()), ("first", pa.int32()), ("route", pa.int64()), ("content", pa.binary()),
                      ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "content", 500_000):
                text, first, n, route, _ = _route(part.column("content"), windows)
                cuts = [windows.cut(c) for c in part.column("content").to_pylist()]
                content = [cuts[t](f, f + k + windows.length - 1) for t, f, k in zip(text.tolist(), first.tolist(), n.tolist())]
                text = pa.array(text)
                yield pa.RecordBatch.from_arrays([part.column("seen").take(text), pa.array(first, pa.int32()), pa.array(route, pa.int64()),
                                                  pa.array(content, pa.binary()), part.column("n").take(text)], schema=kind)

    return segments.mapInArrow(run, "whole bigint, first int, route bigint, content binary, n bigint")


def _runs_covered(starts: np.ndarray, length: int) -> list[dict]:
    """Merged runs of units that windows from ``starts`` (in order) cover."""
    if not len(starts):
        return []
    gap = np.flatnonzero(np.diff(starts) > length)
    firsts, lasts = starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)]
    return [{"start": int(a), "end": int(b) + length} for a, b in zip(firsts, lasts)]


def _search_shards(segments: DataFrame, windows: Windows, search: Search, shard_bytes: int) -> DataFrame:
    """For each distinct segment (route, seen, content, n) the runs of its units that stand elsewhere too.

    Rows arrive ordered by route; whole routes are gathered into an index of about ``shard_bytes``.
    """
    kind = pa.schema([("seen", pa.int64()), ("repeated", _SPANS)])

    def answer(rows: list[tuple]) -> pa.RecordBatch:
        found = search([r[2] for r in rows], np.array([r[3] > 1 for r in rows], bool))
        spans = [(r[1], _runs_covered(starts, windows.length)) for r, starts in zip(rows, found) if len(starts)]
        return pa.RecordBatch.from_arrays([pa.array([s[0] for s in spans], pa.int64()),
                                           pa.array([s[1] for s in spans], _SPANS)], schema=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("route", "seen", "content", "n"))):
                if size > shard_bytes and row[0] != rows[-1][0]:
                    yield answer(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield answer(rows)

    return segments.mapInArrow(run, "seen bigint, repeated array<struct<start:int,end:int>>")


def _search_crowded(segments: DataFrame, windows: Windows, search: Search, crowd: int, shard_bytes: int) -> DataFrame:
    """Like ``_search_shards``, but routes of more than ``crowd`` distinct segments are split by longer runs until none is left.

    Once a run is a whole window, a route has as many distinct segments as a window has units at most.
    """
    busy = segments.groupBy("route").count().where(F.col("count") > crowd).select("route")
    busy = materialize(busy) if windows.gram < windows.length else busy.limit(0)
    calm = segments.join(busy, "route", "left_anti").repartition("route").sortWithinPartitions("route")
    found = _search_shards(calm.select("route", "seen", "content", "n"), windows, search, shard_bytes)
    if windows.gram == windows.length or busy.isEmpty():
        return found
    parts = materialize(_split(segments.join(busy, "route", "left_semi"), windows.longer()).withColumn("seen", F.xxhash64("content")))
    distinct = materialize(parts.groupBy("route", "seen", "content").agg(F.sum("n").alias("n")))
    return found.unionByName(_moved(parts.select("whole", "first", "seen"), "whole",
                                    _search_crowded(distinct, windows.longer(), search, crowd, shard_bytes))
                             .withColumnsRenamed({"whole": "seen", "_repeated": "repeated"}))


def _moved(places: DataFrame, owner: str, found: DataFrame) -> DataFrame:
    """Runs found in segments as runs of what they were cut from: (``owner``, _repeated)."""
    moved = F.transform("repeated", lambda r: F.struct((r["start"] + F.col("first")).alias("start"),
                                                       (r["end"] + F.col("first")).alias("end")))
    return places.join(found, "seen").groupBy(owner).agg(F.flatten(F.collect_set(moved)).alias("_repeated"))


def repeated_runs(docs: DataFrame, windows: Windows, search: Search, crowd: int = 20_000,
                  shard_bytes: int = 3_000_000) -> DataFrame:
    """Runs of units of each document that are covered by windows which also start elsewhere.

    ``docs`` comes from ``keyed``; its other columns travel along, so that a later
    join of the same documents can use the same shuffled copy. The result has
    ``_key`` and ``_repeated``, an array of runs relative to the document that
    may overlap, for documents with any. Routes of more than ``crowd`` segments
    have their copies merged before they are sent to a shard, and are split by
    longer runs if too many different segments are left.
    """
    ship_package(docs.sparkSession)
    routes = _routes(docs.select("_key", "text"), windows)
    shared = materialize(routes.groupBy("route").agg(F.count(F.lit(1)).alias("n"), F.bool_or("itself").alias("itself"))
                         .where("n > 1 OR itself").select("route", (F.col("n") > crowd).alias("crowded")))
    runs = routes.drop("itself").join(shared, "route").groupBy("_key").agg(
        F.collect_set(F.struct("first", "n", "route", "crowded")).alias("_runs"))  # rows that repeat a document have the same runs
    segments = _segments(docs.join(runs, "_key"), windows).withColumn("seen", F.xxhash64("content"))
    one_each = ["route", "seen", "content"]
    distinct = (segments.where("NOT crowded").drop("_key", "first").repartition("route")  # one shuffle serves the count and the search
                .groupBy(one_each).agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("route"))
    found = _search_shards(distinct, windows, search, shard_bytes)
    if not shared.where("crowded").isEmpty():
        crowded = materialize(segments.where("crowded").groupBy(one_each).agg(F.count(F.lit(1)).alias("n")))
        found = found.unionByName(_search_crowded(crowded, windows, search, crowd, shard_bytes))
    return _moved(segments.select("_key", "first", "seen"), "_key", found)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the column that joins results back to it; null texts become empty."""
    return docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_key", document_key())
