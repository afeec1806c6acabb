"""An exact join of documents on the Jaccard similarity of their word n-grams.

Two sets that are alike differ in few elements. Cut into one part more than
that number by hash, they have at least one part in common, so documents are
compared only in blocks that shared parts connect. The documents of a block are
points: their n-grams are hashed into groups, and the group counts are indexed
in an R-tree. The sum of the smaller counts bounds the overlap of two sets, and
pairs that pass the bound are verified on the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from lodestar.functions.lineage import materialize
from lodestar.llm.corpus import document_key, key_id
from lodestar.llm.words import NOT_SPACE, mix, ngram_prints, slices, split_words
from lodestar.operators.components import connected_components
from lodestar.operators.graph import Graph, simple_edges
from lodestar.session import ship_package

_GROUPS = 32  # coordinates of a point
_FAN = 16  # entries of a tree node
_FEW = 12  # sets with a part in common that are taken pair by pair
_KINDS = 128  # more than there are size classes
_TOPS = np.unique(np.floor(np.sqrt(2.0) ** np.arange(80))).astype(np.int64)  # of size classes
_KEY = pa.struct([("id", pa.int64()), ("print", pa.int64())])


@dataclass(frozen=True)
class Likeness:
    """Sets of ``n`` consecutive words that share at least ``percent`` of their union."""

    n: int
    percent: int

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distinct n-gram fingerprints in order, text after text, and where each text's begin (one more ends the last).

        A text of fewer words has them all as its only element; one without words has none.
        """
        words = split_words(texts, NOT_SPACE, lower=True)
        sizes = np.diff(words.bounds)
        text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - self.n + 1, 0))
        inside = np.arange(len(text)) - np.searchsorted(text, text)
        prints = ngram_prints(words.prints, self.n)[words.bounds[text] + inside] if len(text) else np.zeros(0, np.uint64)
        short = np.flatnonzero((sizes > 0) & (sizes < self.n))
        whole = [mix(ngram_prints(words.prints[words.bounds[t]:words.bounds[t + 1]], int(sizes[t])) + np.uint64(sizes[t]))
                 for t in short]
        text, prints = np.concatenate([text, short]), np.concatenate([prints, *whole])
        order = np.lexsort((prints, text))
        text, prints = text[order], prints[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (prints[1:] != prints[:-1])
        return prints[new], np.searchsorted(text[new], np.arange(len(sizes) + 1))

    def least_overlap(self, sizes: np.ndarray | int) -> np.ndarray:
        """The overlap that two sets of this summed size need."""
        return -(-self.percent * sizes // (100 + self.percent))

    def classes(self, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Size classes in which sets are compared: which sets, the class, and into how many parts they are cut.

        A class spans sizes up to its top; a set is in its own class and in
        those of larger sets that it could be alike. The parts outnumber the
        differences that two alike sets of the class can have by some that may
        be empty, see ``part_prints``.
        """
        own, last = np.searchsorted(_TOPS, sizes), np.searchsorted(_TOPS, 100 * sizes // self.percent)
        for step in range(int((last - own).max(initial=0)) + 1):
            chosen = np.flatnonzero((own + step <= last) & (sizes > 0))
            kind = own[chosen] + step
            differences = self.differences(kind)
            some = differences > 0  # else only equal sets are alike
            yield chosen[some], kind[some], differences[some] + 1 + self.spare(differences[some])

    def differences(self, kind: np.ndarray) -> np.ndarray:
        return 2 * _TOPS[kind] * (100 - self.percent) // (100 + self.percent)

    @staticmethod
    def spare(differences: np.ndarray) -> np.ndarray:
        """Parts beyond the differences and one more: alike sets have as many and one in common, so each can leave out some."""
        return 2 + differences // 4


def set_prints(prints: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One fingerprint for each set; 0 for empty sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(prints), dtype=np.uint64)])
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(total[bounds[1:]] - total[bounds[:-1]] + sizes) | np.uint64(1), np.uint64(0))


def part_prints(prints: np.ndarray, bounds: np.ndarray, like: Likeness) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, fingerprint of one of its parts, how many of its parts can be left out) for all parts in which alike sets may agree.

    Two alike sets agree on more parts than are spared, so they have two with
    elements in common, and empty ones matter only to sets that have as many as are spared.
    The others have more than two in common, by as many as can be left out.
    A fingerprint ends with the size class, since parts are left out by class.
    """
    sizes, owners, found, extra = np.diff(bounds), [], [], []
    for chosen, kind, parts in like.classes(sizes):
        if not len(chosen):
            continue
        first = np.cumsum(parts) - parts
        n = sizes[chosen]
        at = np.repeat(bounds[chosen], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        element = mix(prints[at] + np.repeat(kind, n).astype(np.uint64))
        part = np.repeat(first, n) + ((element >> np.uint64(32)) * np.repeat(parts, n).astype(np.uint64)
                                      >> np.uint64(32)).astype(np.int64)
        total = np.zeros(parts.sum(), np.uint64)
        np.add.at(total, part, mix(element))
        owner = np.repeat(np.arange(len(chosen)), parts)
        empty = np.bincount(part, minlength=len(total)) == 0
        left_out = like.spare(like.differences(kind)) - 1 - np.bincount(owner[empty], minlength=len(chosen))
        many = left_out < 0
        keep = ~empty | many[owner]
        number = np.arange(len(total)) - first[owner]
        label = mix((kind[owner] * 2**32 + number).astype(np.uint64))
        owners.append(chosen[owner[keep]])
        found.append((mix(total + label) // np.uint64(_KINDS) * np.uint64(_KINDS) + kind[owner].astype(np.uint64))[keep])
        extra.append(np.maximum(left_out, 0)[owner[keep]])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(owners), np.concatenate(found), np.concatenate(extra)


class CountTree:
    """An R-tree over vectors of group counts; a node keeps the largest counts and the smallest size below it."""

    def __init__(self, counts: np.ndarray):
        sizes = counts.sum(axis=1)
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))  # neighbours in a node are alike
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > _FAN:
            largest, smallest = self.levels[-1]
            edges = np.arange(0, len(largest), _FAN)
            self.levels.append((np.maximum.reduceat(largest, edges), np.minimum.reduceat(smallest, edges)))

    def candidates(self, point: np.ndarray, like: Likeness) -> np.ndarray:
        """Points whose overlap with ``point`` may be large enough."""
        nodes = np.arange(len(self.levels[-1][0]))
        for k, (largest, smallest) in reversed(list(enumerate(self.levels))):
            bound = np.minimum(largest[nodes], point).sum(axis=1)
            nodes = nodes[bound >= like.least_overlap(smallest[nodes] + point.sum())]
            if k:
                below = (nodes[:, None] * _FAN + np.arange(_FAN)).ravel()
                nodes = below[below < len(self.levels[k - 1][0])]
        return self.order[nodes]


def link(sets: list[np.ndarray], like: Likeness) -> np.ndarray:
    """For each set the smallest index that it is linked to, directly or through others of the list."""
    group = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    distinct, element = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(group, sizes)
    counts = np.bincount(owner * _GROUPS + (distinct[element] % np.uint64(_GROUPS)).astype(np.int64),
                         minlength=len(sets) * _GROUPS).reshape(-1, _GROUPS)
    tree, marked = CountTree(counts), np.zeros(len(distinct), np.int64)
    for i in range(len(sets)):
        others = tree.candidates(counts[i], like)
        others = others[(others > i) & (group[others] != group[i])]
        if not len(others):
            continue
        own = element[ends[i] - sizes[i]:ends[i]]
        marked[own] = 1
        n = sizes[others]
        at = np.repeat(ends[others] - n, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        overlap = np.add.reduceat(marked[element[at]], np.cumsum(n) - n)
        marked[own] = 0
        joined = np.unique(np.append(group[others[overlap >= like.least_overlap(n + sizes[i])]], group[i]))
        group[np.isin(group, joined)] = joined[0]
    return group


def _profiles(docs: DataFrame, like: Likeness) -> DataFrame:
    """The size of each document's set and a fingerprint of it."""
    kind = pa.schema([("_key", _KEY), ("n_shingles", pa.int64()), ("set", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            prints, bounds = like.sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("_key").cast(_KEY), pa.array(np.diff(bounds), pa.int64()),
                                              pa.array(set_prints(prints, bounds).view(np.int64))], schema=kind)

    return docs.mapInArrow(run, "_key struct<id:bigint,print:bigint>, n_shingles bigint, set bigint")


def _parts(docs: DataFrame, like: Likeness) -> DataFrame:
    kind = pa.schema([("part", pa.int64()), ("set", pa.int64()), ("extra", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text", 2_000_000)):
            prints, bounds = like.sets(part.column("text"))
            owner, found, extra = part_prints(prints, bounds, like)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)),
                                              pa.array(set_prints(prints, bounds)[owner].view(np.int64)),
                                              pa.array(extra, pa.int32())], schema=kind)

    return docs.mapInArrow(run, "part bigint, set bigint, extra int")


def _shared_parts(parts: DataFrame) -> DataFrame:
    """Edges (src, dst) that connect all alike sets; sets that have only one part in common mostly stay apart.

    Where few sets have a part, each pair of them gets one vote, and two votes
    make an edge. Where many do, the smallest is connected with every other. That
    would join whatever has some common phrases, so each set first leaves out
    as many of its most frequent parts as it can. All sets agree on which parts
    are more frequent, so two alike sets still have two in common (the prefix
    filter of set joins).
    """
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n_sets", pa.int32()), ("extra", pa.int32())])

    def pairs(part: np.ndarray, sets: np.ndarray, extra: np.ndarray) -> pa.RecordBatch:
        """Pairs of sets with a part in common; if many have it, (part, set), how many do, and what the set can leave out."""
        new = np.append(True, (part[1:] != part[:-1]) | (sets[1:] != sets[:-1]))
        part, sets, extra = part[new], sets[new], extra[new]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        sizes = np.diff(np.append(first, len(part)))
        sizes = np.repeat(sizes, sizes)
        many = sizes > _FEW
        found = [(part[many], sets[many], sizes[many], extra[many])]
        for k in range(1, _FEW):
            pair = np.flatnonzero((part[k:] == part[:-k]) & ~many[k:])
            found.append((sets[pair], sets[pair + k], np.zeros(len(pair), np.int64), np.zeros(len(pair), np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), t.type) for c, t in zip(zip(*found), kind)],
                                          schema=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            part, *others = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "set", "extra"))
            cut = np.searchsorted(part, part[-1]) if len(part) else 0  # the last part may go on in the next batch
            if cut:
                yield pairs(*[np.concatenate(c) for c in zip(*held, (part[:cut], *[x[:cut] for x in others]))])
                held = []
            held.append((part[cut:], *[x[cut:] for x in others]))
        if held and sum(len(part) for part, *_ in held):
            yield pairs(*[np.concatenate(c) for c in zip(*held)])

    found = materialize(parts.repartition("part").sortWithinPartitions("part", "set")
                        .mapInArrow(run, "a bigint, b bigint, n_sets int, extra int"))
    twice = found.where("n_sets = 0").groupBy("a", "b").agg(F.count(F.lit(1)).alias("votes")).where("votes > 1")
    frequent = Window.partitionBy("set", F.pmod("part", F.lit(_KINDS))).orderBy(F.desc("n_sets"), "part")
    shared = (found.where("n_sets > 0").select(F.col("a").alias("part"), F.col("b").alias("set"), "n_sets", "extra")
              .withColumn("_place", F.row_number().over(frequent)).where("_place > extra").select("part", "set"))
    least = shared.groupBy("part").agg(F.min("set").alias("src"))
    stars = shared.join(least, "part").where("src != set").select("src", F.col("set").alias("dst")).distinct()
    return twice.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(stars)


def _links(members: DataFrame, like: Likeness) -> DataFrame:
    """Links (a, b) within each block of ``members`` (block, x, y, set, text), which arrives in order."""
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(names: list[int], texts: list[str]) -> pa.RecordBatch:
        prints, bounds = like.sets(pa.array(texts, pa.string()))
        group = link([prints[a:b] for a, b in zip(bounds, bounds[1:])], like)
        names = np.array(names, np.int64)
        linked = group != np.arange(len(names))
        return pa.RecordBatch.from_arrays([pa.array(names[group[linked]]), pa.array(names[linked])], schema=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, names, texts = None, [], []
        for batch in batches:
            for *of, name, text in zip(*(batch.column(c).to_pylist() for c in ("block", "x", "y", "set", "text"))):
                if of != block:
                    if len(names) > 1:
                        yield links(names, texts)
                    block, names, texts = of, [], []
                names.append(name)
                texts.append(text)
        if len(names) > 1:
            yield links(names, texts)

    return members.mapInArrow(run, "a bigint, b bigint")


def _components(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    return connected_components(Graph(ends, edges))


def _linked_sets(blocks: DataFrame, texts: DataFrame, like: Likeness, crowd: int) -> DataFrame:
    """Edges (src, dst) that connect all sets which links within a block (id, component) connect.

    A block of more than ``crowd`` sets is compared as pairs of smaller blocks.
    """
    sizes = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias("_n"))
    own = F.pmod(F.xxhash64("set"), F.col("_n"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("_n") - 1),
                        lambda k: F.struct(F.least(own, k).alias("x"), F.greatest(own, k).alias("y")))
    members = (blocks.join(sizes, "component").select(F.col("component").alias("block"), F.col("id").alias("set"), "_n")
               .select("block", "set", F.explode(pairs).alias("_pair")).select("block", "set", "_pair.*")
               .join(texts, "set").repartition("block", "x", "y").sortWithinPartitions("block", "x", "y", "set"))
    return materialize(simple_edges(_links(members, like), "a", "b"))


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80, crowd: int = 4_000) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, in place of columns of those names.

    A document's set holds its distinct runs of ``n`` words (runs of anything
    but ASCII white space, without ASCII case). Documents are linked when their
    sets share at least ``percent`` percent of their union; ``component_id`` is
    the smallest doc_id that links lead to, its own included. No link between
    different sets is missed; equal sets count as one until the end. Texts that are null or
    without words have no set and link with nothing. Rows with a null doc_id
    take part, and get a null component only if no other document is reached.

    Blocks of more than ``crowd`` sets are compared as pairs of smaller blocks.
    """
    return _joined(docs, n, percent, crowd).drop("_key")


def _joined(docs: DataFrame, n: int, percent: int, crowd: int) -> DataFrame:
    """The result of ``join_similar`` with the column that joins it to its documents."""
    ship_package(docs.sparkSession)
    like = Likeness(n, percent)
    docs = docs.drop("n_shingles", "component_id").withColumn("_key", document_key())
    texts = docs.select("_key", "text").where(F.octet_length("text") > 0)
    profiles = materialize(_profiles(texts, like))
    blocks = _components(materialize(_shared_parts(_parts(texts, like))))

    one_each = (profiles.join(blocks.select(F.col("id").alias("set")), "set")
                .groupBy("set").agg(F.min("_key").alias("_key")))
    shared = texts.join(one_each, "_key").dropDuplicates(["set"]).select("set", "text")
    classes = _components(_linked_sets(blocks, shared, like, crowd)).withColumnRenamed("id", "set")

    labelled = (profiles.join(classes, "set", "left")
                .withColumn("_class", F.coalesce("component", "set")))
    smallest = materialize(labelled.where("n_shingles > 0").groupBy("_class").agg(F.min(key_id()).alias("component_id")))
    result = (labelled.join(smallest, "_class", "left").groupBy("_key")
              .agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id")))
    return (docs.join(result, "_key", "left")
            .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)).cast("long"))
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that ``join_similar`` finds, the one with the smallest doc_id.

    Columns stay as they are. Rows that repeat both doc_id and text become one;
    documents with a null doc_id stay unless they are like one that has an id.
    """
    return (_joined(docs, n, percent, 4_000)
            .where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .dropDuplicates(["_key"]).select(docs.columns))
