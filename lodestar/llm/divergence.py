"""How the word use of each source of a corpus differs from its language and from other sources.

Sources are compared by the shares of the terms that enough documents of a
language have. A share is a whole number of billionths with two added
occurrences for each term, so that a term that a source lacks has a share too
and every engine gives the same result. The difference of two shares p and q is
(p - q)^2 / (p + q), rounded down.

Most terms are rare, so many of them have the same two counts. Terms are therefore
grouped by their count in the source and in the language; a cell of such counts
is evaluated once, cells are ranked by their value with the number of their terms as
weight, and only the terms of the winning cells are named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize
from lodestar.llm.words import slices
from lodestar.session import ship_package

#: Terms are runs of ASCII letters and non-ASCII characters; this is what stands between them.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
WHOLE = 1_000_000_000
MAX_BROADCAST_ROWS = 1_000_000
_SAFE = 9_000_000_000  # counts below it, times WHOLE, fit 64 bits
_PART_ROWS = 500_000  # counts that a task compares at once
_DENSE = 4_000_000  # cells of the table that it makes of them
_BLOCK = 256  # sources that a task compares with all others


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """(lang, source, term, n, n_docs) of some documents."""
    words = pc.split_pattern_regex(pc.ascii_lower(docs.column("text")), BETWEEN_TERMS)
    doc, term = pc.list_parent_indices(words).to_numpy(), words.flatten().dictionary_encode()
    langs, sources = (docs.column(c).dictionary_encode() for c in ("lang", "source"))
    group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    n_terms = max(len(term.dictionary), 1)
    each, times = np.unique(doc.astype(np.int64) * n_terms + term.indices.to_numpy(), return_counts=True)
    keys, which = np.unique(group[each // n_terms] * n_terms + each % n_terms, return_inverse=True)
    owner = keys // n_terms
    found = pa.RecordBatch.from_arrays([
        langs.dictionary.take(pa.array(owner // len(sources.dictionary))), sources.dictionary.take(pa.array(owner % len(sources.dictionary))),
        term.dictionary.take(pa.array(keys % n_terms)), pa.array(np.bincount(which, times, len(keys)).astype(np.int64)),
        pa.array(np.bincount(which, minlength=len(keys)))], ["lang", "source", "term", "n", "n_docs"])
    return found.filter(pc.not_equal(found.column("term"), ""))


def shared_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n, total) for the terms that at least ``min_docs`` documents of a language have.

    ``n`` are the occurrences in the source, ``total`` those in the language. Tasks
    count before they send anything, and one shuffle serves all further counting.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16_000_000):
                yield _count_terms(part)

    everywhere = Window.partitionBy("lang", "term")
    return (docs.mapInArrow(run, "lang string, source string, term string, n bigint, n_docs bigint")
            .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
            .withColumns({"total": F.sum("n").over(everywhere), "n_docs": F.sum("n_docs").over(everywhere)})
            .where(F.col("n_docs") >= min_docs).drop("n_docs"))


def share(count: Column, size: Column, n_terms: Column) -> Column:
    """1 + floor(WHOLE * (count + 2) / (size + 2 * n_terms)), exact for counts of any size."""
    part, whole = count + 2, F.greatest(size + 2 * n_terms, F.lit(1))
    wide = (F.lit(WHOLE).cast("decimal(10,0)") * part.cast("decimal(19,0)"), whole.cast("decimal(19,0)"))
    return F.lit(1) + F.when(part < _SAFE, F.call_function("div", F.lit(WHOLE) * part, whole)).otherwise(F.call_function("div", *wide))


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _top_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value, rank) of the terms that a source uses more than its language, by count cells."""
    group, cell = ["lang", "source"], ["lang", "source", "n", "total"]
    cells = (terms.groupBy(cell).agg(F.count(F.lit(1)).alias("m")).join(groups, group)
             .withColumns({"p": share(F.col("n"), F.col("size"), F.col("n_terms")),
                           "q": share(F.col("total"), F.col("lang_size"), F.col("n_terms"))})
             .where("p > q").select(*cell, "m", difference(F.col("p"), F.col("q")).alias("value")))
    ranked = Window.partitionBy(group).orderBy(F.desc("value"))
    values = (cells.groupBy(*group, "value").agg(F.sum("m").alias("m"))  # cells with equal values share their ranks
              .withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= top)
              .withColumn("before", F.coalesce(F.sum("m").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .where(F.col("before") < top).select(*group, "value", "before"))
    winners = materialize(cells.drop("m").join(values, [*group, "value"]))
    named = Window.partitionBy(*group, "value").orderBy("term")
    return (terms.join(broadcast_if_small(winners, MAX_BROADCAST_ROWS), cell)
            .withColumn("nth", F.row_number().over(named)).where(F.col("nth") <= top)
            .withColumn("rank", F.col("before") + F.col("nth")).where(F.col("rank") <= top)
            .select(*group, F.col("term").alias("item"), "value", "rank"))


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between sources over some terms of a language; a source marked ``own`` meets all later ones."""
    names, absent = sources["source"].combine_chunks(), sources["absent"].to_numpy()
    term = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    order = np.argsort(term, kind="stable")
    term, shares = term[order], terms["share"].to_numpy()[order]
    source = pc.index_in(terms["source"].combine_chunks(), value_set=names).to_numpy(zero_copy_only=False)[order]
    own = np.flatnonzero(sources["own"].to_numpy())
    sums = np.zeros((len(own), len(names)), np.int64)
    n_terms, step = int(term.max(initial=-1)) + 1, max(1, _DENSE // len(names))
    for first in range(0, n_terms, step):
        a, b = np.searchsorted(term, [first, first + step])
        table = np.tile(absent, (min(step, n_terms - first), 1))
        table[term[a:b] - first, source[a:b]] = shares[a:b]
        for k, i in enumerate(own):
            p, q = table[:, i:i + 1], table[:, i + 1:]
            sums[k, i + 1:] += ((p - q) ** 2 // (p + q)).sum(axis=0)
    k, j = np.nonzero(np.arange(len(names)) > own[:, None])
    lang = pa.repeat(sources["lang"][0], 2 * len(k))
    i, j, value = pa.array(own[k]), pa.array(j), sums[k, j]
    return pa.table({"lang": lang, "source": pa.concat_arrays([names.take(i), names.take(j)]),
                     "item": pa.concat_arrays([names.take(j), names.take(i)]), "value": np.tile(value, 2)})


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed difference of every two sources of a language over all its terms.

    A task takes a part of the terms with all sources, so a language is spread
    over many tasks and no pair is made for a single term.
    """
    parts = terms.count() // _PART_ROWS + 1
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    blocks = -(-most // _BLOCK)
    own = F.pmod(F.xxhash64("source"), F.lit(blocks)) == F.col("_block")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")
    split = (terms.join(broadcast_if_small(groups, MAX_BROADCAST_ROWS), ["lang", "source"])
             .select("lang", "source", "term", share(F.col("n"), F.col("size"), F.col("n_terms")).alias("share"),
                     F.pmod(F.xxhash64("term"), F.lit(parts)).alias("_part"), every_block))
    renewed = [F.col(c).alias(c) for c in ("lang", "source")]  # both sides of the comparison come from ``groups``
    sources = (groups.select(*renewed, share(F.lit(0), F.col("size"), F.col("n_terms")).alias("absent"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("_part"))
               .select("*", every_block).withColumn("own", own))
    keys = ["lang", "_part", "_block"]
    return (split.groupBy(keys).cogroup(sources.groupBy(keys))
            .applyInArrow(_compare, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How each source of each language differs: (lang, source, part, item, value, rank).

    Part 'pair' lists every other source of the language by the difference summed over the
    terms that at least ``min_docs`` documents of the language have. Part 'term'
    lists the ``top`` terms that the source uses more than its language. Ranks go by value,
    largest first, then by the UTF-8 order of the item. Null ``text``, ``lang`` and
    ``source`` count as ''; a repeated row is another document. A source without terms
    takes part, and a language without shared terms has differences of 0.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = materialize(shared_terms(docs, min_docs))
    sizes = terms.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = (terms.groupBy("lang", "term").agg(F.first("total").alias("total"))
             .groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("total").alias("lang_size")))
    groups = materialize(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
                         .join(broadcast_if_small(langs, MAX_BROADCAST_ROWS), "lang", "left").na.fill(0))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(terms, groups).withColumn("rank", F.row_number().over(ranked))
    result = pairs.withColumn("part", F.lit("pair")).unionByName(_top_terms(terms, groups, top).withColumn("part", F.lit("term")))
    return result.select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))
