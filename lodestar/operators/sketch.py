"""Count-min sketch (Cormode and Muthukrishnan 2005) kept as a table.

The sketch is a DataFrame of non-empty cells ``(row, bucket, count)``; at most
rows x width cells exist whatever the input size, which is the size bound that
makes it safe to broadcast when probing. Bucket of hash row (a, b) is
``((a * item + b) mod p) mod width`` with a floored modulo, computed on
``item mod p`` first so the product never overflows; items congruent modulo p
share every cell.

Building it is one pass: each occurrence is expanded to its cells and counted
with a partial aggregation, so each map task ships at most rows x width partial
counts however skewed the items are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.lineage import materialize

# Hash rows of the default sketch, as (a, b) pairs for rows 1..5.
DEFAULT_HASHES = ((3, 1561), (17, 277), (38, 394), (61, 13), (78, 246))
DEFAULT_MODULUS = 123457
DEFAULT_WIDTH = 10000


@dataclass(frozen=True)
class SketchSpec:
    hashes: tuple[tuple[int, int], ...] = DEFAULT_HASHES
    modulus: int = DEFAULT_MODULUS
    width: int = DEFAULT_WIDTH

    @property
    def depth(self) -> int:
        return len(self.hashes)

    @property
    def max_cells(self) -> int:
        return self.depth * self.width


DEFAULT_SPEC = SketchSpec()


def bucket_columns(item: Column, spec: SketchSpec = DEFAULT_SPEC) -> list[Column]:
    reduced = F.pmod(item, F.lit(spec.modulus).cast("long"))
    return [F.pmod(F.lit(a).cast("long") * reduced + F.lit(b), F.lit(spec.modulus))
            % F.lit(spec.width) for a, b in spec.hashes]


def _cells(items: DataFrame, spec: SketchSpec, keep: list[str]) -> DataFrame:
    buckets = F.array(*bucket_columns(F.col("item"), spec))
    return (items.where(F.col("item").isNotNull())
            .select(*keep, F.posexplode(buckets).alias("_pos", "bucket"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("row"),
                    F.col("bucket").cast("int").alias("bucket")))


def hash_buckets(items: DataFrame, spec: SketchSpec = DEFAULT_SPEC) -> DataFrame:
    """(item, row, bucket) for every distinct item and hash row."""
    return _cells(items.select("item").distinct(), spec, ["item"])


def sketch_build(items: DataFrame, spec: SketchSpec = DEFAULT_SPEC) -> DataFrame:
    """(row, bucket, count): occurrences hashing to each non-empty cell."""
    return (_cells(items, spec, []).groupBy("row", "bucket")
            .agg(F.count(F.lit(1)).alias("count")))


def sketch_from_counts(counts: DataFrame, spec: SketchSpec = DEFAULT_SPEC) -> DataFrame:
    """The sketch of a feed from its (item, true_count) table, without reading the feed again."""
    return (_cells(counts, spec, ["true_count"]).groupBy("row", "bucket")
            .agg(F.sum("true_count").alias("count")))


def sketch_merge(*sketches: DataFrame) -> DataFrame:
    """Cell-wise sum of sketches of the same spec."""
    merged = sketches[0].select("row", "bucket", "count")
    for s in sketches[1:]:
        merged = merged.unionByName(s.select("row", "bucket", "count"))
    return merged.groupBy("row", "bucket").agg(F.sum("count").cast("long").alias("count"))


def stream_total(sketch: DataFrame) -> DataFrame:
    """One row: n_items, the total of any one hash row (every row sums to it)."""
    first_row = sketch.agg(F.min("row")).scalar()
    total = sketch.where(F.col("row") == first_row).agg(F.sum("count")).scalar()
    return sketch.sparkSession.range(1).select(
        F.coalesce(total, F.lit(0)).cast("long").alias("n_items"))


def sketch_estimate(sketch: DataFrame, keys: DataFrame,
                    spec: SketchSpec = DEFAULT_SPEC) -> DataFrame:
    """(item, estimate): the smallest of the item's cells, never below its true count.

    ``keys`` holds one row per item to probe (extra columns are kept). The
    sketch is broadcast: it has at most ``spec.max_cells`` rows by construction.
    Keys keep their partitioning, so the per-item minimum needs no shuffle when
    ``keys`` is already grouped by item.
    """
    extra = [c for c in keys.columns if c != "item"]
    cells = _cells(keys, spec, ["item"] + extra)
    probed = cells.join(F.broadcast(sketch.select("row", "bucket", "count")),
                        ["row", "bucket"], "left")
    return (probed.groupBy("item", *extra)
            .agg(F.min(F.coalesce("count", F.lit(0))).cast("long").alias("estimate")))


def exact_counts(items: DataFrame) -> DataFrame:
    """(item, true_count) of every distinct item, partially aggregated per task."""
    return (items.where(F.col("item").isNotNull()).groupBy("item")
            .agg(F.count(F.lit(1)).alias("true_count")))


def sketch_error(estimates: DataFrame, counts: DataFrame) -> DataFrame:
    """(item, true_count, estimate, rel_error) for every item of the truth table."""
    return (counts.join(estimates.select("item", "estimate"), "item")
            .select("item", "true_count", "estimate",
                    F.try_divide((F.col("estimate") - F.col("true_count")).cast("double"),
                                 F.col("true_count").cast("double")).alias("rel_error")))


def item_errors(items: DataFrame, spec: SketchSpec = DEFAULT_SPEC,
                sketch: DataFrame | None = None) -> DataFrame:
    """Exact counts, estimates and relative errors of every item.

    The counts are stored first: the sketch is built from them and probed on
    them, so the feed is read once however often the result is used.
    """
    counts = materialize(exact_counts(items))
    sk = sketch if sketch is not None else sketch_from_counts(counts, spec)
    est = sketch_estimate(sk, counts, spec)
    return est.select("item", "true_count", "estimate",
                      F.try_divide((F.col("estimate") - F.col("true_count")).cast("double"),
                                   F.col("true_count").cast("double")).alias("rel_error"))


def heavy_items(errors: DataFrame, threshold: int = 10000) -> DataFrame:
    """Items with true_count > threshold and their share of all distinct items (in %)."""
    heavy = errors.where(F.col("true_count") > F.lit(threshold))
    n_heavy = heavy.agg(F.count(F.lit(1))).scalar()
    n_all = errors.agg(F.count(F.lit(1))).scalar()
    return heavy.select("item", "true_count", "estimate", "rel_error",
                        (F.lit(100.0) * n_heavy / n_all).alias("pct_of_items"))


def estimated_heavy_items(sketch: DataFrame, items: DataFrame, threshold: int = 10000,
                          spec: SketchSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct items whose estimate exceeds ``threshold``, from the sketch alone.

    Every item whose true count exceeds the threshold is included, because an
    estimate is never below the true count.
    """
    est = sketch_estimate(sketch, items.select("item").distinct(), spec)
    return est.where(F.col("estimate") > F.lit(threshold)).select("item", "estimate")


def approx_frequencies(items: DataFrame, depth: int = 5, width: int = 1 << 16,
                       seed: int = 17) -> DataFrame:
    """(item, estimate) from a count-min sketch with 64-bit hashes.

    Memory for the counts is depth x width cells. With width w each row
    overestimates an item by more than N/1000 with probability at most 1000/w,
    so with 5 rows and w = 65536 almost every item is within 0.001 N.
    """
    hashed = items.where(F.col("item").isNotNull()).select(
        "item", F.posexplode(F.array(*[F.pmod(F.xxhash64(F.lit(seed + r), "item"), F.lit(width))
                                       for r in range(depth)])).alias("row", "bucket"))
    sketch = hashed.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("count"))
    keys = items.where(F.col("item").isNotNull()).select("item").distinct()
    probe = keys.select(
        "item", F.posexplode(F.array(*[F.pmod(F.xxhash64(F.lit(seed + r), "item"), F.lit(width))
                                       for r in range(depth)])).alias("row", "bucket"))
    return (probe.join(F.broadcast(sketch), ["row", "bucket"], "left")
            .groupBy("item").agg(F.min(F.coalesce("count", F.lit(0))).cast("long")
                                 .alias("estimate")))


def size_tradeoff(items: DataFrame, widths: tuple[int, ...],
                  hashes: tuple[tuple[int, int], ...] = DEFAULT_HASHES,
                  modulus: int = DEFAULT_MODULUS, threshold: int = 10000) -> DataFrame:
    """Estimate error of heavy and light items for every sketch width and depth.

    Returns (width, depth, cells, item_class, n_items, mean_rel_error,
    max_rel_error, exact_share), where a sketch of depth d uses the first d
    hash rows and item_class is 'heavy' (true count above ``threshold``) or
    'light'. A cell counts the occurrences of the items hashing to it, which
    is the sum of their exact counts, so all widths are built from the exact
    count table (one row per distinct item, not per occurrence): every item
    goes to one cell per (width, hash row), partially aggregated per task, so
    the sketches together hold at most depth x sum(widths) cells and are
    broadcast when probed. The estimate of depth d is the minimum over the
    first d rows, so every depth comes from the same probe.
    """
    depth = len(hashes)
    specs = [SketchSpec(hashes, modulus, w) for w in widths]
    # one (width, row, bucket) triple per occurrence, width and hash row
    cells = F.array(*[F.struct(F.lit(s.width).alias("width"), F.lit(r + 1).alias("row"),
                               col.cast("int").alias("bucket"))
                      for s in specs for r, col in enumerate(bucket_columns(F.col("item"), s))])
    counts = exact_counts(items)
    probe = counts.select("item", "true_count", F.inline(cells))
    sketches = probe.groupBy("width", "row", "bucket").agg(
        F.sum("true_count").cast("long").alias("count"))
    per_row = probe.join(F.broadcast(sketches), ["width", "row", "bucket"], "left")
    by_depth = per_row.groupBy("item", "width", "true_count").agg(
        *[F.min(F.when(F.col("row") <= d, F.coalesce("count", F.lit(0)))).alias(f"e{d}")
          for d in range(1, depth + 1)])
    stacked = by_depth.select(
        "width", "true_count",
        F.inline(F.array(*[F.struct(F.lit(d).alias("depth"), F.col(f"e{d}").alias("estimate"))
                           for d in range(1, depth + 1)])))
    rel = (F.col("estimate") - F.col("true_count")) / F.col("true_count")
    cls = F.when(F.col("true_count") > F.lit(threshold), "heavy").otherwise("light")
    return (stacked.groupBy("width", "depth", cls.alias("item_class"))
            .agg(F.count(F.lit(1)).alias("n_items"), F.avg(rel).alias("mean_rel_error"),
                 F.max(rel).alias("max_rel_error"),
                 F.avg((F.col("estimate") == F.col("true_count")).cast("double"))
                 .alias("exact_share"))
            .select("width", "depth", (F.col("width") * F.col("depth")).alias("cells"),
                    "item_class", "n_items", "mean_rel_error", "max_rel_error", "exact_share"))
