"""Feed queries: item parsing, exact counts, the count-min sketch and its error model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.functions.lineage import materialize
from lodestar.operators import distinct
from lodestar.operators import regression as reg
from lodestar.operators import sketch as sk
from lodestar.session import scratch_folder
from lodestar.sources import feed, text
from lodestar.sources.tables import read_table
from lodestar.streaming.daily import file_day

log = logging.getLogger(__name__)

HEAVY_THRESHOLD = 10000
# Files that landed before this instant form the existing sketch in the merge query.
MERGE_CUTOFF = "2026-03-19 00:00:00"

VALID_ITEMS_SQL = """
SELECT file_name, line_no, TRY_CAST(tok AS BIGINT) AS item
FROM (SELECT file_name, line_no, split_part(line, ' ', 1) AS tok FROM stream_lines) t
WHERE regexp_full_match(tok, '-?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
"""

INVALID_LINES_SQL = f"""
SELECT s.file_name, s.line_no, s.line FROM stream_lines s
ANTI JOIN ({VALID_ITEMS_SQL}) v USING (file_name, line_no)
"""

EXACT_COUNTS_SQL = f"""
SELECT item, count(*)::BIGINT AS true_count FROM ({VALID_ITEMS_SQL}) v GROUP BY item
"""

# Hash rows (row, a, b) of the default sketch; modulus 123457, width 10000.
HASH_ROWS_SQL = "(VALUES (1, 3, 1561), (2, 17, 277), (3, 38, 394), (4, 61, 13), (5, 78, 246)) h(row, a, b)"

HASH_BUCKETS_SQL = f"""
SELECT item, h.row::INTEGER AS row,
       ((h.a * (((item % 123457) + 123457) % 123457) + h.b) % 123457 % 10000)::INTEGER AS bucket
FROM (SELECT DISTINCT item FROM ({VALID_ITEMS_SQL}) v) d, {HASH_ROWS_SQL}
"""

SKETCH_SQL = f"""
SELECT h.row::INTEGER AS row,
       ((h.a * (((item % 123457) + 123457) % 123457) + h.b) % 123457 % 10000)::INTEGER AS bucket,
       count(*)::BIGINT AS count
FROM ({VALID_ITEMS_SQL}) v, {HASH_ROWS_SQL}
GROUP BY 1, 2
"""

STREAM_TOTAL_SQL = f"SELECT count(*)::BIGINT AS n_items FROM ({VALID_ITEMS_SQL}) v"

ESTIMATES_SQL = f"""
SELECT b.item, min(coalesce(s.count, 0))::BIGINT AS estimate
FROM ({HASH_BUCKETS_SQL}) b LEFT JOIN ({SKETCH_SQL}) s USING (row, bucket)
GROUP BY b.item
"""

ITEM_ERRORS_SQL = f"""
SELECT c.item, c.true_count, e.estimate,
       (e.estimate - c.true_count)::DOUBLE / c.true_count::DOUBLE AS rel_error
FROM ({EXACT_COUNTS_SQL}) c JOIN ({ESTIMATES_SQL}) e USING (item)
"""

HEAVY_ITEMS_SQL = f"""
SELECT item, true_count, estimate, rel_error,
       100.0 * (SELECT count(*) FROM ({EXACT_COUNTS_SQL}) c WHERE true_count > 10000)::DOUBLE
             / (SELECT count(*) FROM ({EXACT_COUNTS_SQL}) c)::DOUBLE AS pct_of_items
FROM ({ITEM_ERRORS_SQL}) e WHERE true_count > 10000
"""

ESTIMATED_HEAVY_SQL = f"SELECT item, estimate FROM ({ESTIMATES_SQL}) e WHERE estimate > 10000"

SIZE_TRADEOFF_SQL = f"""
WITH c AS ({EXACT_COUNTS_SQL}),
w AS (SELECT unnest([1000, 2500, 5000, 10000, 20000]) AS width),
cell AS (SELECT w.width, h.row, ((h.a * (((item % 123457) + 123457) % 123457) + h.b) % 123457
                                 % w.width) AS bucket, v.item
         FROM ({VALID_ITEMS_SQL}) v, w, {HASH_ROWS_SQL}),
sk AS (SELECT width, row, bucket, count(*) AS count FROM cell GROUP BY 1, 2, 3),
probe AS (SELECT c.item, c.true_count, w.width, h.row,
                 ((h.a * (((c.item % 123457) + 123457) % 123457) + h.b) % 123457 % w.width) AS bucket
          FROM c, w, {HASH_ROWS_SQL}),
d AS (SELECT unnest([1, 2, 3, 4, 5]) AS depth),
est AS (SELECT p.item, p.true_count, p.width, d.depth, min(coalesce(sk.count, 0)) AS estimate
        FROM probe p LEFT JOIN sk USING (width, row, bucket) JOIN d ON p.row <= d.depth
        GROUP BY 1, 2, 3, 4)
SELECT width::INTEGER AS width, depth::INTEGER AS depth, (width * depth)::INTEGER AS cells,
       CASE WHEN true_count > 10000 THEN 'heavy' ELSE 'light' END AS item_class,
       count(*)::BIGINT AS n_items,
       avg((estimate - true_count)::DOUBLE / true_count) AS mean_rel_error,
       max((estimate - true_count)::DOUBLE / true_count) AS max_rel_error,
       avg(CASE WHEN estimate = true_count THEN 1.0 ELSE 0.0 END) AS exact_share
FROM est GROUP BY 1, 2, 3, 4
"""

ERROR_POINTS_SQL = f"""
SELECT item, log10(true_count::DOUBLE) AS x, log10(rel_error) AS y
FROM ({ITEM_ERRORS_SQL}) e WHERE true_count > 10000 AND estimate > true_count
"""

ERROR_MODEL_SQL = f"""
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope
FROM ({ERROR_POINTS_SQL}) p
"""

ERROR_RESIDUALS_SQL = f"""
WITH p AS ({ERROR_POINTS_SQL}),
f AS (SELECT CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_intercept(y, x) END AS a,
             CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS b FROM p)
SELECT item, x, y, a + b * x AS fitted, y - (a + b * x) AS residual FROM p, f
"""


DAILY_TOP_SQL = f"""
WITH c AS (SELECT TRY_CAST(regexp_extract(file_name, '^[^/]*/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS day,
                  item, count(*)::BIGINT AS n FROM ({VALID_ITEMS_SQL}) v GROUP BY 1, 2),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, item)::INTEGER AS rank, item, n
      FROM c WHERE day IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_lines")


def feed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_items(feed_lines(spark, data_dir))


def read_stream_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """(file_name, line_no, item) of every valid feed line; the others are written to ``out_dir/invalid_lines``."""
    out = out_dir or scratch_folder(spark, "stream_items")
    invalid_stream_lines(spark, data_dir).write.mode("overwrite").parquet(f"{out}/invalid_lines")
    return feed_items(spark, data_dir)


def invalid_stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line_no, line) of every feed line without a valid item, as stored."""
    return feed.invalid_lines(feed_lines(spark, data_dir))


def exact_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.exact_counts(feed_items(spark, data_dir))


def hash_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.hash_buckets(feed_items(spark, data_dir))


def sketch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.sketch_build(feed_items(spark, data_dir))


def sketch_merge(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """The sketch of files landed before ``cutoff`` folded with the sketch of the rest."""
    lines = feed_lines(spark, data_dir)
    early = F.col("written_at") < F.lit(cutoff).cast("timestamp")
    existing = sk.sketch_build(feed.valid_items(lines.where(early)))
    landed = sk.sketch_build(feed.valid_items(lines.where(~early)))
    return sk.sketch_merge(existing, landed)


def stream_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: n_items, the number of valid items, which every row of a sketch sums to."""
    return feed_items(spark, data_dir).agg(F.count("item").alias("n_items"))


def sketch_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    items = feed_items(spark, data_dir)
    keys = items.select("item").distinct()
    return sk.sketch_estimate(sk.sketch_build(items), keys)


def item_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.item_errors(feed_items(spark, data_dir))


def sketch_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_errors(spark, data_dir)


def heavy_items(spark: SparkSession, data_dir: str,
                threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    return sk.heavy_items(item_errors(spark, data_dir), threshold)


def estimated_heavy_items(spark: SparkSession, data_dir: str,
                          threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    items = feed_items(spark, data_dir)
    return sk.estimated_heavy_items(sk.sketch_build(items), items, threshold)


TRADEOFF_WIDTHS = (1000, 2500, 5000, 10000, 20000)


def sketch_size_tradeoff(spark: SparkSession, data_dir: str,
                         widths: tuple[int, ...] = TRADEOFF_WIDTHS) -> DataFrame:
    """Heavy and light item errors for each sketch width and depth, to choose a sketch size."""
    return sk.size_tradeoff(feed_items(spark, data_dir), widths, threshold=HEAVY_THRESHOLD)


def approx_item_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.approx_frequencies(feed_items(spark, data_dir))


def error_points(errors: DataFrame, threshold: int = HEAVY_THRESHOLD) -> DataFrame:
    """(item, x, y): log10 true count and log10 relative error of heavy, overestimated items."""
    return (errors.where((F.col("true_count") > F.lit(threshold))
                         & (F.col("estimate") > F.col("true_count")))
            .select("item", F.log10(F.col("true_count").cast("double")).alias("x"),
                    F.log10("rel_error").alias("y")))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of the error model, stored because a fit reads them several times."""
    return materialize(error_points(item_errors(spark, data_dir)))


def error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = reg.fit_line(_points(spark, data_dir))
    return spark.createDataFrame([(fit.n, fit.intercept, fit.slope)],
                                 "n BIGINT, intercept DOUBLE, slope DOUBLE")


def error_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.ols_summary(_points(spark, data_dir))


def error_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return reg.ols_residuals(points, reg.fit_line(points)).select(
        "item", "x", "y", "fitted", "residual")


def residual_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return reg.normal_qq(reg.ols_residuals(points, reg.fit_line(points)))


def stream_sketch_job(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Validate every feed line, build the sketch and score it against exact counts.

    One scan of the feed writes ``parsed`` partitioned by validity, so the
    quarantine (``parsed/valid=false``: file name, line number and the line as
    stored) and the items come from the same pass. Also written: ``sketch``,
    ``exact_counts`` and ``errors``; the total item count is logged and
    written to ``total``. Returns the per-item errors as written.
    """
    out = out_dir or scratch_folder(spark, "stream_sketch")
    lines = feed_lines(spark, data_dir)
    parsed = feed.with_items(lines).select(
        "file_name", "line_no", "item",
        F.when(F.col("item").isNull(), F.col("line")).alias("line"),
        F.col("item").isNotNull().alias("valid"))
    parsed.write.mode("overwrite").partitionBy("valid").parquet(f"{out}/parsed")
    items = spark.read.parquet(f"{out}/parsed/valid=true").select("file_name", "line_no", "item")
    sk.sketch_build(items).write.mode("overwrite").parquet(f"{out}/sketch")
    sketch = spark.read.parquet(f"{out}/sketch")
    sk.exact_counts(items).write.mode("overwrite").parquet(f"{out}/exact_counts")
    counts = spark.read.parquet(f"{out}/exact_counts")
    total = sk.stream_total(sketch)
    total.write.mode("overwrite").parquet(f"{out}/total")
    log.info("feed: %d items counted", spark.read.parquet(f"{out}/total").first()["n_items"])
    errors = sk.sketch_estimate(sketch, counts).select(
        "item", "true_count", "estimate",
        F.try_divide((F.col("estimate") - F.col("true_count")).cast("double"),
                     F.col("true_count").cast("double")).alias("rel_error"))
    errors.write.mode("overwrite").parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/errors")


def sketch_error_model_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """From the raw feed to the fitted error model, writing every table on the way.

    Written under ``out_dir``: the stream-sketch tables, ``heavy_items``,
    ``residuals`` and ``qq``. Returns the model summary row.
    """
    out = out_dir or scratch_folder(spark, "sketch_error_model")
    errors = stream_sketch_job(spark, data_dir, out)
    sk.heavy_items(errors).write.mode("overwrite").parquet(f"{out}/heavy_items")
    points = error_points(errors)
    fit = reg.fit_line(points)
    reg.ols_residuals(points, fit).write.mode("overwrite").parquet(f"{out}/residuals")
    residuals = spark.read.parquet(f"{out}/residuals")
    reg.normal_qq(residuals).write.mode("overwrite").parquet(f"{out}/qq")
    return reg.ols_summary(points)


def distinct_items_by_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many distinct items the feed carried in every range of days.

    Written under ``out_dir``: ``daily_summaries``, from which all ranges are answered.
    """
    out = out_dir or scratch_folder(spark, "distinct_items")
    items = feed.valid_items(feed_lines(spark, data_dir)).select(file_day(F.col("file_name")).alias("day"), "item")
    distinct.daily_summaries(items).write.mode("overwrite").parquet(f"{out}/daily_summaries")
    return distinct.distinct_by_range(spark.read.parquet(f"{out}/daily_summaries"))


def outdated_counts(spark: SparkSession, feed_dir: str, counts_dir: str) -> DataFrame:
    """(item, published_count, feed_count, missing): items whose published count differs from the feed's gzip files."""
    counted = feed.valid_items(text.read_feed_files(spark, feed_dir)).groupBy("item").agg(F.count(F.lit(1)).alias("feed_count"))
    published = text.read_counts(spark, counts_dir).where("item IS NOT NULL").select("item", F.col("true_count").alias("published_count"))
    return (counted.join(published, "item", "full").na.fill(0, ["published_count", "feed_count"]).where("published_count != feed_count")
            .select("item", "published_count", "feed_count", (F.col("feed_count") - F.col("published_count")).alias("missing")))
