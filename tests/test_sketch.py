"""Feed parsing, the count-min sketch and its error model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from lodestar.operators import regression as reg
from lodestar.operators import sketch as sk
from lodestar.plans import sketch as ps
from lodestar.sources import feed


def items_df(spark, counts):
    rows = [(k,) for k, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "item BIGINT")


COUNTS = {1: 5, 2: 3, 3: 2, 7: 1, 123458: 1}


def test_buckets_of_known_keys(spark):
    keys = spark.createDataFrame([(1,), (-1000,)], "item BIGINT")
    got = {}
    for r in sk.hash_buckets(keys).collect():
        got.setdefault(r.item, {})[r.row] = r.bucket
    assert [got[1][i] for i in range(1, 6)] == [1564, 294, 432, 74, 324]
    assert [got[-1000][i] for i in range(1, 6)] == [2018, 6734, 5851, 2470, 5703]


@pytest.mark.parametrize("spec,expected", [
    (sk.DEFAULT_SPEC, {1: 6, 2: 3, 3: 2, 7: 1, 123458: 6}),
    (sk.SketchSpec(width=4), {1: 6, 2: 3, 3: 3, 7: 3, 123458: 6}),
])
def test_estimates(spark, spec, expected):
    items = items_df(spark, COUNTS)
    sketch = sk.sketch_build(items, spec)
    keys = items.select("item").distinct()
    got = {r.item: r.estimate for r in sk.sketch_estimate(sketch, keys, spec).collect()}
    assert got == expected
    assert sk.stream_total(sketch).first().n_items == 12
    for row_total in sketch.groupBy("row").agg(F.sum("count").alias("t")).collect():
        assert row_total.t == 12


def test_unseen_key_and_merge(spark):
    items = items_df(spark, COUNTS)
    sketch = sk.sketch_build(items)
    unseen = spark.createDataFrame([(424242,)], "item BIGINT")
    assert sk.sketch_estimate(sketch, unseen).first().estimate == 0
    half_a = items_df(spark, {1: 2, 2: 3})
    half_b = items_df(spark, {1: 3, 3: 2, 7: 1, 123458: 1})
    merged = sk.sketch_merge(sk.sketch_build(half_a), sk.sketch_build(half_b))
    assert sorted(merged.collect()) == sorted(sketch.collect())


def test_line_validation(spark):
    # made-up feed lines covering each validity rule
    lines = ["12", "12 extra fields", "-5", "7   ", "", " 3", "\t4", "abc", "１２",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "1a", "+3",
             "-", "0007"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)],
                               "file_name STRING, line_no INT, line STRING")
    valid = {r.line_no: r.item for r in feed.valid_items(df).collect()}
    assert valid == {1: 12, 2: 12, 3: -5, 4: 7, 10: 9223372036854775807,
                     12: -9223372036854775808, 16: 7}
    invalid = feed.invalid_lines(df).collect()
    assert len(invalid) + len(valid) == len(lines)
    assert {r.line for r in invalid} >= {"", " 3", "\t4", "１２", "+3"}


def test_approx_frequencies_bound(spark):
    folder = data_dir("sf0.001")
    approx = {r.item: r.estimate for r in ps.approx_item_frequencies(spark, folder).collect()}
    exact = {r.item: r.true_count for r in ps.exact_item_counts(spark, folder).collect()}
    total = sum(exact.values())
    assert set(approx) == set(exact)
    assert all(approx[k] >= exact[k] for k in exact)
    close = sum(1 for k in exact if approx[k] <= exact[k] + 0.001 * total)
    assert close >= 0.99 * len(exact)


def test_size_tradeoff_by_brute_force(spark):
    # made-up feed with a null item; widths 2 and 7 force collisions, threshold 2 makes heavies
    counts = {1: 5, 2: 3, 3: 2, 7: 1, 9: 1, 123458: 1}
    feed_rows = items_df(spark, counts).unionByName(spark.createDataFrame([(None,)], "item BIGINT"))
    hashes, p = sk.DEFAULT_HASHES[:3], sk.DEFAULT_MODULUS
    got = {(r.width, r.depth, r.item_class): (r.n_items, round(r.mean_rel_error, 9),
                                               round(r.max_rel_error, 9), r.exact_share)
           for r in sk.size_tradeoff(feed_rows, (2, 7), hashes, p, threshold=2).collect()}
    expected = {}
    for w in (2, 7):
        def cell(row, item):
            a, b = hashes[row]
            return (a * (item % p) + b) % p % w
        table = {}
        for item, n in counts.items():
            for row in range(len(hashes)):
                table[(row, cell(row, item))] = table.get((row, cell(row, item)), 0) + n
        for d in range(1, len(hashes) + 1):
            groups = {}
            for item, n in counts.items():
                est = min(table[(row, cell(row, item))] for row in range(d))
                groups.setdefault("heavy" if n > 2 else "light", []).append((est - n) / n)
            for cls, errs in groups.items():
                expected[(w, d, cls)] = (len(errs), round(sum(errs) / len(errs), 9),
                                         round(max(errs), 9),
                                         sum(e == 0 for e in errs) / len(errs))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("read_stream_items", ps.VALID_ITEMS_SQL),
    ("invalid_stream_lines", ps.INVALID_LINES_SQL),
    ("exact_item_counts", ps.EXACT_COUNTS_SQL),
    ("hash_buckets", ps.HASH_BUCKETS_SQL),
    ("sketch_build", ps.SKETCH_SQL),
    ("sketch_merge", ps.SKETCH_SQL),
    ("stream_total", ps.STREAM_TOTAL_SQL),
    ("sketch_estimate", ps.ESTIMATES_SQL),
    ("sketch_error", ps.ITEM_ERRORS_SQL),
    ("heavy_items", ps.HEAVY_ITEMS_SQL),
    ("estimated_heavy_items", ps.ESTIMATED_HEAVY_SQL),
    ("sketch_size_tradeoff", ps.SIZE_TRADEOFF_SQL),
])
def test_queries_match_sql(spark, folder, name, sql):
    assert_matches_sql(getattr(ps, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_error_model_on_larger_sample(spark):
    folder = data_dir("sf0.1")
    assert_matches_sql(ps.error_model(spark, folder), folder, ps.ERROR_MODEL_SQL, rel=1e-6)
    assert_matches_sql(ps.error_model_residuals(spark, folder), folder, ps.ERROR_RESIDUALS_SQL,
                       rel=1e-6)
    residuals = ps.error_model_residuals(spark, folder).agg(F.sum("residual")).first()[0]
    assert abs(residuals) < 1e-9


def test_stream_sketch_job(spark, out_dir):
    folder = data_dir("odd")
    assert_matches_sql(ps.stream_sketch_job(spark, folder, out_dir), folder, ps.ITEM_ERRORS_SQL)
    quarantine = spark.read.parquet(f"{out_dir}/parsed/valid=false")
    assert_matches_sql(quarantine.select("file_name", "line_no", "line"), folder,
                       ps.INVALID_LINES_SQL)


def points(spark, xs, ys):
    return spark.createDataFrame(list(zip(map(float, xs), map(float, ys))), "x DOUBLE, y DOUBLE")


def test_ols_summary_closed_form(spark):
    row = reg.ols_summary(points(spark, [1, 2, 3, 4, 5], [2, 4, 5, 4, 5])).first()
    assert row.n == 5 and row.df == 3
    assert row.intercept == pytest.approx(2.2) and row.slope == pytest.approx(0.6)
    assert row.intercept_se == pytest.approx(0.938083, abs=1e-6)
    assert row.slope_se == pytest.approx(0.282843, abs=1e-6)
    assert row.slope_t == pytest.approx(2.121320, abs=1e-6)
    assert row.slope_p == pytest.approx(0.124027, abs=1e-6)
    assert row.r2 == pytest.approx(0.6) and row.f_stat == pytest.approx(4.5)
    assert row.sigma == pytest.approx(0.894427, abs=1e-6)
    assert (row.resid_min, row.resid_max) == (pytest.approx(-0.8), pytest.approx(1.0))
    assert row.resid_median == pytest.approx(-0.2)


def test_residuals_and_qq(spark):
    pts = points(spark, [1, 2, 3, 4, 5], [2, 4, 5, 4, 5])
    fit = reg.fit_line(pts)
    res = reg.ols_residuals(pts, fit).orderBy("x").collect()
    assert [round(r.residual, 6) for r in res] == [-0.8, 0.6, 1.0, -0.6, -0.2]
    qq = reg.normal_qq(reg.ols_residuals(pts, fit)).orderBy("rank").collect()
    assert [round(r.theoretical, 6) for r in qq] == [-1.179761, -0.497201, 0.0, 0.497201,
                                                      1.179761]
    assert [round(r.sample, 6) for r in qq] == [-0.8, -0.6, -0.2, 0.6, 1.0]
    assert all(r.lower < r.line < r.upper for r in qq)


def test_degenerate_fits(spark):
    const = reg.ols_summary(points(spark, [2, 2, 2], [1, 2, 3])).first()
    assert const.slope is None and const.slope_p is None
    two = reg.ols_summary(points(spark, [1, 2], [1, 3])).first()
    assert two.slope == pytest.approx(2.0) and two.slope_se is None


def test_invalid_lines_are_written(spark, out_dir):
    folder = data_dir("odd")
    valid = ps.read_stream_items(spark, folder, out_dir).count()
    invalid = spark.read.parquet(f"{out_dir}/invalid_lines").count()
    assert invalid > 0 and valid + invalid == ps.feed_lines(spark, folder).count()


def test_heavy_items_by_hand(spark):
    errors = spark.createDataFrame([(1, 11, 12, 0.1), (2, 10, 10, 0.0), (3, 50, 50, 0.0), (4, 1, 3, 2.0)],
                                   "item BIGINT, true_count BIGINT, estimate BIGINT, rel_error DOUBLE")
    assert sorted(tuple(r) for r in sk.heavy_items(errors, threshold=10).collect()) == [
        (1, 11, 12, 0.1, 50.0), (3, 50, 50, 0.0, 50.0)]
