"""Streams equal batch results, also across a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from lodestar.operators import bandits as bd
from lodestar.operators import sketch as sk
from lodestar.plans import bandits as pb
from lodestar.plans import sketch as ps
from lodestar.sources import feed, pulls
from lodestar.sources.tables import read_table
from lodestar.streaming import arms as sa
from lodestar.streaming import daily as sd
from lodestar.streaming import sketch as ss
from lodestar.streaming.upsert import read_latest


def land_files(df, column, values, landing, first_index=0, keep_column=True):
    """Write one parquet folder per value of ``column`` into ``landing``, in value order."""
    for i, value in enumerate(values):
        part = df.where(F.col(column) == value)
        if not keep_column:
            part = part.drop(column)
        part.coalesce(1).write.parquet(f"{landing}/part-{first_index + i:05d}")


def test_sketch_stream_restart(spark, tmp_path):
    folder = data_dir("odd")
    lines = read_table(spark, folder, "stream_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    half = len(names) // 2
    land_files(lines, "file_name", names[:half], landing)
    first = ss.run_sketch_stream(spark, f"{landing}/*", out)
    early = feed.valid_items(lines.where(F.col("file_name").isin(names[:half])))
    assert sorted(first.collect()) == sorted(sk.sketch_build(early).collect())
    land_files(lines, "file_name", names[half:], landing, first_index=half)
    final = ss.run_sketch_stream(spark, f"{landing}/*", out)
    assert_matches_sql(final, folder, ps.SKETCH_SQL)
    again = ss.run_sketch_stream(spark, f"{landing}/*", out)
    assert sorted(again.collect()) == sorted(final.collect())
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert_matches_sql(quarantine, folder, ps.INVALID_LINES_SQL)


def test_arm_stats_stream_restart(spark, tmp_path):
    folder = data_dir("odd")
    log = read_table(spark, folder, "pull_log").withColumn("day", F.to_date("logged_at"))
    days = sorted(r.day for r in log.select("day").distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    cut = len(days) // 2
    land_files(log, "day", days[:cut], landing, keep_column=False)
    sa.run_arm_stats_stream(spark, f"{landing}/*", out)
    land_files(log, "day", days[cut:], landing, first_index=cut, keep_column=False)
    final = sa.run_arm_stats_stream(spark, f"{landing}/*", out)
    assert_matches_sql(final, folder, pb.PLAYED_ARM_STATS_SQL)
    batch = bd.arm_stats(pulls.rewarded_pulls(read_table(spark, folder, "pull_log")))
    assert sorted(final.collect()) == sorted(batch.collect())


def test_arm_stats_stream_keeps_late_pulls(spark, tmp_path):
    """Several unsorted files, the newest first, with repeats in different files and a restart."""
    folder = data_dir("sf0.001")
    log = read_table(spark, folder, "pull_log")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    recent = log.selectExpr("percentile_approx(unix_micros(logged_at), 0.7) AS t").first().t
    log.where(F.unix_micros("logged_at") >= recent).coalesce(1).write.parquet(f"{landing}/part-0")
    log.where("event_id % 3 = 0").repartition(2).write.parquet(f"{landing}/part-1")
    sa.run_arm_stats_stream(spark, f"{landing}/*", out, batch_bytes=1)
    log.repartition(3).write.parquet(f"{landing}/part-2")
    final = sa.run_arm_stats_stream(spark, f"{landing}/*", out)
    assert_matches_sql(final, folder, pb.PLAYED_ARM_STATS_SQL)


def made_up_pulls(spark, rows):
    """Pulls made up for a test, as (event_id, arm, outcome, logged_at) of experiment 1 in one partition."""
    table = spark.createDataFrame(rows, "event_id BIGINT, arm INT, outcome DOUBLE, logged_at STRING").coalesce(1)
    return table.selectExpr("event_id", "1L AS experiment_id", "event_id AS step", "arm", "outcome",
                            "CAST(logged_at AS TIMESTAMP) AS logged_at")


def test_arm_stats_stream_stores_a_day_of_one_file_in_one_file(spark, tmp_path):
    """The ids of a day are not scattered over small files, one from every shuffle task."""
    log = made_up_pulls(spark, [(i, i % 3, 0.5, f"2026-03-0{1 + i // 500} 10:00:00") for i in range(1500)])
    log.write.parquet(f"{tmp_path}/landing/part-0")
    state = sa.run_arm_stats_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out")
    assert sorted(state.collect()) == [(1, arm, 500, 500.0, 1.0) for arm in range(3)]
    assert len(list((tmp_path / "out" / "accepted").rglob("*.parquet"))) == 3


def test_arm_stats_fold_with_odd_rows_and_replayed_batches(spark, tmp_path):
    """Lost outcomes, repeats, pulls without a time or an arm, an empty batch, and batches that run twice."""
    day, late = "2026-03-01 10:00:00", "2026-02-01 10:00:00"
    first = [(1, 0, 0.9, day), (1, 0, 0.9, day), (2, 0, 0.1, day), (3, 1, None, day), (4, None, 0.5, day), (5, 1, 0.2, None)]
    second = [(1, 0, 0.9, day), (5, 1, 0.2, None), (6, 1, 0.0, late), (6, 1, 0.0, late), (7, 2, 1.0, day)]
    fold = sa.fold_pulls(str(tmp_path))
    for batch_id, rows in ((0, first), (0, first), (1, []), (2, second), (2, second), (3, first + second)):
        fold(made_up_pulls(spark, rows), batch_id)
    state = read_latest(spark, f"{tmp_path}/arm_state", sa.ARM_STATE_SCHEMA)
    assert sorted(state.collect(), key=str) == [
        (1, 0, 2, 1.0, 0.5), (1, 1, 2, 1.0, 0.5), (1, 2, 1, 1.0, 1.0), (1, None, 1, 1.0, 1.0)]


def test_arm_stats_fold_knows_stored_pulls_without_a_time(spark, tmp_path):
    """Their ids are found in the folder of a missing date and in one named "none"."""
    fold, out = sa.fold_pulls(str(tmp_path)), str(tmp_path)
    fold(made_up_pulls(spark, [(3, 0, 0.5, "2026-03-01 10:00:00")]), 0)
    for event_id, day in ((1, None), (2, "none")):
        (spark.createDataFrame([(event_id, day, 0)], "event_id BIGINT, day STRING, batch BIGINT")
         .write.mode("append").partitionBy("day", "batch").parquet(f"{out}/accepted"))
    fold(made_up_pulls(spark, [(i, 0, 0.5, None) for i in (1, 2, 4)]), 1)
    assert read_latest(spark, f"{out}/arm_state", sa.ARM_STATE_SCHEMA).collect() == [(1, 0, 2, 2.0, 1.0)]


def test_daily_top_with_late_files(spark, tmp_path):
    folder = data_dir("odd")
    lines = read_table(spark, folder, "stream_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land_files(lines, "file_name", names[1::2], landing)
    sd.run_daily_top(spark, f"{landing}/*", out, batch_bytes=20_000)
    land_files(lines, "file_name", names[::2], landing, first_index=len(names))  # late files of the same days
    assert_matches_sql(sd.run_daily_top(spark, f"{landing}/*", out), folder, ps.DAILY_TOP_SQL)
    assert_matches_sql(sd.run_daily_top(spark, f"{landing}/*", out), folder, ps.DAILY_TOP_SQL)
