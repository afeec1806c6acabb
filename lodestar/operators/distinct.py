"""Distinct items in any range of days, from one small summary for each day.

A day's summary is a HyperLogLog sketch of its items. Sketches merge without
counting an item twice, so a range is answered from its days' summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

LOG_REGISTERS = 13  # a relative standard error of 1.2% from 8 KB a day


def daily_summaries(items: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """(day, items) from ``items(day, item)``: a sketch of each day's items; rows without a day are left out."""
    return items.where("day IS NOT NULL").groupBy("day").agg(F.hll_sketch_agg("item", log_registers).alias("items"))


def distinct_by_range(summaries: DataFrame) -> DataFrame:
    """(first_day, last_day, n_items) for every two days with a summary, both included in the range.

    Each first day merges the sketches of the days after it one by one, so a
    range costs one merge.
    """
    days = summaries.agg(F.collect_list("day")).scalar()  # one date for each calendar day
    ranges = summaries.select(F.explode(days).alias("first_day"), F.col("day").alias("last_day"), "items").where("first_day <= last_day")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.select("first_day", "last_day", F.hll_sketch_estimate(F.hll_union_agg("items").over(so_far)).alias("n"))
    return counted.select("first_day", "last_day", F.max("n").over(so_far).alias("n_items"))  # a wider range never has fewer
