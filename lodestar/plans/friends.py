"""Friend-suggestion queries over the friendship arcs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.functions.lineage import materialize
from lodestar.operators import friends as fr
from lodestar.session import scratch_folder
from lodestar.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_USERS = (2, 924, 8941, 31506)

CLEAN_ARCS_SQL = """
clean AS (SELECT DISTINCT user_id, friend_id FROM friend_arcs
          WHERE friend_id IS NOT NULL AND user_id IS NOT NULL AND user_id <> friend_id)"""

LOADED_ARCS_SQL = """
SELECT DISTINCT user_id, friend_id, user_id = friend_id AS is_loop
FROM friend_arcs WHERE friend_id IS NOT NULL
"""

FRIEND_CANDIDATES_SQL = f"""
WITH {CLEAN_ARCS_SQL}
SELECT DISTINCT a.user_id, b.user_id AS candidate_id, a.friend_id AS via
FROM clean a JOIN clean b ON a.friend_id = b.friend_id
WHERE a.user_id <> b.user_id
  AND NOT EXISTS (SELECT 1 FROM clean e WHERE e.user_id = a.user_id AND e.friend_id = b.user_id)
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
SELECT user_id, candidate_id, count(DISTINCT via)::BIGINT AS n_mutual
FROM ({FRIEND_CANDIDATES_SQL}) t GROUP BY user_id, candidate_id
"""

RANKED_SUGGESTIONS_SQL = f"""
SELECT user_id, candidate_id, n_mutual, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, candidate_id) AS rank
  FROM ({MUTUAL_FRIEND_COUNTS_SQL}) c) r
WHERE rank <= 10
"""

SUGGESTIONS_FOR_DEFAULT_USERS_SQL = f"""
SELECT * FROM ({RANKED_SUGGESTIONS_SQL}) s WHERE user_id IN {DEFAULT_USERS}
"""

SUGGESTION_STRINGS_SQL = f"""
SELECT user_id, string_agg(candidate_id::VARCHAR, ',' ORDER BY rank) AS suggestions
FROM ({RANKED_SUGGESTIONS_SQL}) s GROUP BY user_id
"""


SUGGESTION_HIT_RATES_SQL = f"""
WITH {CLEAN_ARCS_SQL},
hidden AS (SELECT user_id, max(friend_id) AS friend_id FROM clean GROUP BY user_id HAVING count(*) > 1),
known AS (SELECT * FROM clean EXCEPT SELECT * FROM hidden),
counts AS (SELECT a.user_id, b.user_id AS candidate_id, count(*) AS n_mutual
           FROM known a JOIN known b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
           WHERE (a.user_id, b.user_id) NOT IN (SELECT (user_id, friend_id) FROM known)
           GROUP BY 1, 2),
ranked AS (SELECT user_id, candidate_id AS friend_id,
                  row_number() OVER (PARTITION BY user_id ORDER BY n_mutual DESC, candidate_id) AS rank
           FROM counts)
SELECT k::INTEGER AS k, count(h.user_id)::BIGINT AS n_users,
       (count(*) FILTER (WHERE rank <= k))::BIGINT AS hits,
       (count(*) FILTER (WHERE rank <= k)) / nullif(count(h.user_id), 0)::DOUBLE AS hit_rate
FROM range(1, 11) r(k) LEFT JOIN (hidden h LEFT JOIN ranked USING (user_id, friend_id)) ON true
GROUP BY k
"""


def load_clean_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.clean_arcs(read_table(spark, data_dir, "friend_arcs"))


def read_friend_arcs(spark: SparkSession, data_dir: str,
                     view: str = "friend_arcs_loaded") -> DataFrame:
    """Distinct non-null arcs (self-arcs flagged), cached and registered as ``view``.

    The number of rows dropped for a null friend_id is logged.
    """
    raw = read_table(spark, data_dir, "friend_arcs")
    loaded = (raw.where(F.col("friend_id").isNotNull())
              .select("user_id", "friend_id").distinct()
              .select("user_id", "friend_id",
                      (F.col("user_id") == F.col("friend_id")).alias("is_loop"))
              .cache())
    loaded.createOrReplaceTempView(view)
    n_null = raw.where(F.col("friend_id").isNull()).count()
    log.info("friend_arcs: %d rows with a null friend_id set aside", n_null)
    return loaded


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.friend_candidates(load_clean_arcs(spark, data_dir))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.mutual_friend_counts(load_clean_arcs(spark, data_dir))


def recommend_friends(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return fr.recommend_friends(fr.mutual_friend_counts(load_clean_arcs(spark, data_dir), best=n), n)


def recommend_friends_for_users(spark: SparkSession, data_dir: str,
                                users=DEFAULT_USERS, n: int = 10) -> DataFrame:
    """Suggestions for the listed users only; the restriction is applied before the join."""
    clean = load_clean_arcs(spark, data_dir)
    return fr.recommend_friends(fr.mutual_friend_counts(clean, users=users), n)


def suggestion_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.suggestion_lists(recommend_friends(spark, data_dir))


def friend_suggestion_job(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Read the arcs, quarantine broken rows, write ranked suggestions and lists.

    Tables written under ``out_dir``: ``rejected_arcs`` (null ids and self-arcs
    with the reason), ``suggestions`` (user_id, candidate_id, n_mutual, rank)
    and ``suggestion_lists`` (user_id, suggestions). Returns the suggestions
    as read back from the written table.
    """
    out = out_dir or scratch_folder(spark, "friend_suggestions")
    raw = read_table(spark, data_dir, "friend_arcs")
    fr.rejected_arcs(raw).write.mode("overwrite").parquet(f"{out}/rejected_arcs")
    recs = fr.recommend_friends(fr.mutual_friend_counts(fr.clean_arcs(raw), best=10))
    recs.write.mode("overwrite").parquet(f"{out}/suggestions")
    written = spark.read.parquet(f"{out}/suggestions")
    fr.suggestion_lists(written).write.mode("overwrite").parquet(f"{out}/suggestion_lists")
    return written


def friend_suggestion_evaluation_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """How often the first k suggestions bring back one hidden friend of every user, for k up to ``n``."""
    arcs = materialize(fr.hide_last_friends(load_clean_arcs(spark, data_dir)))
    known = arcs.where(~F.col("hidden")).select("user_id", "friend_id")
    recs = fr.recommend_friends(fr.mutual_friend_counts(known, best=n), n)
    return fr.hit_rates(recs, arcs.where("hidden").select("user_id", "friend_id"), n)
