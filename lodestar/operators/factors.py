"""Taste factors of viewers and shows, learned from who watched what.

Alternating least squares for implicit views: every viewer and show gets a short
vector, and the product of two vectors is close to 1 where a show was watched and
to 0 elsewhere, with watched cells counting twice.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize
from lodestar.functions.ordering import global_rank
from lodestar.session import checkpoint_root

MAX_BROADCAST_SHOWS = 1_000_000


def learn_factors(interactions: DataFrame, rank: int = 10, rounds: int = 25, penalty: float = 0.1, seed: int = 7) -> DataFrame:
    """(side, id, factors) for every viewer and show in ``interactions(viewer_id, show_id)``.

    The squared errors are penalized by ``penalty`` times the squared length of each
    vector times its number of views. Ids may be any whole numbers; they are
    numbered from 1 for the solver, which takes up to 2^31 of each.
    """
    checkpoint_root(interactions.sparkSession)
    numbers = {c: materialize(global_rank(interactions.select(c).distinct(), [F.col(c)], f"{c}_nth")
                              .withColumn(f"{c}_nth", F.col(f"{c}_nth").cast("int"))) for c in ("viewer_id", "show_id")}
    views = materialize(interactions.select("viewer_id", "show_id").distinct().join(numbers["viewer_id"], "viewer_id")
                        .join(broadcast_if_small(numbers["show_id"], MAX_BROADCAST_SHOWS), "show_id")
                        .select("viewer_id_nth", "show_id_nth", F.lit(1.0).cast("float").alias("watched")))
    if views.isEmpty():
        return views.select(F.lit("viewer").alias("side"), F.lit(0).cast("long").alias("id"), F.array(F.lit(0.0)).alias("factors"))
    model = ALS(rank=rank, maxIter=rounds, regParam=penalty, implicitPrefs=True, alpha=1.0, seed=seed, checkpointInterval=5,
                userCol="viewer_id_nth", itemCol="show_id_nth", ratingCol="watched").fit(views)
    sides = [found.withColumnRenamed("id", f"{c}_nth").join(numbers[c], f"{c}_nth")
             .select(F.lit(side).alias("side"), F.col(c).alias("id"), F.col("features").cast("array<double>").alias("factors"))
             for found, c, side in ((model.userFactors, "viewer_id", "viewer"), (model.itemFactors, "show_id", "show"))]
    return sides[0].unionByName(sides[1])


def factor_scores(factors: DataFrame) -> DataFrame:
    """(viewer_id, show_id, score): the product of the vectors of every viewer and show.

    The shows are the catalogue, whose size is that of one row of the watch
    matrix, so each viewer's row takes them all along.
    """
    shows = factors.where("side = 'show'").agg(F.collect_list(F.struct("id", "factors"))).scalar()
    each = factors.where("side = 'viewer'").select(F.col("id").alias("viewer_id"), "factors", F.explode(shows).alias("show"))
    product = F.aggregate(F.zip_with("factors", "show.factors", lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)
    return each.select("viewer_id", F.col("show.id").alias("show_id"), product.alias("score"))
