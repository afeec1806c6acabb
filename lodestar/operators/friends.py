"""Friend suggestions ranked by mutual friends.

Input arcs are ``(user_id, friend_id)`` rows: user_id lists friend_id. A
candidate for user u is anyone who lists a friend that u lists, is not u, and
is not already listed by u. Arcs are taken as exported (not symmetrized).

Scale notes: a friend listed by d users yields d*d pairs, so popular friends
are dealt to many tasks; counting is partially aggregated before the shuffle on
(user, candidate), and for all users each pair is built and counted once and
then mirrored; pairs that have nothing but a popular friend in common are not
shuffled, and suggestions build only the few of them that they need; the top-n cut runs as a partial WindowGroupLimit before the
shuffle by user, so a user with millions of candidates sends at most n rows per
map task. Restricting ``users`` is applied to both inputs, so the pairing only
starts from those users and reads only the listers of their friends.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window, functions as F

from lodestar.functions.lineage import materialize
from lodestar.functions.ordering import global_rank
from lodestar.functions.pairing import spread_join


def clean_arcs(arcs: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id) pairs without broken rows or self-arcs."""
    return (arcs
            .where(F.col("user_id").isNotNull() & F.col("friend_id").isNotNull()
                   & (F.col("user_id") != F.col("friend_id")))
            .select("user_id", "friend_id")
            .distinct())


def rejected_arcs(arcs: DataFrame) -> DataFrame:
    """Rows set aside by ``clean_arcs``: a null id or a self-arc, with the reason."""
    reason = (F.when(F.col("friend_id").isNull() | F.col("user_id").isNull(), F.lit("null_id"))
              .when(F.col("user_id") == F.col("friend_id"), F.lit("self_arc")))
    return (arcs.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("user_id", "friend_id", "reason"))


def _restrict(df: DataFrame, users: Iterable[int] | DataFrame | None) -> DataFrame:
    if users is None:
        return df
    if isinstance(users, DataFrame):
        return df.join(users.select(F.col(users.columns[0]).alias("user_id")).distinct(),
                       "user_id", "left_semi")
    return df.where(F.col("user_id").isin([int(u) for u in users]))


def user_pairs(clean: DataFrame, users=None) -> DataFrame:
    """(via, user_id, candidate_id) for every two different users who list ``via``."""
    mine = _restrict(clean, users).select("user_id", F.col("friend_id").alias("via"))
    theirs = clean.select(F.col("user_id").alias("candidate_id"), F.col("friend_id").alias("via"))
    if users is not None:
        theirs = theirs.join(mine.select("via").distinct(), "via", "left_semi")
    return spread_join(mine, theirs, "via").where(F.col("user_id") != F.col("candidate_id"))


def _not_friends(pairs: DataFrame, clean: DataFrame, users) -> DataFrame:
    """``pairs`` without candidates whom the user lists, as their column ``listed`` tells or else a join with the arcs."""
    if "listed" in pairs.columns:
        return pairs.where("NOT listed")
    existing = _restrict(clean, users).select("user_id", F.col("friend_id").alias("candidate_id"))
    return pairs.join(existing, ["user_id", "candidate_id"], "left_anti")


def friend_candidates(clean: DataFrame, users=None) -> DataFrame:
    """Every (user_id, candidate_id, via) triple behind a suggestion.

    For all users, most triples are pairs of users who share their top friend; friends
    among them are left out where the pairs are built (``_same_top``), so only the other
    triples are shuffled.
    """
    if users is not None:
        return (_not_friends(user_pairs(clean, users), clean, users)
                .select("user_id", "candidate_id", "via"))
    arcs = _by_favourite(clean)
    rest, tops = arcs.where("via != top").select("user_id", "via"), arcs.where("via = top").select("user_id", "via")

    def partners(side: DataFrame) -> DataFrame:
        return side.select(F.col("user_id").alias("candidate_id"), "via")

    pairs = (spread_join(rest, partners(arcs), "via").unionByName(spread_join(tops, partners(rest), "via"))
             .where("user_id != candidate_id"))
    return (_not_friends(pairs, clean, None).select("user_id", "candidate_id", "via")
            .unionByName(_same_top(arcs, _friends_of_same_top(arcs)).select("user_id", "candidate_id", F.col("top").alias("via"))))


def _by_favourite(clean: DataFrame) -> DataFrame:
    """(user_id, via, top): the arcs, each with the friend of its user whom most users list (ties by larger id)."""
    listed = clean.groupBy("friend_id").agg(F.count(F.lit(1)).alias("_n"))
    tops = (clean.join(listed, "friend_id").groupBy("user_id")
            .agg(F.max(F.struct("_n", "friend_id"))["friend_id"].alias("top")))
    return materialize(clean.join(tops, "user_id").select("user_id", F.col("friend_id").alias("via"), "top"))


def _friends_of_same_top(arcs: DataFrame) -> DataFrame:
    """(user_id, candidate_id): the arcs between two users with the same ``top``."""
    tops = arcs.where("via = top").select(F.col("user_id").alias("via"), F.col("top").alias("_top"))
    return arcs.join(tops, "via").where("top = _top").select("user_id", F.col("via").alias("candidate_id"))


def _same_top(arcs: DataFrame, known: DataFrame, most: int = 1_000) -> DataFrame:
    """(top, user_id, candidate_id) for every two different users with the same ``top``, without the pairs in ``known``.

    A popular friend makes far more of these pairs than there are arcs, so each user
    brings the known candidates along and they are left out without a shuffle of the
    pairs. Only pairs of users with more than ``most`` known candidates are shuffled.
    """
    tops = arcs.where("via = top").select("top", "user_id")
    others = tops.withColumnRenamed("user_id", "candidate_id")
    known = materialize(known.select("user_id", "candidate_id"))
    busy = materialize(known.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most).select("user_id"))
    few = known.join(busy, "user_id", "left_anti").groupBy("user_id").agg(F.collect_list("candidate_id").alias("skip"))
    calm = tops.join(busy, "user_id", "left_anti").join(few, "user_id", "left").select("top", "user_id", "skip")
    pairs = (spread_join(calm, others, "top").where("user_id != candidate_id AND (skip IS NULL OR NOT array_contains(skip, candidate_id))")
             .select("top", "user_id", "candidate_id"))
    if busy.isEmpty():
        return pairs
    return pairs.unionByName(
        spread_join(tops.join(busy, "user_id", "left_semi").select("top", "user_id"), others, "top").where("user_id != candidate_id")
        .join(known.join(busy, "user_id", "left_semi"), ["user_id", "candidate_id"], "left_anti").select("top", "user_id", "candidate_id"))


def _fans(arcs: DataFrame, best: int) -> DataFrame:
    """(user_id, candidate_id): for every user the ``best`` smallest non-friends with the same ``top``, and some more.

    A top's users are ranked by id. Besides the user, only friends of the user can be
    in the way, so the search ends that many ranks later.
    """
    tops = arcs.where("via = top").select("top", F.col("user_id").alias("id"))
    ranked = materialize(global_rank(tops, [F.asc("top"), F.asc("id")], "at"))
    ends = ranked.groupBy("top").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    friends = _friends_of_same_top(arcs).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    stop = F.least("last", F.col("first") + best + F.coalesce("n", F.lit(0)))
    wanted = (ranked.select("top", F.col("id").alias("user_id")).join(ends, "top").join(friends, "user_id", "left")
              .select("user_id", F.explode(F.sequence("first", stop)).alias("at")))
    return (spread_join(wanted, ranked.select(F.col("id").alias("candidate_id"), "at"), "at")
            .where("user_id != candidate_id").select("user_id", "candidate_id"))


def _sharing_others(arcs: DataFrame) -> DataFrame:
    """(a, b, n, same): two users for every friend they share, but for a friend who is the top of both.

    Each two users stand in one order for each friend; ``same`` is 1 if they have the same top.
    """
    rest = arcs.where("via != top")
    a = rest.select("via", F.col("user_id").alias("a"), F.col("top").alias("top_a"))

    def partners(side: DataFrame) -> DataFrame:
        return side.select("via", F.col("user_id").alias("b"), F.col("top").alias("top_b"))

    return (spread_join(a, partners(rest), "via").where("a < b")
            .unionByName(spread_join(a, partners(arcs.where("via = top")), "via"))
            .select("a", "b", F.lit(1).alias("n"), (F.col("top_a") == F.col("top_b")).cast("int").alias("same")))


def _counted(shared: DataFrame, arcs: DataFrame | None = None) -> DataFrame:
    """(user_id, candidate_id, n_mutual, same) with user_id < candidate_id of ``shared(a, b, n, same)``.

    With ``arcs``, also ``listed`` and ``lists_back``: whether the user lists the candidate,
    and the candidate the user. The arcs are grouped along with the pairs, so that the
    pairs, which are many more, need no second shuffle to find the friends among them.
    """
    counts = [(F.sum("n") + F.max("same")).alias("n_mutual"), F.max("same").alias("same")]
    if arcs is not None:
        shared = shared.unionByName(
            arcs.select(F.col("user_id").alias("a"), F.col("via").alias("b"), F.lit(0).alias("n"), F.lit(0).alias("same"),
                        F.expr("user_id < via").alias("listed"), F.expr("user_id > via").alias("lists_back")), allowMissingColumns=True)
        counts += [F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("listed", "lists_back")]
    pairs = shared.groupBy(F.least("a", "b").alias("user_id"), F.greatest("a", "b").alias("candidate_id")).agg(*counts)
    return pairs.where("n_mutual > 0")


def _both_ways(pairs: DataFrame) -> DataFrame:
    """``pairs`` and the same rows seen from the candidate: user_id and candidate_id exchanged, listed and lists_back too."""
    other = {"user_id": "candidate_id", "candidate_id": "user_id", "listed": "lists_back", "lists_back": "listed"}
    back = F.struct(*[F.col(other.get(c, c)).alias(c) for c in pairs.columns])
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), back)))


def mutual_friend_counts(clean: DataFrame, users=None, best: int | None = None) -> DataFrame:
    """(user_id, candidate_id, n_mutual): distinct shared friends per non-friend pair.

    Counting happens before the anti join, so the anti join sees one row per
    pair instead of one per shared friend. For all users, two users share their tops or
    not. All other friends that they share are met by pairing the arcs that are not to a
    user's top with all arcs. What is left are pairs that share a top and no one else:
    all have one mutual friend and are written where they are built.

    With ``best``, pairs may be left out that are not among the ``best`` of
    ``recommend_friends`` for their user: of the pairs with only a top in common, those
    with the smallest ids are enough.
    """
    if users is not None:
        counts = user_pairs(clean, users).groupBy("user_id", "candidate_id").agg(F.count(F.lit(1)).alias("n_mutual"))
        return _not_friends(counts, clean, users).select("user_id", "candidate_id", "n_mutual")
    arcs = _by_favourite(clean)
    shared = _sharing_others(arcs)
    if best is not None:
        fans = _fans(arcs, best).select(F.col("user_id").alias("a"), F.col("candidate_id").alias("b"), F.lit(0).alias("n"), F.lit(1).alias("same"))
        counts = _both_ways(_counted(shared.unionByName(fans), arcs).drop("same"))
        return _not_friends(counts, clean, None).select("user_id", "candidate_id", "n_mutual")
    counts = materialize(_counted(shared))
    known = _both_ways(counts.where("same = 1").select("user_id", "candidate_id")).unionByName(_friends_of_same_top(arcs))
    return (_not_friends(_both_ways(counts.drop("same")), clean, None).select("user_id", "candidate_id", "n_mutual")
            .unionByName(_same_top(arcs, known).select("user_id", "candidate_id", F.lit(1).cast("long").alias("n_mutual"))))


def recommend_friends(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` candidates per user by n_mutual descending, then candidate_id."""
    order = Window.partitionBy("user_id").orderBy(F.desc("n_mutual"), F.asc("candidate_id"))
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("user_id", "candidate_id", "n_mutual", F.col("rank").cast("int")))


def hide_last_friends(clean: DataFrame) -> DataFrame:
    """``clean`` with the boolean ``hidden``: true on the largest friend_id of users with two or more."""
    last = clean.groupBy("user_id").agg(F.max("friend_id").alias("friend_id"), F.count(F.lit(1)).alias("_n"))
    hidden = last.where("_n > 1").select("user_id", "friend_id", F.lit(True).alias("hidden"))
    return (clean.join(hidden, ["user_id", "friend_id"], "left")
            .select("user_id", "friend_id", F.coalesce("hidden", F.lit(False)).alias("hidden")))


def hit_rates(recs: DataFrame, hidden: DataFrame, n: int = 10) -> DataFrame:
    """(k, n_users, hits, hit_rate) for k = 1..n: users whose hidden friend is among their first k suggestions."""
    found = hidden.join(recs.select("user_id", F.col("candidate_id").alias("friend_id"), "rank"),
                        ["user_id", "friend_id"], "left")
    totals = found.agg(F.count(F.lit(1)).alias("n_users"), F.array(*[
        F.struct(F.lit(k).alias("k"), F.count_if(F.col("rank") <= k).alias("hits"))
        for k in range(1, n + 1)]).alias("_at"))
    return (totals.select("n_users", F.inline("_at"))
            .select("k", "n_users", "hits", F.try_divide(F.col("hits"), F.col("n_users")).alias("hit_rate")))


def suggestion_lists(recs: DataFrame, sep: str = ",") -> DataFrame:
    """One string per user: the kept candidate ids joined by ``sep`` in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "candidate_id")))
    return (recs.groupBy("user_id")
            .agg(F.concat_ws(sep, F.transform(ranked, lambda s: s["candidate_id"].cast("string")))
                 .alias("suggestions")))
