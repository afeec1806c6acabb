"""Quality rules: text statistics and a decision list learned from labelled documents.

The statistics are Spark expressions over the text column. Sequential covering
learns rules for bad documents: a rule is a conjunction of thresholds that
grows while it gets purer on one part of the labelled rows and is pruned on the
other part; documents it covers are set aside before the next rule is learned.
The ordered rules become one conditional expression, so that scoring a corpus
is a single pass without Python.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.llm.corpus import let

WINDOW = 8
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = r"[\x20\x09-\x0D]"
SPACES = " \t\n\x0b\x0c\r"
#: Shares and means, so that a threshold suits texts of any length.
FEATURES = ("symbol_share", "upper_share", "mark_share", "digit_share", "mean_word", "repeat_share",
            "distinct_share", "dup_line_share")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _n_repeat_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text has twice or more."""
    def repeated(hashes: Column) -> Column:
        """Places of the windows that are there twice, found as neighbours in the order of hashes."""
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda x, i: F.coalesce(F.get(rows, i - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(rows, i + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    def n_covered(at: Column) -> Column:
        new = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                          lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(repeated(hashes), n_covered))))


def statistics(text: Column) -> Column:
    """A struct of ``COUNTS`` (long) and ``FEATURES`` (double) of a text.

    Words are runs of anything but ASCII white space; ``word_chars`` counts the
    code points in them, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in eight-word windows that the
    text has more than once. A null or empty text has zeros everywhere.
    """
    text = F.coalesce(text, F.lit(""))

    def count_of(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    words = F.filter(F.split(text, WHITE_SPACE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = F.struct(
        let(words, lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"),
                                      _n_repeat_words(w).alias("repeat"))).alias("words"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        F.length(text).alias("chars"), F.length(F.translate(text, SPACES, "")).alias("word_chars"),
        count_of(SYMBOLS).alias("symbols"), count_of(string.ascii_uppercase).alias("upper"),
        count_of("!?.,;:|").alias("marks"), count_of(string.digits).alias("digits"))

    def named(c: Column) -> Column:
        words, lines = c["words"], c["lines"]
        counts = (words["all"], c["word_chars"], c["symbols"], lines["all"] - lines["distinct"], words["repeat"])
        shares = ((c["symbols"], c["chars"]), (c["upper"], c["chars"]), (c["marks"], c["chars"]),
                  (c["digits"], c["chars"]), (c["word_chars"], words["all"]), (words["repeat"], words["all"]),
                  (words["distinct"], words["all"]), (lines["all"] - lines["distinct"], lines["all"]))
        return F.struct(*[value.cast("long").alias(name) for name, value in zip(COUNTS, counts)],
                        *[F.coalesce(F.try_divide(part, whole), F.lit(0.0)).alias(name)
                          for name, (part, whole) in zip(FEATURES, shares)])

    return let(counted, named)


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool  # else: below
    threshold: float

    def holds(self, stats: Column) -> Column:
        value = stats[self.feature]
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _all_hold(rule: Rule, stats: Column) -> Column:
    return reduce(lambda a, b: a & b, [c.holds(stats) for c in rule], F.lit(True))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, n_thresholds: int = 24,
                min_precision: float = 0.95, min_covered: int = 5) -> list[Rule]:
    """Ordered rules for the rows of ``labelled`` whose ``bad`` is true.

    ``labelled`` has ``stats`` and boolean ``bad`` and must be small (a
    bounded sample): each step is one aggregation in one task and sends at
    most features x thresholds counts to the driver. Two thirds of the rows
    grow rules, the others prune them and decide: a rule that covers fewer
    than ``min_covered`` of those or is right on less than ``min_precision``
    of them ends the list. Without bad rows the list is empty.
    """
    rows = materialize(labelled.select("stats", "bad", (F.pmod(F.xxhash64("stats", "bad"), F.lit(3)) > 0)
                                       .alias("grows")).coalesce(1)).coalesce(1)
    steps = [k / n_thresholds for k in range(n_thresholds + 1)]
    cuts = rows.agg(*[F.percentile_approx(f"stats.{f}", F.lit(steps), 10_000).alias(f) for f in FEATURES]).first()
    values = {f: sorted(set(cuts[f] or ())) for f in FEATURES}
    thresholds = {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in values.items()}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = reduce(lambda df, rule: df.where(~_all_hold(rule, F.col("stats"))), rules, rows)
        rule = _prune(left.where(~F.col("grows")), _grow(left.where("grows"), thresholds, max_conditions),
                      min_precision, min_covered)
        if not rule:
            break
        rules.append(rule)
    return rules


def _n_reached(value: Column, thresholds: list[float]) -> Column:
    return F.size(F.filter(F.lit(thresholds).cast("array<double>"), lambda t: value >= t))


def _grow(rows: DataFrame, thresholds: dict[str, list[float]], max_conditions: int) -> Rule:
    """Add the condition of the highest information gain until only bad rows are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        bins = F.array(*[_n_reached(F.col(f"stats.{f}"), thresholds[f]) for f in FEATURES])
        counts = (rows.where(_all_hold(rule, F.col("stats"))).select("bad", F.posexplode(bins).alias("feature", "bin"))
                  .groupBy("feature", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
                  .collect())
        bad, good = (sum(r[c] for r in counts if r["feature"] == 0) for c in ("bad", "good"))
        if not bad or not good:
            break
        best: tuple[float, Condition | None] = (0.0, None)
        for i, feature in enumerate(FEATURES):
            for k, threshold in enumerate(thresholds[feature]):
                above = [r for r in counts if r["feature"] == i and r["bin"] > k]
                bad_above, good_above = sum(r["bad"] for r in above), sum(r["good"] for r in above)
                for at_least, b, g in ((True, bad_above, good_above), (False, bad - bad_above, good - good_above)):
                    gain = b * (math.log2(b / (b + g)) - math.log2(bad / (bad + good))) if b else 0.0
                    if gain > best[0]:
                        best = gain, Condition(feature, at_least, threshold)
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def _prune(rows: DataFrame, rule: Rule, min_precision: float, min_covered: int) -> Rule:
    """The beginning of ``rule`` with the best balance of bad over good rows; empty if none is precise enough."""
    if not rule:
        return ()
    parts = [rule[:k + 1] for k in range(len(rule))]
    seen = rows.agg(*[F.count_if(_all_hold(part, F.col("stats")) & (F.col("bad") == bad)).alias(f"{k}{bad}")
                      for k, part in enumerate(parts) for bad in (True, False)]).first()
    scored = [(seen[f"{k}True"] - seen[f"{k}False"], -k, part) for k, part in enumerate(parts)
              if seen[f"{k}True"] >= max(min_covered, min_precision * (seen[f"{k}True"] + seen[f"{k}False"]))]
    return max(scored, key=lambda x: x[:2])[2] if scored else ()


def labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """Statistics of at most ``sample_rows`` labelled documents, the first in the order of hashed ids.

    A document is bad if any of its labels has quality 0; null ids and labels are left out.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(statistics(F.col("text")).alias("stats"), "bad"))


def base_failed(stats: Column) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (stats["n_words"] < 20) | (100 * stats["n_repeat_words"] > 30 * stats["n_words"])


def judge(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed``, ``rule`` and ``kept``, in place of columns of those names.

    ``rule`` is the 1-based number of the first learned rule that holds, else
    null; documents that fail the base rules or meet a learned rule are not
    kept. Rules are learned from ``sample_rows`` labelled documents, those of
    them that pass the base rules; without labels only the base rules decide.
    Every row is judged by itself, so repeated rows get equal verdicts.
    """
    sample = materialize(labelled_sample(docs, labels, sample_rows))
    rules = learn_rules(sample.where(~base_failed(F.col("stats"))))

    def verdict(stats: Column) -> Column:
        rule = F.lit(None).cast("int")
        for number, conditions in reversed(list(enumerate(rules, 1))):
            rule = F.when(_all_hold(conditions, stats), F.lit(number)).otherwise(rule)
        return let(F.struct(stats.alias("stats"), base_failed(stats).alias("base_failed"), rule.alias("rule")),
                   lambda v: F.struct(*[v["stats"][c].alias(c) for c in COUNTS], v["base_failed"].alias("base_failed"),
                                      v["rule"].alias("rule"), (~v["base_failed"] & v["rule"].isNull()).alias("kept")))

    added = (*COUNTS, "base_failed", "rule", "kept")
    return (docs.drop(*added).withColumn("_verdict", let(statistics(F.col("text")), verdict))
            .select("*", *[F.col(f"_verdict.{c}").alias(c) for c in added]).drop("_verdict"))
