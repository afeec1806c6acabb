"""Removal of lines that many documents share.

Lines are exploded in normalised form, hashed, counted by distinct document and
dropped where the count reaches a threshold; what is left is put together again
by position. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.llm.corpus import ascii_lower, document_key, let

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_keys(lines: Column) -> Column:
    """Two hashes of each line without outer white space and case; null where nothing is left.

    96 bits are kept so that unrelated lines do not share a count even among
    many billions of lines.
    """
    def key(line: Column) -> Column:
        plain = ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.when(plain != "", F.struct(F.xxhash64(plain).alias("a"), F.hash(plain).alias("b")))
    return F.transform(lines, key)


def drop_shared_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines that stand in at least ``min_docs`` documents.

    ``text`` is replaced by the lines that stay, joined by newlines, and the
    columns ``n_lines`` (before dropping) and ``n_dropped`` are added, in place
    of columns of those names. Lines are compared without white space at both
    ends and without ASCII case; blank lines always stay. A null or empty text
    is one empty line and gives an empty text. Every row is a document of its own,
    also where rows repeat.
    """
    keyed = (docs.drop("n_lines", "n_dropped")
             .withColumn("text", F.coalesce("text", F.lit("")))
             .withColumn("_key", document_key()))
    lines = F.split("text", "\n", -1)
    shared = materialize(  # read from a table, a hot line's rows can be split in the join below
        keyed.select(F.explode(F.array_distinct(line_keys(lines))).alias("_line"))
        .where("_line IS NOT NULL")
        .groupBy("_line").count().where(F.col("count") >= min_docs).select("_line"))
    dropped = (keyed.select("_key", F.posexplode(line_keys(lines)).alias("_at", "_line"))
               .where("_line IS NOT NULL")
               .join(shared, "_line")
               .groupBy("_key").agg(F.collect_set("_at").alias("_dropped")))

    def rest(split: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("_dropped"))
        return F.array_join(F.transform(stay, lambda at: split[at]), "\n")

    return (keyed.join(dropped, "_key", "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text"))
                        .otherwise(let(lines, rest)))
            .drop("_key", "_dropped"))
