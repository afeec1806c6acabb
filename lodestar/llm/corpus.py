"""Readers of the corpus tables and columns that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of ``data_dir``, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What identifies a document in joins: its id and a fingerprint of its text.

    A null id or text is a value like any other here, so such documents are not
    lost in a join, and rows that repeat both id and text are one document. The
    lowest bit of the fingerprint tells a null id from -1.
    """
    marked = F.xxhash64(F.col(doc_id), F.col(text)).bitwiseAND(-2).bitwiseOR(F.col(doc_id).isNull().cast("long"))
    return F.struct(F.coalesce(F.col(doc_id), F.lit(-1)).alias("id"), marked.alias("print"))


def key_id(key: str = "_key") -> Column:
    """The id that ``document_key`` was made of."""
    return F.when(F.col(f"{key}.print").bitwiseAND(1) == 0, F.col(f"{key}.id"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row.

    Inside a higher-order function an outer expression is evaluated again for
    each element; binding it as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]
