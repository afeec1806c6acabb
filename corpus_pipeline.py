"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns a DataFrame that is
written as Parquet and read again before the next stage begins, so a lost
executor repeats one stage at most. All stages but the last return documents
with their columns unchanged in name and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.llm import decontaminate, jaccard, lines, packing, quality
from lodestar.llm.corpus import read
from lodestar.llm.queries import tokenizer_file
from lodestar.session import scratch_folder


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from labels."""
    return quality.judge(docs, read(spark, sf_dir, "labels")).where("kept").select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` follows the text."""
    left = lines.drop_shared_lines(docs, min_docs=10)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return jaccard.drop_similar(docs, n=5, percent=80)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = decontaminate.find_benchmark(docs, read(spark, sf_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_file(), capacity=1024, end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("best-fit packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; their tables stay in the session's shared folder."""
    folder = scratch_folder(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
