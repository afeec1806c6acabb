"""The corpus operators applied to the tables of a data folder, with production parameters.

Each function takes (spark, data folder) and returns one row for each document
(or piece of one), with hashes in place of long texts so that results stay small.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lodestar.llm import (chat, compression, decontaminate, divergence, jaccard, licenses, lines, manifest, packing, quality,
                          substrings, suffixes, tokens)
from lodestar.llm.corpus import read
from lodestar.session import ship_package


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the base and learned quality rules."""
    judged = quality.judge(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "rule", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand anywhere else too."""
    left = substrings.drop_repeated_passages(read(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in 13-word windows of benchmark items."""
    found = decontaminate.find_benchmark(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share nine tenths of their three-word shingles, through any chain of links."""
    joined = jaccard.join_similar(read(spark, data_dir, "documents").select("doc_id", "text"), n=3, percent=90)
    return joined.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that stand anywhere else too."""
    left = suffixes.drop_repeated_bytes(read(spark, data_dir, "documents").select("doc_id", "text"), window=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines that ten or more documents share."""
    left = lines.drop_shared_lines(read(spark, data_dir, "documents"), min_docs=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    counted = tokens.with_token_counts(read(spark, data_dir, "documents"), tokenizer_file(), limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and texts found in each document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).drop("text", "lang", "source", "n_chars")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 1,024 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), tokenizer_file(), capacity=1024, end_id=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is labelled good; every fifth document is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "labels")
    model = compression.learn_classifier(docs, labels.where(~held_out))
    return compression.classify(docs, model, threshold=0.3).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents by language, and whether each proof holds for a copy in which some rows were altered.

    In the copy, ``n_chars`` of the documents whose id has a CRC-32 that 7 divides is one too large.
    """
    docs = read(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return manifest.row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered"))
    proven = manifest.build_manifest(leaves).withColumn("folded_root", manifest.fold(F.coalesce("altered", "leaf"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source's difference from the other sources of its language, and the ten terms that set it apart."""
    return divergence.audit_sources(read(spark, data_dir, "documents"), min_docs=10, top=10)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and loss text of formatted conversations, read back from the formatted strings.

    ``formatted`` is a result of ``chat.format_conversations``. Hashes cover
    role, newline, text and newline of each turn, and the unescaped text under
    the loss mask.
    """
    ship_package(formatted.sparkSession)
    kind = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                      ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, under in ((t.as_py(), s.as_py()) for t, s in zip(texts, spans)):
            turns = chat.parse(text)
            loss = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in under)
            rows.append({"n_turns": len(turns), "loss_chars": len(loss), "formatted_chars": len(text),
                         "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                         "loss_sha256": sha256(loss.encode()).hexdigest()})
        return pa.array(rows, kind)

    return formatted.select("conv_id", digest("formatted", "loss_spans").alias("_d")).select("conv_id", "_d.*")
