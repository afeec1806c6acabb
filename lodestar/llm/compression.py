"""A quality classifier that asks which kind of labelled text a document compresses with.

Two zstandard dictionaries are trained, one from good and one from bad labelled
text. A document is cut into pieces, because a long text soon learns from itself
and not from the dictionary, and every piece is compressed with both. The
difference of the two sizes over their sum, and how far the text shrinks at all
(text that repeats itself shrinks with any dictionary), are turned into the
probability of a good label by logistic calibration on other labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.llm.words import text_buffer
from lodestar.session import ship_package

LEVEL = 3


@dataclass(frozen=True)
class Classifier:
    """Dictionaries of both kinds of text and the weights of the calibration.

    Without dictionaries, because one of the labels was missing, every text has
    the score that ``weights[0]`` stands for.
    """

    good: bytes
    bad: bytes
    piece_bytes: int
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)  # constant, difference, shrinkage

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is labelled good; a null text counts as empty."""
        if not self.good or not self.bad:
            return F.lit(_logistic(self.weights[0]))
        constant, difference, shrinkage = self.weights
        sizes = measure(self)(text)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(constant) + F.lit(difference) * sizes["difference"]
                                                  + F.lit(shrinkage) * sizes["shrinkage"])))


def _logistic(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-x)))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def compressed_sizes(texts: pa.Array, good: bytes, bad: bytes, piece_bytes: int) -> np.ndarray:
    """For each text its bytes and what is left of them with the good and with the bad dictionary."""
    data, at = text_buffer(texts)
    raw, with_good, with_bad = memoryview(data), _compressor(good), _compressor(bad)
    sizes = np.zeros((len(texts), 3), np.int64)
    for i, (start, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        a = b = 0
        for first in range(start, max(end, start + 1), piece_bytes):
            piece = raw[first:min(first + piece_bytes, end)]
            a += len(with_good.compress(piece))
            b += len(with_bad.compress(piece))
        sizes[i] = end - start, a, b
    return sizes


def measure(model: Classifier):
    """A column function: ``difference`` of the compressed sizes over their sum, and log ``shrinkage`` of the text."""
    good, bad, piece_bytes = model.good, model.bad, model.piece_bytes

    @F.arrow_udf("struct<difference:double,shrinkage:double>")
    def run(texts: pa.Array) -> pa.Array:
        size, a, b = compressed_sizes(texts, good, bad, piece_bytes).T
        return pa.StructArray.from_arrays([pa.array((b - a) / (a + b)), pa.array(np.log(np.minimum(a, b) / np.maximum(size, 1)))],
                                          ["difference", "shrinkage"])

    return run


def train_dictionary(pieces: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of the pieces; too few to train from are joined to one."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size]


def calibrate(inputs: np.ndarray, good: np.ndarray, penalty: float = 0.01) -> tuple[float, ...]:
    """Constant and weights of a logistic regression of ``good`` on the columns of ``inputs``, by Newton steps."""
    mean, spread = inputs.mean(axis=0), inputs.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(inputs)), (inputs - mean) / spread])
    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1.0 / (1.0 + np.exp(-np.clip(rows @ weights, -30, 30)))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights += np.linalg.solve(bend, rows.T @ (good - chance) - penalty * weights)
    slopes = weights[1:] / spread
    return float(weights[0] - slopes @ mean), *map(float, slopes)


def learn_classifier(docs: DataFrame, labels: DataFrame, documents_per_label: int = 4_000,
                     pieces_per_label: int = 8_000, dictionary_bytes: int = 112_640, piece_bytes: int = 1_000) -> Classifier:
    """A classifier from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, where quality 1 is good and 0 bad.

    It learns from a sample whose size doesn't depend on the corpus: for each
    label at most ``documents_per_label`` documents, chosen by a hash of their id.
    Half of them give the dictionaries, of which at most ``pieces_per_label``
    pieces of ``piece_bytes`` characters reach the driver, and half the calibration, of
    which two numbers for each document do. Labels that are neither 0 nor 1 and
    labelled documents without text are ignored. Without text of both labels the
    score of every document is the share of good ones (one half without any).
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)").distinct()
    chosen = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents_per_label)
              for q in (0, 1)]
    sample = materialize(docs.select("doc_id", "text").where("text <> ''")
                         .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
                         .withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))))
    starts = F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(piece_bytes)))
    pieces = (sample.where("half = 0").select("quality", "text", F.xxhash64("doc_id").alias("h"), starts.alias("at"))
              .select("quality", F.substring("text", F.col("at"), F.lit(piece_bytes)).alias("piece"), F.xxhash64("h", "at").alias("h")))
    good, bad = ([r.piece.encode() for r in pieces.where(F.col("quality") == q).orderBy("h", "piece").limit(pieces_per_label).collect()]
                 for q in (1, 0))
    if not good or not bad:
        n_good, n = sample.agg(F.count_if(F.col("quality") == 1), F.count(F.lit(1))).first()
        return Classifier(b"", b"", piece_bytes, (float(np.log((n_good + 1) / (n - n_good + 1))), 0.0, 0.0))
    model = Classifier(train_dictionary(good, dictionary_bytes), train_dictionary(bad, dictionary_bytes), piece_bytes)
    rows = sample.where("half = 1").select("quality", measure(model)("text").alias("m")).select("quality", "m.*").toPandas()
    if rows["quality"].nunique() < 2:  # too few documents to calibrate with: equal sizes mean one half
        return Classifier(model.good, model.bad, piece_bytes, (0.0, 50.0, 0.0))
    weights = calibrate(rows[["difference", "shrinkage"]].to_numpy(), rows["quality"].to_numpy("float64"))
    return Classifier(model.good, model.bad, piece_bytes, weights)


def classify(docs: DataFrame, model: Classifier, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on), in place of columns of those names.

    Every row is returned and scored by its own whole text alone, so copies have
    equal scores; null and empty texts have one too.
    """
    ship_package(docs.sparkSession)
    return (docs.drop("score", "predicted").withColumn("score", model.score(F.col("text")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
