"""Score texts for quality by how well dictionaries of good and of bad text compress them.

Two zstandard dictionaries are built, one from texts labelled good and one from
bad ones.  A text is compressed piece by piece with each, so that a dictionary
counts for all of a long text.  The difference of the two sizes, as a share of the
larger, tells which kind the text resembles.  A logistic curve, fitted on texts
that the dictionaries have not seen, turns it into a probability, given how far
the text shrinks at all and how long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, pieces, whole_text

#: At most about so many labelled documents of each class, of at most so many
#: characters each, are collected to learn from.
TRAINING_ROWS = 2000
TRAINING_CHARS = 20_000

DICTIONARY_BYTES = 65_536
SAMPLE_BYTES = 500
PIECE = 1024
LEVEL = 3


def cut(text: bytes, size: int) -> list[bytes]:
    return [text[i:i + size] for i in range(0, len(text), size)]


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of what these texts share; of few texts, their last bytes."""
    samples = [piece for text in texts for piece in cut(text.encode(), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        return b"".join(samples)[-DICTIONARY_BYTES:]


class Scale:
    """Measures texts against the dictionaries of good and bad text."""

    def __init__(self, good: bytes, bad: bytes) -> None:
        self.compressors = []
        for content in (good, bad):
            held = zstandard.ZstdCompressionDict(content)
            held.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False))

    def measure(self, text: str) -> list[float]:
        """Size difference as a share of the larger size, logarithms of the shrinkage and of the length."""
        data = text.encode()
        good, bad = (sum(len(c.compress(piece)) for piece in cut(data, PIECE)) for c in self.compressors)
        return [(bad - good) / max(good, bad, 1), np.log((min(good, bad) + 20) / (len(data) + 20)),
                np.log(min(len(data), TRAINING_CHARS) + 1)]


@dataclass
class Model:
    good: bytes
    bad: bytes
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, measures: list[list[float]]) -> np.ndarray:
        """Probability of good quality for each measured text."""
        x = (np.array(measures).reshape(-1, len(self.centre)) - self.centre) / self.spread
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[1:] + self.weights[0], -30, 30)))


def fit(texts: list[str], good: list[int], importance: list[float]) -> Model:
    """Build the dictionaries and fit the curve.

    Each half of the texts is measured with dictionaries of the other half.  ``importance``
    makes up for classes of which fewer rows were taken.  Without both classes, every
    score is near the class there is, or 0.5 without any.
    """
    y, importance = np.array(good, int), np.array(importance, float)

    def dictionaries(chosen: np.ndarray) -> tuple[bytes, bytes]:
        return tuple(build_dictionary([t for t, c in zip(texts, chosen & (y == kind)) if c]) for kind in (1, 0))

    if len(set(good)) < 2:
        known = 5.0 * (2 * y[0] - 1) if len(y) else 0.0
        return Model(b"", b"", np.zeros(3), np.ones(3), np.array([known, 0.0, 0.0, 0.0]))
    x = np.zeros((len(y), 3))
    half = np.arange(len(y)) % 2 == 0
    for learned in (half, ~half):
        scale = Scale(*dictionaries(learned))
        for i in np.flatnonzero(~learned):
            x[i] = scale.measure(texts[i])
    centre, spread = x.mean(0), x.std(0) + 1e-6
    z = np.c_[np.ones(len(x)), (x - centre) / spread]
    weights, ridge = np.zeros(z.shape[1]), 1e-2 * np.eye(z.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = importance * p * (1 - p)
        weights = weights + np.linalg.solve(z.T * slope @ z + ridge, z.T @ (importance * (y - p)) - ridge @ weights)
    return Model(*dictionaries(np.ones(len(y), bool)), centre, spread, weights)


def held_out() -> Column:
    """A fifth of the documents, by checksum of their id, is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on labelled documents that are not held out, about ``rows`` of each class by hash."""
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    counts = {r.quality: r.n for r in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    part = {k: min(1.0, rows / n) for k, n in counts.items()}
    share = F.when(F.col("quality") == 1, part.get(1, 1.0)).otherwise(part.get(0, 1.0))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)) \
                  .select("doc_id", "quality").dropDuplicates(["doc_id"])
    sample = (docs.filter(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
              .join(F.broadcast(chosen), "doc_id")  # about 2 * rows labels
              .dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return fit([r.text for r in sample], [r.quality for r in sample], [1 / part[r.quality] for r in sample])


def score_quality(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold``) for each row.

    A null text is scored as an empty one.  Only the text bears on the score; repeated rows
    are scored alike and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = Scale(shared.value.good, shared.value.bad)
        for batch in pieces(batches):
            score = shared.value.score([scale.measure(t) for t in batch.column("text").to_pylist()])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                                   "score": score, "predicted": (score >= threshold).astype(np.int32)})

    texts = docs.select("doc_id", held_out().alias("held_out"), whole_text().alias("text"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the table of labels."""
    docs = documents(spark, data_dir)
    return score_quality(docs, fit_on_labels(docs, documents(spark, data_dir, "labels")))
