"""Draw documents that resemble a target text collection, by importance weights.

Words are hashed into buckets, and each bucket gains weight as the target holds it
more often than the corpus.  Arrays score whole batches: a word's checksum picks
its gain, and a document's weight is the sum.  Noise of extreme values (Gumbel)
makes the highest scores a random sample in proportion to the weights.

The order comes from a radix sort spread over the cluster: each pass counts the rows
of every digit in every block of the order so far, sums the counts to offsets, and
gives each row its next place.  Rows with one digit, however many, stay divided
by their blocks.  After the last digit the places are the ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.llm.common import documents, pieces, whole_text
from retroforge.llm.textarrays import LOWER, NOT_ALPHANUMERIC, text_bytes, words
from retroforge.session import cut_lineage

BUCKETS = 10_000

#: Bits of a digit, and of a place within a block: rows with one digit are ranked by the 2**12 at most.
DIGIT_BITS = 11
BLOCK_BITS = 12


def checksum_table() -> np.ndarray:
    """CRC-32 of each byte value, from the polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


TABLE = checksum_table()


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int = 64) -> np.ndarray:
    """CRC-32 of each span of bytes: one byte of every span at a time, and spans over ``longest`` one by one."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    begin, size = starts[order], lengths[order]
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(min(longest, int(size[0]) if len(size) else 0)):
        live = np.searchsorted(-size, -k, "left")  # spans with more than k bytes
        crc[:live] = TABLE[(crc[:live] ^ data[begin[:live] + k]) & 255] ^ (crc[:live] >> np.uint32(8))
    out = np.empty(len(order), np.uint32)
    out[order] = ~crc
    for i in np.flatnonzero(lengths > longest):
        out[i] = zlib.crc32(data[starts[i]:ends[i]].tobytes())
    return out


def word_buckets(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word of a batch, and the first word of each text (one more entry ends the last)."""
    found = words(column, NOT_ALPHANUMERIC)
    return checksums(LOWER[text_bytes(column)[0]], found.starts, found.ends) % np.uint32(buckets), found.first


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            total += np.bincount(word_buckets(batch.column("text"), buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held.astype(np.int32), "n": total[held]})

    rows = docs.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in rows.collect():  # at most one row a bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and source, rounded down."""
    s, t, n = source.astype(float), target.astype(float), len(source)
    ratio = (t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features (words) and weight (sum of their gains) for each row; no words weigh 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            bucket, first = word_buckets(batch.column("text"), len(shared.value))
            total = np.concatenate([[0], np.cumsum(shared.value[bucket])])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_features": np.diff(first).astype(np.int64),
                                   "weight": np.diff(total[first])})

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, "doc_id long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number for each doc_id, rounded down; it depends on seed and id alone."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def next_places(rows: DataFrame, digit: Column) -> DataFrame:
    """One stable counting sort: ``place`` becomes the position by digit, then by place so far."""
    dealt = rows.withColumns({"digit": digit, "block": F.shiftright("place", BLOCK_BITS)})
    counts = dealt.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # at most 2**DIGIT_BITS rows
    before = digits.select("digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("lower"))
    blocks = Window.partitionBy("digit").orderBy("block")
    offsets = counts.withColumn("earlier", F.sum("n").over(blocks) - F.col("n")).join(before, "digit").select(
        "digit", "block", (F.col("lower") + F.col("earlier")).alias("offset"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    placed = dealt.withColumn("within", within).join(offsets, ["digit", "block"])
    return placed.withColumn("place", F.col("offset") + F.col("within")).select(*rows.columns)


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 ... by the long columns ``keys``, ascending, the first one weighing most.

    Digits are taken from the last key's lowest to the first key's highest; those that are the
    same in all rows are left out.  Rows with equal keys are ranked in the order they are read.
    """
    sign = F.lit(-2**63).cast("long")  # makes unsigned order of signed order
    rows = cut_lineage(rows.withColumn("place", F.monotonically_increasing_id()))
    varied = rows.agg(*[F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys]).first()
    # The first places have gaps, so one pass at least closes them.
    passes = [(key, shift) for key in reversed(keys) for shift in range(0, 64, DIGIT_BITS)
              if (varied[key] or 0) >> shift & (1 << DIGIT_BITS) - 1] or [(keys[0], 0)]
    for key, shift in passes:
        digit = F.shiftrightunsigned(F.col(key).bitwiseXOR(sign), shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        rows = cut_lineage(next_places(rows, digit))
    return rows.withColumn("rank", F.col("place") + 1).drop("place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             buckets: int = BUCKETS) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each row of ``docs``; undrawn rows have no rank.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred with the
    highest scores are drawn, ties to the smaller doc_id; a missing id ranks last.  Null
    and empty texts have no words and weigh 0.  Repeated rows each have their rank.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = cut_lineage(weigh(docs, gains).withColumn("score", F.col("weight") + noise(seed)))
    longer = F.col("n_features") >= min_words
    n, best = scored.filter(longer).agg(F.count(F.lit(1)), F.max("score")).first()
    keyed = scored.filter(longer).withColumns({"below_best": F.lit(best).cast("long") - F.col("score"),
                                              "id": F.coalesce("doc_id", F.lit(2**63 - 1))})
    drawn = F.when(F.col("rank") <= percent * n // 100, F.col("rank"))
    ranked = radix_ranks(keyed, ["below_best", "id"]).withColumn("rank", drawn)
    short = scored.filter(~longer).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*short.columns).unionByName(short)


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10) -> DataFrame:
    """The drawn documents, all columns kept."""
    drawn = resample(docs, target, percent).filter(F.col("rank").isNotNull()).select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def resample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts."""
    return resample(documents(spark, data_dir), documents(spark, data_dir, "benchmark"))
