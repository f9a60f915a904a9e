"""Exact de-duplication by an extendible-hash index on shared files.

Every distinct text has one entry in the index: its 64-bit key, digest, the
document that stays and the number of copies.  The directory starts with one
bucket and doubles until no bucket holds more entries than a file should; only
overfull buckets split.  Each owner task writes the entries of a range of
buckets.  Texts that share a key form a chain, told apart by their bytes: Spark
groups on key and text, and combines copies before the shuffle, so a text with
a billion copies is one row for each task.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, free_prefix, whole_text
from retroforge.session import scratch_path

#: The directory has at most 2**MAX_DEPTH slots, so its size on the driver is bounded.
MAX_DEPTH = 14


def _slot(key: Column) -> Column:
    """The leading MAX_DEPTH bits of a key."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def split_directory(counts: dict[int, int], bucket_entries: int) -> list[tuple[int, int]]:
    """Bucket of each slot in use: double from one bucket on while a bucket is overfull.

    A bucket is named by its leading bits behind a 1 (1 is the bucket of all keys).
    """
    bucket = dict.fromkeys(counts, 1)
    for depth in range(1, MAX_DEPTH + 1):
        held = Counter()
        for slot, n in counts.items():
            held[bucket[slot]] += n
        overfull = {b for b, n in held.items() if n > bucket_entries}
        if not overfull:
            break
        for slot, b in bucket.items():
            if b in overfull:
                bucket[slot] = 1 << depth | slot >> (MAX_DEPTH - depth)
    return sorted(bucket.items())


def build_index(docs: DataFrame, bucket_entries: int = 200_000) -> DataFrame:
    """The index of the distinct texts of ``docs`` (doc_id, text): bucket, key,
    text_sha256, keep_id (largest doc_id, null if no copy has one) and group_size."""
    spark = docs.sparkSession
    entries = (docs.select("doc_id", whole_text().alias("text"))
               .groupBy(F.xxhash64("text").alias("key"), "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("key", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"), "keep_id", "group_size"))
    unsorted = scratch_path(spark, "text-entries")
    entries.write.parquet(unsorted)
    entries = spark.read.parquet(unsorted)
    counts = {r.slot: r.n for r in entries.groupBy(_slot(F.col("key")).alias("slot"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    directory = spark.createDataFrame(split_directory(counts, bucket_entries), "slot int, bucket int")
    path = scratch_path(spark, "text-index")
    (entries.join(F.broadcast(directory), _slot(F.col("key")) == directory.slot).drop("slot")
     .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key").write.parquet(path))
    return spark.read.parquet(path)


def find_copies(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row for each
    input row.  Texts are equal when their bytes are; null counts as empty.  The
    largest doc_id stays; of repeated rows with that doc_id, one does.  A null
    doc_id stays only if no copy has another.  Other columns are ignored.
    """
    index = build_index(docs).drop("bucket")
    rows = (docs.select("doc_id", whole_text().alias("text"))
            .select("doc_id", F.xxhash64("text").alias("key"),
                    F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))
            .groupBy("key", "text_sha256", "doc_id").agg(F.count(F.lit(1)).cast("int").alias("repeats")))
    return (rows.join(index, ["key", "text_sha256"])
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("repeats"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, as :func:`find_copies` decides, all columns kept.

    Null and empty texts are copies of each other, so one of them stays.
    """
    sha, kept_id, kept_sha = (free_prefix(docs) + name for name in ("sha", "kept_id", "kept_sha"))
    kept = find_copies(docs).filter("kept").select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(kept_sha))
    keyed = docs.withColumn(sha, F.sha2(F.encode(whole_text(), "UTF-8"), 256))
    return (keyed.join(kept, (F.col(sha) == F.col(kept_sha)) & F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
            .dropDuplicates([sha]).drop(sha))


def find_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of exact copies."""
    return find_copies(documents(spark, data_dir))
