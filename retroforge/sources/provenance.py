"""A provenance index that grows batch by batch.

The index lists the records of each reaction.  Reactions are dealt over ranges by the hash
of their identity.  A new batch writes a new version of the ranges that it touches and
leaves the others alone; reading takes the latest version of each range::

    <path>/version=0/range=17/...
    <path>/version=1/range=17/...   only ranges with reactions of the second batch

Older versions stay, so readers of the index are never disturbed; they can be removed when
no job reads them any more.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGES = 256


def latest_versions(spark: SparkSession, path: str) -> dict[int, int]:
    """The latest version of each range; none if there is no index yet."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return {}
    latest: dict[int, int] = {}
    for version, number in {tuple(map(int, re.search(r"/version=(\d+)/range=(\d+)/", f).groups())) for f in files}:
        latest[number] = max(version, latest.get(number, 0))
    return latest


def read_ranges(spark: SparkSession, path: str, latest: dict[int, int]) -> DataFrame:
    """``reaction_hash, records, range``; only the files of the given ranges and versions are read."""
    by_version: dict[int, list[int]] = {}
    for number, version in latest.items():
        by_version.setdefault(version, []).append(number)
    wanted = [(F.col("version") == version) & F.col("range").isin(numbers) for version, numbers in by_version.items()]
    return spark.read.parquet(path).filter(reduce(or_, wanted)).drop("version")


def add_batch(rows: DataFrame, path: str, ranges: int = RANGES) -> None:
    """Add the records of ``rows`` (``reaction_hash, loaded_at, id``) to the index at ``path``, or start one.

    A record that the index has already is not added again.
    """
    spark = rows.sparkSession
    number = F.pmod(F.xxhash64("reaction_hash"), F.lit(ranges)).cast("int")
    new = rows.select("reaction_hash", F.struct("loaded_at", "id").alias("record"), number.alias("range"))
    touched = {r["range"] for r in new.select("range").distinct().collect()}  # at most ``ranges``
    latest = latest_versions(spark, path)
    held = {number: version for number, version in latest.items() if number in touched}
    if held:
        old = read_ranges(spark, path, held)
        new = new.unionByName(old.select("reaction_hash", F.explode("records").alias("record"), "range"))
    merged = new.groupBy("range", "reaction_hash").agg(F.array_sort(F.collect_set("record")).alias("records"))
    version = max(latest.values(), default=-1) + 1
    merged.write.partitionBy("range").parquet(os.path.join(path, f"version={version}"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``reaction_hash``, its record ids in load order, and how many there are."""
    found = read_ranges(spark, path, latest_versions(spark, path))
    return found.select("reaction_hash", F.transform("records", lambda r: r["id"]).alias("ids"), F.size("records").alias("n_ids"))
