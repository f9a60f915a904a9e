"""JSON files that hold one object each: provenance lookups and evaluation reports.

A lookup maps each reaction hash to its source record ids.  A report is an object
of equally long lists, one entry per test case; a report in sections is an object of
such objects.  A file is parsed whole by one task, so a set of files is read in parallel
and a file should hold one import batch or some thousand test cases.  Folder names such
as ``day=2024-01-31`` become columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.functions.ordering import group_rank


#: Size of a lookup file, and the folder level that numbers the files of a batch.
LOOKUP_BYTES, LOOKUP_PART = 64_000_000, "lookup_part"


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True)


def write_lookups(index: DataFrame, path: str, batch: str, key: str = "reaction_hash", values: str = "ids",
                  file_bytes: int = LOOKUP_BYTES) -> None:
    """JSON objects from ``key`` to the list ``values`` for each value of ``batch``.

    A batch of more than ``file_bytes`` is dealt by the hash of its keys to several
    files of about that size, each an object of its own, so that tasks share it.
    Each entry is a line, so a file passes through its task row by row.
    """
    entries = index.select(batch, key, F.regexp_replace(F.to_json(F.create_map(key, values)), r"(?s)^\{(.*)\}$", "$1")
                           .alias("_entry"))
    # One row for each folder that the writer makes.
    sizes = F.broadcast(entries.groupBy(F.col(batch).alias("_batch")).agg(
        F.ceil(F.sum(F.octet_length("_entry")) / file_bytes).alias("_files")))
    dealt = entries.join(sizes, F.col(batch).eqNullSafe(F.col("_batch"))).withColumn(
        LOOKUP_PART, F.pmod(F.xxhash64(key), F.col("_files")))
    order = Window.partitionBy(batch, LOOKUP_PART).orderBy(key)
    start = F.when(F.lag(key).over(order).isNull(), F.lit("{")).otherwise(F.lit(","))
    end = F.when(F.lead(key).over(order).isNull(), F.lit("}")).otherwise(F.lit(""))
    # The sort is there already; naming it keeps the writer from adding its own, which could reorder lines.
    lines = dealt.withColumn("value", F.concat(start, "_entry", end)).sortWithinPartitions(batch, LOOKUP_PART, key)
    lines.select(batch, LOOKUP_PART, "value").write.partitionBy(batch, LOOKUP_PART).text(path)


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """One row per list element: the folder's columns, ``reaction_hash``, 0-based ``position``, ``id``.

    Texts come back character for character.  A file that is no such object is an error.
    """
    files = _whole_files(spark, path).drop(LOOKUP_PART)
    batch = [c for c in files.columns if c != "value"]
    lookup = F.from_json("value", "map<string,array<string>>", {"mode": "FAILFAST"})
    lists = files.select(*batch, F.explode(lookup).alias("reaction_hash", "ids"))
    return lists.select(*batch, "reaction_hash", F.posexplode("ids").alias("position", "id"))


def numbered_lists(rows: DataFrame, order: str, size: int, section: str) -> DataFrame:
    """``(report, section)``: ``size`` rows at a time, by ``order``, as a struct of parallel
    lists named for the other columns."""
    fields = [c for c in rows.columns if c != order]
    ranked = group_rank(rows, [], F.col(order), order, bucket=F.substring(F.col(order).cast("string"), 1, 8),
                        rank_col="_position", size_col="_n")
    entries = ranked.groupBy(F.floor(F.col("_position") / size).cast("int").alias("report")).agg(
        F.array_sort(F.collect_list(F.struct("_position", *[F.col(f"`{c}`") for c in fields]))).alias("_rows"))
    return entries.select("report", F.struct(*[F.col("_rows")[c].alias(c) for c in fields]).alias(section))


def write_reports(rows: DataFrame | Mapping[str, DataFrame], path: str, order: str, size: int = 1000) -> None:
    """Reports of ``size`` entries, numbered from 0, in the order of the unique column ``order``.

    A mapping of section names to rows gives reports in sections.
    """
    if isinstance(rows, DataFrame):
        reports = numbered_lists(rows, order, size, "_lists").select("report", F.to_json("_lists").alias("value"))
    else:
        parts = [numbered_lists(part, order, size, name) for name, part in rows.items()]
        joined = reduce(lambda a, b: a.join(b, "report", "full"), parts)
        reports = joined.select("report", F.to_json(F.struct(*rows)).alias("value"))
    reports.write.partitionBy("report").text(path)


def read_reports(spark: SparkSession, path: str, fields: Mapping[str, str], section: str | None = None) -> DataFrame:
    """One row per report and 0-based ``position``, with each list's entry there.

    ``fields`` maps the names of the lists to their entries' types; columns have ``_``
    for spaces and hyphens.  A report whose lists differ in length is an error; one
    without the asked ``section`` has no rows.
    """
    names = {f: f.replace(" ", "_").replace("-", "_") for f in fields}
    lists = ", ".join(f"`{f}`: array<{t}>" for f, t in fields.items())
    schema = f"struct<{lists}>" if section is None else f"struct<`{section}`: struct<{lists}>>"
    files = _whole_files(spark, path)
    report = F.from_json("value", schema, {"mode": "FAILFAST"})
    folder = [c for c in files.columns if c != "value"]
    found = files.select(*folder, (report if section is None else report[section]).alias("_r")).filter("_r IS NOT NULL")
    columns = found.select(*folder, *[F.col("_r")[f].alias(name) for f, name in names.items()])
    sizes = F.array(*[F.coalesce(F.size(name), F.lit(-1)) for name in names.values()])
    entries = F.when(F.array_min(sizes) == F.array_max(sizes), F.arrays_zip(*names.values())) \
               .otherwise(F.raise_error(F.lit("the lists of a report differ in length")))
    rows = columns.select(*folder, F.posexplode(entries).alias("position", "_e"))
    return rows.select(*folder, "position", *[F.col("_e")[name].alias(name) for name in names.values()])
