"""Structured Streaming jobs over raw reaction batch files as they arrive.

* ``stream_import_reactions``: accepted rows de-duplicated by record id in
  streaming state and appended to a Parquet table by the exactly-once file
  sink.  A restart resumes from the checkpoint, so rows are neither lost nor
  repeated.
* ``stream_source_profile`` and ``stream_dedup_reactions``: streaming
  aggregations (after the same record-id de-duplication) in update mode.
  Each micro-batch's changed groups are written by ``foreachBatch`` into a
  folder named after the batch id, overwriting it on replay, so the table is
  idempotent under restarts; readers take the latest version of each group.

No watermark is set: every late row is applied, and the de-duplication state
keeps one key per record id (state is partitioned across executors and kept
in the checkpoint).  The jobs read Parquet batch files, be the table one file
or a folder of part files; the file source lists new files on every trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.functions import smiles as S
from retroforge.session import scratch_path
from retroforge.sources.imports import confidence_ok, to_imported
from retroforge.sources.tables import RAW_REACTIONS_SCHEMA


def raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw reaction batch files of ``folder`` (or of all folders and files that it
    matches as a pattern) read as a stream with the declared schema."""
    reader = spark.readStream.schema(RAW_REACTIONS_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def accepted_stream(stream: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """Accepted rows, the first copy of each record id only (state kept per id)."""
    return (stream.filter(F.col("mapped_rxn").isNotNull() & confidence_ok("confidence", cutoff))
            .dropDuplicates(["rxn_id"]))


def start_import(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append imported rows to ``out``; progress is kept in ``checkpoint``."""
    q = (to_imported(accepted_stream(stream)).writeStream.format("parquet")
         .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))
    return q.trigger(availableNow=True).start() if available_now else q.start()


def _batch_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
    return write


def start_source_groups(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Maintain per ``(source, reaction_hash)`` counts, unrecognized counts and year range."""
    rows = accepted_stream(stream).select(
        S.clean_source("source").alias("source"), S.reaction_hash("mapped_rxn").alias("reaction_hash"),
        S.clean_class("classification").alias("classification"), "year")
    year_ok = F.col("year").between(1, 9999)
    groups = rows.groupBy("source", "reaction_hash").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("classification").startswith("0.0 ")).alias("n_unrecognized"),
        F.min(F.when(year_ok, F.col("year"))).alias("first_year"),
        F.max(F.when(year_ok, F.col("year"))).alias("last_year"))
    q = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_batch_writer(out)))
    return q.trigger(availableNow=True).start() if available_now else q.start()


def start_dedup(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Maintain, per reaction hash, the record with the smallest ``(loaded_at, rxn_id)`` and the row count."""
    rows = accepted_stream(stream).select(S.reaction_hash("mapped_rxn").alias("reaction_hash"),
                                          "loaded_at", "rxn_id")
    groups = rows.groupBy("reaction_hash").agg(F.min(F.struct("loaded_at", "rxn_id")).alias("first"),
                                               F.count(F.lit(1)).alias("n_rows"))
    q = (groups.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(_batch_writer(out)))
    return q.trigger(availableNow=True).start() if available_now else q.start()


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Latest version of every group in a batch-versioned table."""
    df = spark.read.parquet(out)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "batch_id")


def source_profile_from_groups(groups: DataFrame) -> DataFrame:
    return groups.groupBy("source").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.sum("n_unrecognized").alias("n_unrecognized"),
        F.min("first_year").cast("int").alias("first_year"), F.max("last_year").cast("int").alias("last_year"))


def dedup_from_groups(groups: DataFrame) -> DataFrame:
    return groups.select("reaction_hash", F.col("first.rxn_id").alias("id"), "n_rows")


# ---- jobs: run each stream over the folder's raw batch files to completion ------

def _run(spark: SparkSession, data_dir: str, name: str, starter):
    base = scratch_path(spark, name)
    query = starter(raw_stream(spark, os.path.join(data_dir, "raw_reactions*.parquet")),
                    os.path.join(base, "out"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return os.path.join(base, "out")


def stream_import_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_run(spark, data_dir, "stream-import", start_import))


def stream_source_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream-profile", start_source_groups)
    return source_profile_from_groups(latest_versions(spark, out, ["source", "reaction_hash"]))


def stream_dedup_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run(spark, data_dir, "stream-dedup", start_dedup)
    return dedup_from_groups(latest_versions(spark, out, ["reaction_hash"]))
