"""Streaming jobs: batches arriving in several files, with a restart in
between, give the same result as the batch jobs over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from retroforge.operators.curation import relabel_and_dedup
from retroforge.operators.profiles import with_reaction_hash
from retroforge.sources.imports import import_reactions, reaction_rows
from retroforge.sources.tables import read_table
from retroforge.streaming import reactions as ST


def _write_batches(spark, raw, folder, parts):
    """Split the raw table into ``parts`` files by a hash of the id, with
    repeated copies of some rows landing in a later file."""
    bucket = F.pmod(F.xxhash64("rxn_id"), F.lit(parts))
    for i in range(parts):
        batch = raw.filter(bucket == i)
        if i > 0:
            batch = batch.unionByName(raw.filter(bucket == i - 1).limit(20))
        batch.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def _stage(folder, names, target):
    os.makedirs(target, exist_ok=True)
    for name in names:
        src = os.path.join(folder, name)
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(target, f"{name}-{f}"))


def test_jobs_read_tables_stored_as_folders(spark, sf_tiny, tmp_path):
    raw = read_table(spark, sf_tiny, "raw_reactions")
    raw.repartition(3).write.parquet(str(tmp_path / "raw_reactions.parquet"))
    streamed = ST.stream_import_reactions_job(spark, str(tmp_path))
    assert sorted(map(str, streamed.collect())) == sorted(map(str, import_reactions(raw).collect()))
    for job in (ST.stream_source_profile_job, ST.stream_dedup_reactions_job):
        parts, whole = job(spark, str(tmp_path)), job(spark, sf_tiny)
        assert sorted(map(str, parts.collect())) == sorted(map(str, whole.collect()))


def test_import_and_dedup_survive_restart(spark, sf_small, tmp_path):
    raw = read_table(spark, sf_small, "raw_reactions")
    staging, incoming = str(tmp_path / "staging"), str(tmp_path / "incoming")
    _write_batches(spark, raw, staging, 3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dedup_out, dedup_ckpt = str(tmp_path / "dedup"), str(tmp_path / "dedup_ckpt")
    _stage(staging, ["part0", "part1"], incoming)
    ST.start_import(ST.raw_stream(spark, incoming), out, ckpt).awaitTermination()
    ST.start_dedup(ST.raw_stream(spark, incoming), dedup_out, dedup_ckpt).awaitTermination()
    _stage(staging, ["part2"], incoming)
    ST.start_import(ST.raw_stream(spark, incoming), out, ckpt).awaitTermination()
    ST.start_dedup(ST.raw_stream(spark, incoming), dedup_out, dedup_ckpt).awaitTermination()

    streamed = spark.read.parquet(out)
    batch = import_reactions(raw)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0

    got = ST.dedup_from_groups(ST.latest_versions(spark, dedup_out, ["reaction_hash"]))
    want = relabel_and_dedup(with_reaction_hash(reaction_rows(spark, sf_small))).select("reaction_hash", "id", "n_rows")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
