"""End-to-end jobs: the sequence dataset against reference SQL and its set
sizes, and laws of the curated corpus."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from retroforge.operators.profiles import stereo_source_profile_job
from retroforge.plans import pipelines as PL
from retroforge.sources.tables import MOLECULE_PROPS_SCHEMA, RAW_REACTIONS_SCHEMA
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequence_dataset(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    df = PL.build_sequence_dataset_job(spark, d).cache()
    assert_same(df.drop("set"), PL.SEQUENCE_PAIRS_SQL, d)
    n = df.count()
    counts = {r.set: r["count"] for r in df.groupBy("set").count().collect()}
    t = math.floor(0.9 * n)
    assert counts.get("train", 0) == t and counts.get("test", 0) == math.ceil((n - t) / 2)


def test_curated_corpus_is_one_row_per_reaction(spark, sf_small):
    corpus = PL.curate_reactions_job(spark, sf_small)
    assert corpus.count() == corpus.select("reaction_hash").distinct().count()
    assert corpus.filter(F.col("n_rows") < 1).count() == 0


def test_tagging_reads_each_reaction_once(spark, monkeypatch):
    props = spark.createDataFrame([("[CH4]", True, None, False, False, False)],
                                  "smiles string, valid boolean, neutral_smiles string, unmapped_radical boolean, potential_stereo boolean, meso boolean")
    rows = spark.createDataFrame([("a", "[CH3:1]Br.[OH2:2]>>[CH3:1][OH:2]"), ("b", "[CH4:1]>>[CH4:1]")], "id string, rsmi string")
    stored = []
    monkeypatch.setattr(PL, "cut_lineage", lambda df: stored.append(df) or df)
    tagged = PL.build_tagged_datasets(rows, props)
    assert stored[0]._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.id, r.dataset) for r in tagged.collect()) == [("a", "autotag"), ("a", "tagged")]


def test_stereo_profile_reads_each_reaction_once(spark, tmp_path):
    text = "[CH3:1][C@H:2]([OH:3])[F:4]>>[CH3:1][C@@H:2]([OH:3])[F:4]"
    raw = [("a", "one", None, 2001, text, 0.9, None, datetime(2020, 1, 1))]
    spark.createDataFrame(raw, RAW_REACTIONS_SCHEMA).write.parquet(f"{tmp_path}/raw_reactions.parquet")
    spark.createDataFrame([], MOLECULE_PROPS_SCHEMA).write.parquet(f"{tmp_path}/molecule_props.parquet")
    found = stereo_source_profile_job(spark, str(tmp_path))
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()  # flags are stored before the profile reads them twice
    assert {r.n_stereo for r in found.collect()} == {1}
