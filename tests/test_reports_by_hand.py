"""Small reports on hand-worked rows, and estimates against exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from retroforge.operators import curation as C
from retroforge.operators import graph as GO
from retroforge.operators import profiles as P
from retroforge.plans import pipelines as PL
from retroforge.sources.imports import reaction_rows

FLAGS = ("id string, has_stereo boolean, stereo_centre_changes int, meso_product boolean, stereo_centre_created boolean, "
         "stereo_centre_removed boolean, potential_stereo boolean, stereo_centre_outside boolean, chiral_reagent boolean")


def test_stereo_buckets(spark):
    rows = [("keeps", True, 1, False, False, False, True, True, True), ("reagent", True, 1, False, True, False, False, False, True),
            ("substrate", True, 1, False, True, False, False, True, False), ("both", True, 1, False, True, False, False, True, True),
            ("potential", True, 1, False, True, False, True, True, False), ("removes", True, 1, False, False, True, False, False, False),
            ("meso", True, 1, True, False, False, False, False, False), ("same", True, 0, False, False, False, False, False, False)]
    bucketed = PL.assign_stereo_bucket(spark.createDataFrame(rows, FLAGS))
    assert {r.id: r.stereo_bucket for r in bucketed.collect()} == {
        "keeps": "stereospecific", "reagent": "reagent controlled", "substrate": "substrate controlled"}
    two = bucketed.filter("id != 'reagent'").withColumn("template_hash", F.when(F.col("id") == "keeps", "t"))
    assert {tuple(r) for r in PL.bucket_profile(two).collect()} == {
        ("stereospecific", 1, 50.0, 1), ("substrate controlled", 1, 50.0, 0), ("reagent controlled", 0, 0.0, 0)}
    assert {r.pct for r in PL.bucket_profile(two.filter("id = ''")).collect()} == {0.0}


def test_ring_sizes(spark):
    flags = spark.createDataFrame([(5, True), (5, True), (6, True), (8, False), (None, False)], "ring_made_size int, ring_breaker boolean")
    rows = sorted(tuple(r) for r in C.ring_size_profile(flags).collect())
    assert [(size, n) for size, n, *_ in rows] == [(3, 0), (4, 0), (5, 2), (6, 1), (7, 0)]
    assert round(rows[2][2], 3) == 66.667 and {r[3:] for r in rows} == {(3, 60.0)}


def test_estimates_are_near_the_exact_values(spark, sf_small):
    rows = reaction_rows(spark, sf_small).cache()
    exact = {r.source: r.n for r in P.with_reaction_hash(rows).groupBy("source").agg(F.count_distinct("reaction_hash").alias("n")).collect()}
    estimates = P.approx_distinct_reactions_job(spark, sf_small).collect()
    assert len(estimates) == len(exact)
    assert all(abs(r.est_distinct - exact[r.source]) <= 0.05 * exact[r.source] for r in estimates)
    sizes = sorted(r.product_size for r in C.approx_size_band(rows).collect())
    band = C.approx_size_band(rows).first()
    for value, share in ((band.lo, 0.03), (band.hi, 0.97)):
        assert sizes[int(max(0, share - 0.01) * len(sizes))] <= value <= sizes[int(min(1, share + 0.01) * (len(sizes) - 1))]


def test_stereo_library_rows_come_from_the_library(spark, sf_small):
    library = PL.build_stereo_library_job(spark, sf_small).cache()
    assert {r.stereo_bucket for r in library.select("stereo_bucket").distinct().collect()} <= set(PL.STEREO_BUCKETS)
    support = library.groupBy("template_hash").agg(F.count("*").alias("n"), F.max("support").alias("s"), F.max("library").alias("l"))
    assert support.filter("n != s OR (l = 'kept') != (n >= 10)").isEmpty()
    assert library.filter("flipped_stereo AND stereo_bucket != 'reagent controlled'").isEmpty()


def test_tagged_datasets_pair_up(spark, sf_tiny):
    pairs = PL.build_tagged_datasets_job(spark, sf_tiny).cache()
    tagged, autotag = (pairs.filter(F.col("dataset") == name) for name in ("tagged", "autotag"))
    both = tagged.join(autotag.select("id", autotag.products.alias("same"), autotag.reactants.alias("plain")), "id")
    assert both.count() == tagged.count() == autotag.count() > 0
    untagged = F.regexp_replace("products", r":1\]", "]")
    assert both.filter((F.col("products") != F.col("same")) | (untagged != F.col("plain"))).isEmpty()


def test_ring_sizes_are_counted_in_one_reading(spark):
    flags = GO.flag_ring_forming(spark.createDataFrame([("a", "[CH3:1][CH3:2]>>[CH3:1][CH3:2]")], "id string, rsmi string"))
    plan = C.ring_size_profile(flags)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
