"""Template-library operators against their reference SQL, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retroforge.operators import templates as TL
from retroforge.sources.tables import read_delimited, write_delimited
from tests.oracle import assert_same

CASES = [
    (TL.template_reproduction_job, TL.TEMPLATE_REPRODUCTION_SQL),
    (TL.select_templates_job, TL.SELECT_TEMPLATES_SQL),
    (TL.template_quality_filter_job, TL.TEMPLATE_QUALITY_FILTER_SQL),
    (TL.min_support_filter_job, TL.MIN_SUPPORT_FILTER_SQL),
    (TL.error_categories_job, TL.ERROR_CATEGORIES_SQL),
    (TL.occurrence_histogram_job, TL.OCCURRENCE_HISTOGRAM_SQL),
    (TL.extraction_summary_job, TL.EXTRACTION_SUMMARY_SQL),
    (TL.encode_labels_job, TL.ENCODE_LABELS_SQL),
    (TL.template_references_job, TL.TEMPLATE_REFERENCES_SQL),
    (TL.unique_templates_job, TL.UNIQUE_TEMPLATES_SQL),
    (TL.augment_flipped_job, TL.AUGMENT_FLIPPED_SQL),
    (TL.library_summary_job, TL.LIBRARY_SUMMARY_SQL),
    (TL.library_backtest_job, TL.LIBRARY_BACKTEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_catalog_agrees_with_references_and_codes(spark, sf_small):
    cat = TL.template_catalog_job(spark, sf_small)
    refs = TL.template_references_job(spark, sf_small)
    codes = TL.encode_labels_job(spark, sf_small).select("template_hash", "template_code").distinct()
    j = cat.join(refs.withColumnRenamed("template_hash", "_id"), "_id").join(
        codes.withColumnRenamed("template_hash", "_id"), "_id")
    bad = j.filter((F.col("index") != F.col("template_code")) | (cat["count"] != refs["count"])
                   | (F.size(cat["references"]) != cat["count"]))
    assert bad.count() == 0
    assert cat.count() == codes.count()


def test_codes_are_dense(spark, sf_small):
    codes = TL.encode_labels_job(spark, sf_small).select("template_code").distinct()
    n = codes.count()
    assert codes.agg(F.min("template_code"), F.max("template_code")).first() == (0, n - 1)


def test_reshape_columns_renames_all_at_once(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = TL.reshape_columns(df, ["b", "a", "d"], {"a": "b", "b": "a"}, {"d": "x"})
    assert out.columns == ["a", "b", "d"] and tuple(out.first()) == (2, 1, "x")


def test_published_library_is_written_and_read_back(spark, sf_small, tmp_path):
    library = TL.published_library_job(spark, sf_small)
    write_delimited(library, str(tmp_path / "library"))
    back = read_delimited(spark, str(tmp_path / "library"), library.schema)
    kept = TL.select_templates_job(spark, sf_small).filter("library = 'kept'")
    assert back.count() == kept.count() > 0
    assert back.exceptAll(library).count() == 0


def test_backtest_example(spark):
    # A template on 6 rows in 1990, 4 in 1991 and 3 in 1993 is known in 1991 and covered only in 1993.
    years = [1990] * 6 + [1991] * 4 + [1993] * 3 + [0, None]
    raw = spark.createDataFrame([(f"r{i}", y) for i, y in enumerate(years)] * 2, "rxn_id string, year int")
    selected = spark.createDataFrame([(f"r{i}", "t") for i in range(len(years))], "rxn_id string, template_hash string")
    rows = sorted(tuple(r) for r in TL.library_backtest(selected, raw).collect())
    assert rows == [(1990, 6, 0, 0, 0.0), (1991, 4, 4, 0, 0.0), (1993, 3, 3, 3, 100.0)]


def test_cards_take_metadata_from_the_first_row(spark):
    # Copied raw rows count once; "c" has no raw row and comes last; b is loaded first.
    raw = spark.createDataFrame([("a", "2024-01-02", "[CH3:1]>O.O.[Cl:5]>C", "1.1 A"), ("b", "2024-01-01", "[CH3:1]>O>C", " 2.2 B ")] * 2,
                                "rxn_id string, loaded_at string, mapped_rxn string, classification string")
    lib = spark.createDataFrame([("a", "t", "ta"), ("b", "t", "tb"), ("c", "t", "tc"), ("c", "u", "uc")],
                                "rxn_id string, template_hash string, retro_template string")
    rows = {r.template_hash: r for r in TL.template_cards(lib, raw, ["classification", "loaded_at"]).collect()}
    first, second = rows["t"], rows["u"]
    assert (first.retro_template, first.classification, first.loaded_at, first.n_rows) == ("tb", " 2.2 B ", "2024-01-01", 3)
    assert first.reagents == {"O": 2, "[Cl]": 1} and second.reagents == {} and second.classification is None
    assert (first.template_code, second.template_code, first.library_occurence, second.library_occurence) == (0, 1, 4, 0)


def test_ring_library_holds_kept_ring_forming_rows(spark, sf_small):
    kept = TL.select_templates_job(spark, sf_small).filter("library = 'kept'")
    rings = TL.published_library(kept, TL._raw(spark, sf_small)).filter("ring_breaker")
    library = TL.ring_library_job(spark, sf_small)
    assert library.count() == rings.count() > 0
    assert library.select("rxn_id", "support").exceptAll(kept.select("rxn_id", "support")).isEmpty()
