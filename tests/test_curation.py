"""Profiles, curation filters and molecule lookups against their reference SQL."""

from __future__ import annotations

import pytest

from retroforge.operators import curation as C
from retroforge.operators import molecules as M
from retroforge.operators import profiles as P
from tests.oracle import assert_same

CASES = [
    (P.source_profile_job, P.SOURCE_PROFILE_SQL),
    (P.corpus_summary_job, P.CORPUS_SUMMARY_SQL),
    (P.value_counts_job, P.VALUE_COUNTS_SQL),
    (P.token_likelihoods_job, P.TOKEN_LIKELIHOODS_SQL),
    (C.quantile_band_filter_job, C.QUANTILE_BAND_FILTER_SQL),
    (C.sibling_filter_job, C.SIBLING_FILTER_SQL),
    (C.relabel_and_dedup_job, C.RELABEL_AND_DEDUP_SQL),
    (C.provenance_index_job, C.PROVENANCE_INDEX_SQL),
    (C.rare_token_filter_job, C.RARE_TOKEN_FILTER_SQL),
    (M.bad_molecule_summary_job, M.BAD_MOLECULE_SUMMARY_SQL),
    (M.annotate_molecules_job, M.ANNOTATE_MOLECULES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_quantile_band_example(spark):
    # Sizes 1, 5, 9, 20, 40 give lo 1.48 and hi 37.6.
    texts = ["C>>" + "C" * n for n in (1, 5, 9, 20, 40)]
    df = spark.createDataFrame([(f"r{i}", t) for i, t in enumerate(texts)], "id string, rsmi string")
    rows = sorted(C.quantile_band_filter(df).collect(), key=lambda r: r.product_size)
    assert abs(rows[0].lo - 1.48) < 1e-9 and abs(rows[0].hi - 37.6) < 1e-9
    assert [r.keep for r in rows] == [False, True, True, True, False]


def test_sibling_example(spark):
    df = spark.createDataFrame([("d1_s_P1", "s", "d1"), ("d1_s_P3", "s", "d1"), ("d2_s_P12", "s", "d2"),
                                ("x_s_P9", "s", None)], "id string, source string, document_id string")
    assert sorted(r.id for r in C.sibling_filter(df).collect()) == ["d2_s_P12", "x_s_P9"]


def test_majority_class_tie_goes_to_first_seen(spark):
    import datetime as dt
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    df = spark.createDataFrame([("a", "h", "b", t[0]), ("b", "h", "a", t[1]), ("c", "h", "a", t[2]),
                                ("d", "h", "b", t[3])],
                               "id string, reaction_hash string, classification string, loaded_at timestamp")
    row = C.relabel_and_dedup(df).collect()[0]
    assert (row.id, row.classification, row.n_rows) == ("a", "b", 4)


def test_drop_invalid_molecules(spark):
    props = spark.createDataFrame([("[OH]", False), ("C", True)], "smiles string, valid boolean")
    df = spark.createDataFrame([("r", "[CH3:1]Cl.[OH:2].[OH:3]>C.[OH]>[CH3:1][OH:2]")], "id string, rsmi string")
    row = M.drop_invalid_molecules(df, props).collect()[0]
    assert row.rsmi == "[CH3:1]Cl>C>[CH3:1][OH:2]"
    assert row.bad_molecules == "[OH],[OH],[OH]"
    assert row.lost_reactant is True


def test_enrich_rows_runs_once_per_value_and_reports_errors(spark):
    df = spark.createDataFrame([("a", "CCO"), ("b", "CCO"), ("c", "C(C")], "id string, smiles string")
    out = {r.id: r for r in M.enrich_rows(df, "smiles", M.molecular_formula, M.FORMULA_SCHEMA).collect()}
    assert out["a"].formula == "C2O" and out["b"].n_atoms == 3
    assert out["c"].formula is None and "unbalanced" in out["c"].enrich_error


def test_neutral_forms_keep_map_numbers(spark):
    props = spark.createDataFrame([("[CH3]C([O-])=O", "[CH3]C([OH])=O"), ("C", "C"), ("[NH3+]", "[NH2]C")],
                                  "smiles string, neutral_smiles string")
    df = spark.createDataFrame([("a", "C.[CH3:1]C([O-:2])=O>>[CH3:1][OH:2]"), ("b", "C>[NH3+:4]>C"), ("c", None)],
                               "id string, rsmi string")
    # The second molecule's neutral form has another number of atoms, so it stays as written.
    assert {r.id: r.rsmi for r in M.neutralise_molecules(df, props).collect()} == {
        "a": "C.[CH3:1]C([OH:2])=O>>[CH3:1][OH:2]", "b": "C>[NH3+:4]>C", "c": None}


def test_reaction_that_lost_a_reactant_fails_stage_one(spark):
    props = spark.createDataFrame([("C", True)], "smiles string, valid boolean")
    df = spark.createDataFrame([("a", "[CH3:1]Cl>>[CH4:1]", True), ("b", "[CH3:1]Cl>>[CH4:1]", False)],
                               "id string, rsmi string, has_unsanitizable_reactants boolean")
    assert {r.id: r.passed for r in C.structural_filter(df, props).collect()} == {"a": False, "b": True}
