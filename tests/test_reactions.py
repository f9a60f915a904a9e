"""Row-level reaction-text operators against their reference SQL, plus
hand-worked reactions for the rules SQL cannot state simply."""

from __future__ import annotations

import pytest

from retroforge.functions import smiles as S
from retroforge.operators import reactions as R
from tests.oracle import assert_same

CASES = [
    (R.split_reaction_job, R.SPLIT_REACTION_SQL),
    (R.remove_atom_mapping_job, R.REMOVE_ATOM_MAPPING_SQL),
    (R.parent_class_job, R.PARENT_CLASS_SQL),
    (R.isotope_info_job, R.ISOTOPE_INFO_SQL),
    (R.count_components_job, R.COUNT_COMPONENTS_SQL),
    (R.pseudo_reaction_hash_job, R.PSEUDO_REACTION_HASH_SQL),
    (R.stereo_presence_job, R.STEREO_PRESENCE_SQL),
    (R.remove_unchanged_products_job, R.REMOVE_UNCHANGED_PRODUCTS_SQL),
    (R.assign_roles_job, R.ASSIGN_ROLES_SQL),
    (R.flip_stereo_marks_job, R.FLIP_STEREO_MARKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def _one(spark, rsmi):
    return spark.createDataFrame([("r1", rsmi)], "id string, rsmi string")


def test_remove_extra_atom_mapping_keeps_only_product_maps(spark):
    df = _one(spark, "[CH3:1][OH:5].[Na+:7]>[Cl:9]>[CH3:1]O")
    row = R.remove_extra_atom_mapping(df).collect()[0]
    assert row.rsmi == "[CH3:1][OH].[Na+]>[Cl]>[CH3:1]O"


def test_atom_statistics_hand_worked(spark):
    df = _one(spark, "[CH3:1][13CH2:2]Cl.CCO>>[CH3:1][CH2:2][OH:3].[2H]C")
    row = R.atom_statistics(df).collect()[0]
    assert row.element_counts == {"C": 2, "Cl": 1}
    assert row.product_size == 4
    assert row.unmapped_atoms == 1
    assert row.widow_atoms == 1


@pytest.mark.parametrize("text,heavy,unmapped", [
    ("[H][H:1].[2H]C[He][Hg:2][nH]", 4, 3), ("ClCBr*", 3, 4), ("C[H]l[", 1, 1), ("[[H]]", 1, 1), ("", 0, 0)])
def test_heavy_atoms_of_odd_texts(spark, text, heavy, unmapped):
    row = spark.createDataFrame([(text,)], "text string").select(S.heavy_atom_count("text"), S.unmapped_heavy_atoms("text")).first()
    assert tuple(row) == (heavy, unmapped)


def test_flip_twice_restores(spark):
    df = spark.createDataFrame([("a", "[C@@H:1][C@H:2]>>[C@H:1]")], "rxn_id string, retro_template string")
    once = R.flip_stereo_marks(df).collect()[0]
    assert once.flipped == "[C@H:1][C@@H:2]>>[C@@H:1]"
    assert once.n_centres == 2
    twice = R.flip_stereo_marks(df.withColumn("retro_template", __import__("pyspark.sql.functions", fromlist=["lit"]).lit(once.flipped))).collect()[0]
    assert twice.flipped == "[C@@H:1][C@H:2]>>[C@H:1]"
