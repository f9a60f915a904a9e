"""Graph operators against a plain-Python reading of the same SMILES text,
over whole test tables (including the odd rows), plus hand-worked cases."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from retroforge.functions import graph as G
from retroforge.operators import graph as GO
from retroforge.sources.imports import reaction_rows
from tests import brute_smiles as B


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def rows(request, spark, data_root):
    df = reaction_rows(spark, f"{data_root}/{request.param}").select("id", "rsmi").cache()
    yield df, {r.id: r.rsmi for r in df.collect()}
    df.unpersist()


def test_bond_table_matches_brute_force(rows):
    df, texts = rows
    got = {(r.id, r.role, r.mol, r.atom_a, r.atom_b, r.bond_order, r.malformed)
           for r in GO.bond_table(df).collect()}
    want = set()
    for rid, rsmi in texts.items():
        for role, field in zip(("reactant", "reagent", "product"), B.fields(rsmi)):
            for i, mol in enumerate(B.molecules(field)):
                _atoms, bonds, bad = B.parse(mol)
                if bad:
                    want.add((rid, role, i, None, None, None, True))
                for a, b, order in bonds:
                    want.add((rid, role, i, a, b, order, False))
    assert got == want


def test_bond_changes_match_brute_force(rows):
    df, texts = rows
    got = {r.id: (r.n_formed, r.n_broken, r.n_changed, r.n_dynamic, r.maps_unique)
           for r in GO.bond_changes(df).collect()}
    assert got == {rid: B.bond_changes(t) for rid, t in texts.items()}


def test_ring_counts_match_brute_force(rows):
    df, texts = rows
    got = {r.id: (r.max_rings, r.ring_change) for r in GO.ring_counts(df).collect()}
    assert got == {rid: B.ring_counts(t) for rid, t in texts.items()}


def test_new_rings_match_brute_force(rows):
    df, texts = rows
    got = {r.id: (r.ring_bond_made, r.ring_made_size) for r in GO.new_rings(df).collect()}
    want = {}
    for rid, t in texts.items():
        size = B.new_ring_size(t)
        want[rid] = (size is not None, size)
    assert got == want


def _one(spark, rsmi):
    return spark.createDataFrame([("r", rsmi)], "id string, rsmi string")


def test_ring_closing_reaction(spark):
    # A five-membered ring is closed between map numbers 1 and 5.
    df = _one(spark, "[CH2:1]([CH2:2][CH2:3][CH2:4][OH:5])Br>>[CH2:1]1[CH2:2][CH2:3][CH2:4][O:5]1")
    row = GO.flag_ring_forming(df).collect()[0]
    assert (row.ring_made_size, row.ring_change, row.ring_breaker) == (5, 1, True)


def test_eight_ring_is_not_a_ring_breaker(spark):
    df = _one(spark, "[CH2:1]([CH2:2][CH2:3][CH2:4][CH2:5][CH2:6][CH2:7][OH:8])Br>>"
                     "[CH2:1]1[CH2:2][CH2:3][CH2:4][CH2:5][CH2:6][CH2:7][O:8]1")
    row = GO.flag_ring_forming(df).collect()[0]
    assert (row.ring_made_size, row.ring_breaker) == (8, False)


def test_atom_table_fields(spark):
    df = _one(spark, "[13CH3:1][N+:2]([O-])=O>>[2H]c1ccccc1")
    atoms = {(r.role, r.mol, r.atom): r for r in GO.atom_table(df).collect()}
    a = atoms[("reactant", 0, 0)]
    assert (a.element, a.hydrogens, a.charge, a.map_no, a.aromatic) == ("C", 3, 0, 1, False)
    assert atoms[("reactant", 0, 1)].charge == 1
    assert atoms[("reactant", 0, 2)].charge == -1
    assert atoms[("reactant", 0, 3)].hydrogens is None
    d = atoms[("product", 0, 0)]
    assert (d.element, d.hydrogens) == ("H", 0)
    assert atoms[("product", 0, 1)].aromatic is True


def test_atom_table_of_odd_atoms(spark):
    # Deliberately misspelt atoms, made up for this test.
    df = spark.createDataFrame([("odd", "[OH:20(].[:1].[[c].[cH+2:7].[C@@@H].[N:3-].[H].[HH12]>>*"), ("none", None)], "id string, rsmi string")
    rows = GO.atom_table(df).filter("role = 'reactant'").orderBy("mol").collect()
    assert [tuple(r)[4:] for r in rows] == [
        ("O", False, 0, 1, None, None), ("", False, 0, 0, None, 1), ("", False, 0, 0, None, None), ("C", True, 2, 1, None, 7),
        ("C", False, 0, 0, "@@", None), ("N", False, 0, 0, None, None), ("H", False, 0, 0, None, None), ("H", False, 0, 12, None, None)]


def test_atom_table_looks_once_for_symbol_and_map_number(spark):
    plan = GO.atom_table(_one(spark, "C>>C"))._jdf.queryExecution().optimizedPlan().toString()
    for pattern in (r"^\[[0-9]*([A-Z][a-z]?|[a-z]|\*)", r":([0-9]+)\]$"):
        assert len(re.findall(rf"tok#[0-9]+, {re.escape(pattern)}", plan)) == 1


def test_malformed_molecule_gives_one_row(spark):
    rows = GO.bond_table(_one(spark, "C(C>>CC")).collect()
    reactant = [r for r in rows if r.role == "reactant"]
    assert len(reactant) == 1 and reactant[0].malformed and reactant[0].atom_a is None


def test_molecule_key_ignores_atom_order_and_maps(spark):
    df = spark.createDataFrame([("a", "[CH3:1][CH2:2][OH:3]>>C"), ("b", "[OH:7][CH2:5][CH3:9]>>C")],
                               "id string, rsmi string")
    keys = {r.smiles: r.mol_key for r in GO.molecule_keys(df).collect()}
    assert keys["[CH3][CH2][OH]"] == keys["[OH][CH2][CH3]"]


def test_fingerprint_is_order_independent(spark):
    df = spark.createDataFrame([("a", "C>>c1ccccc1CO"), ("b", "C>>OCc1ccccc1")], "id string, rsmi string")
    bits = {r.id: r.bits for r in GO.circular_fingerprint(df).collect()}
    assert bits["a"] == bits["b"] and all(0 <= b < 2048 for b in bits["a"])


def test_ring_forming_matches_brute_force(rows):
    df, texts = rows
    got = {r.id: (r.ring_made_size, r.ring_change, r.ring_breaker) for r in GO.flag_ring_forming(df).collect()}
    want = {}
    for rid, t in texts.items():
        r, _g, p = B.fields(t)
        change = (sum(B.ring_pairs(m) for m in B.molecules(p) if not B.parse(m)[2])
                  - sum(B.ring_pairs(m) for m in B.molecules(r) if not B.parse(m)[2]))
        size = B.new_ring_size(t)
        want[rid] = (size, change, size is not None and 3 <= size <= 7 and change >= 1)
    assert got == want


@pytest.mark.parametrize("rsmi, expected", [
    # One centre written in two ways.
    ("[CH3:1][C@:2]([F:3])([Cl:4])[Br:5]>>[F:3][C@@:2]([CH3:1])([Cl:4])[Br:5]", (0, False, False, False)),
    # A true inversion, with the same neighbour order.
    ("[CH3:1][C@:2]([F:3])([Cl:4])[Br:5]>>[CH3:1][C@@:2]([F:3])([Cl:4])[Br:5]", (1, False, False, True)),
    # An implicit hydrogen follows the atom before it, or comes first, which is one swap.
    ("[CH3:1][C@H:2]([F:3])[Cl:4]>>[C@@H:2]([CH3:1])([F:3])[Cl:4]", (0, False, False, False)),
    ("[CH3:1][C@H:2]([F:3])[Cl:4]>>[C@H:2]([CH3:1])([F:3])[Cl:4]", (1, False, False, True)),
    # A ring label stands for the atom that closes the ring.
    ("[CH3:1][C@H:2]1[CH2:3][O:4]1>>[CH3:1][C@@H:2]1[O:4][CH2:3]1", (0, False, False, False)),
    # A leaving group is replaced in its place: kept, then inverted.
    ("[CH3:1][C@H:2]([F:3])Br.[OH2:6]>>[CH3:1][C@H:2]([F:3])[OH:6]", (0, False, False, False)),
    ("[CH3:1][C@H:2]([F:3])Br.[OH2:6]>>[CH3:1][C@@H:2]([F:3])[OH:6]", (1, False, False, False)),
    ("[CH3:1][C:2](=[O:3])[F:4]>>[CH3:1][C@H:2]([OH:3])[F:4]", (1, True, False, False)),
    ("[CH3:1][C@H:2]([OH:3])[F:4]>>[CH3:1][C:2](=[O:3])[F:4]", (1, False, True, False)),
])
def test_stereo_changes_allow_for_neighbour_order(spark, rsmi, expected):
    row = GO.stereo_changes(_one(spark, rsmi)).collect()[0]
    assert tuple(row)[1:] == expected


def test_molecule_keys_tell_ring_systems_apart(spark):
    texts = ["C1CCC2CCCCC2C1", "C1CCCC1C1CCCC1", "C12CCCCC1CCCC2", "F[C@H](Cl)Br", "Cl[C@@H](F)Br", "F[C@@H](Cl)Br"]
    df = spark.createDataFrame([(str(i), f"{t}>>C") for i, t in enumerate(texts)], "id string, rsmi string")
    keys = {r.smiles: r.mol_key for r in GO.molecule_keys(df).collect()}
    fused, apart, fused_again, left, left_again, right = (keys[t] for t in texts)
    assert fused == fused_again != apart
    assert left == left_again != right


def test_centre_templates(spark):
    df = spark.createDataFrame([
        ("same", "[CH3:1][OH:2].[NH2:9]C>>[CH3:1][OH:2]"),
        ("swap", "[CH3:1][CH2:2]Br.[OH2:3]>>[CH3:1][CH2:2][OH:3]"),
        ("again", "[OH2:7].Br[CH2:5][CH3:6]>>[OH:7][CH2:5][CH3:6]"),
        ("ring", "[CH2:1]([CH2:2][CH2:3][CH2:4][OH:5])Br>>[CH2:1]1[CH2:2][CH2:3][CH2:4][O:5]1"),
        ("bad", "C(C>>CC"), ("twice", "[CH3:1][CH3:1]>>[CH3:1]")], "id string, rsmi string")
    rows = {r.id: r for r in GO.centre_templates(df).collect()}
    assert rows["same"].template_error == "no changed bond" and rows["same"].retro_template is None
    assert rows["bad"].template_error == "malformed molecule"
    assert rows["twice"].template_error == "repeated map numbers"
    assert rows["swap"].template_hash == rows["again"].template_hash is not None
    # A new ring is in its template as a whole.
    assert rows["ring"].retro_template.startswith("[CH2],[CH2],[CH2],[CH2],[O]|")


def test_tagged_products_mark_changed_atoms(spark):
    row = GO.tag_disconnections(_one(spark, "[CH3:1][CH2:2]Br.[OH2:3]>>[CH3:1][CH2:2][OH:3]")).collect()[0]
    assert tuple(row)[1:] == ("[CH3][CH2:1][OH:1]", "[CH3][CH2][OH]", "[CH3][CH2]Br.[OH2]", 2)


def test_tagging_does_not_take_products_apart(spark):
    tagged = GO.tag_disconnections(_one(spark, "[CH3:1][CH2:12]Br.[OH2:3]>>[CH3:1][CH2:012][OH:3]"))
    assert "regexp_extract_all" not in tagged._jdf.queryExecution().optimizedPlan().toString()
    row = tagged.first()
    assert (row.tagged_product, row.product, row.n_tagged) == ("[CH3][CH2:1][OH:1]", "[CH3][CH2][OH]", 2)


def test_parts_are_cut_by_length_too():
    texts = pa.array(["C" * (G.CHARACTERS_AT_ONCE // 2 + 1)] * 5 + [None, "C"])
    parts = list(G.cut_by_length(texts))
    assert pa.concat_arrays(parts).equals(texts) and [len(part) for part in parts] == [1, 2, 4]
    assert not list(G.cut_by_length(texts[:0]))


def test_stereo_changes_are_added_without_a_join(spark):
    df = spark.createDataFrame([("a", "[CH3:1][C@H:2]([OH:3])[F:4]>>[CH3:1][C@@H:2]([OH:3])[F:4]", 5)], "id string, rsmi string, n int")
    found = GO.with_stereo_changes(df)
    assert "Join" not in found._jdf.queryExecution().toString()
    row = found.first()
    assert (row.id, row.n, row.stereo_centre_changes, row.stereo_centre_created) == ("a", 5, 1, False)
