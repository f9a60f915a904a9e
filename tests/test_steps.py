"""Steps from configuration files, row filters and selection rules, on hand-worked reactions."""

from __future__ import annotations

import re

import pytest

from retroforge.operators import curation as C
from retroforge.operators import molecules as M
from retroforge.operators import reactions as R
from retroforge.plans import pipelines as PL
from retroforge.plans.steps import ANNOTATION, STEREO_CHECKS, apply_steps, read_steps
from tests.oracle import assert_same

PROPS = "smiles string, valid boolean, neutral_smiles string, unmapped_radical boolean, potential_stereo boolean, meso boolean"


def reactions(spark, *texts, cls="1.2.3 Name"):
    return spark.createDataFrame([(f"r{i}", t, cls) for i, t in enumerate(texts)], "id string, rsmi string, classification string")


def test_annotation_from_its_configuration(spark):
    props = spark.createDataFrame([("[Xx]", False, None, None, None, None), ("[O-][CH3]", True, "[OH][CH3]", False, None, None),
                                   ("[CH3][CH3]", True, "[CH3][CH3]", True, True, None)], PROPS)
    # The isotope goes, [Xx] is unreadable, the solvent keeps no map number, and the unchanged O leaves the products.
    rows = reactions(spark, "[13CH3:1]Br.[Xx].[O-:7][CH3:8]>[CH3:2].O>[CH3:1][CH3:2].O")
    row = apply_steps(rows, read_steps(ANNOTATION), props).first()
    assert row.rsmi == rows.first().rsmi
    assert row.rsmi_processed == "[CH3:1]Br.[CH3:2]>[OH][CH3].O>[CH3:1][CH3:2]"
    assert (row.isotope, row.bad_molecules, row.bad_molecules2, row.has_unsanitizable_reactants) == ("13C", "[Xx]", None, True)
    assert (row.n_reactants, row.n_reagents, row.n_products, row.product_size, row.widow_atoms) == (2, 2, 1, 2, 0)
    assert (row.n_formed, row.n_broken, row.unmapped_radical, row.potential_stereo, row.meso_product) == (1, 1, True, True, False)
    assert row.reaction_hash == "[CH3].[CH3]Br>>[CH3][CH3]"


def test_annotation_equals_its_operators(spark, sf_tiny):
    props = PL._props(spark, sf_tiny)
    done = PL.annotate_reactions_job(spark, sf_tiny).cache()
    text = done.select("id", done.rsmi_processed.alias("rsmi"))
    for single in (R.atom_statistics(text).drop("element_counts"), R.count_components(text), R.pseudo_reaction_hash(text),
                   M.annotate_molecules(text, props)):
        assert done.select(*single.columns).exceptAll(single).isEmpty()


def test_a_condition_on_a_rewritten_text_does_not_rewrite_it_twice(spark):
    rows = apply_steps(reactions(spark, "[13CH4]>>C", "*>>C"), [
        {"name": "strip_isotopes"}, {"name": "keep_rows", "condition": "rsmi NOT LIKE '%*%'"}])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert [(r.id, r.rsmi) for r in rows.collect()] == [("r0", "[CH4]>>C")]


def test_steps_may_repeat_with_other_columns(spark):
    steps = [{"name": "stereo_presence"}, {"name": "strip_isotopes", "out": "plain"},
             {"name": "stereo_presence", "text": "plain", "names": {"has_stereo": "again", "chiral_reagent": "reagent"}},
             {"name": "keep_rows", "indicators": ["again"]}]
    rows = apply_steps(reactions(spark, "C[13C@H](F)Cl>>C", "C>>C"), steps).collect()
    assert [(r.id, r.plain, r.has_stereo, r.again, r.reagent) for r in rows] == [("r0", "C[C@H](F)Cl>>C", True, True, False)]
    with pytest.raises(ValueError, match="no step named typo"):
        apply_steps(reactions(spark, "C>>C"), [{"name": "typo"}])


def test_stereo_checks(spark):
    inverted = "[CH3:1][C@:2]([F:3])([Cl:4])[Br:5]>[C@]>[CH3:1][C@@:2]([F:3])([Cl:4])[Br:5]"
    created = "[CH3:1][C:2](=[O:3])[F:4]>>[CH3:1][C@H:2]([OH:3])[F:4]"
    props = spark.createDataFrame([("[CH3][C@H]([OH])[F]", True, None, None, True, None)], PROPS)
    rows = reactions(spark, inverted, created, "C>>C").drop("classification")
    expected = {("r0", True, False, False, True, True, False, False), ("r1", True, True, False, False, False, True, False)}
    assert {tuple(r)[:1] + tuple(r)[2:] for r in PL.stereo_checks(rows, props).collect()} == expected
    steps = read_steps(STEREO_CHECKS)
    checks = [s for s in steps if s["name"] in ("stereo_changes", "molecule_flags")]
    swapped = steps[:2] + checks[::-1] + steps[4:]
    columns = ["id", "stereo_changed", "chiral_reagent", "potential_stereo", "meso_product"]
    same = [apply_steps(rows, order, props).select(*columns) for order in (steps, swapped)]
    assert same[0].exceptAll(same[1]).isEmpty() and same[0].count() == 2


def test_stereo_checks_look_up_only_products_with_a_flag(spark):
    props = spark.createDataFrame([("[CH4]", True, None, None, True, None)], PROPS)
    plan = PL.stereo_checks(reactions(spark, "C>>C").drop("classification"), props)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Filter \(field#[0-9]+ = 2\)", plan)
    assert re.search(r"Filter .*potential_stereo#[0-9]+ OR meso#[0-9]+", plan)


def test_product_flags_alone_equal_those_of_all_molecules(spark):
    props = spark.createDataFrame([("C", True, None, True, True, None), ("N", False, None, None, None, True), ("O", True, "O", False, None, None),
                                   ("F", True, None, None, False, False), ("", True, None, None, True, True)], PROPS)
    rows = spark.createDataFrame([("a", "N>C>[CH4:1].O"), ("b", "O>>C.N"), ("c", "C>N>"), ("d", None), ("e", ""), ("f", "C"), (None, "C>>N"),
                                  ("same", "C>>F"), ("same", "C>>N"), ("g", "F>>F.S")], "id string, rsmi string")
    found = M.annotate_molecules(rows, props, only_products=True)
    whole = M.annotate_molecules(rows, props).select(*found.columns)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, whole.collect()))
    assert {r.id for r in found.collect()} == {None, "same", *"abcdefg"}


def test_filter_rows_names_what_failed(spark, tmp_path):
    rows = spark.createDataFrame([(1, True, True, 5), (2, False, None, 5), (3, True, True, None)], "id int, a boolean, b boolean, n int")
    path = str(tmp_path / "dropped")
    kept = C.filter_rows(rows, ["a", "b"], "n > 3", dropped_to=path)
    assert [r.id for r in kept.collect()] == [1] and kept.columns == rows.columns
    assert {r.id: r.failed for r in spark.read.parquet(path).collect()} == {2: ["a", "b"], 3: ["n > 3"]}
    assert C.filter_rows(rows).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filtered_reactions_match_reference_sql(spark, data_root, folder):
    assert_same(PL.filter_rows_job(spark, f"{data_root}/{folder}"), C.FILTER_ROWS_SQL, f"{data_root}/{folder}")


def test_structural_thresholds(spark):
    def reaction(n_reactants, n_unmapped, n_widows):
        inputs = ".".join(f"[CH3:{i}]" for i in range(1, n_reactants + 1))
        return f"{inputs}>>[CH3:1]" + "C" * n_unmapped + "".join(f"[CH2:{i}]" for i in range(50, 50 + n_widows))
    texts = [reaction(5, 3, 5), reaction(6, 0, 0), reaction(1, 4, 0), reaction(1, 0, 6), ">>[CH3:1]", "[CH3:1]>>",
             "[CH3:1]>>[CH3:1].[CH3:1]", "C>>[CH3:1]", "[CH3:1]>>C", "[CH3:1].[Xx]>>[CH3:1]", "[CH3:1]>[Xx]>[CH3:1]"]
    props = spark.createDataFrame([("[Xx]", False, None, None, None, None)], PROPS)
    passed = {r.id: r.passed for r in C.structural_filter(reactions(spark, *texts), props).collect()}
    assert [i for i in range(len(texts)) if passed[f"r{i}"]] == [0, 10]


def test_content_thresholds(spark):
    props = spark.createDataFrame([("[CH2]", True, None, True, None, None)], PROPS)
    change = "[CH3:1]Br.[CH3:2]>>[CH3:1][CH3:2]"

    def chain(n, bond):
        return bond.join(f"[C:{i}]" for i in range(n + 1))
    texts = [change, "[CH3:1]>>[CH3:1]", change + "*", "[CH2]." + change, chain(10, "") + ">>" + chain(10, "="),
             chain(11, "") + ">>" + chain(11, "="), "[CH3:1][CH3:1]>>[CH3:1]", "C>>" + "C1CC1" * 12, "C>>" + "C1CC1" * 13]
    rejected = {r.id: r.rejected for r in C.content_filter(reactions(spark, *texts), props).collect()}
    assert [i for i in range(len(texts)) if not rejected[f"r{i}"]] == [0, 4, 7]
    for cls, banned in (("11.4 Name", True), (" 12.", True), ("1.11.2 Name", False), (None, False)):
        rows = reactions(spark, change, cls=cls)
        assert C.content_filter(rows, props).first().rejected == banned


def test_rule_counts_are_those_of_the_run(spark, sf_tiny):
    rows, props = PL.processed_rows(spark, sf_tiny).cache(), PL._props(spark, sf_tiny)
    counts = {(r.stage, r.rule): r.n_rows for r in PL.curate_reactions(rows, props)["attrition"].collect()}
    first = C.structural_filter(rows, props)
    assert counts[1, "any_rule"] == first.filter("NOT passed").count()
    assert counts[1, "too_many_widow_atoms"] == first.filter("widow_atoms > 5").count()
    survivors = rows.join(first.filter("passed").select("id"), "id", "left_semi").cache()
    assert counts[2, "product_size_band"] == C.quantile_band_filter(survivors).filter("NOT keep").count()
    assert counts[2, "rare_element"] == C.rare_token_filter(survivors).filter("rejected").count()
    assert counts[2, "sibling_product"] == survivors.count() - C.sibling_filter(survivors).count()
    none = PL.curate_reactions(rows.filter("id = ''"), props)
    assert none["corpus"].count() == 0 and {r.n_rows for r in none["attrition"].collect()} == {0}
