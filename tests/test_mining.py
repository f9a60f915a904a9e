"""Mined routes: a worked example, long chains and depths against reference SQL."""

from __future__ import annotations

import json

import pytest

from retroforge.operators import mining
from tests.oracle import duck_rows


def routes_of(spark, reactions, stock):
    rows = mining.mine_routes(spark.createDataFrame([(r,) for r in reactions], "reaction_hash string"),
                              spark.createDataFrame([(s,) for s in stock], "smiles string"))
    return rows, {r.smiles: tuple(r)[1:] for r in rows.collect()}


def test_worked_example(spark):
    # D needs C twice; X and Y only make each other; >>Z has no reactants.
    rows, found = routes_of(spark, ["A>>C", "B.C.C>>D", "X>>Y", "Y>>X", ">>Z", "B>>C", "D>>A"], ["A", "B"])
    assert found == {"C": (1, "A>>C", 1, ["A"]), "D": (2, "B.C.C>>D", 3, ["A", "B"])}
    tree = json.loads({r.smiles: r.tree_json for r in mining.route_texts(rows).collect()}["D"])
    reaction = tree["children"][0]
    assert reaction["metadata"]["reaction_hash"] == "B.C.C>>D" and not tree["in_stock"]
    assert [c["smiles"] for c in reaction["children"]] == ["B", "C", "C"]
    assert reaction["children"][1]["children"][0]["children"] == [{"type": "mol", "smiles": "A", "in_stock": True}]


def test_long_chain(spark):
    n = 12
    _rows, found = routes_of(spark, [f"m{i}>>m{i + 1}" for i in range(n)], ["m0"])
    assert {k: v[0] for k, v in found.items()} == {f"m{i}": i for i in range(1, n + 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_depths_match_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _columns, expected = duck_rows(mining.MOLECULE_DEPTHS_SQL, d)
    assert sorted((r.smiles, r.depth) for r in mining.mine_routes_job(spark, d).collect()) == sorted(expected)
