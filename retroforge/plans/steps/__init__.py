"""Ordered lists of named steps, read from configuration files and applied to reactions.

A configuration is a YAML list of steps, or named lists of them.  A step is a mapping
with the ``name`` of one of ``ROW_STEPS``, ``JOIN_STEPS`` or ``TABLE_STEPS`` and its parameters.
A step may come twice, and each takes:

* ``text``: the column that it reads, ``rsmi`` if not given;
* ``out``: where a step that rewrites the text puts it, ``text`` if not given;
* ``names``: other names for the columns that it adds.

Row steps are column expressions, so any number in a row is one pass over the
reactions.  Join steps look molecules up and join the result by ``id``.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retroforge.functions import graph as G
from retroforge.functions import smiles as S
from retroforge.operators import curation as C
from retroforge.operators import graph as GO
from retroforge.operators import molecules as M
from retroforge.operators import reactions as R
from retroforge.session import cut_lineage

ANNOTATION = os.path.join(os.path.dirname(__file__), "annotation.yaml")
STEREO_CHECKS = os.path.join(os.path.dirname(__file__), "stereo_checks.yaml")


def rewritten(expression: Callable[[Column], Column]) -> Callable[[Column], dict[str, Column]]:
    """A row step that replaces the text; it is bound once, so steps in a row do not repeat each other's work."""
    return lambda text: {"text": S.let(text, expression)}


def reaction_graph(text: Column) -> Column:
    """Changed bonds and new rings, as one struct, so that the sides are compared once."""
    return S.let(G.reaction_changes(text), lambda c: c.withField(
        "ring_bond_made", c["ring_made_size"].isNotNull()).dropFields("malformed", "centre", "ring"))


def without_unchanged_products(text: Column) -> Column:
    kept = F.concat(S.substring_before_last(text, ">"), F.lit(">"), F.array_join(R.changed_products(text), "."))
    return F.when(text.contains(">"), kept).otherwise(text)


#: Functions of the text (and further parameters) to the columns they add; ``text`` stands for the text itself.
ROW_STEPS: dict[str, Callable[..., dict[str, Column] | Column]] = {
    "strip_isotopes": lambda text: {"isotope": S.first_isotope(text), "text": S.strip_mass_numbers(text)},
    "assign_roles": rewritten(R.assign_roles_expr),
    "remove_extra_atom_mapping": rewritten(R.remove_extra_atom_mapping_expr),
    "remove_atom_mapping": rewritten(S.unmap),
    "remove_unchanged_products": rewritten(without_unchanged_products),
    "reaction_hash": lambda text: {"reaction_hash": S.reaction_hash(text)},
    "count_components": R.component_counts,
    "atom_statistics": R.atom_counts,
    "reaction_graph": reaction_graph,
    "max_rings": lambda text: {"max_rings": GO.ring_count_columns(text)["max_rings"]},
    "stereo_presence": R.stereo_marks,
    "stereo_changes": G.stereo_flags,
    "split_reaction": lambda text: {"reactants": S.join_molecules(S.reactant_field(text)),
                                    "reagents": S.join_molecules(S.reagent_field(text)),
                                    "products": S.join_molecules(S.product_field(text))},
}

#: Functions of ``(id, rsmi)`` and the molecule properties to columns joined by ``id``; ``rsmi`` stands for the text.
JOIN_STEPS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "drop_invalid_molecules": M.drop_invalid_molecules,
    "neutralise_molecules": M.neutralise_molecules,
    "molecule_flags": M.annotate_molecules,
    "sanitizable_sides": M.sanitizable_sides,
}

#: Functions of the whole table and the step's parameters.
TABLE_STEPS: dict[str, Callable[..., DataFrame]] = {
    "keep_rows": C.filter_rows,
    "add_column": lambda df, column, value: df.withColumn(column, F.expr(value)),
    "drop_columns": lambda df, columns: df.drop(*columns),
    "rename_columns": lambda df, names: df.withColumnsRenamed(names),
}


def read_steps(path: str, *sections: str) -> list[dict]:
    """Steps of a configuration file; of a file with named lists, those named, or all of them in order."""
    with open(path, encoding="utf-8") as file:
        found = yaml.safe_load(file)
    if isinstance(found, dict):
        return [step for section in sections or found for step in found[section]]
    return found or []


def apply_steps(df: DataFrame, steps: Sequence[dict], props: DataFrame | None = None) -> DataFrame:
    """``df`` after the steps, in order.  ``props`` are the molecule properties that join steps need."""
    joined = False
    for step in steps:
        params = dict(step)
        name = params.pop("name")
        if name in TABLE_STEPS:
            df = TABLE_STEPS[name](df, **params)
            continue
        text = params.pop("text", "rsmi")
        out, names = params.pop("out", text), params.pop("names", {})
        if name in ROW_STEPS:
            added = ROW_STEPS[name](F.col(text), **params)
            if isinstance(added, Column):  # a struct, whose fields are the columns
                df = df.withColumn("step_result", added)
                fields = df.schema["step_result"].dataType.names
                added = {field: F.col("step_result")[field] for field in fields}
            df = df.withColumns({out if key == "text" else names.get(key, key): value for key, value in added.items()}).drop("step_result")
        elif name in JOIN_STEPS:
            if joined:  # both sides of the join below read the table, so what an earlier join cost is not paid twice
                df = cut_lineage(df)
            found = JOIN_STEPS[name](df.select("id", F.col(text).alias("rsmi")), props, **params)
            found = found.withColumnsRenamed({"rsmi": out} | names)
            df = df.drop(*[c for c in found.columns if c != "id"]).join(found, "id")
            joined = True
        else:
            raise ValueError(f"there is no step named {name}")
    return df
