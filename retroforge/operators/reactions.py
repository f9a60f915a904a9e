"""Row-level annotation of reaction text.

Each operator takes a DataFrame with an ``id`` and a reaction-text column
(``rsmi`` by default) and adds or returns derived columns.  All of them are
native expressions: they fuse into the scan's code-generated stage, need no
shuffle and scale linearly with the corpus.  The ``*_job`` functions run an
operator over the imported reactions of a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.functions import smiles as S
from retroforge.sources.imports import ACCEPTED_ROWS_SQL, reaction_rows
from retroforge.sources.tables import read_table


def split_reaction(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Reactant, reagent and product molecule lists (map numbers kept)."""
    r = F.col(col)
    return df.select("id",
                     S.molecules(S.reactant_field(r)).alias("reactants"),
                     S.molecules(S.reagent_field(r)).alias("reagents"),
                     S.molecules(S.product_field(r)).alias("products"))


def remove_atom_mapping(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Unmapped text, with and without reagents (no canonical rewriting)."""
    r = F.col(col)
    unmapped = S.unmap(r)
    return df.select("id", unmapped.alias("unmapped"),
                     F.concat(S.reactant_field(unmapped), F.lit(">>"), S.product_field(unmapped)).alias("no_reagents"))


def parent_class(df: DataFrame, col: str = "classification") -> DataFrame:
    """Two-level parent class ('1.2.3 Name' gives '1.2')."""
    return df.select("id", S.parent_class(S.clean_class(col)).alias("parent_class"))


def isotope_info(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """First isotope label and the text with mass numbers removed."""
    return df.select("id", S.first_isotope(col).alias("isotope"), S.strip_mass_numbers(col).alias("stripped"))


def assign_roles(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Pool reactants and reagents; molecules sharing a map number with the
    products become reactants, the others reagents, order and repeats kept."""
    return df.select("id", assign_roles_expr(col).alias("rsmi"))


def assign_roles_expr(col) -> F.Column:
    """Reaction text with roles reassigned (see ``assign_roles``)."""
    r = F.col(col) if isinstance(col, str) else col
    pool = F.concat(S.molecules(S.reactant_field(r)), S.molecules(S.reagent_field(r)))
    products = F.array_join(S.molecules(S.product_field(r)), ".")

    def sides(prod_maps):
        def marked(m):
            return F.struct(m.alias("text"), F.coalesce(F.arrays_overlap(S.map_numbers(m), prod_maps), F.lit(False)).alias("shares"))

        def joined(found, shares):
            return F.array_join(F.filter(found, lambda m: m["shares"] == shares)["text"], ".")
        return S.let(F.transform(pool, marked), lambda found: F.concat(
            joined(found, True), F.lit(">"), joined(found, False), F.lit(">")))

    return F.concat(S.let(S.map_numbers(S.product_field(r)), sides), products)


def remove_extra_atom_mapping(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Delete map numbers before the last '>' that the product does not carry."""
    return df.select("id", remove_extra_atom_mapping_expr(col).alias("rsmi"))


def remove_extra_atom_mapping_expr(col) -> F.Column:
    """Reaction text without input map numbers missing from the product.

    One pattern of the missing numbers removes them all, so large molecules are not taken apart.
    """
    r = F.col(col) if isinstance(col, str) else col
    head = S.substring_before_last(r, ">")
    missing = F.array_except(S.map_numbers(head), S.map_numbers(S.product_field(r)))
    return S.let(missing, lambda numbers: F.when(F.size(numbers) > 0, F.concat(
        F.regexp_replace(head, S.mapped_atoms(F.array_join(numbers, "|")), F.lit("$1]")), F.lit(">"), S.product_field(r))).otherwise(r))


def changed_products(r) -> F.Column:
    """Product molecules whose unmapped text is not that of an input molecule."""
    inputs = S.unmap_all(F.concat(S.molecules(S.reactant_field(r)), S.molecules(S.reagent_field(r))))
    return S.let(inputs, lambda known: F.filter(
        S.molecules(S.product_field(r)), lambda p: ~F.array_contains(known, S.unmap(p))))


def remove_unchanged_products(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Drop products whose unmapped text equals an unmapped input molecule."""
    kept = changed_products(F.col(col))
    return df.select("id", kept.alias("products_kept"),
                     (F.size(S.molecules(S.product_field(col))) - F.size(kept)).alias("n_removed"))


def component_counts(r) -> dict:
    """Molecule counts per role and mapped counts (column expressions)."""
    r = F.col(r) if isinstance(r, str) else r
    reactants = S.molecules(S.reactant_field(r))
    products = S.molecules(S.product_field(r))
    return {
        "n_reactants": F.size(reactants),
        "n_mapped_reactants": F.size(F.filter(reactants, S.is_mapped)),
        "n_reagents": F.size(S.molecules(S.reagent_field(r))),
        "n_products": F.size(products),
        "n_mapped_products": F.size(F.filter(products, S.is_mapped)),
    }


def count_components(df: DataFrame, col: str = "rsmi") -> DataFrame:
    counts = component_counts(col)
    return df.select("id", *[v.alias(k) for k, v in counts.items()])


def pseudo_reaction_hash(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Order- and map-independent reaction identity, reagents ignored."""
    return df.select("id", S.reaction_hash(col).alias("reaction_hash"))


def element_counts(field) -> F.Column:
    """Atoms per element over the mapped molecules of a field, as a map."""
    mapped = F.filter(S.molecules(field), S.is_mapped)
    return S.let(F.flatten(F.transform(mapped, lambda m: S.elements(m, with_wildcard=False))),
                 lambda els: F.map_from_entries(F.transform(
                     F.array_distinct(els), lambda e: F.struct(e, F.size(F.filter(els, lambda x: x == e))))))


def widow_atoms(r) -> F.Column:
    """Product map numbers missing from the reactant map numbers."""
    numbers = S.map_numbers(S.product_field(r))
    # Few numbers are missing, so looking each one up among those stays cheap for large molecules.
    return S.let(F.array_except(numbers, S.map_numbers(S.reactant_field(r))),
                 lambda missing: F.size(F.filter(numbers, lambda m: F.array_contains(missing, m))))


def atom_statistics(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Element counts of mapped reactants, product size, unmapped and widow product atoms."""
    return df.select("id", *[v.alias(k) for k, v in atom_counts(F.col(col)).items()])


def atom_counts(r: F.Column) -> dict:
    """The columns of ``atom_statistics`` (column expressions)."""
    product = S.product_field(r)
    unmapped = S.unmapped_heavy_atoms(product, with_wildcard=False)
    return {"element_counts": element_counts(S.reactant_field(r)), "product_size": S.heavy_atom_count(product),
            "unmapped_atoms": unmapped, "widow_atoms": widow_atoms(r)}


def stereo_presence(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Any chirality mark, and any chiral reagent molecule."""
    return df.select("id", *[v.alias(k) for k, v in stereo_marks(F.col(col)).items()])


def stereo_marks(r: F.Column) -> dict:
    """The columns of ``stereo_presence`` (column expressions)."""
    return {"has_stereo": r.contains("@"),
            "chiral_reagent": F.exists(S.molecules(S.reagent_field(r)), lambda m: m.contains("@"))}


def flip_stereo_marks(templates: DataFrame, col: str = "retro_template") -> DataFrame:
    """Product-side stereocentre count and mirror-image template."""
    t = F.col(col)
    return templates.filter(t.isNotNull()).select(
        "rxn_id", S.stereo_centres(t).cast("int").alias("n_centres"), S.flip_stereo(t).alias("flipped"))


# ---- jobs over a table folder ------------------------------------------------

def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reaction_rows(spark, data_dir)


def split_reaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_reaction(_rows(spark, data_dir))


def remove_atom_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_atom_mapping(_rows(spark, data_dir))


def parent_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parent_class(_rows(spark, data_dir))


def isotope_info_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return isotope_info(_rows(spark, data_dir))


def assign_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_roles(_rows(spark, data_dir))


def remove_extra_atom_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_extra_atom_mapping(_rows(spark, data_dir))


def remove_unchanged_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_unchanged_products(_rows(spark, data_dir))


def count_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_components(_rows(spark, data_dir))


def pseudo_reaction_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pseudo_reaction_hash(_rows(spark, data_dir))


def atom_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return atom_statistics(_rows(spark, data_dir))


def stereo_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stereo_presence(_rows(spark, data_dir))


def flip_stereo_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flip_stereo_marks(read_table(spark, data_dir, "template_runs"))


# ---- reference SQL (DuckDB) ---------------------------------------------------

_MOLS = "list_filter(string_split({f}, '.'), lambda x: x <> '')"
_REACT = "split_part(rsmi, '>', 1)"
_PROD = "regexp_extract(rsmi, '[^>]*$')"
_REAG = "CASE WHEN length(rsmi) - length(replace(rsmi, '>', '')) >= 2 THEN regexp_extract(rsmi, '^[^>]*>(.*)>[^>]*$', 1) ELSE '' END"

SPLIT_REACTION_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id, {_MOLS.format(f=_REACT)} AS reactants, {_MOLS.format(f=_REAG)} AS reagents,
       {_MOLS.format(f=_PROD)} AS products
FROM rx
"""

REMOVE_ATOM_MAPPING_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id, regexp_replace(rsmi, ':[0-9]+\\]', ']', 'g') AS unmapped,
       split_part(regexp_replace(rsmi, ':[0-9]+\\]', ']', 'g'), '>', 1) || '>>'
       || regexp_extract(regexp_replace(rsmi, ':[0-9]+\\]', ']', 'g'), '[^>]*$') AS no_reagents
FROM rx
"""

PARENT_CLASS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id, array_to_string(string_split(split_part(classification, ' ', 1), '.')[1:2], '.') AS parent_class
FROM rx
"""

ISOTOPE_INFO_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id, nullif(regexp_extract(rsmi, '\\[([0-9]+[A-Z][a-z]?)', 1), '') AS isotope,
       regexp_replace(rsmi, '\\[[0-9]+', '[', 'g') AS stripped
FROM rx
"""

COUNT_COMPONENTS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id,
  len({_MOLS.format(f=_REACT)}) AS n_reactants,
  len(list_filter({_MOLS.format(f=_REACT)}, lambda m: regexp_matches(m, ':[0-9]+\\]'))) AS n_mapped_reactants,
  len({_MOLS.format(f=_REAG)}) AS n_reagents,
  len({_MOLS.format(f=_PROD)}) AS n_products,
  len(list_filter({_MOLS.format(f=_PROD)}, lambda m: regexp_matches(m, ':[0-9]+\\]'))) AS n_mapped_products
FROM rx
"""

PSEUDO_REACTION_HASH_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id, reaction_hash FROM rx
"""

STEREO_PRESENCE_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id, contains(rsmi, '@') AS has_stereo,
       len(list_filter({_MOLS.format(f=_REAG)}, lambda m: contains(m, '@'))) > 0 AS chiral_reagent
FROM rx
"""

REMOVE_UNCHANGED_PRODUCTS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT id,
  list_filter({_MOLS.format(f=_PROD)}, lambda p: NOT list_contains(
      list_transform(list_concat({_MOLS.format(f=_REACT)}, {_MOLS.format(f=_REAG)}),
                     lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g')),
      regexp_replace(p, ':[0-9]+\\]', ']', 'g'))) AS products_kept,
  len({_MOLS.format(f=_PROD)}) - len(list_filter({_MOLS.format(f=_PROD)}, lambda p: NOT list_contains(
      list_transform(list_concat({_MOLS.format(f=_REACT)}, {_MOLS.format(f=_REAG)}),
                     lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g')),
      regexp_replace(p, ':[0-9]+\\]', ']', 'g')))) AS n_removed
FROM rx
"""

ASSIGN_ROLES_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
pm AS (
  SELECT id, rsmi, list_concat({_MOLS.format(f=_REACT)}, {_MOLS.format(f=_REAG)}) AS pool,
         {_MOLS.format(f=_PROD)} AS products,
         regexp_extract_all({_PROD}, ':([0-9]+)\\]', 1) AS prod_maps
  FROM rx
)
SELECT id,
  array_to_string(list_filter(pool, lambda m: len(list_intersect(regexp_extract_all(m, ':([0-9]+)\\]', 1), prod_maps)) > 0), '.')
  || '>' ||
  array_to_string(list_filter(pool, lambda m: len(list_intersect(regexp_extract_all(m, ':([0-9]+)\\]', 1), prod_maps)) = 0), '.')
  || '>' || array_to_string(products, '.') AS rsmi
FROM pm
"""

FLIP_STEREO_MARKS_SQL = """
SELECT rxn_id,
  CAST(len(regexp_extract_all(split_part(retro_template, '>>', 1), '[^@]@{1,2}[^@]')) AS INTEGER) AS n_centres,
  replace(replace(replace(retro_template, '@@', chr(1)), '@', '@@'), chr(1), '@') AS flipped
FROM template_runs WHERE retro_template IS NOT NULL
"""
