"""Molecule-level lookups rolled up to reactions.

A reaction's molecules are exploded into an occurrence table
``(id, field, pos, smiles, mapped)`` and joined to a property table keyed by
unmapped molecule text.  The join is a shuffle on the molecule text; common
molecules (solvents, bases) make it skewed, which adaptive execution splits
at run time.  Results are regrouped by reaction id with order-preserving
aggregates (positions carried in structs and sorted), never by relying on
row order after a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retroforge.functions import smiles as S
from retroforge.sources.imports import ACCEPTED_ROWS_SQL, reaction_rows
from retroforge.sources.tables import read_table

FIELD_NAMES = ("reactant", "reagent", "product")


def molecule_occurrences(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """One row per molecule of every reaction.

    ``field`` is 0 for reactants, 1 for reagents and 2 for products; ``pos``
    is the molecule's position within its field; ``smiles`` is the unmapped
    text used as the lookup key and ``mapped`` the text as written.  Reactions
    without molecules keep one row with null ``smiles``.
    """
    r = F.col(col)
    fields = F.array(S.molecules(S.reactant_field(r)), S.molecules(S.reagent_field(r)),
                     S.molecules(S.product_field(r)))
    per_field = df.select("id", F.posexplode(fields).alias("field", "mols"))
    occ = per_field.select("id", "field", F.posexplode_outer("mols").alias("pos", "mapped"))
    return occ.select("id", F.col("field").cast("int"), F.col("pos").cast("int"),
                      S.unmap("mapped").alias("smiles"), "mapped")


def annotate_molecules(df: DataFrame, props: DataFrame, col: str = "rsmi", only_products: bool = False) -> DataFrame:
    """Roll molecule properties up to each reaction.

    ``all_known``: every molecule is in the property table;
    ``reactants_valid``: no known reactant is invalid; ``unmapped_radical``:
    some known molecule has an unmapped radical; ``potential_stereo`` and
    ``meso_product``: some known product has the flag (null flags are false);
    ``neutral_reactants``: reactants replaced by their neutral form when known.
    With ``only_products``, just the two product flags are given, and no other molecule is looked up.
    """
    occ = molecule_occurrences(df, col)
    if only_products:  # every reaction keeps a row, if only with a null molecule
        occ, props = occ.filter("field = 2"), props.filter("potential_stereo OR meso")
    p = props.select("smiles", F.lit(True).alias("_known"), "valid", "neutral_smiles",
                     "unmapped_radical", "potential_stereo", "meso")
    j = occ.join(p, on="smiles", how="left")
    is_mol = F.col("smiles").isNotNull()
    known = F.coalesce(F.col("_known"), F.lit(False))
    reactant = F.col("field") == 0
    product = F.col("field") == 2
    neutral = F.when(reactant & is_mol, F.struct("pos", F.coalesce("neutral_smiles", "smiles").alias("s")))
    agg = j.groupBy("id").agg(
        F.coalesce(F.bool_and(F.when(is_mol, known)), F.lit(True)).alias("all_known"),
        F.coalesce(F.bool_and(F.when(reactant & is_mol & known, F.col("valid"))), F.lit(True)).alias("reactants_valid"),
        F.coalesce(F.bool_or(F.coalesce("unmapped_radical", F.lit(False))), F.lit(False)).alias("unmapped_radical"),
        F.coalesce(F.bool_or(product & F.coalesce("potential_stereo", F.lit(False))), F.lit(False)).alias("potential_stereo"),
        F.coalesce(F.bool_or(product & F.coalesce("meso", F.lit(False))), F.lit(False)).alias("meso_product"),
        F.array_sort(F.collect_list(neutral)).alias("_n"))
    if only_products:
        return agg.select("id", "potential_stereo", "meso_product")
    return agg.select("id", "all_known", "reactants_valid", "unmapped_radical", "potential_stereo", "meso_product",
                      F.array_join(F.transform("_n", lambda x: x["s"]), ".").alias("neutral_reactants"))


def sanitizable_sides(df: DataFrame, props: DataFrame, col: str = "rsmi") -> DataFrame:
    """For reactants, reagents and products, whether each has no unreadable molecule.

    Molecules missing from the property table and empty fields are fine.
    """
    bad = molecule_occurrences(df, col).join(bad_set(props), "smiles", "left_semi").groupBy("id").agg(
        *[F.bool_or(F.col("field") == i).alias(f"bad_{name}") for i, name in enumerate(FIELD_NAMES)])
    return df.select("id").join(bad, "id", "left").select("id", *[
        (~F.coalesce(f"bad_{name}", F.lit(False))).alias(f"is_{name}_sanitizable") for name in FIELD_NAMES])


def neutralise_molecules(df: DataFrame, props: DataFrame, col: str = "rsmi") -> DataFrame:
    """``id`` and the reaction text with molecules replaced by their neutral forms.

    Only reactions that hold a molecule with another neutral form are taken apart; map
    numbers stay on their atoms.
    """
    forms = props.filter(F.col("neutral_smiles") != F.col("smiles")).select("smiles", "neutral_smiles")
    parts = df.select("id", F.posexplode(F.split(F.col(col), ">")).alias("field", "text"))
    occ = parts.select("id", "field", F.posexplode_outer(S.molecules("text")).alias("pos", "mapped"))
    j = occ.withColumn("smiles", S.unmap("mapped")).join(forms, "smiles", "left")
    charged = j.filter("neutral_smiles IS NOT NULL").select("id").distinct()
    text = F.when(F.col("neutral_smiles").isNull(), F.col("mapped")) \
            .otherwise(S.carry_map_numbers("mapped", "neutral_smiles"))
    fields = (j.join(charged, "id", "left_semi").groupBy("id", "field")
              .agg(F.array_sort(F.collect_list(F.struct("pos", text.alias("text")))).alias("_m"))
              .select("id", "field", F.array_join(F.transform("_m", lambda m: m["text"]), ".").alias("text")))
    whole = fields.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("field", "text"))).alias("_f")) \
                  .select("id", F.array_join(F.transform("_f", lambda f: f["text"]), ">").alias("_neutral"))
    return df.select("id", F.col(col).alias("_text")).join(whole, "id", "left").select(
        "id", F.coalesce("_neutral", "_text").alias("rsmi"))


def bad_set(props: DataFrame) -> DataFrame:
    """Molecules the toolkit could not read."""
    return props.filter(~F.col("valid")).select("smiles", F.lit(True).alias("_bad"))


def drop_invalid_molecules(df: DataFrame, props: DataFrame, col: str = "rsmi") -> DataFrame:
    """Remove unreadable molecules, list them, and flag lost reactants.

    The reaction text is rebuilt field by field (fields joined by '>' as in
    the input) from the molecules that remain, in their original order.
    """
    r = F.col(col)
    parts = df.select("id", F.posexplode(F.split(r, ">")).alias("field", "text"))
    occ = parts.select("id", F.col("field").cast("int"),
                       F.posexplode_outer(S.molecules("text")).alias("pos", "mapped"))
    occ = occ.withColumn("smiles", S.unmap("mapped"))
    j = occ.join(bad_set(props), on="smiles", how="left")
    bad = F.coalesce(F.col("_bad"), F.lit(False))
    agg = j.groupBy("id").agg(
        F.max("field").alias("_nf"),
        F.array_sort(F.collect_list(F.when(F.col("mapped").isNotNull() & ~bad,
                                           F.struct("field", "pos", "mapped")))).alias("_kept"),
        F.array_sort(F.collect_list(F.when(bad, F.struct("field", "pos", "smiles")))).alias("_bad"),
        F.bool_or(bad & (F.col("field") == 0)).alias("lost_reactant"))
    rebuilt = F.array_join(F.transform(
        F.sequence(F.lit(0), F.col("_nf")),
        lambda i: F.array_join(F.transform(F.filter("_kept", lambda k: k["field"] == i), lambda k: k["mapped"]), ".")),
        ">")
    return agg.select("id", rebuilt.alias("rsmi"),
                      F.when(F.size("_bad") > 0, F.array_join(F.transform("_bad", lambda b: b["smiles"]), ","))
                      .alias("bad_molecules"),
                      F.coalesce("lost_reactant", F.lit(False)).alias("lost_reactant"))


def bad_molecule_summary(df: DataFrame, props: DataFrame, col: str = "rsmi") -> DataFrame:
    """Distinct unreadable molecules, their occurrences and the rows holding them."""
    occ = molecule_occurrences(df, col).filter(F.col("smiles").isNotNull())
    hits = occ.join(bad_set(props), on="smiles", how="left_semi")
    return hits.agg(F.count_distinct("smiles").alias("n_distinct_bad"),
                    F.count(F.lit(1)).alias("n_occurrences"),
                    F.count_distinct("id").alias("n_rows_with_bad"))


def enrich_rows(df: DataFrame, input_col: str, fn: Callable[[str], dict], schema: T.StructType) -> DataFrame:
    """Run a user function once per distinct input value and join the results back.

    ``fn`` maps one input value to a dict of the ``schema`` fields.  It runs in
    Arrow batches on the executors (``mapInArrow``) over the *distinct* inputs,
    so a molecule repeated across millions of reactions is computed once.  A
    failure gives null outputs and the exception text in ``enrich_error``.
    Filter rows before calling this: Catalyst cannot push filters through
    Python.
    """
    names = [f.name for f in schema.fields]
    out_schema = T.StructType([T.StructField("_input", df.schema[input_col].dataType)] + list(schema.fields)
                              + [T.StructField("enrich_error", T.StringType())])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_pylist()
            cols = {n: [] for n in names}
            errors, inputs = [], []
            for v in values:
                inputs.append(v)
                try:
                    res = fn(v) or {}
                    for n in names:
                        cols[n].append(res.get(n))
                    errors.append(None)
                except Exception as exc:
                    for n in names:
                        cols[n].append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            arrays = [pa.array(inputs, type=arrow_schema.field(0).type)]
            arrays += [pa.array(cols[n], type=arrow_schema.field(n).type) for n in names]
            arrays.append(pa.array(errors, type=pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    distinct = df.select(F.col(input_col).alias("_input")).filter(F.col("_input").isNotNull()).distinct()
    results = distinct.mapInArrow(run, out_schema)
    return df.join(results, df[input_col] == results["_input"], "left").drop("_input")


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {T.StringType: pa.string(), T.IntegerType: pa.int32(), T.LongType: pa.int64(),
               T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
    for k, v in mapping.items():
        if isinstance(dt, k):
            return v
    raise TypeError(f"unsupported output type {dt}")


# An example per-molecule function: the molecular formula (Hill order) of an
# unmapped molecule text, counting explicit atoms only.  Raises on text with
# unbalanced parentheses so that the error path is exercised.
def molecular_formula(smiles: str) -> dict:
    import re
    if smiles.count("(") != smiles.count(")"):
        raise ValueError("unbalanced parentheses")
    counts: dict[str, int] = {}
    for tok in re.findall(r"\[[^\]]*\]|Cl|Br|[BCNOPSFIbcnops]", smiles):
        m = re.match(r"^\[[0-9]*([A-Z][a-z]?|[a-z])", tok) if tok.startswith("[") else None
        el = (m.group(1) if m else tok)
        el = el.upper() if el.islower() else el
        counts[el] = counts.get(el, 0) + 1
    order = sorted(counts, key=lambda e: (e != "C", e != "H", e))
    return {"formula": "".join(f"{e}{counts[e] if counts[e] > 1 else ''}" for e in order),
            "n_atoms": sum(counts.values())}


FORMULA_SCHEMA = T.StructType([T.StructField("formula", T.StringType()), T.StructField("n_atoms", T.IntegerType())])


# ---- jobs -----------------------------------------------------------------------

def annotate_molecules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotate_molecules(reaction_rows(spark, data_dir), read_table(spark, data_dir, "molecule_props"))


def drop_invalid_molecules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_invalid_molecules(reaction_rows(spark, data_dir), read_table(spark, data_dir, "molecule_props"))


def bad_molecule_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_molecule_summary(reaction_rows(spark, data_dir), read_table(spark, data_dir, "molecule_props"))


def enrich_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Molecular formula of every reactant and product molecule occurrence,
    computed once per distinct molecule."""
    occ = molecule_occurrences(reaction_rows(spark, data_dir)).filter(F.col("smiles").isNotNull())
    return enrich_rows(occ.select("id", "field", "pos", "smiles"), "smiles", molecular_formula, FORMULA_SCHEMA)


# ---- reference SQL (DuckDB) ---------------------------------------------------

_OCC = f"""
WITH {ACCEPTED_ROWS_SQL},
f AS (
  SELECT id, unnest([
      list_filter(string_split(split_part(rsmi, '>', 1), '.'), lambda x: x <> ''),
      list_filter(string_split(CASE WHEN length(rsmi) - length(replace(rsmi, '>', '')) >= 2
                THEN regexp_extract(rsmi, '^[^>]*>(.*)>[^>]*$', 1) ELSE '' END, '.'), lambda x: x <> ''),
      list_filter(string_split(regexp_extract(rsmi, '[^>]*$'), '.'), lambda x: x <> '')]) AS mols,
    generate_subscripts([0, 0, 0], 1) - 1 AS field
  FROM rx
),
occ AS (
  SELECT id, field, regexp_replace(m, ':[0-9]+\\]', ']', 'g') AS smiles
  FROM (SELECT id, field, unnest(mols) AS m FROM f)
)
"""

BAD_MOLECULE_SUMMARY_SQL = _OCC + """
SELECT count(DISTINCT o.smiles) AS n_distinct_bad, count(*) AS n_occurrences, count(DISTINCT o.id) AS n_rows_with_bad
FROM occ o JOIN molecule_props p ON o.smiles = p.smiles AND NOT p.valid
"""

ANNOTATE_MOLECULES_SQL = _OCC + """,
j AS (SELECT o.*, p.smiles IS NOT NULL AS known, p.valid, p.unmapped_radical, p.potential_stereo, p.meso
      FROM occ o LEFT JOIN molecule_props p ON o.smiles = p.smiles),
flags AS (
  SELECT id, bool_and(known) AS all_known,
         coalesce(bool_and(valid) FILTER (WHERE field = 0 AND known), true) AS reactants_valid,
         coalesce(bool_or(coalesce(unmapped_radical, false)), false) AS unmapped_radical,
         coalesce(bool_or(field = 2 AND coalesce(potential_stereo, false)), false) AS potential_stereo,
         coalesce(bool_or(field = 2 AND coalesce(meso, false)), false) AS meso_product
  FROM j GROUP BY id
),
neu AS (
  SELECT u.id, string_agg(coalesce(p.neutral_smiles, u.s), '.' ORDER BY u.i) AS neutral_reactants
  FROM (SELECT id,
               unnest(list_transform(list_filter(string_split(split_part(rsmi, '>', 1), '.'), lambda x: x <> ''),
                                     lambda m: regexp_replace(m, ':[0-9]+\\]', ']', 'g'))) AS s,
               unnest(generate_series(1, len(list_filter(string_split(split_part(rsmi, '>', 1), '.'),
                                                         lambda x: x <> '')))) AS i
        FROM rx) u
  LEFT JOIN molecule_props p ON p.smiles = u.s
  GROUP BY u.id
)
SELECT rx.id, coalesce(all_known, true) AS all_known, coalesce(reactants_valid, true) AS reactants_valid,
       coalesce(unmapped_radical, false) AS unmapped_radical, coalesce(potential_stereo, false) AS potential_stereo,
       coalesce(meso_product, false) AS meso_product, coalesce(neu.neutral_reactants, '') AS neutral_reactants
FROM rx LEFT JOIN flags USING (id) LEFT JOIN neu USING (id)
"""
