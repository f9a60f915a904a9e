"""Corpus-wide structure jobs over reaction graphs.

Every reaction text is read once into arrays of atoms and bonds; Spark
expressions (``retroforge.functions.graph``) then answer the structural
questions of curation: bond changes between mapped atoms, rings closed by
formed bonds, stereo changes, circular fingerprints and reaction-centre
signatures.  Each is a narrow map: no shuffle, and linear in the corpus.  Only ``atom_table``, ``bond_table`` and
``molecule_keys`` change the row grain (explode, or distinct molecules).

Connectivity is taken as written, without chemical perception, so keys and
fingerprints are not interchangeable with those of a chemistry toolkit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.functions import graph as G
from retroforge.functions import smiles as S
from retroforge.sources.imports import reaction_rows

ROLES = ("reactant", "reagent", "product")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def role_fields(r) -> Column:
    """``array<struct<role, text>>`` of the three fields of a reaction text."""
    r = _c(r)
    return F.array(
        F.struct(F.lit("reactant").alias("role"), S.reactant_field(r).alias("text")),
        F.struct(F.lit("reagent").alias("role"), S.reagent_field(r).alias("text")),
        F.struct(F.lit("product").alias("role"), S.product_field(r).alias("text")),
    )


def _molecule_rows(df: DataFrame, col: str) -> DataFrame:
    """One row per molecule: id, role, mol (0-based within role), text."""
    fields = df.select("id", F.inline(role_fields(col)))
    return fields.select("id", "role", F.posexplode(S.molecules("text")).alias("mol", "smiles"))


def atom_table(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """One row per atom as written, with element, aromaticity, charge,
    explicit hydrogens, chirality and map number."""
    mols = _molecule_rows(df, col)
    atoms = mols.select("id", "role", "mol",
                        F.posexplode(S.atom_tokens("smiles", with_wildcard=True)).alias("atom", "tok"))
    t, symbol = F.col("tok"), F.col("symbol")
    return atoms.withColumn("symbol", S.token_symbol(t)).select(
        "id", "role", F.col("mol").cast("int").alias("mol"), F.col("atom").cast("int").alias("atom"),
        S.token_element(symbol).alias("element"), G.atom_is_aromatic(symbol).alias("aromatic"),
        G.atom_charge(t).cast("int").alias("charge"), G.atom_hydrogens(t).cast("int").alias("hydrogens"),
        G.atom_chirality(t).alias("chirality"), G.atom_map_number(t).alias("map_no"))


def bond_table(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """One row per bond as written; a malformed molecule gives one row with
    ``malformed`` true and null atoms."""
    mols = _molecule_rows(df, col).select("id", "role", F.col("mol").cast("int").alias("mol"),
                                          G.read_molecule("smiles", only_bonds=True).alias("g"))
    bonds = F.when(F.col("g.malformed"), F.array(F.lit(None))).otherwise(F.col("g.bonds"))
    out = mols.select("id", "role", "mol", F.col("g.malformed").alias("malformed"), F.explode(bonds).alias("b"))
    return out.select("id", "role", "mol", F.col("b.a").alias("atom_a"), F.col("b.b").alias("atom_b"),
                      F.col("b.order").alias("bond_order"), "malformed")


# ---- per-reaction graph metrics -----------------------------------------------

def bond_changes(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Bonds formed, broken and changed between mapped atoms, and whether map numbers are unique."""
    out = df.select("id", G.reaction_changes(col).alias("c"))
    return out.select("id", "c.n_formed", "c.n_broken", "c.n_changed", "c.n_dynamic", "c.maps_unique")


def ring_count_columns(r) -> dict:
    """Largest ring count of any reactant or product molecule and the change
    in total rings, counting ring-closure label pairs in the text."""
    r = _c(r)
    react = F.transform(S.molecules(S.reactant_field(r)), S.ring_count)
    prod = F.transform(S.molecules(S.product_field(r)), S.ring_count)

    def total(arr):
        return F.aggregate(arr, F.lit(0), lambda a, x: a + x)

    return {"max_rings": F.coalesce(F.array_max(F.concat(react, prod)), F.lit(0)).cast("int"),
            "ring_change": (total(prod) - total(react)).cast("int")}


def ring_counts(df: DataFrame, col: str = "rsmi") -> DataFrame:
    cols = ring_count_columns(col)
    return df.select("id", *[v.alias(k) for k, v in cols.items()])


def new_rings(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Whether a formed bond closes a ring in the product, and the size of the smallest."""
    out = df.select("id", G.reaction_changes(col)["ring_made_size"].alias("ring_made_size"))
    return out.select("id", F.col("ring_made_size").isNotNull().alias("ring_bond_made"), "ring_made_size")


def ring_forming_columns(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Add ``ring_made_size``, ``ring_change`` and ``ring_breaker``.

    Ring-forming (a ring breaker when read backwards): a formed bond closes a
    ring of 3 to 7 atoms and the total ring count rises.  Malformed molecules
    contribute neither bonds nor rings here.
    """
    return df.select("*", G.reaction_changes(col).alias("_c")).select(
        *df.columns, "_c.ring_made_size", "_c.ring_change", "_c.ring_breaker")


def flag_ring_forming(df: DataFrame, col: str = "rsmi") -> DataFrame:
    return ring_forming_columns(df, col).select("id", "ring_made_size", "ring_change", "ring_breaker")


# ---- stereo -------------------------------------------------------------------

def stereo_changes(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Chirality of mapped atoms compared across the reaction.

    A centre is created when a product atom has a mark its reactant atom
    (same map number) lacks, removed in the opposite case, and inverted when
    both have marks that differ after correcting for the order in which
    neighbours are written.  A neighbour that is replaced keeps its place; with
    more replaced, the orders cannot be compared and no change is counted.
    ``stereo_centre_outside``: a created or inverted centre has no changed bond.
    """
    return with_stereo_changes(df.select("id", col), col).drop(col)


def with_stereo_changes(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """``df`` with the columns of ``stereo_changes``, computed in the same pass over its rows."""
    return df.select("*", G.stereo_flags(col).alias("_s")).select(*df.columns, "_s.*")


# ---- fingerprints and keys ------------------------------------------------------

def circular_fingerprint(df: DataFrame, col: str = "rsmi", radius: int = 2, bits: int = 2048) -> DataFrame:
    """Product fingerprint per reaction: ``id, bits (sorted array<int>), n_bits``."""
    hashes = G.environments(S.product_field(col), radius)
    out = df.select("id", hashes.alias("h")).select("id", F.array_sort(F.array_distinct(
        F.transform("h", lambda h: F.pmod(h, F.lit(bits)).cast("int")))).alias("bits"))
    return out.withColumn("n_bits", F.size("bits"))


def molecule_keys(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """One row per distinct unmapped molecule of the corpus with its structure key.

    The distinct step is an aggregate with map-side combining, so a molecule
    that occurs in millions of reactions (a solvent) costs one row per task.
    """
    mols = _molecule_rows(df, col).select(S.unmap("smiles").alias("smiles")).distinct()
    return mols.select("smiles", G.molecule_key("smiles").alias("mol_key"),
                       F.size(S.atom_tokens("smiles", with_wildcard=True)).alias("n_atoms"))


# ---- reaction centres -----------------------------------------------------------

def centre_templates(df: DataFrame, col: str = "rsmi", radius: int = 1) -> DataFrame:
    """Reaction-centre signature per reaction: ``retro_template`` is
    ``product signature>>reactant signature`` over the atoms within ``radius``
    bonds of changed atoms (map numbers removed, labels sorted), so reactions
    with the same local change share it.  Ring-forming reactions take the changed
    atoms, the new ring and the heteroatoms bonded to them instead.
    ``template_hash`` is its SHA-256.  ``template_error`` says why no signature
    exists (malformed molecule, repeated map numbers or no changed bond); the
    other two are then null.
    """
    out = df.select("id", G.centre_signature(col, radius).alias("s"))
    return out.select("id", F.col("s.template").alias("retro_template"),
                      F.sha2("s.template", 256).alias("template_hash"), F.col("s.error").alias("template_error"))


def tag_disconnections(df: DataFrame, col: str = "rsmi") -> DataFrame:
    """Mark product atoms whose bonds changed.

    ``tagged_product`` keeps map number ``1`` on disconnection-site atoms and
    removes every other map number; ``product`` is the untagged, unmapped
    product; ``reactants`` the unmapped reactants.
    """
    prod = S.product_field(col)

    def mark(centre):
        numbers = F.concat(F.lit("0*(?:"), F.array_join(centre.cast("array<string>"), "|"), F.lit(")"))
        sites = F.regexp_replace(prod, S.mapped_atoms(numbers), F.lit("$1" + S.PLACEHOLDER))
        return F.when(F.size(centre) > 0, sites).otherwise(prod)

    work = df.select("id", F.col(col), G.reaction_changes(col)["centre"].alias("centre"))
    marked = work.select("id", F.col(col), S.let(F.col("centre"), mark).alias("marked"))
    return marked.select("id", F.replace(S.unmap("marked"), F.lit(S.PLACEHOLDER), F.lit(":1]")).alias("tagged_product"),
                         S.unmap(prod).alias("product"), S.unmap(S.reactant_field(col)).alias("reactants"),
                         S.count_char("marked", S.PLACEHOLDER).alias("n_tagged"))


# ---- jobs -----------------------------------------------------------------------

def atom_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return atom_table(reaction_rows(spark, data_dir))


def bond_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_table(reaction_rows(spark, data_dir))


def bond_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bond_changes(reaction_rows(spark, data_dir))


def ring_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ring_counts(reaction_rows(spark, data_dir))


def new_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_rings(reaction_rows(spark, data_dir))


def flag_ring_forming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_ring_forming(reaction_rows(spark, data_dir))


def stereo_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stereo_changes(reaction_rows(spark, data_dir))


def circular_fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return circular_fingerprint(reaction_rows(spark, data_dir))


def molecule_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_keys(reaction_rows(spark, data_dir))


def centre_templates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return centre_templates(reaction_rows(spark, data_dir))


def tag_disconnections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_disconnections(reaction_rows(spark, data_dir))
