"""End-to-end jobs composed from the operators.

Each job is a function from DataFrames to DataFrames (or to a dict of named
DataFrames for jobs with several outputs); Catalyst plans the whole
composition, and stage boundaries are the shuffles on reaction id, reaction
hash and template hash.  The ``*_job`` functions read a table folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from retroforge.functions import smiles as S
from retroforge.operators import curation as C
from retroforge.operators import graph as GO
from retroforge.operators import molecules as M
from retroforge.operators import reactions as R
from retroforge.operators import splits as SP
from retroforge.operators import templates as TL
from retroforge.operators.profiles import attach_totals, mapped_reactant_elements, with_reaction_hash
from retroforge.plans.steps import ANNOTATION, STEREO_CHECKS, apply_steps, read_steps
from retroforge.session import cut_lineage, scratch_path
from retroforge.sources.imports import ACCEPTED_ROWS_SQL, reaction_rows
from retroforge.sources.tables import read_table


# ---- annotation ---------------------------------------------------------------------

def process_reactions(rows: DataFrame, props: DataFrame) -> DataFrame:
    """Reaction texts made ready for selection, by the processing steps of ``steps/annotation.yaml``.

    All columns of ``rows`` stay; ``rsmi_processed``, ``isotope``, ``bad_molecules``,
    ``bad_molecules2`` and ``has_unsanitizable_reactants`` are added.
    """
    return cut_lineage(apply_steps(rows, read_steps(ANNOTATION, "processing"), props))


def processed_rows(spark: SparkSession, d: str) -> DataFrame:
    """Imported reactions with the processed text as ``rsmi``, as curation takes them."""
    done = process_reactions(reaction_rows(spark, d), _props(spark, d))
    return done.withColumn("rsmi", F.col("rsmi_processed")).select(
        "id", "source", "date", "year", "rsmi", "classification", "document_id", "loaded_at",
        "has_unsanitizable_reactants")


def annotate_reactions(rows: DataFrame, props: DataFrame, config: str = ANNOTATION) -> DataFrame:
    """Processed texts (see ``process_reactions``) with component and atom counts,
    reaction hash, molecule flags, ring counts, new rings and bond changes."""
    return apply_steps(rows, read_steps(config), props)


def stereo_checks(rows: DataFrame, props: DataFrame, config: str = STEREO_CHECKS) -> DataFrame:
    """The flags that sort stereocontrolled reactions, for every reaction with chirality marks.

    Molecules without known properties count as neither chiral nor meso.
    """
    return apply_steps(rows, read_steps(config), props).select(
        *rows.columns, "stereo_changed", F.col("stereo_centre_created").alias("centre_created"),
        F.col("stereo_centre_removed").alias("centre_removed"), F.col("stereo_centre_outside").alias("stereo_outside"),
        "chiral_reagent", "potential_stereo", "meso_product")


# ---- curation -----------------------------------------------------------------------

def measure_reactions(rows: DataFrame, props: DataFrame, col: str = "rsmi") -> DataFrame:
    """``rows`` with all that the selection rules ask of a reaction: one pass over the texts, one molecule lookup."""
    r = F.col(col)
    columns = C.structural_columns(r) | C.content_columns(r) | {"product_size": C.product_size(col)}
    return C.with_molecule_marks(rows.withColumns(columns), rows, props, col)


def counted(df: DataFrame, hits: dict[str, Column]) -> tuple[DataFrame, dict[str, int]]:
    """``df``, written to the shared folder, and how many rows each rule rejects, observed while it is written."""
    seen = Observation()
    path = scratch_path(df.sparkSession, "selection")
    df.observe(seen, *C.rule_counts(hits)).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get


def curate_reactions(rows: DataFrame, props: DataFrame, min_size_q: float = 0.03, max_size_q: float = 0.97,
                     rare_limit: float = 1e-5) -> dict[str, DataFrame]:
    """Stage one, then the stage-two rules evaluated together on its
    survivors, then ring flags, provenance, majority relabelling and
    de-duplication.

    Rows are measured once and keep their measures, so no rule joins by ``id`` again.
    Returns ``corpus`` (one row per reaction hash), ``all_rows`` (every selected row before
    de-duplication), ``provenance`` and ``attrition`` (rows rejected by each rule of each stage;
    rules of one stage overlap, so the counts are not additive).
    """
    rows = with_reaction_hash(rows)
    structural = C.structural_hits()
    measured, first_counts = counted(measure_reactions(rows, props), structural)
    survivors = measured.filter(~C.any_rule(structural))

    band = survivors.agg(F.percentile("product_size", F.array(F.lit(min_size_q), F.lit(max_size_q))).alias("band"))
    documents = C.sibling_documents(survivors).withColumn("sibling", F.lit(True))
    judged = attach_totals(attach_totals(survivors, band), C.rare_elements(survivors, rare_limit)) \
        .join(documents, "document_id", "left")
    content = C.content_hits() | {
        "product_size_band": ~F.col("product_size").between(F.col("band")[0], F.col("band")[1]),
        "rare_element": (S.clean_class("classification") == S.UNRECOGNIZED)
        & F.arrays_overlap(mapped_reactant_elements("rsmi"), "rare"),
        "sibling_product": F.col("sibling").isNotNull()}
    judged = judged.select(*rows.columns, "changes", *[F.coalesce(hit, F.lit(False)).alias(name) for name, hit in content.items()])
    judged, second_counts = counted(judged, {name: F.col(name) for name in content})
    selected = judged.filter(~C.any_rule({name: F.col(name) for name in content})).select(
        *rows.columns, *[f"changes.{name}" for name in ("ring_made_size", "ring_change", "ring_breaker")])

    counts = [(stage, rule, n) for stage, found in ((1, first_counts), (2, second_counts)) for rule, n in found.items()]
    return {"corpus": C.relabel_and_dedup(selected, carry=("rsmi", "source", "date", "ring_breaker")), "all_rows": selected,
            "provenance": C.provenance_index(selected),
            "attrition": rows.sparkSession.createDataFrame(counts, "stage int, rule string, n_rows long")}


# ---- template libraries -------------------------------------------------------------

def build_template_library(rows: DataFrame, props: DataFrame, runs: DataFrame, raw: DataFrame,
                           min_support: int = 10) -> DataFrame:
    """Curated reactions to the main and ring-breaker template libraries.

    Extraction results come from ``runs`` (the extraction and reproduction
    tool's output, one row per reaction); the library keeps quality-passing
    rows of curated reactions with at least ``min_support`` rows per
    template.  ``in_ring_library`` marks kept, ring-forming rows.
    """
    curated = cut_lineage(curate_reactions(rows, props)["corpus"])
    cur_runs = runs.join(curated.select(F.col("id").alias("rxn_id")), "rxn_id", "left_semi")
    selected = TL.select_templates(cur_runs, raw, min_support)
    out = selected.join(curated.select(F.col("id").alias("rxn_id"), "reaction_hash", "classification",
                                       F.col("rsmi").alias("reaction_smiles"), "ring_breaker"), "rxn_id")
    return out.withColumn("in_ring_library", (F.col("library") == "kept") & F.col("ring_breaker"))


STEREO_BUCKETS = ("stereospecific", "reagent controlled", "substrate controlled")


def assign_stereo_bucket(flags: DataFrame) -> DataFrame:
    """Bucket stereo-changing, non-meso reactions; drop the rest.

    ``stereospecific``: no centre created or removed.  ``reagent
    controlled``: created, no potential centre, none outside the reaction
    centre, chiral reagent.  ``substrate controlled``: created, no potential
    centre, one outside, no chiral reagent.
    """
    changing = F.col("has_stereo") & (F.col("stereo_centre_changes") > 0) & ~F.col("meso_product")
    created, removed = F.col("stereo_centre_created"), F.col("stereo_centre_removed")
    bucket = (F.when(~created & ~removed, F.lit(STEREO_BUCKETS[0]))
              .when(created & ~F.col("potential_stereo") & ~F.col("stereo_centre_outside") & F.col("chiral_reagent"),
                    F.lit(STEREO_BUCKETS[1]))
              .when(created & ~F.col("potential_stereo") & F.col("stereo_centre_outside") & ~F.col("chiral_reagent"),
                    F.lit(STEREO_BUCKETS[2])))
    return flags.filter(changing).withColumn("stereo_bucket", bucket).filter(F.col("stereo_bucket").isNotNull())


def stereo_flags(rows: DataFrame, props: DataFrame) -> DataFrame:
    """``rows`` with all flags that buckets ask for; only the molecule lookup needs a join."""
    rows = cut_lineage(rows)
    flagged = GO.with_stereo_changes(rows.withColumns(R.stereo_marks(F.col("rsmi"))))
    return cut_lineage(flagged.join(M.annotate_molecules(rows, props).select("id", "potential_stereo", "meso_product"), "id"))


def bucket_profile(bucketed: DataFrame) -> DataFrame:
    """Rows, share and distinct templates per stereo bucket, empty buckets included."""
    spark = bucketed.sparkSession
    names = spark.createDataFrame([(b,) for b in STEREO_BUCKETS], "stereo_bucket string")
    agg = bucketed.groupBy("stereo_bucket").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.count_distinct("template_hash").alias("n_templates"))
    total = bucketed.agg(F.count(F.lit(1)).alias("_total"))
    out = names.join(agg, "stereo_bucket", "left").join(F.broadcast(total), how="cross")
    n = F.coalesce("n_rows", F.lit(0))
    return out.select("stereo_bucket", n.alias("n_rows"),
                      F.when(F.col("_total") > 0, 100.0 * n / F.col("_total")).otherwise(F.lit(0.0)).alias("pct"),
                      F.coalesce("n_templates", F.lit(0)).alias("n_templates"))


def build_stereo_library(rows: DataFrame, props: DataFrame, runs: DataFrame, raw: DataFrame,
                         min_support: int = 10) -> DataFrame:
    """Stereo checks and buckets on the selected rows before de-duplication,
    then relabelling and de-duplication, template join, mirror-image
    augmentation of reagent-controlled templates, quality and support."""
    selected = curate_reactions(rows, props)["all_rows"]
    bucketed = cut_lineage(assign_stereo_bucket(stereo_flags(selected.drop("ring_made_size", "ring_change"), props)))
    dedup = C.relabel_and_dedup(bucketed)
    lib = dedup.join(bucketed.select("id", "stereo_bucket"), "id")
    with_templates = lib.join(TL.library_rows(runs).withColumnRenamed("rxn_id", "id"), "id")
    reagent = with_templates.filter(F.col("stereo_bucket") == STEREO_BUCKETS[1]) \
                            .select(F.col("id").alias("rxn_id"), "retro_template", "template_hash")
    flipped = TL.augment_flipped(reagent).filter("flipped_stereo")
    base = with_templates.select(F.col("id").alias("rxn_id"), "retro_template", "template_hash", "stereo_bucket",
                                 F.lit(False).alias("flipped_stereo"))
    extra = flipped.join(base.select("rxn_id", "stereo_bucket"), "rxn_id").select(
        "rxn_id", "retro_template", "template_hash", "stereo_bucket", "flipped_stereo")
    augmented = base.unionByName(extra)
    runs_cols = runs.select("rxn_id", "n_products", "outcomes", "template_error")
    quality = augmented.join(runs_cols, "rxn_id")
    passed = TL.passing_rows(quality, raw)
    return TL.min_support_filter(passed, min_support).select(
        "rxn_id", "template_hash", "retro_template", "stereo_bucket", "flipped_stereo", "support",
        F.when(F.col("kept"), F.lit("kept")).otherwise(F.lit("discarded")).alias("library"))


# ---- sequence datasets ----------------------------------------------------------------

def build_sequence_dataset(rows: DataFrame, props: DataFrame, frac: float = 0.9, seed: int = 11) -> DataFrame:
    """Unmapped reactant, reagent and product text pairs of valid reactions,
    with a global three-way ``set``."""
    r = F.col("rsmi")
    three = rows.filter(S.count_char(r, ">") == 2)
    fields = F.split(r, ">")
    def rejoin(field):
        return F.array_join(S.molecules(S.unmap(field)), ".")

    pairs = three.select("id", rejoin(fields[0]).alias("reactants"),
                         F.nullif(rejoin(fields[1]), F.lit("")).alias("reagents"),
                         rejoin(fields[2]).alias("products"), "rsmi")
    occ = M.molecule_occurrences(pairs.select("id", "rsmi")).filter(F.col("field").isin(0, 2))
    bad = occ.join(props.filter(~F.col("valid")).select("smiles"), "smiles", "left_semi").select("id").distinct()
    valid = pairs.join(bad, "id", "left_anti").drop("rsmi")
    return SP.global_split(valid, "id", frac, seed, out="set")


def build_tagged_datasets(rows: DataFrame, props: DataFrame) -> DataFrame:
    """Two sequence datasets from disconnection tagging of valid reactions:
    ``tagged`` (tagged product as source, reactants as target) and
    ``autotag`` (untagged product as source, tagged product as target)."""
    valid = M.annotate_molecules(rows, props).filter("reactants_valid").select("id")
    # Filtered once stored: a filter would move below the join and read every reaction twice.
    tagged = cut_lineage(GO.tag_disconnections(rows.join(valid, "id", "left_semi"))).filter(F.col("n_tagged") > 0)
    first = tagged.select("id", F.lit("tagged").alias("dataset"), F.col("tagged_product").alias("products"),
                          F.col("reactants").alias("reactants"))
    second = tagged.select("id", F.lit("autotag").alias("dataset"), F.col("tagged_product").alias("products"),
                           F.col("product").alias("reactants"))
    return first.unionByName(second)


# ---- configured step lists --------------------------------------------------------

DEFAULT_STEPS = [
    {"name": "strip_isotopes"},
    {"name": "assign_roles"},
    {"name": "remove_extra_atom_mapping"},
    {"name": "assign_roles"},
    {"name": "keep_rows", "condition": "rsmi NOT LIKE '%*%'"},
]


# ---- jobs -----------------------------------------------------------------------------

def _props(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "molecule_props")


def annotate_reactions_job(spark: SparkSession, d: str) -> DataFrame:
    return annotate_reactions(reaction_rows(spark, d), _props(spark, d))


def curate_reactions_job(spark: SparkSession, d: str) -> DataFrame:
    return curate_reactions(processed_rows(spark, d), _props(spark, d))["corpus"]


def rule_attrition_job(spark: SparkSession, d: str) -> DataFrame:
    return curate_reactions(processed_rows(spark, d), _props(spark, d))["attrition"]


def build_template_library_job(spark: SparkSession, d: str) -> DataFrame:
    return build_template_library(processed_rows(spark, d), _props(spark, d), read_table(spark, d, "template_runs"),
                                  read_table(spark, d, "raw_reactions"))


def assign_stereo_bucket_job(spark: SparkSession, d: str) -> DataFrame:
    flags = stereo_flags(reaction_rows(spark, d), _props(spark, d))
    return assign_stereo_bucket(flags).select(
        "id", "stereo_bucket", "stereo_centre_created", "stereo_centre_removed", "stereo_centre_outside",
        "potential_stereo", "chiral_reagent")


def bucket_profile_job(spark: SparkSession, d: str) -> DataFrame:
    flags = stereo_flags(reaction_rows(spark, d), _props(spark, d))
    bucketed = assign_stereo_bucket(flags).join(
        TL.library_rows(read_table(spark, d, "template_runs")).select(F.col("rxn_id").alias("id"), "template_hash"),
        "id", "left")
    return bucket_profile(bucketed)


def build_stereo_library_job(spark: SparkSession, d: str) -> DataFrame:
    return build_stereo_library(processed_rows(spark, d), _props(spark, d), read_table(spark, d, "template_runs"),
                                read_table(spark, d, "raw_reactions"))


def build_sequence_dataset_job(spark: SparkSession, d: str) -> DataFrame:
    return build_sequence_dataset(reaction_rows(spark, d), _props(spark, d)).select(
        "id", "reactants", "reagents", "products", "set")


def build_tagged_datasets_job(spark: SparkSession, d: str) -> DataFrame:
    return build_tagged_datasets(reaction_rows(spark, d), _props(spark, d))


def apply_steps_job(spark: SparkSession, d: str) -> DataFrame:
    return apply_steps(reaction_rows(spark, d).select("id", "rsmi"), DEFAULT_STEPS)


def stereo_checks_job(spark: SparkSession, d: str) -> DataFrame:
    """Stereo checks of the imported reactions and of both tables of chiral molecules."""
    tables = [reaction_rows(spark, d).select(F.lit("raw_reactions").alias("source_table"), "id", "rsmi")]
    for name in ("stereo_reactions", "stereo_exchanges"):
        texts = read_table(spark, d, name).filter("mapped_rxn IS NOT NULL").dropDuplicates(["rxn_id"])
        tables.append(texts.select(F.lit(name).alias("source_table"), F.col("rxn_id").alias("id"), F.col("mapped_rxn").alias("rsmi")))
    rows = reduce(DataFrame.unionByName, tables).select(
        "source_table", F.col("id").alias("record"), F.concat_ws(":", "source_table", "id").alias("id"), "rsmi")
    return stereo_checks(rows, _props(spark, d)).drop("id", "rsmi").withColumnRenamed("record", "id")


def filter_rows_job(spark: SparkSession, d: str) -> DataFrame:
    """Reactions without unreadable molecules, side by side; the others are written below the shared folder."""
    sides = apply_steps(reaction_rows(spark, d).select("id", "rsmi"), [
        {"name": "split_reaction"}, {"name": "sanitizable_sides"}, {"name": "drop_columns", "columns": ["rsmi"]}],
        _props(spark, d))
    indicators = [f"is_{name}_sanitizable" for name in M.FIELD_NAMES]
    return C.filter_rows(sides, indicators, dropped_to=scratch_path(spark, "dropped-rows")).drop(*indicators)


def write_sequence_dataset(df: DataFrame, path: str) -> None:
    """Tab-separated text with header and the ``set`` column."""
    (df.write.option("header", True).option("sep", "\t").option("escape", '"').csv(path))


# Reference SQL (DuckDB) for the text columns of the sequence dataset; the
# set assignment is a seeded random choice and is checked by its sizes.
SEQUENCE_PAIRS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
three AS (SELECT id, string_split(rsmi, '>') AS f FROM rx WHERE len(string_split(rsmi, '>')) = 3),
mols AS (
  SELECT id, unnest(list_concat(list_filter(string_split(f[1], '.'), lambda x: x <> ''),
                                list_filter(string_split(f[3], '.'), lambda x: x <> ''))) AS m
  FROM three
),
bad AS (SELECT DISTINCT id FROM mols JOIN molecule_props p
        ON p.smiles = regexp_replace(m, ':[0-9]+\\]', ']', 'g') AND NOT p.valid)
SELECT id,
  array_to_string(list_filter(string_split(regexp_replace(f[1], ':[0-9]+\\]', ']', 'g'), '.'), lambda x: x <> ''), '.')
    AS reactants,
  nullif(array_to_string(list_filter(string_split(regexp_replace(f[2], ':[0-9]+\\]', ']', 'g'), '.'),
                                     lambda x: x <> ''), '.'), '') AS reagents,
  array_to_string(list_filter(string_split(regexp_replace(f[3], ':[0-9]+\\]', ']', 'g'), '.'), lambda x: x <> ''), '.')
    AS products
FROM three WHERE id NOT IN (SELECT id FROM bad)
"""
