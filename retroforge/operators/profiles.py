"""Corpus profiles: per-source summaries, value frequencies and element shares.

All of these are aggregates with map-side partial aggregation, so a hot
source or document costs one partial row per task.  Shares over the whole
corpus are computed from a one-row total attached with a broadcast join of
that single row (its size is fixed, independent of the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.functions import smiles as S
from retroforge.session import cut_lineage
from retroforge.sources.imports import ACCEPTED_ROWS_SQL, reaction_rows
from retroforge.sources.tables import read_table


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    ``totals`` must be a global aggregate (exactly one row), so broadcasting it
    is always safe.
    """
    return df.join(F.broadcast(totals), how="cross")


def source_profile(rows: DataFrame, source: str = "source", key: str = "reaction_hash",
                   label: str = "classification", date: str = "date") -> DataFrame:
    """Per source: rows, share of all rows, distinct reactions, their share,
    unrecognized-class share and first and last date; plus an ``all`` row
    when there are at least two sources."""
    unrec = F.col(label).startswith("0.0 ").cast("int")
    agg = rows.rollup(source).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_distinct"),
        (F.avg(unrec) * 100).alias("pct_unrecognized"),
        F.min(date).alias("first_date"), F.max(date).alias("last_date"),
        F.grouping(source).alias("_total"))
    w = Window.partitionBy()  # the rollup result has one row per source plus one
    out = agg.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col(source)).alias("source"),
        "n_rows",
        (100.0 * F.col("n_rows") / F.max(F.when(F.col("_total") == 1, F.col("n_rows"))).over(w)).alias("pct_rows"),
        "n_distinct",
        (100.0 * F.col("n_distinct") / F.col("n_rows")).alias("pct_distinct"),
        "pct_unrecognized", "first_date", "last_date",
        F.col("_total"),
        F.sum(1 - F.col("_total")).over(w).alias("_n_sources"))
    return (out.filter((F.col("_total") == 0) | (F.col("_n_sources") >= 2))
            .drop("_total", "_n_sources"))


def with_reaction_hash(rows: DataFrame, col: str = "rsmi") -> DataFrame:
    return rows.withColumn("reaction_hash", S.reaction_hash(col))


def corpus_summary(rows: DataFrame, col: str = "rsmi", label: str = "classification") -> DataFrame:
    """Rows, unrecognized rows and share, rows with an isotope label and with deuterium."""
    iso = S.first_isotope(col)
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == F.lit(S.UNRECOGNIZED)).alias("n_unrecognized"),
        (100.0 * F.count_if(F.col(label) == F.lit(S.UNRECOGNIZED)) / F.count(F.lit(1))).alias("pct_unrecognized"),
        F.count_if(iso.isNotNull()).alias("n_isotope"),
        F.count_if(iso == F.lit("2H")).alias("n_deuterium"))


def value_counts(rows: DataFrame, col: str = "rsmi") -> DataFrame:
    """How many rows have each reactant, reagent and product molecule count."""
    r = F.col(col)
    counts = F.array(
        F.struct(F.lit("reactants").alias("role"), F.size(S.molecules(S.reactant_field(r))).alias("n")),
        F.struct(F.lit("reagents").alias("role"), F.size(S.molecules(S.reagent_field(r))).alias("n")),
        F.struct(F.lit("products").alias("role"), F.size(S.molecules(S.product_field(r))).alias("n")))
    return rows.select(F.inline(counts)).groupBy("role", "n").agg(F.count(F.lit(1)).alias("n_rows"))


def mapped_reactant_elements(col: str = "rsmi") -> F.Column:
    """Elements of every atom of the mapped reactant molecules of a reaction."""
    mapped = F.filter(S.molecules(S.reactant_field(col)), S.is_mapped)
    return F.flatten(F.transform(mapped, lambda m: S.elements(m, with_wildcard=False)))


def token_likelihoods(rows: DataFrame, col: str = "rsmi", limit: float = 1e-5) -> DataFrame:
    """Each element's share of all atoms in mapped reactants; rare below ``limit``.

    The per-element table has at most one row per element symbol, so the
    share computation runs over a tiny, bounded table.
    """
    counts = rows.select(F.explode(mapped_reactant_elements(col)).alias("element")) \
                 .groupBy("element").agg(F.count(F.lit(1)).alias("n_atoms"))
    w = Window.partitionBy()  # bounded by the number of element symbols
    share = F.col("n_atoms") / F.sum("n_atoms").over(w)
    return counts.select("element", "n_atoms", share.alias("share"), (share < limit).alias("rare"))


def approx_distinct_reactions(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct reactions per source.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    stated 5% bound at five standard errors.  The estimate is capped by the
    exact row count, which is always an upper bound.
    """
    agg = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("reaction_hash", rsd).alias("_est"))
    return agg.select("source", "n_rows", F.least("_est", "n_rows").alias("est_distinct"))


def stereo_source_profile(rows: DataFrame) -> DataFrame:
    """Source profile plus stereo-changing rows and the sum of each stereo flag.

    ``rows`` carries the source-profile columns and boolean flags
    ``has_stereo``, ``chiral_reagent``, ``stereo_centre_created``,
    ``stereo_centre_removed``, ``stereo_centre_outside``,
    ``potential_stereo`` and ``meso_product``.  A row is stereo-changing when
    it has a chirality mark and some centre changed.
    """
    flags = ["has_stereo", "chiral_reagent", "stereo_centre_created", "stereo_centre_removed",
             "stereo_centre_outside", "potential_stereo", "meso_product"]
    base = source_profile(rows)
    changing = F.col("has_stereo") & (F.col("stereo_centre_changes") > 0)
    extra = rows.rollup("source").agg(
        F.count_if(changing).alias("n_stereo"),
        (100.0 * F.count_if(changing) / F.count(F.lit(1))).alias("pct_stereo"),
        *[F.count_if(F.coalesce(F.col(f), F.lit(False))).alias(f"sum_{f}") for f in flags],
        F.grouping("source").alias("_total"))
    extra = extra.withColumn("source", F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("source"))) \
                 .drop("_total")
    return base.join(extra, on="source", how="left")


# ---- jobs -----------------------------------------------------------------------

def hashed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_reaction_hash(reaction_rows(spark, data_dir))


def source_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_profile(hashed_rows(spark, data_dir))


def corpus_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_summary(reaction_rows(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(reaction_rows(spark, data_dir))


def token_likelihoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_likelihoods(reaction_rows(spark, data_dir))


def approx_distinct_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_reactions(hashed_rows(spark, data_dir))


def stereo_source_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from retroforge.operators.graph import with_stereo_changes
    from retroforge.operators.molecules import annotate_molecules
    from retroforge.operators.reactions import stereo_marks
    rows = cut_lineage(hashed_rows(spark, data_dir))
    props = read_table(spark, data_dir, "molecule_props")
    flagged = with_stereo_changes(rows.withColumns(stereo_marks(F.col("rsmi")))).drop("rsmi")
    # Stored, as the profile reads its rows several times.
    return stereo_source_profile(cut_lineage(
        flagged.join(annotate_molecules(rows, props).select("id", "potential_stereo", "meso_product"), "id")))


# ---- reference SQL (DuckDB) ---------------------------------------------------

SOURCE_PROFILE_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
per AS (
  SELECT source, count(*) AS n_rows, count(DISTINCT reaction_hash) AS n_distinct,
         100.0 * avg(CASE WHEN classification LIKE '0.0 %' THEN 1 ELSE 0 END) AS pct_unrecognized,
         min(CASE WHEN year >= 1 THEN make_date(year, 1, 1) END) AS first_date,
         max(CASE WHEN year >= 1 THEN make_date(year, 1, 1) END) AS last_date
  FROM rx GROUP BY source
  UNION ALL
  SELECT 'all', count(*), count(DISTINCT reaction_hash),
         100.0 * avg(CASE WHEN classification LIKE '0.0 %' THEN 1 ELSE 0 END),
         min(CASE WHEN year >= 1 THEN make_date(year, 1, 1) END),
         max(CASE WHEN year >= 1 THEN make_date(year, 1, 1) END)
  FROM rx HAVING (SELECT count(DISTINCT source) FROM rx) >= 2
)
SELECT source, n_rows, 100.0 * n_rows / (SELECT count(*) FROM rx) AS pct_rows, n_distinct,
       100.0 * n_distinct / n_rows AS pct_distinct, pct_unrecognized, first_date, last_date
FROM per
"""

CORPUS_SUMMARY_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE classification = '0.0 Unrecognized') AS n_unrecognized,
       100.0 * count(*) FILTER (WHERE classification = '0.0 Unrecognized') / count(*) AS pct_unrecognized,
       count(*) FILTER (WHERE regexp_extract(rsmi, '\\[([0-9]+[A-Z][a-z]?)', 1) <> '') AS n_isotope,
       count(*) FILTER (WHERE regexp_extract(rsmi, '\\[([0-9]+[A-Z][a-z]?)', 1) = '2H') AS n_deuterium
FROM rx
"""

VALUE_COUNTS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
c AS (
  SELECT len(list_filter(string_split(split_part(rsmi, '>', 1), '.'), lambda x: x <> '')) AS reactants,
         len(list_filter(string_split(CASE WHEN length(rsmi) - length(replace(rsmi, '>', '')) >= 2
             THEN regexp_extract(rsmi, '^[^>]*>(.*)>[^>]*$', 1) ELSE '' END, '.'), lambda x: x <> '')) AS reagents,
         len(list_filter(string_split(regexp_extract(rsmi, '[^>]*$'), '.'), lambda x: x <> '')) AS products
  FROM rx
)
SELECT 'reactants' AS role, CAST(reactants AS INTEGER) AS n, count(*) AS n_rows FROM c GROUP BY 2
UNION ALL SELECT 'reagents', CAST(reagents AS INTEGER), count(*) FROM c GROUP BY 2
UNION ALL SELECT 'products', CAST(products AS INTEGER), count(*) FROM c GROUP BY 2
"""

TOKEN_LIKELIHOODS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
atoms AS (
  SELECT CASE WHEN t LIKE '[%' AND regexp_extract(t, '^\\[[0-9]*([A-Z][a-z]?)', 1) <> ''
              THEN regexp_extract(t, '^\\[[0-9]*([A-Z][a-z]?)', 1)
              WHEN t LIKE '[%' THEN upper(regexp_extract(t, '^\\[[0-9]*([a-z])', 1))
                     WHEN t IN ('b', 'c', 'n', 'o', 'p', 's') THEN upper(t) ELSE t END AS element
  FROM (SELECT unnest(regexp_extract_all(m, '(\\[[^\\]]*\\]|Cl|Br|[BCNOPSFIbcnops])', 1)) AS t
        FROM (SELECT unnest(list_filter(string_split(split_part(rsmi, '>', 1), '.'),
                                        lambda x: regexp_matches(x, ':[0-9]+\\]'))) AS m FROM rx))
)
SELECT element, count(*) AS n_atoms, count(*) / sum(count(*)) OVER () AS share,
       count(*) / sum(count(*)) OVER () < 1e-5 AS rare
FROM atoms GROUP BY element
"""
