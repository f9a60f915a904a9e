"""Template libraries: quality checks, support, codes, catalog and provenance.

The library is the ``template_runs`` table (one extracted template per
reaction) joined to the raw reactions by record id.  Everything is keyed by
template hash or reaction identity and computed with aggregates that combine
map-side; per-template lists (references) are built from a long
``(template, source id, multiplicity)`` form, so repeated ids are never
materialised row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.functions import graph as G
from retroforge.functions import smiles as S
from retroforge.functions.ordering import sorted_codes
from retroforge.operators.profiles import attach_totals
from retroforge.session import cut_lineage
from retroforge.sources.tables import read_table

OCCURRENCE_BINS = [(1, "0-5", 0, 5), (2, "5-10", 5, 10), (3, "10-20", 10, 20), (4, "20-50", 20, 50),
                   (5, "50-100", 50, 100), (6, "100-500", 100, 500), (7, "500-", 500, None)]

# Boilerplate removed from extraction errors before they are counted.
ERROR_PREFIXES = ("Template generation failed: ", "Template generation failed with message:")


def raw_by_id(raw: DataFrame) -> DataFrame:
    """One raw row per record id (copies of a record are identical)."""
    return raw.dropDuplicates(["rxn_id"])


def library_rows(runs: DataFrame) -> DataFrame:
    """Template rows with a template hash."""
    return runs.filter(F.col("template_hash").isNotNull())


def with_raw(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Attach ``mapped_rxn`` and ``loaded_at`` of each run's raw record."""
    r = raw_by_id(raw).select("rxn_id", "mapped_rxn", "loaded_at")
    return runs.join(r, "rxn_id", "left")


def outcome_matches(outcome, truth) -> F.Column:
    """An outcome reproduces when its molecules equal the true set."""
    return S.molecule_set(outcome) == truth


def reproduction_columns(outcomes: str = "outcomes", rxn: str = "mapped_rxn") -> dict:
    outs = F.coalesce(F.col(outcomes), F.array().cast("array<string>"))

    def any_outcome(matches) -> F.Column:
        return F.coalesce(S.let(S.true_reactant_set(rxn), lambda truth: F.exists(
            outs, lambda o: matches(F.coalesce(outcome_matches(o, truth), F.lit(False))))), F.lit(False))

    return {
        "n_outcomes": F.size(F.array_distinct(outs)),
        "gives_true": any_outcome(lambda same: same), "gives_other": any_outcome(lambda same: ~same),
    }


def template_reproduction(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Outcome count and whether outcomes include the recorded reactants or others."""
    cols = reproduction_columns()
    return with_raw(runs, raw).select("rxn_id", cols["n_outcomes"].cast("int").alias("n_outcomes"),
                                      cols["gives_true"].alias("gives_true"), cols["gives_other"].alias("gives_other"))


def template_quality_filter(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Why each row is rejected (null when accepted)."""
    cols = reproduction_columns()
    reason = (F.when(F.col("template_hash").isNull(), F.lit("no_template"))
              .when(F.col("template_error").isNull() & (F.col("n_products") > 1), F.lit("several_products"))
              .when(F.col("template_error").isNull() & ~cols["gives_true"], F.lit("not_reproduced")))
    out = with_raw(runs, raw).select("rxn_id", reason.alias("reason"))
    return out.withColumn("accepted", F.col("reason").isNull())


def passing_rows(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows with a template, one product pattern and an outcome equal to the true reactants."""
    cols = reproduction_columns()
    j = with_raw(library_rows(runs), raw)
    return j.filter((F.col("n_products") == 1) & cols["gives_true"]).drop("mapped_rxn")


def support_counts(rows: DataFrame, key: str = "template_hash") -> DataFrame:
    """Rows per template (partial aggregation, safe for hot templates)."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("support"))


def min_support_filter(rows: DataFrame, n: int = 10, key: str = "template_hash") -> DataFrame:
    """Support per row and whether it reaches ``n``."""
    out = rows.join(support_counts(rows, key), key, "left")
    return out.withColumn("kept", F.col("support") >= n)


def select_templates(runs: DataFrame, raw: DataFrame, min_support: int = 10) -> DataFrame:
    """Passing rows with their support and library ('kept' or 'discarded')."""
    rows = min_support_filter(passing_rows(runs, raw), min_support)
    return rows.select("rxn_id", "template_hash", "retro_template", "support",
                       F.when(F.col("kept"), F.lit("kept")).otherwise(F.lit("discarded")).alias("library"))


def quality_report(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows rejected by each quality rule, one row per rule (rules overlap)."""
    cols = reproduction_columns()
    j = with_raw(runs, raw)
    agg = j.agg(F.count_if(F.col("template_hash").isNull()).alias("no_template"),
                F.count_if(F.col("template_hash").isNotNull() & (F.col("n_products") != 1)).alias("not_one_product"),
                F.count_if(F.col("template_hash").isNotNull() & ~cols["gives_true"]).alias("not_reproduced"))
    return agg.unpivot([], agg.columns, "rule", "n_rows")


def library_summary(selected: DataFrame) -> DataFrame:
    """Rows and distinct templates of the kept and discarded libraries (both present)."""
    spark = selected.sparkSession
    libs = spark.createDataFrame([("kept",), ("discarded",)], "library string")
    agg = selected.groupBy("library").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_distinct("template_hash").alias("n_templates"))
    out = libs.join(agg, "library", "left")
    return out.select("library", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                      F.coalesce("n_templates", F.lit(0)).alias("n_templates"))


def error_categories(runs: DataFrame) -> DataFrame:
    """Failed extractions (null template text) counted by error category."""
    err = F.coalesce(F.col("template_error"), F.lit(""))
    cleaned = err
    for prefix in ERROR_PREFIXES:
        cleaned = F.replace(cleaned, F.lit(prefix), F.lit(""))
    cleaned = F.trim(F.regexp_replace(F.replace(cleaned, F.lit("\n"), F.lit("\t")), r"^\s+|\s+$", ""))
    category = (F.when(err.contains("too many unmapped atoms"), F.lit("Too many unmapped atoms"))
                .when(err.contains("consistent tetrahedral mapping"), F.lit("Consistent tetrahedral mapping"))
                .otherwise(cleaned))
    return runs.filter(F.col("retro_template").isNull()).groupBy(category.alias("category")) \
               .agg(F.count(F.lit(1)).alias("n_rows"))


def occurrence_histogram(runs: DataFrame) -> DataFrame:
    """Error-free templates by support in fixed bins; all seven bins present."""
    spark = runs.sparkSession
    ok = runs.filter(F.col("template_error").isNull() & F.col("template_hash").isNotNull())
    support = support_counts(ok)
    binned = support.select(F.when(F.col("support") < 5, 1).when(F.col("support") < 10, 2)
                            .when(F.col("support") < 20, 3).when(F.col("support") < 50, 4)
                            .when(F.col("support") < 100, 5).when(F.col("support") < 500, 6)
                            .otherwise(7).alias("bin_no"))
    counts = binned.groupBy("bin_no").agg(F.count(F.lit(1)).alias("n_templates"))
    bins = spark.createDataFrame([(b, name) for b, name, _lo, _hi in OCCURRENCE_BINS], "bin_no int, bin string")
    out = bins.join(counts, "bin_no", "left")
    return out.select("bin_no", "bin", F.coalesce("n_templates", F.lit(0)).cast("long").alias("n_templates"))


def extraction_summary(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Successes, failures, distinct templates and reproduction counts."""
    cols = reproduction_columns()
    j = with_raw(runs, raw)
    success = F.col("template_error").isNull()
    return j.agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(success).alias("n_success"),
        F.count_if(~success).alias("n_failure"),
        (100.0 * F.count_if(success) / F.count(F.lit(1))).alias("pct_success"),
        (100.0 * F.count_if(~success) / F.count(F.lit(1))).alias("pct_failure"),
        F.count_distinct(F.when(success, F.col("template_hash"))).alias("n_templates"),
        F.count_if(success & cols["gives_true"]).alias("n_true"),
        F.count_if(success & cols["gives_other"]).alias("n_other"))


def encode_labels(rows: DataFrame, key: str = "template_hash") -> DataFrame:
    """Dense codes in sorted hash order attached to every row."""
    codes = sorted_codes(rows, key, "template_code")
    return rows.join(codes, key, "inner")


def source_records(raw: DataFrame) -> DataFrame:
    """Distinct raw records with text: ``(src_id, reaction_hash)``."""
    r = raw.filter(F.col("mapped_rxn").isNotNull()).dropDuplicates(["rxn_id"])
    return r.select(F.col("rxn_id").alias("src_id"), S.reaction_hash("mapped_rxn").alias("reaction_hash"))


def reference_counts(lib: DataFrame, raw: DataFrame) -> DataFrame:
    """Long form of template provenance: ``(template_hash, src_id, m)``.

    ``m`` is how many library rows of the template share that source's
    reaction, i.e. how often ``src_id`` repeats in the template's references.
    """
    src = source_records(raw)
    own = lib.select("rxn_id", "template_hash").join(
        src.withColumnRenamed("src_id", "rxn_id"), "rxn_id", "inner")
    per_reaction = own.groupBy("template_hash", "reaction_hash").agg(F.count(F.lit(1)).alias("m"))
    return per_reaction.join(src, "reaction_hash", "inner").select("template_hash", "src_id", "m")


def template_references(lib: DataFrame, raw: DataFrame) -> DataFrame:
    """Per template, the sorted source ids of all its reactions, repeats kept."""
    long = reference_counts(lib, raw)
    agg = long.groupBy("template_hash").agg(F.array_sort(F.collect_list(F.struct("src_id", "m"))).alias("_r"),
                                             F.sum("m").alias("count"))
    refs = F.flatten(F.transform("_r", lambda x: F.array_repeat(x["src_id"], x["m"].cast("int"))))
    out = agg.select("template_hash", refs.alias("references"), F.col("count").cast("long").alias("count"))
    templates = lib.select("template_hash").distinct()
    full = templates.join(out, "template_hash", "left")
    return full.select("template_hash", F.coalesce("references", F.array().cast("array<string>")).alias("references"),
                       F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def first_rows(lib: DataFrame, raw: DataFrame) -> DataFrame:
    """The first row's template text per template, rows ordered by load time then id."""
    loaded = raw.groupBy("rxn_id").agg(F.min("loaded_at").alias("loaded_at"))
    j = lib.join(loaded, "rxn_id", "left")
    return j.groupBy("template_hash").agg(F.min_by("retro_template", load_order()).alias("retro_template"))


def load_order() -> F.Column:
    """Library rows by the load time of their raw record, those without one last, then by id."""
    return F.struct(F.col("loaded_at").isNull(), "loaded_at", "rxn_id")


def template_catalog(lib: DataFrame, raw: DataFrame) -> DataFrame:
    """One catalog record per template for the expansion model."""
    codes = sorted_codes(lib, "template_hash", "index")
    first = first_rows(lib, raw)
    refs = template_references(lib, raw)
    out = codes.join(first, "template_hash").join(refs, "template_hash")
    return out.select(F.col("template_hash").alias("_id"), F.col("index").cast("long").alias("index"),
                      F.col("retro_template").alias("reaction_smarts"), "references", "count",
                      F.lit("templates").alias("template_set"), F.lit(False).alias("dimer_only"),
                      F.lit(False).alias("intra_only"), F.lit("").alias("necessary_reagent"))


def unique_templates(lib: DataFrame, raw: DataFrame) -> DataFrame:
    """Code, hash, first template text and total provenance count per template."""
    codes = sorted_codes(lib, "template_hash", "template_code")
    first = first_rows(lib, raw)
    # Sources are counted for each reaction first, so no row is made for each of them.
    sources = source_records(raw)
    counts = sources.groupBy("reaction_hash").agg(F.count(F.lit(1)).alias("n"))
    own = lib.select("rxn_id", "template_hash").join(sources.withColumnRenamed("src_id", "rxn_id"), "rxn_id")
    occ = own.groupBy("template_hash", "reaction_hash").agg(F.count(F.lit(1)).alias("m")).join(counts, "reaction_hash") \
             .groupBy("template_hash").agg(F.sum(F.col("m") * F.col("n")).alias("library_occurence"))
    out = codes.join(first, "template_hash").join(occ, "template_hash", "left")
    return out.select("template_code", "template_hash", "retro_template",
                      F.coalesce("library_occurence", F.lit(0)).cast("long").alias("library_occurence"))


def template_cards(lib: DataFrame, raw: DataFrame, metadata: Sequence[str] = ("classification",)) -> DataFrame:
    """``unique_templates`` with what helps to judge a template.

    That is: the ``metadata`` columns of the raw record of the template's first library row,
    ``n_rows`` (library rows) and ``reagents``, the number of those rows that record each reagent molecule.
    """
    texts = raw_by_id(raw).select("rxn_id", "loaded_at", "mapped_rxn", *metadata)
    rows = lib.select("rxn_id", "template_hash").join(texts, "rxn_id", "left")
    cards = rows.groupBy("template_hash").agg(*[F.min_by(c, load_order()).alias(c) for c in metadata],
                                              F.count(F.lit(1)).alias("n_rows"))
    molecules = F.array_distinct(S.molecules(S.unmap(S.reagent_field("mapped_rxn"))))
    reagents = (rows.select("template_hash", F.explode(molecules).alias("molecule"))
                .groupBy("template_hash", "molecule").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("template_hash").agg(F.map_from_entries(F.collect_list(F.struct("molecule", "n"))).alias("reagents")))
    out = unique_templates(lib, raw).join(cards, "template_hash").join(reagents, "template_hash", "left")
    return out.select("template_code", "template_hash", "retro_template", *metadata, "library_occurence", "n_rows",
                      F.coalesce("reagents", F.create_map().cast("map<string,bigint>")).alias("reagents"))


def library_backtest(selected: DataFrame, raw: DataFrame, min_support: int = 10) -> DataFrame:
    """How well the library of all earlier years covers each year's rows.

    ``n_known`` rows have a template of an earlier year, ``n_covered`` one with at least
    ``min_support`` earlier rows.  Rows without a year are left out.
    """
    years = raw_by_id(raw).filter(F.col("year") >= 1).select("rxn_id", "year")
    per_year = selected.join(years, "rxn_id").groupBy("template_hash", "year").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("template_hash").orderBy("year")) - F.col("n")
    out = per_year.withColumn("earlier", earlier).groupBy("year").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("earlier") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.when(F.col("earlier") >= min_support, F.col("n")).otherwise(0)).alias("n_covered"))
    return out.withColumn("pct_covered", 100.0 * F.col("n_covered") / F.col("n_rows"))


def augment_flipped(lib: DataFrame) -> DataFrame:
    """Add mirror-image templates of single-stereocentre templates whose new
    hash is not already a template of the selected rows."""
    sel = lib.select("rxn_id", "retro_template", "template_hash")
    eligible = sel.filter(S.stereo_centres("retro_template") == 1)
    flipped = eligible.select("rxn_id", S.flip_stereo("retro_template").alias("retro_template"))
    flipped = flipped.withColumn("template_hash", F.sha2(F.col("retro_template"), 256))
    existing = sel.select("template_hash").distinct()
    new = flipped.join(existing, "template_hash", "left_anti")
    return (sel.withColumn("flipped_stereo", F.lit(False))
            .unionByName(new.withColumn("flipped_stereo", F.lit(True)))
            .select("rxn_id", "flipped_stereo", "retro_template", "template_hash"))


def ring_library(selected: DataFrame, raw: DataFrame) -> DataFrame:
    """Kept rows whose reaction forms a ring; support is not recounted.

    Only reactions of kept rows are read as graphs.
    """
    kept = cut_lineage(selected.filter(F.col("library") == "kept").select("rxn_id", "template_hash", "support"))
    texts = raw_by_id(raw.filter(F.col("mapped_rxn").isNotNull()).join(kept.select("rxn_id"), "rxn_id", "left_semi"))
    rings = texts.select("rxn_id", G.reaction_changes("mapped_rxn")["ring_breaker"].alias("ring_breaker"))
    return kept.join(rings.filter("ring_breaker"), "rxn_id", "left_semi")


def reshape_columns(df: DataFrame, keep: Sequence[str], names: dict[str, str] | None = None,
                    constants: dict | None = None) -> DataFrame:
    """The columns ``keep``, in that order, renamed all at once (so names can be
    swapped); a column that ``df`` lacks takes its value from ``constants``."""
    names, constants = names or {}, constants or {}
    return df.select(*[(F.col(c) if c in df.columns else F.lit(constants[c])).alias(names.get(c, c)) for c in keep])


def published_library(selected: DataFrame, raw: DataFrame) -> DataFrame:
    """The kept library in the layout that model training reads.

    Only reactions of kept rows are read as graphs.
    """
    kept = selected.filter(F.col("library") == "kept")
    texts = raw_by_id(raw.join(kept.select("rxn_id"), "rxn_id", "left_semi")).select(
        "rxn_id", "mapped_rxn", S.reaction_hash("mapped_rxn").alias("reaction_hash"),
        S.clean_class("classification").alias("class"), G.reaction_changes("mapped_rxn")["ring_breaker"].alias("ring_breaker"))
    return reshape_columns(
        kept.join(texts, "rxn_id"),
        ["mapped_rxn", "reaction_hash", "class", "ring_breaker", "retro_template", "template_hash"],
        {"mapped_rxn": "reaction_smiles", "class": "classification"})


def split_libraries(selected: DataFrame) -> tuple[DataFrame, DataFrame]:
    return selected.filter(F.col("library") == "kept"), selected.filter(F.col("library") == "discarded")


# ---- jobs -----------------------------------------------------------------------

def _runs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "template_runs")


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "raw_reactions")


def template_reproduction_job(spark: SparkSession, d: str) -> DataFrame:
    return template_reproduction(_runs(spark, d), _raw(spark, d))


def template_quality_filter_job(spark: SparkSession, d: str) -> DataFrame:
    return template_quality_filter(_runs(spark, d), _raw(spark, d))


def template_cards_job(spark: SparkSession, d: str) -> DataFrame:
    cards = template_cards(library_rows(_runs(spark, d)), _raw(spark, d))
    return cards.withColumn("classification", S.clean_class("classification"))


def library_backtest_job(spark: SparkSession, d: str) -> DataFrame:
    return library_backtest(select_templates(_runs(spark, d), _raw(spark, d)), _raw(spark, d))


def min_support_filter_job(spark: SparkSession, d: str) -> DataFrame:
    rows = library_rows(_runs(spark, d))
    return min_support_filter(rows).select("rxn_id", "template_hash", "support", "kept")


def select_templates_job(spark: SparkSession, d: str) -> DataFrame:
    return select_templates(_runs(spark, d), _raw(spark, d))


def library_summary_job(spark: SparkSession, d: str) -> DataFrame:
    return library_summary(select_templates(_runs(spark, d), _raw(spark, d)))


def error_categories_job(spark: SparkSession, d: str) -> DataFrame:
    return error_categories(_runs(spark, d))


def occurrence_histogram_job(spark: SparkSession, d: str) -> DataFrame:
    return occurrence_histogram(_runs(spark, d))


def extraction_summary_job(spark: SparkSession, d: str) -> DataFrame:
    return extraction_summary(_runs(spark, d), _raw(spark, d))


def encode_labels_job(spark: SparkSession, d: str) -> DataFrame:
    return encode_labels(library_rows(_runs(spark, d))).select("rxn_id", "template_hash", "template_code")


def template_references_job(spark: SparkSession, d: str) -> DataFrame:
    return template_references(library_rows(_runs(spark, d)), _raw(spark, d))


def template_catalog_job(spark: SparkSession, d: str) -> DataFrame:
    return template_catalog(library_rows(_runs(spark, d)), _raw(spark, d))


def unique_templates_job(spark: SparkSession, d: str) -> DataFrame:
    return unique_templates(library_rows(_runs(spark, d)), _raw(spark, d))


def augment_flipped_job(spark: SparkSession, d: str) -> DataFrame:
    return augment_flipped(library_rows(_runs(spark, d)))


def ring_library_job(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    return ring_library(select_templates(_runs(spark, d), raw), raw)


def published_library_job(spark: SparkSession, d: str) -> DataFrame:
    return published_library(select_templates(_runs(spark, d), _raw(spark, d)), _raw(spark, d))


def write_catalog(catalog: DataFrame, path: str) -> None:
    """The template catalog as JSON records."""
    catalog.write.json(path)


def write_unique_templates(table: DataFrame, path: str) -> None:
    """Tab-separated text with header, ordered by template code within and across the part files."""
    (table.orderBy("template_code").write
     .option("header", True).option("sep", "\t").option("escape", '"').csv(path))


def write_libraries(selected: DataFrame, path: str) -> None:
    """Kept and discarded libraries as Parquet, partitioned by library."""
    selected.write.partitionBy("library").parquet(path)


# ---- reference SQL (DuckDB) ---------------------------------------------------

_RAW1 = "(SELECT DISTINCT ON (rxn_id) rxn_id, mapped_rxn, loaded_at FROM raw_reactions)"
_TRUTH = ("list_sort(list_distinct(list_transform(list_filter(string_split(split_part(r.mapped_rxn, '>', 1), '.'), "
          "lambda x: x <> ''), lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g'))))")
_MATCH = f"list_sort(list_distinct(list_filter(string_split(o, '.'), lambda x: x <> ''))) = {_TRUTH}"

TEMPLATE_REPRODUCTION_SQL = f"""
SELECT t.rxn_id, CAST(coalesce(len(list_distinct(t.outcomes)), 0) AS INTEGER) AS n_outcomes,
       coalesce(len(list_filter(t.outcomes, lambda o: coalesce({_MATCH}, false))) > 0, false) AS gives_true,
       coalesce(len(list_filter(t.outcomes, lambda o: NOT coalesce({_MATCH}, false))) > 0, false) AS gives_other
FROM template_runs t LEFT JOIN {_RAW1} r USING (rxn_id)
"""

SELECT_TEMPLATES_SQL = f"""
WITH p AS (
  SELECT t.* FROM template_runs t LEFT JOIN {_RAW1} r USING (rxn_id)
  WHERE t.template_hash IS NOT NULL AND t.n_products = 1
    AND coalesce(len(list_filter(t.outcomes, lambda o: coalesce({_MATCH}, false))) > 0, false)
)
SELECT rxn_id, template_hash, retro_template, count(*) OVER (PARTITION BY template_hash) AS support,
       CASE WHEN count(*) OVER (PARTITION BY template_hash) >= 10 THEN 'kept' ELSE 'discarded' END AS library
FROM p
"""

LIBRARY_BACKTEST_SQL = f"""
WITH s AS (
  SELECT s.template_hash, r.year FROM ({SELECT_TEMPLATES_SQL}) s
  JOIN (SELECT DISTINCT rxn_id, year FROM raw_reactions WHERE year >= 1) r USING (rxn_id)
),
e AS (SELECT a.year, (SELECT count(*) FROM s b WHERE b.template_hash = a.template_hash AND b.year < a.year) AS earlier FROM s a)
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE earlier > 0) AS n_known,
       count(*) FILTER (WHERE earlier >= 10) AS n_covered, 100.0 * count(*) FILTER (WHERE earlier >= 10) / count(*) AS pct_covered
FROM e GROUP BY year
"""

TEMPLATE_QUALITY_FILTER_SQL = f"""
SELECT t.rxn_id, r2.reason, r2.reason IS NULL AS accepted
FROM template_runs t LEFT JOIN {_RAW1} r USING (rxn_id),
LATERAL (SELECT CASE WHEN t.template_hash IS NULL THEN 'no_template'
                     WHEN t.template_error IS NULL AND t.n_products > 1 THEN 'several_products'
                     WHEN t.template_error IS NULL
                          AND NOT coalesce(len(list_filter(t.outcomes, lambda o: coalesce({_MATCH}, false))) > 0, false)
                     THEN 'not_reproduced' END AS reason) r2
"""

MIN_SUPPORT_FILTER_SQL = """
SELECT rxn_id, template_hash, count(*) OVER (PARTITION BY template_hash) AS support,
       count(*) OVER (PARTITION BY template_hash) >= 10 AS kept
FROM template_runs WHERE template_hash IS NOT NULL
"""

ERROR_CATEGORIES_SQL = """
SELECT CASE WHEN contains(e, 'too many unmapped atoms') THEN 'Too many unmapped atoms'
            WHEN contains(e, 'consistent tetrahedral mapping') THEN 'Consistent tetrahedral mapping'
            ELSE trim(replace(replace(replace(e, 'Template generation failed: ', ''),
                                      'Template generation failed with message:', ''), chr(10), chr(9)),
                      ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS category,
       count(*) AS n_rows
FROM (SELECT coalesce(template_error, '') AS e FROM template_runs WHERE retro_template IS NULL)
GROUP BY 1
"""

OCCURRENCE_HISTOGRAM_SQL = """
WITH s AS (SELECT template_hash, count(*) AS support FROM template_runs
           WHERE template_error IS NULL AND template_hash IS NOT NULL GROUP BY 1),
b AS (SELECT * FROM (VALUES (1, '0-5', 0, 5), (2, '5-10', 5, 10), (3, '10-20', 10, 20), (4, '20-50', 20, 50),
                            (5, '50-100', 50, 100), (6, '100-500', 100, 500), (7, '500-', 500, 1000000000000))
      AS v(bin_no, bin, lo, hi))
SELECT bin_no, bin, count(s.template_hash) AS n_templates
FROM b LEFT JOIN s ON s.support >= b.lo AND s.support < b.hi
GROUP BY bin_no, bin
"""

EXTRACTION_SUMMARY_SQL = f"""
SELECT count(*) AS n_runs, count(*) FILTER (WHERE template_error IS NULL) AS n_success,
       count(*) FILTER (WHERE template_error IS NOT NULL) AS n_failure,
       100.0 * count(*) FILTER (WHERE template_error IS NULL) / count(*) AS pct_success,
       100.0 * count(*) FILTER (WHERE template_error IS NOT NULL) / count(*) AS pct_failure,
       count(DISTINCT template_hash) FILTER (WHERE template_error IS NULL) AS n_templates,
       count(*) FILTER (WHERE template_error IS NULL AND
            coalesce(len(list_filter(t.outcomes, lambda o: coalesce({_MATCH}, false))) > 0, false)) AS n_true,
       count(*) FILTER (WHERE template_error IS NULL AND
            coalesce(len(list_filter(t.outcomes, lambda o: NOT coalesce({_MATCH}, false))) > 0, false)) AS n_other
FROM template_runs t LEFT JOIN {_RAW1} r USING (rxn_id)
"""

ENCODE_LABELS_SQL = """
SELECT rxn_id, template_hash,
       CAST(dense_rank() OVER (ORDER BY template_hash) - 1 AS INTEGER) AS template_code
FROM template_runs WHERE template_hash IS NOT NULL
"""

_SRC = """
src AS (
  SELECT rxn_id AS src_id,
         array_to_string(list_sort(list_transform(
             list_filter(string_split(split_part(mapped_rxn, '>', 1), '.'), lambda x: x <> ''),
             lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g'))), '.') || '>>' ||
         array_to_string(list_sort(list_transform(
             list_filter(string_split(regexp_extract(mapped_rxn, '[^>]*$'), '.'), lambda x: x <> ''),
             lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g'))), '.') AS reaction_hash
  FROM (SELECT DISTINCT ON (rxn_id) * FROM raw_reactions WHERE mapped_rxn IS NOT NULL)
),
lib AS (SELECT * FROM template_runs WHERE template_hash IS NOT NULL),
refs AS (
  SELECT lib.template_hash, s2.src_id
  FROM lib JOIN src s1 ON s1.src_id = lib.rxn_id JOIN src s2 ON s2.reaction_hash = s1.reaction_hash
)
"""

TEMPLATE_REFERENCES_SQL = f"""
WITH {_SRC}
SELECT t.template_hash, coalesce(list_sort(list(r.src_id) FILTER (WHERE r.src_id IS NOT NULL)), []) AS references,
       count(r.src_id) AS count
FROM (SELECT DISTINCT template_hash FROM lib) t LEFT JOIN refs r USING (template_hash)
GROUP BY t.template_hash
"""

UNIQUE_TEMPLATES_SQL = f"""
WITH {_SRC},
firsts AS (
  SELECT lib.template_hash, arg_min_null(lib.retro_template, (l.loaded_at, lib.rxn_id)) AS retro_template
  FROM lib LEFT JOIN (SELECT rxn_id, min(loaded_at) AS loaded_at FROM raw_reactions GROUP BY 1) l USING (rxn_id)
  GROUP BY 1
),
occ AS (SELECT template_hash, count(*) AS n FROM refs GROUP BY 1)
SELECT CAST(dense_rank() OVER (ORDER BY f.template_hash) - 1 AS INTEGER) AS template_code, f.template_hash,
       f.retro_template, coalesce(occ.n, 0) AS library_occurence
FROM firsts f LEFT JOIN occ USING (template_hash)
"""

AUGMENT_FLIPPED_SQL = """
WITH sel AS (SELECT rxn_id, retro_template, template_hash FROM template_runs WHERE template_hash IS NOT NULL),
fl AS (
  SELECT rxn_id, replace(replace(replace(retro_template, '@@', chr(1)), '@', '@@'), chr(1), '@') AS retro_template
  FROM sel WHERE len(regexp_extract_all(split_part(retro_template, '>>', 1), '[^@]@{1,2}[^@]')) = 1
)
SELECT rxn_id, false AS flipped_stereo, retro_template, template_hash FROM sel
UNION ALL
SELECT rxn_id, true, retro_template, sha256(retro_template) FROM fl
WHERE sha256(retro_template) NOT IN (SELECT template_hash FROM sel)
"""

LIBRARY_SUMMARY_SQL = f"""
WITH s AS ({SELECT_TEMPLATES_SQL}),
l AS (SELECT * FROM (VALUES ('kept'), ('discarded')) v(library))
SELECT l.library, count(s.rxn_id) AS n_rows, count(DISTINCT s.template_hash) AS n_templates
FROM l LEFT JOIN s USING (library) GROUP BY l.library
"""
