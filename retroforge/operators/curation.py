"""Reaction selection: the two filter stages, relabelling and de-duplication.

Stage one applies structural rules to every imported reaction.  Stage two's
rules (content, product-size band, rare elements, sibling products) are all
evaluated on the stage-one survivors and applied together, so each operator
here can return a flag instead of filtering: chaining them would shift the
quantiles and element shares.

Corpus-wide statistics (two quantiles, element shares) are global aggregates
with a bounded result, attached back to rows by a broadcast of that small
result.  Grouping by reaction identity uses partial aggregation (``min_by``,
counts) instead of windows, so a reaction reported thousands of times costs
one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.functions import graph as G
from retroforge.functions import smiles as S
from retroforge.operators import graph as GO
from retroforge.operators.molecules import molecule_occurrences
from retroforge.operators.profiles import attach_totals, mapped_reactant_elements, with_reaction_hash
from retroforge.operators.reactions import component_counts, widow_atoms
from retroforge.session import cut_lineage
from retroforge.sources.imports import ACCEPTED_ROWS_SQL, reaction_rows
from retroforge.sources.tables import read_table

BANNED_CLASS_PREFIXES = ("11.", "12.")


def filter_rows(df: DataFrame, indicators: Sequence[str] = (), condition: str | None = None,
                dropped_to: str | None = None) -> DataFrame:
    """Rows whose ``indicators`` are all true and for which the SQL ``condition`` holds; null is not true.

    With ``dropped_to``, a new folder, all other rows are written there with ``failed``: the
    names of the indicators that are not true, and the condition if it does not hold.
    """
    tests = {name: F.col(name) for name in indicators} | ({condition: F.expr(condition)} if condition else {})
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in tests.items()]))
    failed = failed.cast("array<string>")
    if dropped_to:
        df = cut_lineage(df)
        df.withColumn("failed", failed).filter(F.size("failed") > 0).write.parquet(dropped_to)
    # A filter would move below the columns that it asks for and compute them twice.
    kept = F.explode(F.when(F.size(failed) == 0, F.array(F.lit(True))))
    return df.select("*", kept.alias("_kept")).drop("_kept")


def molecule_marks(rows: DataFrame, props: DataFrame, col: str = "rsmi") -> DataFrame:
    """``id``, ``invalid_reactant`` and ``radical`` for reactions that hold such a molecule; others have no row."""
    if "unmapped_radical" not in props.columns:  # stage one asks for validity alone
        props = props.withColumn("unmapped_radical", F.lit(False))
    marked = props.filter(~F.coalesce("valid", F.lit(True)) | F.coalesce("unmapped_radical", F.lit(False)))
    found = molecule_occurrences(rows, col).join(marked.select("smiles", "valid", "unmapped_radical"), "smiles")
    return found.groupBy("id").agg(F.bool_or((F.col("field") == 0) & ~F.coalesce("valid", F.lit(True))).alias("invalid_reactant"),
                                   F.bool_or(F.coalesce("unmapped_radical", F.lit(False))).alias("radical"))


def with_molecule_marks(measured: DataFrame, rows: DataFrame, props: DataFrame, col: str) -> DataFrame:
    """``measured`` with the columns of ``molecule_marks``, false where there is none.

    A reaction that lost a reactant while it was processed (``has_unsanitizable_reactants``,
    where ``rows`` has that column) counts as one with an invalid reactant.
    """
    lost = F.col("has_unsanitizable_reactants") if "has_unsanitizable_reactants" in measured.columns else F.lit(False)
    return measured.join(molecule_marks(rows, props, col), "id", "left").withColumns({
        "invalid_reactant": F.coalesce("invalid_reactant", F.lit(False)) | F.coalesce(lost, F.lit(False)),
        "radical": F.coalesce("radical", F.lit(False))})


def structural_columns(r: Column) -> dict[str, Column]:
    """Component counts and mapping defects of a reaction text, as stage one asks for them."""
    counts = component_counts(r)
    del counts["n_reagents"]
    return counts | {"unmapped_prod_atoms": S.unmapped_heavy_atoms(S.product_field(r)), "widow_atoms": widow_atoms(r)}


def structural_hits(max_reactants: int = 5, max_unmapped: int = 3, max_widows: int = 5) -> dict[str, Column]:
    """Stage one: for each rule, whether it rejects a row with ``structural_columns`` and ``invalid_reactant``."""
    return {"several_or_no_products": F.col("n_products") != 1,
            "no_mapped_product": F.col("n_mapped_products") == 0,
            "no_reactant": F.col("n_reactants") == 0,
            "no_mapped_reactant": F.col("n_mapped_reactants") == 0,
            "too_many_mapped_reactants": F.col("n_mapped_reactants") > max_reactants,
            "too_many_unmapped_product_atoms": F.col("unmapped_prod_atoms") > max_unmapped,
            "too_many_widow_atoms": F.col("widow_atoms") > max_widows,
            "invalid_reactant": F.col("invalid_reactant")}


def any_rule(hits: dict[str, Column]) -> Column:
    return reduce(or_, hits.values())


def structural_filter(rows: DataFrame, props: DataFrame, max_reactants: int = 5, max_unmapped: int = 3,
                      max_widows: int = 5, col: str = "rsmi") -> DataFrame:
    """Stage one: component counts, mapping defects and the pass flag."""
    columns = structural_columns(F.col(col))
    lost = [c for c in ("has_unsanitizable_reactants",) if c in rows.columns]
    measured = rows.select("id", *lost, *[c.alias(name) for name, c in columns.items()])
    marked = with_molecule_marks(measured, rows, props, col)
    return marked.select("id", *columns, (~any_rule(structural_hits(max_reactants, max_unmapped, max_widows))).alias("passed"))


def content_columns(r: Column) -> dict[str, Column]:
    """What stage two asks of a reaction text; ``changes`` is read from its graph once."""
    sides = S.reaction_hash(r)
    return {"changes": G.reaction_changes(r), "max_rings": GO.ring_count_columns(r)["max_rings"],
            "same_sides": F.substring_index(sides, ">>", 1) == F.substring_index(sides, ">>", -1),
            "wildcard": r.contains("*")}


def content_hits(max_dynamic: int = 10, max_rings: int = 12, banned=BANNED_CLASS_PREFIXES) -> dict[str, Column]:
    """Stage two, row-local rules: whether each rejects a row with ``content_columns`` and ``radical``."""
    cls = F.trim(F.col("classification"))
    in_banned = reduce(or_, [F.coalesce(cls.startswith(prefix), F.lit(False)) for prefix in banned], F.lit(False))
    return {"same_sides": F.col("same_sides"), "wildcard": F.col("wildcard"), "radical": F.col("radical"),
            "banned_class": in_banned, "repeated_maps": ~F.col("changes.maps_unique"),
            "too_many_changed_bonds": F.col("changes.n_dynamic") > max_dynamic,
            "too_many_rings": F.col("max_rings") > max_rings}


def content_filter(rows: DataFrame, props: DataFrame, max_dynamic: int = 10, max_rings: int = 12,
                   banned=BANNED_CLASS_PREFIXES, col: str = "rsmi") -> DataFrame:
    """Stage two, row-local rules: ``n_dynamic``, ``max_rings`` and ``rejected``."""
    measured = rows.select("id", "classification", *[c.alias(name) for name, c in content_columns(F.col(col)).items()])
    return with_molecule_marks(measured, rows, props, col).select(
        "id", F.col("changes.n_dynamic").alias("n_dynamic"), "max_rings",
        any_rule(content_hits(max_dynamic, max_rings, banned)).alias("rejected"))


def product_size(col: str = "rsmi") -> F.Column:
    """Heavy (non-hydrogen) atoms of all product molecules; '*' does not count."""
    return S.heavy_atom_count(S.product_field(col))


def quantile_band_filter(rows: DataFrame, lo: float = 0.03, hi: float = 0.97, col: str = "rsmi") -> DataFrame:
    """Keep product sizes inside the inclusive band of two exact quantiles.

    ``percentile`` interpolates linearly between order statistics, like
    pandas.  Its buffer holds one entry per distinct value, and product sizes
    are small integers, so the aggregate stays small at any corpus size.
    """
    sized = rows.select("id", product_size(col).alias("product_size"))
    band = sized.agg(F.percentile("product_size", F.array(F.lit(lo), F.lit(hi))).alias("_q"))
    band = band.select(F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))
    out = attach_totals(sized, band)
    return out.select("id", "product_size", "lo", "hi",
                      F.col("product_size").between(F.col("lo"), F.col("hi")).alias("keep"))


def approx_size_band(rows: DataFrame, lo: float = 0.03, hi: float = 0.97, accuracy: int = 1000,
                     col: str = "rsmi") -> DataFrame:
    """The same band from a mergeable quantile sketch (``percentile_approx``).

    The rank error is at most ``1 / accuracy`` of the row count: 0.1% with the
    default, inside the 1% allowed.  Partial sketches merge without a sort.
    """
    sized = rows.select("id", product_size(col).alias("product_size"))
    band = sized.agg(F.percentile_approx("product_size", [lo, hi], accuracy).alias("_q"))
    band = band.select(F.col("_q")[0].cast("double").alias("lo"), F.col("_q")[1].cast("double").alias("hi"))
    out = attach_totals(sized, band)
    return out.select("id", "product_size", "lo", "hi",
                      F.col("product_size").between(F.col("lo"), F.col("hi")).alias("keep"))


def rare_elements(rows: DataFrame, limit: float = 1e-5, col: str = "rsmi") -> DataFrame:
    """One row holding the array of elements whose corpus share is below ``limit``.

    The per-element counts are bounded by the number of element symbols.
    """
    counts = rows.select(F.explode(mapped_reactant_elements(col)).alias("element")) \
                 .groupBy("element").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    with_total = attach_totals(counts, total)
    return with_total.agg(F.coalesce(F.collect_set(F.when(F.col("n") / F.col("_total") < limit, F.col("element"))),
                                     F.array().cast("array<string>")).alias("rare"))


def rare_token_filter(rows: DataFrame, limit: float = 1e-5, col: str = "rsmi",
                      label: str = "classification") -> DataFrame:
    """Reject unclassified rows whose mapped reactants hold a rare element."""
    rare = rare_elements(rows, limit, col)
    out = attach_totals(rows.select("id", label, mapped_reactant_elements(col).alias("_els")), rare)
    unclassified = S.clean_class(label) == F.lit(S.UNRECOGNIZED)
    return out.select("id", (unclassified & F.arrays_overlap("_els", "rare")).alias("rejected"))


def sibling_documents(rows: DataFrame, max_product_no: int = 2) -> DataFrame:
    """Distinct ``document_id`` of documents with a product numbered above ``max_product_no``
    (single digit after ``_P`` at the end of the id)."""
    digit = F.regexp_extract("id", r"_P([0-9])$", 1).cast("int")
    pos = F.expr("locate(concat('_', source, '_'), id)")
    document = F.when(pos > 0, F.expr("substring(id, 1, locate(concat('_', source, '_'), id) - 1)"))
    return (rows.filter(F.col("id").rlike(r"_P[0-9]$"))
            .select(document.alias("document_id"), digit.alias("_p"))
            .filter((F.col("_p") > max_product_no) & F.col("document_id").isNotNull())
            .select("document_id").distinct())


def sibling_filter(rows: DataFrame, max_product_no: int = 2) -> DataFrame:
    """Remove every row of a document that has a product numbered above ``max_product_no``."""
    return rows.join(sibling_documents(rows, max_product_no), "document_id", "left_anti").select("id", "document_id")


def relabel_and_dedup(rows: DataFrame, key: str = "reaction_hash", label: str = "classification",
                      order=("loaded_at", "id"), carry: Sequence[str] = ()) -> DataFrame:
    """One row per reaction: first record's id, majority class (ties to the
    class seen first), the number of records merged and the first record's
    ``carry`` columns.  Two partial aggregations; no window over a whole reaction group."""
    first = F.struct(*[F.col(c) for c in (*order, *carry)])
    per_class = rows.groupBy(key, label).agg(F.count(F.lit(1)).alias("_n"), F.min(first).alias("_first"))
    best = F.struct((-F.col("_n")).alias("neg"), F.col("_first").alias("first"))
    out = per_class.groupBy(key).agg(
        F.min_by(label, best).alias(label),
        F.min("_first").alias("_first_row"),
        F.sum("_n").alias("n_rows"))
    return out.select(key, F.col("_first_row.id").alias("id"), label, "n_rows",
                      *[F.col(f"_first_row.{c}").alias(c) for c in carry])


def provenance_index(rows: DataFrame, key: str | list[str] = "reaction_hash", order=("loaded_at", "id")) -> DataFrame:
    """Record ids per reaction (or per combination of several key columns) in load order.

    The list is the output format; upstream jobs can keep the long form
    ``(reaction_hash, id)`` instead when one reaction is very common.
    """
    item = F.struct(*[F.col(c) for c in order])
    keys = [key] if isinstance(key, str) else key
    out = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("_ids"))
    return out.select(*keys, F.transform("_ids", lambda x: x["id"]).alias("ids"),
                      F.size("_ids").alias("n_ids"))


def ring_size_profile(flags: DataFrame) -> DataFrame:
    """Count and share of ring-forming rows, and of each new ring size 3 to 7.

    ``flags`` has ``ring_made_size`` and ``ring_breaker`` per row.  All counts come
    from one aggregate, so the reactions are read once.
    """
    forming, n = F.col("ring_breaker"), F.col("n_rows")
    sizes = [F.struct(F.lit(size).alias("ring_size"), F.count_if(forming & (F.col("ring_made_size") == size)).alias("n_rows"))
             for size in range(3, 8)]
    totals = flags.agg(F.array(*sizes).alias("sizes"), F.count_if(forming).alias("n_ring_forming"),
                       (100.0 * F.count_if(forming) / F.count(F.lit(1))).alias("pct_ring_forming"))
    pct = F.when(F.col("n_ring_forming") > 0, 100.0 * n / F.col("n_ring_forming")).otherwise(F.lit(0.0))
    return totals.select("*", F.inline("sizes")).select("ring_size", "n_rows", pct.alias("pct"), "n_ring_forming", "pct_ring_forming")


def rule_counts(hits: dict[str, Column]) -> list[Column]:
    """Aggregates that count the rows each rule rejects, and those that any does."""
    return [F.count_if(hit).alias(name) for name, hit in (hits | {"any_rule": any_rule(hits)}).items()]


# ---- jobs -----------------------------------------------------------------------

def _props(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "molecule_props")


def structural_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return structural_filter(reaction_rows(spark, data_dir), _props(spark, data_dir))


def content_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_filter(reaction_rows(spark, data_dir), _props(spark, data_dir))


def quantile_band_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_band_filter(reaction_rows(spark, data_dir))


def approx_size_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_size_band(reaction_rows(spark, data_dir))


def rare_token_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rare_token_filter(reaction_rows(spark, data_dir))


def sibling_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sibling_filter(reaction_rows(spark, data_dir))


def relabel_and_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relabel_and_dedup(with_reaction_hash(reaction_rows(spark, data_dir)))


def provenance_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return provenance_index(with_reaction_hash(reaction_rows(spark, data_dir)))


def ring_size_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ring_size_profile(GO.flag_ring_forming(reaction_rows(spark, data_dir)))


def write_provenance(index: DataFrame, path: str) -> None:
    """The provenance lookup as JSON records ``{reaction_hash, ids, n_ids}``."""
    index.write.json(path)


# ---- reference SQL (DuckDB) ---------------------------------------------------

QUANTILE_BAND_FILTER_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
s AS (
  SELECT id, CAST(len(list_filter(regexp_extract_all(regexp_extract(rsmi, '[^>]*$'),
             '(\\[[^\\]]*\\]|Cl|Br|[BCNOPSFIbcnops])', 1),
             lambda t: NOT regexp_matches(t, '^\\[[0-9]*H[^a-z]'))) AS INTEGER) AS product_size
  FROM rx
),
q AS (SELECT quantile_cont(product_size, 0.03) AS lo, quantile_cont(product_size, 0.97) AS hi FROM s)
SELECT id, product_size, lo, hi, product_size BETWEEN lo AND hi AS keep FROM s, q
"""

SIBLING_FILTER_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
named AS (
  SELECT DISTINCT substring(id, 1, strpos(id, '_' || source || '_') - 1) AS document_id
  FROM rx
  WHERE regexp_matches(id, '_P[3-9]$') AND strpos(id, '_' || source || '_') > 0
)
SELECT id, document_id FROM rx
WHERE document_id IS NULL OR document_id NOT IN (SELECT document_id FROM named)
"""

RELABEL_AND_DEDUP_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
pc AS (
  SELECT reaction_hash, classification, count(*) AS n, min((loaded_at, id)) AS first
  FROM rx GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reaction_hash ORDER BY n DESC, first) AS rk,
         min(first) OVER (PARTITION BY reaction_hash) AS first_row,
         sum(n) OVER (PARTITION BY reaction_hash) AS n_rows
  FROM pc
)
SELECT reaction_hash, first_row[2] AS id, classification, CAST(n_rows AS BIGINT) AS n_rows
FROM ranked WHERE rk = 1
"""

PROVENANCE_INDEX_SQL = f"""
WITH {ACCEPTED_ROWS_SQL}
SELECT reaction_hash, list(id ORDER BY loaded_at, id) AS ids, CAST(count(*) AS INTEGER) AS n_ids
FROM rx GROUP BY reaction_hash
"""

RARE_TOKEN_FILTER_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
els AS (
  SELECT id, classification,
    list_transform(flatten(list_transform(
      list_filter(string_split(split_part(rsmi, '>', 1), '.'), lambda x: regexp_matches(x, ':[0-9]+\\]')),
      lambda m: regexp_extract_all(m, '(\\[[^\\]]*\\]|Cl|Br|[BCNOPSFIbcnops])', 1))),
      lambda t: CASE WHEN t LIKE '[%' AND regexp_extract(t, '^\\[[0-9]*([A-Z][a-z]?)', 1) <> ''
                     THEN regexp_extract(t, '^\\[[0-9]*([A-Z][a-z]?)', 1)
                     WHEN t LIKE '[%' THEN upper(regexp_extract(t, '^\\[[0-9]*([a-z])', 1))
                     WHEN t IN ('b', 'c', 'n', 'o', 'p', 's') THEN upper(t) ELSE t END)
      AS e
  FROM rx
),
shares AS (
  SELECT el, count(*) / sum(count(*)) OVER () AS share FROM (SELECT unnest(e) AS el FROM els) GROUP BY el
),
rare AS (SELECT coalesce(list(el), []) AS r FROM shares WHERE share < 1e-5)
SELECT id, classification = '0.0 Unrecognized' AND len(list_intersect(e, (SELECT r FROM rare))) > 0 AS rejected
FROM els
"""

FILTER_ROWS_SQL = f"""
WITH {ACCEPTED_ROWS_SQL},
sides AS (
  SELECT id, list_filter(string_split(regexp_replace(split_part(rsmi, '>', 1), ':[0-9]+\\]', ']', 'g'), '.'), lambda x: x <> '') AS r,
         list_filter(string_split(regexp_replace(regexp_extract(rsmi, '^[^>]*>(.*)>[^>]*$', 1), ':[0-9]+\\]', ']', 'g'), '.'),
                     lambda x: x <> '') AS g,
         list_filter(string_split(regexp_replace(regexp_extract(rsmi, '[^>]*$'), ':[0-9]+\\]', ']', 'g'), '.'), lambda x: x <> '') AS p
  FROM rx
),
bad AS (SELECT coalesce(list(smiles), []) AS b FROM molecule_props WHERE NOT valid)
SELECT id, array_to_string(r, '.') AS reactants, array_to_string(g, '.') AS reagents, array_to_string(p, '.') AS products
FROM sides, bad WHERE len(list_intersect(list_concat(r, g, p), b)) = 0
"""
