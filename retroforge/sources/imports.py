"""Import raw mapped reactions into the standard reaction table.

The imported table has one row per record id with ``id, source, date, rsmi,
classification, document_id``.  Low-confidence mappings are dropped (a missing
or NaN confidence is kept), as are reactions without text and repeated copies
of a record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retroforge.functions import smiles as S
from retroforge.sources.tables import read_table

IMPORTED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("source", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rsmi", T.StringType()),
    T.StructField("classification", T.StringType()),
    T.StructField("document_id", T.StringType()),
])


def confidence_ok(confidence, cutoff: float) -> F.Column:
    """Keep when confidence is null, NaN or at least the cutoff.

    ``NOT (null < x)`` is null in SQL, so the comparison is wrapped; Spark
    orders NaN above every number, so NaN passes ``>=``.
    """
    c = F.col(confidence) if isinstance(confidence, str) else confidence
    return ~F.coalesce(c < F.lit(cutoff), F.lit(False))


def accepted_raw(raw: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """Raw rows with reaction text and an acceptable mapping, one per record id.

    Copies of one record id are identical, so any survivor will do; the
    de-duplication runs as a partial (map-side) plus final aggregate on rxn_id.
    """
    return (raw.filter(F.col("mapped_rxn").isNotNull() & confidence_ok("confidence", cutoff))
            .dropDuplicates(["rxn_id"]))


def to_imported(rows: DataFrame) -> DataFrame:
    """Conform accepted raw rows to the imported reaction table."""
    return rows.select(
        F.col("rxn_id").alias("id"),
        S.clean_source("source").alias("source"),
        S.year_date("year").alias("date"),
        F.col("mapped_rxn").alias("rsmi"),
        S.clean_class("classification").alias("classification"),
        F.col("document_id"),
    )


def import_reactions(raw: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """Imported reaction table from raw rows (see module docstring)."""
    return to_imported(accepted_raw(raw, cutoff))


def cutoff_report(raw: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """How many raw rows each import rule drops: no text, low confidence, repeats."""
    low = F.col("mapped_rxn").isNotNull() & ~confidence_ok("confidence", cutoff)
    return raw.agg(
        F.count(F.lit(1)).alias("n_raw_rows"),
        F.count_if(F.col("mapped_rxn").isNull()).alias("n_no_reaction"),
        F.count_if(low).alias("n_below_cutoff"),
        F.count_distinct(F.when(F.col("mapped_rxn").isNotNull() & confidence_ok("confidence", cutoff),
                                F.col("rxn_id"))).alias("n_imported"),
    )


def imported_reactions(spark: SparkSession, data_dir: str, cutoff: float = 0.1) -> DataFrame:
    """Accepted raw rows (all raw columns kept) read from a table folder."""
    return accepted_raw(read_table(spark, data_dir, "raw_reactions"), cutoff)


def import_reactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch import of ``raw_reactions`` with the default cutoff of 0.1."""
    return import_reactions(read_table(spark, data_dir, "raw_reactions"))


def write_imported(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def custom_source(importer: Callable[..., DataFrame], **options) -> DataFrame:
    """Run any user importer and conform its output to the imported schema.

    Columns are matched by name (extra columns dropped, ``document_id`` added
    as null when absent) and cast to the declared types.
    """
    df = importer(**options)
    if "document_id" not in df.columns:
        df = df.withColumn("document_id", F.lit(None).cast("string"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in IMPORTED_SCHEMA.fields])


def custom_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user importer that renames the raw columns itself, conformed to the schema."""
    def importer(path_dir: str) -> DataFrame:
        raw = read_table(spark, path_dir, "raw_reactions")
        rows = accepted_raw(raw)
        return rows.select(F.col("rxn_id").alias("id"), S.clean_source("source").alias("source"),
                           F.when(F.col("year") >= 1, F.make_date(F.col("year"), F.lit(1), F.lit(1))).alias("date"),
                           F.col("mapped_rxn").alias("rsmi"),
                           S.clean_class("classification").alias("classification"),
                           F.col("year").alias("unused_year"))

    return custom_source(importer, path_dir=data_dir)


IMPORT_REACTIONS_SQL = """
SELECT rxn_id AS id,
       lower(trim(source)) AS source,
       CASE WHEN year >= 1 THEN make_date(year, 1, 1) END AS date,
       mapped_rxn AS rsmi,
       CASE WHEN classification IS NULL OR trim(classification) = '' THEN '0.0 Unrecognized'
            ELSE trim(classification) END AS classification,
       document_id
FROM (SELECT DISTINCT ON (rxn_id) * FROM raw_reactions
      WHERE mapped_rxn IS NOT NULL
        AND (confidence IS NULL OR isnan(confidence) OR confidence >= 0.1))
"""


def reaction_rows(spark: SparkSession, data_dir: str, cutoff: float = 0.1) -> DataFrame:
    """Imported reactions with the raw columns later steps need.

    ``id, source, date, year, rsmi, classification, document_id, loaded_at``:
    one row per accepted record id, source and class cleaned as on import.
    """
    rows = imported_reactions(spark, data_dir, cutoff)
    return rows.select(
        F.col("rxn_id").alias("id"),
        S.clean_source("source").alias("source"),
        S.year_date("year").alias("date"),
        F.col("year"),
        F.col("mapped_rxn").alias("rsmi"),
        S.clean_class("classification").alias("classification"),
        F.col("document_id"),
        F.col("loaded_at"),
    )


# DuckDB: accepted raw rows, one per record id, with the reaction hash.  Used
# by the reference SQL of many queries as a common table expression.
ACCEPTED_ROWS_SQL = """
accepted AS (
  SELECT DISTINCT ON (rxn_id) * FROM raw_reactions
  WHERE mapped_rxn IS NOT NULL
    AND (confidence IS NULL OR isnan(confidence) OR confidence >= 0.1)
),
rx AS (
  SELECT rxn_id AS id, lower(trim(source)) AS source, year, document_id, loaded_at,
         mapped_rxn AS rsmi,
         CASE WHEN classification IS NULL OR trim(classification) = '' THEN '0.0 Unrecognized'
              ELSE trim(classification) END AS classification,
         array_to_string(list_sort(list_transform(
             list_filter(string_split(split_part(mapped_rxn, '>', 1), '.'), lambda x: x <> ''),
             lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g'))), '.')
         || '>>' ||
         array_to_string(list_sort(list_transform(
             list_filter(string_split(regexp_extract(mapped_rxn, '[^>]*$'), '.'), lambda x: x <> ''),
             lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g'))), '.') AS reaction_hash
  FROM accepted
)
"""
