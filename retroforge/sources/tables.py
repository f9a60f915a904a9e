"""Readers for the corpus tables, with declared schemas.

Tables are read as Parquet by default; delimited text (the tab-separated files
the curation steps exchange) is read with quoted-newline support.  Every reader
takes the folder or file as an argument and names no location itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_REACTIONS_SCHEMA = T.StructType([
    T.StructField("rxn_id", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("document_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("mapped_rxn", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("classification", T.StringType()),
    T.StructField("loaded_at", T.TimestampType(), False),
])

TEMPLATE_RUNS_SCHEMA = T.StructType([
    T.StructField("rxn_id", T.StringType(), False),
    T.StructField("retro_template", T.StringType()),
    T.StructField("template_hash", T.StringType()),
    T.StructField("template_error", T.StringType()),
    T.StructField("n_products", T.IntegerType(), False),
    T.StructField("outcomes", T.ArrayType(T.StringType())),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("rxn_id", T.StringType(), False),
    T.StructField("template_hash", T.StringType(), False),
    T.StructField("score", T.DoubleType(), False),
    T.StructField("outcomes", T.ArrayType(T.StringType()), False),
])

MOLECULE_PROPS_SCHEMA = T.StructType([
    T.StructField("smiles", T.StringType(), False),
    T.StructField("mol_key", T.StringType()),
    T.StructField("valid", T.BooleanType(), False),
    T.StructField("neutral_smiles", T.StringType()),
    T.StructField("unmapped_radical", T.BooleanType()),
    T.StructField("potential_stereo", T.BooleanType()),
    T.StructField("meso", T.BooleanType()),
])

STOCK_LIST_SCHEMA = T.StructType([T.StructField("line", T.StringType(), False)])

SEARCH_RUNS_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType(), False),
    T.StructField("target_smiles", T.StringType(), False),
    T.StructField("first_solution_time", T.DoubleType()),
    T.StructField("is_solved", T.BooleanType(), False),
    T.StructField("iterations", T.IntegerType(), False),
])

ROUTE_TREES_SCHEMA = T.StructType([
    T.StructField("route_id", T.LongType(), False),
    T.StructField("target_id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("route_rank", T.IntegerType(), False),
    T.StructField("tree_json", T.StringType(), False),
])

TRAINING_LOG_SCHEMA = T.StructType([
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("loss", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("top10_accuracy", T.DoubleType()),
    T.StructField("val_loss", T.DoubleType()),
    T.StructField("val_accuracy", T.DoubleType()),
    T.StructField("val_top10_accuracy", T.DoubleType()),
    T.StructField("lr", T.DoubleType()),
])

SCHEMAS = {
    "raw_reactions": RAW_REACTIONS_SCHEMA,
    "template_runs": TEMPLATE_RUNS_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "molecule_props": MOLECULE_PROPS_SCHEMA,
    "stock_list": STOCK_LIST_SCHEMA,
    "search_runs": SEARCH_RUNS_SCHEMA,
    "route_trees": ROUTE_TREES_SCHEMA,
    "training_log": TRAINING_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table ``<data_dir>/<name>.parquet``.

    Columns are selected by name in the declared order, so a later projection
    still prunes the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_delimited(spark: SparkSession, paths, schema: T.StructType | None = None,
                   columns: list[str] | None = None, sep: str = "\t") -> DataFrame:
    """Delimited text with a header, one or many files.

    Quoted fields may hold newlines and doubled quotes.  A declared schema is
    bound by header name, not position: every column is read as text and then
    selected and cast.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
          .option("multiLine", True).csv(paths))
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if columns:
        df = df.select(*columns)
    return df


def write_delimited(df: DataFrame, path: str, compression: str | None = None, sep: str = "\t") -> None:
    """Tab-separated text with a header, optionally compressed."""
    w = df.write.option("header", True).option("sep", sep).option("escape", '"')
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def write_json_records(df: DataFrame, path: str) -> None:
    """JSON Lines, one record per row."""
    df.write.json(path)


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """One trimmed entry per non-empty line (target molecules, stock keys)."""
    from pyspark.sql import functions as F
    return (spark.read.text(path).select(F.trim(F.col("value")).alias("value"))
            .filter(F.col("value") != ""))
