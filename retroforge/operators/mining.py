"""Synthesis routes mined from recorded reactions, from purchasable molecules up.

Routes grow one reaction at a time.  A reaction can run once all its reactants can be
made; its products then have a route one step deeper than the deepest of them.  Each
level only joins the molecules reached by the level before it, so a reaction is
touched once for each of its reactants, however long the chains are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from retroforge.functions import smiles as S
from retroforge.operators.profiles import with_reaction_hash
from retroforge.operators.routes import read_stock, stock_molecules
from retroforge.session import scratch_path
from retroforge.sources.imports import ACCEPTED_ROWS_SQL, reaction_rows
from retroforge.sources.tables import read_table


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written below the job's shared folder and read again, its size now known to the optimizer."""
    df.write.parquet(os.path.join(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(os.path.join(folder, name))


def levels(like: DataFrame, folder: str, name: str) -> DataFrame:
    """All levels stored so far as ``name/depth=<n>``, with the columns of one of them and ``depth``."""
    columns = StructType([*like.schema.fields, StructField("depth", IntegerType())])
    return like.sparkSession.read.schema(columns).parquet(os.path.join(folder, name))


def reaction_sides(reactions: DataFrame) -> DataFrame:
    """Distinct reactions with something on both sides: ``reaction_hash, reactants, products``."""
    sides = reactions.select("reaction_hash").distinct().select(
        "reaction_hash", S.molecules(F.substring_index("reaction_hash", ">>", 1)).alias("reactants"),
        S.molecules(F.substring_index("reaction_hash", ">>", -1)).alias("products"))
    return sides.filter((F.size("reactants") > 0) & (F.size("products") > 0))


def mine_routes(reactions: DataFrame, stock: DataFrame) -> DataFrame:
    """The shallowest route to each molecule that is not in stock but can be made from it.

    ``reactions`` has ``reaction_hash``, ``stock`` the texts (``smiles``) of purchasable
    molecules.  Returns ``smiles``, ``depth``, ``reaction_hash`` (the last step, ties to the
    smallest), ``n_reactions`` (a molecule needed twice is made twice) and ``leaves``
    (the stock molecules it starts from, sorted).
    """
    folder = scratch_path(reactions.sparkSession, "mined-routes")
    sides = stored(reaction_sides(reactions), folder, "sides")
    needs = stored(sides.select("reaction_hash", F.explode("reactants").alias("smiles"))
                   .groupBy("reaction_hash", "smiles").agg(F.count(F.lit(1)).alias("times")), folder, "needs")
    gives = sides.select("reaction_hash", F.explode(F.array_distinct("products")).alias("smiles"))
    waiting = needs.groupBy("reaction_hash").agg(F.count(F.lit(1)).alias("missing"))
    frontier = stored(stock.select("smiles", F.lit(None).cast("string").alias("reaction_hash"),
                                   F.lit(0).cast("long").alias("n_reactions"), F.array("smiles").alias("leaves"))
                      .dropDuplicates(["smiles"]), folder, "reached/depth=0")
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        reached = levels(frontier, folder, "reached")
        arrived = (needs.join(frontier.select("smiles"), "smiles").groupBy("reaction_hash")
                   .agg(F.count(F.lit(1)).alias("arrived")))
        waiting = stored(waiting.filter("missing > 0").join(arrived, "reaction_hash", "left").select(
            "reaction_hash", (F.col("missing") - F.coalesce("arrived", F.lit(0))).alias("missing")),
            folder, f"waiting-{depth}")
        last_steps = (gives.join(waiting.filter("missing = 0"), "reaction_hash")
                      .join(reached.select("smiles"), "smiles", "left_anti")
                      .groupBy("smiles").agg(F.min("reaction_hash").alias("reaction_hash")))
        parts = needs.withColumnRenamed("smiles", "reactant").join(
            reached.select(F.col("smiles").alias("reactant"), "n_reactions", "leaves"), "reactant")
        frontier = stored(last_steps.join(parts, "reaction_hash").groupBy("smiles", "reaction_hash").agg(
            (F.sum(F.col("times") * F.col("n_reactions")) + 1).alias("n_reactions"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("leaves")))).alias("leaves")),
            folder, f"reached/depth={depth}")
    return levels(frontier, folder, "reached").filter("depth > 0").select(
        "smiles", "depth", "reaction_hash", "n_reactions", "leaves")


def _node(kind: str, *fields, children) -> F.Column:
    """JSON text of a tree node around the texts of its children."""
    head = F.to_json(F.struct(F.lit(kind).alias("type"), *fields))
    return F.concat(F.substring(head, 1, F.length(head) - 1), F.lit(',"children":['), children, F.lit("]}"))


def route_texts(routes: DataFrame) -> DataFrame:
    """``smiles`` and ``tree_json`` of each mined route, in the form that route tables hold."""
    folder = scratch_path(routes.sparkSession, "route-texts")
    steps = stored(routes.select(
        "smiles", "depth", "reaction_hash",
        F.posexplode(S.molecules(F.substring_index("reaction_hash", ">>", 1))).alias("position", "reactant")),
        folder, "steps")
    leaf = F.to_json(F.struct(F.lit("mol").alias("type"), F.col("reactant").alias("smiles"), F.lit(True).alias("in_stock")))
    level = stored(routes.select("smiles", F.lit("").alias("tree_json")).limit(0), folder, "trees/depth=0")
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    for depth in range(1, deepest + 1):
        parts = steps.filter(F.col("depth") == depth).join(
            levels(level, folder, "trees").select(F.col("smiles").alias("reactant"), "tree_json"), "reactant", "left")
        children = F.array_join(F.transform(F.array_sort(F.collect_list(
            F.struct("position", F.coalesce("tree_json", leaf).alias("text")))), lambda c: c["text"]), ",")
        reaction = _node("reaction", F.col("reaction_hash").alias("smiles"),
                         F.struct("reaction_hash").alias("metadata"), children=F.col("_children"))
        tree = _node("mol", F.col("smiles"), F.lit(False).alias("in_stock"), children=reaction)
        level = stored(parts.groupBy("smiles", "reaction_hash").agg(children.alias("_children"))
                       .select("smiles", tree.alias("tree_json")), folder, f"trees/depth={depth}")
    return levels(level, folder, "trees").select("smiles", "tree_json")


def mine_routes_job(spark: SparkSession, d: str) -> DataFrame:
    """Routes from the molecules of ``stock_list`` through all imported reactions."""
    stock = stock_molecules(read_table(spark, d, "molecule_props"), read_stock(read_table(spark, d, "stock_list")))
    return mine_routes(with_reaction_hash(reaction_rows(spark, d)), stock)


# Reference SQL (DuckDB): depth of every molecule that can be made, by repeated
# relaxation over all reactions.  It only suits small tables.
MOLECULE_DEPTHS_SQL = f"""
WITH RECURSIVE {ACCEPTED_ROWS_SQL},
sides AS (
  SELECT DISTINCT reaction_hash, list_filter(string_split(split_part(reaction_hash, '>>', 1), '.'), lambda x: x <> '') AS r,
         list_filter(string_split(split_part(reaction_hash, '>>', 2), '.'), lambda x: x <> '') AS p
  FROM rx
),
stocked AS (
  SELECT DISTINCT smiles FROM molecule_props
  WHERE upper(mol_key) IN (SELECT upper(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) FROM stock_list)
    AND mol_key <> ''
),
levels AS (
  SELECT 0 AS depth, (SELECT list(smiles) FROM stocked) AS known, CAST([] AS VARCHAR[]) AS added
  UNION ALL
  SELECT depth + 1, list_concat(known, fresh), fresh
  FROM (SELECT depth, known,
               (SELECT coalesce(list(DISTINCT m), []) FROM (SELECT unnest(p) AS m FROM sides
                WHERE len(r) > 0 AND len(p) > 0 AND list_has_all(known, r)) WHERE NOT list_contains(known, m)) AS fresh
        FROM levels)
  WHERE len(fresh) > 0
)
SELECT unnest(added) AS smiles, CAST(depth AS INTEGER) AS depth FROM levels
"""
