"""How text filters interact: what each removes in every order in which they can be applied.

Each document fails some of five filters.  A table maps every set of failed
filters to one wide integer with a 64-bit field for each outcome at each of the
600 steps (120 orders of five).  The sum of these integers over the documents of
a part holds all counts of its report at once: a field never reaches 2**63
documents, so none spills into its neighbour.

Spark finds the failed filters and counts equal documents before the wide
integers are summed, so a part brings at most some 200 rows, whatever its size.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retroforge.llm.common import documents, whole_text
from retroforge.session import cut_lineage

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
SHAPE = (len(ORDERS), len(FILTERS), len(OUTCOMES))
REPEATED = 1 << FILTERS.index("E")

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_filters(text: Column, min_words: int = 200, min_distinct_percent: int = 50, max_capital_percent: int = 3,
                   symbols: str = "#$%&*|") -> Column:
    """Bits of the filters A to D that a text fails.

    A: under ``min_words`` words.  B: too few distinct words.  C: too many capitals A-Z for
    its code points.  D: holds one of ``symbols``.  An empty text fails A alone.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = (F.size(words) < min_words,
             100 * F.size(F.array_distinct(words)) < min_distinct_percent * F.size(words),
             100 * capitals > max_capital_percent * F.length(text),
             F.length(F.translate(text, symbols, "")) < F.length(text))
    return sum((F.when(fail, 1 << bit).otherwise(0) for bit, fail in enumerate(fails)), F.lit(0))


def step_outcomes(failed: int) -> int:
    """The wide integer of a document that fails the filters in ``failed``: 1 in the field of each outcome it has."""
    fields = np.zeros(SHAPE, "<u8")
    for i, order in enumerate(ORDERS):
        removed = False
        for step, name in enumerate(order):
            bit = 1 << FILTERS.index(name)
            fails = bool(failed & bit)
            fields[i, step] = (not removed and not fails, not removed and fails, removed and fails, failed == bit)
            removed = removed or fails
    return int.from_bytes(fields.tobytes(), "little")


def counts_of(total: int) -> np.ndarray:
    """The fields of a sum of wide integers, by order, step and outcome."""
    return np.frombuffer(total.to_bytes(int(np.prod(SHAPE)) * 8, "little"), "<u8").reshape(SHAPE).astype(np.int64)


def part_report(table: pa.Table) -> pa.Table:
    """All steps of all orders for one part, from the number of documents of each kind."""
    wide = {failed: step_outcomes(failed) for failed in set(table["failed"].to_pylist())}
    everything = good = toxic = 0
    for row in table.to_pylist():
        held = row["n"] * wide[row["failed"]]
        everything += held
        good += held * row["good"]
        toxic += held * row["toxic"]
    counts, removed = counts_of(everything), OUTCOMES.index("removed")
    letters = np.array([list(order) for order in ORDERS])
    by_filter = {name: int(counts[..., removed][letters == name].sum()) for name in FILTERS}
    columns = {
        "part": [table["part"][0].as_py()] * letters.size,
        "filter_order": np.repeat(ORDERS, len(FILTERS)), "step": np.tile(np.arange(1, 6, dtype=np.int32), len(ORDERS)),
        **{name: counts[..., i].ravel() for i, name in enumerate(OUTCOMES)},
        "good_lost": counts_of(good)[..., removed].ravel(), "toxic_lost": counts_of(toxic)[..., removed].ravel(),
        "shapley": [by_filter[name] for name in letters.ravel()]}
    return pa.table(columns)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part (``lang``), order of the filters and step: documents kept, removed and more (see ``REPORT``).

    Filter E fails texts that a smaller doc_id has too, in any part; a missing id ranks last.
    A null text is empty, a null language is the part ''.  Every row counts, repeated ones
    too; all rows of the smallest id with a text pass E.  An empty table gives no rows.
    A document is good or toxic if one of its labels says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    text = whole_text()
    checked = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_filters(text).alias("failed"),
                          F.unhex(F.sha2(text, 256)).alias("digest"))
    marked = cut_lineage(checked.join(marks, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part", "failed", "digest",
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))
    first = marked.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    kinds = ["part", "failed", "good", "toxic"]
    every = marked.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n")).withColumn("failed", F.col("failed") + REPEATED)
    fresh = marked.join(first, ["digest", "doc_id"], "left_semi").groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    moved = fresh.withColumns({"failed": F.col("failed") + REPEATED, "n": -F.col("n")})
    counts = every.unionByName(moved).unionByName(fresh).groupBy(*kinds).agg(F.sum("n").alias("n"))
    return counts.groupBy("part").applyInArrow(part_report, REPORT)


def audit_filters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interaction over all documents, with the table of labels."""
    return audit_filters(documents(spark, data_dir), documents(spark, data_dir, "labels"))
