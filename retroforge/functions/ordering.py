"""Reproducible random order and ranks that scale past hot groups.

Random choices (which rows of a template train, which reactions form the test
set) are made by ordering rows on a seeded 64-bit hash of a unique row key.
The hash depends only on the seed and the key, so results repeat for the same
seed and never depend on partitioning or task scheduling.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends a whole group
to one task; one template or one document may hold a third of the corpus.
``group_rank`` instead ranks inside ``(group, bucket)`` sub-groups, where the
bucket is the leading bits of the same hash, and adds each bucket's offset within
its group; so ranks do not depend on how many buckets there are.  The offsets come from a small table of bucket counts (at most
``buckets`` rows per group), so no task ever holds more than about
``group size / buckets`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols) -> Column:
    """Deterministic 64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def group_rank(df: DataFrame, keys: list[str], order: Column, tiebreak: str, buckets: int = 4096,
               rank_col: str = "rank", size_col: str = "group_size", bucket: Column | None = None) -> DataFrame:
    """Add a 0-based rank of each row within its ``keys`` group and the group size.

    ``order`` should be a seeded 64-bit hash of the row key; ``tiebreak`` (a unique
    row key) orders rows whose hashes collide.  ``buckets`` is a power of two: more
    of them give smaller tasks in a hot group and the same ranks.  With ``keys``
    empty the rank is global.

    ``bucket`` replaces the hash bucket with an order-preserving one (such as a
    prefix of ``order``); the rank is then exactly the position by ``order``.
    """
    work = df.withColumn("_ord", order)
    if bucket is None:
        work = work.withColumn("_bucket", F.shiftright(F.col("_ord"), 65 - buckets.bit_length()))
    else:
        work = work.withColumn("_bucket", bucket)
    group_cols = list(keys) + ["_bucket"]
    counts = work.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    if keys:
        w = Window.partitionBy(*keys).orderBy("_bucket")
        wall = Window.partitionBy(*keys)
    else:
        # The count table has one row per bucket here, so one partition is fine.
        w = Window.orderBy("_bucket")
        wall = Window.partitionBy()
    offsets = counts.select(
        *group_cols,
        (F.sum("_n").over(w) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(wall).alias(size_col))
    inner = Window.partitionBy(*group_cols).orderBy("_ord", tiebreak)
    ranked = work.withColumn("_rn", F.row_number().over(inner) - 1)
    out = ranked.join(offsets, on=group_cols, how="inner")
    return (out.withColumn(rank_col, (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_ord", "_bucket", "_rn", "_offset"))


def sorted_codes(values: DataFrame, col: str, code_col: str = "code", prefix: int = 3) -> DataFrame:
    """Dense 0-based codes of the distinct values of ``col`` in byte order.

    Values are ranked inside buckets named by their first ``prefix``
    characters, which keep byte order, so no single task sorts all values.
    """
    distinct = values.select(col).filter(F.col(col).isNotNull()).distinct()
    ranked = group_rank(distinct, [], F.col(col), col, rank_col=code_col, size_col="_n_codes",
                        bucket=F.substring(F.col(col), 1, prefix))
    return ranked.select(col, F.col(code_col).cast("int").alias(code_col))
