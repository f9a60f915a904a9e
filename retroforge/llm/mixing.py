"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  Slot ``j`` takes the point ``frac(j * golden
ratio)``, which falls into the interval of one source; so any stretch of the
mix holds the sources nearly in their shares.  The slots of a source are ranked
and joined with its blocks: its documents in shuffled order, cut into blocks of
equally many words, and begun anew when a source is used more than once.

Hot sources are cut into buckets of shuffled documents before any window, and
slots into runs, so no task holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.functions.ordering import group_rank, seeded_hash
from retroforge.llm.common import WORDS, broadcast_if_small, documents, join_rows, whole_text
from retroforge.session import cut_lineage

GOLDEN = (math.sqrt(5) - 1) / 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row for each source (source, source_size).  Sources in
    code-point order, null last, weigh ``weights``, repeating.  They share the
    sum of all sizes by weight; a target stops at ``max_repeats`` times its
    source's size and the others share the excess.

    With sources in the order in which they fill up, the final level (words for
    each unit of weight) is the largest one met while full sources are set aside.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("source_no") - 1) % len(weights) + 1)))
    most = F.col("source_size") * max_repeats
    rest = Window.orderBy(most / F.col("weight"), "source_no").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(most / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .drop("level"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 2048, seed: int = 7) -> DataFrame:
    """The schedule of the mix: which words of which document fill which slot.

    Returns row_no (numbers the rows of ``docs``), doc_id, text_key, source,
    size, source_size, target, slot, from_word, words.  A document in several
    blocks or passes has several rows; one that the mix leaves out has a single
    row with null ``slot`` and no words.  Null texts have no words; null is a
    source of its own.  The same rows give the same schedule.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"),
        F.regexp_count(whole_text(), F.lit(WORDS)).cast("long").alias("size")))
    sources = cut_lineage(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")),
        weights, max_repeats))
    total = sources.agg(F.sum("source_size").alias("words"), F.sum("n_docs").alias("docs"),
                        F.count(F.lit(1)).alias("sources")).first()
    words, n_docs, n_sources = total.words or 0, total.docs or 0, total.sources

    # Slots: each point's source, looked up by cells of the unit interval.
    cells = 4096
    upto = Window.orderBy("source_no")
    share = sources.withColumn("hi", F.sum("target").over(upto)).withColumn("lo", F.col("hi") - F.col("target"))
    share = share.filter("target > 0").select(
        "source_no", "lo", "hi", F.explode(F.sequence(
            F.floor(F.col("lo") / max(words, 1) * cells), F.floor(F.col("hi") / max(words, 1) * cells))).alias("cell"))
    point = F.col("slot") * GOLDEN - F.floor(F.col("slot") * GOLDEN)
    slots = (spark.range(math.ceil(words / block_words)).withColumnRenamed("id", "slot")
             .withColumn("at", point * float(words)).withColumn("cell", F.floor(point * cells)))
    slots = (slots.join(broadcast_if_small(share, n_sources + cells), "cell")
             .filter((F.col("at") >= F.col("lo")) & (F.col("at") < F.col("hi"))).select("source_no", "slot"))
    slots = cut_lineage(group_rank(slots, ["source_no"], F.col("slot"), "slot", rank_col="block", size_col="n_slots",
                                   bucket=F.floor(F.col("slot") / 65536)))
    drawn = slots.groupBy("source_no").agg(F.max("n_slots").alias("n_slots"))

    # Documents: shuffled within their source, each at its place in the source's row of words.
    bits = max(0, math.ceil(math.log2(max(n_docs, 1) / 1000)))
    order = seeded_hash(seed, "doc_id", "text_key")
    plan = (sources.join(drawn, "source_no", "left")
            .withColumn("limit", F.round("target").cast("long"))
            .withColumn("block_size", F.greatest(F.lit(1), F.ceil(F.col("limit") / F.coalesce("n_slots", F.lit(1)))))
            .drop("n_docs", "n_slots", "weight").withColumnRenamed("source", "_source"))
    placed = (sized.withColumn("order", order)
              .withColumn("bucket", F.shiftrightunsigned("order", 64 - bits) if bits else F.lit(0).cast("long"))
              .join(broadcast_if_small(plan, n_sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    held = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("held"))
    held = held.select("source_no", "bucket", (F.sum("held").over(
        Window.partitionBy("source_no").orderBy("bucket")) - F.col("held")).alias("offset"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "text_key")
    placed = (placed.withColumn("number", F.row_number().over(inside))
              .withColumn("start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(held, ["source_no", "bucket"]).withColumn("start", F.col("start") + F.col("offset"))
              .withColumn("row_no", F.struct("source_no", "bucket", "number")))

    # Each pass over a document, cut at the ends of blocks.
    used = (F.col("size") > 0) & (F.col("start") < F.col("limit"))
    passes = F.when(used, F.sequence(
        F.lit(0), F.floor((F.col("limit") - 1 - F.col("start")) / F.greatest("source_size", F.lit(1))).cast("int")))
    cut = (placed.withColumn("pass", F.explode_outer(passes))
           .withColumn("begin", F.col("start") + F.col("pass") * F.col("source_size"))
           .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("limit")))
           .withColumn("block", F.explode_outer(F.when(F.col("pass").isNotNull(), F.sequence(
               F.floor(F.col("begin") / F.col("block_size")), F.floor((F.col("end") - 1) / F.col("block_size"))))))
           .withColumn("from", F.greatest("begin", F.col("block") * F.col("block_size")))
           .withColumn("to", F.least("end", (F.col("block") + 1) * F.col("block_size"))))
    # A source too small to be drawn has one block, behind all slots.
    last = F.when(F.col("block").isNotNull(), F.lit(math.ceil(words / block_words)) + F.col("source_no"))
    return (cut.join(slots.select("source_no", "block", "slot"), ["source_no", "block"], "left")
            .select("row_no", "doc_id", "text_key", "source", "size", "source_size", "target",
                    F.coalesce("slot", last).alias("slot"),
                    (F.col("from") - F.col("begin")).alias("from_word"),
                    F.coalesce(F.col("to") - F.col("from"), F.lit(0)).cast("long").alias("words")))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Each document with the words that the mix takes from it, repeats counted."""
    return (mix_sources(docs, **options)
            .groupBy("row_no", "doc_id", "text_key", "size", "source_size", "target").agg(F.sum("words").alias("taken"))
            .drop("row_no"))


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents that the mix uses, with all their columns and ``taken``,
    the words to take from each (more than its size: repeat it).  A column of
    that name in ``docs`` is replaced.  Nothing is taken from null texts and texts without words."""
    taken = (words_taken(docs, **options).filter("taken > 0")
             .groupBy("doc_id", "text_key").agg(F.max("taken").alias("taken")))
    docs = docs.drop("taken")
    return join_rows(docs, taken, "inner").select(*docs.columns, "taken")


def words_taken_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 1 : 2 : 3 mix of all sources takes from every document."""
    return words_taken(documents(spark, data_dir)).drop("text_key")
