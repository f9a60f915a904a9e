"""Evaluation of expansion-model output and training runs.

Predictions are ranked per target by score (descending) then template hash;
rows tied on both are ordered by their outcome lists, so the order is total
and does not depend on how the rows were partitioned.
A row's outcomes occupy consecutive ranks: the row's first rank is one more
than the number of outcomes of all better rows, computed with a running sum
over the target's rows.  A target holds at most the model's top-n proposals,
so each window partition is small; all metrics are then plain aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retroforge.functions import smiles as S
from retroforge.operators.profiles import attach_totals
from retroforge.operators.templates import raw_by_id
from retroforge.sources.tables import read_table

TOPK = (1, 5, 10, 50)


def ranked_outcomes(preds: DataFrame) -> DataFrame:
    """One row per outcome with its 1-based rank in the target's flattened list."""
    w = Window.partitionBy("rxn_id").orderBy(F.desc("score"), F.asc("template_hash"), F.asc("outcomes"))
    before = F.coalesce(F.sum(F.size("outcomes")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offs = preds.withColumn("_offset", before)
    out = offs.select("rxn_id", "template_hash", "_offset", F.posexplode("outcomes").alias("_pos", "outcome"))
    return out.select("rxn_id", "template_hash", (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("rank"),
                      "outcome")


def true_reactants(raw: DataFrame) -> DataFrame:
    return raw_by_id(raw).select("rxn_id", S.true_reactant_set("mapped_rxn").alias("_truth"))


def match_predictions(preds: DataFrame, raw: DataFrame) -> DataFrame:
    """Per target: found, last and first matching rank, non-applicable rows."""
    outs = ranked_outcomes(preds).join(true_reactants(raw), "rxn_id", "left")
    hit = F.coalesce(S.molecule_set("outcome") == F.col("_truth"), F.lit(False))
    per = outs.groupBy("rxn_id").agg(F.max(F.when(hit, F.col("rank"))).alias("rank_last"),
                                     F.min(F.when(hit, F.col("rank"))).alias("rank_first"))
    na = preds.groupBy("rxn_id").agg(F.count_if(F.size("outcomes") == 0).cast("int").alias("non_applicable"))
    out = na.join(per, "rxn_id", "left")
    return out.select("rxn_id", F.col("rank_last").isNotNull().alias("found"), "rank_last", "rank_first",
                      "non_applicable")


def top_n_predictions(preds: DataFrame, n: int = 50) -> DataFrame:
    """The best ``n`` proposals per target flattened into one ranked list.

    ``row_number() <= n`` plans as a per-group limit before the window, so
    only ``n`` rows per target reach the running sum.
    """
    w = Window.partitionBy("rxn_id").orderBy(F.desc("score"), F.asc("template_hash"), F.asc("outcomes"))
    best = preds.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
    return ranked_outcomes(best).select("rxn_id", "rank", "outcome", "template_hash")


def one_step_summary(matched: DataFrame) -> DataFrame:
    """Targets, share found, mean rank of found targets, mean non-applicable rows."""
    return matched.agg(F.count(F.lit(1)).alias("n_targets"),
                       (100.0 * F.avg(F.col("found").cast("int"))).alias("pct_found"),
                       F.avg("rank_last").alias("mean_rank"),
                       F.avg("non_applicable").cast("double").alias("mean_non_applicable"))


def template_ranks(preds: DataFrame, runs: DataFrame) -> DataFrame:
    """Per target, ``template_rank`` and ``score`` of the first proposal of its recorded template; null without one."""
    w = Window.partitionBy("rxn_id").orderBy(F.desc("score"), F.asc("template_hash"), F.asc("outcomes"))
    ranked = preds.select("rxn_id", "template_hash", "score", F.row_number().over(w).alias("_pos"))
    truth = runs.select("rxn_id", F.col("template_hash").alias("_true"))
    hits = ranked.join(truth, "rxn_id").filter(F.col("template_hash") == F.col("_true")) \
                 .groupBy("rxn_id").agg(F.min("_pos").alias("template_rank"), F.min_by("score", "_pos").alias("score"))
    return preds.select("rxn_id").distinct().join(hits, "rxn_id", "left")


def accuracy_by_class(preds: DataFrame, runs: DataFrame, raw: DataFrame, ks=TOPK, floor: float = 1e-7) -> DataFrame:
    """Top-k accuracy and cross-entropy of each parent class, and of all targets together ('all').

    A target without its recorded template among the proposals is a miss and scores 0; scores
    are held between ``floor`` and 1 - ``floor`` before the logarithm.  Targets without a raw
    record have the class '0.0'.
    """
    classes = raw_by_id(raw).select("rxn_id", S.parent_class(S.clean_class("classification")).alias("parent_class"))
    targets = template_ranks(preds, runs).join(classes, "rxn_id", "left").withColumn(
        "parent_class", F.coalesce("parent_class", F.lit("0.0")))
    score = F.least(F.greatest(F.coalesce("score", F.lit(0.0)), F.lit(floor)), F.lit(1 - floor))
    out = targets.rollup("parent_class").agg(
        F.count(F.lit(1)).alias("n_targets"),
        *[F.avg(F.coalesce(F.col("template_rank") <= k, F.lit(False)).cast("double")).alias(f"top{k}") for k in ks],
        F.avg(-F.log(score)).alias("cross_entropy"))
    return out.withColumn("parent_class", F.coalesce("parent_class", F.lit("all"))).filter("n_targets > 0")


def topk_accuracy(preds: DataFrame, runs: DataFrame, ks=TOPK) -> DataFrame:
    """Share of targets whose recorded template ranks within ``k``."""
    targets = template_ranks(preds, runs)
    agg = targets.agg(F.count(F.lit(1)).alias("n_targets"),
                      *[F.count_if(F.col("template_rank") <= k).alias(f"k{k}") for k in ks])
    long = agg.unpivot(["n_targets"], [f"k{k}" for k in ks], "_k", "_hits")
    return long.select(F.substring("_k", 2, 10).cast("int").alias("k"),
                       (F.col("_hits") / F.col("n_targets")).alias("accuracy"), "n_targets")


def ring_broken(preds: DataFrame, ring_flags: DataFrame, raw: DataFrame) -> DataFrame:
    """For ring-forming targets: whether some outcome has fewer rings than the product."""
    targets = preds.select("rxn_id").distinct()
    prod = raw_by_id(raw).select("rxn_id", S.ring_count(S.product_field("mapped_rxn")).alias("_prod_rings"))
    flags = ring_flags.select(F.col("id").alias("rxn_id"), F.col("ring_breaker").alias("ring_breaking"))
    outs = preds.select("rxn_id", F.explode("outcomes").alias("outcome")) \
                .select("rxn_id", S.ring_count("outcome").alias("_rings"))
    fewest = outs.groupBy("rxn_id").agg(F.min("_rings").alias("_min_rings"))
    j = targets.join(flags, "rxn_id", "left").join(prod, "rxn_id", "left").join(fewest, "rxn_id", "left")
    breaking = F.coalesce("ring_breaking", F.lit(False))
    broken = F.when(breaking, F.coalesce(F.col("_min_rings") < F.col("_prod_rings"), F.lit(False)))
    return j.select("rxn_id", breaking.alias("ring_breaking"), broken.alias("ring_broken"))


#: Lists of a one-step report and the types of their entries.
ONE_STEP_FIELDS = {
    "target": "string", "expected reactants": "string", "found expected": "boolean", "rank of expected": "int",
    "ring broken": "boolean", "ring breaking": "boolean", "non-applicable": "int"}


def one_step_report(matched: DataFrame, rings: DataFrame, raw: DataFrame) -> DataFrame:
    """``rxn_id`` and the ``ONE_STEP_FIELDS`` of each test reaction.

    ``matched`` and ``rings`` come from ``match_predictions`` and ``ring_broken``.  Texts
    are null where the raw reaction has none.
    """
    texts = raw_by_id(raw).select("rxn_id", S.unmap(S.product_field("mapped_rxn")).alias("target"),
                                  S.unmap(S.reactant_field("mapped_rxn")).alias("expected reactants"))
    return matched.join(rings, "rxn_id").join(texts, "rxn_id", "left").select(
        "rxn_id", "target", "expected reactants", F.col("found").alias("found expected"),
        F.col("rank_last").alias("rank of expected"), F.col("ring_broken").alias("ring broken"),
        F.col("ring_breaking").alias("ring breaking"), F.col("non_applicable").alias("non-applicable"))


def metric_rows(section: str, one_row: DataFrame) -> DataFrame:
    """The columns of a one-row table as ``section, metric, value`` rows."""
    values = one_row.select(*[F.col(c).cast("double").alias(c) for c in one_row.columns])
    return values.unpivot([], values.columns, "metric", "value").select(F.lit(section).alias("section"), "metric", "value")


def percent(flag) -> Column:
    """Share of true among the values that are not null, as a percentage."""
    return 100.0 * F.avg((F.col(flag) if isinstance(flag, str) else flag).cast("int"))


def model_report(log: DataFrame, one_step: DataFrame, search: DataFrame, recovery: DataFrame) -> DataFrame:
    """All metrics of a trained model in one table: training, one-step, finding and recovery.

    ``one_step`` comes from ``one_step_report`` and ``recovery`` from
    ``routes.recovery_report``.  A metric without values is null.
    """
    metrics = [c for c in log.columns if c != "epoch"]
    sections = [
        metric_rows("training", log.agg(*[F.max_by(m, "epoch").alias(m) for m in metrics])),
        metric_rows("onestep", one_step.agg(
            percent("found expected").alias("pct_found"), F.avg("rank of expected").alias("mean_rank"),
            percent("ring broken").alias("pct_ring_broken"), percent("ring breaking").alias("pct_ring_breaking"),
            F.avg("non-applicable").alias("mean_non_applicable"))),
        metric_rows("finding", search.agg(F.avg("first_solution_time").alias("mean_first_solution_time"),
                                          percent("is_solved").alias("pct_solved"))),
        metric_rows("recovery", recovery.agg(
            percent("is solved").alias("pct_solved"), percent("found reference").alias("pct_found_reference"),
            F.avg("closest to reference").alias("mean_distance"), F.avg("rank of closest").alias("mean_position")))]
    return reduce(DataFrame.unionByName, sections)


METRICS = ("loss", "accuracy", "top10_accuracy", "val_loss", "val_accuracy", "val_top10_accuracy", "lr")


def training_log_tail(log: DataFrame, n: int = 5) -> DataFrame:
    """Last ``n`` epochs and the final epoch's metrics as name-value rows."""
    tail = log.orderBy(F.desc("epoch")).limit(n)
    final = log.orderBy(F.desc("epoch")).limit(1)
    metrics = [m for m in METRICS if m in log.columns]

    def long(df, section):
        return df.unpivot(["epoch"], metrics, "metric", "value").withColumn("section", F.lit(section))
    return long(tail, "tail").unionByName(long(final, "final")).select("section", "epoch", "metric", "value")


def best_epoch(log: DataFrame, patience: int = 10) -> DataFrame:
    """Epoch of the lowest validation loss and where early stopping would stop.

    The log has one row per epoch (restarts repeat a few), so it is tiny; the
    running minimum is a window over it.
    """
    per = log.groupBy("epoch").agg(F.min("val_loss").alias("v"))
    w = Window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    running = per.withColumn("b", F.min("v").over(w))
    earlier = running.select((F.col("epoch") + patience).alias("epoch"), F.col("b").alias("b_prev"))
    stops = running.join(earlier, "epoch").filter((F.col("epoch") >= patience + 1) & (F.col("b") == F.col("b_prev")))
    stop = stops.agg(F.min("epoch").alias("stop_epoch"))
    best = per.filter(F.col("v").isNotNull()).agg(
        F.min_by("epoch", F.struct("v", "epoch")).alias("best_epoch"), F.min("v").alias("best_val_loss"),
    )
    n = per.agg(F.count(F.lit(1)).alias("n_epochs"))
    return attach_totals(attach_totals(best, stop), n).select(
        F.col("best_epoch").cast("int"), "best_val_loss", F.col("stop_epoch").cast("int"), "n_epochs")


# ---- jobs -----------------------------------------------------------------------

def match_predictions_job(spark: SparkSession, d: str) -> DataFrame:
    return match_predictions(read_table(spark, d, "predictions"), read_table(spark, d, "raw_reactions"))


def top_n_predictions_job(spark: SparkSession, d: str) -> DataFrame:
    return top_n_predictions(read_table(spark, d, "predictions"))


def one_step_summary_job(spark: SparkSession, d: str) -> DataFrame:
    return one_step_summary(match_predictions_job(spark, d))


def accuracy_by_class_job(spark: SparkSession, d: str) -> DataFrame:
    return accuracy_by_class(read_table(spark, d, "predictions"), read_table(spark, d, "template_runs"),
                             read_table(spark, d, "raw_reactions"))


def topk_accuracy_job(spark: SparkSession, d: str) -> DataFrame:
    return topk_accuracy(read_table(spark, d, "predictions"), read_table(spark, d, "template_runs"))


def ring_broken_job(spark: SparkSession, d: str) -> DataFrame:
    from retroforge.operators.graph import flag_ring_forming
    preds = read_table(spark, d, "predictions")
    raw = read_table(spark, d, "raw_reactions")
    targets = preds.select("rxn_id").distinct()
    texts = raw_by_id(raw).join(targets, "rxn_id", "left_semi").filter(F.col("mapped_rxn").isNotNull()) \
                          .select(F.col("rxn_id").alias("id"), F.col("mapped_rxn").alias("rsmi"))
    return ring_broken(preds, flag_ring_forming(texts), raw)


def one_step_report_job(spark: SparkSession, d: str) -> DataFrame:
    return one_step_report(match_predictions_job(spark, d), ring_broken_job(spark, d), read_table(spark, d, "raw_reactions"))


def model_report_job(spark: SparkSession, d: str) -> DataFrame:
    from retroforge.operators.routes import recovery_report_job
    return model_report(read_table(spark, d, "training_log"), one_step_report_job(spark, d),
                        read_table(spark, d, "search_runs"), recovery_report_job(spark, d))


def training_log_tail_job(spark: SparkSession, d: str) -> DataFrame:
    return training_log_tail(read_table(spark, d, "training_log"))


def best_epoch_job(spark: SparkSession, d: str) -> DataFrame:
    return best_epoch(read_table(spark, d, "training_log"))


# ---- reference SQL (DuckDB) ---------------------------------------------------

_RANKED = """
ranked AS (
  SELECT p.*, coalesce(sum(len(outcomes)) OVER (PARTITION BY rxn_id ORDER BY score DESC, template_hash, outcomes
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM predictions p
),
outs AS (
  SELECT rxn_id, template_hash, CAST(off + i AS INTEGER) AS rank, o AS outcome
  FROM (SELECT rxn_id, template_hash, off, unnest(outcomes) AS o, generate_subscripts(outcomes, 1) AS i FROM ranked)
)
"""

_TRUTH_CTE = """
truth AS (
  SELECT rxn_id, list_sort(list_distinct(list_transform(
      list_filter(string_split(split_part(mapped_rxn, '>', 1), '.'), lambda x: x <> ''),
      lambda x: regexp_replace(x, ':[0-9]+\\]', ']', 'g')))) AS t
  FROM (SELECT DISTINCT ON (rxn_id) rxn_id, mapped_rxn FROM raw_reactions)
)
"""

MATCH_PREDICTIONS_SQL = f"""
WITH {_RANKED}, {_TRUTH_CTE},
m AS (
  SELECT o.rxn_id, o.rank,
         coalesce(list_sort(list_distinct(list_filter(string_split(o.outcome, '.'), lambda x: x <> ''))) = t.t, false) AS hit
  FROM outs o LEFT JOIN truth t USING (rxn_id)
),
na AS (SELECT rxn_id, CAST(count(*) FILTER (WHERE len(outcomes) = 0) AS INTEGER) AS non_applicable
       FROM predictions GROUP BY 1),
r AS (SELECT rxn_id, max(rank) FILTER (WHERE hit) AS rank_last, min(rank) FILTER (WHERE hit) AS rank_first
      FROM m GROUP BY 1)
SELECT na.rxn_id, r.rank_last IS NOT NULL AS found, r.rank_last, r.rank_first, na.non_applicable
FROM na LEFT JOIN r USING (rxn_id)
"""

TOP_N_PREDICTIONS_SQL = """
WITH best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rxn_id ORDER BY score DESC, template_hash, outcomes) AS rn
                 FROM predictions) WHERE rn <= 50
),
ranked AS (
  SELECT b.*, coalesce(sum(len(outcomes)) OVER (PARTITION BY rxn_id ORDER BY score DESC, template_hash, outcomes
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM best b
)
SELECT rxn_id, CAST(off + i AS INTEGER) AS rank, o AS outcome, template_hash
FROM (SELECT rxn_id, template_hash, off, unnest(outcomes) AS o, generate_subscripts(outcomes, 1) AS i FROM ranked)
"""

ONE_STEP_SUMMARY_SQL = f"""
WITH mp AS ({MATCH_PREDICTIONS_SQL})
SELECT count(*) AS n_targets, 100.0 * avg(CASE WHEN found THEN 1 ELSE 0 END) AS pct_found,
       avg(rank_last) AS mean_rank, avg(non_applicable) AS mean_non_applicable
FROM mp
"""

ACCURACY_BY_CLASS_SQL = """
WITH r AS (SELECT rxn_id, template_hash, score,
                  row_number() OVER (PARTITION BY rxn_id ORDER BY score DESC, template_hash) AS pos
           FROM predictions),
h AS (SELECT r.rxn_id, min(pos) AS tr, arg_min(score, pos) AS p FROM r JOIN template_runs t ON t.rxn_id = r.rxn_id
      AND t.template_hash = r.template_hash GROUP BY 1),
c AS (SELECT DISTINCT rxn_id, coalesce(nullif(regexp_replace(classification, '^\\s+|\\s+$', '', 'g'), ''), '0.0 Unrecognized') AS cls
      FROM raw_reactions),
tg AS (SELECT d.rxn_id, coalesce(array_to_string(string_split(split_part(cls, ' ', 1), '.')[1:2], '.'), '0.0') AS parent_class,
              tr, least(greatest(coalesce(p, 0), 1e-7), 1 - 1e-7) AS p
       FROM (SELECT DISTINCT rxn_id FROM predictions) d LEFT JOIN h USING (rxn_id) LEFT JOIN c USING (rxn_id))
SELECT coalesce(parent_class, 'all') AS parent_class, count(*) AS n_targets,
       count(*) FILTER (WHERE tr <= 1) / count(*) AS top1, count(*) FILTER (WHERE tr <= 5) / count(*) AS top5,
       count(*) FILTER (WHERE tr <= 10) / count(*) AS top10, count(*) FILTER (WHERE tr <= 50) / count(*) AS top50,
       avg(-ln(p)) AS cross_entropy
FROM tg GROUP BY ROLLUP (parent_class) HAVING count(*) > 0
"""

TOPK_ACCURACY_SQL = """
WITH r AS (SELECT rxn_id, template_hash,
                  row_number() OVER (PARTITION BY rxn_id ORDER BY score DESC, template_hash) AS pos
           FROM predictions),
h AS (SELECT r.rxn_id, min(pos) AS tr FROM r JOIN template_runs t ON t.rxn_id = r.rxn_id
      AND t.template_hash = r.template_hash GROUP BY 1),
tg AS (SELECT DISTINCT p.rxn_id, h.tr FROM predictions p LEFT JOIN h USING (rxn_id)),
k AS (SELECT * FROM (VALUES (1), (5), (10), (50)) v(k))
SELECT k.k, count(*) FILTER (WHERE tr <= k.k) / count(*) AS accuracy, count(*) AS n_targets
FROM k, tg GROUP BY k.k
"""

TRAINING_LOG_TAIL_SQL = """
WITH tail AS (SELECT * FROM training_log ORDER BY epoch DESC LIMIT 5),
fin AS (SELECT * FROM training_log ORDER BY epoch DESC LIMIT 1)
SELECT 'tail' AS section, epoch, metric, value
FROM tail UNPIVOT INCLUDE NULLS (value FOR metric IN
     (loss, accuracy, top10_accuracy, val_loss, val_accuracy, val_top10_accuracy, lr))
UNION ALL
SELECT 'final', epoch, metric, value
FROM fin UNPIVOT INCLUDE NULLS (value FOR metric IN
     (loss, accuracy, top10_accuracy, val_loss, val_accuracy, val_top10_accuracy, lr))
"""

BEST_EPOCH_SQL = """
WITH per AS (SELECT epoch, min(val_loss) AS v FROM training_log GROUP BY epoch),
run AS (SELECT epoch, v, min(v) OVER (ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM per),
stop AS (SELECT min(a.epoch) AS stop_epoch FROM run a JOIN run p ON p.epoch = a.epoch - 10
         WHERE a.epoch >= 11 AND a.b = p.b)
SELECT CAST((SELECT arg_min(epoch, (v, epoch)) FROM per WHERE v IS NOT NULL) AS INTEGER) AS best_epoch,
       (SELECT min(v) FROM per) AS best_val_loss, CAST(stop.stop_epoch AS INTEGER) AS stop_epoch,
       (SELECT count(*) FROM per) AS n_epochs
FROM stop
"""
