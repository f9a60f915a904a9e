"""Splits (sizes, determinism, partition independence) and evaluation
operators against their reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from retroforge.operators import evaluation as EV
from tests.oracle import assert_same

CASES = [
    (EV.match_predictions_job, EV.MATCH_PREDICTIONS_SQL),
    (EV.top_n_predictions_job, EV.TOP_N_PREDICTIONS_SQL),
    (EV.one_step_summary_job, EV.ONE_STEP_SUMMARY_SQL),
    (EV.topk_accuracy_job, EV.TOPK_ACCURACY_SQL),
    (EV.accuracy_by_class_job, EV.ACCURACY_BY_CLASS_SQL),
    (EV.training_log_tail_job, EV.TRAINING_LOG_TAIL_SQL),
    (EV.best_epoch_job, EV.BEST_EPOCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def _expected(n, frac, three_way):
    if n == 1:
        return {"train": 1}
    t = max(1, math.floor(frac * n))
    r = n - t
    if not three_way:
        return {"train": t, "val": r}
    if r == 1:
        return {"train": t, "other": 1}
    return {"train": t, "test": math.ceil(r / 2), "val": r - math.ceil(r / 2)}


def test_ring_broken_nulls(spark, sf_small):
    df = EV.ring_broken_job(spark, sf_small)
    assert df.filter(~F.col("ring_breaking") & F.col("ring_broken").isNotNull()).count() == 0
    assert df.filter(F.col("ring_breaking") & F.col("ring_broken").isNull()).count() == 0
