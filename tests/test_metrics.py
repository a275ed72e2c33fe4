"""Calibration metrics, drift, isotonic map, bootstrap and champion rules on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import  metrics, rates, registry


def _scored(spark, pairs):
    return spark.createDataFrame([(float(p), int(y)) for p, y in pairs], "p double, y bigint")


def test_ramp_and_perfect_scores_give_the_expected_errors(spark):
    ramp = _scored(spark, [(i / 99, 1 if i / 99 >= 0.5 else 0) for i in range(100)])
    assert metrics.top_label_ece(ramp).first().ece == pytest.approx(0.247475, abs=1e-6)
    assert metrics.brier_score(ramp).first().brier_score == pytest.approx(0.082492, abs=1e-6)
    perfect = _scored(spark, [(1.0, 1)] * 549 + [(0.0, 0)] * 451)
    assert metrics.top_label_ece(perfect).first().ece == pytest.approx(0.0, abs=1e-12)


def test_top_label_ties_go_to_the_lower_class(spark):
    tied = _scored(spark, [(0.5, 0), (0.5, 1)])
    # Both rows predict class 0 with confidence 0.5: one is right, so the gap is 0.
    assert metrics.top_label_ece(tied).first().ece == pytest.approx(0.0)


def test_three_class_probabilities(spark):
    rows = [([0.2, 0.5, 0.3], 1), ([0.6, 0.3, 0.1], 2), ([0.1, 0.1, 0.8], 2)]
    df = spark.createDataFrame(rows, "probs array<double>, y bigint")
    got = metrics.top_label_ece(df, probabilities="probs").first().ece
    # Bins (0.4, 0.5]: conf 0.5, right; (0.5, 0.6]: conf 0.6, wrong; (0.7, 0.8]: conf 0.8, right.
    assert got == pytest.approx((0.5 + 0.6 + 0.2) / 3)


def test_confusion_counts_and_precision_without_positives(spark):
    df = _scored(spark, [(0.2, 0), (0.7, 0), (0.4, 1), (0.9, 1), (0.5, 1)])
    c = metrics.confusion_counts(df).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (1, 1, 2, 1)
    none = metrics.precision_recall(_scored(spark, [(0.1, 0), (0.2, 1)])).first()
    assert (none.precision, none.recall) == (0.0, 0.0)


def test_reliability_bins_are_closed_on_the_right_and_zero_goes_first(spark):
    df = _scored(spark, [(0.0, 0), (0.1, 0), (0.1000001, 1), (1.0, 1), (0.95, 0)])
    got = {r.bin: r.n for r in metrics.reliability_curve(df).collect()}
    assert got == {0: 2, 1: 1, 9: 2}


def test_deciles_put_one_in_an_eleventh_bin(spark):
    df = _scored(spark, [(1.0, 1), (0.05, 0), (0.95, 1), (0.99, 0)])
    got = {r["decile"]: r["count"] for r in metrics.decile_table(df).collect()}
    assert got == {0: 1, 9: 2, 10: 1}
    total = metrics.decile_error(df).first().decile_error
    expected = 0.25 * abs(0 - 0.05) + 0.5 * abs(0.5 - 0.97) + 0.25 * abs(1 - 1.0)
    assert total == pytest.approx(expected)


def _debiased_brute(p, y, bins=15):
    p, y = np.asarray(p, float), np.asarray(y, float)
    n = len(p)
    levels = np.unique(p)
    if len(levels) < n / 4:
        groups = [p == v for v in levels]
    else:
        order = np.sort(p)
        edges = []
        for k in range(1, bins):
            target = k * n / bins
            cum = np.searchsorted(order, levels, side="right")
            edges.append(levels[np.argmax(cum >= target)])
        index = np.array([sum(e < v for e in edges) for v in p])
        groups = [index == b for b in range(bins)]
    total = 0.0
    for g in groups:
        nb = g.sum()
        if nb < 2:
            continue
        mp, my = p[g].mean(), y[g].mean()
        total += nb / n * ((mp - my) ** 2 - my * (1 - my) / (nb - 1))
    return math.sqrt(max(total, 0.0))


def test_debiased_error_matches_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    p = np.round(rng.uniform(size=3000), 4)
    y = (rng.uniform(size=3000) < p * p).astype(int)
    df = _scored(spark, zip(p, y))
    exact = metrics.debiased_calibration_error(df).first()
    assert exact.n_bins == 15
    assert exact.calibration_error == pytest.approx(_debiased_brute(p, y), abs=1e-9)
    approx = metrics.debiased_calibration_error_approx(df).first().calibration_error
    assert abs(approx - exact.calibration_error) < 0.01
    few = np.round(p, 1)
    df_few = _scored(spark, zip(few, y))
    got = metrics.debiased_calibration_error(df_few).first()
    assert got.n_bins == len(np.unique(few))
    assert got.calibration_error == pytest.approx(_debiased_brute(few, y), abs=1e-9)


def _brute_bootstrap(y, replicates=4000, seed=1):
    rng = np.random.default_rng(seed)
    y = np.asarray(y, float)
    means = np.array([rng.choice(y, size=len(y), replace=True).mean() for _ in range(replicates)])
    return np.quantile(means, [0.025, 0.975])


def test_bootstrap_interval_matches_row_resampling(spark):
    rng = np.random.default_rng(2)
    y = (rng.uniform(size=400) < 0.3).astype(int)
    rows = [(i, "grp", "NO" if v == 0 else "<30", i) for i, v in enumerate(y)]
    rows += [(1000 + i, "flat", "NO", 1000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "encounter_id bigint, race string, readmitted string, patient_nbr bigint")
    got = {r.race: r for r in rates.bootstrap_ci(df).collect()}
    lo, hi = _brute_bootstrap(y)
    g = got["grp"]
    assert g.n == 400 and g.rate == pytest.approx(y.mean())
    assert abs(g.lower - lo) < 0.01 and abs(g.upper - hi) < 0.01
    wald = 1.96 * math.sqrt(g.rate * (1 - g.rate) / g.n)
    width = g.upper - g.lower
    assert abs(g.lower - (g.rate - wald)) <= 0.002 + 0.1 * width
    assert abs(g.upper - (g.rate + wald)) <= 0.002 + 0.1 * width
    assert got["flat"].lower == got["flat"].upper == got["flat"].rate == 0.0


def test_champion_is_kept_on_ties_and_promoted_beyond_the_margin(spark):
    # Made-up run records for the test, one cut short and one with a nan precision.
    runs = spark.createDataFrame(
        [
            (1, "m", "2025-06-01 00:00:00", '{"model_hash": "old", "precision": "0.70", "recall": "0.2", "confusion_matrix": "x"}'),
            (2, "m", "2025-07-01 00:00:00", '{"model_hash": "cur", "precision": 0.75, "recall": "nan"}'),
            (3, "broken", "2025-07-01 00:00:00", '{"model_hash": "x", "precision": "0.9"'),
            (4, "nan", "2025-07-01 00:00:00", '{"model_hash": "x", "precision": "nan"}'),
        ],
        "run_id bigint, model_name string, recorded_at string, record string",
    ).withColumn("recorded_at", F.to_timestamp("recorded_at"))
    current = {r.model_name: r for r in registry.champion_current(runs).collect()}
    assert current["m"].has_champion and current["m"].precision == 0.75 and current["m"].recall is None
    assert not current["broken"].has_champion and not current["nan"].has_champion

    def decide(tp, fp):
        counts = spark.createDataFrame([(0, fp, 0, tp)], "tn bigint, fp bigint, fn bigint, tp bigint")
        challenger = registry.challenger_metrics(counts, "m", "new")
        return registry.champion_select(challenger, registry.champion_current(runs, with_record=True)).first()

    assert not decide(75, 25).promoted
    assert not decide(75005, 24995).promoted
    assert decide(75011, 24989).promoted
    assert not decide(74, 26).promoted
