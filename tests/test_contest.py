"""Simultaneous training runs and intervals over whole patients."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from staylens.operators import rates, registry
from staylens.plans import modeling
from staylens.sources.store import publish, published


def test_only_one_text_is_published(spark, tmp_path):
    assert published(spark, f"{tmp_path}/x") is None
    assert publish(spark, f"{tmp_path}/x", "first") and not publish(spark, f"{tmp_path}/x", "second")
    assert published(spark, f"{tmp_path}/x") == "first"


def test_no_run_replaces_a_champion_it_was_not_compared_with(spark, sf0001):
    rows = [r.asDict() for r in modeling.champion_contest(spark, sf0001).collect()]
    challengers = {r.run_id: r for r in registry.readable_challengers(spark.read.parquet(f"{sf0001}/model_runs.parquet")).collect()}
    assert sorted(r["run_id"] for r in rows) == sorted(challengers)
    for name in {r["model_name"] for r in rows}:
        champion = (None, None)
        decided = sorted((r for r in rows if r["model_name"] == name), key=lambda r: r["decision_no"])
        for number, r in enumerate(decided, 1):
            assert r["decision_no"] == number and r["precision"] == challengers[r["run_id"]].precision
            assert (r["champion_run_id"], r["champion_precision"]) == champion
            assert r["promoted"] == (champion[0] is None or champion[1] - r["precision"] <= -0.0001)
            if r["promoted"]:
                champion = r["run_id"], r["precision"]
        assert max(r["precision"] for r in decided) - champion[1] < 0.0001


def test_a_decision_counts_only_while_its_champion_is_the_latest(spark):
    log = tempfile.mkdtemp(prefix="staylens-log-test-")
    # Made-up records.
    first, second = (spark.createDataFrame([("m", json.dumps({"model_hash": h}))], "model_name string, record string") for h in "ab")
    assert registry.append_run(spark, log, first, after=0)
    assert not registry.append_run(spark, log, second, after=0)
    assert registry.append_run(spark, log, second, after=1)
    # A run that claimed its id and was lost before it wrote its entry.
    assert publish(spark, f"{log}/_claims/3", json.dumps([datetime(2026, 1, 1).isoformat(), [["m", "lost"]]]))
    assert not registry.append_run(spark, log, first, after=2)
    assert registry.append_run(spark, log, first)
    got = {r.run_id: r.record for r in spark.read.parquet(log).collect()}
    assert sorted(got) == [1, 2, 3, 4] and got[3] == "lost"


def test_gap_intervals_resample_whole_patients(spark):
    """Against drawing patients with replacement, one by one. Ten stays of a patient have one outcome."""
    rng = np.random.default_rng(3)
    outcome = rng.random(120) < 0.4
    rows = [(p * 10 + i, p, "ab"[p % 2], "<30" if outcome[p] else "NO") for p in range(120) for i in range(10)]
    rows += [(5_000 + i, 99999999 if i % 2 else None, "c", "NO" if i % 4 else ">30") for i in range(200)]
    stays = spark.createDataFrame([*rows, rows[0]], "encounter_id bigint, patient_nbr bigint, race string, readmitted string")
    got = {(r.race_a, r.race_b): r for r in rates.rate_gap_ci(stays).collect()}
    assert sorted(got) == [("a", "b"), ("a", "c"), ("b", "c")]
    y, side = outcome.astype(float), np.arange(120) % 2
    draws = [rng.integers(0, 120, 120) for _ in range(4_000)]
    gaps = [y[d][side[d] == 0].mean() - y[d][side[d] == 1].mean() for d in draws]
    r = got["a", "b"]
    assert abs(r.gap - (y[side == 0].mean() - y[side == 1].mean())) < 1e-12
    assert abs((r.upper - r.lower) / 2 - 1.96 * np.std(gaps)) < 0.1 * np.std(gaps) * 1.96
    # The placeholder's stays are independent: their rate is known better than that of 60 patients.
    assert got["b", "c"].upper - got["b", "c"].lower < r.upper - r.lower
    assert all(r.lower <= r.gap <= r.upper and r.separated == (not r.lower <= 0 <= r.upper) for r in got.values())
    again = rates.rate_gap_ci(stays.repartition(5)).filter(F.col("race_b") == "b").first()
    assert abs(again.lower - r.lower) < 1e-9
