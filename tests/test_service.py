"""Reports on the model in service, the run history, and state that outlives one call."""

from __future__ import annotations

import math
import shutil
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import metrics, registry, training
from staylens.plans import jobs, modeling
from staylens.sources.store import keep, kept
from staylens.sources.tables import table
from tests.oracle import assert_same_rows

SMALL = training.TreeSettings(max_iter=2, max_depth=2)


@pytest.fixture(scope="module")
def small_trees():
    """Jobs that train by themselves use small trees here."""
    before = modeling.trained_calibrated.__defaults__, modeling.trained_champion.__defaults__
    modeling.trained_calibrated.__defaults__ = modeling.trained_champion.__defaults__ = (SMALL,)
    yield
    modeling.trained_calibrated.__defaults__, modeling.trained_champion.__defaults__ = before


def test_history_names_the_champion_that_each_run_met(spark, sf0001):
    runs = table(spark, sf0001, "model_runs").distinct().cache()
    history = registry.champion_history(runs).collect()
    assert len(history) == runs.count()
    for run in sorted(history, key=lambda r: r.run_id)[:: max(1, len(history) // 6)]:
        before = (F.col("recorded_at") < F.lit(run.recorded_at)) | ((F.col("recorded_at") == F.lit(run.recorded_at)) & (F.col("run_id") < run.run_id))
        then = registry.champion_current(runs.filter((F.col("model_name") == run.model_name) & before)).first()
        met = (then.run_id, then.model_hash, then.precision) if then and then.has_champion else (None, None, None)
        assert (run.champion_run_id, run.champion_hash, run.champion_precision) == met


def test_kept_champion_keeps_its_whole_record(spark):
    # A made-up record of an earlier run.
    record = '{"model_hash": "old", "precision": "0.9", "recall": "0.2", "confusion_matrix": "[[1, 2], [3, 4]]"}'
    runs = spark.createDataFrame([(1, "m", datetime(2025, 6, 1), record)], registry.RUN_SCHEMA)
    counts = spark.createDataFrame([(5, 5, 5, 5)], "tn bigint, fp bigint, fn bigint, tp bigint")
    decision = registry.champion_select(registry.challenger_metrics(counts, "m", "new"), registry.champion_current(runs, with_record=True))
    assert registry.decision_record(decision).first().record == record


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_threshold_curve(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(jobs.threshold_curve(spark, tables_dir), metrics.THRESHOLD_CURVE_SQL, tables_dir)


def test_running_totals_over_many_ranges(spark):
    values = np.random.default_rng(1).permutation(500)
    rows = spark.createDataFrame([(int(v), int(v) % 7) for v in values], "k int, n int")
    got = {r.k: r.total for r in metrics.running_totals(rows, "k", {"n": "total"}, ranges=13).collect()}
    assert got == {k: sum(i % 7 for i in range(k + 1)) for k in range(500)}


def test_latest_save_counts_and_earlier_ones_stay_readable(spark):
    paths = [keep(spark, "numbers", lambda path, i=i: spark.range(i).write.parquet(path)) for i in (2, 3)]
    assert kept(spark, "numbers") == paths[1] and kept(spark, "letters") is None
    assert [spark.read.parquet(p).count() for p in paths] == [2, 3]


def test_changed_files_get_features_of_their_own(spark, sf0001, tmp_path):
    folder = tmp_path / "encounters.parquet"
    folder.mkdir()
    shutil.copy(f"{sf0001}/encounters.parquet", folder / "part-0.parquet")
    first = modeling.derived_name(spark, str(tmp_path), "x")
    assert modeling.derived_name(spark, str(tmp_path), "x") == first
    shutil.copy(folder / "part-0.parquet", folder / "part-1.parquet")
    assert modeling.derived_name(spark, str(tmp_path), "x") != first


def test_handover_keeps_and_calibrates_the_more_precise_model(spark, sf0001):
    first, second = modeling.champion_handover(spark, sf0001, SMALL).collect()
    assert (first.feature_count, second.feature_count) == (7, 19)
    assert first.promoted and first.champion_precision is None and first.champion_run == 1
    assert second.champion_precision == first.precision
    assert second.promoted == (first.precision - second.precision <= -0.0001)
    if not second.promoted:
        assert second[6:] == first[6:]
    assert 0 < first.brier_score < 0.3 and 0 < first.brier_calibrated < 0.3


def test_no_patient_is_on_both_sides_of_the_split_by_patient(spark, sf0001):
    got = {r.split_by: r for r in modeling.leakage_check(spark, sf0001, SMALL).collect()}
    assert got["patient"].leaked_rows == 0 < got["row"].leaked_rows < got["row"].test_rows


def test_scoring_uses_the_published_category_codes(spark, sf0001, small_trees):
    codes = modeling.encode_categories(spark, sf0001).filter("value IS NOT NULL").orderBy("column_name", "category_index").collect()
    for encoder in (modeling.trained_champion(spark, sf0001).stages[0], modeling.trained_calibrated(spark, sf0001).prep.stages[0]):
        used = [(c, v, i) for c, labels in sorted(zip(encoder.getInputCols(), encoder.labelsArray)) for i, v in enumerate(labels)]
        assert used == [tuple(r) for r in codes]


def test_served_scores_add_up(spark, sf0001, small_trees):
    scored = modeling.batch_score(spark, sf0001)
    per_day = modeling.served_calibration(spark, sf0001)
    assert per_day.agg(F.sum("scored")).first()[0] == scored.count()
    assert modeling.late_requests(spark, sf0001).filter("scored > late OR late > received").count() == 0
    assert modeling.request_skew(spark, sf0001).filter("psi < 0").count() == 0


def test_training_run_saves_its_model_and_record(spark, sf0001):
    before = spark.read.parquet(modeling.run_log(spark, sf0001)).count()
    steps = {r.step: r.outcome for r in modeling.training_run(spark, sf0001, SMALL).collect()}
    log = spark.read.parquet(modeling.run_log(spark, sf0001))
    assert log.count() == before + 1
    assert kept(spark, f"models/{steps['gbt_train'].removeprefix('model ')}")
    assert kept(spark, "serving")
