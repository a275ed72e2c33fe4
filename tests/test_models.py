"""Boosted trees, calibrated folds and scoring: properties on the sf0.01 tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators import  training
from staylens.plans import pipelines
from staylens.sources.tables import table

SETTINGS = training.TreeSettings(max_iter=8, max_depth=4)


@pytest.fixture(scope="module")
def split(spark, sf001):
    rows = training.holdout_split(pipelines.feature_table(table(spark, sf001, "encounters")))
    return rows.cache()


@pytest.fixture(scope="module")
def model(split):
    return training.train_trees(split.filter("split = 'train'"), SETTINGS)


def test_holdout_share_and_stability(split):
    n = split.count()
    test_share = split.filter("split = 'test'").count() / n
    assert abs(test_share - 0.33) < 0.01
    again = training.holdout_split(split.drop("split").repartition(3))
    assert again.join(split.select("encounter_id", F.col("split").alias("s0")), "encounter_id").filter("split <> s0").count() == 0


def test_trees_beat_the_base_rate_on_the_test_side(split, model):
    train_rate = split.filter("split = 'train'").agg(F.avg("readmitted_dummy")).first()[0]
    test = split.filter("split = 'test'")
    scored = training.predict(model, test).join(test.select("encounter_id", "readmitted_dummy"), "encounter_id")
    row = scored.agg(
        F.avg((F.col("probability") - F.col("readmitted_dummy")) ** 2).alias("model"),
        F.avg((F.lit(train_rate) - F.col("readmitted_dummy")) ** 2).alias("base"),
        F.min("probability").alias("lo"),
        F.max("probability").alias("hi"),
    ).first()
    assert row.model < row.base
    assert 0.0 <= row.lo and row.hi <= 1.0


def test_unseen_and_missing_categories_share_the_last_code(spark, split):
    encoder = training.fit_encoder(split.filter("split = 'train'"))
    table_rows = training.encoding_table(encoder, spark=spark).filter("column_name = 'race'").collect()
    last = max(r.category_index for r in table_rows)
    assert [r.value for r in table_rows if r.category_index == last] == [None]
    probe = split.limit(2).withColumn("race", F.when(F.monotonically_increasing_id() == 0, F.lit("never seen")).otherwise(F.lit(None)))
    codes = {r.race_idx for r in encoder.transform(probe).collect()}
    assert codes == {float(last)}


def _code_rows(spark, n=4_000):
    """Made-up stays whose outcome depends on the primary code alone: every third code is bad, whatever its name."""
    rows = spark.range(n).select(
        F.col("id").alias("encounter_id"),
        F.format_string("c%03d", F.col("id") % 60).alias("diag_1"),
        ((F.col("id") % 3 == 0) != (F.floor(F.col("id") / 60) % 10 == 7)).cast("long").alias("readmitted_dummy"),
    )
    others = {c: F.lit("x") for c in training.CATEGORY_COLUMNS if c != "diag_1"}
    return rows.withColumns(others | {c: F.lit(1) for c in training.NUMBER_COLUMNS})


def test_codes_with_like_outcomes_are_split_together(spark):
    rows = _code_rows(spark)
    model = training.train_trees(rows, training.TreeSettings(max_iter=1, max_depth=1))
    by_code = training.predict(model, rows).join(rows, "encounter_id").groupBy("diag_1").agg(F.min("prediction"), F.max("prediction"))
    assert {(code, lo, hi) for code, lo, hi in by_code.collect()} == {(f"c{i:03d}", float(i % 3 == 0), float(i % 3 == 0)) for i in range(60)}


def test_no_outcome_enters_its_own_row(spark):
    """Turning one row's label changes the features of other folds only."""
    rows = training.with_fold(training.with_label(_code_rows(spark, 600)))
    encoder = training.fit_encoder(rows)
    turned = rows.withColumn("label", F.when(F.col("encounter_id") == 5, 1 - F.col("label")).otherwise(F.col("label")))
    fold = rows.filter("encounter_id = 5").first().fold
    features = [
        [(r.fold, r.features) for r in training.prepared_training(part, encoder)[1].collect()] for part in (rows, turned)
    ]
    changed = {f for (f, a), (_, b) in zip(*features, strict=True) if a != b}
    assert changed and fold not in changed


def test_folds_are_even_within_each_label(spark):
    rows = spark.range(10_007).select(F.col("id").alias("encounter_id"), (F.col("id") % 7 == 0).cast("double").alias("label"))
    dealt = training.label_folds(rows)
    sizes = dealt.groupBy("label", "fold").count().collect()
    for label in (0.0, 1.0):
        counts = [r["count"] for r in sizes if r.label == label]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = training.label_folds(rows.repartition(7)).select("encounter_id", F.col("fold").alias("again"))
    assert dealt.join(again, "encounter_id").filter("fold <> again").count() == 0


def _area(scores, labels):
    """Share of (positive, negative) pairs in the right order, by comparing them all."""
    good, bad = scores[labels == 1][:, None], scores[labels == 0][None, :]
    return np.mean((good > bad) + (good == bad) / 2)


def test_training_rows_are_dealt_by_their_number(spark):
    """However many partitions the table has, a pass over few rows takes few tasks, and no task holds too many."""
    rows = training.with_fold(training.with_label(_code_rows(spark, 600))).repartition(40)
    prepared = training.prepared_training(rows, training.fit_encoder(rows))[1]
    assert prepared.count() == 600 and prepared.rdd.getNumPartitions() == 1
    assert training.task_count(0, 12) == 1
    assert training.task_count(200_000, 12) == 4
    assert training.task_count(1_000_000, 12) == 12
    assert training.task_count(30_000_000, 12) == 120
