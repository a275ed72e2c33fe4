"""Model jobs: training, champion selection, calibration, round trips, scoring and its follow-up.

Models, encoders and the run log outlast the application. ``staylens.sources.store`` keeps
every save in a folder of its own and finds the latest one under a name:

* ``models/<hash>``: fitted scoring pipelines (encoder, preparation, trees), by fingerprint;
* ``serving``: the calibrated champion that scoring loads;
* ``derived/<key>``: features and models derived from one version of the encounter table,
  so that later jobs over the same files reuse them.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import uniform_hash
from staylens.operators import boosting, calibration, metrics, registry, scoring, service, training
from staylens.operators.calibration import CalibratedTrees
from staylens.operators.common import alive
from staylens.operators.features import REDUCED_FEATURES
from staylens.plans import pipelines
from staylens.session import output_path, state_path
from staylens.sources.store import keep, kept, read_or_none
from staylens.sources.tables import save_model, table, write_table

CHAMPION_NAME = "readmission_trees"
ROUNDS_NAME = "readmission_trees_by_round"

# Trees used by the registered jobs: enough rounds to beat the base rate, few enough to run often.
JOB_SETTINGS = training.TreeSettings(max_iter=20, max_depth=5, step_size=0.3)


def derived_name(spark: SparkSession, tables_dir: str, *parts) -> str:
    """A name for what is derived from the encounter table as it is now: new or changed files give another one."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{tables_dir.rstrip('/')}/encounters.parquet")
    version = files.select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")).agg(F.sum("h")).first()[0]
    return "derived/" + hashlib.md5("|".join(map(str, (version, *parts))).encode("utf-8")).hexdigest()


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of the tables with their patient and holdout side, stored once per version of the table."""
    name = derived_name(spark, tables_dir, "split")

    def save(path: str) -> None:
        rows = pipelines.feature_table(table(spark, tables_dir, "encounters"), carry=("patient_nbr",))
        write_table(training.holdout_split(rows), path)

    return spark.read.parquet(kept(spark, name) or keep(spark, name, save))


def category_encoder(spark: SparkSession, tables_dir: str) -> StringIndexerModel:
    """The category codes of these tables, learned once from all feature rows; training and scoring use them."""
    name = derived_name(spark, tables_dir, "encoder")

    def save(path: str) -> None:
        columns = ("discharge_disposition_id", *training.CATEGORY_COLUMNS)
        values = alive(table(spark, tables_dir, "encounters").select(*columns)).select(*training.CATEGORY_COLUMNS)
        save_model(training.fit_encoder(values), path)

    return StringIndexerModel.load(kept(spark, name) or keep(spark, name, save))


def trained_champion(spark: SparkSession, tables_dir: str, settings: training.TreeSettings = JOB_SETTINGS) -> PipelineModel:
    """The boosted trees trained on the training side of these tables, fitted once and kept."""
    name = derived_name(spark, tables_dir, "trees", settings)

    def save(path: str) -> None:
        train = split_features(spark, tables_dir).filter(F.col("split") == "train")
        save_model(training.train_trees(train, settings, category_encoder(spark, tables_dir)), path)

    return PipelineModel.load(kept(spark, name) or keep(spark, name, save))


def trained_calibrated(spark: SparkSession, tables_dir: str, settings: training.TreeSettings = JOB_SETTINGS) -> CalibratedTrees:
    """Five-fold isotonic calibration of the trees on the training side, fitted once and kept."""
    name = derived_name(spark, tables_dir, "calibrated", settings)

    def save(path: str) -> None:
        train = split_features(spark, tables_dir).filter(F.col("split") == "train")
        calibration.fit_calibrated_trees(train, settings, category_encoder(spark, tables_dir)).save(path)

    return CalibratedTrees.load(spark, kept(spark, name) or keep(spark, name, save))


def run_log(spark: SparkSession, tables_dir: str, name: str = "run_log") -> str:
    """A lasting run log, seeded from the given run table the first time."""
    path = state_path(spark, name, hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest())
    if read_or_none(spark, path) is None:
        table(spark, tables_dir, "model_runs").dropDuplicates(["run_id"]).write.mode("append").parquet(path)
    return path


def _settings_text(settings: training.TreeSettings) -> str:
    return json.dumps(asdict(settings))


def _settings_from(text: str) -> training.TreeSettings:
    values = json.loads(text)
    return training.TreeSettings(**{**values, "features": tuple(values["features"])})


def _can_serve(spark: SparkSession, record: str) -> bool:
    """Whether a champion's model was saved here, with the settings to calibrate it."""
    values = json.loads(record)
    return bool(values.get("settings")) and kept(spark, f"models/{values['model_hash']}") is not None


def champion_round(
    spark: SparkSession, rows: DataFrame, settings: training.TreeSettings, encoder, log: str, serving: str = "serving"
) -> dict:
    """Trains a challenger, keeps the more precise model as champion and calibrates the one it kept.

    ``rows`` are feature rows with their ``split``; ``log`` is the run log that names the
    champion. A champion is loaded and calibrated with its own features and settings, as its
    record states them. A champion whose model was never saved here cannot serve and counts as
    none. If another run records its decision first, the challenger meets that run's champion.
    The calibrated model is saved under the name ``serving``.
    """
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test").withColumn("y", F.col("readmitted_dummy"))
    model = training.train_trees(train, settings, encoder)
    own_hash = training.model_fingerprint(model)
    counts = metrics.confusion_counts(training.positive_probability(model.transform(test)), "y", "probability")
    challenger = registry.challenger_metrics(counts, CHAMPION_NAME, own_hash, _settings_text(settings))
    keep(spark, f"models/{own_hash}", lambda path: save_model(model, path))
    recorded = False
    while not recorded:
        runs = read_or_none(spark, log)
        latest = registry.latest_run(runs)
        if runs is None:
            runs = spark.createDataFrame([], registry.RUN_SCHEMA)
        champions = registry.champion_current(runs, with_record=True).filter(F.col("model_name") == CHAMPION_NAME).collect()
        able = [row for row in champions if row["has_champion"] and _can_serve(spark, row["record"])]
        current = spark.createDataFrame(able, "model_name string, run_id bigint, has_champion boolean, model_hash string, precision double, recall double, record string")
        chosen = registry.champion_select(challenger, current)
        decided = spark.createDataFrame(chosen.collect(), chosen.schema)
        recorded = registry.append_run(spark, log, registry.decision_record(decided), after=latest)
    decision = decided.first()
    record = {"settings": _settings_text(settings)} if decision["promoted"] else json.loads(decision["champion_record"])
    served = record.get("model_hash", own_hash)
    saved = kept(spark, f"models/{served}")
    name = f"calibrated/{served}"

    def calibrate(path: str) -> None:
        calibration.fit_calibrated_trees(train, _settings_from(record["settings"]), encoder).save(path)

    calibrated = CalibratedTrees.load(spark, kept(spark, name) or keep(spark, name, calibrate))
    keep(spark, serving, calibrated.save)
    champion = PipelineModel.load(saved)
    before = metrics.brier_score(training.positive_probability(champion.transform(test)), "y", "probability")
    after = calibrated.transform(test, "s")
    return {
        "model_hash": own_hash,
        "served": served,
        "precision": decision["challenger_precision"],
        "recall": decision["recall"],
        "champion_precision": decision["champion_precision"],
        "promoted": decision["promoted"],
        "brier_score": before.first()["brier_score"],
        "calibrated_rows": after,
    }


# Registered jobs.

def encode_categories(spark, tables_dir):
    """The saved category codes that training and scoring use."""
    return training.encoding_table(category_encoder(spark, tables_dir), spark=spark)


def holdout_split(spark, tables_dir):
    rows = alive(table(spark, tables_dir, "encounters").select("encounter_id", "discharge_disposition_id"))
    return training.holdout_split(rows.select("encounter_id").distinct())


def gbt_train(spark, tables_dir):
    """(feature, importance) of the boosted trees trained on the training side."""
    model = trained_champion(spark, tables_dir)
    return spark.createDataFrame(training.feature_importances(model), "feature string, importance double")


def boosting_rounds(spark, tables_dir, settings: training.TreeSettings = JOB_SETTINGS):
    """Trains until a held-out fifth of the training side no longer gains; one row per round.

    Saves the model with the best number of trees and records it in the run log, under a name
    of its own. The record's settings tell the number of trees.
    """
    train = split_features(spark, tables_dir).filter(F.col("split") == "train")
    held_out = uniform_hash("encounter_id", "validation") < F.lit(0.2)
    validation = train.filter(held_out)
    model, rounds = boosting.boosted(train.filter(~held_out), validation, settings)
    chosen = training.tree_model(model).getNumTrees
    model_hash = training.model_fingerprint(model)
    keep(spark, f"models/{model_hash}", lambda path: save_model(model, path))
    scored = training.positive_probability(model.transform(validation)).withColumn("y", F.col("readmitted_dummy"))
    result = registry.challenger_metrics(
        metrics.confusion_counts(scored, "y", "probability"), ROUNDS_NAME, model_hash, _settings_text(replace(settings, max_iter=chosen))
    )
    nobody = registry.champion_current(spark.createDataFrame([], registry.RUN_SCHEMA), with_record=True)
    registry.append_run(spark, run_log(spark, tables_dir), registry.decision_record(registry.champion_select(result, nobody)))
    return spark.createDataFrame(
        [(r.round, r.training_auc, r.validation_auc, r.round == chosen) for r in rounds],
        "round int, training_auc double, validation_auc double, chosen boolean",
    )


def predict(spark, tables_dir):
    model = trained_champion(spark, tables_dir)
    return training.predict(model, split_features(spark, tables_dir))


def calibrated_cv(spark, tables_dir):
    """(encounter_id, split, probability, calibrated_probability) for every feature row."""
    rows = split_features(spark, tables_dir)
    raw = training.positive_probability(trained_champion(spark, tables_dir).transform(rows))
    calibrated = trained_calibrated(spark, tables_dir).transform(
        raw.select("encounter_id", "split", F.col("probability").alias("raw_probability"), *pipelines.MODEL_FEATURES),
        "calibrated_probability",
    )
    return calibrated.select("encounter_id", "split", F.col("raw_probability").alias("probability"), "calibrated_probability")


def _stage_metrics(scored: DataFrame, stage: str, score: str) -> DataFrame:
    """One row of a stage's metrics: Brier score, debiased calibration error, counts, precision, recall."""
    pred = F.col(score) > F.lit(0.5)
    pos = F.col("y") == F.lit(1)
    gap = F.col(score) - F.col("y")
    summary = scored.agg(
        F.avg(gap * gap).alias("brier_score"),
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(pos & pred).alias("tp"),
    ).first()
    ce = metrics.debiased_calibration_error(scored, "y", score).first()["calibration_error"]
    tn, fp, fn, tp = (int(summary[k]) for k in ("tn", "fp", "fn", "tp"))
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    return scored.sparkSession.createDataFrame(
        [(stage, summary["brier_score"], ce, tn, fp, fn, tp, precision, recall)],
        "stage string, brier_score double, calibration_error double, tn bigint, fp bigint, fn bigint, tp bigint, "
        "precision double, recall double",
    )


def calibration_report(spark, tables_dir):
    """Metrics of the hash-scored set before and after its isotonic map."""
    scored = metrics.scored_set(table(spark, tables_dir, "encounters"))
    model = calibration.fit_isotonic(scored)
    mapped = calibration.apply_isotonic(model, scored, "p", "s")
    raw = _stage_metrics(scored.withColumn("s", F.col("p")), "raw", "s")
    return raw.unionByName(_stage_metrics(mapped, "calibrated", "s"))


def calibration_run(spark, tables_dir):
    """Calibrates the champion's trees and reports test-side metrics before and after.

    The calibrated model is saved where scoring loads it.
    """
    rows = split_features(spark, tables_dir)
    test = rows.filter(F.col("split") == "test").withColumn("y", F.col("readmitted_dummy"))
    raw = training.positive_probability(trained_champion(spark, tables_dir).transform(test))
    calibrated = trained_calibrated(spark, tables_dir)
    keep(spark, "serving", calibrated.save)
    after = calibrated.transform(test, "s")
    return _stage_metrics(raw.withColumn("s", F.col("probability")), "before", "s").unionByName(
        _stage_metrics(after, "after", "s")
    )


def champion_current(spark, tables_dir):
    return registry.champion_current(table(spark, tables_dir, "model_runs"))


def champion_history(spark, tables_dir):
    return registry.champion_history(table(spark, tables_dir, "model_runs"))


def champion_contest(spark, tables_dir):
    """All runs of the log seek promotion at once, each against the champion it really meets."""
    challengers = registry.readable_challengers(table(spark, tables_dir, "model_runs"))
    return registry.champion_contest(challengers, output_path(spark, "contest"))


def _scorer_model() -> PipelineModel:
    """The hash scorer as a pipeline, so a promoted challenger has a model to store."""
    from pyspark.ml.feature import SQLTransformer

    statement = (
        "SELECT *, (floor(1000.0 * (0.6 * (conv(substring(md5(concat('p:', CAST(encounter_id AS STRING))), 1, 8), 16, 10)"
        " / 4294967296.0) + 0.4 * y)) + 0.5) / 1000.0 AS p FROM __THIS__"
    )
    return PipelineModel(stages=[SQLTransformer(statement=statement)])


def champion_select(spark, tables_dir):
    """Challenger: the hash scorer on all encounters; saves it if promoted, then appends the record."""
    scored = metrics.scored_set(table(spark, tables_dir, "encounters"))
    model = _scorer_model()
    model_hash = hashlib.md5(model.stages[0].getStatement().encode("utf-8")).hexdigest()
    challenger = registry.challenger_metrics(metrics.confusion_counts(scored), CHAMPION_NAME, model_hash)
    log = run_log(spark, tables_dir, "scorer_log")
    runs = table(spark, tables_dir, "model_runs")
    current = registry.champion_current(runs, with_record=True).filter(F.col("model_name") == CHAMPION_NAME)
    decision = registry.champion_select(challenger, current)
    decided = spark.createDataFrame(decision.collect(), decision.schema)
    if decided.first()["promoted"]:
        keep(spark, f"models/{model_hash}", lambda path: save_model(model, path))
    registry.append_run(spark, log, registry.decision_record(decided))
    return decided.select("model_name", "champion_precision", "challenger_precision", "promoted")


def model_roundtrip(spark, tables_dir):
    """Saves champion and calibrated model, loads both back and scores the test side with each.

    (encounter_id, probability, calibrated_probability, same_probability,
    same_calibrated): the flags tell whether the loaded models reproduce the scores.
    """
    rows = split_features(spark, tables_dir).filter(F.col("split") == "test")
    champion = trained_champion(spark, tables_dir)
    calibrated = trained_calibrated(spark, tables_dir)
    champion_path = output_path(spark, "roundtrip", "champion")
    calibrated_path = output_path(spark, "roundtrip", "calibrated")
    save_model(champion, champion_path)
    calibrated.save(calibrated_path)
    loaded_champion = PipelineModel.load(champion_path)
    loaded_calibrated = CalibratedTrees.load(spark, calibrated_path)
    before = training.positive_probability(champion.transform(rows)).select("encounter_id", F.col("probability").alias("_p0"))
    after = training.positive_probability(loaded_champion.transform(rows)).select("encounter_id", "probability")
    cal_before = calibrated.transform(rows, "_c0").select("encounter_id", "_c0")
    cal_after = loaded_calibrated.transform(rows, "calibrated_probability").select("encounter_id", "calibrated_probability")
    joined = after.join(before, "encounter_id").join(cal_after, "encounter_id").join(cal_before, "encounter_id")
    return joined.select(
        "encounter_id",
        "probability",
        "calibrated_probability",
        (F.col("probability") == F.col("_p0")).alias("same_probability"),
        (F.col("calibrated_probability") == F.col("_c0")).alias("same_calibrated"),
    )


def scoring_model(spark: SparkSession, tables_dir: str) -> CalibratedTrees:
    """The saved calibrated champion; calibrated from these tables first when none is saved."""
    path = kept(spark, "serving")
    return CalibratedTrees.load(spark, path or keep(spark, "serving", trained_calibrated(spark, tables_dir).save))


def scored_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(accepted requests, their scores), both stored; rejects go to their table."""
    model = scoring_model(spark, tables_dir)
    accepted, _ = pipelines.prepare_requests(
        table(spark, tables_dir, "score_requests"),
        output_path(spark, "requests", "accepted"),
        output_path(spark, "quarantine", "requests"),
    )
    path = write_table(scoring.score_requests(accepted, model), output_path(spark, "scores", "batch"))
    return accepted, spark.read.parquet(path)


def batch_score(spark, tables_dir):
    """Scores accepted requests with the saved calibrated model."""
    return scored_requests(spark, tables_dir)[1]


def late_requests(spark, tables_dir):
    """Requests that arrived long after they were sent, per hour of arrival, with their scores."""
    _, scores = scored_requests(spark, tables_dir)
    return service.late_requests(table(spark, tables_dir, "score_requests"), scores)


def served_calibration(spark, tables_dir):
    """Scores against the outcomes reported later, per day; also stores the comparison per tenth of probability."""
    accepted, scores = scored_requests(spark, tables_dir)
    answered = service.known_outcomes(accepted, scores, table(spark, tables_dir, "request_outcomes"))
    write_table(metrics.reliability_curve(answered.filter(F.col("y").isNotNull())), output_path(spark, "reports", "served_calibration"))
    return service.served_calibration(answered)


def request_skew(spark, tables_dir):
    """How far accepted requests differ from the rows that the model was trained on."""
    accepted, _ = pipelines.prepare_requests(
        table(spark, tables_dir, "score_requests"),
        output_path(spark, "requests", "accepted"),
        output_path(spark, "quarantine", "requests"),
    )
    wanted = ("encounter_id", *service.MONITORED_COLUMNS, *service.CODE_COLUMNS)
    return service.request_skew(alive(table(spark, tables_dir, "encounters").select(*wanted).distinct()), accepted)


def champion_handover(spark, tables_dir, settings: training.TreeSettings = JOB_SETTINGS):
    """Two training runs on a fresh run log, small model then full model: which one serves, and how well?"""
    rows, encoder = split_features(spark, tables_dir), category_encoder(spark, tables_dir)
    log = output_path(spark, "run_log")
    out, run_of = [], {}
    for run_no, features in enumerate((REDUCED_FEATURES, training.VECTOR_COLUMNS), start=1):
        chosen = training.TreeSettings(**{**asdict(settings), "features": tuple(features)})
        got = champion_round(spark, rows, chosen, encoder, log, serving="handover")
        run_of.setdefault(got["model_hash"], run_no)
        calibrated = metrics.brier_score(got["calibrated_rows"], "y", "s").first()["brier_score"]
        out.append(
            (run_no, len(features), got["precision"], got["recall"], got["champion_precision"], got["promoted"],
             run_of[got["served"]], got["brier_score"], calibrated)
        )
    return spark.createDataFrame(
        out,
        "run_no int, feature_count int, precision double, recall double, champion_precision double, promoted boolean, "
        "champion_run int, brier_score double, brier_calibrated double",
    )


def leakage_check(spark, tables_dir, settings: training.TreeSettings = JOB_SETTINGS):
    """The same trees judged on a split by row and on a split by patient.

    Patients with stays on both sides of a split flatter the model. ``leaked_rows`` counts the
    test rows whose patient also occurs in training.
    """
    rows, encoder = split_features(spark, tables_dir), category_encoder(spark, tables_dir)
    # A row without a patient number is a patient of its own.
    patient = F.coalesce(F.concat(F.lit("p"), "patient_nbr"), F.concat(F.lit("e"), "encounter_id"))
    side = F.when(uniform_hash(patient, "patients") < F.lit(0.33), F.lit("test")).otherwise(F.lit("train"))
    out = []
    for split_by, split in (("row", rows), ("patient", rows.withColumn("split", side))):
        test = split.filter(F.col("split") == "test").withColumn("y", F.col("readmitted_dummy"))
        model = training.train_trees(split.filter(F.col("split") == "train"), settings, encoder)
        scored = training.positive_probability(model.transform(test))
        judged = metrics.precision_recall(scored, "y", "probability").first()
        brier = metrics.brier_score(scored, "y", "probability").first()
        per_patient = split.filter(F.col("patient_nbr").isNotNull()).groupBy("patient_nbr").agg(
            F.count_if(F.col("split") == "test").alias("_test"), F.count_if(F.col("split") == "train").alias("_train")
        )
        leaked = per_patient.filter(F.col("_train") > 0).agg(F.coalesce(F.sum("_test"), F.lit(0))).first()[0]
        out.append((split_by, brier["n"], leaked, judged["precision"], judged["recall"], brier["brier_score"]))
    return spark.createDataFrame(
        out, "split_by string, test_rows bigint, leaked_rows bigint, precision double, recall double, brier_score double"
    )


def training_run(spark, tables_dir, settings: training.TreeSettings = JOB_SETTINGS):
    """Validate, gate on drift, build features, train, select the champion, calibrate and save.

    Returns one row per step with what it produced.
    """
    encounters = table(spark, tables_dir, "encounters")
    gate = pipelines.validation_gate(
        encounters, table(spark, tables_dir, "drift_baseline"), output_path(spark, "reports", "value_checks")
    )
    features = pipelines.feature_build(encounters, output_path(spark, "feature_build"))
    got = champion_round(
        spark, training.holdout_split(features), settings, category_encoder(spark, tables_dir), run_log(spark, tables_dir)
    )
    report = _stage_metrics(got["calibrated_rows"], "calibrated", "s").first()
    drifted = [r["column_name"] for r in gate.collect() if r["drifted"]]
    steps = [
        ("validation_gate", f"{gate.count()} monitored columns, drifted: {drifted or 'none'}"),
        ("feature_build", f"{features.count()} feature rows"),
        ("gbt_train", f"model {got['model_hash']}"),
        ("champion_select", "challenger promoted" if got["promoted"] else "champion kept"),
        ("calibration", f"model {got['served']}, brier {report['brier_score']:.6f}, calibration error "
                        f"{report['calibration_error']:.6f}, precision {report['precision']:.6f}, recall {report['recall']:.6f}"),
    ]
    return spark.createDataFrame(steps, "step string, outcome string")


def feature_attribution(spark, tables_dir):
    """Per-row TreeSHAP attributions of the champion's margin, stored; returns mean |attribution| per feature."""
    from staylens.operators import explain

    model = trained_champion(spark, tables_dir)
    rows = split_features(spark, tables_dir)
    attributed = explain.explain_pipeline(spark, model, rows, training.VECTOR_COLUMNS)
    path = output_path(spark, "attributions")
    write_table(attributed, path)
    return explain.mean_abs_attribution(spark.read.parquet(path), training.VECTOR_COLUMNS)
