"""Boosted-tree training on the feature table: encoding, holdout split, fitting and scoring.

The model is a Spark ML ``PipelineModel``: a ``StringIndexer`` learned on the
training rows (alphabetical codes, one extra bucket for NULL and unseen values),
a ``SQLTransformer`` that fills missing numbers, a ``VectorAssembler`` and a
``GBTClassifier``. Race, gender and age are split as categories. The three
diagnosis codes have thousands of values, too many for that: each code is replaced
by its readmission rate, so codes with like outcomes are split together, whatever
they are called. A training row gets the rate of the other folds, never its own
outcome. The same fitted pipeline scores batch and streaming frames.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions import uniform_hash

CATEGORY_COLUMNS = ("race", "gender", "age", "diag_1", "diag_2", "diag_3")
NOMINAL_COLUMNS = ("race", "gender", "age")
CODE_COLUMNS = ("diag_1", "diag_2", "diag_3")
NUMBER_COLUMNS = (
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
    "number_of_diabetes_medications",
    "prior_readmissions",
)

# The assembled vector, position by position; attributions are reported by these names.
VECTOR_COLUMNS = (*NOMINAL_COLUMNS, *CODE_COLUMNS, *NUMBER_COLUMNS)

# Stands for a missing count in the assembled vector.
MISSING_NUMBER = -1.0

LABEL = "readmitted_dummy"

FOLDS = 5

# Rows of average outcome added to every code, so that rare codes stay near the average.
SMOOTHING_ROWS = 20.0

# Even dealing counts within so many parts of the key space.
DEALING_PARTS = 4096

# Boosting passes over its rows a hundred times and more. Tasks of fewer rows cost more to start than to run.
LEAST_TASK_ROWS = 50_000

# And no task holds more rows than this, however small the table is on disk.
MOST_TASK_ROWS = 250_000


@dataclass(frozen=True)
class TreeSettings:
    """Features and settings of the boosted trees; the defaults follow common boosting defaults at fewer rounds."""

    max_iter: int = 20
    max_depth: int = 6
    step_size: float = 0.3
    subsampling_rate: float = 1.0
    seed: int = 42
    features: tuple[str, ...] = VECTOR_COLUMNS


def holdout_split(rows: DataFrame, key: str = "encounter_id", test_share: float = 0.33, salt: str = "holdout") -> DataFrame:
    """Adds ``split`` ('train' or 'test') from a salted hash of the key.

    The side depends on the key alone, so reruns and any partitioning agree, and
    the test share converges to ``test_share``.
    """
    side = F.when(uniform_hash(key, salt) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
    return rows.withColumn("split", side)


def fit_encoder(train: DataFrame, columns=CATEGORY_COLUMNS) -> StringIndexerModel:
    """Category codes learned on the training rows: ascending binary order, NULL and unseen last."""
    indexer = StringIndexer(
        inputCols=list(columns),
        outputCols=[f"{c}_idx" for c in columns],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(train)


def encoding_table(encoder: StringIndexerModel, columns=CATEGORY_COLUMNS, spark=None) -> DataFrame:
    """(column_name, value, category_index) of a fitted encoder, with the NULL bucket last."""
    rows = []
    for column, labels in zip(columns, encoder.labelsArray):
        rows.extend((column, value, i) for i, value in enumerate(labels))
        rows.append((column, None, len(labels)))
    session = spark or SparkSession.getActiveSession()
    return session.createDataFrame(rows, "column_name string, value string, category_index bigint")


def vector_columns(features=VECTOR_COLUMNS) -> list[str]:
    """The chosen features in vector order."""
    return [c for c in VECTOR_COLUMNS if c in features]


def label_folds(rows: DataFrame, folds: int = FOLDS, key: str = "encounter_id", label: str = "label", salt: str = "fold") -> DataFrame:
    """Adds ``fold`` (from 0), dealing the rows of each label evenly: sizes per label differ by at most one.

    Rows are counted off within parts of the key space, and each part goes on where the
    ones before it stopped. So no task sorts all rows of a label.
    """
    placed = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit(salt), F.col(key)), F.lit(DEALING_PARTS)))
    earlier = Window.partitionBy("_label").orderBy("_before_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(F.col("_part").alias("_before_part"), F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    before = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy("_part", label).orderBy(key)) - 1
    # At most DEALING_PARTS rows per label.
    joined = placed.withColumn("_place", place).join(
        F.broadcast(before), (F.col("_part") == F.col("_before_part")) & F.col(label).eqNullSafe(F.col("_label"))
    )
    return joined.select(*rows.columns, ((F.col("_place") + F.col("_before")) % folds).cast("int").alias("fold"))


def code_rates(indexed: DataFrame, encoder: StringIndexerModel, codes: list[str], folds: int = FOLDS) -> dict[str, np.ndarray]:
    """Readmission rate by code index for each code column, in ``folds + 1`` rows.

    Row ``f`` leaves fold ``f`` out, the last row takes all folds. Sums per fold and code
    come to the driver; the encoder, which holds the codes themselves, bounds their number.
    """
    widths = {c: len(labels) + 1 for c, labels in zip(encoder.getInputCols(), encoder.labelsArray)}
    sums = {c: np.zeros((2, folds, widths[c])) for c in codes}
    if codes:
        listed = indexed.select("fold", "label", F.posexplode(F.array(*[f"{c}_idx" for c in codes])).alias("at", "code"))
        for row in listed.groupBy("fold", "at", "code").agg(F.count("*").alias("n"), F.sum("label").alias("positives")).collect():
            sums[codes[row["at"]]][:, row["fold"], int(row["code"])] = row["n"], row["positives"]
    rates = {}
    for c, by_fold in sums.items():
        total = by_fold.sum(axis=1, keepdims=True)
        n, positives = np.concatenate([total - by_fold, total], axis=1)
        average = positives.sum(axis=1, keepdims=True) / np.maximum(n.sum(axis=1, keepdims=True), 1)
        rates[c] = (positives + SMOOTHING_ROWS * average) / (n + SMOOTHING_ROWS)
    return rates


def _rate_sql(column: str, rates: np.ndarray, fold: str = "0") -> str:
    """The rate of a row's code. JSON is parsed once, where a long array expression would be compiled."""
    values = json.dumps([round(float(rate), 9) for rate in rates.ravel()])
    return f"element_at(from_json('{values}', 'array<double>'), int({fold} * {rates.shape[-1]} + {column}_idx) + 1)"


def _assembly(features, code_expressions: dict[str, str]) -> list:
    """The stages that fill missing numbers, look up code rates and assemble the chosen features."""
    chosen = vector_columns(features)
    derived = [f"{code_expressions[c]} AS {c}_rate" for c in chosen if c in CODE_COLUMNS]
    derived += [f"CAST(coalesce({c}, {MISSING_NUMBER}) AS DOUBLE) AS {c}_num" for c in chosen if c in NUMBER_COLUMNS]
    suffix = dict.fromkeys(NOMINAL_COLUMNS, "idx") | dict.fromkeys(CODE_COLUMNS, "rate") | dict.fromkeys(NUMBER_COLUMNS, "num")
    assembler = VectorAssembler(inputCols=[f"{c}_{suffix[c]}" for c in chosen], outputCol="features")
    return [SQLTransformer(statement=f"SELECT {', '.join(['*', *derived])} FROM __THIS__"), assembler]


def task_count(rows: int, cores: int) -> int:
    """Tasks for one pass over so many rows: at most one per core, unless they would be too large."""
    return max(1, min(cores, rows // LEAST_TASK_ROWS), -(-rows // MOST_TASK_ROWS))


def prepared_training(
    train: DataFrame, encoder: StringIndexerModel, features=VECTOR_COLUMNS, folds: int = FOLDS, key: str = "encounter_id"
) -> tuple[PipelineModel, DataFrame]:
    """The fitted preparation for scoring, and the prepared training rows (features, label, fold).

    ``train`` holds ``label`` and ``fold``. The encoder may know more columns than are chosen.
    The prepared rows are dealt evenly over partitions whose number depends on their count alone,
    not on how well the table is compressed or how many partitions a shuffle before left.
    """
    codes = [c for c in vector_columns(features) if c in CODE_COLUMNS]
    rates = code_rates(encoder.transform(train), encoder, codes, folds)
    scoring = _assembly(features, {c: _rate_sql(c, rates[c][-1]) for c in codes})
    out_of_fold = _assembly(features, {c: _rate_sql(c, rates[c][:-1], "fold") for c in codes})
    prepared = PipelineModel(stages=[encoder, *out_of_fold]).transform(train)
    tasks = task_count(train.count(), train.sparkSession.sparkContext.defaultParallelism)
    dealt = prepared.select("features", "label", "fold", key).repartition(tasks, key)
    return PipelineModel(stages=[encoder, *scoring]), dealt.select("features", "label", "fold")


def category_bins(encoder: StringIndexerModel) -> int:
    """Bins the trees need: at least one per value of the widest category, NULL bucket included."""
    widths = [len(labels) + 1 for column, labels in zip(encoder.getInputCols(), encoder.labelsArray) if column in NOMINAL_COLUMNS]
    return max([32, *widths])


def tree_classifier(settings: TreeSettings, max_bins: int) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        lossType="logistic",
        maxIter=settings.max_iter,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        subsamplingRate=settings.subsampling_rate,
        maxBins=max_bins,
        seed=settings.seed,
    )


def with_label(rows: DataFrame, label: str = LABEL) -> DataFrame:
    return rows.withColumn("label", F.col(label).cast("double"))


def with_fold(rows: DataFrame, folds: int = FOLDS, key: str = "encounter_id") -> DataFrame:
    """Adds ``fold`` from a salted hash of the key: about even, and without a shuffle."""
    return rows.withColumn("fold", F.least(F.floor(uniform_hash(key, "codes") * folds), F.lit(folds - 1)).cast("int"))


def train_trees(
    train: DataFrame, settings: TreeSettings = TreeSettings(), encoder: StringIndexerModel | None = None
) -> PipelineModel:
    """Fits boosted trees on the training rows; returns the whole scoring pipeline.

    Without a given encoder, the category codes are learned from the same rows.
    """
    encoder = encoder or fit_encoder(train)
    prep, prepared = prepared_training(with_fold(with_label(train)), encoder, settings.features)
    # Every new tree reads the rows again.
    prepared = prepared.persist()
    trees = tree_classifier(settings, category_bins(encoder)).fit(prepared)
    prepared.unpersist()
    return PipelineModel(stages=[*prep.stages, trees])


def tree_model(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def positive_probability(df: DataFrame, column: str = "probability", out: str = "probability") -> DataFrame:
    """Replaces a class-probability vector with the probability of class 1."""
    return df.withColumn(out, vector_to_array(F.col(column))[1])


def predict(model: PipelineModel, rows: DataFrame, key: str = "encounter_id") -> DataFrame:
    """(key, probability, prediction): probability of readmission and class 1 above one half."""
    scored = positive_probability(model.transform(rows))
    return scored.select(
        key,
        F.col("probability"),
        F.when(F.col("probability") > F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def model_fingerprint(model: PipelineModel) -> str:
    """A stable hash of the fitted trees and their category codes, used as the model's id."""
    trees = tree_model(model)
    digest = hashlib.md5()
    digest.update(trees.toDebugString.encode("utf-8"))
    digest.update(model.stages[1].getStatement().encode("utf-8"))
    for labels in model.stages[0].labelsArray:
        digest.update("\x1f".join(labels).encode("utf-8"))
    return digest.hexdigest()


def feature_importances(model: PipelineModel, features=VECTOR_COLUMNS) -> list[tuple[str, float]]:
    """(feature, importance) pairs of trees fitted on the given features, in vector order."""
    importances = tree_model(model).featureImportances.toArray()
    return list(zip(vector_columns(features), (float(v) for v in importances)))



_ALIVE_DISTINCT = """(SELECT * FROM (SELECT DISTINCT ON (encounter_id) * FROM encounters)
  WHERE NOT coalesce(discharge_disposition_id IN (11, 19, 20, 21), false))"""


def _hash_sql(salt: str) -> str:
    return f"(CAST(('0x' || substring(md5('{salt}:' || CAST(encounter_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0)"


ENCODING_TABLE_SQL = (
    "WITH e AS " + _ALIVE_DISTINCT + ", d AS (SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM e" for c in CATEGORY_COLUMNS)
    + ") WHERE value IS NOT NULL) "
    "SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS BIGINT) AS category_index FROM d "
    "UNION ALL SELECT column_name, NULL, CAST(count(*) AS BIGINT) FROM d GROUP BY column_name"
)

HOLDOUT_SPLIT_SQL = (
    f"SELECT encounter_id, CASE WHEN {_hash_sql('holdout')} < 0.33 THEN 'test' ELSE 'train' END AS split FROM {_ALIVE_DISTINCT}"
)
