"""Readmission rates: overall, per group, swept over many columns, and with bootstrap intervals.

Rates count distinct encounters. Sweeps cast the swept columns to text and
unpivot them, so one partially aggregated ``groupBy`` covers every column in a
single scan and shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import MEDICINE_COLUMNS, binary_label, code_prefix, medicine_count, weight_midpoint
from staylens.operators.codes import category_label
from staylens.operators.common import alive, distinct_encounters, labelled, rate_aggregates
from staylens.operators.history import prior_count
from staylens.session import ship_package

# The patient number given to unidentified patients.
PLACEHOLDER_PATIENT = 99999999

# Columns described by the outcome-rate sweep.
SWEEP_COLUMNS = (
    "race",
    "gender",
    "age",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "time_in_hospital",
    "number_inpatient",
    "number_emergency",
    "number_outpatient",
    "number_diagnoses",
    "max_glu_serum",
    "a1cresult",
    "change",
    "diabetesmed",
)


def _stays(encounters: DataFrame, *columns: str) -> DataFrame:
    wanted = ["encounter_id", "patient_nbr", "readmitted", *[c for c in columns if c not in ("encounter_id", "patient_nbr", "readmitted")]]
    return labelled(distinct_encounters(encounters.select(*wanted)))


def outcome_rate(encounters: DataFrame) -> DataFrame:
    """One row: encounters with a known patient, positives and their ratio."""
    return _stays(encounters).agg(*rate_aggregates())


def outcome_rate_grouped(encounters: DataFrame, keys=("race", "gender")) -> DataFrame:
    """The rate per combination of the keys; rows with a NULL key are left out."""
    rows = _stays(encounters, *keys)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(*rate_aggregates())


def rate_sweep(rows: DataFrame, columns, name: str = "column_name", value: str = "value") -> DataFrame:
    """The rate per (column, non-NULL value) of every column, values as text, in one aggregation."""
    as_text = rows.select("patient_nbr", "y", *[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot(["patient_nbr", "y"], list(columns), name, value)
    return long.filter(F.col(value).isNotNull()).groupBy(name, value).agg(*rate_aggregates())


def outcome_rate_sweep(encounters: DataFrame, columns=SWEEP_COLUMNS) -> DataFrame:
    """The rate per value of each descriptive column, as one long table."""
    return rate_sweep(_stays(encounters, *columns), columns)


def medication_rate_sweep(encounters: DataFrame, medicines=MEDICINE_COLUMNS) -> DataFrame:
    """The rate per status of each medicine, among patients discharged alive."""
    rows = alive(_stays(encounters, "discharge_disposition_id", *medicines))
    return rate_sweep(rows, medicines, "medicine", "status")


def rate_by_medicine_count(encounters: DataFrame, medicines=MEDICINE_COLUMNS) -> DataFrame:
    """The rate per number of medicines taken, alive patients with known statuses only."""
    counts = alive(encounters).withColumn("number_of_diabetes_medications", medicine_count(medicines))
    counted = _stays(counts, "number_of_diabetes_medications")
    return (
        counted.filter(F.col("number_of_diabetes_medications").isNotNull())
        .groupBy("number_of_diabetes_medications")
        .agg(*rate_aggregates())
    )


def rate_by_prior_count(encounters: DataFrame) -> DataFrame:
    """The rate per number of the patient's earlier stays."""
    ranked = prior_count(encounters, carry=("readmitted",))
    rows = ranked.withColumn("y", binary_label("readmitted"))
    return (
        rows.filter(F.col("prior_readmissions").isNotNull())
        .groupBy("prior_readmissions")
        .agg(*rate_aggregates())
    )


def rate_by_weight_band(encounters: DataFrame) -> DataFrame:
    """The rate per gender and weight-band midpoint, over encounters with a recorded weight."""
    rows = _stays(encounters, "gender", "weight").filter(~F.col("weight").eqNullSafe(F.lit("?")))
    banded = rows.withColumn("weight_parsed", weight_midpoint("weight"))
    return (
        banded.filter(F.col("gender").isNotNull() & F.col("weight_parsed").isNotNull())
        .groupBy("gender", "weight_parsed")
        .agg(*rate_aggregates())
    )


def rate_by_diagnosis_category(encounters: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The rate per category of the primary code, labelled after aggregation."""
    rows = _stays(encounters, "diag_1").filter(F.col("diag_1").isNotNull())
    rates = rows.groupBy(code_prefix("diag_1").alias("first_three")).agg(*rate_aggregates())
    labelled_rates = rates.join(category_label(dictionary), "first_three", "left")
    return labelled_rates.select(
        "first_three", "representative_term_first", "encounters", "positives", "readmitted_rate"
    )


def rate_by_admission_type(encounters: DataFrame, id_mappings: DataFrame) -> DataFrame:
    """The rate per admission type, with the type's description from the id mappings."""
    rows = _stays(encounters, "admission_type_id").filter(F.col("admission_type_id").isNotNull())
    rates = rows.groupBy("admission_type_id").agg(*rate_aggregates())
    names = id_mappings.filter(F.col("code_set") == F.lit("admission_type_id")).select(
        F.col("code_id").alias("admission_type_id"), "description"
    )
    joined = rates.join(names, "admission_type_id", "left")
    return joined.select("admission_type_id", "description", "encounters", "positives", "readmitted_rate")


def _bca_interval(n: int, k: int, seed: int, replicates: int, level: float) -> tuple[float, float]:
    """BCa bootstrap interval of a mean of n binary values with k ones.

    Resampling n such values with replacement gives k* ~ Binomial(n, k/n), so the
    replicates are drawn from that distribution directly; the acceleration of a
    mean is sum(d^3) / (6 * sum(d^2)^1.5) with d = y - mean.
    """
    rate = k / n
    if k == 0 or k == n:
        return rate, rate
    rng = np.random.default_rng(seed)
    stats = rng.binomial(n, rate, size=replicates) / n
    below = (np.count_nonzero(stats < rate) + 0.5 * np.count_nonzero(stats == rate)) / replicates
    normal = NormalDist()
    z0 = normal.inv_cdf(min(max(below, 1.0 / replicates), 1.0 - 1.0 / replicates))
    accel = (1.0 - 2.0 * rate) / (6.0 * math.sqrt(n * rate * (1.0 - rate)))
    bounds = []
    for alpha in ((1.0 - level) / 2.0, (1.0 + level) / 2.0):
        z = normal.inv_cdf(alpha)
        adjusted = normal.cdf(z0 + (z0 + z) / (1.0 - accel * (z0 + z)))
        bounds.append(float(np.quantile(stats, adjusted)))
    lower, upper = bounds
    return min(lower, rate), max(upper, rate)


def bootstrap_ci(
    encounters: DataFrame,
    group: str = "race",
    replicates: int = 20000,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """The rate per group with a BCa bootstrap interval.

    Spark reduces each group to its sufficient statistics (rows and positives);
    the bootstrap of a mean of 0/1 values depends only on them, so each group's
    replicates are drawn in one small pandas task, whatever the group's size.
    """
    ship_package(encounters.sparkSession)
    rows = _stays(encounters, group).filter(F.col(group).isNotNull())
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.sum("y").cast("bigint").alias("k")
    )

    def interval(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in pdf.itertuples(index=False):
            key = getattr(row, group)
            group_seed = seed + sum(key.encode("utf-8")) * 7919 + len(key)
            lower, upper = _bca_interval(int(row.n), int(row.k), group_seed, replicates, level)
            out.append((key, int(row.n), row.k / row.n, lower, upper))
        return pd.DataFrame(out, columns=[group, "n", "rate", "lower", "upper"])

    schema = f"{group} string, n bigint, rate double, lower double, upper double"
    return stats.groupBy(group).applyInPandas(interval, schema)


def replicate_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """How often each key is drawn in each bootstrap replicate: Poisson with mean 1, from a hash alone."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed += np.uint64(seed) * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    at_most = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    return np.searchsorted(at_most, uniform, side="right")


def rate_gap_ci(encounters: DataFrame, group: str = "race", replicates: int = 1000, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Differences in rate between every two groups, with bootstrap intervals that resample whole patients.

    A patient's stays are alike, so treating them as independent would make the intervals too
    narrow. Every patient gets a weight per replicate from a hash of its number. One scan
    adds up the weighted stays, and only sums per group and replicate are shuffled. The interval
    is normal with the replicates' deviation. Stays without a patient number, and those of the
    placeholder for unidentified patients, are patients of their own.
    """
    ship_package(encounters.sparkSession)
    known = F.col("patient_nbr").isNotNull() & (F.col("patient_nbr") != F.lit(PLACEHOLDER_PATIENT))
    patient = F.when(known, F.xxhash64(F.lit("patient"), "patient_nbr")).otherwise(F.xxhash64(F.lit("stay"), "encounter_id"))
    stays = _stays(encounters, group).filter(F.col(group).isNotNull()).select(F.col(group).alias("value"), patient.alias("patient"), "y")

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per value: stays and positives as they are, then as drawn in each replicate.
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for begin in range(0, batch.num_rows, 2_000):
                part = batch.slice(begin, 2_000)
                value, y = part["value"].dictionary_encode(), np.asarray(part["y"], np.float64)
                drawn = replicate_weights(np.asarray(part["patient"]), replicates, seed)
                drawn = np.column_stack([np.ones(len(y)), drawn])
                for i, name in enumerate(value.dictionary.to_pylist()):
                    member = np.asarray(value.indices) == i
                    totals[name] = totals.get(name, 0) + np.stack([member @ drawn, (member * y) @ drawn])
        columns = [list(totals), *([sums[i].tolist() for sums in totals.values()] for i in (0, 1))]
        types = (pa.string(), pa.list_(pa.float64()), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["value", "n", "k"])

    listed = stays.mapInArrow(resample, "value string, n array<double>, k array<double>").select(
        "value", F.posexplode(F.arrays_zip("n", "k")).alias("replicate", "sums")
    )
    drawn = listed.groupBy("value", "replicate").agg(F.try_divide(F.sum("sums.k"), F.sum("sums.n")).alias("rate"))
    a, b = (drawn.select("replicate", F.col("value").alias(f"{group}_{side}"), F.col("rate").alias(f"rate_{side}")) for side in "ab")
    pairs = a.join(b, "replicate").filter(F.col(f"{group}_a") < F.col(f"{group}_b"))
    gap, exact = F.col("rate_a") - F.col("rate_b"), F.col("replicate") == 0
    gaps = pairs.groupBy(f"{group}_a", f"{group}_b").agg(
        F.max(F.when(exact, gap)).alias("gap"), F.coalesce(F.stddev(F.when(~exact, gap)), F.lit(0.0)).alias("_deviation")
    )
    reach = F.lit(NormalDist().inv_cdf((1 + level) / 2)) * F.col("_deviation")
    bounded = gaps.withColumns({"lower": F.col("gap") - reach, "upper": F.col("gap") + reach}).drop("_deviation")
    return bounded.withColumn("separated", (F.col("lower") > 0) | (F.col("upper") < 0))


def _rate_sql(group_cols: str, source: str, where: str = "true") -> str:
    return f"""
SELECT {group_cols}, CAST(count(patient_nbr) AS BIGINT) AS encounters, CAST(sum(y) AS BIGINT) AS positives,
  CASE WHEN count(patient_nbr) = 0 THEN NULL ELSE CAST(sum(y) AS DOUBLE) / count(patient_nbr) END AS readmitted_rate
FROM {source} WHERE {where} GROUP BY {group_cols}
"""


_LABELLED = """(SELECT *, CASE WHEN readmitted IS NOT DISTINCT FROM 'NO' THEN 0 ELSE 1 END AS y
  FROM (SELECT DISTINCT ON (encounter_id) * FROM encounters))"""

_ALIVE = _LABELLED[:-1] + " WHERE NOT coalesce(discharge_disposition_id IN (11, 19, 20, 21), false))"

OUTCOME_RATE_SQL = f"""
SELECT CAST(count(patient_nbr) AS BIGINT) AS encounters, CAST(sum(y) AS BIGINT) AS positives,
  CASE WHEN count(patient_nbr) = 0 THEN NULL ELSE CAST(sum(y) AS DOUBLE) / count(patient_nbr) END AS readmitted_rate
FROM {_LABELLED}
"""

OUTCOME_RATE_GROUPED_SQL = _rate_sql("race, gender", _LABELLED, "race IS NOT NULL AND gender IS NOT NULL")


def _sweep_sql(columns, name: str, value: str, source: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS {name}, CAST({c} AS VARCHAR) AS {value}, patient_nbr, y FROM {source}" for c in columns
    )
    return _rate_sql(f"{name}, {value}", f"({parts})", f"{value} IS NOT NULL")


OUTCOME_RATE_SWEEP_SQL = _sweep_sql(SWEEP_COLUMNS, "column_name", "value", _LABELLED)
MEDICATION_RATE_SWEEP_SQL = _sweep_sql(MEDICINE_COLUMNS, "medicine", "status", _ALIVE)

_COUNT_SQL = " + ".join(
    f"CASE WHEN {m} = 'No' THEN 0 WHEN {m} IN ('Down', 'Up', 'Steady') THEN 1 END" for m in MEDICINE_COLUMNS
)
RATE_BY_MEDICINE_COUNT_SQL = _rate_sql(
    "number_of_diabetes_medications",
    f"(SELECT *, CAST({_COUNT_SQL} AS BIGINT) AS number_of_diabetes_medications FROM {_ALIVE})",
    "number_of_diabetes_medications IS NOT NULL",
)

RATE_BY_PRIOR_COUNT_SQL = _rate_sql(
    "prior_readmissions",
    f"""(SELECT *, CAST(CASE WHEN patient_nbr IS NULL THEN NULL
          ELSE row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) - 1 END AS BIGINT) AS prior_readmissions
        FROM {_LABELLED})""",
    "prior_readmissions IS NOT NULL",
)

_WEIGHT_SQL = """CASE WHEN regexp_full_match(weight, '>[0-9]+') THEN CAST(substring(weight, 2) AS DOUBLE)
       WHEN regexp_full_match(weight, '[\\[(][0-9]+-[0-9]+[)\\]]') THEN
         (CAST(regexp_extract(weight, '([0-9]+)-([0-9]+)', 1) AS DOUBLE)
          + CAST(regexp_extract(weight, '([0-9]+)-([0-9]+)', 2) AS DOUBLE)) / 2.0
       ELSE NULL END"""

RATE_BY_WEIGHT_BAND_SQL = _rate_sql(
    "gender, weight_parsed",
    f"(SELECT *, {_WEIGHT_SQL} AS weight_parsed FROM {_LABELLED} WHERE weight IS DISTINCT FROM '?')",
    "gender IS NOT NULL AND weight_parsed IS NOT NULL",
)

RATE_BY_DIAGNOSIS_CATEGORY_SQL = f"""
WITH r AS ({_rate_sql("first_three", f"(SELECT *, substring(diag_1, 1, 3) AS first_three FROM {_LABELLED})", "diag_1 IS NOT NULL")}),
labels AS (
  SELECT substring(icd_code, 1, 3) AS first_three,
    arg_min(long_desc, (icd_code, long_desc)) FILTER (WHERE long_desc IS NOT NULL) AS representative_term_first
  FROM icd9_codes GROUP BY 1)
SELECT r.first_three, labels.representative_term_first, r.encounters, r.positives, r.readmitted_rate
FROM r LEFT JOIN labels USING (first_three)
"""

RATE_BY_ADMISSION_TYPE_SQL = f"""
WITH r AS ({_rate_sql("admission_type_id", _LABELLED, "admission_type_id IS NOT NULL")})
SELECT r.admission_type_id, m.description, r.encounters, r.positives, r.readmitted_rate
FROM r LEFT JOIN (SELECT code_id, description FROM id_mappings WHERE code_set = 'admission_type_id') m
  ON m.code_id = r.admission_type_id
"""


def rate_by_specialty(encounters: DataFrame) -> DataFrame:
    """The rate per admitting specialty, each value as stored."""
    rows = _stays(encounters, "medical_specialty").filter(F.col("medical_specialty").isNotNull())
    return rows.groupBy("medical_specialty").agg(*rate_aggregates())


RATE_BY_SPECIALTY_SQL = _rate_sql("medical_specialty", _LABELLED, "medical_specialty IS NOT NULL")
