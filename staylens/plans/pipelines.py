"""Composed jobs with side outputs: lookup lists, baselines, quarantine, features and gates.

Each job writes its tables under an output folder passed in by the caller and
returns the written table read back, so later steps start from stored data and
not from a long lineage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import MEDICINE_COLUMNS, binary_label, expired, medicine_count
from staylens.operators import drift, validation
from staylens.operators.codes import top_codes
from staylens.operators.common import alive, distinct_encounters
from staylens.operators.features import distinct_values, feature_select
from staylens.operators.history import prior_count
from staylens.session import output_path
from staylens.sources.tables import write_choice_list, write_table

# The model's 19 inputs, in the order a scoring request lists them.
MODEL_FEATURES = (
    "race",
    "gender",
    "age",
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
    "diag_1",
    "diag_2",
    "diag_3",
    "number_diagnoses",
    "number_of_diabetes_medications",
    "prior_readmissions",
)

CHOICE_COLUMNS = ("race", "age", "gender")


def lookup_lists(encounters: DataFrame, k: int = 100) -> DataFrame:
    """(list_name, value, total_ct): the top codes and the distinct race, age and gender values.

    The three value lists come from one scan: the columns are unpivoted and made
    distinct together.
    """
    codes = top_codes(encounters, k).select(
        F.lit("diag").alias("list_name"), F.col("diag").alias("value"), "total_ct"
    )
    choices = distinct_values(encounters, CHOICE_COLUMNS).select(
        F.col("column_name").alias("list_name"), "value", F.lit(None).cast("bigint").alias("total_ct")
    )
    return codes.unionByName(choices)


def lookup_export(encounters: DataFrame, out_dir: str, k: int = 100) -> DataFrame:
    """Writes the four choice lists as headered CSV folders and returns them as one table."""
    lists = lookup_lists(encounters, k)
    stored = write_table(lists, os.path.join(out_dir, "lookup_lists"))
    spark = encounters.sparkSession
    table = spark.read.parquet(stored)
    write_choice_list(
        table.filter(F.col("list_name") == "diag").select(F.col("value").alias("diag"), "total_ct").orderBy(F.desc("total_ct"), "diag"),
        os.path.join(out_dir, "valid_diag"),
    )
    for c in CHOICE_COLUMNS:
        write_choice_list(
            table.filter(F.col("list_name") == c).select(F.col("value").alias(c)).orderBy(c),
            os.path.join(out_dir, f"valid_{c}"),
        )
    return table


def baseline_save(encounters: DataFrame, path: str) -> DataFrame:
    """Stores the current profile of the monitored columns as the new drift baseline."""
    profile = drift.distribution_profile(encounters).select("column_name", "value", "count", "ratio")
    write_table(profile, path)
    return encounters.sparkSession.read.parquet(path)


def quarantine_invalid_rows(encounters: DataFrame, path: str) -> DataFrame:
    """Writes every rule-breaking row with its failures; returns (encounter_id, failed_rules)."""
    write_table(validation.invalid_rows(encounters), path)
    return encounters.sparkSession.read.parquet(path).select("encounter_id", "failed_rules")


def drift_gate(encounters: DataFrame, baseline: DataFrame) -> DataFrame:
    """(column_name, psi, drifted); raises, naming the columns, when any has drifted."""
    flags = drift.drift_flags(drift.psi_total(drift.psi_detail(baseline, drift.distribution_profile(encounters))))
    # One row per monitored column.
    rows = flags.collect()
    spark = encounters.sparkSession
    result = spark.createDataFrame(rows, flags.schema)
    drift.require_no_drift(result)
    return result


def validation_gate(encounters: DataFrame, baseline: DataFrame, report_path: str) -> DataFrame:
    """Writes the rule-failure report, then gates on drift against the stored baseline.

    Rule failures are reported and do not stop the run; drift does.
    """
    write_table(validation.value_checks(encounters), report_path)
    return drift_gate(encounters, baseline)


def _gate_counts(stays: DataFrame, medicines=MEDICINE_COLUMNS) -> dict:
    dead = expired("discharge_disposition_id")
    row = stays.agg(
        F.count_if(dead & (binary_label("readmitted") == F.lit(1))).alias("expired_positive"),
        F.count_if(~dead & medicine_count(medicines).isNull()).alias("unknown_status_rows"),
    ).first()
    return row.asDict()


def feature_table(encounters: DataFrame, carry=()) -> DataFrame:
    """The model's feature rows, lazily: one per distinct alive encounter.

    The prior count is taken over all stays, both cohorts, before the cohort filter.
    ``carry`` names further columns of the extract to keep beside the features. Only what the
    result needs is read and shuffled, with the medicines already reduced to their number.
    """
    derived = {"number_of_diabetes_medications": medicine_count(), "readmitted_dummy": binary_label("readmitted")}
    columns = [c for c in (*MODEL_FEATURES, *carry, "readmitted_dummy") if c != "prior_readmissions"]
    needed = ["encounter_id", *[derived.get(c, F.col(c)).alias(c) for c in columns]]
    priors = prior_count(encounters).select("encounter_id", "prior_readmissions")
    rows = distinct_encounters(alive(encounters), columns=needed).join(priors, "encounter_id")
    return rows.select("encounter_id", *carry, *MODEL_FEATURES, "readmitted_dummy")


def feature_build(encounters: DataFrame, out_dir: str, features: Callable[[DataFrame], DataFrame] = feature_table) -> DataFrame:
    """Writes the lookup lists, checks the two gates, then writes and returns the feature table.

    The job stops, writing no feature table, when a patient who died is labelled
    readmitted or an alive row holds a medicine status other than No, Down, Up or Steady.
    ``features`` makes the table from the extract.
    """
    lookup_export(encounters, os.path.join(out_dir, "lookups"))
    # Copies of a stay cannot change whether any row breaks a gate, so the gates
    # read the extract as it is, in one scan with no shuffle.
    counts = _gate_counts(encounters)
    if counts["expired_positive"]:
        raise validation.ValidationError(
            f"{counts['expired_positive']} rows of patients who died are labelled readmitted"
        )
    if counts["unknown_status_rows"]:
        raise validation.ValidationError(
            f"{counts['unknown_status_rows']} rows of alive patients hold an unknown medicine status"
        )
    path = os.path.join(out_dir, "features")
    write_table(features(encounters), path)
    return encounters.sparkSession.read.parquet(path)


def feature_build_small(encounters: DataFrame, out_dir: str) -> DataFrame:
    """The seven-feature table of the smaller model, with the same lists and checks as ``feature_build``."""
    return feature_build(encounters, out_dir, feature_select)


_MEDICINE_COUNT_SQL = " + ".join(
    f"CASE WHEN {m} = 'No' THEN 0 WHEN {m} IN ('Down', 'Up', 'Steady') THEN 1 END" for m in MEDICINE_COLUMNS
)

FEATURE_TABLE_SQL = f"""
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
r AS (SELECT encounter_id, CASE WHEN patient_nbr IS NULL THEN NULL
        ELSE row_number() OVER (PARTITION BY patient_nbr ORDER BY encounter_id) - 1 END AS prior_readmissions FROM e)
SELECT e.encounter_id, race, gender, age, admission_type_id, discharge_disposition_id, admission_source_id,
  time_in_hospital, num_lab_procedures, num_procedures, num_medications, number_outpatient, number_emergency,
  number_inpatient, diag_1, diag_2, diag_3, number_diagnoses,
  CAST({_MEDICINE_COUNT_SQL} AS BIGINT) AS number_of_diabetes_medications,
  CAST(r.prior_readmissions AS BIGINT) AS prior_readmissions,
  CAST(CASE WHEN readmitted IS NOT DISTINCT FROM 'NO' THEN 0 ELSE 1 END AS BIGINT) AS readmitted_dummy
FROM e JOIN r USING (encounter_id)
WHERE NOT coalesce(discharge_disposition_id IN (11, 19, 20, 21), false)
"""

LOOKUP_LISTS_SQL = """
WITH e AS (SELECT DISTINCT ON (encounter_id) * FROM encounters),
occ AS (SELECT diag_1 AS diag FROM e UNION ALL SELECT diag_2 FROM e UNION ALL SELECT diag_3 FROM e),
t AS (SELECT diag, CAST(count(*) AS BIGINT) AS total_ct FROM occ WHERE diag IS NOT NULL GROUP BY diag)
SELECT 'diag' AS list_name, diag AS value, total_ct FROM (
  SELECT *, row_number() OVER (ORDER BY total_ct DESC, diag ASC) AS rk FROM t) WHERE rk <= 100
UNION ALL SELECT DISTINCT 'race', race, CAST(NULL AS BIGINT) FROM encounters
UNION ALL SELECT DISTINCT 'age', age, CAST(NULL AS BIGINT) FROM encounters
UNION ALL SELECT DISTINCT 'gender', gender, CAST(NULL AS BIGINT) FROM encounters
"""


def prepare_requests(requests: DataFrame, accepted_path: str, rejected_path: str) -> tuple[DataFrame, DataFrame]:
    """Stores typed accepted requests and rejected ones with their reason; returns both read back.

    Scoring then starts from the stored typed table, so its plan does not carry
    the JSON checks. Bodies are parsed once, for both tables.
    """
    from staylens.operators import scoring

    spark = requests.sparkSession
    checked = write_table(scoring.checked_requests(requests), output_path(spark, "requests", "checked"))
    accepted, rejected = scoring.accepted_and_rejected(spark.read.parquet(checked))
    write_table(rejected, rejected_path)
    write_table(accepted, accepted_path)
    return spark.read.parquet(accepted_path), spark.read.parquet(rejected_path)
