"""Jobs over a folder of tables: each reads what it needs and returns a lazy DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``encounters.parquet``, ``icd9_codes.parquet`` and the other tables, so it runs
over whole tables and its work grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import calibration, codes, drift, features, history, metrics, rates, scoring, validation
from staylens.operators.rates import PLACEHOLDER_PATIENT
from staylens.plans import pipelines
from staylens.session import output_path
from staylens.sources.store import keep
from staylens.sources.tables import dictionary_load, encounter_load, table, write_table



def encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "encounters")


def dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "icd9_codes")


# Codes and the dictionary.

def code_prefix(spark, tables_dir):
    return codes.primary_code_prefixes(encounters(spark, tables_dir))


def tokenize(spark, tables_dir):
    return codes.description_tokens(dictionary(spark, tables_dir))


def dictionary_join(spark, tables_dir):
    return codes.dictionary_join(encounters(spark, tables_dir), dictionary(spark, tables_dir))


def prefix_join(spark, tables_dir):
    return codes.prefix_join(encounters(spark, tables_dir), dictionary(spark, tables_dir))


def dictionary_coverage(spark, tables_dir):
    return codes.dictionary_coverage(encounters(spark, tables_dir), dictionary(spark, tables_dir))


def code_frequency(spark, tables_dir):
    return codes.code_frequency(encounters(spark, tables_dir))


def category_label(spark, tables_dir):
    return codes.category_label(dictionary(spark, tables_dir))


def top_terms(spark, tables_dir):
    return codes.top_terms(dictionary(spark, tables_dir))


def top_codes(spark, tables_dir):
    return codes.top_codes(encounters(spark, tables_dir))


def code_universe(spark, tables_dir):
    return codes.code_universe(encounters(spark, tables_dir))


def normalize_code(spark, tables_dir):
    return codes.normalized_codes(encounters(spark, tables_dir))


# Row features.

def binary_label(spark, tables_dir):
    return features.binary_labels(encounters(spark, tables_dir))


def range_midpoint(spark, tables_dir):
    return features.range_midpoints(encounters(spark, tables_dir))


def presence_flag(spark, tables_dir):
    return features.presence_flags(encounters(spark, tables_dir))


def cohort_split(spark, tables_dir):
    return features.cohorts(encounters(spark, tables_dir))


def status_flags(spark, tables_dir):
    """The 0/1 medicine flags; also stores how many alive encounters hold an unknown status.

    The feature build stops on any such encounter, so the count is kept as a
    report beside the flags.
    """
    rows = encounters(spark, tables_dir)
    write_table(features.unknown_status_count(rows), output_path(spark, "reports", "unknown_statuses"))
    return features.status_flags(rows)


def active_count(spark, tables_dir):
    return features.active_counts(encounters(spark, tables_dir))


def random_feature(spark, tables_dir):
    return features.random_feature(encounters(spark, tables_dir))


def feature_select(spark, tables_dir):
    return features.feature_select(encounters(spark, tables_dir))


def distinct_values(spark, tables_dir):
    return features.distinct_values(encounters(spark, tables_dir))


def encounter_load_job(spark, tables_dir):
    return encounter_load(encounters(spark, tables_dir))


def dictionary_load_job(spark, tables_dir):
    return dictionary_load(dictionary(spark, tables_dir))


# Histories.

PATIENT_HISTORY_COLUMNS = (
    "encounter_id",
    "patient_nbr",
    "admission_type_id",
    "discharge_disposition_id",
    "time_in_hospital",
    "diag_1",
    "readmitted",
)


def patient_history(spark, tables_dir, patient: int = PLACEHOLDER_PATIENT):
    return history.patient_stays(encounters(spark, tables_dir), patient, PATIENT_HISTORY_COLUMNS)


def prior_count(spark, tables_dir):
    return history.prior_count(encounters(spark, tables_dir))


def running_count(spark, tables_dir):
    return history.running_count(encounters(spark, tables_dir))


def repeat_keys(spark, tables_dir):
    return history.repeat_keys(encounters(spark, tables_dir))


def repeat_example(spark, tables_dir):
    return history.repeat_example(
        encounters(spark, tables_dir), ("encounter_id", "patient_nbr", "age", "diag_1", "readmitted")
    )


# Rates.

def outcome_rate(spark, tables_dir):
    return rates.outcome_rate(encounters(spark, tables_dir))


def outcome_rate_grouped(spark, tables_dir):
    return rates.outcome_rate_grouped(encounters(spark, tables_dir))


def outcome_rate_sweep(spark, tables_dir):
    return rates.outcome_rate_sweep(encounters(spark, tables_dir))


def medication_rate_sweep(spark, tables_dir):
    return rates.medication_rate_sweep(encounters(spark, tables_dir))


def rate_by_medicine_count(spark, tables_dir):
    return rates.rate_by_medicine_count(encounters(spark, tables_dir))


def rate_by_prior_count(spark, tables_dir):
    return rates.rate_by_prior_count(encounters(spark, tables_dir))


def rate_by_weight_band(spark, tables_dir):
    return rates.rate_by_weight_band(encounters(spark, tables_dir))


def rate_by_diagnosis_category(spark, tables_dir):
    return rates.rate_by_diagnosis_category(encounters(spark, tables_dir), dictionary(spark, tables_dir))


def rate_by_admission_type(spark, tables_dir):
    return rates.rate_by_admission_type(encounters(spark, tables_dir), table(spark, tables_dir, "id_mappings"))


def bootstrap_ci(spark, tables_dir):
    return rates.bootstrap_ci(encounters(spark, tables_dir))


# Validation and drift.

def schema_check(spark, tables_dir):
    return validation.schema_check(spark, encounters(spark, tables_dir))


def value_checks(spark, tables_dir):
    return validation.value_checks(encounters(spark, tables_dir))


def unique_check(spark, tables_dir):
    return validation.repeated_ids(encounters(spark, tables_dir))


def invariant_check(spark, tables_dir):
    """Raises when a patient who died is labelled readmitted; returns the checked row."""
    return validation.require_invariant(validation.invariant_check(encounters(spark, tables_dir)))


def group_ratio(spark, tables_dir):
    return drift.group_ratio(encounters(spark, tables_dir), "race")


def distribution_profile(spark, tables_dir):
    return drift.distribution_profile(encounters(spark, tables_dir))


def psi_detail(spark, tables_dir):
    return drift.psi_detail(table(spark, tables_dir, "drift_baseline"), drift.distribution_profile(encounters(spark, tables_dir)))


def psi_total(spark, tables_dir):
    return drift.psi_total(psi_detail(spark, tables_dir))


def drift_flags(spark, tables_dir):
    return drift.drift_flags(psi_total(spark, tables_dir))


# Metrics of the hash-scored test set.

def scored(spark, tables_dir):
    return metrics.scored_set(encounters(spark, tables_dir))


def confusion_matrix(spark, tables_dir):
    return metrics.confusion_counts(scored(spark, tables_dir))


def precision_recall(spark, tables_dir):
    return metrics.precision_recall(scored(spark, tables_dir))


def brier_score(spark, tables_dir):
    return metrics.brier_score(scored(spark, tables_dir))


def top_label_ece(spark, tables_dir):
    return metrics.top_label_ece(scored(spark, tables_dir))


def decile_table(spark, tables_dir):
    return metrics.decile_table(scored(spark, tables_dir))


def decile_error(spark, tables_dir):
    return metrics.decile_error(scored(spark, tables_dir))


def reliability_curve(spark, tables_dir):
    return metrics.reliability_curve(scored(spark, tables_dir))


def debiased_calibration_error(spark, tables_dir):
    return metrics.debiased_calibration_error(scored(spark, tables_dir))


def debiased_calibration_error_approx(spark, tables_dir):
    return metrics.debiased_calibration_error_approx(scored(spark, tables_dir))


def threshold_curve(spark, tables_dir):
    return metrics.threshold_curve(scored(spark, tables_dir))


def isotonic_fit(spark, tables_dir):
    return calibration.isotonic_fit(scored(spark, tables_dir))


# Jobs with side outputs, written under the session's shared work folder.

def lookup_export(spark, tables_dir):
    return pipelines.lookup_export(encounters(spark, tables_dir), output_path(spark, "lookups"))


def baseline_save(spark, tables_dir):
    """Saves the current distribution as the latest baseline, which later applications find under this name."""
    rows = encounters(spark, tables_dir)
    return spark.read.parquet(keep(spark, "drift_baseline", lambda path: pipelines.baseline_save(rows, path)))


def invalid_rows(spark, tables_dir):
    return pipelines.quarantine_invalid_rows(encounters(spark, tables_dir), output_path(spark, "quarantine", "encounters"))


def drift_gate(spark, tables_dir):
    return pipelines.drift_gate(encounters(spark, tables_dir), table(spark, tables_dir, "drift_baseline"))


def validation_gate(spark, tables_dir):
    return pipelines.validation_gate(
        encounters(spark, tables_dir),
        table(spark, tables_dir, "drift_baseline"),
        output_path(spark, "reports", "value_checks"),
    )


def feature_build(spark, tables_dir):
    return pipelines.feature_build(encounters(spark, tables_dir), output_path(spark, "feature_build"))


def feature_build_small(spark, tables_dir):
    return pipelines.feature_build_small(encounters(spark, tables_dir), output_path(spark, "feature_build_small"))


# Scoring requests.

def requests(spark, tables_dir):
    return table(spark, tables_dir, "score_requests")


def request_prepare_accepted(spark, tables_dir):
    """Typed accepted requests, without writing the reject table."""
    accepted, _ = scoring.request_prepare(requests(spark, tables_dir))
    return accepted


def request_rejects(spark, tables_dir):
    _, rejected = scoring.request_prepare(requests(spark, tables_dir))
    return rejected


def request_prepare(spark, tables_dir):
    """Writes rejected requests with their reason, returns the accepted typed requests."""
    accepted, _ = pipelines.prepare_requests(
        requests(spark, tables_dir), output_path(spark, "requests", "accepted"), output_path(spark, "quarantine", "requests")
    )
    return accepted


def rate_by_specialty(spark, tables_dir):
    return rates.rate_by_specialty(encounters(spark, tables_dir))


def rate_gap_ci(spark, tables_dir):
    return rates.rate_gap_ci(encounters(spark, tables_dir))
