"""Column expressions shared by the operators: labels, cohorts, codes, bands and hashes."""

from staylens.functions.columns import (
    ACTIVE_STATUSES,
    EXPIRED_DISPOSITIONS,
    KNOWN_STATUSES,
    MEDICINE_COLUMNS,
    MONITORED_COLUMNS,
    NEGATIVE_OUTCOME,
    binary_label,
    code_prefix,
    expired,
    medicine_count,
    normalize_code,
    scored_probability,
    status_flag,
    tokens,
    uniform_hash,
    weight_midpoint,
)

__all__ = [
    "ACTIVE_STATUSES",
    "EXPIRED_DISPOSITIONS",
    "KNOWN_STATUSES",
    "MEDICINE_COLUMNS",
    "MONITORED_COLUMNS",
    "NEGATIVE_OUTCOME",
    "binary_label",
    "code_prefix",
    "expired",
    "medicine_count",
    "normalize_code",
    "scored_probability",
    "status_flag",
    "tokens",
    "uniform_hash",
    "weight_midpoint",
]
