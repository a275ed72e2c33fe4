"""Column expressions for the encounter extract.

Every function returns a ``Column`` so that Catalyst keeps the work inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The outcome text that means "not readmitted"; anything else, NULL included, is positive.
NEGATIVE_OUTCOME = "NO"

# Discharge dispositions that mean the patient died during the stay.
EXPIRED_DISPOSITIONS = (11, 19, 20, 21)

# The 23 medicine status columns of the extract, in table order.
MEDICINE_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)

# Medicine statuses: "No" means not taken; the other three mean taken.
KNOWN_STATUSES = ("No", "Down", "Up", "Steady")
ACTIVE_STATUSES = ("Down", "Up", "Steady")

# The six columns whose distributions are watched for drift.
MONITORED_COLUMNS = (
    "gender",
    "race",
    "age",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_label(outcome: str | Column = "readmitted", negative: str = NEGATIVE_OUTCOME) -> Column:
    """1 unless the outcome is exactly the negative text; NULL counts as positive."""
    return F.when(_col(outcome).eqNullSafe(F.lit(negative)), F.lit(0)).otherwise(F.lit(1)).cast("bigint")


def expired(disposition: str | Column = "discharge_disposition_id", ids=EXPIRED_DISPOSITIONS) -> Column:
    """True for the dispositions that mean death; NULL and unknown ids count as alive."""
    return F.coalesce(_col(disposition).isin(*ids), F.lit(False))


def weight_midpoint(weight: str | Column = "weight") -> Column:
    """Midpoint of a band such as ``[50-75)``, N for ``>N``, NULL for ``?`` or malformed text."""
    w = _col(weight)
    band = r"^[\[(]([0-9]+)-([0-9]+)[)\]]\z"
    lo = F.regexp_extract(w, band, 1).cast("double")
    hi = F.regexp_extract(w, band, 2).cast("double")
    return (
        F.when(w.rlike(r"^>[0-9]+\z"), F.substring(w, 2, 1 << 20).cast("double"))
        .when(w.rlike(band), (lo + hi) / F.lit(2.0))
        .otherwise(F.lit(None).cast("double"))
    )


def normalize_code(code: str | Column) -> Column:
    """Removes every character that is not an ASCII letter or digit: ``250.02`` gives ``25002``."""
    return F.regexp_replace(_col(code), "[^A-Za-z0-9]", "")


def code_prefix(code: str | Column, length: int = 3) -> Column:
    """The first characters of a code, its category; a shorter code stays whole."""
    return F.substring(_col(code), 1, length)


def tokens(text: str | Column) -> Column:
    """Words of a description: keeps ASCII letters, digits and white space, splits on each blank.

    Empty tokens are kept, so two blanks in a row give an empty word.
    """
    cleaned = F.regexp_replace(_col(text), r"[^A-Za-z0-9\s]", "")
    return F.split(cleaned, " ", -1)


def uniform_hash(key: str | Column, salt: str) -> Column:
    """A reproducible value in [0, 1) from md5 of ``salt:key``; the same in any partitioning."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def scored_probability(key: str | Column = "encounter_id", label: str | Column = "y", salt: str = "p") -> Column:
    """A deliberately miscalibrated score on a 1/1000 grid, used to exercise the metrics."""
    u = uniform_hash(key, salt)
    mixed = F.lit(0.6) * u + F.lit(0.4) * _col(label)
    return (F.floor(F.lit(1000.0) * mixed) + F.lit(0.5)) / F.lit(1000.0)


def status_flag(status: str | Column) -> Column:
    """0 for ``No``, 1 for ``Down``, ``Up`` or ``Steady``, NULL for anything else."""
    s = _col(status)
    return (
        F.when(s == F.lit("No"), F.lit(0))
        .when(s.isin(*ACTIVE_STATUSES), F.lit(1))
        .otherwise(F.lit(None))
        .cast("bigint")
    )


def medicine_count(columns=MEDICINE_COLUMNS) -> Column:
    """Number of medicines taken; NULL when any status is unknown."""
    total = None
    for c in columns:
        flag = status_flag(c)
        total = flag if total is None else total + flag
    return total
