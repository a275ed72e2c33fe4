"""Readers and writers of the job's tables.

Encounter extracts arrive as Parquet or as a headered CSV; the code dictionary as
Parquet or as tab-separated text. Writers produce Parquet tables and the
comma-separated choice lists a scoring form reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import compiled_stages
from staylens.sources.records import read_separated

# Texts that the original CSV reader turned into missing values. The text "?" is not one of them.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet files named ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def apply_missing_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turns the reader's missing-value texts into NULL in every string column; exact match only."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    replaced = {c: F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c)) for c in strings}
    return df.withColumns(replaced) if replaced else df


def encounter_load(df: DataFrame) -> DataFrame:
    """The raw extract with declared types, missing-value texts made NULL; repeats are kept."""
    return apply_missing_tokens(df)


def read_encounter_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Reads a headered CSV extract; without a schema every column is text.

    Quotes inside quoted fields are doubled. ``multi_line`` also accepts line breaks
    inside fields, which takes a second scan.

    No value is turned into NULL by the CSV reader itself (``nullValue`` is set to
    a text that never occurs), so the exact missing-value rule applies afterwards.
    """
    if multi_line:
        return encounter_load(read_separated(spark, path, schema))
    reader = spark.read.option("header", True).option("nullValue", "\u0000").option("emptyValue", "")
    reader = reader.option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return encounter_load(reader.csv(path))


def dictionary_load(df: DataFrame) -> DataFrame:
    """Names the dictionary's first three columns by position and drops the fourth."""
    first, second, third = df.columns[:3]
    return df.select(
        F.col(first).alias("diagnosis"),
        F.col(second).alias("long"),
        F.col(third).alias("short"),
    )


def read_dictionary_text(spark: SparkSession, path: str, encoding: str = "windows-1252") -> DataFrame:
    """Reads a tab-separated dictionary with a header; missing-value texts become NULL.

    Fields may hold tabs, quotes and line breaks if they stand in quotes.
    """
    return apply_missing_tokens(dictionary_load(read_separated(spark, path, separator="\t", encoding=encoding)))


# Paths this process has written. Only these may be replaced; any other existing
# path is left as it is and the write fails instead.
_MADE_HERE: set[str] = set()


def _replace_mode(path: str) -> str:
    return "overwrite" if path in _MADE_HERE else "errorifexists"


def write_table(df: DataFrame, path: str) -> str:
    """Writes a Parquet table and returns its path.

    A table this process wrote before is replaced; an existing path it did not
    write is never removed, and the write fails instead.
    """
    with compiled_stages(df.sparkSession):
        df.write.mode(_replace_mode(path)).parquet(path)
    _MADE_HERE.add(path)
    return path


def save_model(model, path: str) -> str:
    """Saves a Spark ML model or pipeline, replacing only a copy this process saved."""
    writer = model.write()
    if path in _MADE_HERE:
        writer = writer.overwrite()
    writer.save(path)
    _MADE_HERE.add(path)
    return path


def write_choice_list(df: DataFrame, path: str) -> str:
    """Writes one comma-separated choice list with a header, as a single part file.

    Choice lists are bounded by the number of distinct values offered, so one
    part file per list is cheap and easy for a form to read. Blanks stay as stored and
    NULL is written as the text ``NULL``.
    """
    writer = df.coalesce(1).write.mode(_replace_mode(path)).option("header", True).option("escape", '"')
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.option("nullValue", "NULL").csv(path)
    _MADE_HERE.add(path)
    return path


# Columns of the encounter extract and their declared types.
ENCOUNTER_COLUMNS = (
    ("encounter_id", "bigint"),
    ("patient_nbr", "bigint"),
    ("race", "string"),
    ("gender", "string"),
    ("age", "string"),
    ("weight", "string"),
    ("admission_type_id", "bigint"),
    ("discharge_disposition_id", "bigint"),
    ("admission_source_id", "bigint"),
    ("time_in_hospital", "bigint"),
    ("payer_code", "string"),
    ("medical_specialty", "string"),
    ("num_lab_procedures", "bigint"),
    ("num_procedures", "bigint"),
    ("num_medications", "bigint"),
    ("number_outpatient", "bigint"),
    ("number_emergency", "bigint"),
    ("number_inpatient", "bigint"),
    ("diag_1", "string"),
    ("diag_2", "string"),
    ("diag_3", "string"),
    ("number_diagnoses", "bigint"),
    ("max_glu_serum", "string"),
    ("a1cresult", "string"),
    ("metformin", "string"),
    ("repaglinide", "string"),
    ("nateglinide", "string"),
    ("chlorpropamide", "string"),
    ("glimepiride", "string"),
    ("acetohexamide", "string"),
    ("glipizide", "string"),
    ("glyburide", "string"),
    ("tolbutamide", "string"),
    ("pioglitazone", "string"),
    ("rosiglitazone", "string"),
    ("acarbose", "string"),
    ("miglitol", "string"),
    ("troglitazone", "string"),
    ("tolazamide", "string"),
    ("examide", "string"),
    ("citoglipton", "string"),
    ("insulin", "string"),
    ("glyburide_metformin", "string"),
    ("glipizide_metformin", "string"),
    ("glimepiride_pioglitazone", "string"),
    ("metformin_rosiglitazone", "string"),
    ("metformin_pioglitazone", "string"),
    ("change", "string"),
    ("diabetesmed", "string"),
    ("readmitted", "string"),
)


def encounter_schema() -> T.StructType:
    """The declared schema of the encounter extract, for typed CSV reads."""
    return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in ENCOUNTER_COLUMNS))


_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

ENCOUNTER_LOAD_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}" if t == "string" else c
    for c, t in ENCOUNTER_COLUMNS
) + " FROM encounters"

DICTIONARY_LOAD_SQL = "SELECT icd_code AS diagnosis, long_desc AS long, short_desc AS short FROM icd9_codes"
