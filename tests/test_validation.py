"""Rule checks, quarantine, gates and the composed feature job."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from staylens.plans import pipelines
from staylens.sources.tables import read_encounter_csv, table


def _rows(spark):
    # Made-up encounters for the test, with deliberately broken values.
    cols = "encounter_id bigint, patient_nbr bigint, race string, gender string, age string, weight string, " \
           "admission_type_id bigint, discharge_disposition_id bigint, admission_source_id bigint, " \
           "time_in_hospital bigint, readmitted string"
    rows = [
        (1, 10, "Caucasian", "Female", "[50-60)", "?", 1, 1, 7, 3, "NO"),
        (2, 10, "Caucasian", "female", "[50-60)", "?", 0, 30, 27, 0, "no"),
        (2, 10, "Caucasian", "female", "[50-60)", "?", 0, 30, 27, 0, "no"),
        (3, None, None, None, None, None, None, None, None, None, None),
        (4, 11, "Asian", "Male", "[70-80)", "[75-100)", 9, 29, 26, -1, ">30"),
    ]
    return spark.createDataFrame(rows, cols)


def test_feature_job_writes_lookups_and_features(spark, sf0001):
    out = tempfile.mkdtemp(prefix="staylens-fb-")
    features = pipelines.feature_build(table(spark, sf0001, "encounters"), out)
    assert features.columns[0] == "encounter_id" and features.columns[-1] == "readmitted_dummy"
    for name in ("valid_diag", "valid_race", "valid_age", "valid_gender"):
        parts = glob.glob(os.path.join(out, "lookups", name, "*.csv"))
        assert len(parts) == 1
        with open(parts[0]) as handle:
            header = handle.readline().strip()
        assert header == ("diag,total_ct" if name == "valid_diag" else name.split("_")[1])
    assert features.filter(F.col("prior_readmissions") < 0).count() == 0


def test_csv_extract_keeps_question_marks_and_drops_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="staylens-csv-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w") as handle:
        handle.write("encounter_id,race,max_glu_serum\n1,?,None\n2,NA,>300\n3,,Norm\n")
    got = {r.encounter_id: (r.race, r.max_glu_serum) for r in read_encounter_csv(spark, path).collect()}
    assert got == {"1": ("?", None), "2": (None, ">300"), "3": (None, "Norm")}


def test_tab_separated_dictionary_is_read_by_position_in_its_character_set(spark):
    from staylens.sources.tables import read_dictionary_text

    folder = tempfile.mkdtemp(prefix="staylens-dict-")
    path = os.path.join(folder, "codes.txt")
    with open(path, "w", encoding="iso-8859-1") as handle:
        handle.write("DIAGNOSIS CODE\tLONG DESCRIPTION\tSHORT DESCRIPTION\tNOTES\n")
        handle.write("0389\tSepticemia NOS caf\u00e9\tSepticemia NOS\t\n")
        handle.write("25002\tDiabetes type II\tDMII\tx\n")
    got = read_dictionary_text(spark, path).collect()
    assert [tuple(r) for r in got] == [("0389", "Septicemia NOS caf\u00e9", "Septicemia NOS"), ("25002", "Diabetes type II", "DMII")]
    assert read_dictionary_text(spark, path).columns == ["diagnosis", "long", "short"]
