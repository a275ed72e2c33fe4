"""Row features, codes, histories and rates on small tables built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.functions import MEDICINE_COLUMNS
from staylens.operators import codes, common, history, rates
from staylens.operators.common import WIDE, distinct_encounters, mark_repeated
from staylens.session import COMPILED_BYTES, compiled_stages


def _label_rows(spark):
    rows = [
        (1, "abc", "NO", "?", 11),
        (2, "def", "NO", "?", 19),
        (3, "abc", "NO", "[0-10)", 8),
        (4, "def", "NO", "[10-20)", 26),
        (5, "abc", "<30", "[50-100)", 15),
        (6, "abc", ">30", "[150-200)", 1),
        # Made-up rows for the test; odd ones: lower case, trailing blank, NULL outcome, malformed bands, NULL disposition.
        (7, "x", "no", ">200", None),
        (8, "x", "NO ", "(0-100]", 30),
        (9, "x", None, "75", 20),
        (10, "x", "NO", "[100-125", None),
        (10, "x", "NO", "[100-125", None),
        (11, "x", "NO", None, 21),
    ]
    return spark.createDataFrame(rows, "encounter_id bigint, class string, readmitted string, weight string, discharge_disposition_id bigint")


def test_code_slots_are_counted_per_slot_and_in_total(spark):
    rows = [(1, "mno", "abc", "pqr"), (2, "abc", "def", "pqr"), (3, "pqr", "abc", "def"),
            (4, "abc", "def", "stu"), (5, "stu", "abc", "def"), (6, "stu", "abc", "def"),
            # Made up for the test; odd rows: a repeated encounter, NULL slots, a case variant and a leading blank.
            (6, "stu", "abc", "def"), (7, None, "ABC", " abc")]
    df = spark.createDataFrame(rows, "encounter_id bigint, diag_1 string, diag_2 string, diag_3 string")
    got = {r.diag: (r.diag_1_ct, r.diag_2_ct, r.diag_3_ct, r.total_ct) for r in codes.code_frequency(df).collect()}
    assert got == {
        "abc": (2, 4, 0, 6), "def": (0, 2, 3, 5), "pqr": (1, 0, 2, 3), "stu": (2, 0, 1, 3), "mno": (1, 0, 0, 1),
        "ABC": (0, 1, 0, 1), " abc": (0, 0, 1, 1),
    }
    assert {r.diag for r in codes.code_universe(df).collect()} == set(got)


def test_codes_normalise_and_prefix_as_stored(spark):
    df = spark.createDataFrame([("250.02",), ("?",), (" 428",), ("38",), ("V45.1",), (None,)], "diag_1 string")
    df = df.withColumn("diag_2", F.lit(None).cast("string")).withColumn("diag_3", F.lit(None).cast("string"))
    norm = {r.code: r.normalized for r in codes.normalized_codes(df).collect()}
    assert norm == {"250.02": "25002", "?": "", " 428": "428", "38": "38", "V45.1": "V451"}
    prefixes = {r.code: r.prefix for r in codes.primary_code_prefixes(df).collect()}
    assert prefixes == {"250.02": "250", "?": "?", " 428": " 42", "38": "38", "V45.1": "V45"}


def test_dictionary_labels_and_words(spark):
    rows = [("0389", "Septicemia NOS", "Septicemia"), ("0380", "Strep septicemia", "Strep"), ("0380", "Another  text", "dup"),
            ("25002", None, "dm"), ("25001", "Diabetes, type I: café", "dm1"), ("V451", None, "v")]
    dictionary = spark.createDataFrame(rows, "icd_code string, long_desc string, short_desc string")
    labels = {r.first_three: r.representative_term_first for r in codes.category_label(dictionary).collect()}
    assert labels == {"038": "Another  text", "250": "Diabetes, type I: café", "V45": None}
    words = [(r.diagnosis, r.position, r.token) for r in codes.description_tokens(dictionary).orderBy("diagnosis", "position").collect()
             if r.diagnosis == "25001"]
    assert words == [("25001", 0, "Diabetes"), ("25001", 1, "type"), ("25001", 2, "I"), ("25001", 3, "caf")]
    terms = {r.first_three: r.representative_term for r in codes.top_terms(dictionary).collect()}
    assert terms["V45"] is None
    assert terms["038"] == " Another"


def test_rates_overall_and_grouped(spark):
    rows = [(1, "mno", 0, "a"), (2, "abc", 0, "a"), (3, "pqr", 0, "b"), (4, "abc", 1, "a"),
            (5, "stu", 0, "b"), (6, "stu", 1, "b"), (7, "pqr", 1, "b")]
    df = spark.createDataFrame(rows, "encounter_id bigint, patient_nbr string, y bigint, race string")
    df = df.withColumn("readmitted", F.when(F.col("y") == 1, F.lit("<30")).otherwise(F.lit("NO"))).withColumn("gender", F.lit("F"))
    overall = rates.outcome_rate(df).first()
    assert (overall.encounters, overall.positives) == (7, 3)
    assert overall.readmitted_rate == pytest.approx(3 / 7)
    grouped = {r.race: r.readmitted_rate for r in rates.outcome_rate_grouped(df).collect()}
    assert grouped == {"a": pytest.approx(1 / 3), "b": pytest.approx(1 / 2)}


def test_prior_count_orders_stays_within_a_string_keyed_patient(spark):
    rows = [(1, "mno"), (2, "abc"), (3, "pqr"), (4, "abc"), (5, "stu"), (6, "stu"), (7, "pqr"), (8, None), (4, "abc")]
    df = spark.createDataFrame(rows, "encounter_id bigint, patient_nbr string")
    got = {r.encounter_id: r.prior_readmissions for r in history.prior_count(df).collect()}
    assert got == {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 1, 7: 1, 8: None}


def test_hot_patients_are_split_and_ranked_exactly(spark):
    # One patient holds most rows, which therefore lie in most of the ranges.
    rows = [(i, 7 if i % 4 else i) for i in range(1, 2001)] + [(5000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "encounter_id bigint, patient_nbr bigint").repartition(5)
    split = {r.encounter_id: r.prior_readmissions for r in history.prior_count(df, ranges=16).collect()}
    plain = {r.encounter_id: r.prior_readmissions for r in history.prior_count(df).collect()}
    assert split == plain
    sevens = sorted(e for e, p in rows if p == 7)
    assert [split[e] for e in sevens] == list(range(len(sevens)))


def test_wide_rows_are_grouped_only_where_their_key_is_repeated(spark):
    ids = [*range(1, 1001), 7, 7, 500, None, None]
    # Two different rows share id 500, as no sound extract has them.
    rows = [(i, *["x"] * WIDE, "other" if at == 1002 else "same") for at, i in enumerate(ids)]
    columns = ["encounter_id", *(f"c{i}" for i in range(WIDE + 1))]
    wide = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'encounter_id' else 'string'}" for c in columns))
    marked = [r.encounter_id for r in mark_repeated(wide).filter("_marked").collect()]
    assert {7, 500, None} <= set(marked) and len(marked) < 20
    assert sorted(distinct_encounters(wide).collect(), key=str) == sorted(wide.distinct().collect(), key=str)


@pytest.mark.parametrize("job", [rates.outcome_rate_sweep, rates.rate_by_medicine_count])
def test_wide_jobs_count_copies_once_whatever_is_marked(spark, monkeypatch, job):
    # Made-up stays for the test: number 3 comes three times.
    stays = spark.createDataFrame([(i, i % 4, "NO" if i % 2 else "<30") for i in (1, 2, 3, 3, 3, 4, 5)], "encounter_id bigint, patient_nbr bigint, readmitted string")
    stays = stays.select(
        "*",
        *[(F.col("encounter_id") % 2 + 1).alias(c) for c in rates.SWEEP_COLUMNS],
        *[F.when(F.col("encounter_id") > 2, "No").otherwise("Up").alias(c) for c in MEDICINE_COLUMNS],
    )
    want = sorted(map(str, job(stays.distinct()).collect()))
    assert sorted(map(str, job(stays).collect())) == want
    monkeypatch.setattr(common, "MARK_BITS", 1)
    assert sorted(map(str, job(stays).collect())) == want


def test_derived_columns_are_computed_once_for_every_row(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def doubled(value):
        computed.add(1)
        return 2 * value

    rows = spark.createDataFrame([(i, i % 7) for i in [*range(40), 3, 3, 5]], "encounter_id bigint, days bigint")
    got = distinct_encounters(rows, columns=["encounter_id", doubled("days").alias("twice")]).collect()
    assert sorted(map(tuple, got)) == [(i, 2 * (i % 7)) for i in range(40)]
    assert computed.value == 43


def test_long_methods_are_taken_apart_only_while_asked_for(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    with pytest.raises(ZeroDivisionError), compiled_stages(spark):
        assert int(spark.conf.get(name)) == COMPILED_BYTES
        raise ZeroDivisionError
    assert spark.conf.get(name) == before
