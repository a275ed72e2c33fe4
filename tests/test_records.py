"""Separated text with line breaks inside fields: many blocks give the same rows as one."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from staylens.sources.records import read_records, read_separated
from staylens.sources.tables import read_dictionary_text

# Made-up fields for the test.
FIELDS = ["plain", "", " both ends ", 'say "hi"', "a\nb", "\n", '"\n"', "a\r\nb", "\\", "ü 漢", ",", "x" * 90, "long\n" * 60, '""', "#", "'"]


@pytest.fixture
def rows():
    rng = random.Random(5)
    return [[str(i), rng.choice(FIELDS), rng.choice(FIELDS)] for i in range(150)]


@pytest.mark.parametrize("block_bytes", [97, 1000, 1 << 27])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_blocks_of_any_size_give_the_same_rows(spark, tmp_path, rows, block_bytes, line_end):
    for part in (0, 1):
        with open(tmp_path / f"{part}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows([["id", "first, one", "second"], *rows[part::2]])
    settings = {"spark.sql.files.maxPartitionBytes": str(block_bytes), "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        if block_bytes == 1000:
            assert read_records(spark, str(tmp_path)).rdd.getNumPartitions() > 8
        got = read_separated(spark, str(tmp_path))
        assert got.columns == ["id", "first, one", "second"]
        assert sorted([field or "" for field in row] for row in got.collect()) == sorted(rows)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def test_dictionary_text_in_the_windows_code_page(spark, tmp_path):
    # Made-up dictionary rows.
    rows = [["0389", 'Fever, "low"\tgrade', "mild"], ["25002", "Ménière’s – €", "two\nlines"], ["V45", "None", " x "]]
    with open(tmp_path / "codes.txt", "w", encoding="cp1252", newline="") as file:
        csv.writer(file, delimiter="\t", lineterminator="\n").writerows([["a", "b", "c", "d"], *[[*row, ""] for row in rows]])
    got = read_dictionary_text(spark, str(tmp_path)).orderBy(F.desc("diagnosis")).collect()
    assert [list(row) for row in got] == [["V45", None, " x "], rows[1], rows[0]]
