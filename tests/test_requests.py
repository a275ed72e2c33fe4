"""Request parsing rules, and streaming that survives restarts and equals the batch result."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from staylens.plans import pipelines
from staylens.session import output_path
from staylens.streaming import requests as request_streams

# A made-up scoring request body for the tests.
GOOD = {
    "race": "Caucasian", "gender": "Female", "age": "[50-60)", "admission_type_id": 1,
    "discharge_disposition_id": 1, "admission_source_id": 7, "time_in_hospital": 3,
    "num_lab_procedures": 59, "num_procedures": 0, "num_medications": 18, "number_outpatient": 0,
    "number_emergency": 0, "number_inpatient": 0, "diag_1": "276", "diag_2": "250.01", "diag_3": "255",
    "number_diagnoses": 9, "number_of_diabetes_medications": 1, "prior_readmissions": 0,
}


def _body(**changes):
    body = dict(GOOD)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()

CASES = [
    (1, _body(), None),
    (2, _body(diag_2=_DROP, diag_3=_DROP), None),
    (3, _body(time_in_hospital="4"), None),
    (4, _body(time_in_hospital=4.0), None),
    (5, _body(time_in_hospital="+4"), None),
    (6, _body(comment="a long free text " * 50), None),
    (7, _body(time_in_hospital=2.5), "wrong_type"),
    (8, _body(time_in_hospital="four"), "wrong_type"),
    (9, _body(time_in_hospital=" 4"), "wrong_type"),
    (10, _body(diag_1=428), "wrong_type"),
    (11, _body(time_in_hospital=True), "wrong_type"),
    (12, _body(race=None), "null_field"),
    (13, _body(diag_2=None), "null_field"),
    (14, _body(age=_DROP), "missing_field"),
    (15, _body(age=_DROP, race=None), "missing_field"),
    (16, _body()[:40], "unparsable"),
    (17, "", "unparsable"),
    (18, "[1, 2]", "unparsable"),
    (19, _body(time_in_hospital=1e2), None),
    (20, _body(time_in_hospital=99999999999999999999), "wrong_type"),
]


def _requests(spark, rows):
    return spark.createDataFrame(rows, request_streams.REQUEST_SCHEMA)


def _rows(cases, start=datetime(2026, 3, 1)):
    out = []
    for i, (rid, body, _) in enumerate(cases):
        t = start + timedelta(seconds=10 * i)
        out.append((rid, t, t + timedelta(seconds=1), body))
    return out


class _ConstantModel:
    def transform(self, df):
        return df.withColumn("probability", (F.col("time_in_hospital") % 10) / F.lit(10.0))


def test_rejects_stream_matches_batch_rejects(spark):
    folder = tempfile.mkdtemp(prefix="staylens-rejects-test-")
    source = os.path.join(folder, "landing")
    _requests(spark, _rows(CASES)).coalesce(1).write.parquet(source)
    got = request_streams.quarantine_stream(spark, source, os.path.join(folder, "out"), os.path.join(folder, "ck"))
    want = {rid: reason for rid, _, reason in CASES if reason}
    assert {r.request_id: r.reason for r in got.collect()} == want


def test_late_and_retried_requests_count_once(spark):
    # Made-up requests without a usable body, one file per batch.
    at = datetime(2026, 3, 2, 12)
    arrivals = [[(1, at), (2, at)], [(1, at + timedelta(minutes=62)), (3, at - timedelta(days=1))], [(2, at), (4, at)]]
    folder = tempfile.mkdtemp(prefix="staylens-late-test-")
    source = os.path.join(folder, "requests.parquet")
    args = (spark, f"{source}*", os.path.join(folder, "out"), os.path.join(folder, "ck"))
    for rows in arrivals:
        batch = spark.createDataFrame([(i, t, t, "{") for i, t in rows], request_streams.REQUEST_SCHEMA)
        batch.coalesce(1).write.mode("append").parquet(source)
        got = request_streams.quarantine_stream(*args, files_per_batch=1)
    assert sorted((r.request_id, r.received_at) for r in got.collect()) == [(1, at), (2, at), (3, at - timedelta(days=1)), (4, at)]


def test_a_batch_reads_no_earlier_results(spark, monkeypatch):
    # Made-up requests without a usable body, one file per batch.
    at = datetime(2026, 3, 2, 12)
    folder = tempfile.mkdtemp(prefix="staylens-state-test-")
    source, out = os.path.join(folder, "requests.parquet"), os.path.join(folder, "out")
    for i in range(3):
        rows = [(i, at + timedelta(hours=i), at, "{"), (0, at, at + timedelta(hours=i), "{")]
        _requests(spark, rows).coalesce(1).write.mode("append").parquet(source)
    reads = []
    read = request_streams.ResultTable.read
    monkeypatch.setattr(request_streams.ResultTable, "read", lambda self: reads.append(1) or read(self))
    got = request_streams.quarantine_stream(spark, f"{source}*", out, os.path.join(folder, "ck"), files_per_batch=1)
    assert sorted((r.request_id, r.received_at) for r in got.collect()) == [(0, at), (1, at), (2, at)]
    assert len(reads) == 1
    state = [name for _, _, names in os.walk(os.path.join(folder, "ck", "state")) for name in names]
    assert any(name.endswith(".zip") for name in state), "the state lies in RocksDB snapshots"


def test_bodies_are_read_once_for_accepted_and_rejected_requests(spark):
    # Requests made up for the test.
    rows = [(i, datetime(2024, 1, 1), _body() if i % 3 else "no object") for i in range(30)]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    requests = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, body string").withColumn("body", counted("body"))
    accepted, rejected = pipelines.prepare_requests(requests, output_path(spark, "accepted"), output_path(spark, "rejected"))
    assert read.value == 30
    assert (accepted.count(), rejected.count()) == (20, 10)
