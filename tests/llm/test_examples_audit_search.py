"""Infilling examples, the filter audit and the vector search against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import common, filter_audit, infilling, nearest

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
rng = np.random.default_rng(11)
VOCABULARY = ["the", "of", "Über", "naïve", "x1", "it's", "三\xa0", "a", "\x1c", "river", "UP", "<", "𝒳y", "STONE", "MORE"]


def prose(n: int) -> str:
    return "".join(word + str(rng.choice([" ", "  ", "\n", "\t", "\r\n"])) for word in rng.choice(VOCABULARY, n))


COPY = " ".join(f"w{i}" for i in range(120))
TEXTS = [None, "", " \n ", "one", "a <P> b", "<S>", "ends<", *[prose(int(n)) for n in rng.integers(1, 300, 60)], prose(30_000)]
TEXTS += [COPY, COPY, COPY + " ", COPY + " $", " ".join("ABCDEFGHIJ"[i % 10] * 3 + str(i) for i in range(150)), COPY]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["en", "de", None][i % 3], "clash", "clash") for i, text in enumerate(TEXTS)]
    rows += [(len(TEXTS) - 1, COPY, "en", "clash", "clash"), (None, COPY, "de", "clash", "clash"), (None, "no id", "", "clash", "clash")]
    schema = "doc_id long, text string, lang string, n_words string, form string"
    return spark.createDataFrame(rows, schema).repartition(3)


def expected_example(doc_id, text):
    text, n = text or "", len(UNIT.findall(text or ""))
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    units = UNIT.findall(text)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_examples(docs):
    rows = infilling.infilling_examples(docs).withColumn("restored", infilling.original_text()).collect()
    assert len(rows) == docs.count()
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.example) == expected_example(row.doc_id, row.text)
        assert row.restored == (row.text or "")
        assert row.n_words == "clash"
    assert infilling.infilling_examples(docs.filter("doc_id < 0")).count() == 0


def failed_filters(rows):
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text] = min(doc_id, first.get(text, doc_id))
    for doc_id, text, _ in rows:
        words = WORD.findall(text)
        copied = text in first and (doc_id is None or doc_id > first[text])
        checks = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": copied,
        }
        yield {name for name, failed in checks.items() if failed}


def test_filter_interactions(spark, docs):
    marks = {i: (i % 2, i % 5 == 0) for i in range(0, len(TEXTS), 3)}
    labels = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in marks.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    rows = [(row.doc_id, row.text or "", row.lang or "") for row in docs.collect()]
    failed = list(failed_filters(rows))
    assert set().union(*failed) == set("ABCDE")
    expected, shares = {}, {}
    for order in map("".join, permutations("ABCDE")):
        for step, name in enumerate(order, 1):
            for (doc_id, _, part), fails in zip(rows, failed, strict=True):
                gone, hit = bool(fails & set(order[: step - 1])), name in fails
                quality, toxic = marks.get(doc_id, (0, False))
                removed = hit and not gone
                counts = expected.setdefault((part, order, step), [0] * 6)
                for at, holds in enumerate((not hit and not gone, removed, hit and gone, fails == {name}, removed and quality == 1, removed and toxic)):
                    counts[at] += holds
                shares[part, name] = shares.get((part, name), 0) + removed
    found = filter_audit.interactions(filter_audit.outcomes(docs, labels)).collect()
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == expected[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.interactions(filter_audit.outcomes(docs.filter("doc_id < 0"), labels)).count() == 0


def test_document_term_matrix(docs):
    """Equal words have equal numbers in every shard, and counts are those of the texts."""
    seen = {}
    for shard in filter_audit.term_matrix(docs.select("text", F.col("text").alias("copy"))).collect():
        for at, row in enumerate(shard.rows):
            span = slice(shard.row_starts[at], shard.row_starts[at + 1])
            words = WORD.findall(row.copy or "")
            assert sorted(shard.counts[span]) == sorted(words.count(w) for w in set(words))
            if len(set(words)) == 1:
                assert seen.setdefault(words[0], shard.word_ids[span][0]) == shard.word_ids[span][0]
    assert len(set(seen.values())) == len(seen) > 1


def brute_nearest(rows, k):
    found = {}
    for query_id, query in rows:
        if query_id % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(query, vector, strict=True)), i) for i, vector in rows if i != query_id]
            found[query_id] = [(i, -score) for score, i in sorted(scores)[:k]]
    return found


def test_nearest_vectors_with_odd_rows(spark):
    good = [(i, [float(x) for x in np.float32(rng.standard_normal(6) * (1 + i % 7))]) for i in range(90)]
    good += [(i, good[3][1]) for i in range(100, 141)]
    bad = [(200, None), (220, [0.0] * 6), (240, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (260, [float("nan")] * 6), (261, [float("inf")] + [0.0] * 5), (None, [1.0] * 6), (280, [])]
    rows = spark.createDataFrame([(*row, "clash") for row in [*good, *bad, good[20], good[21]]], "vec_id long, embedding array<float>, rank string")
    found = {}
    for row in nearest.nearest(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    assert found == brute_nearest(good, 20)
    few = nearest.nearest(rows.filter("vec_id < 3"), F.col("vec_id") == 0)
    assert [r.rank for r in few.orderBy("rank").collect()] == [1, 2]
    assert nearest.nearest(rows.filter("vec_id >= 200"), F.lit(True)).count() == 0


@pytest.mark.parametrize("clusters", [0, 40])
def test_nearest_vectors_recall(spark, monkeypatch, clusters):
    """Many small lists and tiles; vectors without any structure are the hard case."""
    monkeypatch.setattr(nearest, "LIST_ROWS", 200)
    monkeypatch.setattr(nearest, "TILE_ROWS", 150)
    monkeypatch.setattr(nearest, "BOUND_ROWS", 500)
    vectors = rng.standard_normal((6_000, 32))
    if clusters:
        vectors = 0.4 * vectors + rng.standard_normal((clusters, 32))[rng.integers(0, clusters, 6_000)]
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest.nearest(rows, F.col("vec_id") % 20 == 0).collect()}
    products = vectors[::20] @ vectors.T
    products[np.arange(300), np.arange(0, 6_000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, best in enumerate(np.argsort(-products, axis=1)[:, :20]) for i in best}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_very_large_rows_are_stored_in_files_of_their_own(spark):
    """A reader loads many rows of a file at once, so shards must not share one."""
    assert len(common.stored(spark.range(5).coalesce(1), rows_per_file=1).inputFiles()) == 5
