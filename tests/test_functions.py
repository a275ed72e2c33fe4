"""Column functions against plain-Python statements of the same rules, on random odd text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from staylens.functions import binary_label, code_prefix, normalize_code, tokens, uniform_hash, weight_midpoint

ALPHABET = list("[]()-> ?0123456789aZ.,:;é\t") + ["  ", "NO", "no", "NO "]


def _random_texts(seed: int, count: int) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", "?", ">200", "[75-100)", "(0-100]", "[100-125", "75", "unknown"]
    for _ in range(count):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 9))))
    return out


def _midpoint(text):
    if text is None or text == "?":
        return None
    if re.fullmatch(r">[0-9]+", text):
        return float(text[1:])
    m = re.fullmatch(r"[\[(]([0-9]+)-([0-9]+)[)\]]", text)
    return (float(m.group(1)) + float(m.group(2))) / 2 if m else None


def _tokens(text):
    if text is None:
        return None
    return re.sub(r"[^A-Za-z0-9\s]", "", text, flags=re.ASCII).split(" ")


def test_column_functions_follow_their_rules(spark):
    texts = _random_texts(13, 400)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k bigint, t string")
    got = df.select(
        "k",
        weight_midpoint("t").alias("mid"),
        normalize_code("t").alias("norm"),
        code_prefix("t").alias("prefix"),
        tokens("t").alias("words"),
        binary_label("t").alias("label"),
    ).collect()
    for row in got:
        text = texts[row.k]
        assert row.mid == _midpoint(text), text
        assert row.norm == (None if text is None else re.sub(r"[^A-Za-z0-9]", "", text)), text
        assert row.prefix == (None if text is None else text[:3]), text
        assert row.words == _tokens(text), text
        assert row.label == (0 if text == "NO" else 1), text


def test_uniform_hash_matches_md5_of_salt_and_key(spark):
    import hashlib

    rows = spark.range(0, 2000, 37).select("id", uniform_hash("id", "p").alias("u")).collect()
    for r in rows:
        digest = hashlib.md5(f"p:{r.id}".encode()).hexdigest()
        assert r.u == int(digest[:8], 16) / 2**32
    assert spark.range(1).select(uniform_hash(F.lit(7), "42").alias("u")).first().u == 1409445407 / 2**32
