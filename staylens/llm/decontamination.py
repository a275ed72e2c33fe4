"""Finds documents that contain passages of evaluation benchmarks, by winnowing.

A text's windows of ``WINDOW`` words are represented by the smallest hash among the
shorter word runs inside them. Equal windows have equal minima, so joining the minima
of documents and benchmark items finds every shared window, and neighbouring windows
mostly share theirs, so few hashes move. Where minima meet, the windows themselves are
compared, which extends the hit to the whole shared passage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import ascii_lower, stored

WINDOW = 13
RUN = 6

#: Runs of digits, ASCII letters and everything beyond ASCII.
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_extract_all(ascii_lower(text), F.lit(f"({WORDS})"), 1), F.array().cast("array<string>"))


def _smaller_ahead(name: str, step: int) -> Callable[[Column, Column], Column]:
    return lambda value, at: F.least(value, F.get(name, at + step))


def _with_minima(df: DataFrame, length: int, name: str) -> DataFrame:
    """Adds the smallest run hash of every window of ``length`` words, in order, from the column ``words``.

    The minimum over a window is built from minima over half of it, so a window costs
    the logarithm of its length. Each step is a column of its own, or it would be
    computed again for every element. For the same reason the callers use the outer
    kinds of explode: the inner ones filter by the array's size, and Spark pushes such
    filters, with the whole computation in them, below these steps.
    """
    run = min(RUN, length)
    df = df.withColumn(name, F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn(
        name,
        F.transform(name, lambda h, i: F.xxhash64(F.lit(length), h, *[F.get(name, i + k) for k in range(1, run)])),
    )
    covered = 1
    while covered < length - run + 1:
        step = min(covered, length - run + 1 - covered)
        df = df.withColumn(name, F.transform(name, _smaller_ahead(name, step)))
        covered += step
    windows = F.greatest(F.size("words") - (length - 1), F.lit(0))
    return df.withColumn(name, F.slice(name, 1, windows))


def _windows(words: str, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``length``, ``minimum``, ``passage`` and the ``items`` that have it, for every distinct window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words().alias("words"))
    items = items.filter(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    parts = []
    for length in lengths:
        part = _with_minima(items.filter(F.col("length") == length), length, "minima")
        part = part.select("item_id", "length", "words", F.posexplode_outer("minima").alias("start", "minimum"))
        parts.append(part.select("item_id", "length", "minimum", _windows("words", F.col("start"), length).alias("passage")))
    if not parts:
        empty = "item_id string, length int, minimum bigint, passage string"
        parts = [benchmark.sparkSession.createDataFrame([], empty)]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.groupBy("length", "minimum", "passage").agg(F.collect_set("item_id").alias("items"))


def _candidates(minima: str, length: int) -> Column:
    """Start and length of the windows whose minimum the benchmark has too."""
    spans = F.transform(
        minima,
        lambda value, at: F.when(
            F.array_contains("met", value), F.struct(at.alias("start"), F.lit(length).alias("length"))
        ),
    )
    return F.array_compact(spans)


def _covered(spans: Column) -> Column:
    """Number of words in a set of (start, length) spans that may overlap."""
    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(total: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(F.lit(0), end - F.greatest(total["end"], span["start"]))
        return F.struct((total["words"] + fresh).alias("words"), F.greatest(total["end"], end).alias("end"))

    return F.aggregate(F.array_sort(spans), begin, add, lambda total: total["words"])


def marked(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """Adds ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    ``n_hit`` counts the words inside windows shared with the benchmark, ``items`` are
    the sorted ids (as strings) of the items concerned. A document is contaminated when
    at least ``percent`` of its words are hit. An item shorter than a window counts as
    one window. Texts that are null or without words, in either table, match nothing;
    items without an id mark documents but are not listed. Columns of the same names
    are replaced, and rows with equal ``doc_id`` are told apart by their texts.
    """
    added = ("n_words", "n_hit", "items", "contaminated", "_row")
    kept = [c for c in docs.columns if c.lower() not in added]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept], F.struct("doc_id", F.xxhash64("text")).alias("_row"))
    windows = stored(benchmark_windows(benchmark, window))
    lengths = sorted(row[0] for row in windows.select("length").distinct().collect())

    texts = docs.select("_row", _words().alias("words"))
    names = [f"minima_{length}" for length in lengths]
    for length, name in zip(lengths, names, strict=True):
        texts = _with_minima(texts, length, name)
    if names:
        minima = texts.select("_row", F.explode_outer(F.array_distinct(F.concat(*names))).alias("minimum"))
        met = minima.join(windows.select("minimum").distinct(), "minimum")
        met = stored(met.groupBy("_row").agg(F.collect_set("minimum").alias("met")))
        near = docs.select("_row", "text").join(met, "_row").select("_row", "met", _words().alias("words"))
        for length, name in zip(lengths, names, strict=True):
            near = _with_minima(near, length, name)
        candidates = [_candidates(name, length) for length, name in zip(lengths, names, strict=True)]
        near = near.select("_row", "words", F.explode_outer(F.concat(*candidates)).alias("span"))
        near = near.select("_row", "span", _windows("words", F.col("span.start"), F.col("span.length")).alias("passage"))
        hits = (
            near.join(windows.select("passage", "items"), "passage")
            .groupBy("_row")
            .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
            .select("_row", _covered(F.col("spans")).alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
        )
    else:
        hits = docs.select("_row", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    counted = docs.withColumn("n_words", F.coalesce(F.regexp_count(ascii_lower("text"), F.lit(WORDS)), F.lit(0)).cast("bigint"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return counted.join(hits, "_row", "left").select(
        *[F.col(f"`{c}`") for c in kept],
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"),
    )
