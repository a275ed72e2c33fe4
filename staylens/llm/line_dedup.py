"""Drops lines that recur across documents, also when parts of them vary.

Lines are parsed like log messages, in a tree of fixed depth: first by their number of
tokens, then by their two leading tokens. Numbers count as equal. A line that recurs as it
is needs no more. The others meet in the leaves of the tree: at each position, tokens that
many documents have there are fixed, and the rest is a variable field. What is fixed makes
the line's template. A recurring template is boilerplate; its lines stay in the first
document and go from the others.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.common import stored

MIN_DOCUMENTS = 5

#: Nobody writes a line of so many tokens twice: it is a copy from the second document on.
LONG_LINE_TOKENS = 50

#: Shorter lines, such as a closing brace or a heading, recur for good reasons.
MIN_TOKENS = 3

#: In shorter lines, one variable field leaves too little to tell a template by.
MIN_VARIED_TOKENS = 5

#: A template is at least this much of its line, so that common words alone make none.
FIXED_PERCENT = 60


#: Bits of the filters that spare rows the way to a join. Their size is fixed: when they fill up, they spare fewer.
FILTER_BITS = 1 << 23


def possible_member(hashes: DataFrame) -> Callable[[Column], Column]:
    """A quick test whether a hash may occur in the one column of ``hashes``; it never misses one that does."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))
    words = hashes.groupBy(F.floor(place / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words.collect():
        bits[row["word"]] = row["bits"]
    table = F.from_json(F.lit(json.dumps(bits.tolist())), "array<bigint>")

    def test(value: Column) -> Column:
        at = F.pmod(value, F.lit(FILTER_BITS))
        return F.getbit(F.get(table, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1

    return test


def masked(line: Column | str) -> Column:
    """A line without its outer blanks, every number replaced by 0. Single blanks separate its tokens."""
    return F.regexp_replace(F.trim(line, F.lit(" \t\r\x0b\x0c")), "[0-9]+", "0")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``key`` of every recurring line, and ``first_id``, the smallest ``doc_id`` with its template.

    Rows that share a ``doc_id`` count as one document; rows without one count as one that comes last.
    """
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", masked("line").alias("line"))
    size = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    leaf = F.xxhash64(size, F.substring_index("line", " ", 2))
    found = lines.select("doc_id", F.xxhash64("line").alias("key"), leaf.alias("leaf"), size.alias("size"))
    found = found.filter(F.col("size") >= MIN_TOKENS).distinct()
    keys = stored(found.groupBy("key", "leaf", "size").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_id")))
    enough = F.when(F.col("size") >= LONG_LINE_TOKENS, min(2, min_documents)).otherwise(min_documents)
    exact = keys.filter(F.col("documents") >= enough).select("key", "first_id")

    in_leaf = F.sum("documents").over(Window.partitionBy("leaf"))
    rare = keys.filter((F.col("documents") < enough) & (F.col("size") >= MIN_VARIED_TOKENS))
    shared = rare.withColumn("in_leaf", in_leaf).filter(F.col("in_leaf") >= min_documents)
    line = ["key", "leaf", "size", "documents", "first_id"]
    shared = stored(shared.select(*line))
    parsed = lines.withColumn("key", F.xxhash64("line")).filter(possible_member(shared.select("key"))(F.col("key"))).join(shared, "key")
    parsed = parsed.groupBy(*line).agg(F.any_value("line").alias("text"))
    placed = parsed.select(*line, F.posexplode(F.split("text", " ")).alias("place", "token"))
    fixed = F.sum("documents").over(Window.partitionBy("leaf", "place", "token")) >= min_documents
    template = F.xxhash64(F.array_sort(F.collect_list(F.when(F.col("fixed"), F.struct("place", "token")))))
    generalised = placed.withColumn("fixed", fixed).groupBy(*line).agg(template.alias("template"), F.count_if("fixed").alias("n_fixed"))
    alike = Window.partitionBy("leaf", "template")
    varied = (
        generalised.filter(100 * F.col("n_fixed") >= FIXED_PERCENT * F.col("size"))
        .select("key", F.sum("documents").over(alike).alias("documents"), F.min("first_id").over(alike).alias("first_id"))
        .filter(F.col("documents") >= min_documents)
    )
    return exact.union(varied.select("key", "first_id"))


def deduplicated(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without recurring lines, with ``n_dropped_lines`` added (replacing a column of that name).

    A line goes if its template occurs in at least ``min_documents`` documents, or a line of
    ``LONG_LINE_TOKENS`` in two, unless the document is the one with the smallest ``doc_id`` among
    them. Lines of fewer than ``MIN_TOKENS`` stay. Null texts stay null, equal rows stay as many as
    they are, and all other columns are passed on.
    """
    text_key = F.xxhash64("doc_id", "text")
    recurring = stored(recurring_lines(docs.select("doc_id", "text"), min_documents))
    lines = docs.select("doc_id", text_key.alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select("doc_id", "text_key", "place", F.xxhash64(masked("line")).alias("key"))
    found = lines.filter(possible_member(recurring.select("key"))(F.col("key"))).join(recurring, "key")
    later = F.col("first_id").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    dropped = stored(found.filter(later).groupBy("text_key").agg(F.collect_set("place").alias("places")))

    # Only documents that lose lines need to travel.
    kept = [c for c in docs.columns if c.lower() != "n_dropped_lines"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text_key.alias("text_key"))
    loses = F.coalesce(possible_member(dropped.select("text_key"))(F.col("text_key")), F.lit(False))
    changed = rows.filter(loses).join(dropped, "text_key", "left")
    parts = F.split("row.text", "\n")
    remaining = F.filter(parts, lambda line, place: ~F.array_contains("places", place))
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(remaining, "\n"))
    lost = F.when(F.col("places").isNull(), 0).otherwise(F.size("places"))

    def result(part: DataFrame, text: Column, lost: Column) -> DataFrame:
        columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in kept]
        return part.select(*columns, lost.cast("bigint").alias("n_dropped_lines"))

    return result(changed, text, lost).union(result(rows.filter(~loses), F.col("row.text"), F.lit(0)))
