"""Shows how document filters interact: what each removes, depending on the filters before it.

Word counts come from a document-term matrix. Every shard of documents numbers its own
words first; only the distinct words of the shards travel to build one dictionary for
the whole corpus, and the shards then take over its numbers. A shard is stored in
compressed sparse rows: a document's length is the sum of its row, and its vocabulary
the number of its entries.

The audit itself never handles single documents: equal outcomes are counted first, and
all orders of the filters are played through on these counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.common import stored
from staylens.session import ship_package

#: Text of one shard. The larger the shards, the fewer times a word is listed anew.
SHARD_BYTES = 8_000_000

#: Dictionary rows that are sorted back to their shards at once.
NUMBERED_ROWS = 2_000_000

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
FILTERS = "ABCDE"


def compressed_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row starts, columns and counts of the texts' document-term matrix, and the word of each column."""
    # Blanks at either end leave empty pieces behind. They are no entries, only a word without any.
    pieces = pc.ascii_split_whitespace(texts)
    owner, pieces = np.asarray(pc.list_parent_indices(pieces)), pc.list_flatten(pieces)
    filled = np.asarray(pc.greater(pc.binary_length(pieces), 0))
    coded = pieces.dictionary_encode()
    words = coded.dictionary
    entries = owner[filled].astype(np.int64)
    entries *= max(len(words), 1)
    entries += np.asarray(coded.indices)[filled]
    entries, counts = np.unique(entries, return_counts=True)
    starts = np.searchsorted(entries, np.arange(len(texts) + 1) * max(len(words), 1))
    return starts, entries % max(len(words), 1), counts, words


def _shards(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.Table]:
    """All rows in stretches of about ``SHARD_BYTES`` of text; a longer text has a stretch of its own."""
    waiting, size = [], 0
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), np.int64)
        before = (size + np.cumsum(sizes)) // SHARD_BYTES
        borders = [*np.flatnonzero(np.diff(before, prepend=0)).tolist(), batch.num_rows]
        for begin, end in zip([0, *borders], borders, strict=False):
            if begin in borders and waiting:
                yield pa.Table.from_batches(waiting).combine_chunks()
                waiting = []
            if end > begin:
                waiting.append(batch.slice(begin, end - begin))
        size = (size + int(sizes.sum())) % SHARD_BYTES
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the words of a sorted partition; each shard gets back its columns and their numbers as arrays.

    The partition's number comes first in a word's number, so all partitions together make one dictionary.
    """
    number, last = (TaskContext.get().partitionId() << 33) - 1, None
    waiting, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            words = batch["word"]
            fresh = np.ones(batch.num_rows, bool)
            fresh[1:] = np.asarray(pc.not_equal(words[1:], words[:-1]))
            fresh[0] = words[0].as_py() != last
            ids = number + np.cumsum(fresh)
            number, last = int(ids[-1]), words[-1].as_py()
            waiting.append((np.asarray(batch["shard"]), np.asarray(batch["column"]), ids))
            size += batch.num_rows
        if waiting and (batch is None or size >= NUMBERED_ROWS):
            shard, column, ids = (np.concatenate(side) for side in zip(*waiting, strict=True))
            order = np.argsort(shard, kind="stable")
            begins = np.flatnonzero(np.diff(shard[order], prepend=-1))
            offsets = pa.array(np.append(begins, len(order)), pa.int32())
            arrays = [pa.ListArray.from_arrays(offsets, pa.array(values[order])) for values in (column, ids)]
            yield pa.RecordBatch.from_arrays([pa.array(shard[order][begins]), *arrays], ["shard", "columns", "word_ids"])
            waiting, size = [], 0


def term_matrix(docs: DataFrame, text: str = "text") -> DataFrame:
    """The document-term matrix in shards, one row each: ``rows``, ``row_starts``, ``word_ids`` and ``counts``.

    ``rows`` holds the other columns of the shard's documents. Document ``i`` has the entries
    from ``row_starts[i]`` up to ``row_starts[i + 1]``. ``word_ids`` number the distinct words
    of all documents. Words are what blanks, tabs and line ends separate; a null text has none.
    """
    ship_package(docs.sparkSession)
    carried = T.StructType([field for field in docs.schema if field.name != text])
    rows = F.struct(*[F.col(f"`{field.name}`") for field in carried]).alias("rows")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, "text"):
            rows, texts = (shard[name].combine_chunks() for name in ("rows", "text"))
            starts, columns, counts, words = compressed_rows(pc.fill_null(texts, ""))
            values = [rows, pa.array(starts, pa.int32()), pa.array(columns, pa.int32()), pa.array(counts, pa.int32()), words]
            names = ["rows", "row_starts", "columns", "counts", "words"]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(v)], v) for v in values], names)

    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType().add("rows", T.ArrayType(carried))
    schema = schema.add("row_starts", numbers).add("columns", numbers).add("counts", numbers).add("words", T.ArrayType(T.StringType()))
    shards = stored(
        docs.select(rows, F.col(f"`{text}`").alias("text"))
        .mapInArrow(count, schema)
        .withColumn("shard", F.monotonically_increasing_id()),
        compression="zstd",
        rows_per_file=1,
    )

    # One row per shard and word, so even the most frequent word is a small part of the whole.
    words = shards.select("shard", F.posexplode("words").alias("column", "word"))
    numbered = words.repartition("word").sortWithinPartitions("word").mapInArrow(
        _numbered, "shard bigint, columns array<int>, word_ids array<bigint>"
    )
    numbering = numbered.groupBy("shard").agg(F.collect_list(F.struct("columns", "word_ids")).alias("numbering"))
    encoded = shards.drop("words").join(numbering, "shard", "left")

    def renumber(shard: pa.Table) -> pa.Table:
        columns, numbering = (shard[name].combine_chunks().flatten() for name in ("columns", "numbering"))
        at, word_ids = (np.asarray(numbering.field(name).flatten()) for name in ("columns", "word_ids"))
        ids = np.zeros(len(at), np.int64)
        ids[at] = word_ids
        word_ids = pa.ListArray.from_arrays([0, len(columns)], pa.array(ids[np.asarray(columns)], pa.int64()))
        return shard.select(["rows", "row_starts"]).append_column("word_ids", word_ids).append_column("counts", shard["counts"])

    # A group is a single shard, so that no task holds several of them at once.
    final = T.StructType().add("rows", shards.schema["rows"].dataType).add("row_starts", numbers)
    return encoded.groupBy("shard").applyInArrow(renumber, final.add("word_ids", T.ArrayType(T.LongType())).add("counts", numbers))


def row_totals(matrix: DataFrame) -> DataFrame:
    """One row per document: its other columns, ``n_words`` (row sum) and ``n_distinct`` (entries in the row)."""
    carried = matrix.schema["rows"].dataType.elementType

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                shard = batch.slice(at, 1)
                starts = np.asarray(shard["row_starts"].flatten(), np.int64)
                sums = np.r_[0, np.cumsum(np.asarray(shard["counts"].flatten(), np.int64))]
                rows = shard["rows"].flatten()
                values = [*rows.flatten(), pa.array(np.diff(sums[starts])), pa.array(np.diff(starts))]
                yield pa.RecordBatch.from_arrays(values, [*carried.names, "n_words", "n_distinct"])

    totals = T.StructType([*carried, T.StructField("n_words", T.LongType()), T.StructField("n_distinct", T.LongType())])
    return matrix.select("rows", "row_starts", "counts").mapInArrow(total, totals)


def _bits(failures: Sequence[Column]) -> Column:
    """The failed filters as one number: bit ``i`` for the ``i``-th."""
    return reduce(Column.bitwiseOR, [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures)])


def outcomes(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """How many documents of each ``part`` share the same ``failed`` filters, ``good`` and ``toxic`` labels.

    Bits 0 to 4 of ``failed`` stand for: too short; too few distinct words; too many capitals;
    a symbol of code or markup; the same text under a smaller ``doc_id``. A null text is an
    empty one, a null ``part`` an empty name. Repeated rows count each, and are no copies of
    themselves; a null ``doc_id`` is greater than all others. Documents without a label are
    neither good nor toxic, those with several are what any of them says.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = docs.select(
        F.col("text"),
        F.col("doc_id"),
        F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)).alias("capitals"),
        text.rlike(r"[#$%&*|]").alias("symbols"),
    )
    failures = [
        F.col("n_words") < MIN_WORDS,
        100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        F.col("capitals"),
        F.col("symbols"),
    ]
    judged = row_totals(term_matrix(rows)).select("doc_id", "part", "digest", _bits(failures).alias("failed"))
    by_id = judged.groupBy("doc_id", "part", "digest", "failed").agg(F.count("*").alias("n"))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")
    )
    labelled = by_id.join(marks, "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", "n", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    )

    # Copies are counted per text before they meet, so a text that fills a third of the corpus costs a few rows.
    outcome = ("part", "failed", "good", "toxic")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    copies = labelled.groupBy("digest", *outcome).agg(F.sum("n").alias("n"), F.min(F.struct(place.alias("place"), "n")).alias("first"))
    smallest = F.min("first.place").over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first.place") == F.col("smallest"), F.col("first.n")).otherwise(0)
    firsts = F.when(F.col("smallest.unnamed"), F.col("n")).otherwise(firsts)
    counted = copies.withColumn("smallest", smallest).select(*outcome, "n", firsts.alias("firsts"))
    both = F.explode(
        F.array(
            F.struct(F.col("failed"), F.col("firsts").alias("n")),
            F.struct(F.col("failed").bitwiseOR(F.lit(16)).alias("failed"), (F.col("n") - F.col("firsts")).alias("n")),
        )
    )
    return (
        counted.select("part", "good", "toxic", both.alias("row"))
        .groupBy("part", "row.failed", "good", "toxic")
        .agg(F.sum("row.n").alias("n"))
        .filter("n > 0")
    )


def interactions(counted: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every place of every order, from counts as ``outcomes`` returns them.

    One row per ``part``, ``filter_order`` and ``step``. ``kept`` counts the documents left
    after the step and ``removed`` those it takes; ``redundant`` ones would fail too but went
    earlier, and ``unique_fails`` fail no other filter. ``shapley`` is what the step's filter
    removes over all orders together: divided by their number, its fair share.
    """
    orders = F.explode(F.array(*[F.lit("".join(order)) for order in permutations(filters)]))
    played = counted.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    bits = [(F.col("failed").bitwiseAND(1 << i) != 0, F.lit(name)) for i, name in enumerate(filters)]
    fails = reduce(Column.__or__, [failed & (letter == name) for failed, name in bits])
    gone = reduce(Column.__or__, [failed & F.contains(before, name) for failed, name in bits])
    only = reduce(Column.__or__, [(F.col("failed") == 1 << i) & (letter == name) for i, (_, name) in enumerate(bits)])

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint")

    steps = played.withColumns({"letter": letter, "fails": fails, "gone": gone, "only": only})
    removed = F.col("fails") & ~F.col("gone")
    table = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"),
        total(removed).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"),
        total(F.col("only")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"),
    )
    shares = table.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return table.join(shares, ["part", "letter"]).drop("letter")
