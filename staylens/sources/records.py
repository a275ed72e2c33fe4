"""Reads separated text whose quoted fields may hold line breaks, with many tasks per file.

A block of a file may begin inside a quoted field, and then its first line break ends no
record. Whether it does follows from the number of quotes before it. One scan counts the
quotes of every block, a running total over these few numbers gives each block its start,
and a second scan puts lines together to records. A record that crosses the border of two
blocks leaves a piece in each; only such pieces are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import ship_package

PIECES = "file string, block bigint, header boolean, continues boolean, unfinished boolean, record binary"

#: Windows code page 1252 differs from ISO-8859-1 in these 32 places; five of them are unused.
WINDOWS_PLACES = "".join(map(chr, range(0x80, 0xA0)))
WINDOWS_CHARACTERS = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xA0))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins lines that begin inside a quoted field to the line before them, block by block."""
    waiting, file, block, quotes = None, None, None, 0
    for batch in chain(batches, [None]):
        if batch is None:
            rows = waiting
        elif not batch.num_rows:
            continue
        else:
            files, blocks = batch["file"], np.asarray(batch["block"])
            fresh = np.ones(batch.num_rows, bool)
            fresh[1:] = (blocks[1:] != blocks[:-1]) | np.asarray(pc.not_equal(files[1:], files[:-1]))
            fresh[0] = (files[0].as_py(), blocks[0]) != (file, block)
            before = np.cumsum(np.asarray(batch["quotes"])) - np.asarray(batch["quotes"])
            # Quotes since the block began, some of them perhaps in earlier batches.
            begins = np.where(fresh, before, -quotes if not fresh[0] else 0)
            inside = (before - np.maximum.accumulate(begins) + np.asarray(batch["start"])) % 2 == 1
            quotes = int(before[-1] + batch["quotes"][-1].as_py() - np.maximum.accumulate(begins)[-1])
            file, block = files[-1].as_py(), blocks[-1]
            rows = pa.table({
                "file": files, "block": batch["block"], "value": batch["value"],
                "fresh": fresh, "inside": inside, "odd": np.asarray(batch["quotes"]) % 2 == 1,
            })
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        if rows is None:
            return
        first = np.flatnonzero(rows["fresh"].to_numpy() | ~rows["inside"].to_numpy())
        if batch is not None:
            # The last record may go on in the next batch.
            waiting, rows, first = rows.slice(first[-1]), rows.slice(0, first[-1]), first[:-1]
        if rows.num_rows:
            last = np.append(first[1:], rows.num_rows) - 1
            lines = pa.ListArray.from_arrays(np.append(first, rows.num_rows).astype(np.int32), rows["value"].combine_chunks())
            inside = rows["inside"].to_numpy()
            begun = rows.take(first)
            yield pa.RecordBatch.from_arrays(
                [
                    begun["file"].combine_chunks(),
                    begun["block"].combine_chunks(),
                    pc.and_(begun["fresh"], pc.equal(begun["block"], 0)).combine_chunks(),
                    pa.array(inside[first]),
                    pa.array(inside[last] != rows["odd"].to_numpy()[last]),
                    pc.binary_join(lines, b"\n"),
                ],
                ["file", "block", "header", "continues", "unfinished", "record"],
            )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``record`` as bytes, and ``header`` for the first one of each file.

    Records end with a line feed, or with a carriage return and a line feed. Quotes stand around
    fields and doubled inside them, nowhere else. Empty lines are no records. A field whose
    closing quote is missing reaches to the end of its file.
    """
    ship_package(spark)
    value = F.col("value").cast("binary")
    bare = F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.octet_length("value") - bare).cast("long").alias("quotes"),
        value.alias("value"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    starts = counts.select("file", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("start"))
    # One row per block of the input, so it is small; and a broadcast leaves the lines in their order.
    pieces = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "start", "quotes", "value").mapInArrow(_pieces, PIECES)

    parted = F.col("continues") | F.col("unfinished")
    order = Window.partitionBy("file").orderBy("block", F.desc("continues"))
    numbered = pieces.filter(parted).withColumn("number", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(order))
    listed = F.array_sort(F.collect_list(F.struct("block", (~F.col("continues")).alias("later"), "record")))
    # Hexadecimal text joins bytes of any character set.
    joined = F.unhex(F.array_join(F.transform(listed, lambda piece: F.hex(piece["record"])), "0A"))
    whole = numbered.groupBy("file", "number").agg(joined.alias("record"), F.max("header").alias("header"))
    records = pieces.filter(~parted).select("record", "header").union(whole.select("record", "header"))
    return records.filter(F.octet_length("record") > 0).filter(F.col("record") != F.lit(b"\r"))


def decoded(record: Column | str, encoding: str = "UTF-8") -> Column:
    """Bytes as text; besides Spark's own character sets, ``windows-1252`` is known."""
    if encoding.lower() in ("windows-1252", "cp1252"):
        return F.translate(F.decode(record, "ISO-8859-1"), WINDOWS_PLACES, WINDOWS_CHARACTERS)
    return F.decode(record, encoding)


def read_separated(
    spark: SparkSession, path: str, schema: T.StructType | None = None, separator: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Reads separated text with a header line; without a schema, the header names the columns and all are text.

    Texts arrive unchanged, outer blanks included. A field with nothing in it, not even quotes, is NULL.
    """
    records = read_records(spark, path).withColumn("record", F.regexp_replace(decoded("record", encoding), "\r$", ""))
    options = {"sep": separator, "escape": '"', "nullValue": "\u0000", "emptyValue": ""}
    if schema is None:
        header = records.filter("header").first()["record"]
        width = header.count(separator) + 1
        texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
        names = spark.range(1).select(F.from_csv(F.lit(header), texts.simpleString()[7:-1].replace(":", " "), options).alias("names")).first()["names"]
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names if name is not None])
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return records.filter("NOT header").select(F.from_csv("record", columns, options).alias("row")).select("row.*")
