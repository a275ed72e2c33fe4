"""WARC archives of web pages, and a fixity audit that finds where two replicas differ.

The audit hashes every record and combines the hashes in file order into a tree:
records, ranges of ``RANGE_BYTES`` in a file, files, archive. Replicas are compared from
the root down, and only branches that differ are followed, so a sound replica costs one
comparison and damage is located to the record. There, records are matched by their ids,
so a record that is missing, added or longer doesn't affect those behind it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.common import stored
from staylens.session import ship_package

RANGE_BYTES = 1 << 20

#: Bounds the size of an archive file, which a task reads as a whole.
PAGES_PER_FILE = 2_000

END = "\r\n\r\n"
LENGTH = re.compile(rb"^content-length:\s*(\d{1,18})\s*$", re.I | re.M)

#: Compressed bytes that are unpacked at a time.
PIECE = 1 << 16


def written(pages: DataFrame, folder: str) -> str:
    """Writes ``page_id``, ``url`` and ``html`` as WARC resource records into compressed files.

    Null urls and pages are written as empty ones. The folder must not exist yet.
    """
    html, url = F.coalesce("html", F.lit("")), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "")
    record = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.lit("WARC-Type: resource"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.octet_length(html).cast("string")),
        F.lit(""),
        html,
    )
    writer = pages.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)
    return folder


def unpacked(content: memoryview) -> tuple[bytearray, bool]:
    """The data of a gzip file as far as it can be read, and whether that is all of it."""
    reader, data = zlib.decompressobj(31), bytearray()
    for at in range(0, len(content), PIECE):
        piece, before = content[at : at + PIECE], reader.copy()
        try:
            data += reader.decompress(piece)
        except zlib.error:
            # What the piece holds before the damage is read byte by byte.
            try:
                for i in range(len(piece)):
                    data += before.decompress(piece[i : i + 1])
            except zlib.error:
                return data, False
    return data, reader.eof or not len(content)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """``file``, ``offset`` (in the uncompressed file), ``record_id`` and ``sha256`` of every record.

    ``file`` is the file's number in the archive. Bytes that are no record, such as the
    rest of a damaged file, count as one record without an id.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    number = F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)\.", 1).cast("int") * 100_000
    number = number + F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)\.", 2).cast("int")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            for file, content in zip(batch["file"].to_pylist(), batch["content"], strict=True):
                data, whole = unpacked(memoryview(content.as_buffer()))
                at, rows = 0, []
                while at < len(data):
                    head = data.find(b"\r\n\r\n", at)
                    length = LENGTH.search(data, at, head) if head >= 0 else None
                    end = head + 4 + int(length[1]) + len(END) if length else None
                    if end is None or end > len(data):
                        break
                    name = re.search(rb"^warc-record-id:\s*(\S*)", data[at:head], re.I | re.M)
                    rows.append((file, at, name and name[1].decode(errors="replace"), sha256(data[at:end]).hexdigest()))
                    at = end
                if at < len(data) or not whole:
                    rows.append((file, at, None, sha256(data[at:]).hexdigest()))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                types = (pa.int64(), pa.int64(), pa.string(), pa.string())
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["file", "offset", "record_id", "sha256"])

    named = files.select(number.cast("bigint").alias("file"), "content")
    return named.mapInArrow(parse, "file bigint, offset bigint, record_id string, sha256 string")


def _combined(order: str) -> Column:
    """Hash over the children's hashes in order."""
    children = F.array_sort(F.collect_list(F.struct(order, "sha256")))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat(c[order].cast("string"), c["sha256"])), ""), 256).alias("sha256")


def tree(found: DataFrame) -> dict[str, DataFrame]:
    """The levels of an archive's hash tree; each is a stored table."""
    leaves = stored(found.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES)))
    ranges = stored(leaves.groupBy("file", "range").agg(_combined("offset")))
    files = stored(ranges.groupBy("file").agg(_combined("range")))
    return {"records": leaves, "ranges": ranges, "files": files, "root": files.agg(_combined("file"))}


def _differing(first: DataFrame, second: DataFrame, keys: list[str]) -> DataFrame:
    second = second.select(*keys, F.col("sha256").alias("other"))
    both = first.select(*keys, "sha256").join(second, keys, "full")
    return both.filter(~F.col("sha256").eqNullSafe(F.col("other")))


def audit(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Records that are damaged in, or missing from, one of two replicas.

    A record that has only moved, also to another file, is sound. Of equal records, the
    last ones count as missing. Bytes without an id are matched by their place.
    Returns ``file``, ``offset``, ``record_id`` (as the first replica has it, else the
    second) and ``status``: ``differs``, ``only_first`` or ``only_second``.
    """
    ids = [side["records"].select("file", "range", "offset", "record_id", "sha256") for side in (first, second)]
    if first["root"].first() == second["root"].first():
        ids = [side.limit(0) for side in ids]
    files = _differing(first["files"], second["files"], ["file"]).select("file")
    ranges = [side["ranges"].join(files, "file", "left_semi") for side in (first, second)]
    ranges = _differing(*ranges, ["file", "range"]).select("file", "range")
    left, right = (side.join(ranges, ["file", "range"], "left_semi").withColumn("side", F.lit(sign)) for side, sign in zip(ids, (1, -1), strict=True))
    name = F.coalesce("record_id", F.concat_ws(" ", "file", "offset"))
    both = left.union(right).withColumn("name", name)
    surplus = both.groupBy("name", "sha256").agg(F.sum("side").alias("surplus")).filter("surplus != 0")
    last = Window.partitionBy("name", "sha256", "side").orderBy(F.desc("file"), F.desc("offset"))
    unmatched = both.join(surplus, ["name", "sha256"]).withColumn("n", F.row_number().over(last)).filter("n <= side * surplus")
    occurrence = F.row_number().over(Window.partitionBy("name", "side").orderBy("file", "offset"))
    place = F.struct("file", "offset", "record_id")
    sides = [F.max(F.when(F.col("side") == sign, place)).alias(alias) for sign, alias in ((1, "one"), (-1, "other"))]
    pairs = unmatched.withColumn("occurrence", occurrence).groupBy("name", "occurrence").agg(*sides)
    status = F.when(F.col("other").isNull(), "only_first").when(F.col("one").isNull(), "only_second").otherwise("differs")
    return pairs.select(F.coalesce("one", "other").alias("place"), status.alias("status")).select("place.*", "status")
