"""Removes long word passages that already occurred earlier in the corpus.

Every passage of ``span`` words contains a whole reference block: one of the
non-overlapping blocks of ``span / 2`` words that a document is cut into. So an exact
repeat shows up as a reference block that some rolling window of the same length
equals. Blocks and rolling windows meet by hash; only where they hit are the windows
of full length compared, which extends each hit to the whole repeat.

Documents travel once, in chunks of about ``CHUNK_BYTES``. Everything else that moves
is arrays of hashes, one per chunk and bucket, in which each hash occurs once. A
passage that fills a third of the corpus thus costs one hash per chunk.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import ship_package

SPAN_WORDS = 20
CHUNK_BYTES = 400_000
BUCKET_BYTES = 4_000_000

FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

CODES = "bucket int, chunk int, codes binary"
WINDOWS = "bucket int, chunk int, windows binary, checks binary, docs binary"

#: Stands for a null ``doc_id``, so that such documents come before all others.
NO_ID = np.iinfo(np.int64).min


class Chunk:
    """The documents of one chunk in ``doc_id`` order, with a hash per word in one flat array."""

    def __init__(self, rows: pa.Table, span: int):
        ids = [NO_ID if i is None else i for i in rows["doc_id"].to_pylist()]
        texts = [text or b"" for text in rows["text"].cast(pa.binary()).to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.words = [texts[i].split() for i in order]
        self.counts = np.array([len(w) for w in self.words], np.int64)
        digest = xxhash.xxh64_intdigest
        self.hashes = np.fromiter((digest(w) for words in self.words for w in words), np.uint64, int(self.counts.sum()))
        self.ends = np.cumsum(self.counts)
        self.doc = np.repeat(np.arange(len(ids)), self.counts)
        self.place = np.arange(len(self.hashes)) - np.repeat(self.ends - self.counts, self.counts)
        self.starts = np.flatnonzero(self.place + span <= self.counts[self.doc])

    def rolling(self, length: int, factor: np.uint64) -> np.ndarray:
        """A hash of the ``length`` words from each word on; words beyond the chunk's end count as zero."""
        padded = np.concatenate([self.hashes, np.zeros(length, np.uint64)])
        total = np.zeros(len(self.hashes), np.uint64)
        for at in range(length):
            total = total * factor + padded[at : at + len(total)]
        return total ^ (total >> np.uint64(29))


def packed(bucket: np.ndarray, columns: Sequence[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """The buckets that occur, and for each column the bytes of its values per bucket."""
    order = np.argsort(bucket, kind="stable")
    begins = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    arrays = []
    for values in columns:
        offsets = np.append(begins, len(bucket)).astype(np.int32) * values.itemsize
        data = np.ascontiguousarray(values[order])
        arrays.append(pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return bucket[order][begins], arrays


def unpacked(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the number of the row that each came from."""
    parts = [np.frombuffer(v.as_buffer(), dtype) for v in column]
    lengths = [len(p) for p in parts]
    return np.concatenate(parts) if parts else np.empty(0, dtype), np.repeat(np.arange(len(parts)), lengths)


def _table(bucket: np.ndarray, chunk: int | np.ndarray, arrays: list[pa.Array], names: list[str]) -> pa.Table:
    chunks = np.broadcast_to(np.asarray(chunk, np.int32), len(bucket))
    return pa.Table.from_arrays([pa.array(bucket, pa.int32()), pa.array(chunks, pa.int32()), *arrays], ["bucket", "chunk", *names])


def _anchor_codes(chunk: Chunk, block: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, bucket and 30-bit code (in the upper bits of 32) of every block-long window."""
    long_enough = (chunk.place + block <= chunk.counts[chunk.doc]) & (chunk.counts[chunk.doc] >= 2 * block)
    at = np.flatnonzero(long_enough)
    hashes = chunk.rolling(block, FIRST)[at]
    return at, ((hashes & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32) & ~np.uint32(3)


def deduplicated(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` after removing repeated passages.

    A word goes if it lies in a run of ``span`` words that also starts earlier: in a
    document with a smaller ``doc_id`` or further up in the same one. All runs are
    judged on the input. ``text`` holds the remaining words joined by single blanks.
    Null texts have no words. Null ids come before all others; rows with the same id
    are ordered by text. Other columns are ignored.
    """
    if span < 2 or span % 2:
        raise ValueError("span must be even and positive")
    ship_package(docs.sparkSession)
    block = span // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = math.ceil((size + 1) / CHUNK_BYTES), math.ceil((size + 1) / BUCKET_BYTES)
    key = F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text"))
    placed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int").alias("chunk")
    ).repartition("chunk")

    def anchors(rows: pa.Table) -> pa.Table:
        """Distinct window codes; the low bits say: a reference block, occurs again in this chunk."""
        chunk = Chunk(rows, span)
        at, bucket, code = _anchor_codes(chunk, block, buckets)
        combined = bucket.astype(np.uint64) << np.uint64(32) | code
        distinct, inverse, count = np.unique(combined, return_inverse=True, return_counts=True)
        reference = np.zeros(len(distinct), bool)
        reference[inverse[chunk.place[at] % block == 0]] = True
        codes = (distinct & np.uint64(0xFFFFFFFF)).astype(np.uint32) | reference * np.uint32(2) | (count > 1) * np.uint32(1)
        owner, arrays = packed((distinct >> np.uint64(32)).astype(np.int64), [codes])
        return _table(owner, rows["chunk"][0].as_py(), arrays, ["codes"])

    def meet(rows: pa.Table) -> pa.Table:
        """Codes of reference blocks that occur more than once in the corpus, for each chunk that has them."""
        codes, row = unpacked(rows["codes"], np.uint32)
        order = np.argsort(codes, kind="stable")
        codes, row = codes[order], row[order]
        begins = np.flatnonzero(np.diff(codes >> np.uint32(2), prepend=np.uint32(0xFFFFFFFF)))
        if len(begins):
            sizes = np.diff(begins, append=len(codes))
            flags = np.bitwise_or.reduceat(codes & np.uint32(3), begins)
            hit = np.repeat((flags & 2 > 0) & ((sizes > 1) | (flags & 1 > 0)), sizes)
            codes, row = codes[hit] & ~np.uint32(3), row[hit]
        owner, arrays = packed(row, [codes])
        chunk = np.asarray(rows["chunk"])[owner]
        return _table(np.full(len(owner), rows["bucket"][0].as_py()), chunk, arrays, ["codes"])

    def extend(rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Full-length windows around hits: the first of each kind in this chunk."""
        if not rows.num_rows or not hits.num_rows:
            return _table(np.empty(0), 0, [pa.array([], pa.binary())] * 3, ["windows", "checks", "docs"])
        chunk = Chunk(rows, span)
        at, bucket, code = _anchor_codes(chunk, block, buckets)
        codes, row = unpacked(hits["codes"], np.uint32)
        wanted = np.asarray(hits["bucket"]).astype(np.uint64)[row] << np.uint64(32) | codes
        hit = np.zeros(len(chunk.hashes) + span, np.int64)
        hit[at[np.isin(bucket.astype(np.uint64) << np.uint64(32) | code, wanted)] + 1] = 1
        before = np.cumsum(hit)
        starts = chunk.starts[before[chunk.starts + block + 1] > before[chunk.starts]]
        windows, first = np.unique(chunk.rolling(span, FIRST)[starts], return_index=True)
        first = starts[first]
        checks = chunk.rolling(span, SECOND)[first]
        owner, arrays = packed((windows % np.uint64(buckets)).astype(np.int64), [windows, checks, chunk.ids[chunk.doc[first]]])
        return _table(owner, rows["chunk"][0].as_py(), arrays, ["windows", "checks", "docs"])

    def earlier(rows: pa.Table) -> pa.Table:
        """Windows of each chunk that another chunk has in an earlier document."""
        windows, row = unpacked(rows["windows"], np.uint64)
        checks, docs = unpacked(rows["checks"], np.uint64)[0], unpacked(rows["docs"], np.int64)[0]
        order = np.lexsort((np.asarray(rows["chunk"])[row], docs, checks, windows))
        windows, checks, row = windows[order], checks[order], row[order]
        again = np.zeros(len(windows), bool)
        again[1:] = (windows[1:] == windows[:-1]) & (checks[1:] == checks[:-1])
        owner, arrays = packed(row[again], [windows[again]])
        return _table(np.full(len(owner), rows["bucket"][0].as_py()), np.asarray(rows["chunk"])[owner], arrays, ["codes"])

    def cut(rows: pa.Table, seen: pa.Table) -> pa.Table:
        """The documents without the words of repeated windows."""
        chunk = Chunk(rows, span)
        windows = chunk.rolling(span, FIRST)[chunk.starts]
        repeated = np.ones(len(windows), bool)
        repeated[np.unique(windows, return_index=True)[1]] = False
        repeated |= np.isin(windows, unpacked(seen["codes"], np.uint64)[0])
        change = np.zeros(len(chunk.hashes) + 1, np.int64)
        np.add.at(change, chunk.starts[repeated], 1)
        np.add.at(change, chunk.starts[repeated] + span, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.bincount(chunk.doc[gone], minlength=len(chunk.ids))
        texts, end = [], 0
        for words, n in zip(chunk.words, removed, strict=True):
            start, end = end, end + len(words)
            kept = [w for w, g in zip(words, gone[start:end].tolist(), strict=True) if not g] if n else words
            texts.append(b" ".join(kept))
        ids = pa.array(chunk.ids, pa.int64(), mask=chunk.ids == NO_ID)
        return pa.table(
            {"doc_id": ids, "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": chunk.counts, "n_removed": removed}
        )

    def by_chunk(side: DataFrame):
        return placed.groupBy("chunk").cogroup(side.groupBy("chunk"))

    hits = placed.groupBy("chunk").applyInArrow(anchors, CODES).groupBy("bucket").applyInArrow(meet, CODES)
    seen = by_chunk(hits).applyInArrow(extend, WINDOWS).groupBy("bucket").applyInArrow(earlier, CODES)
    return by_chunk(seen).applyInArrow(cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")
