"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A document's fingerprint has one bit per hash bit that most of its shingles set, so
similar texts differ in few bits. Fingerprints at most ``MAX_BITS`` apart are linked,
and linked documents form a group.

In 64 dimensions nearly all distances to a vantage point lie close together, so one
tree over all fingerprints would send almost every query into every branch. The
shards therefore overlap: a fingerprint is in 16 shards, each shared with the
fingerprints that agree in one 16-bit block and in one 12-bit block of the rest. Two
fingerprints with at most three different bits meet in at least one. Each shard is
searched by a vantage-point tree of its own, which prunes by triangle bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import stored
from staylens.llm.graph import components
from staylens.session import ship_package

SHINGLE_WORDS = 3
SEED = 42

#: The shards guarantee to find every pair up to this distance.
MAX_BITS = 3

LEAF = 256
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text as a signed number; zero without words.

    A-Z are lower-cased. Repeated shingles count each time; a text shorter than a
    shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1].tolist()
    digest, ends = xxhash.xxh64_intdigest, ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part], strict=True)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def shards(value: Column) -> Column:
    """The 16 shards of a fingerprint: (block, rest block) and the bits that its members share there."""
    keys = []
    for block in range(4):
        own = F.shiftrightunsigned(value, 16 * block).bitwiseAND(0xFFFF)
        low = value.bitwiseAND((1 << 16 * block) - 1)
        high = F.shiftrightunsigned(F.shiftrightunsigned(value, 16 * block), 16)
        rest = F.shiftleft(high, 16 * block).bitwiseOR(low)
        for part in range(4):
            shared = F.shiftrightunsigned(rest, 12 * part).bitwiseAND(0xFFF)
            keys.append(F.shiftleft(own, 16).bitwiseOR(F.shiftleft(shared, 4)).bitwiseOR(F.lit(4 * block + part)))
    return F.array(*keys)


def close_pairs(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs at most ``max_bits`` apart, within ``left`` or between ``left`` and ``right``.

    The first fingerprint is the vantage point. The rest splits at the median distance
    to it; by the triangle inequality only fingerprints within ``max_bits`` of the
    border can have partners on the other side.
    """
    both = right is not None
    if not len(left) or both and not len(right):
        return
    distance = np.bitwise_count(left ^ left[0])
    border = int(np.median(distance))
    inner = distance <= border
    if min(len(left), len(right) if both else LEAF + 1) <= LEAF or inner.all():
        other = right if both else left
        step = max(1, (1 << 22) // len(other))
        for at in range(0, len(left), step):
            a, b = np.nonzero(np.bitwise_count(left[at : at + step, None] ^ other[None, :]) <= max_bits)
            keep = slice(None) if both else a + at < b
            yield left[at + a[keep]], other[b[keep]]
        return
    if both:
        far = np.bitwise_count(right ^ left[0])
        yield from close_pairs(left[inner], right[far <= border + max_bits], max_bits)
        yield from close_pairs(left[~inner], right[far > border - max_bits], max_bits)
    else:
        yield from close_pairs(left[inner], None, max_bits)
        yield from close_pairs(left[~inner], None, max_bits)
        near_in, near_out = inner & (distance > border - max_bits), ~inner & (distance <= border + max_bits)
        yield from close_pairs(left[near_in], left[near_out], max_bits)


def forest(members: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect the members of a shard as all their close pairs do, one per member at most."""
    parent = dict.fromkeys(members.tolist())
    a_side, b_side = [], []

    def root(x: int) -> int:
        while parent[x] is not None:
            if parent[parent[x]] is not None:
                parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in close_pairs(members, None, max_bits):
        for a, b in zip(left.tolist(), right.tolist(), strict=True):
            a_root, b_root = root(a), root(b)
            if a_root != b_root:
                parent[a_root] = b_root
                a_side.append(a)
                b_side.append(b)
    return a_side, b_side


def linked(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all pairs at most ``max_bits`` apart.

    ``fingerprints`` has one column of longs. A group of close fingerprints gives a
    spanning forest per shard, not all its pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    ship_package(fingerprints.sparkSession)
    value = F.col(f"`{fingerprints.columns[0]}`")
    placed = (
        fingerprints.filter(value.isNotNull())
        .select(value.alias("value"))
        .distinct()
        .select("value", F.explode(shards(F.col("value"))).alias("shard"))
        .repartition("shard")
        .sortWithinPartitions("shard")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, value = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                shard = np.concatenate([shard, np.asarray(batch["shard"])])
                value = np.concatenate([value, np.asarray(batch["value"])])
            begins = np.flatnonzero(np.diff(shard, prepend=-1))
            # The last shard of a batch may go on in the next one.
            ends = np.append(begins[1:], len(shard)) if batch is None else begins[1:]
            a_side, b_side = [], []
            for at in np.flatnonzero(ends - begins[: len(ends)] > 1):
                a, b = forest(value[begins[at] : ends[at]], max_bits)
                a_side += a
                b_side += b
            yield pa.RecordBatch.from_arrays([pa.array(a_side, pa.int64()), pa.array(b_side, pa.int64())], ["a", "b"])
            done = ends[-1] if len(ends) else 0
            shard, value = shard[done:], value[done:]

    return placed.mapInArrow(search, "a bigint, b bigint")


def grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    One row per input row. Documents without words share the fingerprint zero and are
    linked like any other. A null ``doc_id`` keeps its row but never names a group; a
    group without any id has a null ``component_id``.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    rows = stored(docs.select("doc_id", prints("text").alias("fingerprint")))
    classes = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = components(linked(classes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    # Fingerprints without close ones are their own group and need no further join.
    member = classes.join(found, "fingerprint")
    smallest = (
        member.select("component", "first_id")
        .union(classes.join(found.select(F.col("component").alias("fingerprint")).distinct(), "fingerprint"))
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    named = found.join(smallest, "component").select("fingerprint", "component_id")
    named = named.union(smallest.select(F.col("component").alias("fingerprint"), "component_id"))
    named = classes.join(named, "fingerprint", "left").select(
        "fingerprint",
        F.when(named["component_id"].isNotNull(), named["component_id"]).otherwise(F.col("first_id")).alias("component_id"),
    )
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
