"""Nearest vectors by inner product: inverted lists, each scanned a few dimensions at a time.

Vectors are scaled to at most length one and get one more component that fills them up
to exactly one, so the largest inner product is also the smallest distance. They are
then rotated at random. After a rotation, the first dimensions say how near two vectors
are likely to be in all of them: a scan reads one block of columns after the other, and a
candidate leaves it as soon as a hypothesis test finds that it can hardly reach the
neighbours already known. What remains is compared exactly, on the original vectors.

The lists come from clusters of a bounded sample. How many of them a query visits is
measured on the sample as well: few if the vectors form clusters, most if they do not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.llm.common import stored
from staylens.session import ship_package

#: Rows that lists, visits and first bounds are learned from.
SAMPLE_ROWS = 20_000
BOUND_ROWS = 4_000
LIST_ROWS = 2_000
MAX_LISTS = 1_024

#: Share of true neighbours that the visited lists must hold in the sample.
LIST_RECALL = 0.97

BLOCK_COLUMNS = 16
#: Standard deviations by which a partial product must fall short before a candidate is given up.
MARGIN = 2.5

#: Rows of one task's tile: so many candidates meet so many queries.
TILE_ROWS = 8_192
#: Candidates and queries that are compared at once.
CHUNK_ROWS = 1_024
CHUNK_QUERIES = 256


@dataclass
class Index:
    """What the tasks need to know: bounded by the sample, whatever the number of vectors."""

    width: int
    longest: float
    rotation: np.ndarray
    centers: np.ndarray
    visits: int
    sample_ids: np.ndarray
    sample: np.ndarray
    sample_units: np.ndarray

    def unit(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated candidates of length one."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        return np.column_stack([scaled, rest]) @ self.rotation

    def aimed(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated queries of length one. Their last component is zero, so products keep their order."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        scaled /= np.linalg.norm(scaled, axis=1, keepdims=True)
        return np.column_stack([scaled, np.zeros(len(scaled))]) @ self.rotation

    def in_sample(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of each query's ``k`` nearest rows in the sample, fewer if it is small, and their products."""
        products = queries @ self.sample_units.T
        products[ids[:, None] == self.sample_ids] = -np.inf
        k = min(k, len(self.sample))
        near = np.argpartition(-products, k - 1, axis=1)[:, :k]
        return near, np.take_along_axis(products, near, axis=1)


def clustered(vectors: np.ndarray, lists: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Directions around which the vectors gather; an empty cluster starts again at a random vector."""
    centers = vectors[rng.choice(len(vectors), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centers.T, axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        lost = lengths[:, 0] < 1e-9
        sums[lost] = vectors[rng.choice(len(vectors), int(lost.sum()))]
        centers = sums / np.where(lost[:, None], 1, lengths)
    return centers


def needed_visits(vectors: np.ndarray, queries: np.ndarray, centers: np.ndarray, k: int, recall: float) -> int:
    """How many of its nearest lists a query must visit to meet ``recall`` of its neighbours."""
    near = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, : k + 1]
    order = np.argsort(-(queries @ centers.T), axis=1)
    visit = np.empty_like(order)
    np.put_along_axis(visit, order, np.arange(order.shape[1])[None, :], axis=1)
    home = np.argmax(vectors @ centers.T, axis=1)
    return int(np.quantile(np.take_along_axis(visit, home[near], axis=1), recall, method="higher")) + 1


def learned(vectors: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS, max_lists: int = MAX_LISTS, seed: int = 7) -> Index | None:
    """Rotation, lists and bounds from ``sample_rows`` rows of ``vec_id`` and ``vector``, chosen by a hash of the id."""
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x).cast("double")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(x / largest, F.lit(2)))
    rows, width, length = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(largest * F.sqrt(squares))).first()
    if not rows:
        return None
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toArrow()
    ids, values = chosen["vec_id"].to_numpy(), _matrix(chosen["vector"].combine_chunks(), width)
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((width + 1, width + 1)))
    index = Index(width, length, rotation, np.empty(0), 1, ids[:BOUND_ROWS], values[:BOUND_ROWS], np.empty(0))
    sample = index.unit(values)
    index.sample_units = sample[:BOUND_ROWS]
    lists = max(1, min(rows // LIST_ROWS, max_lists, len(sample) // 10))
    index.centers = clustered(sample, lists, rng)
    if lists > 1:
        index.visits = needed_visits(sample, index.aimed(values[:500]), index.centers, k, LIST_RECALL)
    return index


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows in double precision; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    values = np.asarray(vectors.flatten(), np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    full = np.zeros((len(vectors), width))
    full[np.arange(width) < lengths[:, None]] = values
    return full


def _rows(values: pa.Array, rows: int) -> pa.ListArray:
    """The values dealt evenly to ``rows`` lists."""
    width = len(values) // rows if rows else 0
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values)


def least_products(bounds: np.ndarray, share: float, width: int) -> np.ndarray:
    """The product over a ``share`` of the columns below which a neighbour at the bound is unlikely.

    Such a neighbour has ``share * bound`` on average, and a random rotation makes it vary
    with a known deviation. Over all columns only rounding is allowed for.
    """
    limit = np.clip(bounds, -1, 1)
    deviation = np.sqrt((1 + limit**2) * share * (1 - share) / width)
    return np.where(np.isfinite(bounds), share * limit - MARGIN * deviation - 1e-9, -np.inf)


def scan(
    ids: np.ndarray, units: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions (candidate, query) of all pairs that no test gave up; ``bounds`` are products the neighbours reach."""
    width = units.shape[1]
    blocks = [slice(left, min(left + BLOCK_COLUMNS, width)) for left in range(0, width, BLOCK_COLUMNS)]
    bounds = bounds.copy()
    found = []
    for begin in range(0, len(units), CHUNK_ROWS):
        chunk = units[begin : begin + CHUNK_ROWS]
        products = queries[:, blocks[0]] @ chunk[:, blocks[0]].T
        goes_on = products >= least_products(bounds, blocks[0].stop / width, width)[:, None]
        query, candidate = np.nonzero(goes_on & (query_ids[:, None] != ids[begin : begin + CHUNK_ROWS]))
        partial = products[query, candidate]
        for block in blocks[1:]:
            partial += np.einsum("ij,ij->i", queries[query, block], chunk[candidate, block])
            goes_on = partial >= least_products(bounds, block.stop / width, width)[query]
            query, candidate, partial = query[goes_on], candidate[goes_on], partial[goes_on]
        found.append((begin + candidate, query))
        # Queries that met k candidates here know a nearer bound for the next chunk.
        ordered = partial[np.lexsort((-partial, query))]
        met = np.bincount(query, minlength=len(queries))
        many = np.flatnonzero(met >= k)
        bounds[many] = np.maximum(bounds[many], ordered[(np.cumsum(met) - met)[many] + k - 1])
    candidate, query = (np.concatenate(side) for side in zip(*found, strict=True))
    return candidate, query


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products summed column by column, so that equal vectors get equal products to the last bit."""
    total = np.zeros(len(left))
    for column in range(left.shape[1]):
        total += left[:, column] * right[:, column]
    return total


def best_pairs(
    ids: np.ndarray, vectors: np.ndarray, units: np.ndarray, query_ids: np.ndarray, asked: np.ndarray, aimed: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and exact products of each query's ``k`` nearest among these candidates."""
    at, query = scan(ids, units, query_ids, aimed, bounds, k)
    score = exact_products(vectors[at], asked[query])
    order = np.lexsort((ids[at], -score, query))
    query, at, score = query[order], at[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], ids[at[best]], score[best]


def usable(vector: Column | str) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    vector: str = "embedding",
    sample_rows: int = SAMPLE_ROWS,
    max_lists: int = MAX_LISTS,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that the condition ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. A query is no candidate of its own. Unusable vectors (null, zero, or with null or
    non-finite components) and rows without ``vec_id`` take no part. Rows that share a ``vec_id``
    count as one, with the smallest of their vectors; shorter vectors count as if they ended in
    zeros. The search is approximate, but all scores are exact. Lists are learned from
    ``sample_rows`` rows at most; for billions of vectors, raise it together with ``max_lists``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = "array<float>" if vectors.schema[vector].dataType == T.ArrayType(T.FloatType()) else "array<double>"
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col(f"`{vector}`").cast(kind).alias("vector"), queries.alias("asks")
    )
    rows = rows.filter(F.col("vec_id").isNotNull() & usable("vector"))
    rows = stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    index = learned(rows, k, sample_rows, max_lists)
    if index is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width, lists = index.width, len(index.centers)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argmax(index.unit(_matrix(batch["vector"], width)) @ index.centers.T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], [*batch.schema.names, "list"])

    placed = stored(rows.mapInArrow(listed, f"vec_id bigint, vector {kind}, asks boolean, list int"))

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch["vec_id"]), _matrix(batch["vector"], width)
            aimed = index.aimed(vectors)
            near, products = index.in_sample(ids, aimed, k)
            scores = exact_products(np.repeat(vectors, near.shape[1], axis=0), index.sample[near.ravel()])
            known = pa.StructArray.from_arrays([pa.array(index.sample_ids[near.ravel()]), pa.array(scores)], names=["vec_id", "score"])
            bounds = products.min(axis=1) if near.shape[1] == k else np.full(len(ids), -np.inf)
            lists = np.argsort(-(aimed @ index.centers.T), axis=1, kind="stable")[:, : index.visits]
            columns = [batch["vec_id"], batch["vector"], pa.array(bounds), _rows(pa.array(lists.ravel(), pa.int32()), len(ids)), _rows(known, len(ids))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "bound", "lists", "known"])

    asking = stored(
        placed.filter("asks")
        .select("vec_id", "vector")
        .mapInArrow(visiting, f"vec_id bigint, vector {kind}, bound double, lists array<int>, known array<struct<vec_id:bigint,score:double>>")
    )
    # Every query has k neighbours to begin with, and better ones replace them.
    known = asking.select(F.col("vec_id").alias("query_id"), F.inline("known")).filter(F.col("query_id") != F.col("vec_id"))
    asking = asking.select("vec_id", "vector", "bound", F.explode("lists").alias("list"))

    # Both sides of a list are cut into even parts, and every two parts meet in a tile of their own.
    def parts(side: DataFrame) -> list[int]:
        sizes = dict(side.groupBy("list").count().collect())
        return [math.ceil(sizes.get(i, 0) / TILE_ROWS) for i in range(lists)]

    candidate_parts, query_parts = parts(placed), parts(asking)

    def tiled(side: DataFrame, own: list[int], other: list[int], candidates: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(own), F.col("list") + 1)).cast("int")
        others = F.element_at(F.lit(other), F.col("list") + 1)
        meeting = F.explode(F.when(others > 0, F.sequence(F.lit(0), others - 1)))
        names = ("candidate_part", "query_part") if candidates else ("query_part", "candidate_part")
        return side.withColumn(names[0], part).withColumn(names[1], meeting)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not left.num_rows or not right.num_rows:
            return schema.empty_table()
        ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        vectors, asked = (_matrix(side["vector"].combine_chunks(), width) for side in (left, right))
        units, aimed, bounds = index.unit(vectors), index.aimed(asked), right["bound"].to_numpy()
        pairs = []
        for begin in range(0, len(aimed), CHUNK_QUERIES):
            some = slice(begin, begin + CHUNK_QUERIES)
            pairs.append(best_pairs(ids, vectors, units, query_ids[some], asked[some], aimed[some], bounds[some], k))
        return pa.table([np.concatenate(column) for column in zip(*pairs, strict=True)], schema=schema)

    tile = ["list", "candidate_part", "query_part"]
    left = tiled(placed.select("vec_id", "vector", "list"), candidate_parts, query_parts, True).groupBy(*tile)
    right = tiled(asking, query_parts, candidate_parts, False).groupBy(*tile)
    found = left.cogroup(right).applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    # A neighbour that was known and found again has equal rows, and so one rank.
    rank = F.dense_rank().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.union(known).withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()
