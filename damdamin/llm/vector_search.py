"""Exact search for the vectors with the largest inner products.

A score is the sum of two parts: that of most dimensions (the head) and that of the last
ones (the tail).  Three phases, each over all candidates, find the ``k`` best of every query:

1.  Each task lists the best candidates by head score and resolves their whole scores.  The
    k-th best score of all lists is a safe cutoff: the result cannot lie below it.
2.  The cutoff is broadcast, the same for all tasks.  A tail score is at most the product of
    the lengths of both tails, so head scores that stay below the cutoff even with this are
    left out; the others are sufficient.
3.  Only these get a tail score, and those that reach the cutoff are ranked.

Queries are taken in blocks of bounded size.  The result of a block is written before the
next begins, so that its broadcasts can go.  Only list entries are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from damdamin.llm.storage import scratch_path

QUERY_BLOCK = 20_000
#: Share of the dimensions in the head.  A longer head leaves fewer tail scores, each of them shorter.
HEAD = 0.75
#: Numbers held at once by a task, such as scores: queries times candidates.
TILE = 2_000_000


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of ``width`` whole numbers, longer ones cut and shorter ones filled with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    width = max(sizes, default=0) if width is None else width
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[row[column < width], column[column < width]] = values[column < width]
    return matrix


class HeadTail(NamedTuple):
    """Vectors cut into head and tail, with the length of each tail."""

    head: np.ndarray
    tail: np.ndarray
    length: np.ndarray


def head_and_tail(vectors: np.ndarray) -> HeadTail:
    # Floating-point products are faster, and exact as long as no sum reaches 2 to the power 53.
    reach = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
    vectors = vectors.astype(np.float64 if reach < 2**53 else np.int64)
    cut = math.ceil(vectors.shape[1] * HEAD)
    tail = vectors[:, cut:]
    return HeadTail(vectors[:, :cut], tail, np.sqrt(np.square(tail.astype(np.float64)).sum(axis=1)))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.dtype != b.dtype:
        a, b = a.astype(np.int64), b.astype(np.int64)
    return a @ b


def sufficient(queries: HeadTail, rows: HeadTail, heads: np.ndarray, cutoff: np.ndarray) -> np.ndarray:
    """Which pairs can still reach the cutoff of their query, going by their head scores."""
    # A little more than the bound, for rounding.
    most = np.outer(queries.length * (1 + 1e-9), rows.length) + 1
    return heads + most >= cutoff[:, None]


def _tiles(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: HeadTail, listed: int = 1):
    """(first query, queries, ids of candidates, candidates, head scores, own rows) for tiles of
    bounded size, also where ``listed`` candidates of each query are looked up."""
    width = queries.head.shape[1] + queries.tail.shape[1]
    for batch in batches:
        rows, row_ids = head_and_tail(_matrix(batch.column("vector"), width)), batch.column("id").to_numpy()
        step = max(1, TILE // max(1, len(row_ids), min(listed, len(row_ids)) * width))
        for first in range(0, len(ids), step):
            some = HeadTail(*(part[first:first + step] for part in queries))
            own = ids[first:first + step, None] == row_ids[None, :]
            yield first, some, row_ids, rows, _product(some.head, rows.head.T), own


def _entries(query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(query, pa.int64()), pa.array(row, pa.int64()), pa.array(score, pa.int64())],
        names=["query", "id", "score"])


def _write_block(queries: pa.Table, candidates: DataFrame, k: int, path: str) -> None:
    """Append the result of one block of queries to the table at ``path``."""
    ids = queries["id"].to_numpy()
    sc = candidates.sparkSession.sparkContext
    shared = sc.broadcast((ids, head_and_tail(_matrix(queries["vector"].combine_chunks()))))
    none = np.iinfo(np.int64).min

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        best_ids = np.zeros((len(ids), k), np.int64)
        best = np.full((len(ids), k), none)
        for first, some, row_ids, rows, heads, own in _tiles(batches, ids, matrix, k):
            n = min(k, len(row_ids))
            listed = np.argpartition(np.where(own, -np.inf, heads), len(row_ids) - n, axis=1)[:, -n:]
            tails = _product(rows.tail[listed], some.tail[:, :, None])[:, :, 0]
            scores = (np.take_along_axis(heads, listed, axis=1) + tails).astype(np.int64)
            scores[np.take_along_axis(own, listed, axis=1)] = none
            span = slice(first, first + len(own))
            scores = np.concatenate([best[span], scores], axis=1)
            found = np.concatenate([best_ids[span], row_ids[listed]], axis=1)
            top = np.argpartition(scores, n, axis=1)[:, -k:]
            best[span] = np.take_along_axis(scores, top, axis=1)
            best_ids[span] = np.take_along_axis(found, top, axis=1)
        i, j = np.nonzero(best > none)
        yield _entries(ids[i], best_ids[i, j], best[i, j])

    kind = "query long, id long, score long"
    place = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    cutoffs = (candidates.mapInArrow(gather, kind).withColumn("place", F.row_number().over(place))
               .where(F.col("place") == k).select("query", "score").toArrow())
    cutoff = np.full(len(ids), none // 2)  # with fewer than k candidates, all are wanted
    order = np.argsort(ids)
    cutoff[order[np.searchsorted(ids, cutoffs["query"].to_numpy(), sorter=order)]] = \
        cutoffs["score"].to_numpy()
    cut = sc.broadcast(cutoff)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = shared.value
        for first, some, row_ids, rows, heads, own in _tiles(batches, ids, matrix):
            least = cut.value[first:first + len(own)]
            enough = sufficient(some, rows, heads, least) & ~own
            for i in np.flatnonzero(enough.any(axis=1)):
                j = np.flatnonzero(enough[i])
                scores = (heads[i, j] + _product(rows.tail[j], some.tail[i])).astype(np.int64)
                good = scores >= least[i]
                yield _entries(np.full(good.sum(), ids[first + i]), row_ids[j[good]], scores[good])

    (candidates.mapInArrow(resolve, kind).withColumn("rank", F.row_number().over(place))
     .where(F.col("rank") <= k).write.mode("append").parquet(path))
    shared.destroy()
    cut.destroy()


def top_k(queries: DataFrame, candidates: DataFrame, k: int,
          query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` candidates with the highest inner
    product for each query, or of all if there are fewer.  Both tables have ``id`` (long) and ``vector``
    (array of long); a query's own id is no candidate, and ties go to the smaller id.  The result is
    written to the shared scratch folder.

    Null vectors must be left out.  Vectors of different lengths are compared in the dimensions
    that both have.  Both tables are read several times, so they should be stored.  Without
    queries or candidates the result is empty."""
    spark = queries.sparkSession
    path = scratch_path(spark, "top-k")
    schema = "query long, id long, score long, rank int"
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = queries.count() // query_block + 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    for i in range(blocks):
        part = queries.where(block == i).select("id", "vector").dropDuplicates(["id"]).toArrow()
        if part.num_rows:
            _write_block(part, candidates.select("id", "vector"), k, path)
    return spark.read.schema(schema).parquet(path).select("query", "rank", "id", "score")
