"""Exact search for the largest inner products, in buckets of vectors of similar length.

Buckets come in order of falling length. A query's k-th best score so far, over
its own length and the bucket's greatest, is the cosine that a vector there
needs to get in. Over 1, the whole bucket is skipped. A high cosine prunes by
coordinate: on the query's strongest axis, close vectors lie within a narrow
range. A low one prunes by length. What is left is verified by full products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.storage import stored
from spendscope.session import work_folder

QUERY_BLOCK = 4096
ROUND_BYTES = 32 << 20
BUCKET = 2048
COORDINATE_COSINE = 0.7
EXACT_FLOAT = 1 << 22
SLACK = 1e-9


class Block(NamedTuple):
    """Some vectors: one row of whole numbers for each id."""

    ids: np.ndarray
    rows: np.ndarray

    @classmethod
    def read(cls, ids: list[int] | np.ndarray, packed: list[bytes]) -> Block:
        """Unpack vectors; shorter ones are filled up with zeros, which changes no product."""
        vectors = [np.frombuffer(x, np.int64) for x in packed]
        rows = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
        for row, vector in zip(rows, vectors, strict=True):
            row[: len(vector)] = vector
        return cls(np.asarray(ids, np.int64), rows)

    def wide(self, width: int) -> Block:
        return Block(self.ids, np.pad(self.rows, ((0, 0), (0, max(0, width - self.rows.shape[1])))))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows (in floating point where that is exact)."""
    small = max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) < EXACT_FLOAT and a.shape[1] <= 512
    return np.rint(a.astype(float) @ b.astype(float).T).astype(np.int64) if small else a @ b.T


class Search:
    """Best ``k`` vectors of every query over all buckets seen so far."""

    def __init__(self, queries: Block, seeds: Block, k: int) -> None:
        self.queries, self.k = queries, k
        self.lengths = np.sqrt((queries.rows.astype(float) ** 2).sum(axis=1))
        self.units = queries.rows / np.maximum(self.lengths, SLACK)[:, None]
        self.axis = np.abs(self.units).argmax(axis=1) if self.units.size else np.zeros(len(queries.ids), int)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries.ids), np.iinfo(np.int64).min)
        self.add(seeds)
        self.found = tuple(np.zeros(0, np.int64) for _ in range(3))

    def add(self, bucket: Block) -> None:
        width = max(bucket.rows.shape[1], self.queries.rows.shape[1])
        if not len(bucket.ids) or not len(self.queries.ids):
            return
        bucket = bucket.wide(width)
        lengths = np.sqrt((bucket.rows.astype(float) ** 2).sum(axis=1))
        reach = self.lengths * lengths.max()
        cosine = self.least / np.maximum(reach, SLACK)
        # An inner product of 0 needs no length, so only a positive threshold can prune.
        open_ = (self.least <= 0) | (cosine <= 1 + SLACK)
        narrow = open_ & (self.least > 0) & (cosine >= COORDINATE_COSINE)
        for axis in np.unique(self.axis[narrow]):
            group = np.flatnonzero(narrow & (self.axis == axis))
            here, needed = self.units[group, axis], np.minimum(cosine[group], 1)
            spread = np.sqrt((1 - needed**2) * np.maximum(0, 1 - here**2))
            # The cosine between a close vector's axis share and the query's is at least the needed one.
            low = np.where(here <= -needed, -1, needed * here - spread).min() - SLACK
            high = np.where(here >= needed, 1, needed * here + spread).max() + SLACK
            share = bucket.rows[:, axis] / np.maximum(lengths, SLACK) if axis < width else np.zeros(len(lengths))
            self._verify(group, bucket, np.flatnonzero((share >= low) & (share <= high)))
        rest = np.flatnonzero(open_ & ~narrow)
        if len(rest):
            needed = np.where(self.least[rest] > 0, self.least[rest] / np.maximum(self.lengths[rest], SLACK), 0).min()
            self._verify(rest, bucket, np.flatnonzero(lengths * (1 + SLACK) >= needed))

    def _verify(self, group: np.ndarray, bucket: Block, rows: np.ndarray) -> None:
        if not len(rows):
            return
        queries = self.queries.wide(bucket.rows.shape[1])
        scores = products(queries.rows[group], bucket.rows[rows])
        ids = bucket.ids[rows]
        q, v = np.nonzero((scores >= self.least[group][:, None]) & (queries.ids[group][:, None] != ids[None, :]))
        query, score, vec = (np.concatenate(x) for x in zip(self.found, (group[q], scores[q, v], ids[v]), strict=True))
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        last = place == self.k - 1
        self.found = query[kept], score[kept], vec[kept]
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's components times 256, rounded down, and its length."""
    for batch in batches:
        rows = [np.floor(256 * np.asarray(v, float)).astype(np.int64) for v in batch.column("vector").to_pylist()]
        yield pa.record_batch([batch.column("id"), pa.array([float(np.sqrt((r.astype(float) ** 2).sum())) for r in rows], pa.float64()),
                               pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "length", "packed"])


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query vector, by exact search.

    Components are taken times 256 and rounded down; scores are whole numbers and
    must fit 64 bits. Rows for which ``is_query`` holds are the queries; every
    vector with another id is a candidate. Returns ``query_id``, ``rank`` (from
    1), the candidate's id and ``score``; ties go to the smaller id, and fewer
    than ``k`` rows come back if there are fewer candidates.

    Null vectors, vectors with a null or non-finite component and null ids take
    no part. An id with several vectors counts once, with the greatest of them.
    Queries are searched in rounds of about ``ROUND_BYTES``, each a job of its own whose
    results are stored, so neither they nor the candidates have to fit one machine.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    asking = usable.where("asks").select("id").distinct()
    prepared = (usable.select("id", "vector").mapInArrow(_whole_numbers, "id long, length double, packed binary")
                .groupBy("id").agg(F.max(F.struct("packed", "length")).alias("v")).select("id", "v.*"))
    prepared = stored(prepared.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length")), "vectors")
    longest = prepared.orderBy(F.desc("length"), "id").limit(BUCKET).select("id", "packed").toPandas()
    seeds = Block.read(longest["id"].to_numpy(), list(longest["packed"]))

    spark = vectors.sparkSession
    folder = work_folder(spark, "vector-products")

    def search(ids: list[int], packed: list[bytes]) -> None:
        """Add the best products of these queries in every part of the vectors to the stored ones."""
        blocks = [Block.read(ids[at : at + QUERY_BLOCK], packed[at : at + QUERY_BLOCK]) for at in range(0, len(ids), QUERY_BLOCK)]
        context = spark.sparkContext.broadcast((blocks, seeds))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, first = context.value
            states = [Search(block, first, k) for block in queries]
            for batch in batches:
                for at in range(0, len(batch), BUCKET):
                    part = batch.slice(at, BUCKET)
                    bucket = Block.read(part.column("id").to_numpy(), part.column("packed").to_pylist())
                    for state in states:
                        state.add(bucket)
            for state in states:
                query, score, vec = state.found
                yield pa.RecordBatch.from_pandas(pd.DataFrame({"query_id": state.queries.ids[query], id_col: vec, "score": score}), preserve_index=False)

        prepared.select("id", "packed").mapInArrow(scan, f"query_id long, `{id_col}` long, score long").write.mode("append").parquet(folder)
        context.unpersist()

    ids, packed, size = [], [], 0
    for row in prepared.join(asking, "id", "left_semi").select("id", "packed").toLocalIterator():
        ids.append(row["id"])
        packed.append(bytes(row["packed"]))
        size += len(packed[-1])
        if size >= ROUND_BYTES:
            search(ids, packed)
            ids, packed, size = [], [], 0
    search(ids, packed)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    found = spark.read.schema(f"query_id long, `{id_col}` long, score long").parquet(folder)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
