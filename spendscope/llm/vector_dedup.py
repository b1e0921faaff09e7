"""Near duplicates among vectors: all pairs are compared, most of them only roughly.

Vectors are rounded to whole numbers of 8 bits, with a scale each. What rounding took from a
vector is known exactly, and so is the most by which it can change a cosine. Tiles of rounded
vectors are multiplied; only pairs that may reach the threshold, but need not, are computed
again in full precision.

Groups of similar vectors can be large. So a tile returns no pairs, but how many links each
vector has and the connected groups within the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.columns import others, unused
from spendscope.llm.graph import connected_components
from spendscope.llm.storage import stored

# Vectors of a tile, and the least number of tiles, so that small tables are compared side by side too.
TILE = 8192
LEAST_TILES = 8
# Rows of a tile that are multiplied at a time, and numbers gathered at a time for exact products.
ROWS = 512
GATHERED = 1 << 22
CODES = 127
# Vectors up to this length have products of codes that single precision holds exactly.
SINGLE_LENGTH = (1 << 24) // CODES**2
# Room for rounding in the bounds and in exact cosines, which are computed in double precision.
SLACK = 1e-5


class Tile(NamedTuple):
    """Vectors of length 1, their 8-bit codes, and how far the codes are off."""

    nodes: np.ndarray
    weights: np.ndarray
    units: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> Tile:
        vectors = [np.frombuffer(x, float) for x in rows.column("unit").to_pylist()]
        units = np.zeros((len(vectors), max(map(len, vectors), default=0)))
        for row, vector in zip(units, vectors, strict=True):
            row[: len(vector)] = vector
        scale = np.abs(units).max(axis=1, initial=0) / CODES
        codes = np.rint(units / scale[:, None]).astype(np.int8)
        error = np.sqrt(((units - codes * scale[:, None]) ** 2).sum(axis=1))
        return cls(rows.column("node").to_numpy(), rows.column("weight").to_numpy(), units, codes, scale, error)

    def part(self, rows: slice) -> Tile:
        return Tile(*(x[rows] for x in self))


class Groups:
    """Numbers 0 to n - 1 in groups; each group is known by its smallest number."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def first(self, members: np.ndarray) -> np.ndarray:
        at = self.parent[members]
        while not np.array_equal(up := self.parent[at], at):
            at = up
        self.parent[members] = at
        return at

    def join(self, members: np.ndarray) -> None:
        found = self.first(members)
        self.parent[found] = found.min()


def linked(a: Tile, b: Tile, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of all pairs with a cosine of ``least`` or more."""
    width = max(a.codes.shape[1], b.codes.shape[1])
    kind = np.float32 if width <= SINGLE_LENGTH else np.float64
    wide = [np.pad(x.codes, ((0, 0), (0, width - x.codes.shape[1]))).astype(kind) for x in (a, b)]
    rough = wide[0] @ wide[1].T
    rough *= a.scale[:, None].astype(kind)
    rough *= b.scale.astype(kind)
    # With x = x' + e and y = y' + f, the cosine xy is x'y' + ey + xf - ef, and x and y have length 1.
    off = a.error[:, None] + b.error + a.error[:, None] * b.error + SLACK
    row, column = np.nonzero(rough + off >= least)
    unsure = np.flatnonzero(rough[row, column] - off[row, column] < least)
    kept = np.ones(len(row), bool)
    shared = min(a.units.shape[1], b.units.shape[1])
    for at in range(0, len(unsure), step := max(1, GATHERED // max(1, width))):
        some = unsure[at : at + step]
        kept[some] = (a.units[row[some], :shared] * b.units[column[some], :shared]).sum(axis=1) >= least
    return row[kept], column[kept]


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector divided by its length."""
    for batch in batches:
        found = []
        for vector in batch.column("vector"):
            x = np.asarray(vector.values, float)
            x = x / np.abs(x).max()
            found.append((x / np.sqrt(x @ x)).tobytes())
        columns = [c for c in batch.schema.names if c != "vector"]
        yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(found, pa.binary())], [*columns, "unit"])


def near_duplicates(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each vector.

    Vectors are linked if their cosine is ``least`` or more. ``n_links`` counts the other
    vectors that a vector is linked with, ``component_id`` is the smallest id that links lead
    to, and ``kept`` tells whether that is its own. The number of comparisons grows with the
    square of the number of different vectors.

    Equal vectors are compared once for all. Null or empty vectors, vectors of length 0 or
    with a null or non-finite component, and vectors without an id are linked with nothing and
    kept. Of vectors of different lengths, the shorter is filled up with zeros. Rows with a
    repeated id are vectors of their own. Columns of the caller with the names of added ones
    are replaced.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col(id_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)
    # Two independent hashes of 64 bits stand for a vector.
    key = F.when(usable, F.struct(F.xxhash64(vector_col).alias("a"), F.xxhash64(F.lit(1), vector_col).alias("b")))
    distinct = vectors.where(usable).groupBy(key.alias("key")).agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("weight"), F.any_value(vector_col).alias("vector"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()).mapInArrow(
        _unit_vectors, distinct.select("key", "first_id", "weight").schema.add("node", "long").add("unit", "binary")), "unit-vectors")
    tiles = max(LEAST_TILES, -(-distinct.count() // TILE))

    def compare(pair: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = (x.as_py() for x in pair)
        own = rows.column("tile").to_numpy()
        a = Tile.read(rows.filter(pa.array(own == low)))
        b = a if low == high else Tile.read(rows.filter(pa.array(own == high)))
        shift = 0 if low == high else len(a.nodes)
        nodes = a.nodes if low == high else np.concatenate([a.nodes, b.nodes])
        links, groups = np.zeros(len(nodes), np.int64), Groups(len(nodes))
        for at in range(0, len(a.nodes), ROWS):
            row, column = linked(a.part(slice(at, at + ROWS)), b, least)
            row, column = row + at, column + shift
            if low == high:
                row, column = row[row != column], column[row != column]
            weights = a.weights if low == high else np.concatenate([a.weights, b.weights])
            np.add.at(links, row, weights[column])
            if low != high:
                np.add.at(links, column, weights[row])
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            for one, some in zip(row[starts], np.split(column, starts[1:]), strict=False):
                groups.join(np.append(some, one))
        found = np.flatnonzero(links)
        return pa.table({"node": nodes[found], "links": links[found], "first": nodes[groups.first(found)]})

    tile = F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int")
    pairs = distinct.select("node", "weight", "unit", tile.alias("tile")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    found = stored(pairs.groupBy(F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")).applyInArrow(
        compare, "node long, links long, first long"), "vector-links")
    members = connected_components(found.select(F.col("node").alias("u"), F.col("first").alias("v")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = (distinct.drop("unit").join(counted, "node", "left").join(members, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = facts.groupBy("component").agg(F.min("first_id").alias("lowest"))
    facts = facts.join(lowest, "component").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), "lowest")
    name = unused(vectors, "vector_key")
    facts = facts.select(F.struct(F.col("key").alias(name), "links", "lowest").alias("fact"))
    component = F.coalesce("fact.lowest", F.col(id_col))
    return vectors.withColumn(name, key).join(facts, F.col(name) == F.col(f"fact.{name}"), "left").select(
        *others(vectors, "n_links", "component_id", "kept"), F.coalesce("fact.links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col(id_col)).alias("kept"))
