"""Ranks, dense surrogate keys and running sums without huge window partitions.

``rank() over (order by x)`` with no partition moves every row to one task,
and a partition with a few values (three categories) gives a few huge tasks.
Here the ordering column is mapped to a monotone bucket that is a pure
function of the value (a relative band for numbers, a fixed-length prefix for
strings).  Each (partition, bucket) is ordered by its own task and shifted by
the totals of the buckets before it in the same partition; that totals table
has one row per partition and occupied bucket.  Equal values always share a
bucket, so ties are resolved inside one task, and recomputing a lost task
gives the same answer.

Surrogate keys need no buckets: unique values are split into even ranges by a
sample of them, however they are spelt, and the ranges are stored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.operators.quantiles import value_bucket
from spendscope.session import cut_lineage

# Characters of a string key that define its bucket.
PREFIX_CHARS = 4


def order_bucket(df: DataFrame, col: str) -> Column:
    """Monotone bucket of ``col``: ``a < b`` implies ``bucket(a) <= bucket(b)``.

    A fixed-length prefix of a string keeps binary order; numbers use
    relative value bands; dates use their day number.  NULL maps to NULL.
    """
    dt = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dt, T.StringType):
        return F.substring(c, 1, PREFIX_CHARS)
    if isinstance(dt, T.NumericType):
        return value_bucket(c.cast("double"))
    if isinstance(dt, T.DateType):
        return F.unix_date(c)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_date(F.to_date(c))
    raise TypeError(f"cannot bucket column {col!r} of type {dt.simpleString()}")


def _order(col: str, ascending: bool) -> Column:
    return F.col(col).asc_nulls_first() if ascending else F.col(col).desc_nulls_last()


class Total(NamedTuple):
    """Running sum of ``value`` over rows up to each one.

    With ``peers`` all rows with equal order values share the total that includes every one
    of them (a RANGE frame); else ``tiebreak`` orders them and each gets its own (a ROWS frame).
    """

    value: str
    peers: bool = False
    tiebreak: tuple[Column, ...] = ()


def in_order(df: DataFrame, col: str, outs: Mapping[str, str | Total], partition_by: Sequence[str] = (),
             ascending: bool = True) -> DataFrame:
    """Add positions and running sums of the rows ordered by ``col`` within ``partition_by``.

    ``outs`` names the columns to add, each ``'rank'`` (ties share, next skips), ``'dense_rank'``
    (ties share, no gaps), ``'row_number'`` (for unique values) or a :class:`Total`; all of them
    come from one pass over the rows.  Ascending puts NULL first, descending puts NULL last.

    No row is ever matched back on its value, so a value recomputed with a last-bit difference
    cannot lose its place.  Tied rows share one bucket and one task: rank aggregated entities
    (suppliers, groups), not raw rows with one hot value.
    """
    positions = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}
    unknown = [x for x in outs.values() if not isinstance(x, Total) and x not in positions]
    if unknown:
        raise ValueError(f"unknown rank method {unknown[0]!r}")
    part, order = list(partition_by), _order(col, ascending)
    bucket = Window.partitionBy(*part, "_rk_b")
    up_to = Window.unboundedPreceding

    def within(what: str | Total) -> Column:
        if not isinstance(what, Total):
            return positions[what]().over(bucket.orderBy(order))
        frame = bucket.orderBy(order).rangeBetween(up_to, 0) if what.peers else bucket.orderBy(order, *what.tiebreak).rowsBetween(up_to, 0)
        return F.sum(what.value).over(frame)

    def size(i: int, what: str | Total) -> Column:
        return F.sum(what.value) if isinstance(what, Total) else F.max(f"_rk_{i}") if what == "dense_rank" else F.count("*")

    rows = df.withColumn("_rk_b", order_bucket(df, col))
    rows = rows.withColumns({f"_rk_{i}": within(what) for i, what in enumerate(outs.values())})
    sizes = rows.groupBy(*part, "_rk_b").agg(*[size(i, what).alias(f"_rk_size{i}") for i, what in enumerate(outs.values())])
    earlier = (Window.partitionBy(*part) if part else Window).orderBy(_order("_rk_b", ascending)).rowsBetween(up_to, -1)
    before = sizes.select(*[F.col(p).alias(f"_rk_p{i}") for i, p in enumerate(part)], F.col("_rk_b").alias("_rk_ob"),
                          *[F.sum(f"_rk_size{i}").over(earlier).alias(f"_rk_before{i}") for i in range(len(outs))])
    same = F.col("_rk_b").eqNullSafe(F.col("_rk_ob"))
    for i, p in enumerate(part):
        same = same & F.col(p).eqNullSafe(F.col(f"_rk_p{i}"))

    def total(i: int, what: str | Total) -> Column:
        here, prior = F.col(f"_rk_{i}"), F.col(f"_rk_before{i}")
        both = F.coalesce(prior, F.lit(0)) + F.coalesce(here, F.lit(0))
        # As in SQL, the sum over a frame with no non-NULL value is NULL.
        return F.when(prior.isNotNull() | here.isNotNull(), both) if isinstance(what, Total) else both.cast("long")

    kept = [F.col(c) for c in df.columns if c not in outs]
    return rows.join(before, same).select(*kept, *[total(i, what).alias(name) for i, (name, what) in enumerate(outs.items())])


def global_rank(df: DataFrame, col: str, out: str, ascending: bool = True,
                method: str = "rank", partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = position of each row by ``col``; see :func:`in_order`."""
    return in_order(df, col, {out: method}, partition_by, ascending)


def running_sum(df: DataFrame, value: str, order_col: str, out: str,
                partition_by: Sequence[str] = (), ascending: bool = True,
                tiebreak: Sequence[Column] = (), peers: bool = False) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows up to this one by ``order_col``; see :func:`in_order`."""
    return in_order(df, order_col, {out: Total(value, peers, tuple(tiebreak))}, partition_by, ascending)


def in_ranges(df: DataFrame, col: str) -> DataFrame:
    """Rows ordered by ``col`` in stored ranges of about equal size.

    ``_range`` numbers the ranges and ``_line`` the rows, in order but with gaps between ranges.
    Spark draws the limits of the ranges from a sample of the values.  A second sample would
    give other limits, so the ranges are stored before anything is counted.
    """
    ordered = df.repartitionByRange(F.col(col).asc_nulls_first()).sortWithinPartitions(F.col(col).asc_nulls_first())
    return cut_lineage(ordered.withColumns({"_range": F.spark_partition_id(), "_line": F.monotonically_increasing_id()}))


def dense_key(df: DataFrame, col: str, out: str) -> DataFrame:
    """Surrogate key 1..n in ascending binary order of the unique column ``col``.

    The same input always gives the same keys, so keys are stable across runs.
    """
    rows = in_ranges(df, col)
    sizes = rows.groupBy("_range").agg(F.min("_line").alias("_first"), F.count("*").alias("_size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_range", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(shifts, "_range").select(*[c for c in df.columns if c != out], (F.col("_line") + F.col("_shift")).alias(out))
