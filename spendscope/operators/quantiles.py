"""Exact and approximate per-group quantiles that stay distributed under skew.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
into one buffer in one task.  A hot comparison group (one catalogue item can
hold a large share of all purchases) would then be one unbounded task.

``group_quantiles`` instead:

1. collapses rows to distinct (group, value) counts with map-side combine;
2. maps each value to a monotone integer band (``value_bucket``: about 0.27 %
   wide relative bands, a pure function of the value) and builds a per-group
   histogram of bands, whose size is bounded by the number of bands;
3. finds, from running counts over the histogram, the bands holding the order
   statistics each quantile needs;
4. ranks the distinct values inside those bands only, and interpolates.

Every step is a hash aggregation, a join or a window over a bounded frame.
The continuous quantile is ``v[lo] + (v[hi] - v[lo]) * (h - lo)`` with
``h = p * (n - 1)``, ``lo = floor(h)``, ``hi = ceil(h)`` (linear interpolation
between order statistics).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bands per doubling of the value; 256 gives bands about 0.27 % wide.
OCTAVE_STEPS = 256
# Offset that keeps positive bands above zero and negative bands below it.
_SIGN_SHIFT = 1 << 20
# Default accuracy of the approximate variant (relative rank error 1 / accuracy).
APPROX_ACCURACY = 10000
# Evenly spaced probabilities at which every group's sketch is read.
APPROX_GRID = 1000


def _threshold(k: Column) -> Column:
    return F.pow(F.lit(2.0), k / F.lit(float(OCTAVE_STEPS)))


def value_bucket(v: Column) -> Column:
    """Monotone integer band of a double: ``a < b`` implies ``band(a) <= band(b)``.

    Positive values fall in band ``k`` with ``2^(k/256) <= v < 2^((k+1)/256)``;
    the floating estimate from ``log2`` is corrected against those exact
    thresholds, so the mapping is monotone.  Zero is band 0 and negative
    values mirror the positive bands below zero.
    """
    a = F.abs(v)
    est = F.floor(F.log2(a) * OCTAVE_STEPS)
    k = (F.when(a < _threshold(est), est - 1)
          .when(a >= _threshold(est + 1), est + 1)
          .otherwise(est))
    shifted = k + F.lit(_SIGN_SHIFT)
    return F.when(v > 0, shifted).when(v == 0, F.lit(0).cast("long")).otherwise(-shifted)


def _ranks(n: Column, p: float) -> tuple[Column, Column, Column]:
    h = (n - 1).cast("double") * F.lit(float(p))
    lo = F.floor(h)
    hi = F.ceil(h)
    return h, lo, hi


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Distinct (keys, value) with their row count ``_q_c``; NULL values are dropped.

    A hash aggregation with map-side combine: a hot group costs one row per
    distinct value, not per row.
    """
    return (df.filter(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_q_c")))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Mapping[str, float], count_out: str) -> DataFrame:
    """Exact continuous quantiles of ``value`` per ``keys``.

    Returns one row per group with ``count_out`` (non-null values) and one
    column per entry of ``probs`` (name -> probability).  NULL values are
    ignored; group keys are matched with plain equality.
    """
    return quantiles_from_counts(value_counts(df, keys, value), keys, value, probs, count_out)


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], value: str,
                          probs: Mapping[str, float], count_out: str) -> DataFrame:
    """:func:`group_quantiles` over distinct (keys, value, ``_q_c``) counts."""
    keys = list(keys)
    c = counts.withColumn("_q_b", value_bucket(F.col(value)))
    hist = c.groupBy(*keys, "_q_b").agg(F.sum("_q_c").alias("_q_bc"))
    group = Window.partitionBy(*keys)
    running = group.orderBy("_q_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = (hist.withColumn("_q_end", F.sum("_q_bc").over(running))
                .withColumn("_q_n", F.sum("_q_bc").over(group))
                .withColumn("_q_start", F.col("_q_end") - F.col("_q_bc")))

    def holds(start: str, end: str, r: Column) -> Column:
        return (F.col(start) <= r) & (r < F.col(end))

    needed = None
    for p in probs.values():
        _, lo, hi = _ranks(F.col("_q_n"), p)
        cond = holds("_q_start", "_q_end", lo) | holds("_q_start", "_q_end", hi)
        needed = cond if needed is None else needed | cond
    targets = hist.filter(needed).select(*keys, "_q_b", "_q_start", "_q_n")

    inside = Window.partitionBy(*keys, "_q_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, 0)
    sel = (c.join(targets, [*keys, "_q_b"])
            .withColumn("_q_vend", F.col("_q_start") + F.sum("_q_c").over(inside))
            .withColumn("_q_vstart", F.col("_q_vend") - F.col("_q_c")))

    aggs = [F.max("_q_n").alias(count_out)]
    for i, p in enumerate(probs.values()):
        _, lo, hi = _ranks(F.col("_q_n"), p)
        aggs.append(F.max(F.when(holds("_q_vstart", "_q_vend", lo), F.col(value))).alias(f"_q_lo{i}"))
        aggs.append(F.max(F.when(holds("_q_vstart", "_q_vend", hi), F.col(value))).alias(f"_q_hi{i}"))
    res = sel.groupBy(*keys).agg(*aggs)
    outs = []
    for i, (name, p) in enumerate(probs.items()):
        h, lo, _ = _ranks(F.col(count_out), p)
        v_lo, v_hi = F.col(f"_q_lo{i}"), F.col(f"_q_hi{i}")
        outs.append((v_lo + (v_hi - v_lo) * (h - lo)).alias(name))
    return res.select(*keys, count_out, *outs)


def approx_group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           probs: Mapping[str, float], count_out: str,
                           accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Quantiles per group as values of the group, with a bounded rank error.

    Each result is a value of the group whose rank differs from the exact
    quantile position ``p * (n - 1)`` by at most half a rank in small groups and
    about ``n / APPROX_GRID`` ranks in large ones; the count stays exact.  Every
    group has one fixed-size sketch (``percentile_approx``), merged after partial
    aggregation, so a hot group never gathers its rows in one task.  The sketch is
    read on a grid of probabilities, at the point nearest to the wanted rank.
    """
    grid = [i / APPROX_GRID for i in range(1, APPROX_GRID)]
    groups = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_out), F.percentile_approx(F.col(value), grid, accuracy).alias("_q_grid"))

    def nearest(p: float) -> Column:
        rank = F.floor((F.col(count_out) - 1) * F.lit(float(p)) + 0.5)
        at = F.round((rank + 0.5) / F.col(count_out) * APPROX_GRID).cast("int")
        return F.element_at("_q_grid", F.greatest(F.lit(1), F.least(at, F.lit(len(grid)))))

    return groups.select(*keys, count_out, *[nearest(p).alias(name) for name, p in probs.items()])
