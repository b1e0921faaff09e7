"""Most frequent value per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """The most frequent ``value`` per ``keys``.

    NULL counts as a value and can win.  Ties go to the smallest non-NULL
    value in binary order.  Counting is a two-level aggregation: rows collapse
    to (key, value) counts with map-side combine first, so a hot key only
    carries its distinct values into the final pick.
    """
    out = out or value
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_freq"))
    w = Window.partitionBy(*keys).orderBy(F.col("_freq").desc(), F.col(value).asc_nulls_last())
    return (counts.withColumn("_freq_rn", F.row_number().over(w))
                  .filter(F.col("_freq_rn") == 1)
                  .select(*keys, F.col(value).alias(out)))
