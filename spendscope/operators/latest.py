"""Latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first row by ``order``.

    ``order`` lists sort expressions (e.g. ``F.col('ts').desc()``); every
    remaining column is appended descending as a final tie-break, so the
    result is deterministic and exact copies count once.  Spark plans the
    ``row_number() == 1`` filter with a partial group limit before the
    shuffle, so repeated versions of a key are thinned map-side.
    """
    used = {c for c in keys}
    rest = [F.col(c).desc_nulls_last() for c in df.columns if c not in used]
    w = Window.partitionBy(*keys).orderBy(*order, *rest)
    return (df.withColumn("_latest_rn", F.row_number().over(w))
              .filter(F.col("_latest_rn") == 1)
              .drop("_latest_rn"))
