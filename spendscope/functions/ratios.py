"""Ratio and classification expressions shared by marts and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ABC cuts on the cumulative share *before* a row: under 80% is A, under 95% is B.
ABC_CUTS = (0.80, 0.95)
# A comparison group is homogeneous when p75 is at most twice p25.
HOMOGENEOUS_MAX_RATIO = 2.0


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.when(den != 0, num / den)


def homogeneous(p25: Column, p75: Column, max_ratio: float = HOMOGENEOUS_MAX_RATIO) -> Column:
    """p75 / p25 <= max_ratio; FALSE when p25 is 0 or NULL."""
    return F.coalesce(safe_ratio(p75, p25) <= F.lit(max_ratio), F.lit(False))


def abc_class(cumulative: Column, share: Column, cuts: tuple[float, float] = ABC_CUTS) -> Column:
    """Class from the share accumulated before the row, computed in doubles.

    The row that crosses the first cut is still 'A'; a row whose share is
    unknown (NULL spend) falls through to 'C'.
    """
    before = cumulative - share
    return (F.when(before < F.lit(cuts[0]), "A")
            .when(before < F.lit(cuts[1]), "B")
            .otherwise("C"))
