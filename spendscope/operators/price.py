"""Two-pass price reference per comparison group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.ratios import homogeneous
from spendscope.operators.quantiles import (
    approx_group_quantiles, quantiles_from_counts, value_counts,
)

# A price is an outlier when its group has at least MIN_GROUP rows and it is
# more than OUTLIER_FACTOR times above or below the group median.
MIN_GROUP = 10
OUTLIER_FACTOR = 10.0
QUARTILES = {"preco_p25": 0.25, "preco_mediano": 0.5, "preco_p75": 0.75}


def _suspect(price: str, min_n: int, factor: float) -> Column:
    m = F.col("_pr_median")
    return F.coalesce((F.col("_pr_n") >= min_n) & ((F.col(price) > F.lit(factor) * m)
                                                   | (F.col(price) < m / F.lit(factor))),
                      F.lit(False))


def _group_values(rows: DataFrame, g: list[str], price: str, min_n: int, factor: float,
                  approx: bool, counts: DataFrame | None = None) -> DataFrame:
    """Per group: ``_pr_n``, ``_pr_median``, ``compras_comparaveis`` and the quartiles.

    Exact: both passes run on the distinct (group, price) counts, since the
    outlier test depends only on the group and the price; the second pass
    drops the suspect prices from those counts.  Approximate: both passes
    use bounded-size sketches over the rows.
    """
    if approx:
        first = approx_group_quantiles(rows, g, price, {"_pr_median": 0.5}, count_out="_pr_n")
        kept = (rows.join(first, g).filter(~_suspect(price, min_n, factor))
                    .drop("_pr_n", "_pr_median"))
        second = approx_group_quantiles(kept, g, price, QUARTILES,
                                        count_out="compras_comparaveis")
    else:
        counts = value_counts(rows, g, price) if counts is None else counts
        first = quantiles_from_counts(counts, g, price, {"_pr_median": 0.5}, count_out="_pr_n")
        kept = (counts.join(first, g).filter(~_suspect(price, min_n, factor))
                      .drop("_pr_n", "_pr_median"))
        second = quantiles_from_counts(kept, g, price, QUARTILES,
                                       count_out="compras_comparaveis")
    return (first.join(second, g, "left")
                 .withColumn("compras_comparaveis",
                             F.coalesce(F.col("compras_comparaveis"), F.lit(0).cast("long"))))


def price_reference(rows: DataFrame, group: Sequence[str] = ("codigo_item", "unidade_medida"),
                    price: str = "valor_unitario", min_n: int = MIN_GROUP,
                    factor: float = OUTLIER_FACTOR, approx: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Flag outlier prices and attach the group's quartiles computed without them.

    Pass 1: per group, row count and median price; a row is ``preco_suspeito``
    when the group has ``min_n`` rows or more and its price is over ``factor``
    times the median or under the median divided by ``factor``.  Pass 2: over
    the non-suspect rows, ``compras_comparaveis`` and the 25/50/75 %
    continuous percentiles.  Suspect rows keep their group's values and stay
    in the output; ``preco_homogeneo`` says p75 is at most twice p25.  The
    group values are computed at group level and joined back to the rows
    once; no window ever spans a whole group.

    ``counts`` are the groups' prices as :func:`~spendscope.operators.quantiles.value_counts`
    gives them, if they are known already.
    """
    g = list(group)
    values = _group_values(rows, g, price, min_n, factor, approx, counts)
    out = (rows.join(values, g, "left")
               .withColumn("preco_suspeito", _suspect(price, min_n, factor))
               .withColumn("compras_comparaveis",
                           F.coalesce(F.col("compras_comparaveis"), F.lit(0).cast("long")))
               .withColumn("preco_homogeneo", homogeneous(F.col("preco_p25"), F.col("preco_p75")))
               .drop("_pr_n", "_pr_median"))
    return out.select(*rows.columns, "preco_suspeito", "compras_comparaveis", *QUARTILES,
                      "preco_homogeneo")


def price_reference_groups(rows: DataFrame,
                           group: Sequence[str] = ("codigo_item", "unidade_medida"),
                           price: str = "valor_unitario", min_n: int = MIN_GROUP,
                           factor: float = OUTLIER_FACTOR, approx: bool = False) -> DataFrame:
    """The group values of :func:`price_reference`, one row per group of ``rows``.

    Columns: the group keys, ``compras_comparaveis``, ``preco_p25``,
    ``preco_mediano``, ``preco_p75``.
    """
    g = list(group)
    return _group_values(rows, g, price, min_n, factor, approx).select(
        *g, "compras_comparaveis", *QUARTILES)
