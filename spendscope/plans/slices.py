"""Slices of the sources that the study works on.

The study covers three catalogue groups and two award years.  Slicing keeps
every republished version and exact copy of a tender line, so later steps
(and the quality funnel) can account for what deduplication removes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.latest import latest_by

# Catalogue groups of the study: '70' IT, '75' office, '79' cleaning.
STUDY_GROUPS = ["70", "75", "79"]
# Tender years of the study.
STUDY_YEARS = [2024, 2025]


def catalog_slice(catalog: DataFrame, groups: Sequence[str] = STUDY_GROUPS) -> DataFrame:
    """Latest in-group catalogue row per item.

    The group filter runs first, so an item whose newest extraction moved to
    another group keeps its newest in-group row.  Ties on the extraction date
    go to the greatest description.
    """
    kept = catalog.filter(F.col("codigo_grupo").isin(*groups))
    return latest_by(kept, ["codigo_item"],
                     [F.col("data_extracao").desc_nulls_last(),
                      F.col("descricao_item").desc_nulls_last()])


def item_slice(lines: DataFrame, catalog: DataFrame,
               years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Every line of the study years whose catalogue code is in the catalogue slice.

    A semi join: the output is exactly the matching source rows, versions and
    copies included.  The year filter reaches the parquet scan.
    """
    codes = catalog.select(F.col("codigo_item").alias("codigo_item_catalogo"))
    return (lines.filter(F.col("ano").isin(*years))
                 .join(codes, "codigo_item_catalogo", "left_semi")
                 .select(*lines.columns))


def tender_header_slice(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every header publication of a tender that has a line in the item slice."""
    tenders = lines.select("id_compra")
    return headers.join(tenders, "id_compra", "left_semi").select(*headers.columns)


def registry_id(registry: DataFrame):
    """Registry row id: the company id when present, else the person id."""
    return F.coalesce(registry["cnpj"], registry["cpf"])


def supplier_registry_slice(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Latest registry row of each supplier that wins a line of the item slice.

    Ties on the extraction date go to the greatest registered name.
    """
    winners = lines.filter(F.col("id_fornecedor").isNotNull()).select("id_fornecedor")
    keyed = registry.withColumn("_registry_id", registry_id(registry))
    matched = keyed.join(winners, keyed["_registry_id"] == winners["id_fornecedor"], "left_semi")
    latest = latest_by(matched, ["_registry_id"],
                       [F.col("data_extracao").desc_nulls_last(),
                        F.col("nome_razao_social").desc_nulls_last()])
    return latest.select(*registry.columns)
