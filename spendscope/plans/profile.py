"""Source and slice profiles: version counts, field coverage and group sizes.

These read the whole source table (no catalogue or year filter unless
stated) and reduce it with hash aggregations, so a hot item or agency only
costs partial aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.text import trim_unicode
from spendscope.operators.latest import latest_by
from spendscope.plans.slices import STUDY_YEARS

# A catalogue item is well bought when it has at least this many lines.
WELL_BOUGHT_LINES = 20


def line_versions(lines: DataFrame) -> DataFrame:
    """Per year: rows, distinct lines, exact copies, superseded versions, republished
    lines and lines whose latest publication time is shared by different rows.

    Rows first collapse to distinct rows with their multiplicity, then to one row per
    line, then per year.  Two independent 64-bit hashes stand for a row, so long
    descriptions never travel through a shuffle.
    """
    # A hash skips NULLs, so which columns are NULL is hashed too.
    whole = [*map(F.col, lines.columns), *[F.col(c).isNull() for c in lines.columns]]
    row = F.struct(F.xxhash64(*whole), F.xxhash64(F.lit(1), *whole))
    full = lines.groupBy("ano", "id_compra_item", "data_inclusao_pncp", row.alias("_row")).agg(F.count(F.lit(1)).alias("_copies"))
    per_line = Window.partitionBy("ano", "id_compra_item")
    full = full.withColumn(
        "_at_latest",
        F.col("data_inclusao_pncp") == F.max("data_inclusao_pncp").over(per_line))
    by_line = full.groupBy("ano", "id_compra_item").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(F.col("_at_latest")).alias("_at_latest"))
    out = by_line.groupBy("ano").agg(
        F.sum("_rows").alias("linhas"),
        F.count(F.lit(1)).alias("linhas_distintas"),
        F.sum("_versions").alias("_distinct_rows"),
        F.count_if(F.col("_versions") >= 2).alias("republicadas"),
        F.count_if(F.col("_at_latest") >= 2).alias("empates"))
    return out.select(
        "ano", F.col("linhas").cast("long"), "linhas_distintas",
        (F.col("linhas") - F.col("_distinct_rows")).cast("long").alias("copias_exatas"),
        (F.col("_distinct_rows") - F.col("linhas_distintas")).cast("long")
        .alias("versoes_substituidas"),
        "republicadas", "empates")


def _pct(cond) -> F.Column:
    return F.round(F.lit(100.0) * F.count_if(F.coalesce(cond, F.lit(False)))
                   / F.count(F.lit(1)), 2)


def coverage(lines: DataFrame) -> DataFrame:
    """Per year, the percentage of rows whose key fields are usable (2 decimals)."""
    c = F.col
    return lines.groupBy("ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        _pct(c("codigo_item_catalogo").isNotNull()).alias("pct_catalogo"),
        _pct(c("indicador_tem_resultado")).alias("pct_resultado"),
        _pct(c("id_fornecedor").isNotNull()).alias("pct_fornecedor"),
        _pct(c("valor_unitario_resultado") > 0).alias("pct_preco"),
        _pct(F.coalesce(trim_unicode("unidade_medida"), F.lit("")) != "").alias("pct_unidade"))


def latest_catalog(catalog: DataFrame) -> DataFrame:
    """Latest catalogue row of every item, whatever its group."""
    return latest_by(catalog, ["codigo_item"],
                     [F.col("data_extracao").desc_nulls_last(),
                      F.col("descricao_item").desc_nulls_last()])


def groups(lines: DataFrame, catalog: DataFrame, years=STUDY_YEARS,
           well_bought: int = WELL_BOUGHT_LINES) -> DataFrame:
    """Per catalogue group: lines, items, agencies, suppliers and well-bought items
    of the study years (lines joined to the latest row of their item)."""
    items = latest_catalog(catalog).select(
        F.col("codigo_item").alias("codigo_item_catalogo"), "codigo_grupo")
    rows = (lines.filter(F.col("ano").isin(*years))
                 .select("codigo_item_catalogo", "cnpj_orgao", "id_fornecedor")
                 .join(items, "codigo_item_catalogo"))
    per_item = rows.groupBy("codigo_grupo", "codigo_item_catalogo").agg(
        F.count(F.lit(1)).alias("_n"))
    item_counts = per_item.groupBy("codigo_grupo").agg(
        F.sum("_n").alias("linhas"),
        F.count(F.lit(1)).alias("itens"),
        F.count_if(F.col("_n") >= well_bought).alias("itens_20_mais"))
    parties = rows.groupBy("codigo_grupo").agg(
        F.countDistinct("cnpj_orgao").alias("orgaos"),
        F.countDistinct("id_fornecedor").alias("fornecedores"))
    return item_counts.join(parties, "codigo_grupo").select(
        "codigo_grupo", F.col("linhas").cast("long"), "itens", "orgaos", "fornecedores",
        "itens_20_mais")
