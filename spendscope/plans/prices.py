"""Price comparisons beyond one packaging and before the award."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.text import normalize_unit
from spendscope.operators.price import MIN_GROUP, price_reference
from spendscope.plans.clean import VERSION_COLUMNS, latest_lines
from spendscope.plans.marts import exact_sum

# Base unit and size of each measure that a unit of measure can end in.
MEASURES = {
    "UN": ("UN", 1.0), "UND": ("UN", 1.0), "UNID": ("UN", 1.0), "UNIDADE": ("UN", 1.0), "UNIDADES": ("UN", 1.0),
    "FL": ("FL", 1.0), "FOLHA": ("FL", 1.0), "FOLHAS": ("FL", 1.0),
    "L": ("L", 1.0), "LT": ("L", 1.0), "LITRO": ("L", 1.0), "LITROS": ("L", 1.0), "ML": ("L", 0.001),
    "M": ("M", 1.0), "METRO": ("M", 1.0), "METROS": ("M", 1.0),
}
# A number and a measure at the end, as whole words: 'CAIXA 12 UN', 'FRASCO 0,5 L'.
PACKAGING = rf"(?:^|\s)([0-9]+(?:,[0-9]+)?) ({'|'.join(MEASURES)})\z"
OPEN_STATUS = "Em andamento"


def base_unit(unit: Column) -> Column:
    """Struct of the base unit and how many of it one ``unit`` holds; any other unit is its own base."""
    sizes = F.create_map(*[F.lit(x) for name, (base, size) in MEASURES.items() for x in (name, size)])
    bases = F.create_map(*[F.lit(x) for name, (base, size) in MEASURES.items() for x in (name, base)])
    number = F.regexp_replace(F.regexp_extract(unit, PACKAGING, 1), ",", ".").try_cast("double")
    measure = F.regexp_extract(unit, PACKAGING, 2)
    return (F.when(bases[unit].isNotNull(), F.struct(bases[unit].alias("unidade_base"), sizes[unit].alias("fator")))
             .when(number > 0, F.struct(bases[measure].alias("unidade_base"), (number * sizes[measure]).alias("fator")))
             .otherwise(F.struct(unit.alias("unidade_base"), F.lit(1.0).alias("fator"))))


def base_unit_prices(valid: DataFrame) -> DataFrame:
    """Price reference per item and base unit (sheet, litre, metre, piece) and the saving against it.

    The outlier test and the quartiles are made anew from prices per base unit.  The saving
    is what was paid above the third quartile, NULL with fewer than ``MIN_GROUP`` comparable rows.
    """
    rows = (valid.select("codigo_item", "unidade_medida", "valor_unitario", "quantidade",
                         base_unit(F.col("unidade_medida")).alias("_base"))
                 .select("codigo_item", "unidade_medida", F.col("_base.unidade_base").alias("unidade_base"),
                         (F.col("valor_unitario") / F.col("_base.fator")).alias("preco_base"),
                         (F.col("quantidade") * F.col("_base.fator")).alias("quantidade_base")))
    priced = price_reference(rows, ("codigo_item", "unidade_base"), "preco_base")
    group_values = ["compras_comparaveis", "preco_p25", "preco_mediano", "preco_p75", "preco_homogeneo"]
    excess = F.greatest(F.col("preco_base") - F.col("preco_p75"), F.lit(0.0)) * F.col("quantidade_base")
    groups = priced.groupBy("codigo_item", "unidade_base").agg(
        F.count(F.lit(1)).alias("compras"), F.countDistinct("unidade_medida").alias("embalagens"),
        *[F.max(c).alias(c) for c in group_values], exact_sum(F.when(~F.col("preco_suspeito"), excess)).alias("_economia"))
    return groups.select("codigo_item", "unidade_base", "compras", "embalagens", *group_values,
                         F.when(F.col("compras_comparaveis") >= MIN_GROUP, F.col("_economia")).alias("economia_conservadora"))


def screen_open_lines(lines: DataFrame, valid: DataFrame) -> DataFrame:
    """Open lines whose estimated unit price is above the third quartile of homogeneous, well-sampled groups.

    ``lines`` holds all publications of the lines; a line counts as its latest one says.
    """
    group = ["codigo_item", "unidade_medida"]
    reference = (valid.where((F.col("compras_comparaveis") >= MIN_GROUP) & F.col("preco_homogeneo"))
                      .groupBy(*group).agg(F.max("preco_p75").alias("preco_p75")))
    # Versions are compared as the clean layer does, and on the quantity last.
    still_open = latest_lines(lines.select(*VERSION_COLUMNS, "quantidade")).where(
        (F.col("situacao_item") == OPEN_STATUS) & (F.coalesce("nome_tipo_item", F.lit("Material")) == "Material"))
    estimated = still_open.select(
        "id_compra_item", "cnpj_orgao", F.col("codigo_item_catalogo").alias("codigo_item"),
        normalize_unit("unidade_medida").alias("unidade_medida"), "valor_unitario_estimado",
        F.col("quantidade").alias("quantidade_estimada"))
    above = estimated.join(reference, group).where(F.col("valor_unitario_estimado") > F.col("preco_p75"))
    return above.select(
        "id_compra_item", "cnpj_orgao", *group, "valor_unitario_estimado", "preco_p75", "quantidade_estimada",
        ((F.col("valor_unitario_estimado") - F.col("preco_p75")) * F.col("quantidade_estimada")).alias("excesso"))
