"""Star schema: item, supplier, agency and date dimensions and the purchase fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.frequency import most_frequent
from spendscope.operators.price import MIN_GROUP
from spendscope.operators.ranking import dense_key
from spendscope.plans.slices import registry_id

# Category of each studied catalogue group.
CATEGORIES = {"70": "Informática", "75": "Escritório", "79": "Limpeza"}
# Label for an attribute the sources do not provide.
NOT_INFORMED = "Não informado"
# Name shown for every person supplier.
PERSON_NAME = "Pessoa física"

# What the date dimension says of each day (``data``).
DATE_ATTRIBUTES = {
    "ano": "CAST(year(data) AS BIGINT)",
    "trimestre": "CAST(quarter(data) AS BIGINT)",
    "mes": "CAST(month(data) AS BIGINT)",
    "ano_mes": "date_format(data, 'yyyy-MM')",
    "inicio_do_mes": "trunc(data, 'MM')",
}

FACT_COLUMNS = [
    "id_compra_item", "id_compra", "sk_item", "sk_fornecedor", "sk_orgao", "data", "sigla_uf",
    "modalidade", "unidade_medida", "quantidade", "valor_unitario", "valor_total",
    "preco_suspeito", "compras_comparaveis", "preco_p25", "preco_mediano", "preco_p75",
    "preco_homogeneo", "comparavel",
]


def category_of(group_code):
    """Category name of a catalogue group code (NULL outside the study)."""
    expr = None
    for code, name in CATEGORIES.items():
        expr = (F.when(group_code == code, name) if expr is None
                else expr.when(group_code == code, name))
    return expr


def dim_item(catalog: DataFrame) -> DataFrame:
    """Every sliced catalogue item with a dense key in code order and its category."""
    items = catalog.select(
        "codigo_item", "descricao_item", F.col("nome_pdm").alias("nome_padrao"),
        "codigo_classe", "nome_classe", "codigo_grupo",
        category_of(F.col("codigo_grupo")).alias("categoria"))
    return dense_key(items, "codigo_item", "sk_item").select(
        "sk_item", "codigo_item", "descricao_item", "nome_padrao", "codigo_classe",
        "nome_classe", "codigo_grupo", "categoria")


def dim_supplier(valid: DataFrame, documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Winners of valid lines, with registry attributes when a registry row exists.

    Person suppliers are shown as 'Pessoa física' under their pseudonymised
    document; other suppliers take the registered name, else the name most
    often typed on their valid lines.
    """
    typed_names = most_frequent(valid, ["id_fornecedor"], "nome_fornecedor", "_nome_compras")
    reg = registry.select(registry_id(registry).alias("_registry_id"),
                          "nome_razao_social", F.col("sigla_uf").alias("_uf"), "porte_empresa")
    d = (typed_names.join(documents.select("id_fornecedor", "tipo_documento", "documento_publico"),
                          "id_fornecedor")
                    .join(reg, F.col("id_fornecedor") == F.col("_registry_id"), "left"))
    rows = d.select(
        F.col("documento_publico").alias("documento"),
        "tipo_documento",
        F.when(F.col("tipo_documento") == "CPF", F.lit(PERSON_NAME))
         .otherwise(F.coalesce("nome_razao_social", "_nome_compras")).alias("nome"),
        F.coalesce("_uf", F.lit(NOT_INFORMED)).alias("sigla_uf"),
        F.coalesce("porte_empresa", F.lit(NOT_INFORMED)).alias("porte"),
        F.col("_registry_id").isNotNull().alias("tem_cadastro"))
    return dense_key(rows, "documento", "sk_fornecedor").select(
        "sk_fornecedor", "documento", "tipo_documento", "nome", "sigla_uf", "porte",
        "tem_cadastro")


def dim_agency(valid: DataFrame, tenders: DataFrame) -> DataFrame:
    """Every buyer of a valid line with its most frequent name, level and branch.

    Each attribute is picked on its own over the agency's tender headers
    (one per tender).  Agencies with no header get 'Não informado'.
    """
    buyers = valid.select("cnpj_orgao").distinct()
    attrs = None
    for col in ("nome_orgao", "esfera", "poder"):
        top = most_frequent(tenders, ["cnpj_orgao"], col)
        attrs = top if attrs is None else attrs.join(top, "cnpj_orgao")
    attrs = attrs.withColumn("_has_header", F.lit(True))
    d = buyers.join(attrs, "cnpj_orgao", "left")
    rows = d.select(
        "cnpj_orgao",
        *[F.when(F.col("_has_header").isNull(), F.lit(NOT_INFORMED)).otherwise(F.col(c)).alias(c)
          for c in ("nome_orgao", "esfera", "poder")])
    return dense_key(rows, "cnpj_orgao", "sk_orgao").select(
        "sk_orgao", "cnpj_orgao", "nome_orgao", "esfera", "poder")


def dim_time(valid: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last award date of the valid lines."""
    span = valid.agg(F.min("data_resultado").alias("_first"), F.max("data_resultado").alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("data"))
    return days.select("data", *[F.expr(x).alias(name) for name, x in DATE_ATTRIBUTES.items()])


def fact_item_purchase(valid: DataFrame, items: DataFrame, documents: DataFrame,
                       suppliers: DataFrame, agencies: DataFrame,
                       tenders: DataFrame) -> DataFrame:
    """One row per valid line that finds its item, supplier and agency.

    The supplier is found through the public document, so person suppliers
    are joined by pseudonym.  State and modality come from the tender header.
    Outlier rows stay: they count in spend but not in price comparison.
    """
    # Winner id -> supplier key, joined on the two small tables first, so the
    # large side pays one supplier join instead of two.
    supplier_keys = (documents.select("id_fornecedor", "documento_publico")
                     .join(suppliers.select(F.col("documento").alias("documento_publico"),
                                            "sk_fornecedor"), "documento_publico")
                     .select("id_fornecedor", "sk_fornecedor"))
    f = (valid
         .join(items.select("codigo_item", "sk_item"), "codigo_item")
         .join(supplier_keys, "id_fornecedor")
         .join(agencies.select("cnpj_orgao", "sk_orgao"), "cnpj_orgao")
         .join(tenders.select("id_compra", F.col("sigla_uf").alias("_uf"),
                              F.col("modalidade").alias("_modalidade")), "id_compra", "left"))
    return f.select(
        "id_compra_item", "id_compra", "sk_item", "sk_fornecedor", "sk_orgao",
        F.col("data_resultado").alias("data"),
        F.coalesce("_uf", F.lit(NOT_INFORMED)).alias("sigla_uf"),
        F.coalesce("_modalidade", F.lit(NOT_INFORMED)).alias("modalidade"),
        "unidade_medida", "quantidade", "valor_unitario", "valor_total", "preco_suspeito",
        "compras_comparaveis", "preco_p25", "preco_mediano", "preco_p75", "preco_homogeneo",
        ((F.col("compras_comparaveis") >= MIN_GROUP) & ~F.col("preco_suspeito")).alias("comparavel"))
