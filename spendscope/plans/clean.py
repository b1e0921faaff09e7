"""Clean layer: documents, one typed row per line, valid lines, one header per tender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.documents import cnpj_valid, document_type, public_document
from spendscope.functions.text import normalize_unit, trim_unicode
from spendscope.operators.latest import latest_by
from spendscope.operators.price import price_reference, price_reference_groups
from spendscope.operators.quantiles import value_counts

# Exclusion reasons in the order they are tested; the first match wins.
EXCLUSION_REASONS = [
    "nao_e_material",
    "sem_resultado_homologado",
    "sem_fornecedor",
    "preco_ou_quantidade_invalidos",
    "sem_data_de_resultado",
    "sem_unidade_de_medida",
]

CLEAN_COLUMNS = [
    "id_compra_item", "id_compra", "ano_compra", "cnpj_orgao", "codigo_item", "nome_tipo_item",
    "situacao_item", "id_fornecedor", "unidade_medida_original", "quantidade", "valor_unitario",
    "valor_total", "valor_unitario_estimado", "descricao_resumida", "nome_fornecedor",
    "tem_resultado", "data_resultado", "unidade_medida", "motivo_exclusao",
]

PRICE_REFERENCE_COLUMNS = [
    "preco_suspeito", "compras_comparaveis", "preco_p25", "preco_mediano", "preco_p75",
    "preco_homogeneo",
]

VALID_COLUMNS = [c for c in CLEAN_COLUMNS if c != "motivo_exclusao"] + PRICE_REFERENCE_COLUMNS


def supplier_documents(lines: DataFrame) -> DataFrame:
    """One row per distinct winner id: document type, public document, check digits."""
    ids = lines.filter(F.col("id_fornecedor").isNotNull()).select("id_fornecedor").distinct()
    return ids.select(
        "id_fornecedor",
        document_type("id_fornecedor").alias("tipo_documento"),
        public_document("id_fornecedor").alias("documento_publico"),
        cnpj_valid("id_fornecedor").alias("cnpj_valido"),
    )


def unit_spellings(lines: DataFrame) -> DataFrame:
    """Each distinct typed unit spelling, its normalised unit and its line count."""
    return (lines.filter(F.col("unidade_medida").isNotNull())
                 .groupBy(F.col("unidade_medida").alias("unidade_medida_original"))
                 .agg(F.count(F.lit(1)).alias("linhas"))
                 .select("unidade_medida_original",
                         normalize_unit("unidade_medida_original").alias("unidade_medida"),
                         "linhas"))


def exclusion_reason() -> F.Column:
    """First failing rule of a typed line, or NULL for a valid line.

    SQL three-valued logic is intended: a NULL item type passes the
    'not material' test, and a NULL status alone passes the awarded test.
    """
    c = F.col
    return (F.when(c("nome_tipo_item") != "Material", "nao_e_material")
             .when((c("situacao_item") != "Homologado") | ~c("tem_resultado"),
                   "sem_resultado_homologado")
             .when(c("id_fornecedor").isNull(), "sem_fornecedor")
             .when(F.coalesce(c("valor_unitario"), F.lit(0.0)) <= 0, "preco_ou_quantidade_invalidos")
             .when(F.coalesce(c("quantidade"), F.lit(0.0)) <= 0, "preco_ou_quantidade_invalidos")
             .when(c("data_resultado").isNull(), "sem_data_de_resultado")
             .when(F.coalesce(trim_unicode(c("unidade_medida_original")), F.lit("")) == "",
                   "sem_unidade_de_medida"))


# Order that picks the latest publication of a line: publication time, then the
# greatest awarded total, then the greatest awarded unit price (NULLs lowest).
LATEST_LINE_ORDER = ["data_inclusao_pncp", "valor_total_resultado", "valor_unitario_resultado"]

# Source columns that the clean layer is made of. Versions are compared on these
# alone, so the long item descriptions never travel through a shuffle.
VERSION_COLUMNS = [
    "ano", "id_compra", "id_compra_item", "cnpj_orgao", "nome_tipo_item", "codigo_item_catalogo",
    "descricao_resumida", "unidade_medida", "situacao_item", "valor_unitario_estimado",
    "quantidade_resultado", "valor_unitario_resultado", "valor_total_resultado", "id_fornecedor",
    "nome_fornecedor", "indicador_tem_resultado", "data_resultado", "data_inclusao_pncp",
]


def latest_lines(lines: DataFrame) -> DataFrame:
    """The latest publication of each line id (see ``LATEST_LINE_ORDER``).

    Remaining ties (exact copies, or rows equal on the order columns) are
    broken on every other column, greatest first, so the pick is total.
    """
    return latest_by(lines, ["id_compra_item"],
                     [F.col(c).desc_nulls_last() for c in LATEST_LINE_ORDER])


def typed_lines(latest: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Type, trim and normalise publications, and add the exclusion reason; columns in ``also`` are kept as they are."""
    typed = latest.select(
        *also,
        "id_compra_item", "id_compra",
        F.col("ano").alias("ano_compra"),
        "cnpj_orgao",
        F.col("codigo_item_catalogo").alias("codigo_item"),
        "nome_tipo_item", "situacao_item", "id_fornecedor",
        F.col("unidade_medida").alias("unidade_medida_original"),
        F.col("quantidade_resultado").alias("quantidade"),
        F.col("valor_unitario_resultado").alias("valor_unitario"),
        F.col("valor_total_resultado").alias("valor_total"),
        "valor_unitario_estimado",
        trim_unicode("descricao_resumida").alias("descricao_resumida"),
        trim_unicode("nome_fornecedor").alias("nome_fornecedor"),
        F.coalesce(F.col("indicador_tem_resultado"), F.lit(False)).alias("tem_resultado"),
        F.to_date(F.col("data_resultado")).alias("data_resultado"),
        normalize_unit("unidade_medida").alias("unidade_medida"),
    )
    return typed.withColumn("motivo_exclusao", exclusion_reason()).select(*CLEAN_COLUMNS, *also)


def clean_items(lines: DataFrame) -> DataFrame:
    """One cleaned row per line id: its latest publication, typed and normalised.

    No line is dropped; ``motivo_exclusao`` tells why a line stays out of
    the analysis.
    """
    return typed_lines(latest_lines(lines.select(*VERSION_COLUMNS)))


# Lines are compared with others of the same catalogue item and normalised unit.
COMPARISON_GROUP = ["codigo_item", "unidade_medida"]


def valid_lines(clean: DataFrame) -> DataFrame:
    """The clean lines that no rule excludes."""
    return clean.filter(F.col("motivo_exclusao").isNull()).drop("motivo_exclusao")


def price_counts(clean: DataFrame) -> DataFrame:
    """How many valid lines have each price, per comparison group."""
    return value_counts(valid_lines(clean), COMPARISON_GROUP, "valor_unitario").withColumnRenamed("_q_c", "linhas")


def valid_items(clean: DataFrame, approx: bool = False, counts: DataFrame | None = None) -> DataFrame:
    """Valid lines with the outlier flag and the two-pass price reference of their group.

    With the :func:`price_counts` of the groups, only the lines themselves are read for it.
    """
    counts = counts.withColumnRenamed("linhas", "_q_c") if counts is not None else None
    return price_reference(valid_lines(clean), COMPARISON_GROUP, "valor_unitario",
                           approx=approx, counts=counts).select(*VALID_COLUMNS)


def valid_group_reference(clean: DataFrame, approx: bool = False) -> DataFrame:
    """Group values of the price reference of the valid lines, one row per group."""
    return price_reference_groups(valid_lines(clean), COMPARISON_GROUP, "valor_unitario", approx=approx)


def clean_tenders(headers: DataFrame) -> DataFrame:
    """Latest publication of each tender header, with the agency name trimmed.

    Ties on the publication time go to the greatest agency name.
    """
    latest = latest_by(headers, ["id_compra"],
                       [F.col("data_publicacao_pncp").desc_nulls_last(),
                        F.col("nome_orgao").desc_nulls_last()])
    return latest.select("id_compra", "cnpj_orgao", "sigla_uf", "modalidade",
                         trim_unicode("nome_orgao").alias("nome_orgao"), "esfera", "poder")
