"""What a delivery of newly published lines changed in the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.plans.marts import exact_sum


def fact_with_codes(fact: DataFrame, items: DataFrame, suppliers: DataFrame, agencies: DataFrame) -> DataFrame:
    """The fact with the source codes of its item, supplier and agency in place of surrogate keys."""
    return (fact.join(items.select("sk_item", "codigo_item"), "sk_item")
                .join(suppliers.select("sk_fornecedor", "documento"), "sk_fornecedor")
                .join(agencies.select("sk_orgao", "cnpj_orgao"), "sk_orgao")
                .select("id_compra_item", "codigo_item", "documento", "cnpj_orgao", "data", "unidade_medida", "quantidade",
                        "valor_unitario", "valor_total", "preco_suspeito", "compras_comparaveis", "preco_p25",
                        "preco_mediano", "preco_p75", "comparavel"))


def explain_drift(before: DataFrame, after: DataFrame, clean_before: DataFrame) -> DataFrame:
    """Per category and cause, the lines that changed and by how much they moved the spend.

    ``before`` and ``after`` are the fact with its categories, ``clean_before`` all cleaned
    lines before, also the excluded ones.  A line that changed category counts in both.
    An unknown total counts as 0.
    """
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select("id_compra_item", F.struct("categoria", F.coalesce("valor_total", F.lit(0.0)).alias("total")).alias(name))

    old, new = F.col("antes"), F.col("depois")
    known = clean_before.select("id_compra_item", F.lit(True).alias("conhecida"))
    both = (side(before, "antes").join(side(after, "depois"), "id_compra_item", "full_outer")
            .where(old.isNull() | new.isNull() | (old != new)).join(known, "id_compra_item", "left"))

    def change(cause: str, category: Column, amount: Column) -> Column:
        return F.struct(category.alias("categoria"), F.lit(cause).alias("causa"), amount.alias("valor"))

    causes = (F.when(old.isNull() & F.col("conhecida").isNull(), F.array(change("entrou no recorte", new.categoria, new.total)))
               .when(old.isNull(), F.array(change("voltou à análise", new.categoria, new.total)))
               .when(new.isNull(), F.array(change("saiu da análise", old.categoria, -old.total)))
               .when(old.categoria != new.categoria, F.array(change("mudou de categoria", old.categoria, -old.total),
                                                             change("mudou de categoria", new.categoria, new.total)))
               .otherwise(F.array(change("mudou de valor", new.categoria, new.total - old.total))))
    return (both.select(F.inline(causes)).groupBy("categoria", "causa")
                .agg(F.count(F.lit(1)).alias("linhas"), F.round(exact_sum("valor"), 2).alias("variacao")))
