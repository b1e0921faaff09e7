"""Marts that answer the three questions of the study.

* where the spend is: supplier spend per category with ABC curve;
* where the price is high: price dispersion per comparison group;
* how much could be saved: ceiling and conservative savings per group;
plus one summary row per category and two small views over the marts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.ratios import abc_class, safe_ratio
from spendscope.operators.ranking import Total, global_rank, in_order
from spendscope.session import cut_lineage

# Decimal type for order-independent sums of money: 26 integer and 12 fractional digits.
EXACT_MONEY = "decimal(38,12)"


def exact_sum(c: Column | str) -> Column:
    """Sum of an amount that does not depend on the order of the rows."""
    return F.sum((F.col(c) if isinstance(c, str) else c).cast(EXACT_MONEY)).cast("double")

SUPPLIER_SPEND_COLUMNS = [
    "categoria", "sk_fornecedor", "gasto", "itens_comprados", "orgaos_atendidos", "posicao",
    "participacao", "participacao_acumulada", "classe_abc",
]
ITEM_SAVINGS_COLUMNS = [
    "categoria", "nome_classe", "nome_padrao", "descricao_item", "sk_item", "unidade_medida",
    "preco_homogeneo", "compras", "gasto", "compras_acima_p75", "economia_teto",
    "economia_conservadora", "economia_conservadora_pct", "posicao_geral", "posicao_na_categoria",
]
# Groups eligible for "act first": homogeneous, with at least this many purchases.
ACT_FIRST_MIN_PURCHASES = 50
ACT_FIRST_TOP = 5
TOP_SHARE_SUPPLIERS = 10


def excess_cost(price: str, reference: str) -> Column:
    """Paid above ``reference``, times quantity; 0 when at or below it."""
    return F.greatest(F.col(price) - F.col(reference), F.lit(0.0)) * F.col("quantidade")


def with_category(fact: DataFrame, items: DataFrame) -> DataFrame:
    return fact.join(items.select("sk_item", "categoria"), "sk_item")


def mart_supplier_spend(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Supplier spend per category with rank, share, running share and ABC class.

    The running share orders suppliers by spend descending, then key
    ascending, so tied suppliers get different values; the class uses the
    share accumulated before the supplier.
    """
    agg = (with_category(fact, items)
           .groupBy("categoria", "sk_fornecedor")
           # Exact sum: equal spends must tie whatever order the rows arrive in.
           .agg(exact_sum(F.col("valor_total")).alias("gasto"),
                F.count(F.lit(1)).alias("itens_comprados"),
                F.countDistinct("sk_orgao").alias("orgaos_atendidos")))
    agg = cut_lineage(agg)  # so that ranking it does not read the fact again
    totals = agg.groupBy("categoria").agg(F.sum("gasto").alias("_total"))
    ranked = in_order(agg, "gasto", {"posicao": "rank", "_acc": Total("gasto", tiebreak=(F.col("sk_fornecedor").asc(),))},
                      partition_by=["categoria"], ascending=False)
    out = (ranked.join(totals, "categoria")
                 .withColumn("posicao", F.col("posicao").cast("int"))
                 .withColumn("participacao", F.try_divide("gasto", "_total"))
                 .withColumn("participacao_acumulada", F.try_divide("_acc", "_total")))
    return out.withColumn("classe_abc", abc_class(F.col("participacao_acumulada"),
                                                  F.col("participacao"))
                          ).select(*SUPPLIER_SPEND_COLUMNS)


def mart_item_price(fact: DataFrame) -> DataFrame:
    """Price dispersion of each comparison group over its comparable purchases."""
    return (fact.filter(F.col("comparavel"))
                .groupBy("sk_item", "unidade_medida")
                .agg(F.count(F.lit(1)).alias("compras"),
                     F.countDistinct("sk_orgao").alias("orgaos"),
                     F.countDistinct("sk_fornecedor").alias("fornecedores"),
                     F.sum("valor_total").alias("gasto"),
                     F.sum("quantidade").alias("quantidade"),
                     F.min("valor_unitario").alias("preco_minimo"),
                     F.max("preco_p25").alias("preco_p25"),
                     F.max("preco_mediano").alias("preco_mediano"),
                     F.max("preco_p75").alias("preco_p75"),
                     F.max("valor_unitario").alias("preco_maximo"))
                .withColumn("dispersao_p75_p25", safe_ratio(F.col("preco_p75"), F.col("preco_p25"))))


def mart_item_savings(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Ceiling (down to the median) and conservative (down to p75) savings per group.

    Ranks by conservative saving: over all groups (distributed global rank)
    and within each category; ties share a rank and the next one skips.
    """
    agg = (fact.filter(F.col("comparavel"))
               .groupBy("sk_item", "unidade_medida")
               .agg(F.max("preco_homogeneo").alias("preco_homogeneo"),
                    F.count(F.lit(1)).alias("compras"),
                    exact_sum(F.col("valor_total")).alias("gasto"),
                    F.count_if(F.col("valor_unitario") > F.col("preco_p75")).alias("compras_acima_p75"),
                    exact_sum(excess_cost("valor_unitario", "preco_mediano")).alias("economia_teto"),
                    exact_sum(excess_cost("valor_unitario", "preco_p75"))
                     .alias("economia_conservadora")))
    agg = cut_lineage(agg)  # as in the supplier mart
    described = (agg.join(items.select("sk_item", "categoria", "nome_classe", "nome_padrao",
                                       "descricao_item"), "sk_item")
                    .withColumn("economia_conservadora_pct",
                                safe_ratio(F.col("economia_conservadora"), F.col("gasto"))))
    ranked = global_rank(described, "economia_conservadora", "posicao_geral", ascending=False)
    ranked = global_rank(ranked, "economia_conservadora", "posicao_na_categoria",
                         ascending=False, partition_by=["categoria"])
    return (ranked.withColumn("posicao_geral", F.col("posicao_geral").cast("int"))
                  .withColumn("posicao_na_categoria", F.col("posicao_na_categoria").cast("int"))
                  .select(*ITEM_SAVINGS_COLUMNS))


def concentration(supplier_spend: DataFrame) -> DataFrame:
    """Per category: HHI (0-10,000), top-10 share and number of class-A suppliers."""
    return supplier_spend.groupBy("categoria").agg(
        F.sum(F.pow(F.col("participacao") * 100, 2)).alias("hhi"),
        F.sum(F.when(F.col("posicao") <= TOP_SHARE_SUPPLIERS, F.col("participacao"))
               .otherwise(0.0)).alias("participacao_top_10"),
        F.count_if(F.col("classe_abc") == "A").alias("fornecedores_classe_a"))


def mart_category_summary(fact: DataFrame, items: DataFrame, supplier_spend: DataFrame,
                          savings: DataFrame) -> DataFrame:
    """One row per category: spend, comparable and suspect spend, concentration, savings."""
    f = with_category(fact, items)
    spend = f.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("itens_comprados"),
        F.countDistinct("sk_orgao").alias("orgaos"),
        F.countDistinct("sk_fornecedor").alias("fornecedores"),
        F.sum("valor_total").alias("gasto_total"),
        F.sum(F.when(F.col("comparavel"), F.col("valor_total")).otherwise(0.0)).alias("gasto_comparavel"),
        F.count_if(F.col("preco_suspeito")).alias("itens_preco_suspeito"),
        F.sum(F.when(F.col("preco_suspeito"), F.col("valor_total")).otherwise(0.0)).alias("gasto_preco_suspeito"))
    conc = concentration(supplier_spend)
    sav = savings.groupBy("categoria").agg(
        F.sum("economia_teto").alias("economia_teto"),
        F.sum("economia_conservadora").alias("economia_conservadora"),
        F.sum(F.when(F.col("preco_homogeneo"), F.col("gasto")).otherwise(0.0)).alias("gasto_homogeneo"),
        F.sum(F.when(F.col("preco_homogeneo"), F.col("economia_conservadora")).otherwise(0.0))
         .alias("economia_homogenea"))
    out = spend.join(conc, "categoria").join(sav, "categoria")
    return out.withColumn("economia_conservadora_pct",
                          safe_ratio(F.col("economia_conservadora"), F.col("gasto_comparavel"))
                          ).select(
        "categoria", "itens_comprados", "orgaos", "fornecedores", "gasto_total", "gasto_comparavel",
        "itens_preco_suspeito", "gasto_preco_suspeito", "hhi", "participacao_top_10",
        "fornecedores_classe_a", "economia_teto", "economia_conservadora", "gasto_homogeneo",
        "economia_homogenea", "economia_conservadora_pct")


def act_first(savings: DataFrame, min_purchases: int = ACT_FIRST_MIN_PURCHASES,
              top: int = ACT_FIRST_TOP) -> DataFrame:
    """Per category, the homogeneous groups with enough purchases and the largest
    conservative saving (rank within the kept groups, ties kept)."""
    kept = savings.filter(F.col("preco_homogeneo") & (F.col("compras") >= min_purchases))
    ranked = global_rank(kept, "economia_conservadora", "posicao", ascending=False,
                         partition_by=["categoria"])
    return (ranked.filter(F.col("posicao") <= top)
                  .select("categoria", "sk_item", "unidade_medida", "nome_padrao", "compras",
                          "economia_conservadora", F.col("posicao").cast("int").alias("posicao")))


def abc_class_counts(supplier_spend: DataFrame) -> DataFrame:
    """Suppliers, spend and share in each ABC class per category."""
    return supplier_spend.groupBy("categoria", "classe_abc").agg(
        F.count(F.lit(1)).alias("fornecedores"),
        F.sum("gasto").alias("gasto"),
        F.sum("participacao").alias("participacao"))


def homogeneous_groups(savings: DataFrame) -> DataFrame:
    """Per category: comparison groups, homogeneous groups, and the spend of each set.

    Homogeneous groups (p75 at most twice p25) are where the defensible saving
    is claimed, so their share of groups and of spend says how much of the
    comparable spend that estimate covers.
    """
    h = F.coalesce(F.col("preco_homogeneo"), F.lit(False))
    return savings.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("grupos"),
        F.count_if(h).alias("grupos_homogeneos"),
        F.sum("gasto").alias("gasto"),
        F.coalesce(F.sum(F.when(h, F.col("gasto"))), F.lit(0.0)).alias("gasto_homogeneo"),
        F.coalesce(F.sum(F.when(h, F.col("economia_conservadora"))), F.lit(0.0))
         .alias("economia_homogenea"))
