"""Purchases compared across years, publication months, ways of buying and suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.ratios import safe_ratio
from spendscope.operators.latest import latest_by
from spendscope.operators.quantiles import group_quantiles
from spendscope.plans.clean import LATEST_LINE_ORDER, VERSION_COLUMNS, typed_lines
from spendscope.plans.marts import EXACT_MONEY, exact_sum, excess_cost

PRICE_GROUP = ["sk_item", "unidade_medida"]
# Registered purchases that a group needs for a price to compare separate ones with.
MIN_REGISTERED = 10


def _or_zero(amount: Column) -> Column:
    return F.coalesce(exact_sum(amount), F.lit(0.0))


def explain_spend_change(fact: DataFrame, before: int = 2024, after: int = 2025) -> DataFrame:
    """Per category: what prices, quantities, new and dropped items did to the spend of two years.

    ``fact`` has the item's category.  Suspect prices and unknown totals are left out.  A group
    (item and unit) has one price a year, its spend over its quantity, so the effects add up.
    """
    year = F.year("data")
    rows = fact.where(~F.col("preco_suspeito") & F.col("valor_total").isNotNull() & year.isin(before, after))

    def of(when: int, c: str) -> Column:
        return _or_zero(F.when(year == when, F.col(c)))

    groups = rows.groupBy("categoria", *PRICE_GROUP).agg(
        of(before, "valor_total").alias("s0"), of(after, "valor_total").alias("s1"), of(before, "quantidade").alias("q0"), of(after, "quantidade").alias("q1"),
        F.max(year == before).alias("had"), F.max(year == after).alias("has"))
    both, price_0, price_1 = F.col("had") & F.col("has"), F.try_divide("s0", "q0"), F.try_divide("s1", "q1")
    return groups.groupBy("categoria").agg(
        _or_zero(F.col("s0")).alias(f"gasto_{before}"), _or_zero(F.col("s1")).alias(f"gasto_{after}"),
        _or_zero(F.when(both, (price_1 - price_0) * F.col("q1"))).alias("efeito_preco"),
        _or_zero(F.when(both, (F.col("q1") - F.col("q0")) * price_0)).alias("efeito_quantidade"),
        _or_zero(F.when(~F.col("had"), F.col("s1"))).alias("itens_novos"),
        _or_zero(F.when(~F.col("has"), -F.col("s0"))).alias("itens_encerrados"))


def spend_revisions(lines: DataFrame) -> DataFrame:
    """Spend of each award month as it was known at the end of each publication month.

    ``lines`` holds all publications.  A version counts from its month of publication until
    the line's next version, so every line is cleaned once per version, not once per month: it
    enters the sum of its award month in one month and leaves it in another.
    """
    month = F.trunc("data_inclusao_pncp", "MM")
    published = lines.select(*VERSION_COLUMNS).withColumn("mes_publicacao", month)
    versions = latest_by(published, ["id_compra_item", "mes_publicacao"], [F.col(c).desc_nulls_last() for c in LATEST_LINE_ORDER])
    following = F.lead("mes_publicacao").over(Window.partitionBy("id_compra_item").orderBy("mes_publicacao"))
    valid = typed_lines(versions.withColumn("mes_seguinte", following), ["mes_publicacao", "mes_seguinte"]).where(F.col("motivo_exclusao").isNull())
    moves = valid.select(
        F.trunc("data_resultado", "MM").alias("mes_resultado"), F.col("valor_total").cast(EXACT_MONEY).alias("valor"),
        F.explode(F.array(F.struct(F.col("mes_publicacao").alias("mes"), F.lit(1).alias("sinal")),
                          F.struct(F.col("mes_seguinte").alias("mes"), F.lit(-1).alias("sinal")))).alias("m")).where("m.mes IS NOT NULL")
    sign = F.col("m.sinal")
    moved = moves.groupBy("mes_resultado", F.col("m.mes").alias("mes_publicacao")).agg(
        F.sum(sign).alias("linhas"), F.sum(sign * F.col("valor")).alias("valor"), F.sum(F.when(F.col("valor").isNotNull(), sign)).alias("com_valor"))
    # From here on there is a row per pair of months.
    last = lines.agg(F.max(month).alias("ultimo"))
    months = moved.groupBy("mes_resultado").agg(F.min("mes_publicacao").alias("primeiro")).crossJoin(last).select(
        "mes_resultado", "ultimo", F.explode(F.expr("sequence(primeiro, ultimo, interval 1 month)")).alias("mes_publicacao"))
    so_far = Window.partitionBy("mes_resultado").orderBy("mes_publicacao").rowsBetween(Window.unboundedPreceding, 0)
    known = months.join(moved, ["mes_resultado", "mes_publicacao"], "left").select(
        "mes_publicacao", "mes_resultado", "ultimo", F.sum("linhas").over(so_far).alias("linhas"),
        F.when(F.sum("com_valor").over(so_far) > 0, F.sum("valor").over(so_far)).cast("double").alias("gasto"))
    final = F.max(F.when((F.col("mes_publicacao") == F.col("ultimo")) & (F.col("linhas") > 0), F.col("gasto"))).over(Window.partitionBy("mes_resultado"))
    return known.withColumn("gasto_final", final).where("linhas > 0").select(
        "mes_publicacao", "mes_resultado", "linhas", "gasto", "gasto_final", safe_ratio(F.col("gasto"), F.col("gasto_final")).alias("completude"))


def price_registration_savings(fact: DataFrame, items: DataFrame, headers: DataFrame) -> DataFrame:
    """Prices under price registration and in separate purchases, and what the latter would save at the former.

    ``headers`` holds all publications of the tenders; each counts as its latest one says.
    Only comparable purchases of homogeneous groups are compared.
    """
    latest = headers.groupBy("id_compra").agg(F.max(F.struct("data_publicacao_pncp", "nome_orgao", "indicador_srp")).alias("h"))
    rows = (fact.where(F.col("comparavel") & F.col("preco_homogeneo")).join(latest.select("id_compra", F.col("h.indicador_srp").alias("srp")), "id_compra")
            .where(F.col("srp").isNotNull()).select(*PRICE_GROUP, "srp", "valor_unitario", "quantidade"))
    medians = group_quantiles(rows, [*PRICE_GROUP, "srp"], "valor_unitario", {"mediana": 0.5}, "n")
    kinds = medians.groupBy(*PRICE_GROUP).agg(
        *[F.max(F.when(F.col("srp") == srp, F.col(c))).alias(name) for name, srp, c in (
            ("compras_registro", True, "n"), ("compras_avulsas", False, "n"), ("preco_registro", True, "mediana"), ("preco_avulso", False, "mediana"))],
    ).where((F.col("compras_registro") >= MIN_REGISTERED) & (F.col("compras_avulsas") >= 1))
    values = ["compras_registro", "compras_avulsas", "preco_registro", "preco_avulso"]
    saved = rows.where(~F.col("srp")).join(kinds, PRICE_GROUP).groupBy(*PRICE_GROUP, *values).agg(
        exact_sum(F.col("valor_unitario") * F.col("quantidade")).alias("gasto_avulso"),
        exact_sum(excess_cost("valor_unitario", "preco_registro")).alias("economia"))
    return saved.join(items.select("sk_item", "codigo_item"), "sk_item").select("codigo_item", "unidade_medida", *values, "gasto_avulso", "economia")


def replace_tail_suppliers(fact: DataFrame, supplier_spend: DataFrame, suppliers: DataFrame) -> DataFrame:
    """What each class C supplier of a category sold that its class A suppliers sell too, and at what price.

    ``fact`` has the item's category, and ``supplier_spend`` the class of each supplier in it.
    """
    rows = fact.join(supplier_spend.select("categoria", "sk_fornecedor", "classe_abc"), ["categoria", "sk_fornecedor"])
    offers = group_quantiles(rows.where((F.col("classe_abc") == "A") & F.col("comparavel")), PRICE_GROUP, "valor_unitario", {"preco_a": 0.5}, "ofertas")
    tail = rows.where(F.col("classe_abc") == "C").join(offers, PRICE_GROUP, "left")
    replaceable = F.col("comparavel") & F.col("ofertas").isNotNull()
    found = tail.groupBy("categoria", "sk_fornecedor").agg(
        F.count("*").alias("compras"), F.count_if(replaceable).alias("compras_substituiveis"),
        _or_zero(F.when(replaceable, F.col("valor_unitario") * F.col("quantidade"))).alias("gasto_substituivel"),
        _or_zero(F.when(replaceable, F.col("preco_a") * F.col("quantidade"))).alias("custo_substituto"))
    return found.join(suppliers.select("sk_fornecedor", "documento"), "sk_fornecedor").select(
        "categoria", "documento", "compras", "compras_substituiveis", "gasto_substituivel", "custo_substituto",
        (F.col("compras") == F.col("compras_substituiveis")).alias("dispensavel"))
