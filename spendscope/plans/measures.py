"""Named measures over the star, evaluated for a grouping and a filter.

A measure is an aggregate evaluated in a context: the group keys plus an
optional filter.  Empty sums and counts are NULL (a blank cell), ratios are
NULL on a NULL or zero denominator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.ratios import abc_class, safe_ratio
from spendscope.operators.quantiles import group_quantiles
from spendscope.operators.ranking import Total, in_order
from spendscope.plans.marts import EXACT_MONEY, excess_cost
from spendscope.session import cut_lineage

GROUP_KEYS = ["sk_item", "unidade_medida"]


def star(fact: DataFrame, items: DataFrame | None = None, suppliers: DataFrame | None = None,
         agencies: DataFrame | None = None, times: DataFrame | None = None) -> DataFrame:
    """The fact with the attributes of the given dimensions; give only those that are used."""
    if items is not None:
        fact = fact.join(items.select("sk_item", "codigo_item", "categoria", "nome_padrao"), "sk_item", "left")
    if suppliers is not None:
        fact = fact.join(suppliers.select("sk_fornecedor", "documento", "nome", "porte"), "sk_fornecedor", "left")
    if agencies is not None:
        fact = fact.join(agencies.select("sk_orgao", "nome_orgao"), "sk_orgao", "left")
    if times is not None:
        fact = fact.join(times.select("data", "inicio_do_mes"), "data", "left")
    return fact


def filter_category(df: DataFrame, categoria: str | None) -> DataFrame:
    """Apply the category slicer; ``None`` keeps every category."""
    return df if categoria is None else df.filter(F.col("categoria") == F.lit(categoria))


def non_zero(c: Column) -> Column:
    """A count, NULL (a blank cell) if it is 0."""
    return F.when(c != 0, c)


def is_comparable() -> Column:
    """Whether a purchase takes part in price comparisons."""
    return F.coalesce(F.col("comparavel"), F.lit(False))


def _above_p75() -> Column:
    return is_comparable() & (F.col("valor_unitario") > F.col("preco_p75"))


def _homogeneous() -> Column:
    return is_comparable() & F.coalesce(F.col("preco_homogeneo"), F.lit(False))


def measure_exprs() -> dict[str, Column]:
    """Additive measures by name: one aggregate expression each, evaluated per context."""
    v = F.col("valor_total")
    return {
        "gasto": F.sum(v),
        "itens": non_zero(F.count(F.lit(1))),
        "fornecedores": non_zero(F.countDistinct("sk_fornecedor")),
        "orgaos": non_zero(F.countDistinct("sk_orgao")),
        "compras_comparaveis": non_zero(F.count_if(is_comparable())),
        "gasto_comparavel": F.sum(F.when(is_comparable(), v)),
        "compras_acima_p75": non_zero(F.count_if(_above_p75())),
        "gasto_acima_p75": F.sum(F.when(_above_p75(), v)),
        "itens_preco_suspeito": non_zero(
            F.count_if(F.coalesce(F.col("preco_suspeito"), F.lit(False)))),
        "economia_teto": F.sum(F.when(is_comparable(), excess_cost("valor_unitario", "preco_mediano"))),
        "economia_conservadora": F.sum(F.when(is_comparable(),
                                              excess_cost("valor_unitario", "preco_p75"))),
        "economia_defensavel": F.sum(F.when(_homogeneous(),
                                            excess_cost("valor_unitario", "preco_p75"))),
        "gasto_homogeneo": F.sum(F.when(_homogeneous(), v)),
    }


def base_measures(names: Sequence[str] | None = None) -> list[Column]:
    """Aliased aggregate expressions of the named additive measures (all by default)."""
    exprs = measure_exprs()
    return [exprs[n].alias(n) for n in (names or exprs)]


def with_ratios(df: DataFrame) -> DataFrame:
    """Ratio measures derived from the additive ones."""
    c = F.col
    return (df.withColumn("ticket_medio", safe_ratio(c("gasto"), c("itens")))
              .withColumn("pct_defensavel", safe_ratio(c("economia_defensavel"), c("gasto_homogeneo")))
              .withColumn("agio_medio_p75", safe_ratio(c("economia_conservadora"),
                                                       c("gasto_acima_p75") - c("economia_conservadora"))))


def hhi(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Concentration index per context: sum over suppliers of (100 * share)^2."""
    by = list(by)
    per_supplier = rows.groupBy(*by, "sk_fornecedor").agg(F.sum("valor_total").alias("_g"))
    total = per_supplier.groupBy(*by).agg(F.sum("_g").alias("_t"))
    share = per_supplier.join(total, by) if by else per_supplier.crossJoin(total)
    return share.groupBy(*by).agg(
        F.sum(F.pow(F.try_divide(F.col("_g") * 100, F.col("_t")), 2)).alias("hhi"))


def measures_by_category(st: DataFrame) -> DataFrame:
    """Headline measures per category."""
    agg = with_ratios(st.groupBy("categoria").agg(*base_measures()))
    out = agg.join(hhi(st, ["categoria"]), "categoria", "left")
    return out.select(
        "categoria", "gasto", "itens", "fornecedores", "orgaos", "ticket_medio", "hhi",
        "compras_comparaveis", "gasto_comparavel", "compras_acima_p75", "gasto_acima_p75",
        "itens_preco_suspeito", "economia_teto", "economia_conservadora", "economia_defensavel",
        "gasto_homogeneo", "pct_defensavel", "agio_medio_p75")


def supplier_ranking(st: DataFrame, by: Sequence[str], supplier_keys: Sequence[str]) -> DataFrame:
    """Share, dense position, cumulative share with ties and ABC class of suppliers.

    Ranks run per context ``by``; suppliers with equal spend share the dense
    position and the cumulative share (which includes all of them).  A supplier
    whose spend is unknown comes last and has no share.
    """
    by = list(by)
    # One row per (context, supplier): small next to the lines, and read by
    # the ranking and the totals below, so it is stored once instead of recomputed.
    # Spend is summed exactly: a double sum depends on the order rows arrive in,
    # so suppliers with equal spend could fall apart and shift every position below.
    agg = cut_lineage(st.groupBy(*by, *supplier_keys).agg(
        F.sum(F.col("valor_total").cast(EXACT_MONEY)).cast("double").alias("gasto")))
    total = agg.groupBy(*by).agg(F.sum("gasto").alias("_total"))
    ranked = in_order(agg, "gasto", {"posicao": "dense_rank", "_cut_rank": "rank", "_acc": Total("gasto", peers=True)},
                      partition_by=by, ascending=False)
    out = (ranked.join(total, by) if by else ranked.crossJoin(total))
    out = (out.withColumn("participacao", F.try_divide("gasto", "_total"))
              .withColumn("participacao_acumulada", F.when(F.col("gasto").isNotNull(), F.try_divide("_acc", "_total"))))
    return out.withColumn("classe_abc", abc_class(F.col("participacao_acumulada"),
                                                  F.col("participacao"))).drop("_total", "_acc")


def measure_supplier_ranking(st: DataFrame) -> DataFrame:
    """Supplier measures per category: share, dense position, cumulative share, class."""
    return supplier_ranking(st, ["categoria"], ["sk_fornecedor"]).select(
        "categoria", "sk_fornecedor", "gasto", "participacao", "posicao",
        "participacao_acumulada", "classe_abc")


def measure_price_by_group(st: DataFrame) -> DataFrame:
    """Price measures per comparison group over comparable rows, with the median paid."""
    comp = st.filter(is_comparable())
    agg = comp.groupBy(*GROUP_KEYS).agg(
        F.min("preco_p25").alias("preco_p25"), F.min("preco_p75").alias("preco_p75"),
        F.min("valor_unitario").alias("menor_preco"), F.max("valor_unitario").alias("maior_preco"))
    median = group_quantiles(comp, GROUP_KEYS, "valor_unitario",
                             {"preco_mediano_pago": 0.5}, "_n").drop("_n")
    return (agg.join(median, GROUP_KEYS, "left")
               .withColumn("dispersao", safe_ratio(F.col("preco_p75"), F.col("preco_p25")))
               .select(*GROUP_KEYS, "preco_p25", "preco_p75", "menor_preco", "maior_preco",
                       "preco_mediano_pago", "dispersao"))


def measure_monthly_spend(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Monthly spend over the gap-free calendar, previous month, change and year to date."""
    months = times.select("inicio_do_mes").distinct()
    spend = (fact.groupBy(F.trunc("data", "MM").alias("inicio_do_mes"))
                 .agg(F.sum("valor_total").alias("gasto")))
    cal = months.join(spend, "inicio_do_mes", "left")
    prev = cal.select(F.add_months("inicio_do_mes", 1).alias("inicio_do_mes"),
                      F.col("gasto").alias("gasto_mes_anterior"))
    out = cal.join(prev, "inicio_do_mes", "left")
    ytd = Window.partitionBy(F.year("inicio_do_mes")).orderBy("inicio_do_mes").rowsBetween(
        Window.unboundedPreceding, 0)
    return out.select(
        "inicio_do_mes", "gasto", "gasto_mes_anterior",
        safe_ratio(F.col("gasto") - F.col("gasto_mes_anterior"), F.col("gasto_mes_anterior"))
         .alias("variacao"),
        F.sum("gasto").over(ytd).alias("gasto_acumulado_ano"))


# The KPI cards of the spend page.
SPEND_KPIS = ["gasto", "itens", "fornecedores", "orgaos"]


def report_spend_kpis_by_month(st: DataFrame, times: DataFrame) -> DataFrame:
    """Spend page KPI cards under a month filter, one row per calendar month.

    Every month of the calendar gets a row; a month without purchases shows
    blank cards, as a report filtered to it would.  Distinct counts and the
    concentration index are evaluated inside each month, not summed from days.
    """
    months = times.select("inicio_do_mes").distinct()
    agg = (st.filter(F.col("inicio_do_mes").isNotNull())
             .groupBy("inicio_do_mes").agg(*base_measures(SPEND_KPIS))
             .withColumn("ticket_medio", safe_ratio(F.col("gasto"), F.col("itens"))))
    out = (months.join(agg, "inicio_do_mes", "left")
                 .join(hhi(st.filter(F.col("inicio_do_mes").isNotNull()), ["inicio_do_mes"]),
                       "inicio_do_mes", "left"))
    return out.select("inicio_do_mes", *SPEND_KPIS, "ticket_medio", "hhi")


def measure_supplier_position_by_agency(fact: DataFrame) -> DataFrame:
    """Supplier share, dense position, cumulative share and class within each agency.

    Agency and supplier keys are on the fact itself, so no dimension is joined.
    """
    return supplier_ranking(fact, ["sk_orgao"], ["sk_fornecedor"]).select(
        "sk_orgao", "sk_fornecedor", "gasto", "participacao", "posicao",
        "participacao_acumulada", "classe_abc")
