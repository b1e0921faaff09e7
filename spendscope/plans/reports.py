"""Report queries of the three dashboard pages, over the star.

Every report takes the star (fact with item, supplier, agency and month
attributes) and an optional category slicer.  Top-N cuts keep ties: a value
whose rank is within N stays.  As in a dashboard visual, a row whose
measures are all blank (NULL) is not shown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import types as T
from pyspark.sql import functions as F

from spendscope.functions.ratios import safe_ratio
from spendscope.plans.measures import (
    base_measures, filter_category, hhi, supplier_ranking, with_ratios,
)

TOP_SUPPLIERS = 8
TOP_STATES = 8
TOP_ITEM_CODES = 15
TOP_AGENCIES = 8
TOP_STANDARD_NAMES = 15


def _measure(st: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """One named measure of ``base_measures`` per ``by`` context."""
    return st.groupBy(*by).agg(*base_measures([name]))


def _top(df: DataFrame, value: str, n: int) -> DataFrame:
    """Rows whose rank by ``value`` descending is at most ``n`` (ties kept), blanks dropped.

    Spark cuts each partition to its own top ``n`` before it brings the rest together.
    """
    ranked = df.filter(F.col(value).isNotNull()).withColumn("_top_rank", F.rank().over(Window.orderBy(F.desc(value))))
    return ranked.filter(F.col("_top_rank") <= n).drop("_top_rank")


def _view(df: DataFrame, visao: str, key, *values: str) -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(F.lit(visao).alias("visao"), key_col.cast("string").alias("chave"), *values)


def report_top_suppliers(st: DataFrame, categoria: str | None = None,
                         top: int = TOP_SUPPLIERS) -> DataFrame:
    """Top suppliers by spend; position, share, cumulative share and class are
    computed over all suppliers of the (filtered) data before the cut."""
    ranking = supplier_ranking(filter_category(st, categoria), [], ["documento", "nome"])
    return (ranking.filter(F.col("_cut_rank") <= top)
                   .select("documento", "nome", "posicao", "gasto", "participacao",
                           "participacao_acumulada", "classe_abc"))


def report_spend_breakdowns(st: DataFrame, categoria: str | None = None,
                            top_states: int = TOP_STATES) -> DataFrame:
    """Spend by category, by month start and for the top states."""
    s = filter_category(st, categoria)
    by_cat = _measure(s, ["categoria"], "gasto")
    by_month = _measure(s, ["inicio_do_mes"], "gasto").filter(F.col("gasto").isNotNull())
    by_state = _top(_measure(s, ["sigla_uf"], "gasto"), "gasto", top_states)
    return (_view(by_cat, "categoria", "categoria", "gasto")
            .unionByName(_view(by_month, "mes", F.date_format("inicio_do_mes", "yyyy-MM-dd"),
                               "gasto"))
            .unionByName(_view(by_state, "uf", "sigla_uf", "gasto")))


def report_price_items(st: DataFrame, categoria: str | None = None,
                       top: int = TOP_ITEM_CODES) -> DataFrame:
    """Comparison groups of the item codes with most spend above the third quartile.

    The cut is on item codes, so a code with several units of measure gives
    several rows and the report may hold more than ``top`` rows.
    """
    s = filter_category(st, categoria)
    codes = _top(_measure(s, ["codigo_item"], "gasto_acima_p75")
                 .filter(F.col("gasto_acima_p75") > 0), "gasto_acima_p75", top)
    comp = s.filter(F.col("comparavel")).join(codes.select("codigo_item"), "codigo_item",
                                              "left_semi")
    above = F.col("valor_unitario") > F.col("preco_p75")
    return (comp.groupBy("nome_padrao", "codigo_item", "unidade_medida")
                .agg(F.count(F.lit(1)).alias("compras"),
                     F.min("preco_p25").alias("preco_p25"),
                     F.min("preco_mediano").alias("preco_mediano"),
                     F.min("preco_p75").alias("preco_p75"),
                     F.sum(F.when(above, F.col("valor_total"))).alias("gasto_acima_p75"))
                .withColumn("dispersao", safe_ratio(F.col("preco_p75"), F.col("preco_p25")))
                .select("nome_padrao", "codigo_item", "unidade_medida", "compras", "preco_p25",
                        "preco_mediano", "preco_p75", "dispersao", "gasto_acima_p75"))


def report_price_by_agency(st: DataFrame, categoria: str | None = None,
                           top: int = TOP_AGENCIES) -> DataFrame:
    """Spend above the third quartile per category and for the top agency names."""
    s = filter_category(st, categoria)
    by_cat = _measure(s, ["categoria"], "gasto_acima_p75")
    by_agency = _top(_measure(s, ["nome_orgao"], "gasto_acima_p75"), "gasto_acima_p75", top)
    return (_view(by_cat, "categoria", "categoria", "gasto_acima_p75")
            .unionByName(_view(by_agency, "orgao", "nome_orgao", "gasto_acima_p75")))


def report_savings(st: DataFrame, categoria: str | None = None,
                   top_items: int = TOP_STANDARD_NAMES, top_agencies: int = TOP_AGENCIES) -> DataFrame:
    """Defensible saving for the top standard names and the top agency names."""
    s = filter_category(st, categoria)
    items = _top(_measure(s, ["nome_padrao"], "economia_defensavel"), "economia_defensavel",
                 top_items)
    agencies = (s.groupBy("nome_orgao")
                 .agg(*base_measures(["economia_defensavel", "gasto_homogeneo"])))
    agencies = _top(agencies, "economia_defensavel", top_agencies).withColumn(
        "pct_defensavel", safe_ratio(F.col("economia_defensavel"), F.col("gasto_homogeneo")))
    none = F.lit(None).cast("double")
    return (_view(items, "item", "nome_padrao", "economia_defensavel",
                  none.alias("gasto_homogeneo"), none.alias("pct_defensavel"))
            .unionByName(_view(agencies, "orgao", "nome_orgao", "economia_defensavel",
                               "gasto_homogeneo", "pct_defensavel")))


def report_savings_by_category(st: DataFrame, categoria: str | None = None) -> DataFrame:
    """Savings page: ceiling, conservative and defensible saving per category, with the
    defensible share of homogeneous spend; categories with no saving at all are not shown."""
    s = filter_category(st, categoria)
    names = ["economia_teto", "economia_conservadora", "economia_defensavel", "gasto_homogeneo"]
    out = s.groupBy("categoria").agg(*base_measures(names))
    shown = F.col("economia_teto").isNotNull() | F.col("economia_conservadora").isNotNull() \
        | F.col("economia_defensavel").isNotNull()
    return (out.filter(shown)
               .withColumn("pct_defensavel",
                           safe_ratio(F.col("economia_defensavel"), F.col("gasto_homogeneo")))
               .select("categoria", "economia_teto", "economia_conservadora",
                       "economia_defensavel", "pct_defensavel"))


KPI_COLUMNS = [
    "gasto", "itens", "fornecedores", "orgaos", "hhi", "gasto_acima_p75", "agio_medio_p75",
    "compras_comparaveis", "gasto_comparavel", "itens_preco_suspeito", "economia_defensavel",
    "pct_defensavel", "economia_conservadora", "economia_teto",
]


def report_kpis(st: DataFrame, categoria: str | None = None) -> DataFrame:
    """The KPI cards of the spend, price and savings pages in one row."""
    s = filter_category(st, categoria)
    totals = with_ratios(s.agg(*base_measures()))
    return totals.crossJoin(hhi(s, [])).select(*KPI_COLUMNS)


# The reports of the three pages, each with the columns that name its rows.
PAGE_REPORTS = {
    "report_kpis": (report_kpis, []),
    "report_top_suppliers": (report_top_suppliers, ["documento"]),
    "report_spend_breakdowns": (report_spend_breakdowns, ["chave"]),
    "report_price_items": (report_price_items, ["codigo_item", "unidade_medida"]),
    "report_price_by_agency": (report_price_by_agency, ["chave"]),
    "report_savings": (report_savings, ["chave"]),
}
ALL_CATEGORIES = "Todas"


def page_numbers(st: DataFrame, filtro: str, categoria: str | None = None) -> DataFrame:
    """All numbers of the three pages for one choice of the category slicer, one per row."""
    out = None
    for name, (report, keys) in PAGE_REPORTS.items():
        df = report(st, categoria)
        numbers = [F.struct(F.lit(f.name).alias("medida"), F.col(f.name).cast("double").alias("valor"))
                   for f in df.schema if isinstance(f.dataType, T.NumericType)]
        rows = df.select(F.lit(filtro).alias("filtro"), F.lit(name).alias("relatorio"),
                         (F.col("visao") if "visao" in df.columns else F.lit("")).alias("visao"),
                         (F.concat_ws("|", *keys) if len(keys) > 1 else F.col(keys[0]) if keys else F.lit("")).alias("chave"),
                         F.inline(F.array(*numbers)))
        out = rows if out is None else out.unionByName(rows)
    return out
