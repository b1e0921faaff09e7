"""The thirty dashboard measures in any context: chosen grouping columns, filters and subtotals.

A context is what a cell of a report shows: a value for some of the grouping columns, and
filters.  Most measures see only the rows of their context.  Twelve look at least partly past
it, and each of those changes the context in its own way:

* share, position, cumulative share and class compare a supplier with all suppliers, so the
  conditions on supplier columns are lifted;
* previous month, monthly change and year to date look at other days, so the conditions on
  date columns are replaced by those days.

For them the rows are reduced once, to one spend per combination of columns in use.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.ratios import abc_class, safe_ratio
from spendscope.operators.quantiles import quantiles_from_counts, value_counts
from spendscope.operators.ranking import Total, in_order
from spendscope.plans.marts import EXACT_MONEY
from spendscope.plans.measures import base_measures, hhi, is_comparable, measure_exprs, non_zero, with_ratios
from spendscope.plans.star import DATE_ATTRIBUTES
from spendscope.session import cut_lineage

# Measures that the rows of a context give, in the order they are shown.
CONTEXT_MEASURES = [
    "gasto", "itens", "fornecedores", "orgaos", "ticket_medio", "hhi", "compras_comparaveis", "gasto_comparavel",
    "compras_acima_p75", "gasto_acima_p75", "itens_preco_suspeito", "economia_teto", "economia_conservadora",
    "economia_defensavel", "gasto_homogeneo", "pct_defensavel", "agio_medio_p75", "preco_mediano",
]
# Measures that compare a supplier with all others, that look at other days, and of the price range.
SUPPLIER_MEASURES = ["participacao", "posicao", "participacao_acumulada", "classe_abc"]
DATE_MEASURES = ["gasto_mes_anterior", "variacao", "gasto_acumulado_ano"]
PRICE_MEASURES = ["preco_p25", "preco_p75", "menor_preco", "maior_preco", "dispersao"]
RELATIVE_MEASURES = SUPPLIER_MEASURES + DATE_MEASURES + PRICE_MEASURES

# Columns of the star that describe the supplier, and the date.
SUPPLIER_COLUMNS = {"sk_fornecedor", "documento", "tipo_documento", "nome", "porte"}
DATE_COLUMNS = {"data", *DATE_ATTRIBUTES}
COUNTED = {"fornecedores": "sk_fornecedor", "orgaos": "sk_orgao"}


def _all_of(conditions: Collection[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


@dataclass(frozen=True)
class Grouping:
    """The columns ``by`` that contexts are told apart by; rows are added up over those in ``summed`` too.

    A context is a struct of its level (a bit for each column that is summed over) and the
    columns' values, NULL if summed over.
    """

    by: tuple[str, ...]
    summed: frozenset[str]

    def spread(self, rows: DataFrame, columns: Collection[str] | None = None, name: str = "_ctx") -> DataFrame:
        """``rows`` once for each context they count in, as far as ``columns`` (all by default) tell contexts apart."""
        used = [c for c in self.by if columns is None or c in columns]
        free = [c for c in used if c in self.summed]
        contexts = [
            F.struct(F.lit(sum(1 << self.by.index(c) for c in over)).alias("nivel"),
                     *[(F.lit(None).cast(rows.schema[c].dataType) if c in over else F.col(c)).alias(c) for c in used])
            for n in range(len(free) + 1) for over in combinations(free, n)]
        return rows.withColumn(name, F.explode(F.array(*contexts)))

    def part(self, context: str, columns: Collection[str]) -> Column:
        """What ``columns`` say of a context."""
        bits = sum(1 << i for i, c in enumerate(self.by) if c in columns)
        return F.struct(F.col(context)["nivel"].bitwiseAND(bits).alias("nivel"), *[F.col(context)[c].alias(c) for c in self.by if c in columns])

    def whole(self, one: str, other: str, columns: Collection[str]) -> Column:
        """The context of which ``one`` holds what ``columns`` say, and ``other`` the rest."""
        return F.struct((F.col(one)["nivel"] + F.col(other)["nivel"]).alias("nivel"),
                        *[F.col(one if c in columns else other)[c].alias(c) for c in self.by])


@dataclass(frozen=True)
class Spend:
    """Spend per day, supplier and column in use, and the conditions that a measure can lift."""

    rows: DataFrame
    grouping: Grouping
    of_suppliers: Column
    of_dates: Column

    def in_context(self) -> DataFrame:
        """Spend of each context, summed exactly."""
        rows = self.grouping.spread(self.rows.where(self.of_suppliers & self.of_dates))
        return rows.groupBy("_ctx").agg(F.sum("gasto").cast("double").alias("gasto"))


def _among_suppliers(spend: Spend, star: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Share, position, cumulative share and class of each context among all suppliers.

    The position is NULL unless the context is that of a single supplier.
    """
    grouping = spend.grouping
    rest = set(grouping.by) - SUPPLIER_COLUMNS
    suppliers = (grouping.spread(spend.rows.where(spend.of_dates), rest, "_pool")
                 .groupBy("_pool", "sk_fornecedor").agg(F.sum("gasto").cast("double").alias("gasto")))
    totals = suppliers.groupBy("_pool").agg(F.sum("gasto").alias("_total"))
    asked = spend.in_context().withColumn("_pool", grouping.part("_ctx", rest))
    # A running sum over the different amounts tells how much is spent by those who spend as much
    # or more.  Contexts of several suppliers add their own amounts, which count nothing.
    amounts = (suppliers.select("_pool", "gasto", F.col("gasto").alias("_sum"), F.lit(1).alias("_place"))
               .unionByName(asked.select("_pool", "gasto", F.lit(None).cast("double").alias("_sum"), F.lit(0).alias("_place")))
               .groupBy("_pool", "gasto").agg(F.sum("_sum").alias("_sum"), F.max("_place").alias("_place")))
    ranked = in_order(cut_lineage(amounts), "gasto", {"_sum_up_to": Total("_sum"), "_place_up_to": Total("_place")}, ["_pool"], ascending=False)
    ranked = ranked.select(F.col("_pool").alias("_of"), F.col("gasto").alias("_amount"), "_sum_up_to", "_place_up_to")

    described = SUPPLIER_COLUMNS & {*grouping.by, *conditions}
    known = star.select("sk_fornecedor", *sorted(described - {"sk_fornecedor"})).distinct()
    single = (grouping.spread(known.where(spend.of_suppliers), SUPPLIER_COLUMNS, "_who")
              .groupBy("_who").agg((F.countDistinct("sk_fornecedor") == 1).alias("_single")))
    found = (asked.withColumn("_who", grouping.part("_ctx", SUPPLIER_COLUMNS))
             .join(ranked, F.col("_pool").eqNullSafe(F.col("_of")) & F.col("gasto").eqNullSafe(F.col("_amount")))
             .join(totals, "_pool").join(single, "_who", "left"))
    return found.select(
        "_ctx", F.try_divide("gasto", "_total").alias("participacao"),
        F.when(F.col("_single"), F.col("_place_up_to").cast("long")).alias("posicao"),
        F.when(F.col("gasto").isNotNull(), F.try_divide("_sum_up_to", "_total")).alias("participacao_acumulada"),
    ).withColumn("classe_abc", abc_class(F.col("participacao_acumulada"), F.col("participacao")))


def _days_of_contexts(spend: Spend) -> tuple[DataFrame, DataFrame]:
    """(day, date context) of the month before each date context, and of its year up to its last day.

    A month that is in the context whole stands for all of the month before; other days stand
    for the same day of that month, or its last.
    """
    span = spend.rows.agg(F.trunc(F.min("data"), "MM").alias("_first"), F.last_day(F.max("data")).alias("_last"))
    days = span.select(F.explode(F.sequence("_first", "_last")).alias("data"))
    attributes = {name: F.expr(x).cast(spend.rows.schema[name].dataType) for name, x in DATE_ATTRIBUTES.items() if name in spend.rows.columns}
    seen = spend.grouping.spread(days.withColumns(attributes).where(spend.of_dates), DATE_COLUMNS, "_when").withColumn("_month", F.trunc("data", "MM"))
    present = F.count("*").over(Window.partitionBy("_when", "_month"))
    shifted = (F.when(present == F.day(F.last_day("data")), F.sequence(F.add_months("_month", -1), F.date_sub("_month", 1)))
                .otherwise(F.array(F.add_months("data", -1))))
    before = seen.select("_when", shifted.alias("_shifted")).select(F.explode("_shifted").alias("data"), "_when").distinct()
    last = seen.groupBy("_when").agg(F.max("data").alias("_last"))
    to_date = last.select(F.explode(F.sequence(F.trunc("_last", "YEAR"), F.col("_last"))).alias("data"), "_when")
    return before, to_date


def _on_days(spend: Spend, days: DataFrame, name: str) -> DataFrame:
    """Spend of each context on other days: those that ``days`` gives for its dates."""
    grouping = spend.grouping
    rest = [c for c in grouping.by if c not in DATE_COLUMNS]
    # Days that count in the same contexts (those of a month, say) are added up before they are repeated.
    same = days.groupBy("data").agg(F.array_sort(F.collect_list("_when")).alias("_whens"))
    rows = spend.rows.where(spend.of_suppliers).join(same, "data").groupBy(*rest, "_whens").agg(F.sum("gasto").alias("gasto"))
    rows = grouping.spread(rows, rest, "_rest").groupBy("_rest", "_whens").agg(F.sum("gasto").alias("gasto"))
    rows = rows.select("_rest", F.explode("_whens").alias("_when"), "gasto").withColumn("_ctx", grouping.whole("_when", "_rest", DATE_COLUMNS))
    return rows.groupBy("_ctx").agg(F.sum("gasto").cast("double").alias(name))


def _price_range(rows: DataFrame, grouping: Grouping) -> DataFrame:
    """Lowest quartiles, lowest and highest price of the comparable rows of each context."""
    lowest = {"preco_p25": "preco_p25", "preco_p75": "preco_p75", "menor_preco": "valor_unitario"}
    cells = rows.where(is_comparable()).groupBy(*grouping.by).agg(
        *[F.min(c).alias(f"_{name}") for name, c in lowest.items()], F.max("valor_unitario").alias("_maior_preco"))
    return grouping.spread(cells).groupBy("_ctx").agg(
        *[F.min(f"_{name}").alias(name) for name in lowest], F.max("_maior_preco").alias("maior_preco"),
    ).withColumn("dispersao", safe_ratio(F.col("preco_p75"), F.col("preco_p25")))


def measures_in_context(star: DataFrame, names: Sequence[str] = CONTEXT_MEASURES, by: Sequence[str] = (),
                        where: Column | Mapping[str, Column] | None = None, subtotals: bool | Collection[str] = False) -> DataFrame:
    """The named measures of the rows that pass ``where``, per combination of ``by``.

    ``where`` maps each filtered column to its condition: ``{"porte": F.col("porte") == "ME"}``.
    Conditions on supplier or date columns are lifted where a measure looks past them.  A
    single condition without a name is never lifted.

    ``subtotals`` adds a row for every choice of ``by`` columns to sum over, or of those among
    them that it names; the columns are NULL there.  Nothing is added up from finer rows that
    can't be: distinct counts, concentration, medians and positions are those of each context.

    A context without matching rows has no row.  Rows are reduced to one per (``by``,
    supplier, agency) before they are repeated for subtotals.
    """
    unknown = set(names) - {*CONTEXT_MEASURES, *RELATIVE_MEASURES}
    if unknown:
        raise ValueError(f"unknown measures: {', '.join(sorted(unknown))}")
    conditions = dict(where) if isinstance(where, Mapping) else {} if where is None else {"": where}
    by = list(by)
    grouping = Grouping(tuple(by), frozenset(by if subtotals is True else subtotals or ()))
    rows = star.where(_all_of(conditions.values()))

    additive = [n for n in measure_exprs() if n not in COUNTED]
    keys = list(dict.fromkeys([*by, *COUNTED.values()]))
    parts = grouping.spread(rows.groupBy(*keys).agg(*base_measures(additive)))
    out = with_ratios(parts.groupBy("_ctx").agg(
        *[F.sum(n).alias(n) for n in additive], *[non_zero(F.countDistinct(key)).alias(n) for n, key in COUNTED.items()]))
    if "hhi" in names:
        out = out.join(hhi(parts.select("_ctx", "sk_fornecedor", F.col("gasto").alias("valor_total")), ["_ctx"]), "_ctx", "left")
    if "preco_mediano" in names:
        prices = grouping.spread(value_counts(rows.where(is_comparable()), by, "valor_unitario"))
        counts = prices.groupBy("_ctx", "valor_unitario").agg(F.sum("_q_c").alias("_q_c"))
        out = out.join(quantiles_from_counts(counts, ["_ctx"], "valor_unitario", {"preco_mediano": 0.5}, "_n"), "_ctx", "left")
    if set(PRICE_MEASURES) & set(names):
        out = out.join(_price_range(rows, grouping), "_ctx", "left")
    if {*SUPPLIER_MEASURES, *DATE_MEASURES} & set(names):
        lifted = {c: x for c, x in conditions.items() if c in SUPPLIER_COLUMNS | DATE_COLUMNS}
        used = list(dict.fromkeys([*by, *lifted, "sk_fornecedor", "data"]))
        cells = (star.where(_all_of([x for c, x in conditions.items() if c not in lifted]))
                 .groupBy(*used).agg(F.sum(F.col("valor_total").cast(EXACT_MONEY)).alias("gasto")))
        spend = Spend(cut_lineage(cells), grouping, *[_all_of([x for c, x in lifted.items() if c in kind]) for kind in (SUPPLIER_COLUMNS, DATE_COLUMNS)])
        if set(SUPPLIER_MEASURES) & set(names):
            out = out.join(_among_suppliers(spend, star, lifted), "_ctx", "left")
        if set(DATE_MEASURES) & set(names):
            before, to_date = _days_of_contexts(spend)
            out = out.join(_on_days(spend, before, "gasto_mes_anterior"), "_ctx", "left").join(_on_days(spend, to_date, "gasto_acumulado_ano"), "_ctx", "left")
            out = out.withColumn("variacao", safe_ratio(F.col("gasto") - F.col("gasto_mes_anterior"), F.col("gasto_mes_anterior")))
    return out.select(*[F.col("_ctx")[c].alias(c) for c in by], *names)
