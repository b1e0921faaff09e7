"""Run checks: accepted reference values, control totals, drift and the run summary.

A run is accepted when every must-be-empty rule passes and its control
values and table row counts equal the accepted reference values: counts
exactly, other values within a relative tolerance.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.functions.ratios import safe_ratio
from spendscope.plans.marts import exact_sum, excess_cost

# Relative tolerance of two non-count values.
DRIFT_TOLERANCE = 1e-12
# Separator of the key path of a flattened reference value.
PATH_SEP = " / "
# Prefix of the whole-run control totals in the reference.
TOTAL_PREFIX = "total"
CATEGORY_PREFIX = "categoria"

NAMED_VALUE = T.StructType([
    T.StructField("nome", T.StringType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("contagem", T.BooleanType()),
])

def flatten_reference(reference: DataFrame) -> DataFrame:
    """One (nome, valor, contagem) row per leaf number of the reference documents.

    Objects are unfolded level by level until none is left; key paths are joined
    with ' / '.  Only JSON numbers count, not text that looks like one.
    ``contagem`` is true when the JSON literal is an integer.
    """
    spark = reference.sparkSession
    level = reference.select(F.lit(None).cast("string").alias("_path"), F.try_parse_json("conteudo").alias("_json"))
    leaves = None
    while True:
        entries = (level.lateralJoin(spark.tvf.variant_explode(F.col("_json").outer()))
                        .select(F.concat_ws(PATH_SEP, "_path", "key").alias("_path"), F.col("value").alias("_json"),
                                F.schema_of_variant("value").alias("_type")))
        numbers = entries.filter(F.col("_type").rlike("^(BIGINT|DECIMAL|DOUBLE)")).select(
            F.col("_path").alias("nome"), F.try_variant_get("_json", "$", "double").alias("valor"),
            (F.col("_type") == "BIGINT").alias("contagem"))
        leaves = numbers if leaves is None else leaves.unionByName(numbers)
        level = entries.filter(F.col("_type").startswith("OBJECT")).select("_path", "_json")
        if level.isEmpty():
            return leaves


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (tabela, linhas) row per table."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(name).alias("tabela"), "linhas")
        out = row if out is None else out.unionByName(row)
    return out


def _comparable() -> Column:
    return F.coalesce(F.col("comparavel"), F.lit(False))


# Whole-run control totals: (name, aggregate, is a count).
def _control_exprs() -> list[tuple[str, Column, bool]]:
    comp = _comparable()
    homog = comp & F.coalesce(F.col("preco_homogeneo"), F.lit(False))
    above = comp & (F.col("valor_unitario") > F.col("preco_p75"))
    v = F.col("valor_total")
    return [
        ("Gasto Total", exact_sum(v), False),
        ("Itens Comprados", F.count(F.lit(1)), True),
        ("Fornecedores", F.countDistinct("sk_fornecedor"), True),
        ("Órgãos", F.countDistinct("sk_orgao"), True),
        ("Compras Comparáveis", F.count_if(comp), True),
        ("Gasto Comparável", exact_sum(F.when(comp, v)), False),
        ("Itens com Preço Suspeito", F.count_if(F.coalesce(F.col("preco_suspeito"), F.lit(False))),
         True),
        ("Economia Teto", exact_sum(F.when(comp, excess_cost("valor_unitario", "preco_mediano"))),
         False),
        ("Economia Conservadora", exact_sum(F.when(comp, excess_cost("valor_unitario", "preco_p75"))),
         False),
        ("Economia Defensável", exact_sum(F.when(homog, excess_cost("valor_unitario", "preco_p75"))),
         False),
        ("Compras Acima do P75", F.count_if(above), True),
        ("Gasto Acima do P75", exact_sum(F.when(above, v)), False),
        ("_gasto_homogeneo", exact_sum(F.when(homog, v)), False),
    ]


def control_totals(fact: DataFrame) -> DataFrame:
    """The fourteen whole-run control totals, recomputed from the fact alone."""
    exprs = _control_exprs()
    row = fact.agg(*[e.cast("double").alias(f"_c{i}") for i, (_, e, _) in enumerate(exprs)])
    idx = {name: F.col(f"_c{i}") for i, (name, _, _) in enumerate(exprs)}
    values = [(name, idx[name], count) for name, _, count in exprs if not name.startswith("_")]
    values.append(("% Economia Defensável",
                   safe_ratio(idx["Economia Defensável"], idx["_gasto_homogeneo"]), False))
    values.append(("Ágio Médio sobre o P75",
                   safe_ratio(idx["Economia Conservadora"],
                              idx["Gasto Acima do P75"] - idx["Economia Conservadora"]), False))
    structs = [F.struct(F.lit(n).alias("nome"), c.cast("double").alias("valor"),
                        F.lit(k).alias("contagem")) for n, c, k in values]
    return row.select(F.explode(F.array(*structs)).alias("_v")).select("_v.*")


def control_totals_by_category(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Per category: spend, defensible saving and concentration index, from the fact."""
    f = fact.join(items.select("sk_item", "categoria"), "sk_item")
    homog = _comparable() & F.coalesce(F.col("preco_homogeneo"), F.lit(False))
    per_cat = f.groupBy("categoria").agg(
        exact_sum("valor_total").alias("_gasto"),
        exact_sum(F.when(homog, excess_cost("valor_unitario", "preco_p75"))).alias("_defensavel"))
    per_supplier = f.groupBy("categoria", "sk_fornecedor").agg(exact_sum("valor_total").alias("_g"))
    conc = (per_supplier.join(per_cat.select("categoria", "_gasto"), "categoria")
                        .groupBy("categoria")
                        .agg(F.sum(F.pow(F.try_divide(F.col("_g") * 100, F.col("_gasto")), 2))
                             .alias("_hhi")))
    both = per_cat.join(conc, "categoria")

    def named(label: str, col: str) -> Column:
        return F.struct(
            F.concat(F.lit(CATEGORY_PREFIX + PATH_SEP), F.col("categoria"),
                     F.lit(PATH_SEP + label)).alias("nome"),
            F.col(col).cast("double").alias("valor"), F.lit(False).alias("contagem"))

    return both.select(F.explode(F.array(
        named("Gasto Total", "_gasto"), named("Economia Defensável", "_defensavel"),
        named("HHI", "_hhi"))).alias("_v")).select("_v.*")


def current_values(totals: DataFrame, by_category: DataFrame, counts: DataFrame) -> DataFrame:
    """This run's known values by name: prefixed totals, category values and table row counts."""
    prefixed = totals.select(F.concat(F.lit(TOTAL_PREFIX + PATH_SEP), "nome").alias("nome"),
                             "valor", "contagem")
    rows = counts.select(F.col("tabela").alias("nome"), F.col("linhas").cast("double").alias("valor"),
                         F.lit(True).alias("contagem"))
    return prefixed.unionByName(by_category).unionByName(rows).where(F.col("valor").isNotNull())


def drift(reference: DataFrame, current: DataFrame,
          tolerance: float = DRIFT_TOLERANCE) -> DataFrame:
    """Names that changed, vanished or appeared between the reference and this run.

    Two counts must be equal; other values may differ by ``tolerance`` times
    the larger magnitude.  ``variacao`` is the change relative to the
    reference, NULL when a side is missing or the reference is 0.
    """
    r = reference.select("nome", F.col("valor").alias("referencia"),
                         F.col("contagem").alias("_rc"))
    a = current.select("nome", F.col("valor").alias("atual"), F.col("contagem").alias("_ac"))
    both = r.join(a, "nome", "full_outer")
    ref, cur = F.col("referencia"), F.col("atual")
    missing = F.col("_rc").isNull() | F.col("_ac").isNull()
    counts = F.col("_rc") & F.col("_ac")
    differs = F.when(counts, ~ref.eqNullSafe(cur)).otherwise(
        F.coalesce(F.abs(cur - ref) > F.lit(tolerance) * F.greatest(F.abs(ref), F.abs(cur)),
                   ~ref.eqNullSafe(cur)))
    return (both.filter(missing | differs)
                .select("nome", "referencia", "atual",
                        F.when(ref != 0, (cur - ref) / F.abs(ref)).alias("variacao")))


def run_summary(rule_results: DataFrame, drifts: DataFrame, reference: DataFrame,
                current: DataFrame) -> DataFrame:
    """One row: rules run and failed, values compared, drifts, and acceptance."""
    rules = rule_results.agg(F.count(F.lit(1)).alias("regras"),
                             F.count_if(~F.col("passou")).alias("regras_falhas"))
    names = (reference.select("nome").unionByName(current.select("nome")).distinct()
             .agg(F.count(F.lit(1)).alias("valores_comparados")))
    drift_count = drifts.agg(F.count(F.lit(1)).alias("desvios"))
    return (rules.crossJoin(names).crossJoin(drift_count)
                 .select(F.col("regras").cast("long"), F.col("regras_falhas").cast("long"),
                         F.col("valores_comparados").cast("long"), F.col("desvios").cast("long"),
                         ((F.col("regras_falhas") == 0) & (F.col("desvios") == 0)).alias("ok")))
