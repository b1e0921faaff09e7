"""Reconciling quality funnel: what each cleaning rule removed, in lines and value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.price import MIN_GROUP
from spendscope.plans.marts import EXACT_MONEY

# Stage labels of the funnel, in order.
STAGE_SLICE = "Linhas do recorte na origem"
STAGE_REPEATED = "Removidas: item repetido na origem"
STAGE_EXCLUDED_PREFIX = "Fora da análise: "
STAGE_VALID = "Válidas (entram na fato)"
STAGE_SUSPECT = "Válidas com preço suspeito (fora da comparação de preços)"
STAGE_SMALL_GROUP = "Válidas em grupo com menos de 10 compras (fora da comparação de preços)"
STAGE_COMPARABLE = "Comparáveis (base das perguntas 2 e 3)"

FUNNEL_COLUMNS = ["ordem", "etapa", "linhas", "valor"]


# Stages that are always shown, with their value if no line is in them.
ALWAYS = [(1, STAGE_SLICE, None), (2, STAGE_REPEATED, None), (4, STAGE_VALID, None),
          (5, STAGE_SUSPECT, 0.0), (6, STAGE_SMALL_GROUP, 0.0), (7, STAGE_COMPARABLE, 0.0)]


def _stage(ordem: int, etapa: Column | str, lines: Column, value: Column) -> Column:
    return F.struct(F.lit(ordem).alias("ordem"), (F.lit(etapa) if isinstance(etapa, str) else etapa).alias("etapa"),
                    lines.cast("long").alias("linhas"), value.cast(EXACT_MONEY).alias("valor"))


def _stages(lines: DataFrame, kinds: dict[str, Column], value: str, stages: list[Column]) -> DataFrame:
    """One pass over a table: lines and value of each kind of line, then the stages that the kind counts in."""
    counted = lines.groupBy(*[c.alias(name) for name, c in kinds.items()]).agg(F.count("*").alias("n"), F.sum(F.col(value).cast(EXACT_MONEY)).alias("v"))
    return counted.select(F.explode(F.filter(F.array(*stages), lambda stage: stage.isNotNull())).alias("s")).select("s.*")


def quality_funnel(slice_lines: DataFrame, clean: DataFrame, valid: DataFrame) -> DataFrame:
    """Seven ordered stages that close: slice = repeated + excluded + valid, and
    valid = suspect + small group + comparable, in lines and in value.  Each table is read once."""
    n, v, none = F.col("n"), F.col("v"), F.lit(None)
    reason, suspect, small = F.col("motivo_exclusao"), F.col("preco_suspeito"), F.col("compras_comparaveis") < MIN_GROUP
    source = _stages(slice_lines, {}, "valor_total_resultado", [_stage(1, STAGE_SLICE, n, v), _stage(2, STAGE_REPEATED, n, none)])
    kept = _stages(clean, {"reason": reason}, "valor_total", [
        _stage(2, STAGE_REPEATED, -n, none),
        F.when(F.col("reason").isNotNull(), _stage(3, F.concat(F.lit(STAGE_EXCLUDED_PREFIX), "reason"), n, v))])
    compared = _stages(valid, {"suspect": suspect, "small": small}, "valor_total", [
        _stage(4, STAGE_VALID, n, v),
        F.when(F.col("suspect"), _stage(5, STAGE_SUSPECT, n, v)).when(F.col("small"), _stage(6, STAGE_SMALL_GROUP, n, v))
         .otherwise(_stage(7, STAGE_COMPARABLE, n, v))])
    shown = F.array(*[_stage(ordem, etapa, F.lit(0), F.lit(value)) for ordem, etapa, value in ALWAYS])
    always = slice_lines.sparkSession.range(1).select(F.explode(shown).alias("s")).select("s.*")
    return (always.unionByName(source).unionByName(kept).unionByName(compared).groupBy("ordem", "etapa")
            .agg(F.sum("linhas").alias("linhas"), F.sum("valor").cast("double").alias("valor")).select(*FUNNEL_COLUMNS))
