"""Must-be-empty data rules and the rule runner.

Each rule returns the violating rows; an empty result means the rule passes.
Rules that a row breaks by itself are conditions on one table, so a refresh counts their
violations while it writes the table.  The runner counts the rest on the cluster, reads
only failed rules again, and brings back at most five sample rows of each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.price import MIN_GROUP
from spendscope.plans.marts import exact_sum
from spendscope.plans.slices import STUDY_YEARS

SAMPLE_SIZE = 5
# Relative tolerance of line total against unit price times quantity.
TOTAL_TOLERANCE = 0.01
# Tolerance of the supplier shares sum per category.
SHARE_TOLERANCE = 1e-4

RULE_NAMES = [
    "fact_unique_key", "fact_dims_present", "fact_positive", "fact_total_eq_price_qty",
    "fact_total_matches_clean", "dim_unique_keys", "supplier_cnpj_valid", "person_masked",
    "reference_coherent", "savings_coherent", "shares_sum_to_one", "funnel_closes",
    "slice_equals_source",
]


def _false_unless(cond) -> Column:
    return F.coalesce(cond, F.lit(False))


def rule_fact_unique_key(fact: DataFrame) -> DataFrame:
    """Line ids that occur more than once in the fact."""
    return (fact.groupBy("id_compra_item").agg(F.count(F.lit(1)).alias("vezes"))
                .filter(F.col("vezes") > 1))


def rule_fact_dims_present(fact: DataFrame, items: DataFrame, suppliers: DataFrame,
                           agencies: DataFrame, times: DataFrame) -> DataFrame:
    """Fact rows whose item, supplier, agency or date has no dimension row."""
    f = fact.select("id_compra_item", "sk_item", "sk_fornecedor", "sk_orgao", "data")
    for key, dim, flag in (("sk_item", items, "_i"), ("sk_fornecedor", suppliers, "_f"),
                           ("sk_orgao", agencies, "_o"), ("data", times, "_d")):
        f = f.join(dim.select(key).distinct().withColumn(flag, F.lit(True)), key, "left")
    out = f.select("id_compra_item",
                   F.col("_i").isNull().alias("sem_item"),
                   F.col("_f").isNull().alias("sem_fornecedor"),
                   F.col("_o").isNull().alias("sem_orgao"),
                   F.col("_d").isNull().alias("sem_data"))
    return out.filter(F.col("sem_item") | F.col("sem_fornecedor") | F.col("sem_orgao")
                      | F.col("sem_data"))


def not_positive() -> Column:
    """A NULL or non-positive quantity, unit price or total."""
    ok = [_false_unless(F.col(c) > 0) for c in ("quantidade", "valor_unitario", "valor_total")]
    return ~(ok[0] & ok[1] & ok[2])


def rule_fact_positive(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL or non-positive quantity, unit price or total."""
    return (fact.filter(not_positive())
                .select("id_compra_item", "quantidade", "valor_unitario", "valor_total"))


def total_off() -> Column:
    """A total that differs from price times quantity by over 1 %."""
    gap = F.abs(F.col("valor_total") - F.col("valor_unitario") * F.col("quantidade"))
    return gap > F.lit(TOTAL_TOLERANCE) * F.abs(F.col("valor_total"))


def rule_fact_total_eq_price_qty(fact: DataFrame) -> DataFrame:
    """Fact rows whose total differs from price times quantity by over 1 %."""
    return (fact.filter(total_off())
                .select("id_compra_item", "quantidade", "valor_unitario", "valor_total"))


def rule_fact_total_matches_clean(fact: DataFrame, valid: DataFrame) -> DataFrame:
    """One row when the fact and the valid clean lines differ in lines or total."""
    f = fact.agg(F.count(F.lit(1)).alias("linhas_fato"),
                 F.round(exact_sum("valor_total"), 2).alias("valor_fato"))
    v = valid.agg(F.count(F.lit(1)).alias("linhas_limpas"),
                  F.round(exact_sum("valor_total"), 2).alias("valor_limpo"))
    both = f.crossJoin(v)
    same = (F.col("linhas_fato") == F.col("linhas_limpas")) & \
        F.col("valor_fato").eqNullSafe(F.col("valor_limpo"))
    return both.filter(~same).select("linhas_fato", "linhas_limpas", "valor_fato", "valor_limpo")


def rule_dim_unique_keys(items: DataFrame, suppliers: DataFrame, agencies: DataFrame) -> DataFrame:
    """Business keys that occur more than once in the item, supplier or agency dimension."""
    out = None
    for name, dim, key in (("dim_item", items, "codigo_item"),
                           ("dim_fornecedor", suppliers, "documento"),
                           ("dim_orgao", agencies, "cnpj_orgao")):
        dup = (dim.groupBy(F.col(key).alias("chave")).agg(F.count(F.lit(1)).alias("vezes"))
                  .filter(F.col("vezes") > 1)
                  .select(F.lit(name).alias("dimensao"), "chave", "vezes"))
        out = dup if out is None else out.unionByName(dup)
    return out


def wrong_digits() -> Column:
    """A company id whose check digits are wrong."""
    return F.col("cnpj_valido") == F.lit(False)


def rule_supplier_cnpj_valid(documents: DataFrame) -> DataFrame:
    """Company ids in use whose check digits are wrong."""
    return documents.filter(wrong_digits()).select("id_fornecedor")


def person_shown() -> Column:
    """A person supplier whose document is not pseudonymised or whose name shows."""
    masked = _false_unless(F.col("documento").startswith("PF-"))
    hidden = _false_unless(F.col("nome") == "Pessoa física")
    return (F.col("tipo_documento") == "CPF") & ~(masked & hidden)


def rule_person_masked(suppliers: DataFrame) -> DataFrame:
    """Person suppliers whose document is not pseudonymised or whose name shows."""
    return (suppliers.filter(person_shown())
                     .select("sk_fornecedor", "documento", "nome"))


def reference_incoherent() -> Column:
    """A comparable row with unordered or missing quartiles, too few purchases or an outlier flag."""
    ordered = _false_unless((F.col("preco_p25") <= F.col("preco_mediano"))
                            & (F.col("preco_mediano") <= F.col("preco_p75")))
    enough = _false_unless(F.col("compras_comparaveis") >= MIN_GROUP)
    clean = ~_false_unless(F.col("preco_suspeito"))
    return F.col("comparavel") & ~(ordered & enough & clean)


def rule_reference_coherent(fact: DataFrame) -> DataFrame:
    """Comparable rows with unordered or missing quartiles, too few purchases or an outlier flag."""
    return (fact.filter(reference_incoherent())
                .select("id_compra_item", "preco_p25", "preco_mediano", "preco_p75",
                        "compras_comparaveis"))


def savings_incoherent() -> Column:
    """Not 0 <= conservative <= ceiling <= spend (NULL is a violation)."""
    c, t, g = F.col("economia_conservadora"), F.col("economia_teto"), F.col("gasto")
    return ~_false_unless((c >= 0) & (c <= t) & (t <= g))


def rule_savings_coherent(savings: DataFrame) -> DataFrame:
    """Groups where not 0 <= conservative <= ceiling <= spend (NULL is a violation)."""
    return savings.filter(savings_incoherent()).select("sk_item", "unidade_medida", "gasto", "economia_teto",
                                      "economia_conservadora")


def rule_shares_sum_to_one(supplier_spend: DataFrame) -> DataFrame:
    """Categories whose supplier shares do not add up to one."""
    sums = supplier_spend.groupBy("categoria").agg(F.sum("participacao").alias("soma"))
    return sums.filter(~_false_unless(F.abs(F.col("soma") - 1) <= SHARE_TOLERANCE))


def rule_funnel_closes(funnel: DataFrame) -> DataFrame:
    """Funnel checks that fail: slice lines, valid lines and valid value."""
    def lines(*stages):
        return F.sum(F.when(F.col("ordem").isin(*stages), F.col("linhas")))

    def value(*stages):
        return F.sum(F.when(F.col("ordem").isin(*stages), F.col("valor")))

    t = funnel.agg(
        lines(1).cast("double").alias("_l1"), lines(2, 3, 4).cast("double").alias("_l234"),
        lines(4).cast("double").alias("_l4"), lines(5, 6, 7).cast("double").alias("_l567"),
        F.round(value(4), 2).alias("_v4"), F.round(value(5, 6, 7), 2).alias("_v567"))
    checks = t.select(F.explode(F.array(
        F.struct(F.lit("linhas_recorte").alias("verificacao"), F.col("_l1").alias("esperado"),
                 F.col("_l234").alias("obtido")),
        F.struct(F.lit("linhas_validas").alias("verificacao"), F.col("_l4").alias("esperado"),
                 F.col("_l567").alias("obtido")),
        F.struct(F.lit("valor_valido").alias("verificacao"), F.col("_v4").alias("esperado"),
                 F.col("_v567").alias("obtido")))).alias("_c")).select("_c.*")
    # Amounts are doubles: above 1e12 their last bits are worth more than a cent.
    close = F.abs(F.col("esperado") - F.col("obtido")) <= F.abs(F.col("esperado")) * 1e-14
    return checks.filter(~(F.col("esperado").eqNullSafe(F.col("obtido")) | F.coalesce(close, F.lit(False))))


def rule_slice_equals_source(lines: DataFrame, catalog: DataFrame, stored_slice: DataFrame,
                             years: Sequence[int] = STUDY_YEARS) -> DataFrame:
    """Years where the stored slice and today's source disagree on the line count."""
    codes = catalog.select(F.col("codigo_item").alias("codigo_item_catalogo"))
    source = (lines.filter(F.col("ano").isin(*years))
                   .join(codes, "codigo_item_catalogo", "left_semi")
                   .groupBy("ano").agg(F.count(F.lit(1)).alias("linhas_na_origem")))
    stored = stored_slice.groupBy("ano").agg(F.count(F.lit(1)).alias("linhas_no_recorte"))
    both = source.join(stored, "ano", "full_outer")
    return (both.filter(~F.col("linhas_na_origem").eqNullSafe(F.col("linhas_no_recorte")))
                .select("ano", "linhas_na_origem", "linhas_no_recorte"))


# Rules that a row breaks by itself: the table, and the condition that no row of it may meet.
ROW_RULES = {
    "fato_item_compra": {"fact_positive": not_positive, "fact_total_eq_price_qty": total_off, "reference_coherent": reference_incoherent},
    "stg_fornecedor_documento": {"supplier_cnpj_valid": wrong_digits},
    "dim_fornecedor": {"person_masked": person_shown},
    "mart_economia_item": {"savings_coherent": savings_incoherent},
}


def row_counts(table: str) -> list[Column]:
    """Rows of a table (``linhas``) and how many of them break each of its row rules."""
    return [F.count("*").alias("linhas"), *[F.count_if(broken()).alias(name) for name, broken in ROW_RULES.get(table, {}).items()]]


RESULT_SCHEMA = "regra string, violacoes bigint, passou boolean, amostra array<string>"


def run_rules(rules: Mapping[str, DataFrame], counted: Mapping[str, int] | None = None, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """One row for each rule, in the given order: violations, pass flag and up to five of them as JSON.

    ``counted`` has the violations of rules that were counted before.  The other rules are
    counted in one job.  Only failed rules are read again, for their samples.
    """
    counts = dict(counted or {})
    left = [violations.agg(F.count("*").alias("n")).select(F.lit(name).alias("regra"), "n") for name, violations in rules.items() if name not in counts]
    if left:
        counts |= {row.regra: row.n for row in reduce(DataFrame.unionByName, left).collect()}

    def sample(violations: DataFrame) -> list[str]:
        return [row[0] for row in violations.select(F.to_json(F.struct(*violations.columns))).take(sample_size)]

    rows = [(name, counts[name], counts[name] == 0, sample(violations) if counts[name] else []) for name, violations in rules.items()]
    return next(iter(rules.values())).sparkSession.createDataFrame(rows, RESULT_SCHEMA)


FACT_RULES = ["fact_unique_key", "fact_dims_present", "fact_positive", "fact_total_eq_price_qty",
              "fact_total_matches_clean"]


def fact_rule_counts(fact: DataFrame, items: DataFrame, suppliers: DataFrame,
                     agencies: DataFrame, times: DataFrame, valid: DataFrame) -> DataFrame:
    """Violation count of each of the five rules over the fact, one row per rule.

    Used to check that the rules catch errors planted in a copy of the fact.
    """
    violations = {
        "fact_unique_key": rule_fact_unique_key(fact),
        "fact_dims_present": rule_fact_dims_present(fact, items, suppliers, agencies, times),
        "fact_positive": rule_fact_positive(fact),
        "fact_total_eq_price_qty": rule_fact_total_eq_price_qty(fact),
        "fact_total_matches_clean": rule_fact_total_matches_clean(fact, valid),
    }
    out = None
    for name in FACT_RULES:
        row = violations[name].agg(F.count(F.lit(1)).alias("violacoes")).select(
            F.lit(name).alias("regra"), "violacoes")
        out = row if out is None else out.unionByName(row)
    return out
