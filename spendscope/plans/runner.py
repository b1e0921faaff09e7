"""The daily run: refresh the tables, run the rules, compare with the reference.

``daily_run`` writes every table of the refresh in dependency order to a
run folder, then stores the steps, the rule results, the drift list and the run
record beside them.  Each write adds a whole new version of its table.  With
``reuse``, a table that was written whole from the same sources is kept, so
rerunning a stopped run in the same folder ends with the same tables as an
uninterrupted run.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from spendscope.plans import rules, run
from spendscope.plans.refresh import PARALLEL_WRITES, TABLE_ORDER, Refresh
from spendscope.sources.tables import read_stored, stored_version, write_table

# Folder of the stored tables and of the run data inside a run folder.
TABLES = "tabelas"
RUN_DATA = "execucao"
# Run data tables.
RULE_RESULTS = "regras"
DRIFTS = "desvios"
RUN_RECORD = "resumo"
STEPS = "passos"
REFERENCE = "referencia_aceita"
STEP_SCHEMA = "tabela string, ordem int, linhas bigint, segundos double, falhou boolean, erro string"
RECORD_SCHEMA = "regras bigint, regras_falhas bigint, valores_comparados bigint, desvios bigint, ok boolean"


# The thirteen must-be-empty rules by name, each over the tables it gets by name and today's source lines.
RULES: dict[str, Callable[[Callable[[str], DataFrame], DataFrame], DataFrame]] = {
    "fact_unique_key": lambda t, _: rules.rule_fact_unique_key(t("fato_item_compra")),
    "fact_dims_present": lambda t, _: rules.rule_fact_dims_present(t("fato_item_compra"), t("dim_item"), t("dim_fornecedor"), t("dim_orgao"), t("dim_tempo")),
    "fact_positive": lambda t, _: rules.rule_fact_positive(t("fato_item_compra")),
    "fact_total_eq_price_qty": lambda t, _: rules.rule_fact_total_eq_price_qty(t("fato_item_compra")),
    "fact_total_matches_clean": lambda t, _: rules.rule_fact_total_matches_clean(t("fato_item_compra"), t("stg_item_valido")),
    "dim_unique_keys": lambda t, _: rules.rule_dim_unique_keys(t("dim_item"), t("dim_fornecedor"), t("dim_orgao")),
    "supplier_cnpj_valid": lambda t, _: rules.rule_supplier_cnpj_valid(t("stg_fornecedor_documento")),
    "person_masked": lambda t, _: rules.rule_person_masked(t("dim_fornecedor")),
    "reference_coherent": lambda t, _: rules.rule_reference_coherent(t("fato_item_compra")),
    "savings_coherent": lambda t, _: rules.rule_savings_coherent(t("mart_economia_item")),
    "shares_sum_to_one": lambda t, _: rules.rule_shares_sum_to_one(t("mart_gasto_fornecedor")),
    "funnel_closes": lambda t, _: rules.rule_funnel_closes(t("qualidade_resumo")),
    "slice_equals_source": lambda t, lines: rules.rule_slice_equals_source(lines, t("raw_catalogo"), t("raw_item")),
}


def rule_violations(tables: Mapping[str, DataFrame], lines: DataFrame) -> dict[str, DataFrame]:
    """The rows that break each rule, over the tables of a run and today's source lines."""
    return {name: rule(tables.__getitem__, lines) for name, rule in RULES.items()}


def rule_results(r: Refresh) -> DataFrame:
    """Results of all rules on the tables of ``r``; row rules were counted when the tables were written."""
    counted = {rule: r.counts(table)[rule] for table, found in rules.ROW_RULES.items() for rule in found}
    return rules.run_rules(rule_violations(r.tables(), r.sources.contratacao_item), counted)


def check_finished_run(store: str, lines: DataFrame) -> DataFrame:
    """Results of all rules on the tables in ``store``, as a run left them, and on today's source ``lines``.

    Nothing is rebuilt or written.  A source that has changed since the run breaks ``slice_equals_source``.
    """
    tables = {name: read_stored(lines.sparkSession, store, name) for name in TABLE_ORDER}
    counted: dict[str, int] = {}
    for name, found in rules.ROW_RULES.items():
        row = tables[name].agg(*rules.row_counts(name)).first()
        counted |= {rule: row[rule] for rule in found}
    return rules.run_rules(rule_violations(tables, lines), counted)


def run_values(r: Refresh) -> tuple[DataFrame, DataFrame]:
    """(accepted reference values, this run's values) as named-value tables."""
    reference = run.flatten_reference(r.sources.referencia_aceita)
    counts = r.spark.createDataFrame([(name, r.counts(name)["linhas"]) for name in TABLE_ORDER], "tabela string, linhas bigint")
    current = run.current_values(
        run.control_totals(r.fato_item_compra), run.control_totals_by_category(r.fato_item_compra, r.dim_item), counts)
    return reference, current


def accepted_documents(current: DataFrame) -> DataFrame:
    """A run's values as reference documents, in the form :func:`run.flatten_reference` reads.

    A run has a few dozen named values (control totals, three per category, one row count
    per table), so they are put together in one place.
    """
    values: dict = {}
    counts: dict = {}
    for name, value, is_count in current.select("nome", "valor", "contagem").collect():
        *path, leaf = name.split(run.PATH_SEP)
        level = values if path else counts
        for key in path:
            level = level.setdefault(key, {})
        level[leaf] = int(value) if is_count else value
    rows = [("valores.json", json.dumps(values, ensure_ascii=False)), ("linhas.json", json.dumps(counts))]
    return current.sparkSession.createDataFrame(rows, "arquivo string, conteudo string")


def daily_run(spark: SparkSession, source: str, store: str, reuse: bool = False,
              parallel: int = PARALLEL_WRITES, accept: bool = False) -> DataFrame:
    """Refresh all tables from ``source`` into ``store`` and record the run (see :func:`record_run`)."""
    r = Refresh.from_folder(spark, source, store=f"{store}/{TABLES}", reuse=reuse)
    return record_run(r, store, parallel, accept)


def record_run(r: Refresh, store: str, parallel: int = PARALLEL_WRITES, accept: bool = False) -> DataFrame:
    """Write the tables of ``r``, check them, and return the stored run record (one row).

    Every table write is recorded as a step, also when one fails.  A run that fails there
    ends with a record that is not ok and has no rule results and no comparison.  The
    reference is the one accepted last in ``store``, else the one among the sources.  With
    ``accept``, a run that breaks no rule makes its values the whole new reference, whether or
    not they drifted.  ``ok`` tells how the run compared before that.
    """
    spark, data = r.spark, f"{store}/{RUN_DATA}"
    steps = r.write_all(parallel)
    write_table(spark.createDataFrame([astuple(s) for s in steps], STEP_SCHEMA), data, STEPS)
    if any(s.falhou for s in steps):
        write_table(spark.createDataFrame([(None, None, None, None, False)], RECORD_SCHEMA), data, RUN_RECORD)
        return read_stored(spark, data, RUN_RECORD)
    write_table(rule_results(r), data, RULE_RESULTS)
    results = read_stored(spark, data, RULE_RESULTS)
    reference, current = run_values(r)
    if stored_version(spark, data, REFERENCE):
        reference = run.flatten_reference(read_stored(spark, data, REFERENCE))
    write_table(run.drift(reference, current), data, DRIFTS)
    drifts = read_stored(spark, data, DRIFTS)
    write_table(run.run_summary(results, drifts, reference, current), data, RUN_RECORD)
    record = read_stored(spark, data, RUN_RECORD)
    if accept and record.first().regras_falhas == 0:
        write_table(accepted_documents(current), data, REFERENCE)
    return record
