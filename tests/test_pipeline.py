"""The refresh chain against DuckDB statements of the same rules, on the bundled tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from spendscope import jobs
from spendscope.plans import duckdb_sql as S

SOURCES = ["catalogo_material", "contratacao_item", "contratacao_item_entrega", "contratacao", "fornecedor",
           "referencia_aceita"]

CHECKED = {
    "catalog_slice": S.CATALOG_SLICE_SQL,
    "item_slice": S.ITEM_SLICE_SQL,
    "tender_header_slice": S.TENDER_HEADER_SLICE_SQL,
    "supplier_registry_slice": S.SUPPLIER_REGISTRY_SLICE_SQL,
    "supplier_documents": S.SUPPLIER_DOCUMENTS_SQL,
    "normalize_units": S.NORMALIZE_UNITS_SQL,
    "clean_items": S.CLEAN_ITEMS_SQL,
    "valid_items_price_reference": S.VALID_ITEMS_PRICE_REFERENCE_SQL,
    "clean_tenders": S.CLEAN_TENDERS_SQL,
    "latest_line_versions": S.LATEST_LINE_VERSIONS_SQL,
    "dim_item": S.DIM_ITEM_SQL,
    "dim_supplier": S.DIM_SUPPLIER_SQL,
    "dim_agency": S.DIM_AGENCY_SQL,
    "dim_time": S.DIM_TIME_SQL,
    "fact_item_purchase": S.FACT_ITEM_PURCHASE_SQL,
    "mart_supplier_spend": S.MART_SUPPLIER_SPEND_SQL,
    "mart_item_price": S.MART_ITEM_PRICE_SQL,
    "mart_item_savings": S.MART_ITEM_SAVINGS_SQL,
    "mart_category_summary": S.MART_CATEGORY_SUMMARY_SQL,
    "quality_funnel": S.QUALITY_FUNNEL_SQL,
    "abc_class_counts": S.ABC_CLASS_COUNTS_SQL,
    "act_first": S.ACT_FIRST_SQL,
    "profile_coverage": S.PROFILE_COVERAGE_SQL,
    "profile_groups": S.PROFILE_GROUPS_SQL,
    "rule_fact_unique_key": S.RULE_FACT_UNIQUE_KEY_SQL,
    "rule_fact_positive": S.RULE_FACT_POSITIVE_SQL,
    "rule_fact_total_eq_price_qty": S.RULE_FACT_TOTAL_EQ_PRICE_QTY_SQL,
    "rule_supplier_cnpj_valid": S.RULE_SUPPLIER_CNPJ_VALID_SQL,
    "rule_person_masked": S.RULE_PERSON_MASKED_SQL,
    "rule_reference_coherent": S.RULE_REFERENCE_COHERENT_SQL,
    "rule_savings_coherent": S.RULE_SAVINGS_COHERENT_SQL,
    "rule_shares_sum_to_one": S.RULE_SHARES_SUM_TO_ONE_SQL,
    "rule_dim_unique_keys": S.RULE_DIM_UNIQUE_KEYS_SQL,
    "measures_by_category": S.MEASURES_BY_CATEGORY_SQL,
    "measure_supplier_ranking": S.MEASURE_SUPPLIER_RANKING_SQL,
    "measure_price_by_group": S.MEASURE_PRICE_BY_GROUP_SQL,
    "measure_monthly_spend": S.MEASURE_MONTHLY_SPEND_SQL,
    "control_totals_by_category": S.CONTROL_TOTALS_BY_CATEGORY_SQL,
    "control_totals": S.CONTROL_TOTALS_SQL,
    "table_row_counts": S.TABLE_ROW_COUNTS_SQL,
    "rule_fact_dims_present": S.RULE_FACT_DIMS_PRESENT_SQL,
    "rule_fact_total_matches_clean": S.RULE_FACT_TOTAL_MATCHES_CLEAN_SQL,
    "rule_slice_equals_source": S.RULE_SLICE_EQUALS_SOURCE_SQL,
    "report_kpis": S.REPORT_KPIS_SQL,
    "report_top_suppliers": S.REPORT_TOP_SUPPLIERS_SQL,
    "report_spend_breakdowns": S.REPORT_SPEND_BREAKDOWNS_SQL,
    "report_price_items": S.REPORT_PRICE_ITEMS_SQL,
    "report_price_by_agency": S.REPORT_PRICE_BY_AGENCY_SQL,
    "report_savings": S.REPORT_SAVINGS_SQL,
    "report_savings_by_category": S.REPORT_SAVINGS_BY_CATEGORY_SQL,
    "flatten_reference": S.FLATTEN_REFERENCE_SQL,
    "drift_compare": S.DRIFT_COMPARE_SQL,
    "homogeneous_groups": S.HOMOGENEOUS_GROUPS_SQL,
    "report_spend_kpis_by_month": S.REPORT_SPEND_KPIS_BY_MONTH_SQL,
    "measure_supplier_position_by_agency": S.MEASURE_SUPPLIER_POSITION_BY_AGENCY_SQL,
    "measures_in_context": S.MEASURES_IN_CONTEXT_SQL,
    "relative_measures_in_context": S.RELATIVE_MEASURES_IN_CONTEXT_SQL,
    "base_unit_prices": S.BASE_UNIT_PRICES_SQL,
    "screen_open_lines": S.SCREEN_OPEN_LINES_SQL,
    "incremental_refresh": S.INCREMENTAL_REFRESH_SQL,
    "explain_spend_change": S.EXPLAIN_SPEND_CHANGE_SQL,
    "spend_revisions": S.SPEND_REVISIONS_SQL,
    "price_registration_savings": S.PRICE_REGISTRATION_SAVINGS_SQL,
    "replace_tail_suppliers": S.REPLACE_TAIL_SUPPLIERS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    def key(r):
        return tuple((x is None, str(type(x)), _norm(x) if x is not None else 0) for x in r)
    return sorted((tuple(r) for r in rows), key=key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _same(got, want) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got, want))


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    odd = odd if os.path.isdir(odd) else os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_chain_matches_sql(spark, data_dir, which):
    folder = [f for f in _folders(data_dir) if f.rstrip("/").endswith(which)]
    if not folder:
        pytest.skip(f"no {which} tables")
    folder = folder[0]
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    failures = []
    for name, sql in CHECKED.items():
        df = getattr(jobs, name)(spark, folder)
        got = _rows(df.collect())
        res = con.execute(sql)
        cols = [c[0] for c in res.description]
        want = _rows(res.fetchall())
        if cols != df.columns or not _same(got, want):
            failures.append(name)
    assert failures == []


def test_funnel_closes_and_rules_pass(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    funnel = {r.ordem: r for r in jobs.quality_funnel(spark, folder).collect() if r.ordem != 3}
    excluded = [r for r in jobs.quality_funnel(spark, folder).collect() if r.ordem == 3]
    assert funnel[1].linhas == funnel[2].linhas + sum(r.linhas for r in excluded) + funnel[4].linhas
    assert funnel[4].linhas == funnel[5].linhas + funnel[6].linhas + funnel[7].linhas
    results = {r.regra: r for r in jobs.rule_runner(spark, folder).collect()}
    assert len(results) == 13
    for name, r in results.items():
        assert r.passou == (r.violacoes == 0)
        assert len(r.amostra) == min(5, r.violacoes)
    for name in ("fact_unique_key", "fact_dims_present", "fact_positive", "dim_unique_keys",
                 "person_masked", "reference_coherent", "savings_coherent",
                 "shares_sum_to_one", "funnel_closes", "slice_equals_source",
                 "fact_total_matches_clean"):
        assert results[name].passou, name


def test_fact_agrees_with_valid_lines(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    fact = jobs.fact_item_purchase(spark, folder)
    valid = jobs.valid_items_price_reference(spark, folder)
    assert fact.count() == valid.count()
    assert fact.select("id_compra_item").distinct().count() == fact.count()
