"""Deliveries of new lines, the reports of every slicer choice, and the record of a run that fails."""

from __future__ import annotations

import os

import pytest

from spendscope import jobs
from spendscope.plans import reports
from spendscope.plans.changes import explain_drift
from spendscope.plans.refresh import TABLE_ORDER, Refresh
from spendscope.plans.runner import RUN_DATA, STEPS, TABLES, record_run
from spendscope.session import work_folder
from spendscope.sources.tables import read_stored, stored_version


def test_each_cause_of_a_changed_spend(spark):
    fact = "id_compra_item string, categoria string, valor_total double"
    before = spark.createDataFrame([("same", "A", 5.0), ("value", "A", 1.0), ("moved", "A", 2.0), ("left", "B", 4.0),
                                    ("unknown", "A", None)], fact)
    after = spark.createDataFrame([("same", "A", 5.0), ("value", "A", 3.5), ("moved", "B", 7.0), ("new", "A", 10.0),
                                   ("back", "B", None), ("unknown", "A", 0.0)], fact)
    clean = before.select("id_compra_item").union(spark.createDataFrame([("back",)], "id string"))
    got = {(r.categoria, r.causa): (r.linhas, r.variacao) for r in explain_drift(before, after, clean).collect()}
    assert got == {
        ("A", "mudou de valor"): (1, 2.5), ("A", "mudou de categoria"): (1, -2.0), ("B", "mudou de categoria"): (1, 7.0),
        ("B", "saiu da análise"): (1, -4.0), ("A", "entrou no recorte"): (1, 10.0), ("B", "voltou à análise"): (1, 0.0)}


def test_causes_add_up_to_the_change_in_spend(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    moved = jobs.explain_drift(spark, folder).groupBy().sum("variacao").first()[0]
    before = jobs.fact_item_purchase(spark, folder).groupBy().sum("valor_total").first()[0]
    after = jobs.incremental_refresh(spark, folder).groupBy().sum("valor_total").first()[0]
    assert moved == pytest.approx(after - before, abs=1.0)


def test_a_category_page_equals_that_category_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    pages = jobs.report_all_pages(spark, folder)
    chosen = pages.where("filtro = 'Limpeza' and relatorio = 'report_kpis'").select("medida", "valor")
    card = jobs.report_kpis(spark, folder, "Limpeza").first().asDict()
    assert {r.medida: r.valor for r in chosen.collect()} == pytest.approx(card)
    assert {r.relatorio for r in pages.select("relatorio").distinct().collect()} == set(reports.PAGE_REPORTS)


def test_a_failed_run_is_recorded_and_changes_no_later_table(spark, data_dir):
    class FullDisk(Refresh):
        @property
        def dim_item(self):
            raise OSError("disk full")

    folder, store = os.path.join(data_dir, "sf0.001"), work_folder(spark, "failed")
    record = record_run(FullDisk.from_folder(spark, folder, store=f"{store}/{TABLES}"), store, parallel=1).first()
    steps = read_stored(spark, f"{store}/{RUN_DATA}", STEPS).orderBy("ordem").collect()
    assert record.ok is False and record.regras is None
    assert [s.tabela for s in steps] == TABLE_ORDER[:TABLE_ORDER.index("dim_item") + 1]
    assert [s.falhou for s in steps] == [False] * (len(steps) - 1) + [True]
    assert "dim_item" in steps[-1].erro and "disk full" in steps[-1].erro
    assert stored_version(spark, f"{store}/{TABLES}", "fato_item_compra") is None
