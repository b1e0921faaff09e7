"""Run checks: reference flattening, drift, rule runner and control totals."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.plans import rules, run
from spendscope.plans.refresh import TABLE_ORDER, Refresh
from spendscope.session import work_folder


def test_flatten_reference(spark):
    docs = [("valores.json", json.dumps({"total": {"Gasto Total": 10.5, "Itens": 3},
                                         "categoria": {"Limpeza": {"HHI": 1e2}}})),
            ("linhas.json", json.dumps({"dim_item": 7, "fato": 0}))]
    df = spark.createDataFrame(docs, "arquivo string, conteudo string")
    got = {r.nome: (r.valor, r.contagem) for r in run.flatten_reference(df).collect()}
    assert got == {"total / Gasto Total": (10.5, False), "total / Itens": (3.0, True),
                   "categoria / Limpeza / HHI": (100.0, False), "dim_item": (7.0, True),
                   "fato": (0.0, True)}


def test_drift_rules(spark):
    schema = "nome string, valor double, contagem boolean"
    ref = spark.createDataFrame([("a", 10.0, True), ("b", 1.0, False), ("c", 0.0, False),
                                 ("gone", 1.0, False)], schema)
    cur = spark.createDataFrame([("a", 11.0, True), ("b", 1.0 + 1e-13, False),
                                 ("c", 1e-3, False), ("new", 2.0, True)], schema)
    got = {r.nome: (r.referencia, r.atual, r.variacao) for r in run.drift(ref, cur).collect()}
    assert set(got) == {"a", "c", "gone", "new"}
    assert got["a"][2] == 0.1
    assert got["c"][2] is None and got["gone"][1] is None and got["new"][0] is None


def test_failed_rules_are_sampled(spark):
    violations = spark.range(8).withColumn("x", F.col("id") * 2)
    unread = violations.withColumn("x", F.raise_error(F.lit("a passed rule is not read again")))
    failed, empty, counted, known = rules.run_rules(
        {"demo": violations, "none": violations.filter("id < 0"), "counted": unread, "known": violations}, {"counted": 0, "known": 8}).collect()
    assert (failed.regra, failed.violacoes, failed.passou, len(failed.amostra)) == ("demo", 8, False, 5)
    assert all(json.loads(s)["x"] % 2 == 0 for s in failed.amostra)
    assert (empty.violacoes, empty.passou, empty.amostra) == (0, True, [])
    assert (counted.regra, counted.violacoes, counted.passou) == ("counted", 0, True)
    assert (known.violacoes, len(known.amostra)) == (8, 5)


def test_rows_are_counted_while_tables_are_written(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    r = Refresh.from_folder(spark, folder, store=work_folder(spark, "counted"))
    r.write_all()
    for name in TABLE_ORDER:
        assert r._counts[name] == r.table(name).agg(*rules.row_counts(name)).first().asDict(), name
    assert r._counts["fato_item_compra"]["fact_total_eq_price_qty"] == jobs.rule_fact_total_eq_price_qty(spark, folder).count()


def test_a_finished_run_is_checked_as_it_lies(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = {r.regra: r.violacoes for r in jobs.rule_runner(spark, folder).collect()}
    after = {r.regra: r for r in jobs.check_finished_run(spark, folder).collect()}
    grown = after.pop("slice_equals_source")
    assert {name: r.violacoes for name, r in after.items()} == {name: n for name, n in before.items() if name != "slice_equals_source"}
    # Both study years have received new lines since.
    assert before["slice_equals_source"] == 0 and grown.violacoes == 2 and not grown.passou
    for year in map(json.loads, grown.amostra):
        assert year["linhas_na_origem"] > year["linhas_no_recorte"]


def test_control_totals_agree_with_marts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    totals = {r.nome: r.valor for r in jobs.control_totals(spark, folder).collect()}
    summary = jobs.mart_category_summary(spark, folder).agg(
        F.sum("itens_comprados").alias("n"), F.sum("gasto_total").alias("g")).first()
    fact_rows = jobs.fact_item_purchase(spark, folder).count()
    assert totals["Itens Comprados"] == fact_rows
    if summary.n is not None:
        assert summary.n <= fact_rows
    assert len(totals) == 14
    counts = {r.tabela: r.linhas for r in jobs.table_row_counts(spark, folder).collect()}
    assert counts["fato_item_compra"] == fact_rows and len(counts) == 18


def test_dim_time_example(spark):
    from spendscope.plans.star import dim_time
    import datetime as dt
    valid = spark.createDataFrame([(dt.date(2024, 1, 30),), (dt.date(2024, 2, 2),)],
                                  "data_resultado date")
    rows = dim_time(valid).orderBy("data").collect()
    assert [r.data.day for r in rows] == [30, 31, 1, 2]
    assert sorted({r.ano_mes for r in rows}) == ["2024-01", "2024-02"]


def test_command_line_writes_run_and_exit_status(spark, data_dir):
    import tempfile

    from spendscope.__main__ import main
    from spendscope.plans.refresh import TABLE_ORDER
    from spendscope.plans.runner import RUN_DATA, TABLES
    from spendscope.sources.tables import read_stored, stored_version

    folder = os.path.join(data_dir, "sf0.001")
    store = os.path.join(tempfile.mkdtemp(prefix="cli-"), "run")
    # The accepted values bundled with the tables do not describe them, so the run drifts.
    assert main([folder, store]) == 1
    assert sorted(os.listdir(os.path.join(store, TABLES))) == sorted(TABLE_ORDER)
    written = {t: stored_version(spark, os.path.join(store, TABLES), t) for t in TABLE_ORDER}
    assert all(written.values())
    record = read_stored(spark, os.path.join(store, RUN_DATA), "resumo").first()
    rules_run = read_stored(spark, os.path.join(store, RUN_DATA), "regras").count()
    assert record.regras == rules_run == 13 and record.ok is False
    assert main([folder, store, "--resume"]) == 1
    assert written == {t: stored_version(spark, os.path.join(store, TABLES), t) for t in TABLE_ORDER}
    # The tables break rules about the source's own rows, which the check reports without writing anything.
    assert main([folder, store, "--check"]) == 1
    assert written == {t: stored_version(spark, os.path.join(store, TABLES), t) for t in TABLE_ORDER}
