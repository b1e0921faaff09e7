"""Jobs on folders that are named by address, and the repairs that need no large tables."""

from __future__ import annotations

import uuid

from spendscope import jobs
from spendscope.functions.text import normalize_unit
from spendscope.plans.rules import rule_fact_total_matches_clean
from spendscope.plans.run import flatten_reference


def test_sources_and_stored_tables_by_address(spark, data_dir, tmp_path):
    source = f"{tmp_path}/extracts-{uuid.uuid4().hex}"
    for name in ("catalogo_material", "contratacao_item", "contratacao", "fornecedor", "referencia_aceita"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{source}/{name}")
    by_address = jobs.mart_item_savings(spark, f"file://{source}")
    plain = jobs.mart_item_savings(spark, f"{data_dir}/sf0.001")
    assert by_address.count() > 0
    assert by_address.exceptAll(plain).isEmpty() and plain.exceptAll(by_address).isEmpty()


def test_reference_values_of_any_depth_and_only_numbers(spark):
    deep = '{"a":' * 10 + "7" + "}" * 10
    docs = [("x", deep), ("y", '{"n": 1.5, "text": "12", "nan": "NaN", "json": "{\\"k\\": 3}", "none": null}'), ("z", None)]
    got = {tuple(r) for r in flatten_reference(spark.createDataFrame(docs, "arquivo string, conteudo string")).collect()}
    assert got == {(" / ".join("a" * 10), 7.0, True), ("n", 1.5, False)}


def test_units_are_trimmed_after_decimals_are_dropped(spark):
    once = spark.createDataFrame([("UN ,00",)], "u string").select(normalize_unit("u").alias("u"))
    assert once.first().u == once.select(normalize_unit("u").alias("u")).first().u == "UNIDADE"


def test_totals_do_not_depend_on_row_order(spark):
    lines = spark.range(60_000).selectExpr("cast(id as string) id", "(id * 7919 % 60000) * 55555.013 + 0.01 * (id % 100) valor_total")
    other = lines.orderBy("valor_total")
    assert lines.agg({"valor_total": "sum"}).first()[0] > 1e13
    assert rule_fact_total_matches_clean(lines.repartition(7), other.coalesce(1)).isEmpty()
