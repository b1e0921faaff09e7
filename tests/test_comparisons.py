"""Comparisons of purchases and readings of free text, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.functions.specifications import specification
from spendscope.plans import comparisons, prices, texts
from spendscope.plans.clean import VERSION_COLUMNS
from spendscope.sources.tables import SOURCE_COLUMNS, read_table

LINE = {"ano": 2024, "id_compra": "t", "cnpj_orgao": "o", "nome_tipo_item": "Material", "codigo_item_catalogo": "1", "unidade_medida": "UN",
        "situacao_item": "Homologado", "quantidade_resultado": 1.0, "valor_unitario_resultado": 5.0, "valor_total_resultado": 5.0,
        "id_fornecedor": "f", "indicador_tem_resultado": True, "data_resultado": dt.datetime(2024, 1, 20)}


def lines_of(spark, data_dir, rows: list[dict]):
    """Tender lines, made up for the test, that differ from ``LINE`` as told."""
    schema = read_table(spark, os.path.join(data_dir, "sf0.001"), "contratacao_item").schema
    return spark.createDataFrame([tuple({**LINE, **row}.get(c) for c in SOURCE_COLUMNS["contratacao_item"]) for row in rows], schema)


def test_effects_add_up_to_the_change_in_spend(spark):
    def fact(rows):
        return spark.createDataFrame(rows, "categoria string, sk_item int, data date, quantidade double, valor_total double").withColumns(
            {"unidade_medida": F.lit("UN"), "preco_suspeito": F.lit(False)})

    a, b = dt.date(2024, 3, 1), dt.date(2025, 3, 1)
    rows = [("X", 1, a, 10.0, 20.0), ("X", 1, b, 20.0, 60.0), ("X", 2, a, 1.0, 7.0), ("X", 3, b, 1.0, 9.0), ("X", 3, b, 1.0, None), ("Y", 4, b, 2.0, 8.0)]
    expected = {("X", 27.0, 69.0, 20.0, 20.0, 9.0, -7.0), ("Y", 0.0, 8.0, 0.0, 0.0, 8.0, 0.0)}
    assert set(map(tuple, comparisons.explain_spend_change(fact(rows)).collect())) == expected
    # One purchase of 20 is the same as two of 10 at its price.
    halves = [("X", 1, b, 10.0, 30.0)] * 2 + [r for r in rows if r[:3] != ("X", 1, b)]
    assert set(map(tuple, comparisons.explain_spend_change(fact(halves)).collect())) == expected


def test_a_version_counts_until_the_next_one(spark, data_dir):
    def published(month: int, day: int = 5, **more):
        return {"id_compra_item": "l", "data_inclusao_pncp": dt.datetime(2024, month, day), **more}

    lines = lines_of(spark, data_dir, [
        published(1, 4, valor_total_resultado=1.0), published(1), published(1), published(3, valor_total_resultado=8.0, data_resultado=dt.datetime(2024, 2, 2)),
        published(5, situacao_item="Deserto"), published(6, id_compra_item="m", valor_total_resultado=None)])
    january, february, *_, june = (dt.date(2024, m, 1) for m in range(1, 7))
    found = {tuple(r) for r in comparisons.spend_revisions(lines).collect()}
    assert found == {
        (january, january, 1, 5.0, None, None), (february, january, 1, 5.0, None, None), (dt.date(2024, 3, 1), february, 1, 8.0, None, None),
        (dt.date(2024, 4, 1), february, 1, 8.0, None, None), (june, january, 1, None, None, None)}


def test_separate_purchases_are_held_against_registered_ones(spark):
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    headers = spark.createDataFrame(
        [("r", day[0], "A", True), ("s", day[0], "A", True), ("s", day[1], "A", False), ("tie", day[0], "A", False), ("tie", day[0], "A", True),
         ("tie", day[0], "A", None), ("?", day[0], "A", None)], "id_compra string, data_publicacao_pncp timestamp_ntz, nome_orgao string, indicador_srp boolean")
    bought = [("r", 10.0, 1.0)] * 9 + [("tie", 20.0, 1.0), ("s", 13.0, 2.0), ("s", 4.0, 1.0), ("?", 99.0, 1.0), ("none", 99.0, 1.0)]
    fact = spark.createDataFrame(bought, "id_compra string, valor_unitario double, quantidade double").withColumns(
        {"sk_item": F.lit(1), "unidade_medida": F.lit("UN"), "comparavel": F.lit(True), "preco_homogeneo": F.lit(True)})
    items = spark.createDataFrame([(1, "c1")], "sk_item int, codigo_item string")
    found = comparisons.price_registration_savings(fact, items, headers)
    assert list(map(tuple, found.collect())) == [("c1", "UN", 10, 2, 10.0, 8.5, 30.0, 6.0)]
    assert comparisons.price_registration_savings(fact.where("valor_unitario <> 20"), items, headers).count() == 0


def test_tail_suppliers_are_replaced_at_the_median_of_class_a(spark):
    bought = [(1, 1, 10.0, 1.0, True), (1, 1, 20.0, 1.0, True), (2, 1, 15.0, 2.0, True), (3, 1, 40.0, 1.0, True), (3, 2, 5.0, 1.0, True), (4, 1, 1.0, 1.0, False)]
    fact = spark.createDataFrame(bought, "sk_fornecedor int, sk_item int, valor_unitario double, quantidade double, comparavel boolean").withColumns(
        {"categoria": F.lit("X"), "unidade_medida": F.lit("UN")})
    classes = spark.createDataFrame([("X", 1, "A"), ("X", 2, "C"), ("X", 3, "C"), ("X", 4, "C"), ("Y", 2, "A")], "categoria string, sk_fornecedor int, classe_abc string")
    suppliers = spark.createDataFrame([(k, f"d{k}") for k in range(1, 5)], "sk_fornecedor int, documento string")
    assert {tuple(r) for r in comparisons.replace_tail_suppliers(fact, classes, suppliers).collect()} == {
        ("X", "d2", 1, 1, 30.0, 30.0, True), ("X", "d3", 2, 1, 40.0, 15.0, False), ("X", "d4", 1, 0, 0.0, 0.0, False)}


def test_open_lines_count_as_the_clean_layer_has_them(spark, data_dir):
    # Two versions of a line were published at once. The clean layer keeps the awarded one, for its status,
    # whatever a column that it doesn't use says.
    at = dt.datetime(2024, 1, 5)
    tied = {"id_compra_item": "l", "data_inclusao_pncp": at, "valor_total_resultado": None, "valor_unitario_resultado": None, "valor_unitario_estimado": 99.0}
    lines = lines_of(spark, data_dir, [{**tied, "codigo_unidade": "1"}, {**tied, "situacao_item": "Em andamento", "codigo_unidade": "9"}])
    valid = spark.createDataFrame([("1", "UNIDADE", 10, True, 2.0)],
                                  "codigo_item string, unidade_medida string, compras_comparaveis int, preco_homogeneo boolean, preco_p75 double")
    assert prices.screen_open_lines(lines, valid).count() == 0
    alone = prices.screen_open_lines(lines.where("codigo_unidade = '9'"), valid)
    assert alone.count() == 1 and "quantidade" not in VERSION_COLUMNS


def test_only_sizes_that_stand_alone_are_specifications(spark):
    cases = {
        "PAPEL SULFITE, 75 g/m², modelo A4": "75 g/m²", "Papel; 75,0 G/M2; item 3 do edital": "75 g/m²", "Mesa, 1,5 M, altura 150 mm": "1500 mm",
        "FIO\n150 cm\ngarantia de 12 meses": "1500 mm", "Pendrive, 1 tb": "1000 GB", "Monitor, 24  Pol": "24 pol", "Cabo, 2 m, 500 mm": "2000 mm + 500 mm",
        "Agua, 0,50 l, 500 ml": "500 ml", "Cadeira, embalagem com 10 unidades": "", "": "", None: ""}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", specification(F.col("t")).alias("s")).collect()
    assert {r.t: r.s for r in rows} == cases


def test_unlike_products_are_no_longer_compared(spark):
    valid = spark.createDataFrame([(f"{kind}{k}", price + k) for kind, price in (("a", 10.0), ("b", 100.0)) for k in range(10)] + [("c", 1.0)],
                                  "id_compra_item string, valor_unitario double").withColumns(
        {"codigo_item": F.lit("1"), "unidade_medida": F.lit("UN"), "quantidade": F.lit(1.0), "preco_homogeneo": F.lit(False)})
    editions = [(f"{kind}{k}", f"Papel, {size} g/m2", dt.datetime(2024, 1, 2)) for kind, size in (("a", 75), ("b", 90)) for k in range(10)]
    editions += [("a0", "Papel, 90 g/m2", dt.datetime(2024, 1, 1)), ("c", None, dt.datetime(2024, 1, 1))]
    found = texts.split_specifications(valid, spark.createDataFrame(editions, "id_compra_item string, texto string, data_inclusao_pncp timestamp_ntz"))
    assert {(r.especificacao, r.compras, r.preco_mediano, r.preco_homogeneo, r.economia_conservadora) for r in found.collect()} == {
        ("75 g/m²", 10, 14.5, True, 3.75), ("90 g/m²", 10, 104.5, True, 3.75), ("", 1, 1.0, True, None)}


def test_nine_of_ten_held_out_lines_get_their_name(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lines, catalog = read_table(spark, folder, "contratacao_item"), read_table(spark, folder, "catalogo_material")
    found = jobs.recover_uncoded_lines(spark, folder)
    report = texts.right_proposals(found, lines, catalog).first()
    assert report.propostas > 100 and report.certas >= 0.9
    assert found.join(catalog, "nome_pdm", "left_anti").where("nome_pdm IS NOT NULL").count() == 0
    assert found.where("confianca < 0 OR confianca > 1 OR (confianca IS NULL) <> (nome_pdm IS NULL)").count() == 0
    assert found.count() == found.select("id_compra_item").distinct().count()
