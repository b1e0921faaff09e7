"""Every data rule on rows that break it and rows that just keep it, and marts worked out by hand."""

from __future__ import annotations

import datetime as dt

from spendscope.plans import clean, marts, rules


def found(violations) -> set[tuple]:
    return {tuple(r) for r in violations.collect()}


def test_fact_keys_and_dimensions(spark):
    day = dt.date(2024, 5, 2)
    fact = spark.createDataFrame([("a", 1, 1, 1, day), ("a", 1, 1, 1, day), ("b", 2, 1, 1, day), ("c", 1, None, 1, day), ("d", 1, 1, 7, None)],
                                 "id_compra_item string, sk_item int, sk_fornecedor int, sk_orgao int, data date")
    assert found(rules.rule_fact_unique_key(fact)) == {("a", 2)}
    keys = [spark.createDataFrame([(1,)], f"{key} int") for key in ("sk_item", "sk_fornecedor", "sk_orgao")]
    days = spark.createDataFrame([(day,)], "data date")
    assert found(rules.rule_fact_dims_present(fact, *keys, days)) == {
        ("b", True, False, False, False), ("c", False, True, False, False), ("d", False, False, True, True)}


def test_fact_amounts(spark):
    rows = [("kept", 10.0, 10.0, 100.0), ("just kept", 1.0, 101.0, 100.0), ("off", 1.0, 102.0, 100.0), ("zero", 0.0, 5.0, 0.0), ("unknown", None, 5.0, 5.0)]
    fact = spark.createDataFrame(rows, "id_compra_item string, quantidade double, valor_unitario double, valor_total double")
    assert {r[0] for r in found(rules.rule_fact_positive(fact))} == {"zero", "unknown"}
    assert {r[0] for r in found(rules.rule_fact_total_eq_price_qty(fact))} == {"off"}


def test_fact_total_matches_clean_lines_in_any_order(spark):
    amounts = [(k * 1e8 + 0.37,) for k in range(1, 3000)]
    fact = spark.createDataFrame(amounts, "valor_total double")
    assert rules.rule_fact_total_matches_clean(fact, spark.createDataFrame(amounts[::-1], "valor_total double").repartition(5)).isEmpty()
    one_cent = spark.createDataFrame([(1.0,), (2.01,)], "valor_total double")
    assert found(rules.rule_fact_total_matches_clean(one_cent, spark.createDataFrame([(1.0,), (2.0,)], "valor_total double"))) == {(2, 2, 3.01, 3.0)}


def test_dimension_rules(spark):
    items = spark.createDataFrame([("1",), ("1",), ("2",)], "codigo_item string")
    # The people and documents are made up for this test.
    suppliers = spark.createDataFrame([(1, "PF-0123456789ab", "CPF", "Pessoa física"), (2, "12345678901", "CPF", "Pessoa física"), (3, "PF-ba9876543210", "CPF", "Ana"),
                                       (4, "11222333000181", "CNPJ", "Loja")], "sk_fornecedor int, documento string, tipo_documento string, nome string")
    agencies = spark.createDataFrame([("x",), ("x",), ("x",)], "cnpj_orgao string")
    assert found(rules.rule_dim_unique_keys(items, suppliers, agencies)) == {("dim_item", "1", 2), ("dim_orgao", "x", 3)}
    assert {r[0] for r in found(rules.rule_person_masked(suppliers))} == {2, 3}
    documents = clean.supplier_documents(spark.createDataFrame([("11222333000181",), ("11222333000182",), ("12345678901",)], "id_fornecedor string"))
    assert found(rules.rule_supplier_cnpj_valid(documents)) == {("11222333000182",)}


def test_price_savings_and_share_rules(spark):
    rows = [("kept", True, 1.0, 2.0, 2.0, 10, False), ("unordered", True, 3.0, 2.0, 4.0, 10, False), ("few", True, 1.0, 2.0, 3.0, 9, False),
            ("suspect", True, 1.0, 2.0, 3.0, 10, True), ("missing", True, None, 2.0, 3.0, 10, False), ("not compared", False, 3.0, 2.0, 1.0, 1, True)]
    fact = spark.createDataFrame(rows, "id_compra_item string, comparavel boolean, preco_p25 double, preco_mediano double, preco_p75 double, "
                                       "compras_comparaveis int, preco_suspeito boolean")
    assert {r[0] for r in found(rules.rule_reference_coherent(fact))} == {"unordered", "few", "suspect", "missing"}
    savings = spark.createDataFrame([(1, "UN", 9.0, 5.0, 5.0), (2, "UN", 9.0, 5.0, 6.0), (3, "UN", 4.0, 5.0, 1.0), (4, "UN", 9.0, 5.0, -1.0), (5, "UN", 9.0, None, 1.0)],
                                    "sk_item int, unidade_medida string, gasto double, economia_teto double, economia_conservadora double")
    assert {r[0] for r in found(rules.rule_savings_coherent(savings))} == {2, 3, 4, 5}
    shares = spark.createDataFrame([("a", 0.5), ("a", 0.50005), ("b", 0.5), ("b", 0.49), ("c", None)], "categoria string, participacao double")
    assert {r[0] for r in found(rules.rule_shares_sum_to_one(shares))} == {"b", "c"}


def test_funnel_and_slice_rules(spark):
    def funnel(lines: list[int], values: list[float | None]):
        return spark.createDataFrame(list(zip(range(1, 8), lines, values, strict=True)), "ordem int, linhas long, valor double")

    values = [90.0, None, 20.0, 70.0, 10.0, 20.0, 40.0]
    assert rules.rule_funnel_closes(funnel([10, 1, 2, 7, 1, 2, 4], values)).isEmpty()
    assert found(rules.rule_funnel_closes(funnel([11, 1, 2, 7, 1, 2, 5], [*values[:6], 40.01]))) == {
        ("linhas_recorte", 11.0, 10.0), ("linhas_validas", 7.0, 8.0), ("valor_valido", 70.0, 70.01)}
    lines = spark.createDataFrame([(2024, "1"), (2024, "1"), (2024, "other"), (2025, "1"), (2020, "1")], "ano int, codigo_item_catalogo string")
    catalog = spark.createDataFrame([("1",)], "codigo_item string")
    stored = spark.createDataFrame([(2024,), (2024,)], "ano int")
    assert found(rules.rule_slice_equals_source(lines, catalog, stored)) == {(2025, 1, None)}


def test_first_failing_check_excludes_a_line(spark):
    good = ("Material", "Homologado", True, "s", 1.0, 1.0, dt.date(2024, 1, 1), "UN")
    # Each row breaks one more check than the one before it, from the last check to the first.
    breaks = [(7, " \t", "sem_unidade_de_medida"), (6, None, "sem_data_de_resultado"), (5, 0.0, "preco_ou_quantidade_invalidos"), (3, None, "sem_fornecedor"),
              (2, False, "sem_resultado_homologado"), (0, "Serviço", "nao_e_material")]
    row, rows, expected = list(good), [good], [None]
    for at, value, reason in breaks:
        row[at] = value
        rows.append(tuple(row))
        expected.append(reason)
    rows.append((None, None, *good[2:]))  # an unknown type or status alone excludes nothing
    lines = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, nome_tipo_item string, situacao_item string, tem_resultado boolean, id_fornecedor string, "
                                  "valor_unitario double, quantidade double, data_resultado date, unidade_medida_original string")
    got = lines.select("k", clean.exclusion_reason().alias("reason")).orderBy("k").collect()
    assert [r.reason for r in got] == [*expected, None]


def test_supplier_spend_and_savings_by_hand(spark):
    items = spark.createDataFrame([(1, "Limpeza", "c", "p", "d")], "sk_item int, categoria string, nome_classe string, nome_padrao string, descricao_item string")
    # (supplier, price, quantity): spends 50, 32, 14 and 4; median price 4, third quartile 7.
    bought = [(1, 10.0, 5.0), (2, 8.0, 4.0), (3, 7.0, 2.0), (4, 4.0, 1.0)]
    fact = spark.createDataFrame([(1, s, s, "UN", p, q, p * q, True, True, 4.0, 7.0) for s, p, q in bought],
                                 "sk_item int, sk_fornecedor int, sk_orgao int, unidade_medida string, valor_unitario double, quantidade double, valor_total double, "
                                 "comparavel boolean, preco_homogeneo boolean, preco_mediano double, preco_p75 double")
    spend = marts.mart_supplier_spend(fact, items)
    got = {r.sk_fornecedor: (r.gasto, r.posicao, round(r.participacao_acumulada, 9), r.classe_abc) for r in spend.collect()}
    assert got == {1: (50.0, 1, 0.5, "A"), 2: (32.0, 2, 0.82, "A"), 3: (14.0, 3, 0.96, "B"), 4: (4.0, 4, 1.0, "C")}
    of = marts.concentration(spend).first()
    assert (round(of.hhi, 6), round(of.participacao_top_10, 9), of.fornecedores_classe_a) == (2500 + 1024 + 196 + 16, 1.0, 2)
    saved = marts.mart_item_savings(fact, items).first()
    # Down to the median: 6 x 5 + 4 x 4 + 3 x 2; down to the third quartile: 3 x 5 + 1 x 4.
    assert (saved.economia_teto, saved.economia_conservadora, saved.compras_acima_p75, saved.economia_conservadora_pct) == (52.0, 19.0, 2, 0.19)
