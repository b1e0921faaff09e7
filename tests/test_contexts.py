"""The dashboard measures in contexts worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spendscope.plans.contexts import CONTEXT_MEASURES, DATE_MEASURES, RELATIVE_MEASURES, SUPPLIER_MEASURES, measures_in_context


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def star(spark):
    # supplier, size, day, category, spend, unit price; made up for the tests
    rows = [
        (1, "ME", day("2024-12-15"), "X", 10.0, 2.0), (1, "ME", day("2025-01-31"), "X", 30.0, 3.0), (1, "ME", day("2025-02-28"), "X", 60.0, 9.0),
        (2, "ME", day("2025-01-10"), "X", 30.0, 1.0), (2, "ME", day("2025-02-10"), "Y", 5.0, 5.0), (3, "EPP", day("2025-02-01"), "X", 40.0, 4.0),
        (4, "EPP", day("2025-02-01"), "X", None, 4.0), (3, "EPP", day("2025-03-31"), "X", 7.0, 7.0),
    ]
    facts = spark.createDataFrame(rows, "sk_fornecedor long, porte string, data date, categoria string, valor_total double, valor_unitario double")
    return facts.select(
        "*", F.format_string("doc%d", "sk_fornecedor").alias("documento"), F.lit(1).alias("sk_orgao"), F.lit(1.0).alias("quantidade"),
        F.year("data").alias("ano"), F.trunc("data", "MM").alias("inicio_do_mes"), F.lit(2.0).alias("preco_p25"), F.lit(3.0).alias("preco_mediano"),
        F.lit(5.0).alias("preco_p75"), (F.col("valor_unitario") != 9).alias("comparavel"), F.lit(True).alias("preco_homogeneo"), F.lit(False).alias("preco_suspeito"))


def found(table, *keys: str) -> dict:
    rows = [r.asDict() for r in table.collect()]
    return {tuple(r[k] for k in keys): tuple(v for c, v in r.items() if c not in keys) for r in rows}


def test_every_measure_has_a_value_in_the_widest_context(star):
    names = [*CONTEXT_MEASURES, *RELATIVE_MEASURES]
    assert len(set(names)) == 30
    row = measures_in_context(star, names).first().asDict()
    assert list(row) == names
    # Suppliers have 100, 47, 35 and an unknown spend; no single one is in the context.
    assert (row["gasto"], row["itens"], row["fornecedores"], row["participacao"], row["posicao"]) == (182.0, 8, 4, 1.0, None)
    # All months are shifted: December to February. The year to date is that of the last day.
    assert (row["gasto_mes_anterior"], row["gasto_acumulado_ano"]) == (10.0 + 60 + 105, 172.0)
    assert [row[n] for n in ("preco_p25", "preco_p75", "menor_preco", "maior_preco", "dispersao")] == [2.0, 5.0, 1.0, 7.0, 2.5]


def test_suppliers_are_compared_with_those_that_filters_leave_out(star):
    table = measures_in_context(star, ["gasto", *SUPPLIER_MEASURES], ["documento"], {"porte": F.col("porte") == "ME", "ano": F.col("ano") == 2025})
    # 2025: 90, 35 and, of another size, 47 and an unknown spend.
    assert found(table, "documento") == {("doc1",): (90.0, 90 / 172, 1, 90 / 172, "A"), ("doc2",): (35.0, 35 / 172, 3, 1.0, "A")}
    # A condition that isn't on a supplier column narrows the comparison too.
    table = measures_in_context(star, ["participacao", "posicao"], ["documento"], {"categoria": F.col("categoria") == "Y"})
    assert found(table, "documento") == {("doc2",): (1.0, 1)}
    # One supplier is in the context by its filter, without being grouped by.
    row = measures_in_context(star, SUPPLIER_MEASURES, where={"documento": F.col("documento") == "doc3"}).first()
    assert tuple(row) == (47 / 182, 2, 147 / 182, "A")


def test_several_suppliers_have_a_share_but_no_position(star):
    table = found(measures_in_context(star, SUPPLIER_MEASURES, ["porte"], subtotals=True), "porte")
    # Sizes spend 135 and 47. No supplier spends 135 or more; two spend 47 or more.
    assert table == {("ME",): (135 / 182, None, None, "C"), ("EPP",): (47 / 182, None, 147 / 182, "A"), (None,): (1.0, None, None, "C")}


def test_unknown_spend_comes_last_and_has_no_share(star):
    table = found(measures_in_context(star, SUPPLIER_MEASURES, ["sk_fornecedor"]), "sk_fornecedor")
    assert table[(4,)] == (None, 4, None, "C")


def test_other_days_are_found_past_date_filters(star):
    february = {"ano": F.col("ano") == 2025, "inicio_do_mes": F.col("inicio_do_mes") == day("2025-02-01")}
    table = found(measures_in_context(star, ["gasto", *DATE_MEASURES], ["categoria", "inicio_do_mes"], february, subtotals=["categoria"]), "categoria")
    month = day("2025-02-01")
    assert table == {("X",): (month, 100.0, 60.0, 40 / 60, 160.0), ("Y",): (month, 5.0, None, None, 5.0), (None,): (month, 105.0, 60.0, 45 / 60, 165.0)}
    january = measures_in_context(star, DATE_MEASURES, ["documento"], {"ano": F.col("ano") == 2025, "inicio_do_mes": F.col("inicio_do_mes") == day("2025-01-01")})
    assert found(january, "documento") == {("doc1",): (10.0, 2.0, 30.0), ("doc2",): (None, None, 30.0)}


def test_days_and_years_are_shifted_by_a_month(star):
    days = found(measures_in_context(star, DATE_MEASURES, ["data"]), "data")
    # 31 March stands for 28 February, and 10 February for 10 January.
    assert days[(day("2025-03-31"),)] == (60.0, (7 - 60) / 60, 172.0)
    assert days[(day("2025-02-10"),)] == (30.0, (5 - 30) / 30, 105.0)
    assert days[(day("2025-02-28"),)] == (None, None, 165.0)
    years = found(measures_in_context(star, DATE_MEASURES, ["ano"]), "ano")
    assert years == {(2024,): (None, None, 10.0), (2025,): (175.0, (172 - 175) / 175, 172.0)}


def test_no_rows_and_unknown_names(star):
    assert measures_in_context(star, RELATIVE_MEASURES, ["categoria"], F.col("categoria") == "Z").count() == 0
    with pytest.raises(ValueError, match="lucro"):
        measures_in_context(star, ["gasto", "lucro"])
