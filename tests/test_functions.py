"""Column expressions: documents, units, ratios and ABC classes."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from spendscope.functions import (
    abc_class, cnpj_valid, document_type, homogeneous, normalize_unit, public_document,
    trim_unicode,
)


def _check_digit(digits: str, weights: list[int]) -> int:
    rest = sum(int(d) * w for d, w in zip(digits, weights)) % 11
    return 0 if rest < 2 else 11 - rest


def _valid_cnpj(x: str) -> bool:
    w1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    w2 = [6] + w1
    return (int(x[12]) == _check_digit(x[:12], w1)) and (int(x[13]) == _check_digit(x[:13], w2))


def test_documents(spark):
    # Made-up tax ids for the test, including malformed ones.
    ids = ["11222333000181", "11222333000180", "12345678901", "1234567890123",
           "11.222.333/0001-81", "11222333000181\n", "ABC", None, "00000000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = df.select("id", document_type("id").alias("t"), public_document("id").alias("p"),
                     cnpj_valid("id").alias("v")).collect()
    got = {r.id: (r.t, r.p, r.v) for r in rows}
    assert got["11222333000181"] == ("CNPJ", "11222333000181", True)
    assert got["11222333000180"][2] is False
    assert got["12345678901"] == ("CPF", "PF-254aa248acb4", None)
    assert got["12345678901"][1] == "PF-" + hashlib.sha256(b"12345678901").hexdigest()[:12]
    assert got["1234567890123"] == ("OUTRO", "1234567890123", None)
    assert got["11222333000181\n"][0] == "OUTRO"
    assert got["ABC"] == ("OUTRO", "ABC", None)
    assert got[None] == (None, None, None)
    assert got["00000000000000"][2] is _valid_cnpj("00000000000000")


def test_check_digits_match_brute_force(spark):
    base = 11222333000100
    ids = [str(base + k).zfill(14) for k in range(0, 400, 7)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.v for r in df.select("id", cnpj_valid("id").alias("v")).collect()}
    assert got == {i: _valid_cnpj(i) for i in ids}


def test_normalize_unit(spark):
    cases = {
        "Caixa 12,00 UN": "CAIXA 12 UN",
        " CAIXA  12 UN": "CAIXA 12 UN",
        "CAIXA 12,05 UN": "CAIXA 12,05 UN",
        "Unidade  1": "UNIDADE",
        "un": "UNIDADE",
        "\tUnidade 0 ": "UNIDADE",
        "PACOTE 1,000": "PACOTE 1",
        "CAIXA 1,00X": "CAIXA 1,00X",
        "  ": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "u string")
    out = df.select("u", normalize_unit("u").alias("n"))
    got = {r.u: r.n for r in out.collect()}
    assert got == cases
    again = out.select("n", normalize_unit("n").alias("nn")).collect()
    assert all(r.n == r.nn for r in again)


def test_trim_unicode_keeps_inner_spacing(spark):
    df = spark.createDataFrame([("  a  b\t\n",)], "s string")
    assert df.select(trim_unicode("s").alias("t")).first().t == "a  b"


def test_homogeneous_and_abc(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (1.0, 2.5), (0.0, 1.0), (None, 1.0)], "p25 double, p75 double")
    got = [r.h for r in df.select(homogeneous(F.col("p25"), F.col("p75")).alias("h")).collect()]
    assert got == [True, False, False, False]
    spends = [50.0, 30.0, 15.0, 5.0]
    total, acc, rows = sum(spends), 0.0, []
    for s in spends:
        acc += s
        rows.append((acc / total, s / total))
    df = spark.createDataFrame(rows, "acc double, share double")
    classes = [r.c for r in df.select(abc_class(F.col("acc"), F.col("share")).alias("c")).collect()]
    assert classes == ["A", "A", "A", "C"]
