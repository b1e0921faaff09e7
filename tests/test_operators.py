"""Operators against brute-force answers on small hand-built frames."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendscope.operators import (
    Total, approx_group_quantiles, dense_key, global_rank, group_quantiles, in_order, latest_by, most_frequent,
    price_reference, running_sum,
)
from spendscope.operators.ranking import in_ranges


def test_latest_by_is_total(spark):
    rows = [("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, 3.0), ("a", 2, 3.0), ("b", None, 1.0),
            ("b", 1, None), ("c", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, ts int, v double")
    got = {r.k: (r.ts, r.v) for r in latest_by(df, ["k"], [F.col("ts").desc_nulls_last()]).collect()}
    assert got == {"a": (2, 3.0), "b": (1, None), "c": (1, 1.0)}


def test_most_frequent_ties_and_nulls(spark):
    rows = [("x", "B"), ("x", "A"), ("x", "B"), ("x", "A"), ("y", None), ("y", None), ("y", "Z"),
            ("z", None), ("z", "Q")]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: r.v for r in most_frequent(df, ["k"], "v").collect()}
    assert got == {"x": "A", "y": None, "z": "Q"}


def _brute_rank(values, descending, method):
    def key(v):
        if v is None:
            return (1, 0) if descending else (0, 0)
        return (0, -v) if descending else (1, v)
    order = sorted(values, key=key)
    out = {}
    distinct = []
    for pos, v in enumerate(order, start=1):
        if v not in out:
            distinct.append(v)
            out[v] = pos if method == "rank" else len(distinct)
    return out


def test_global_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("PQR"), i, rnd.choice([None, 0.0, -3.5, 1e-9, 7.25, 1e6])
             if i % 5 == 0 else round(rnd.uniform(-1000, 1000), 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "p string, id int, v double")
    for method in ("rank", "dense_rank"):
        for asc in (True, False):
            got = global_rank(df, "v", "r", ascending=asc, method=method,
                              partition_by=["p"]).collect()
            for p in "PQR":
                vals = [r[2] for r in rows if r[0] == p]
                want = _brute_rank(vals, not asc, method)
                assert all(r.r == want[r.v] for r in got if r.p == p)


def test_dense_key_is_one_to_n_in_order(spark):
    codes = sorted({f"{random.Random(3).randint(0, 999999):06d}" for _ in range(1)} |
                   {f"{k * 7919 % 1000000:06d}" for k in range(300)})
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = {r.c: r.sk for r in dense_key(df, "c", "sk").collect()}
    assert got == {c: i for i, c in enumerate(sorted(codes), start=1)}


def test_running_sum_rows_and_peers(spark):
    rows = [("a", 1, 50.0), ("a", 2, 30.0), ("a", 3, 30.0), ("a", 4, None), ("b", 5, 1.0)]
    df = spark.createDataFrame(rows, "p string, id int, v double")
    by_rows = {r.id: r.acc for r in running_sum(
        df, "v", "v", "acc", partition_by=["p"], ascending=False,
        tiebreak=[F.col("id").asc()]).collect()}
    assert by_rows == {1: 50.0, 2: 80.0, 3: 110.0, 4: 110.0, 5: 1.0}
    peers = {r.id: r.acc for r in running_sum(
        df, "v", "v", "acc", partition_by=["p"], ascending=False, peers=True).collect()}
    assert peers == {1: 50.0, 2: 110.0, 3: 110.0, 4: 110.0, 5: 1.0}


def test_group_quantiles_match_numpy(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(12):
        n = rnd.choice([1, 2, 3, 10, 57, 400])
        for _ in range(n):
            rows.append((f"g{g}", rnd.choice([round(rnd.lognormvariate(3, 2), 4), 5.0, 5.0])))
    rows.append(("g0", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    got = {r.g: r for r in group_quantiles(df, ["g"], "v", probs, "n").collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g].n == len(vals)
        for name, p in probs.items():
            assert abs(getattr(got[g], name) - np.quantile(vals, p)) <= 1e-9 * max(1, vals.max())


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(5)
    rows = [("big", float(x)) for x in range(1, 3001)]
    for g, n in (("one", 1), ("two", 2), ("eleven", 11), ("fifty", 50)):
        rows += [(g, float(rnd.randint(1, 10 ** 6))) for _ in range(n)]
    rows.append(("two", None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    out = {r.g: r for r in approx_group_quantiles(df, ["g"], "v", probs, "n").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        assert out[g].n == n
        for name, p in probs.items():
            got = getattr(out[g], name)
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks, (g, name)
            err = min(abs(r - p * (n - 1)) for r in ranks)
            assert err <= max(0.5, 0.002 * n), (g, name, err)


def test_price_reference_example(spark):
    prices = [float(p) for p in range(10, 21)] + [1000.0]
    rows = [(f"l{i}", "item", "UN", p) for i, p in enumerate(prices)]
    rows += [("s1", "small", "UN", 1.0), ("s2", "small", "UN", 500.0)]
    df = spark.createDataFrame(rows, "id string, codigo_item string, unidade_medida string, "
                                     "valor_unitario double")
    out = {r.id: r for r in price_reference(df).collect()}
    assert out["l11"].preco_suspeito and not out["l0"].preco_suspeito
    r = out["l0"]
    assert (r.compras_comparaveis, r.preco_p25, r.preco_mediano, r.preco_p75) == (11, 12.5, 15.0, 17.5)
    assert r.preco_homogeneo
    assert out["l11"].preco_p75 == 17.5
    assert not out["s1"].preco_suspeito and not out["s2"].preco_suspeito


def test_window_rank_equivalence_on_ties(spark):
    rows = [(i, float(i % 7)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v double")
    ours = {r.id: r.r for r in global_rank(df, "v", "r", ascending=False).collect()}
    ref = {r.id: r.r for r in df.select("id", F.rank().over(
        Window.orderBy(F.col("v").desc())).alias("r")).collect()}
    assert ours == ref


def test_keys_with_one_prefix_spread_over_all_ranges(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        documents = spark.range(40_000).select(F.concat(F.lit("PF-"), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 12)).alias("d"))
        sizes = [r["count"] for r in in_ranges(documents, "d").groupBy("_range").count().collect()]
        keyed = dense_key(documents, "d", "sk").orderBy("sk").collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / len(sizes)
    assert [r.sk for r in keyed] == list(range(1, 40_001))
    assert [r.d for r in keyed] == sorted(r.d for r in keyed)


def test_positions_and_totals_in_one_pass(spark):
    rows = spark.createDataFrame([("a", 3.0), ("a", 3.0), ("a", 1.0), ("a", None), ("b", 2.0)], "k string, v double")
    found = in_order(rows, "v", {"r": "rank", "d": "dense_rank", "t": Total("v", peers=True)}, ["k"], ascending=False).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", 3.0, 1, 1, 6.0), ("a", 3.0, 1, 1, 6.0), ("a", 1.0, 3, 2, 7.0), ("a", None, 4, 3, 7.0), ("b", 2.0, 1, 1, 2.0)], key=str)
