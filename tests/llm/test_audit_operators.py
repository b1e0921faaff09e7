"""Source differences, manifests and similar vectors against plain computations, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import queries, source_audit
from spendscope.llm.manifest import folded, merkle_manifest, row_digest
from spendscope.llm.reference_sql import SOURCE_DIVERGENCE
from spendscope.llm.source_audit import source_divergence
from spendscope.llm.vector_dedup import near_duplicates


def test_source_differences_equal_sql(spark, monkeypatch):
    rnd = random.Random(7)
    words = ["alpha", "Beta", "ÉTÉ", "été", "c3po", "x", "y_z", "straße", "日本", "o'neil", " "]
    rows = [(" ".join(rnd.choices(words, weights=range(1, 12), k=rnd.randint(0, 30))), rnd.choice(["en", "fr", None]), f"s{rnd.randint(0, 4)}") for _ in range(150)]
    rows += [(None, "en", "s1"), ("alpha", "de", None), ("", "en", "silent"), ("alpha " * 9, "en", "s1"), ("alpha " * 9, "en", "s1")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "text string, lang string, source string, term string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = sorted(con.execute(SOURCE_DIVERGENCE).fetchall())
    assert {part for _, _, part, *_ in expected} == {"pair", "term"}
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected
    # The same in blocks of two sources and three terms.
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(source_audit, "TERM_BLOCK", 3)
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_source_differences_of_a_folder(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    assert sorted(map(tuple, queries.source_differences(spark, folder).collect())) == sorted(con.execute(SOURCE_DIVERGENCE).fetchall())


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node the digests on the left and on the right of its path, level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            path.append((nodes[k - 1], "") if k % 2 else ("", "".join(nodes[k + 1 : k + 2])))
        at = [k // 2 for k in at]
        nodes = [digest("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected_manifest(rows: list[tuple]) -> list[tuple]:
    """(leaf, subroot, root, siblings) of rows (lang, doc_id, leaf)."""
    langs = sorted({r[0] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    leaves = {lang: [r[2] for r in sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))] for lang in langs}
    trees = {lang: tree(nodes) for lang, nodes in leaves.items()}
    root, above = tree([trees[lang][0] for lang in langs])
    return [(leaf, trees[lang][0], root, "".join(a + b for a, b in path + up))
            for lang, up in zip(langs, above, strict=True) for leaf, path in zip(leaves[lang], trees[lang][1], strict=True)]


def test_manifest_equals_plain_trees(spark):
    # One tree takes several blocks, and its last block holds a single row.
    rows = [("en", k, digest(f"en{k}")) for k in range(2049)] + [("fr", k, digest(f"fr{k}")) for k in range(5)]
    rows += [(None, 3, digest("a")), ("", 4, digest("b")), ("é", None, digest("c")), ("é", 1, digest("d")), ("é", 1, digest("d")), ("é", 1, digest("c"))]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame([(*r, "mine", "mine") for r in rows], "lang string, doc_id long, leaf string, node string, root string")
    found = merkle_manifest(leaves).withColumn("folded", folded(F.col("leaf"), F.col("witness"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, "".join(s[1:] for s in r.witness)) for r in found) == sorted(expected_manifest(rows))
    assert all(r.folded == r.root and r.node == "mine" for r in found)
    assert merkle_manifest(leaves.limit(0)).count() == 0
    alone = merkle_manifest(leaves.limit(1)).first()
    assert alone.root == alone.subroot == alone.leaf and alone.witness == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tampered_documents_are_found(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()

    def leaf(r, more: int = 0) -> str:
        fields = (r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text)
        return digest("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    expected = {(a, b, c, digest(d)) for a, b, c, d in expected_manifest([(r.lang, r.doc_id, leaf(r)) for r in docs])}
    found = queries.document_manifest(spark, folder).collect()
    assert {(r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == expected and len(found) == len(docs)
    tampered = {r.doc_id for r in docs if zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None}
    assert {r.doc_id for r in found if not r.verified} == tampered
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_digest_tells_nulls_from_texts(spark):
    rows = spark.createDataFrame([("a", None), ("a", "-"), ("a1:", ""), ("", "a"), (None, "é")], "a string, b string")
    found = [r[0] for r in rows.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest(x) for x in ("1:a-", "1:a1:-", "3:a1:0:", "0:1:a", "-2:é")]


def test_similar_vectors_equal_all_pairs(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(12, 24))
    # Around each centre the cosines lie on both sides of the threshold.
    near = [c + rnd.normal(size=24) * size for c, size in zip(centres, np.linspace(0.1, 0.4, 12), strict=True) for _ in range(25)]
    vectors = [*map(list, near), *map(list, rnd.normal(size=(200, 24))), *[list(near[0])] * 30, [5 * x for x in near[0]], [1.0], [1.0, 0.0, 0.0], [1e300, 1e300], [-1e-300]]
    odd = [None, [], [0.0] * 24, [None, 1.0], [float("nan"), 1.0], [float("inf")]]
    rows = [(1000 - k, [float(x) for x in v], "mine") for k, v in enumerate(vectors)] + [(2000 + k, v, "mine") for k, v in enumerate(odd)] + [(None, [1.0], "mine")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")
    units = np.zeros((len(vectors), 24))
    for unit, vector in zip(units, vectors, strict=True):
        unit[: len(vector)] = np.asarray(vector, float) / np.abs(vector).max()
    units /= np.sqrt((units**2).sum(axis=1))[:, None]
    links = units @ units.T >= 0.9
    np.fill_diagonal(links, False)
    lowest = 1000 - np.arange(len(vectors))
    for _ in vectors:
        lowest = np.minimum(lowest, np.where(links, lowest, 9999).min(axis=1))
    expected = {1000 - k: (int(links[k].sum()), int(lowest[k]), bool(lowest[k] == 1000 - k)) for k in range(len(vectors))}
    expected |= {2000 + k: (0, 2000 + k, True) for k in range(len(odd))} | {None: (0, None, True)}
    found = near_duplicates(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected
    assert len(found) == len(rows) and all(r.node == "mine" for r in found)
    assert near_duplicates(table.limit(0)).count() == 0
