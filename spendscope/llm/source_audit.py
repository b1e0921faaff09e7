"""How much the sources of a language differ in the words they use.

Every source gives each common term of its language a share of its words, smoothed so
that no share is 0. Shares are whole numbers of billionths, so all results are exact.
The terms that mark a source out are found without comparing all of them: a term that is
more frequent in the source and rarer in the language than another marks it out more. Each
task keeps the terms that fewer than ``top`` others dominate in this way (a skyband), and
only these are merged and ranked.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.storage import stored

# Letters of a term: A to Z, lower-cased, and everything outside ASCII. Other bytes separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PIECE_BYTES = 1 << 20
# Terms that a task counts before it passes them on.
HELD_TERMS = 250_000
SHARE_PARTS = 1_000_000_000
SMOOTHING = 2
# Sources and terms that one task compares at a time, and skybands that one task merges.
SOURCE_BLOCK = 256
TERM_BLOCK = 4096
MERGED_BANDS = 64


def _term_rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (total, docs) in counts.items():
        if total:
            yield pa.record_batch([
                pa.array([lang] * len(total)), pa.array([source] * len(total)), pa.array(list(total), pa.binary()).cast(pa.string()),
                pa.array(total.values(), pa.int64()), pa.array([docs[term] for term in total], pa.int64())], ["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, per language and source, added up within the task."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            total, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            text, before, at, seen = value.as_py().translate(TERM_BYTES), len(total), 0, set()
            while at < len(text):
                end = text.find(b" ", at + PIECE_BYTES)
                terms = text[at : end if end >= 0 else None].split()
                total.update(terms)
                seen.update(terms)
                at = end if end >= 0 else len(text)
            docs.update(seen)
            held += len(total) - before
            if held >= HELD_TERMS:
                yield from _term_rows(counts)
                counts, held = {}, 0
    yield from _term_rows(counts)


def common_terms(docs: DataFrame, least_docs: int = 10) -> DataFrame:
    """``(lang, term, n, sources)`` of each term in at least ``least_docs`` documents of its language.

    ``n`` counts its occurrences and ``sources`` says how many of them each source has.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    counted = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), text.alias("text")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, docs long")
    # Tasks have added up their counts already. One shuffle by language and term serves both sums.
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of ``n`` in ``total`` occurrences of ``terms`` different terms, in billionths, at least 1."""
    parts = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SHARE_PARTS).cast("decimal(10,0)")
    return 1 + F.call_function("div", parts, F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)"))


def skyband(terms: pd.DataFrame, k: int) -> pd.DataFrame:
    """The terms that fewer than ``k`` others dominate.

    A term dominates those that are no more frequent in the source (``here``), no rarer in
    the language (``n``) and later in order. Whatever dominates a term comes before it here,
    and enough of that is always kept, so each term is compared with kept ones only.
    """
    terms = terms.sort_values(["here", "n", "term"], ascending=[False, True, True])
    n, name = terms["n"].to_numpy(), pd.factorize(terms["term"], sort=True)[0]
    kept = np.zeros(0, int)
    for at in range(0, len(terms), 256):
        new = np.arange(at, min(at + 256, len(terms)))
        near = np.concatenate([kept, new])
        above = (n[near] <= n[new, None]) & (name[near] < name[new, None]) & (near < new[:, None])
        kept = np.concatenate([kept, new[above.sum(axis=1) < k]])
    return terms.iloc[kept]


def marking_terms(kept: DataFrame, groups: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` terms of each source that set it apart most from its whole language, by being more frequent."""
    names = ["lang", "source", "term", "here", "n"]
    schema = "lang string, source string, term string, here long, n long"

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(columns=names)
        for batch in batches:
            both = pd.concat([held, batch]) if len(held) else batch
            bands = [skyband(rows, top) for _, rows in both.groupby(["lang", "source"])]
            held = pd.concat(bands) if bands else held
        yield held

    rows = kept.select("lang", "term", "n", F.explode("sources").alias("s")).select("lang", "s.source", "term", F.col("s.n").alias("here"), "n")
    bands = rows.mapInPandas(of_partition, schema).withColumn("part", F.floor(F.spark_partition_id() / MERGED_BANDS))
    merged = bands.groupBy("lang", "source", "part").applyInPandas(lambda rows: skyband(rows, top)[names], schema)
    found = merged.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"),
        share(F.col("here"), F.col("total"), F.col("terms")).alias("p"), share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("p") + F.col("q"))
    return _ranked(found.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))).where(F.col("rank") <= top)


def _compare_sources(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Differences between the sources of two blocks, summed over some of the terms.

    Rows without a term give the share of each source's missing terms.
    """
    lang, low, high, _ = key
    base = rows[rows["term"].isna()].drop_duplicates("source").sort_values(["block", "source"])
    given = rows[rows["term"].notna()]
    at = pd.Index(base["source"])
    term, names = pd.factorize(given["term"])
    shares = np.tile(base["p"].to_numpy(np.int64), (len(names), 1))
    shares[term, at.get_indexer(given["source"])] = given["p"]
    first = int((base["block"] == low).sum())
    found = []
    for k in range(first):
        others = np.arange(k + 1 if low == high else first, len(base))
        gap, both = shares[:, others] - shares[:, [k]], shares[:, others] + shares[:, [k]]
        value = (gap * gap // both).sum(axis=0)
        found += [pd.DataFrame({"source": a, "item": b, "value": value}) for a, b in ((at[k], at[others]), (at[others], at[k]))]
    return pd.concat([pd.DataFrame({"source": [], "item": [], "value": []}), *found]).assign(lang=lang)[["lang", "source", "item", "value"]]


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Difference between each two sources of a language, summed over all its common terms."""
    last = F.floor((F.col("sources") - 1) / SOURCE_BLOCK)
    parts = F.greatest(F.ceil(F.col("terms") / TERM_BLOCK), F.lit(1))
    placed = groups.withColumns({"block": F.floor((F.col("place") - 1) / SOURCE_BLOCK), "last": last, "parts": parts})
    given = kept.select("lang", "term", F.explode("sources").alias("s")).select("lang", "term", "s.source", "s.n").join(placed, ["lang", "source"]).select(
        "lang", "source", "term", "block", "last", F.pmod(F.xxhash64("term"), "parts").alias("part"), share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    missing = placed.select("lang", "source", F.lit(None).cast("string").alias("term"), "block", "last",
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), share(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    sums = (given.unionByName(missing).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last")))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .groupBy("lang", "low", "high", "part").applyInPandas(_compare_sources, "lang string, source string, item string, value long"))
    return _ranked(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order))


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language with each other (``pair``) and with the language (``term``).

    Takes ``text``, ``lang`` and ``source``; other columns play no part. Returns ``lang,
    source, part, item, value, rank``. ``pair`` has every other source of the language, the
    most different first, and ``term`` the ``top`` terms that set the source apart. Terms are
    runs of letters; those in fewer than ``least_docs`` documents of the language don't count.

    A null text, language or source counts as an empty one. Repeated rows count each time.
    Sources without common terms are compared too, and all differences are 0 in a language
    without any. Equal values are ordered by item. An empty table gives an empty result.
    """
    kept = stored(common_terms(docs, least_docs), "common-terms")
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    of_source = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    found = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    groups = stored(found.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").na.fill(0).select(
        "*", F.row_number().over(Window.partitionBy("lang").orderBy("source")).alias("place"),
        F.count("*").over(Window.partitionBy("lang")).alias("sources")), "audited-sources")
    return source_distances(kept, groups).unionByName(marking_terms(kept, groups, top))
