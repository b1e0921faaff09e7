"""Secret scanning with a ledger of what has been scanned.

Every version of every file is addressed by the hash of its content. The ledger
holds, for each content, which rule versions have seen it and what they found.
A scan reads only content that some rule version has not seen yet, adds what it
finds, and joins the findings back to every path and version with that content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.columns import others, unused


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, of which ``group`` must have ``least`` characters for a match to count."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key from its first line to its last, whatever stands between. If the last line is missing, the key goes on over
# header fields and base64 lines, also where line ends are written as \\n or lines are quoted. Possessive, so keys may have any length.
_LABEL = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"""(?:[\s"'>|#*,]|\\[nrt])"""
_PRIVATE_KEY = (rf"-----BEGIN {_LABEL}(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_LABEL}"
                rf"|(?:{_GAP}++[A-Z][A-Za-z-]*+: [^\n\\]*+)*+(?:{_GAP}++(?:[A-Za-z0-9+/]{{16,}}+=*+|[A-Za-z0-9+/]++=*+(?=[ \t\r\x22',]*+(?:[\n\\]|$))))*+)")

# In the order in which spans that start together are listed.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 2, _PRIVATE_KEY),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
SPANS = "array<struct<start:int,rank:int,kind:string,past:int>>"
# Matches that are put together at a time: each step copies what its chunk has so far, but nothing before it.
CHUNK = 256


def _in_chunks(items: Column, kind: str, fold: Callable[[Column, Column], Column], finish: Callable[[Column], Column]) -> Column:
    """Walk through a text by ``items`` that follow each other in it.

    ``fold`` takes the position reached so far and the next items, and returns the new position
    (``at``) and what it made of them (``out``, of type ``kind``). ``finish`` takes the last position and all of that (``outs``).
    """
    def over(bound: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(bound), F.lit(1)), F.lit(CHUNK)), lambda k: F.slice(bound, k, CHUNK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("outs"))
        return F.aggregate(chunks, start, lambda state, chunk: _bound(fold(state["at"], chunk), lambda x: F.struct(
            x["at"].alias("at"), F.concat(state["outs"], F.array(x["out"])).alias("outs"))), finish)
    return _bound(items, over)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches: the pieces between matches and the matches themselves add up to the positions."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, rule.group), F.length).alias("checked"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        past = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), past.alias("past"))
        return F.struct(past.alias("at"), F.when(x["checked"] >= rule.least, F.concat(state["out"], F.array(span)))
                        .otherwise(state["out"]).alias("out"))

    def fold(at: Column, chunk: Column) -> Column:
        return F.aggregate(chunk, F.struct(at.alias("at"), F.array().cast(SPANS).alias("out")), step)

    return F.when(text.rlike(rule.pattern), _in_chunks(found, SPANS, fold, lambda s: F.flatten(s["outs"]))).otherwise(F.array().cast(SPANS))


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                  result_col: str = "secrets") -> DataFrame:
    """Add ``secrets`` (or ``result_col``) to every row of ``versions``: the spans found in its text.

    ``ledger`` is a folder that the whole cluster shares; it is created by the
    first scan and extended by later ones. Rows may be any mix of paths and
    versions; rows with equal text are scanned once. A span has ``start`` and
    ``past`` (code points, end exclusive), the rule's ``kind`` and ``rank``; spans
    are sorted by start, then rule. Null and empty texts have no spans. A column
    that is called like the result is replaced, all others are passed on.

    Adding a rule or raising its version scans all content for that rule alone.
    Each scan appends to the ledger in one write, so one that fails can be run again.
    """
    spark = versions.sparkSession
    names = F.array(*(F.lit(r.name) for r in rules))
    content = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("content")).where("content <> ''").dropDuplicates(["blob"])
    if _exists(spark, ledger):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("rules", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
    else:
        blobs = blobs.withColumn("rules", names)
    spans = [F.when(F.array_contains("rules", r.name), _spans(F.col("content"), r, k)).otherwise(F.array().cast(SPANS)) for k, r in enumerate(rules)]
    blobs.where(F.size("rules") > 0).select("blob", "rules", F.concat(*spans).alias("found")).write.mode("append").parquet(ledger)

    current = reduce(lambda a, b: a | b, ((F.col("f.kind") == r.kind) & F.array_contains("rules", r.name) for r in rules))
    findings = (spark.read.parquet(ledger).where(F.size("found") > 0).select("blob", "rules", F.explode("found").alias("f")).where(current)
                .groupBy("blob").agg(F.array_sort(F.collect_set("f")).alias("secrets")))
    blob, secrets = unused(versions, "blob"), unused(versions, "secrets")
    joined = versions.withColumn(blob, F.sha2(content, 256)).join(findings.select(F.col("blob").alias(blob), F.col("secrets").alias(secrets)), blob, "left")
    return joined.select(*others(versions, result_col), F.coalesce(secrets, F.array().cast(SPANS)).alias(result_col))


def of_kind(secrets: Column, *kinds: str) -> Column:
    """The spans that rules of these kinds found."""
    return F.filter(secrets, lambda s: s["kind"].isin(*kinds))


def listed(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["past"])), ",")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every span (or run of overlapping spans) replaced by ``mask``."""

    def fold(at: Column, chunk: Column) -> Column:
        past = F.greatest(at, F.array_max(F.transform(chunk, lambda s: s["past"])))

        def over(part: Column) -> Column:
            # Positions in a text are found by counting from its start, so each chunk has its part of it.
            def step(state: Column, s: Column) -> Column:
                kept = F.concat(state["out"], F.substring(part, state["at"] - at + 1, s["start"] - state["at"]), F.lit(mask))
                return F.struct(F.greatest(state["at"], s["past"]).alias("at"), F.when(s["start"] < state["at"], state["out"]).otherwise(kept).alias("out"))
            return F.aggregate(chunk, F.struct(at.alias("at"), F.lit("").alias("out")), step)
        return _bound(F.substring(text, at + 1, past - at), over)

    def finish(s: Column) -> Column:
        return F.concat(F.array_join(s["outs"], ""), F.substring(text, s["at"] + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, _in_chunks(secrets, "string", fold, finish)).otherwise(text)
