"""Training-data jobs over one folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.contamination import contaminated, find_benchmark_passages, index_benchmark, repeated_items
from spendscope.llm.language import language_of, learn
from spendscope.llm.licenses import scan_licenses
from spendscope.llm.manifest import folded, merkle_manifest, row_digest, siblings
from spendscope.llm.mixing import mix_sources
from spendscope.llm.passage_dedup import remove_repeated_passages
from spendscope.llm.secret_ledger import listed, of_kind, scan_versions
from spendscope.llm.shingle_join import join_similar
from spendscope.llm.source_audit import source_divergence
from spendscope.llm.storage import stored
from spendscope.llm.vector_dedup import near_duplicates
from spendscope.llm.vector_search import largest_products
from spendscope.llm.warc import captures, write_captures
from spendscope.session import work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingle sets have a Jaccard similarity of 0.85 or more."""
    return join_similar(_table(spark, folder, "documents"), words=4, percent=85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in 13-word passages of benchmark items, and of which items."""
    bench = index_benchmark(_table(spark, folder, "benchmark"))
    docs = find_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"), bench)
    found = stored(docs.select("doc_id", "found.*", contaminated(F.col("found")).alias("contaminated")), "benchmark-passages")
    some = F.size("item_groups") > 0
    listed = found.where(some).join(repeated_items(found, bench), "item_groups").unionByName(
        found.where(~some).withColumn("items", F.array().cast("array<string>")))
    return listed.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "matches")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; ``held_out`` marks the others."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), learn(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector, searched exactly."""
    return largest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Passwords, access keys and other secrets in every document.

    Texts that ``ledger`` knows from earlier calls are not scanned again; by default it is a new one.
    """
    base = ("assign", "access", "hex")
    found = scan_versions(_table(spark, folder, "documents").select("doc_id", "text"), ledger or work_folder(spark, "secret-ledger"))
    return found.select(
        "doc_id",
        *(F.size(of_kind(F.col("secrets"), kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kind(F.col("secrets"), *base)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    return remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, and the licence sentences it has."""
    return scan_licenses(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses", "license_sentences")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Training order of a mixture that reads no source more than 1.25 times as often as it is long."""
    drawn = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"), repeats=1.25)
    return drawn.drop("text")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read these back and tell what each page's capture holds."""
    archive = work_folder(spark, "web-archive")
    write_captures(_table(spark, folder, "pages"), archive)
    found = captures(spark, archive)
    return found.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), F.col("metadata.fields")["refers-to-page"].cast("long").alias("refers_to"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark each source out."""
    return source_divergence(_table(spark, folder, "documents").select("text", "lang", "source"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of all documents, checked after every seventh document or so is tampered with."""
    def digest(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    touched = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = _table(spark, folder, "documents").select(
        "doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(touched, digest(F.col("n_chars") + 1)).alias("tampered"))
    found = merkle_manifest(leaves).withColumn("folded_root", folded(F.coalesce("tampered", "leaf"), F.col("witness")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that are linked by cosines of 0.9 or more."""
    return near_duplicates(_table(spark, folder, "embeddings").select("vec_id", "embedding"), least=0.9).drop("embedding")
