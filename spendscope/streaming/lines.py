"""Tender-line publications as a stream, kept as the latest version of every line.

The stream keeps, per line id, the greatest publication under the same
order the batch clean layer uses (publication time, awarded total, awarded
unit price, then every other column it needs; NULLs lowest).  That order is the
ordering of one struct, so the state is a plain streaming ``max`` per key:
one struct per line, merged map-side within a micro-batch, and a late
publication replaces the kept one exactly when it sorts after it, however
late it arrives.  No watermark drops anything.

Each micro-batch emits the lines whose kept version changed (update mode);
``foreachBatch`` adds them to a folder named after the batch id.  A batch replayed
after a stop adds the same rows again, and reading keeps one row per line, so
nothing counts twice.  The checkpoint records progress and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.latest import latest_by
from spendscope.plans.clean import LATEST_LINE_ORDER, VERSION_COLUMNS, typed_lines
from spendscope.plans.slices import STUDY_YEARS
from spendscope.sources.tables import table_path

LINE_TABLE = "contratacao_item"
CHANGES = "alteracoes"
CHECKPOINT = "_checkpoint"
STREAM_COLUMNS = ["id_compra_item", "unidade_medida", "motivo_exclusao", "valor_total"]


def _version_order(columns: list[str]) -> list[str]:
    rest = [c for c in columns if c != "id_compra_item" and c not in LATEST_LINE_ORDER]
    return LATEST_LINE_ORDER + rest


def line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream of the line rows under ``path`` (new files are picked up as they land).

    ``path`` is a folder of parquet files, or one parquet file, which is then
    streamed as the only matching file of its folder.
    """
    schema = spark.read.parquet(path).select(*VERSION_COLUMNS).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(hpath).isFile():
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path).select(*VERSION_COLUMNS)


def latest_versions(stream: DataFrame, catalog: DataFrame, years=STUDY_YEARS) -> DataFrame:
    """Per sliced line id, the greatest version seen so far, as one struct ``v``."""
    codes = catalog.select(F.col("codigo_item").alias("codigo_item_catalogo"))
    sliced = (stream.filter(F.col("ano").isin(*years))
                    .join(codes, "codigo_item_catalogo", "left_semi"))
    order = _version_order(stream.columns)
    return sliced.groupBy("id_compra_item").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("v"))


def ingest_lines(spark: SparkSession, folder: str, catalog: DataFrame, state: str,
                 max_files: int | None = None, path: str | None = None) -> None:
    """Process every line publication available now under the source, then stop.

    ``state`` holds the checkpoint and the per-batch changes; running again
    with the same ``state`` resumes after the last committed batch.
    """
    source = path or table_path(folder, LINE_TABLE)
    versions = latest_versions(line_stream(spark, source, max_files), catalog)
    changes = f"{state}/{CHANGES}"

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{changes}/_lote={batch_id}")

    query = (versions.writeStream.outputMode("update")
                     .foreachBatch(store)
                     .option("checkpointLocation", f"{state}/{CHECKPOINT}")
                     .trigger(availableNow=True)
                     .start())
    query.awaitTermination()


def latest_lines(spark: SparkSession, state: str) -> DataFrame:
    """Current latest version of every line, cleaned as the batch clean layer does."""
    changes = spark.read.parquet(f"{state}/{CHANGES}")
    current = latest_by(changes, ["id_compra_item"], [F.col("_lote").desc()])
    rows = current.select("id_compra_item", "v.*").drop("_lote")
    lines = rows.select(*VERSION_COLUMNS)
    return typed_lines(lines).select(*STREAM_COLUMNS)
