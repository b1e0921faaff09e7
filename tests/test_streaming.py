"""Streaming ingest: several batches, late and repeated publications, a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.plans import slices
from spendscope.sources.tables import read_table
from spendscope.streaming.lines import ingest_lines, latest_lines


def test_stream_equals_batch_whatever_the_batches(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = read_table(spark, folder, "contratacao_item")
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    # Newest publications land first and a copy of some rows lands again later,
    # so late versions must not replace newer ones and copies must not double.
    ordered = lines.withColumn("_part", F.dense_rank().over(
        Window.orderBy(F.col("data_inclusao_pncp").desc())) % 3)
    for part in (0, 1, 2):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(landing, f"p{part}"))
    files = []
    for part in (0, 1, 2):
        d = os.path.join(landing, f"p{part}")
        files += [os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet")]
    flat = os.path.join(work, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"{i:03d}.parquet"))
    catalog = slices.catalog_slice(read_table(spark, folder, "catalogo_material"))
    state = os.path.join(work, "state")
    ingest_lines(spark, folder, catalog, state, max_files=1, path=flat)
    # Restart with one more file holding repeated rows: nothing doubles.
    os.link(files[0], os.path.join(flat, "999.parquet"))
    ingest_lines(spark, folder, catalog, state, max_files=1, path=flat)
    streamed = latest_lines(spark, state)
    batch = jobs.clean_items(spark, folder).select(*streamed.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
