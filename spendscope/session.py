"""Spark session defaults, the shared work folder and lineage cutting helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of up to this many rows are sent whole to every worker when larger ones are joined with them.
LOOKUP_ROWS = 2_000_000

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "spendscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The time zone is pinned to UTC because award dates are taken as the UTC
    calendar day of the award timestamp.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can read and write: the session's checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``).  A local-mode
    session with none set gets a fresh temporary folder, which is shared by
    construction since driver and executors are one process.
    """
    folder = checkpoint_dir(spark)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="spendscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_dir(spark).rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of ``purpose`` under the shared folder."""
    return f"{shared_folder(spark)}/spendscope/{purpose}-{uuid.uuid4().hex[:12]}"


def as_lookup(table: DataFrame, rows: int) -> DataFrame:
    """A table of ``rows`` rows to join larger ones with, which are not shuffled for it if it has up to ``LOOKUP_ROWS``."""
    return F.broadcast(table) if rows <= LOOKUP_ROWS else table


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the folder that the whole cluster shares."""
    folder = shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
