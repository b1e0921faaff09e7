"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendscope.session import cut_lineage, shared_folder, work_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later steps start from the files, so a lost executor costs only its own
    running tasks, and a row keeps the values it had when it was written.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a small intermediate result."""
    shared_folder(df.sparkSession)
    return cut_lineage(df)
