"""Column names that keep clear of those in the caller's table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` is called that."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def others(table: DataFrame, *names: str) -> list[str]:
    """The columns of ``table`` that an added column of one of these names does not replace."""
    return [c for c in table.columns if c.lower() not in names]
