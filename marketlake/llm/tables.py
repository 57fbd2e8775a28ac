"""Intermediate tables and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and read it back.

    This cuts lineage, survives lost executors and gives the planner real sizes.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name
