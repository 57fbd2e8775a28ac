"""Batch scans, batch writes and stream readers over table folders.

A table is a Parquet folder (or a single Parquet file).  ``fmt`` lets callers
pass another installed format such as ``delta`` straight to Spark.

Spark files an empty partition value under the same folder as NULL.  Partitioned
tables therefore store ``''`` as ``'~'`` (and a value of tildes alone with one
more), and readers that are told the partition columns turn it back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BLANK = "~"


def _text_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    return [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]


def _only_marks(name: str):
    return F.translate(F.col(name), _BLANK, "") == ""


def with_stored_keys(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """Text partition columns as they are stored, so that ``''`` stays apart from NULL."""
    return df.withColumns({c: F.when(_only_marks(c), F.concat(F.lit(_BLANK), F.col(c))).otherwise(F.col(c))
                           for c in _text_columns(df, partition_by)})


def with_read_keys(df: DataFrame, partition_by: Iterable[str]) -> DataFrame:
    """The opposite of ``with_stored_keys``."""
    return df.withColumns({c: F.when(_only_marks(c), F.substring(F.col(c), 2, 1 << 30)).otherwise(F.col(c))
                           for c in _text_columns(df, partition_by)})


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", merge_schema: bool = True,
               partition_by: Iterable[str] = ()) -> DataFrame:
    """Batch scan of a whole table, merging the schemas of all its files.

    A column missing from older files reads as NULL for their rows.  Name the columns by which
    ``write_table`` partitioned the table, so that blank values come back as they were.
    """
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", str(merge_schema).lower())
    return with_read_keys(reader.load(path), partition_by)


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  partition_by: Iterable[str] = ()) -> DataFrame:
    """Batch scan with a declared schema; a table without files, or not yet written, is empty."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return with_read_keys(rows, partition_by).select(*schema.names)


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                fmt: str = "parquet", max_records_per_file: int | None = None) -> None:
    """Batch append or overwrite of a table folder, optionally partitioned.

    New columns are accepted: readers merge schemas (``read_table``).
    Partition values with ``/`` and blank ones read back intact (``read_table`` with ``partition_by``).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be 'append' or 'overwrite', not {mode!r}")
    writer = with_stored_keys(df, partition_by or []).write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.save(path)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, partition_by: Iterable[str] = ()) -> DataFrame:
    """Tail a table folder as a stream with a fixed schema.

    ``max_files_per_trigger`` limits the intake of a micro-batch.  Use it for stateless streams only: files
    are not in event-time order, so a watermark would drop rows of a backlog read in parts.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return with_read_keys(reader.load(path), partition_by)


def file_pattern(path: str) -> str:
    """A pattern matching ``path`` alone.

    Spark's file source takes a plain path for a folder, but a pattern may match a single file as well.
    """
    return f"{path[:-1]}[{path[-1]}]"
