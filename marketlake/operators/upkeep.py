"""Table upkeep as DataFrame jobs: upsert, compaction, clustering and versioned reads.

A versioned table carries ``load_id`` (a greater id is a later version) and
``load_ts`` (load time) on every row.  Rewrites always go to a new folder;
nothing here deletes or overwrites the source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.config import HISTORY_LIMIT, RETENTION_HOURS, ROWS_PER_FILE
from marketlake.session import new_work_dir
from marketlake.sources.tables import with_stored_keys


#: Quantiles of a number column that clustering tells apart.
COORDINATES = 1024


class ConflictingSourceRows(ValueError):
    """Two different source rows claim the same key at the same time."""


def latest_per_key(source: DataFrame, keys: Sequence[str], order_col: str, payload: Sequence[str]) -> DataFrame:
    """The latest payload per key by ``order_col``; exact repeats count once.

    Raises ``ConflictingSourceRows`` when rows that differ in any column tie
    at a key's latest time.  Both steps are aggregates, so a hot key is pre-aggregated
    rather than sorted in one task.
    """
    keys, payload = list(keys), list(payload)
    distinct = source.distinct()
    per_time = distinct.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_n"),
                                                      F.first(F.struct(*payload)).alias("_p"))
    latest = (per_time.groupBy(*keys)
              .agg(F.max_by(F.struct("_n", "_p"), order_col).alias("_top"), F.max(order_col).alias(order_col)))
    if latest.where(F.col("_top._n") > 1).limit(1).count() > 0:
        raise ConflictingSourceRows(f"distinct source rows tie on {order_col} for one key")
    return latest.select(*keys, order_col, *[F.col(f"_top._p.{c}").alias(c) for c in payload])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], updates: dict[str, Column | str],
           inserts: dict[str, Column | str] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on equal ``keys``: update matches, keep the rest, insert new keys.

    ``updates`` maps target columns to expressions over source columns
    (``src.<col>``) and target columns (``tgt.<col>``); ``inserts`` maps the
    columns of inserted rows (default: same-named source columns, then ``updates``).
    An empty ``updates`` leaves matches unchanged; ``inserts={}`` inserts
    nothing.  Two source rows for one target key raise
    ``ConflictingSourceRows``.  Adds ``origin``: updated, kept or inserted.
    """
    keys = list(keys)
    dup = source.groupBy(*keys).count().where("count > 1")
    if dup.limit(1).count() > 0:
        raise ConflictingSourceRows("two source rows match one target key")
    tgt = target.select([F.col(c).alias(f"tgt.{c}") for c in target.columns] + [F.lit(True).alias("_in_tgt")])
    src = source.select([F.col(c).alias(f"src.{c}") for c in source.columns] + [F.lit(True).alias("_in_src")])
    cond = None
    for k in keys:
        term = F.col(f"`tgt.{k}`") == F.col(f"`src.{k}`")
        cond = term if cond is None else cond & term
    merged = tgt.join(src, cond, "full_outer")

    def expr(e: Column | str) -> Column:
        if isinstance(e, Column):
            return e
        side, _, col = e.partition(".")
        return F.col(f"`{side}.{col}`")

    same_named = {c: f"src.{c}" for c in target.columns if c in source.columns}
    insert_map = dict(inserts) if inserts is not None else {**same_named, **updates}
    matched = F.col("_in_tgt").isNotNull() & F.col("_in_src").isNotNull()
    only_src = F.col("_in_tgt").isNull()
    out = []
    for c in target.columns:
        kept = F.col(f"`tgt.{c}`")
        updated = expr(updates[c]) if c in updates else kept
        inserted = expr(insert_map[c]) if c in insert_map else F.lit(None)
        out.append(F.when(only_src, inserted).when(matched, updated).otherwise(kept).alias(c))
    origin = F.when(only_src, "inserted").when(matched, "updated").otherwise("kept")
    result = merged.select(*out, origin.alias("origin"))
    if inserts is not None and not inserts:
        result = result.where(F.col("origin") != "inserted")
    return result


def rows_per_file_count(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Number of output files for ``df`` at about ``rows_per_file`` rows each."""
    return max(1, math.ceil(df.count() / rows_per_file))


def compact(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
            rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite a table as few large files in a new folder; rows and partitioning unchanged.

    Partitioned tables are rebalanced on their partition columns (AQE splits
    a hot partition value across tasks) and each task writes at most
    ``rows_per_file`` rows per file.
    """
    cols = list(partition_by or [])
    if cols:
        shaped = with_stored_keys(df, cols).hint("rebalance", *cols)
    else:
        shaped = df.repartition(rows_per_file_count(df, rows_per_file))
    writer = shaped.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def _interleave16(a: Column, b: Column) -> Column:
    """Interleave the low 16 bits of two integers into one 32-bit Morton code."""
    code = F.lit(0).cast("bigint")
    for i in range(16):
        code = (code
                .bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1).cast("bigint"), 2 * i))
                .bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1).cast("bigint"), 2 * i + 1)))
    return code


def _by_quantile(value: Column, boundaries: Sequence[float]) -> Column:
    """How many of the sorted ``boundaries`` lie below a number (NULL to 0), by binary search, spread over 0..65535."""
    limits = F.array(*map(F.lit, boundaries)).cast("array<double>")
    bits = len(boundaries).bit_length()
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))])
    below = F.aggregate(steps, F.lit(0), lambda at, size: F.when(
        F.get(limits, at + size - 1) < value, at + size).otherwise(at))
    return F.shiftleft(below, 16 - bits).cast("bigint")


def _scaled(col: Column, lo: Column, hi: Column) -> Column:
    """A numeric column scaled linearly onto 0..65535 (NULL to 0)."""
    span = F.greatest(hi - lo, F.lit(1))
    return F.coalesce(((col - lo) * F.lit(65535) / span).cast("bigint"), F.lit(0))


def _text_ranks(values: DataFrame) -> DataFrame:
    """Every distinct value of a text column with its rank ``_r`` from 0, NULL left out.

    Values are sorted in ranges; a range starts behind the sizes of those before it, so no task sees them all.
    """
    spark, column = values.sparkSession, values.columns[0]
    path = new_work_dir(spark, "text_ranks")
    (values.where(F.col(column).isNotNull()).distinct().repartitionByRange(column)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    ranges = spark.read.parquet(path)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return ranges.withColumn("_place", place).join(starts, "_range").select(
        column, (F.col("_start") + F.col("_place")).alias("_r"))


def zorder_cluster(df: DataFrame, path: str, columns: Sequence[str], files: int | None = None,
                   rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite a table clustered on several columns at once (Z-order) into a new folder.

    Each column becomes a 16-bit coordinate: numbers by their quantile, so
    extreme values do not crowd the others together, and strings by their
    rank among the distinct values.  The
    coordinates' bits are interleaved into a Morton code, the rows are
    range-partitioned on it (Spark samples the bounds) and sorted within each
    file, so every file covers a narrow range of every clustering column.
    A hash of the whole row breaks ties, so many rows with one code (a hot
    symbol at one instant) spread over several tasks; being deterministic,
    it sends every row to the same partition again if a task is retried.
    """
    cols = list(columns)
    if not 1 <= len(cols) <= 2:
        raise ValueError("zorder_cluster supports one or two columns")
    coords = []
    shaped = df
    for i, c in enumerate(cols):
        dtype = dict(df.dtypes)[c]
        name = f"_z{i}"
        if dtype == "string":
            ranks = _text_ranks(df.select(F.col(c).alias(f"_k{i}")))
            n = ranks.agg(F.max("_r")).first()[0] or 0
            ranks = ranks.select(f"_k{i}", _scaled(F.col("_r"), F.lit(0), F.lit(n)).alias(name))
            shaped = shaped.join(ranks, F.col(c) == F.col(f"_k{i}"), "left").drop(f"_k{i}")
            shaped = shaped.withColumn(name, F.coalesce(F.col(name), F.lit(0)))
        else:
            num = F.col(c).cast("double") if dtype != "timestamp" else F.unix_micros(c).cast("double")
            shares = [k / COORDINATES for k in range(1, COORDINATES)]
            boundaries = df.agg(F.percentile_approx(num, shares, 10 * COORDINATES)).first()[0]
            shaped = shaped.withColumn(name, _by_quantile(num, boundaries or [0.0]))
        coords.append(F.col(name))
    b = coords[1] if len(coords) > 1 else F.lit(0)
    shaped = shaped.withColumns({"_zorder": _interleave16(coords[0], b), "_ztie": F.xxhash64(*df.columns)})
    n_files = files or rows_per_file_count(df, rows_per_file)
    out = (shaped.repartitionByRange(n_files, "_zorder", "_ztie").sortWithinPartitions("_zorder")
           .drop("_zorder", "_ztie", *[f"_z{i}" for i in range(len(cols))]))
    out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)


def table_as_of(table: DataFrame, keys: Sequence[str], as_of=None, version: int | None = None) -> DataFrame:
    """The table as it stood at a time or a version (a version wins if both are given).

    Keeps rows with ``load_ts <= as_of`` (or ``load_id <= version``); for each
    key returns every row of its greatest ``load_id`` there, so a key missing
    from later loads keeps its last row.
    """
    keys = list(keys)
    if version is not None:
        visible = table.where(F.col("load_id") <= F.lit(version))
    elif as_of is not None:
        visible = table.where(F.col("load_ts") <= F.lit(as_of).cast("timestamp"))
    else:
        visible = table
    last = visible.groupBy(*keys).agg(F.max("load_id").alias("load_id"))
    return visible.join(last, [*keys, "load_id"], "left_semi")


def load_history(table: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The latest ``limit`` loads, newest first: load time (latest of its rows) and row count."""
    return (table.groupBy("load_id").agg(F.max("load_ts").alias("load_ts"), F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("load_id")).limit(limit))


def superseded_at(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``superseded_at``: the earliest ``load_ts`` of a later load of the same key (NULL if current).

    Works on one row per (key, load) and joins back, so the analytic window
    only sees a key's load history, not its rows.
    """
    keys = list(keys)
    loads = table.groupBy(*keys, "load_id").agg(F.min("load_ts").alias("_first_ts"))
    later = Window.partitionBy(*keys).orderBy(F.desc("load_id")).rowsBetween(Window.unboundedPreceding, -1)
    marks = loads.withColumn("superseded_at", F.min("_first_ts").over(later)).drop("_first_ts")
    return table.join(marks, [*keys, "load_id"], "left")


def expire_versions(table: DataFrame, keys: Sequence[str], now, retention_hours: float = RETENTION_HOURS) -> DataFrame:
    """Drop rows superseded before ``now - retention``; current rows always stay."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(secs=F.lit(float(retention_hours) * 3600.0))
    marked = superseded_at(table, keys)
    kept = marked.where(F.col("superseded_at").isNull() | (F.col("superseded_at") >= cutoff))
    return kept.select(*table.columns)
