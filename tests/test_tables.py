"""Table folders: merged schemas, partition values with '/', compaction and clustering."""

import os


from pyspark.sql import functions as F

from marketlake.operators import upkeep
from marketlake.session import new_work_dir
from marketlake.sources.tables import read_table, write_table


def parquet_files(folder):
    return [os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_write_append_overwrite_and_new_columns(spark):
    path = new_work_dir(spark, "test_write")
    old = spark.createDataFrame([("BTC/USD", 1.0), ("ETH/USD", 2.0)], "exchange string, price double")
    write_table(old, path, "overwrite", ["exchange"])
    write_table(old, path, "overwrite", ["exchange"])
    newer = old.withColumn("extra", F.lit("x"))
    write_table(newer, path, "append", ["exchange"])
    back = read_table(spark, path)
    assert back.count() == 4
    assert sorted(r["exchange"] for r in back.collect()) == ["BTC/USD", "BTC/USD", "ETH/USD", "ETH/USD"]
    assert back.where(F.col("extra").isNull()).count() == 2


def test_compact_keeps_rows_in_fewer_files(spark):
    src = new_work_dir(spark, "test_small_files")
    rows = spark.range(0, 500).selectExpr("id", "CAST(id % 7 AS STRING) AS part")
    rows.repartition(50).write.parquet(src)
    dst = new_work_dir(spark, "test_compacted")
    upkeep.compact(read_table(spark, src), dst)
    assert len(parquet_files(dst)) < len(parquet_files(src))
    assert sorted(map(tuple, read_table(spark, dst).collect())) == sorted(map(tuple, rows.collect()))
    dst2 = new_work_dir(spark, "test_compacted_parts")
    upkeep.compact(read_table(spark, src), dst2, ["part"])
    assert sorted(os.listdir(dst2))[0].startswith("_") or any(n.startswith("part=") for n in os.listdir(dst2))
    assert read_table(spark, dst2).count() == 500


def test_zorder_files_cover_narrow_ranges(spark):

    rows = [(f"S{i % 16:02d}", 1704067200000 + (i * 7919) % 100000, float(i)) for i in range(4000)]
    rows.append((None, None, -1.0))
    df = spark.createDataFrame(rows, "symbol string, timestamp long, price double")
    path = new_work_dir(spark, "test_zorder")
    upkeep.zorder_cluster(df, path, ["symbol", "timestamp"], files=16)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    spans = back.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.countDistinct("symbol").alias("symbols"), (F.max("timestamp") - F.min("timestamp")).alias("span"))
    narrow = spans.where((F.col("symbols") <= 8) | (F.col("span") <= 50000)).count()
    assert narrow == spans.count()
