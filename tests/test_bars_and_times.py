"""Hand-computed candlestick bars, exact event times and compaction of small files."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from marketlake.functions.times import decimal_seconds_to_millis, iso_to_millis
from marketlake.operators.bars import ohlc_bars
from marketlake.plans.upkeep import compact_folder


def test_open_and_close_follow_event_time_then_trade_id(spark):
    def at(second):
        return datetime(2024, 3, 4, 10, 0, second, tzinfo=timezone.utc)

    rows = [("BTC/USD", "binance", at(5), 7, at(9), 101.0, 1.0), ("BTC/USD", "binance", at(5), None, at(9), 99.0, 0.0),
            ("BTC/USD", "binance", at(59), 1, at(59), 100.0, 2.0), ("BTC/USD", "binance", None, 9, at(1), 500.0, 2.0),
            (None, "kraken", at(0), None, at(0), 5.0, 1.0)]
    trades = spark.createDataFrame(rows, "standard_symbol string, exchange string, event_time timestamp, trade_id long, "
                                         "kafka_timestamp timestamp, price double, volume double")
    bars = {r.standard_symbol: r for r in ohlc_bars(trades).collect()}
    assert tuple(bars["BTC/USD"])[4:] == (99.0, 101.0, 99.0, 100.0, 3.0, 3)
    assert tuple(bars[None])[4:] == (5.0, 5.0, 5.0, 5.0, 1.0, 1)


def test_event_times_are_exact_and_complete(spark):
    texts = ["2024-03-04T12:30:00.5Z", "2024-03-04T12:30:00.5", "2024-03-04 13:30:00.5+01:00", "12:30", "true", None]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        frame = spark.createDataFrame([(t,) for t in texts], "t string")
        assert [r[0] for r in frame.select(iso_to_millis(F.col("t"))).collect()] == [1709555400500] * 3 + [None] * 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    seconds = spark.createDataFrame([("1704067207.93999999999",), ("x",)], "t string")
    assert [r[0] for r in seconds.select(decimal_seconds_to_millis(F.col("t"))).collect()] == [1704067207939, None]


def test_compaction_writes_fewer_files_with_the_same_rows(spark, tmp_path):
    source = str(tmp_path / "many")
    spark.range(200).repartition(20).write.parquet(source)
    out = compact_folder(spark, source)
    assert len(out.inputFiles()) < 20
    assert sorted(r.id for r in out.collect()) == list(range(200))
