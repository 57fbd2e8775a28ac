"""Jobs that change written tables: merges on a condition, the daily archive, corrected bars."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.operators import archive, corrections
from marketlake.operators.merge import merge_into
from marketlake.operators.upkeep import ConflictingSourceRows
from marketlake.session import new_work_dir
from marketlake.sources import schemas
from marketlake.streaming.late_data import with_watermark

RANGES = "market string, first int, last int, low double, rows int"
RULE = {"condition": "target.market = source.market and source.at between target.first and target.last",
        "updates": {"low": "least(target.low, source.price)", "rows": "target.rows + 1"},
        "inserts": {"market": "source.market", "first": "source.at", "last": "source.at", "low": "source.price", "rows": "1"}}


def _merge(spark, source):
    target = spark.createDataFrame([("a", 1, 5, 2.0, 3), ("a", 6, 9, None, 1), ("b", 1, 9, 7.0, 4)], RANGES)
    rows = spark.createDataFrame(source, "market string, at int, price double")
    return {tuple(r) for r in merge_into(target, rows, new_work_dir(spark, "test_merge"), **RULE).collect()}


def test_merge_updates_keeps_and_inserts(spark):
    assert _merge(spark, [("a", 3, 1.5), ("a", 7, 4.0), ("a", 12, 9.0), (None, 1, 1.0)]) == {
        ("a", 1, 5, 1.5, 4, "updated"), ("a", 6, 9, 4.0, 2, "updated"), ("b", 1, 9, 7.0, 4, "kept"),
        ("a", 12, 12, 9.0, 1, "inserted"), (None, 1, 1, 1.0, 1, "inserted")}


def test_merge_refuses_two_source_rows_for_one_target_row(spark):
    with pytest.raises(ConflictingSourceRows):
        _merge(spark, [("a", 3, 1.5), ("a", 4, 1.0)])


def test_merge_refuses_unknown_columns(spark):
    target = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(ValueError, match="price"):
        merge_into(target, target, "unused", "target.id = source.id", {"price": "1"}, {})


def _bronze(spark, rows):
    """Bronze trades from (time, arrival, price, volume, trade_id)."""
    full = []
    for when, arrival, price, volume, trade_id in rows:
        row = {f.name: None for f in schemas.BRONZE_TRADES.fields}
        row |= {"type": "trade", "symbol": "BTCUSDT", "exchange": "binance", "side": "buy", "price": price,
                "volume": volume, "trade_id": trade_id, "kafka_timestamp": arrival, "raw_message": str(trade_id),
                "timestamp": None if when is None else round((when - datetime(1970, 1, 1)).total_seconds() * 1000)}
        full.append(row)
    return spark.createDataFrame(full, schemas.BRONZE_TRADES)


def _aliases(spark):
    return spark.createDataFrame([("binance", "BTCUSDT", "BTC/USD")], "exchange string, symbol string, standard_symbol string")


def _files(path):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_archive_reloads_single_days(spark):
    first, second = datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2)
    trades = _bronze(spark, [(first, first, 1.0, 1.0, 1), (first, second, 1.0, 1.0, 1), (second, second, 2.0, -1.0, 2),
                             (None, first, 3.0, 1.0, 3), (second, second, None, 1.0, 4)])
    path = new_work_dir(spark, "test_archive")
    archive.write_archive(trades, _aliases(spark), path)

    def content():
        return sorted(((r["day"], r["price"], r["volume"], r["trade_id"]) for r in archive.read_archive(spark, path).collect()),
                      key=str)

    expected = sorted([(date(2024, 1, 1), 1.0, 1.0, 1), (date(2024, 1, 2), 2.0, 0.0, 2), (None, 3.0, 1.0, 3)], key=str)
    assert content() == expected
    for day in (date(2024, 1, 1), date(2024, 1, 2), None, date(2024, 1, 3)):
        before = _files(path)
        archive.reload_day(trades, _aliases(spark), path, day)
        assert content() == expected
        folder = archive._day_folder(day)
        assert {f: t for f, t in before.items() if folder not in f} == {f: t for f, t in _files(path).items() if folder not in f}
    archive.reload_day(trades.where("trade_id != 2"), _aliases(spark), path, date(2024, 1, 2))
    assert content() == [r for r in expected if r[3] != 2]


def test_late_trades_are_merged_into_written_bars_once(spark):
    day = datetime(2024, 1, 1, 12)
    other = day + timedelta(days=1)
    rows = [(day, day, 10.0, 1.0, 1), (day + timedelta(minutes=5), day + timedelta(minutes=5), 10.0, 1.0, 2),
            (day + timedelta(seconds=10), day + timedelta(minutes=6), 20.0, 3.0, 3),  # late for both of its windows
            (day + timedelta(minutes=2), day + timedelta(minutes=6), 30.0, 1.0, 4),  # late, in windows without a bar
            (other, other, 10.0, 1.0, 5)]
    trades = with_watermark(_bronze(spark, rows).withColumns(
        {"standard_symbol": F.lit("BTC/USD"), "event_time": F.timestamp_millis("timestamp")}))
    path = new_work_dir(spark, "test_corrections")
    corrections.write_bars_in_time(trades, path)
    before = _files(path)
    found = {(r["window_start"], r["late_trades"], r["old_vwap"], r["old_volume"], r["vwap"], r["total_volume"],
              r["num_trades"], r["origin"]) for r in corrections.correct_bars(trades, path).collect()}
    half = timedelta(seconds=30)
    late = day + timedelta(minutes=2)
    assert found == {(day, 1, 10.0, 1.0, 17.5, 4.0, 2, "updated"), (day - half, 1, 10.0, 1.0, 17.5, 4.0, 2, "updated"),
                     (late, 1, None, None, 30.0, 1.0, 1, "inserted"), (late - half, 1, None, None, 30.0, 1.0, 1, "inserted")}
    bars = {r["window_start"]: r["num_trades"] for r in spark.read.parquet(path).collect()}
    assert len(bars) == 8 and bars[day] == 2 and bars[other] == 1
    assert {f for f in before if "2024-01-02" in f} <= set(_files(path))
    after = _files(path)
    assert corrections.correct_bars(trades, path).count() == 0
    assert _files(path) == after
