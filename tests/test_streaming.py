"""Streams: watermark behaviour step by step, restarts without duplicates, stream equals batch."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from marketlake.operators import arbitrage as arb
from marketlake.operators.books import book_liquidity, full_books
from marketlake.operators.cleaning import silver_books
from marketlake.plans import streams
from marketlake.plans.inputs import silver_trade_rows
from marketlake.session import new_work_dir
from marketlake.sources import schemas
from marketlake.sources.tables import read_stream, table_path
from marketlake.streaming import layers
from tests.helpers import same_rows


def _silver_rows(spark, times):
    rows = []
    for t in times:
        ms = int((t - datetime(1970, 1, 1)).total_seconds() * 1000)
        row = {f.name: None for f in schemas.SILVER_TRADES.fields}
        row.update(standard_symbol="BTC/USD", exchange="binance", price=100.0, volume=1.0, side="buy",
                   timestamp=ms, event_time=t)
        rows.append(row)
    return spark.createDataFrame(rows, schemas.SILVER_TRADES)


def _has_data(folder):
    return any(f.endswith(".parquet") for _, _, files in os.walk(folder) for f in files)


def test_watermark_steps_and_restart(spark):
    root = new_work_dir(spark, "test_watermark")
    silver_path = f"{root}/silver/normalized_prices"
    day = datetime(2024, 1, 1)
    steps = [
        ([day.replace(second=10), day.replace(minute=1, second=10)], {}),
        ([day.replace(second=50)], {}),
        ([day.replace(minute=2)], {0: 2}),
        ([day.replace(second=20)], {0: 2}),
        ([], {0: 2}),
        ([day.replace(hour=1)], {0: 2, 1: 1, 2: 1}),
    ]
    for i, (times, expected) in enumerate(steps):
        if times:
            _silver_rows(spark, times).write.mode("append").parquet(silver_path)
        silver = layers.silver_trades_stream(spark, root)
        layers.await_all([layers.start_gold_vwap(silver, root, layers.backfill(), "1 minute", None)])
        gold = f"{root}/gold/vwap"
        got = {}
        if _has_data(gold):
            got = {r["window_start"].minute + 60 * r["window_start"].hour: r["num_trades"]
                   for r in spark.read.parquet(gold).collect()}
            assert spark.read.parquet(gold).count() == len(got), f"duplicate windows after step {i + 1}"
        assert got == expected, f"step {i + 1}"


def test_bronze_restart_adds_nothing(spark, sf001):
    root = new_work_dir(spark, "test_bronze")
    log_path = table_path(sf001, "log_records")
    for _ in range(2):
        layers.await_all(layers.start_bronze(layers.log_stream(spark, log_path), root, layers.backfill()))
    log = spark.read.parquet(log_path)
    for table, topic in (("trades", "raw-trades"), ("orderbook", "raw-orderbook"), ("ticker", "raw-ticker")):
        assert spark.read.parquet(f"{root}/bronze/{table}").count() == log.where(F.col("topic") == topic).count()


def test_gold_arbitrage_equals_batch(spark, sf001):
    streamed = streams.gold_arbitrage(spark, sf001).drop("detection_timestamp")
    batch = arb.flat(arb.arbitrage(silver_trade_rows(spark, sf001), spark.read.parquet(
        table_path(sf001, "exchange_fees"))), arb.ARBITRAGE_COLUMNS)
    cols = [c for c in streamed.columns]
    assert same_rows(streamed.collect(), batch.select(*cols).collect())


def test_dedupe_stream_equals_batch(spark, odd):
    from marketlake.operators.dedupe import TRADE_IDENTITY, dedupe_trades
    streamed = streams.stream_dedupe_trades(spark, odd)
    batch = dedupe_trades(spark.read.parquet(table_path(odd, "trades"))).select(*TRADE_IDENTITY)
    assert same_rows(streamed.collect(), batch.collect())


def test_late_rows_are_counted_and_complete_mode_is_idempotent(spark):
    root = new_work_dir(spark, "test_metrics")
    silver_path = f"{root}/silver/normalized_prices"
    day = datetime(2024, 1, 1)
    _silver_rows(spark, [day.replace(minute=5)]).write.mode("append").parquet(silver_path)
    _silver_rows(spark, [day.replace(minute=1)]).write.mode("append").parquet(silver_path)
    counts = (layers.silver_trades_stream(spark, root).withWatermark("event_time", "30 seconds")
              .groupBy(F.window("event_time", "1 minute")).count())
    path = f"{root}/gold/counts"
    for _ in range(2):
        q = layers.start_metrics(counts, path, f"{root}/_checkpoints/counts", layers.backfill(), "complete")
        layers.await_all([q])
    latest = spark.read.parquet(path)
    last = latest.where(F.col("load_id") == latest.agg(F.max("load_id")).first()[0])
    assert last.count() >= 1
    late_path = f"{root}/late_input"

    def run_late():
        source = read_stream(spark, late_path, schemas.SILVER_TRADES)
        late = source.withWatermark("event_time", "30 seconds").groupBy(F.window("event_time", "1 minute")).count()
        q = layers.start_append(late, f"{root}/gold/late", f"{root}/_checkpoints/late", layers.backfill())
        layers.await_all([q])
        return q

    _silver_rows(spark, [day.replace(minute=9)]).write.parquet(late_path)
    assert layers.dropped_by_watermark(run_late()) == 0
    _silver_rows(spark, [day.replace(minute=0)]).write.mode("append").parquet(late_path)
    assert layers.dropped_by_watermark(run_late()) == 1


def test_unknown_layer_table_raises(spark):
    import pytest
    with pytest.raises(ValueError):
        layers.read_layer(spark, "/nowhere", "gold", "missing")


def test_volume_totals_stream_equals_batch(spark, sf001):
    from marketlake.operators.bars import volume_all_exchanges
    root = new_work_dir(spark, "test_totals")
    streams._silver_trades(spark, sf001, root)
    layers.write_end_marker(spark, root, layers.marker_margin("1 minute"))
    silver = layers.silver_trades_stream(spark, root, with_markers=True).withWatermark("event_time", "30 seconds")
    q = layers.start_append(volume_all_exchanges(silver), f"{root}/gold/totals", f"{root}/_checkpoints/totals",
                            layers.backfill())
    layers.await_all([q])
    streamed = spark.read.parquet(f"{root}/gold/totals")
    batch = volume_all_exchanges(silver_trade_rows(spark, sf001))
    assert same_rows(streamed.select(*batch.columns).collect(), batch.collect())


def test_live_layers_start_and_resume_after_backfill(spark, sf001):
    root = new_work_dir(spark, "test_layers")
    log_path = table_path(sf001, "log_records")
    aliases = spark.read.parquet(table_path(sf001, "symbol_aliases"))
    fees = spark.read.parquet(table_path(sf001, "exchange_fees"))
    layers.backfill_layers(spark, root, layers.log_stream(spark, log_path), aliases, fees)
    before = spark.read.parquet(f"{root}/bronze/trades").count()
    queries = layers.start_layers(spark, root, layers.log_stream(spark, log_path), aliases, fees,
                                  layers.live("1 second"))
    try:
        assert len(queries) == 10
        for q in queries:
            q.processAllAvailable()
            assert q.exception() is None
    finally:
        for q in queries:
            q.stop()
    assert spark.read.parquet(f"{root}/bronze/trades").count() == before


def _received(spark, root, rows):
    """Append made-up trades, given as (symbol, exchange, second, price), to the Bronze table."""
    trades = spark.createDataFrame(
        [{f.name: None for f in schemas.BRONZE_TRADES.fields}
         | dict(symbol=symbol, exchange=exchange, price=price, volume=1.0, timestamp=1_700_000_040_000 + 1000 * second)
         for symbol, exchange, second, price in rows], schemas.BRONZE_TRADES)
    trades.write.mode("append").parquet(f"{root}/bronze/trades")


def test_live_streams_go_on_where_the_history_ends(spark, sf001):
    root = new_work_dir(spark, "test_handover")
    aliases = spark.read.parquet(table_path(sf001, "symbol_aliases"))
    fees = spark.read.parquet(table_path(sf001, "exchange_fees"))
    _received(spark, root, [("A/USD", "x", 0, 1.0), ("A/USD", "x", 100, 2.0), ("", "x", 5, 3.0)])
    for table, schema in (("orderbook", schemas.BRONZE_BOOKS), ("ticker", schemas.BRONZE_TICKERS)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/bronze/{table}")

    def advance():
        layers.await_all(layers.start_silver(spark, root, aliases, layers.backfill(), 1))

    advance()
    for _ in range(2):
        layers.write_gold_history(spark, root, fees)
    history = layers.read_gold(spark, root, "vwap").collect()
    assert sorted((r.standard_symbol, r.window_start.timestamp() - 1_700_000_040) for r in history) == [
        ("", -30), ("", 0), ("A/USD", -30), ("A/USD", 0)]
    # Second 10 is too late for both of its windows; second 101 joins one that is open.
    for rows in ([("A/USD", "x", 10, 50.0), ("A/USD", "x", 101, 4.0), ("A/USD", "x", 171, 7.0)],
                 [("A/USD", "x", 1000, 1.0)]):
        _received(spark, root, rows)
        advance()
        layers.await_all(layers.start_gold(spark, root, fees, layers.backfill()))
    bars = {(r.standard_symbol, r.window_start.timestamp() - 1_700_000_040): (r.num_trades, r.max_price)
            for r in layers.read_gold(spark, root, "vwap").collect()}
    assert layers.read_gold(spark, root, "vwap").count() == len(bars)
    assert bars == {("", -30): (1, 3.0), ("", 0): (1, 3.0), ("A/USD", -30): (1, 1.0), ("A/USD", 0): (1, 1.0),
                    ("A/USD", 60): (2, 4.0), ("A/USD", 90): (2, 4.0), ("A/USD", 120): (1, 7.0),
                    ("A/USD", 150): (1, 7.0)}
    assert layers.read_gold(spark, root, "liquidity").count() == 0


def test_handover_writes_every_gold_table_from_both_phases(spark, data_root):
    folder, root = os.path.join(data_root, "sf0.001"), new_work_dir(spark, "test_handover")
    streams.fill_and_follow(spark, folder, root, "2024-03-05T00:00:00Z")
    aliases = spark.read.parquet(table_path(folder, "symbol_aliases"))
    expected = book_liquidity(full_books(silver_books(spark.read.parquet(table_path(folder, "books")), aliases)))
    liquidity = layers.read_gold(spark, root, "liquidity")
    assert same_rows(liquidity.collect(), expected.select(*liquidity.columns).collect())
    for table in ("vwap", "volume"):
        ends = layers.read_gold(spark, root, table).agg(F.min("window_end"), F.max("window_end")).first()
        assert ends[0] < datetime(2024, 3, 5) < ends[1]
