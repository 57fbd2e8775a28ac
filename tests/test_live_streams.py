"""Live streams fed in parts, with a stop and a restart between them, against plain-Python versions; all rows are made up."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketlake.operators.books import rebuild_order_books
from marketlake.operators.price_history import baselines, hourly_distributions, rolling_price_outliers
from marketlake.plans import streams
from marketlake.plans.inputs import silver_trade_rows
from marketlake.session import new_work_dir
from marketlake.sources import schemas
from marketlake.sources.tables import read_stream
from marketlake.streaming import candles, layers, order_books
from tests.helpers import same_rows
from tests.test_brute_force import book_messages

START = datetime(2024, 1, 1)


def _in_parts(spark, root, schema, parts, start):
    """Hand the parts to the stream one after the other; it stops and starts again in between."""
    for rows in parts:
        full = [{f.name: None for f in schema.fields} | row for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{root}/input")
        started = start(read_stream(spark, f"{root}/input", schema), root, layers.backfill())
        layers.await_all(started if isinstance(started, list) else [started])


def _standing_books(messages):
    """Every market's book after each event time, from its first snapshot on."""
    books, out = {}, {}
    ordered = sorted(messages, key=lambda m: (m["timestamp"], m["last_update_id"] is not None, m["last_update_id"] or 0))
    for m in ordered:
        market = m["exchange"], m["symbol"]
        if m["snapshot"] is None or m["snapshot"]:
            books[market] = {"bids": {}, "asks": {}}
        if market in books:
            for side in ("bids", "asks"):
                books[market][side].update(m[side])
            live = {side: sorted((p, v) for p, v in levels.items() if v > 0) for side, levels in books[market].items()}
            bids, asks = live["bids"][::-1], live["asks"]
            out[(*market, m["timestamp"])] = (
                bids[0][0] if bids else None, asks[0][0] if asks else None, sum(v for _, v in bids[:10]),
                sum(v for _, v in asks[:10]), len(bids) + len(asks))
    return out


def test_live_books_equal_a_replay_and_the_rebuilt_books(spark):
    messages = [m for seed in (4, 5) for m in book_messages(seed)]
    messages = [m | {"timestamp": m["timestamp"] + (0 if k < 121 else 10 ** 6)} for k, m in enumerate(messages)]
    messages.sort(key=lambda m: m["timestamp"])
    cut = next(k for k in range(100, len(messages)) if messages[k]["timestamp"] > messages[k - 1]["timestamp"])
    root = new_work_dir(spark, "test_live_books")
    _in_parts(spark, root, schemas.BRONZE_BOOKS, [messages[:cut], messages[cut:]], order_books.start_live_books)
    rows = spark.read.parquet(f"{root}/gold/live_liquidity").withColumn("ms", F.unix_millis("event_time")).collect()
    found = {(r.exchange, r.symbol, r.ms): (r.bid_price, r.ask_price, r.bid_depth, r.ask_depth, r.orderbook_levels) for r in rows}
    assert len(found) == len(rows) and found == _standing_books(messages)

    levels = defaultdict(int)
    for r in rebuild_order_books(spark.read.parquet(f"{root}/input")).collect():
        levels[r.exchange, r.symbol] += 1
    last = {}
    for (exchange, symbol, ms), row in sorted(found.items(), key=lambda item: item[0][2]):
        last[exchange, symbol] = row[-1]
    assert {k: v for k, v in last.items() if v} == levels


def test_live_books_do_not_depend_on_batches(spark, odd):
    whole = streams.live_order_books(spark, odd)
    books = spark.read.parquet(f"{odd}/books.parquet")
    root = new_work_dir(spark, "test_book_batches")
    middle = books.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    for part in (F.col("timestamp") <= middle, F.col("timestamp") > middle):
        books.where(part).select(*schemas.BRONZE_BOOKS.names).write.mode("append").parquet(f"{root}/input")
        stream = read_stream(spark, f"{root}/input", schemas.BRONZE_BOOKS)
        layers.await_all([order_books.start_live_books(stream, root, layers.backfill())])
    assert same_rows(spark.read.parquet(f"{root}/gold/live_liquidity").collect(), whole.collect())


def _arrivals(*seconds):
    return [{"exchange": ex, "symbol": sym, "kafka_timestamp": START + timedelta(seconds=s)} for ex, sym, s in seconds]


def test_candles_are_revised_until_their_window_closes(spark):
    def trade(second, price):
        return {"standard_symbol": "BTC/USD", "exchange": "binance", "price": price, "volume": 1.0, "trade_id": second,
                "event_time": START + timedelta(seconds=second), "kafka_timestamp": START + timedelta(seconds=second)}

    schema = schemas.T.StructType(
        [f for f in schemas.SILVER_TRADES.fields] + [schemas.T.StructField("kafka_timestamp", schemas.T.TimestampType())])
    root = new_work_dir(spark, "test_candles")

    def bars():
        return {(r.window_duration, r.window_start.minute): (r.open, r.close, r.num_trades, r.is_final)
                for r in candles.read_candles(spark, root, ["1 minute", "1 hour"]).collect()}

    def start(stream, folder, trigger):
        return candles.start_live_candles(stream, folder, trigger, ["1 minute", "1 hour"])

    _in_parts(spark, root, schema, [[trade(5, 10.0), trade(50, 12.0)]], start)
    assert bars() == {("1 minute", 0): (10.0, 12.0, 2, False), ("1 hour", 0): (10.0, 12.0, 2, False)}
    _in_parts(spark, root, schema, [[trade(1, 9.0), trade(95, 11.0)]], start)
    assert bars() == {("1 minute", 0): (9.0, 12.0, 3, True), ("1 minute", 1): (11.0, 11.0, 1, False),
                      ("1 hour", 0): (9.0, 11.0, 4, False)}
    _in_parts(spark, root, schema, [[trade(2, 1.0)]], start)
    assert bars()["1 minute", 0] == (9.0, 12.0, 3, True)


def test_quartiles_from_stored_distributions_keep_their_rank(spark, sf001):
    trades = silver_trade_rows(spark, sf001).where("event_time is not null")
    rows = trades.select("standard_symbol", "exchange", "timestamp", "price").collect()
    markets = defaultdict(list)
    for r in rows:
        markets[r.standard_symbol, r.exchange].append((r.timestamp // 3_600_000, r.price))
    path = new_work_dir(spark, "test_distributions")
    checked = 0
    for b in baselines(hourly_distributions(trades, path, 64)).withColumn("at", F.unix_seconds("hour") / 3600).collect():
        prices = sorted(p for h, p in markets[b.standard_symbol, b.exchange] if b["at"] - 24 <= h < b["at"])
        assert b.baseline_trades == len(prices)
        for share, price in ((0.25, b.p25_price), (0.75, b.p75_price)):
            ranks = [k + 1 for k, p in enumerate(prices) if p == price]
            # A sketch this small errs by up to about 5 %.
            assert ranks and ranks[0] - 1 <= (share + 0.06) * len(prices) and ranks[-1] + 1 >= (share - 0.06) * len(prices)
            checked += 1
    assert checked > 100


def test_outliers_are_judged_by_the_day_before(spark):
    rows = [("X", START + timedelta(minutes=k), 100.0 + k % 5) for k in range(20)]
    rows += [("X", START + timedelta(hours=23), 1000.0), ("X", START + timedelta(hours=25, minutes=1), 1000.0),
             ("X", START + timedelta(hours=2), 103.0), (None, START, 5.0)]
    trades = spark.createDataFrame([(s, "a", 1, t, p) for s, t, p in rows],
                                   "standard_symbol string, exchange string, trade_id long, event_time timestamp, price double")
    found = {(r.standard_symbol, r.event_time): r for r in rolling_price_outliers(trades).collect()}
    assert len(found) == len(rows)
    first, far, late = found["X", START], found["X", START + timedelta(hours=23)], found["X", START + timedelta(hours=25, minutes=1)]
    assert (first.baseline_trades, first.p25_price, first.is_outlier) == (0, None, None)
    assert (far.baseline_trades, far.is_outlier) == (21, True) and far.p25_price == pytest.approx(101)
    assert (late.baseline_trades, late.is_outlier) == (2, None)
    assert found["X", START + timedelta(hours=2)].is_outlier is False
