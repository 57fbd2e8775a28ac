"""Hand-computed cases for the bar, arbitrage, book, cleaning, outlier and table formulas."""

from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.symbols import base_currency, quote_currency, with_standard_symbol
from marketlake.operators import arbitrage as arb
from marketlake.operators import bars, books, cleaning, outliers, upkeep
from marketlake.sources import schemas

FEES = [("binance", 0.1, 0.1, 0.0005), ("coinbase", 0.0, 0.05, 0.0), ("kraken", 0.16, 0.26, 0.00015)]
ALIASES = [("binance", "BTCUSDT", "BTC/USD"), ("coinbase", "BTC-USD", "BTC/USD"), ("kraken", "XBTUSD", "BTC/USD"),
           ("kraken", "XBT/USD", "BTC/USD")]

TRADES = [  # second of 2024-01-01 00:00, exchange, price, volume, side
    (1, "binance", 100.0, 2.0, "buy"),
    (3, "binance", 101.0, 1.0, "sell"),
    (5, "coinbase", 102.0, 3.0, "buy"),
    (7, "kraken", 101.0, 2.0, "sell"),
    (60, "binance", 103.0, 0.0, "buy"),
]

SILVER = T.StructType([
    T.StructField("standard_symbol", T.StringType()), T.StructField("exchange", T.StringType()),
    T.StructField("price", T.DoubleType()), T.StructField("volume", T.DoubleType()),
    T.StructField("side", T.StringType()), T.StructField("event_time", T.TimestampType()),
])


def silver(spark, rows=TRADES):
    return spark.createDataFrame(
        [("BTC/USD", ex, p, v, s, datetime(2024, 1, 1, 0, sec // 60, sec % 60)) for sec, ex, p, v, s in rows], SILVER)


def fees(spark):
    return spark.createDataFrame(FEES, schemas.EXCHANGE_FEE)


def by_exchange(rows, minute=0):
    return {r["exchange"]: r for r in rows if r["window_start"].minute == minute}


def test_vwap_bars(spark):
    rows = bars.vwap_bars(silver(spark)).collect()
    first = by_exchange(rows)
    assert first["binance"]["vwap"] == pytest.approx(100.333333, abs=1e-6)
    assert first["binance"]["std_dev_price"] == pytest.approx(0.707107, abs=1e-6)
    assert first["coinbase"]["vwap"] == 102.0 and first["coinbase"]["std_dev_price"] is None
    assert first["kraken"]["vwap"] == 101.0
    late = by_exchange(rows, 1)["binance"]
    assert late["vwap"] is None and late["num_trades"] == 1
    assert all(r["window_duration"] == "1 minute" for r in rows)


def test_volume_share_and_rank(spark):
    rows = bars.volume_bars(silver(spark), "1 minute", None).collect()
    first = by_exchange(rows)
    assert (first["binance"]["buy_volume"], first["binance"]["sell_volume"]) == (2.0, 1.0)
    assert (first["coinbase"]["buy_volume"], first["coinbase"]["sell_volume"]) == (3.0, 0.0)
    assert (first["kraken"]["buy_volume"], first["kraken"]["sell_volume"]) == (0.0, 2.0)
    assert [first[e]["exchange_market_share"] for e in ("binance", "coinbase", "kraken")] == [37.5, 37.5, 25.0]
    assert [first[e]["volume_rank"] for e in ("binance", "coinbase", "kraken")] == [1, 1, 2]
    late = by_exchange(rows, 1)["binance"]
    assert (late["exchange_market_share"], late["volume_rank"]) == (0.0, 1)


def test_sliding_windows_and_spread(spark):
    assert bars.vwap_bars(silver(spark), "1 minute", "30 seconds").count() == 8
    spread = [r for r in bars.price_spread(silver(spark)).collect() if r["window_start"].second == 0
              and r["window_start"].minute == 0][0]
    assert (spread["min_price"], spread["max_price"], spread["avg_price"], spread["num_quotes"]) == (100, 102, 101, 4)
    assert (spread["spread"], spread["spread_percent"]) == (2.0, 2.0)


def test_total_rows_sum_exchange_rows(spark):
    rows = bars.volume_all_exchanges(silver(spark)).collect()
    total = [r for r in rows if r["exchange"] is None and r["window_start"].minute == 0][0]
    assert total["total_volume"] == 8.0 and total["num_trades"] == 4


def arbitrage_rows(spark, trades=TRADES):
    return arb.flat(arb.arbitrage(silver(spark, trades), fees(spark)), arb.ARBITRAGE_COLUMNS).collect()


def test_arbitrage_defaults(spark):
    (row,) = arbitrage_rows(spark)
    assert (row["buy_exchange"], row["buy_price"], row["sell_exchange"], row["sell_price"]) == \
        ("binance", 100.0, "coinbase", 102.0)
    assert row["total_fees_percent"] == pytest.approx(0.15)
    assert row["net_profit_percent"] == pytest.approx(1.85)
    assert row["min_volume"] == 2.0 and row["recommended_action"] == "monitor"


def test_arbitrage_needs_two_exchanges_and_volume(spark):
    moved = [t if t[0] != 5 else (5, "binance", 102.0, 3.0, "buy") for t in TRADES]
    assert arbitrage_rows(spark, moved) == []
    small = [t if t[0] != 1 else (1, "binance", 100.0, 0.5, "buy") for t in TRADES]
    assert arbitrage_rows(spark, small) == []


def test_arbitrage_withdrawal_fee_as_percent(spark):
    kraken = [t if t[0] != 5 else (5, "kraken", 102.0, 3.0, "buy") for t in TRADES]
    (row,) = arbitrage_rows(spark, kraken)
    assert row["total_fees_percent"] == pytest.approx(0.375)
    assert row["net_profit_percent"] == pytest.approx(1.625)


def test_best_price_ties(spark):
    tied = [(1, "kraken", 100.0, 2.0, "buy"), (2, "binance", 100.0, 2.0, "buy"), (3, "coinbase", 100.0, 1.0, "sell")]
    (row,) = arb.best_prices(silver(spark, tied)).collect()
    assert (row["buy_exchange"], row["sell_exchange"]) == ("binance", "binance")


def test_missing_fee_row_uses_defaults(spark):
    legs = spark.createDataFrame([("X/Y", "nowhere", "elsewhere", 3.0)],
                                 "trading_pair string, buy_exchange string, sell_exchange string, spread_percent double")
    (row,) = arb.with_fees(legs, fees(spark)).collect()
    assert (row["buy_fee_percent"], row["sell_fee_percent"], row["withdrawal_fee"]) == (0.1, 0.1, 0.0)


BOOK_CASES = [  # bids, asks, depth levels, spread %, total depth, imbalance, score, levels
    ([(100.0, 2.0), (99.0, 3.0)], [(101.0, 1.0), (102.0, 2.0)], 10, 1.0, 8.0, 0.25, 8.0, 4),
    ([(100.0, 2.0), (99.0, 3.0)], [(101.0, 1.0), (102.0, 2.0)], 1, 1.0, 3.0, 1 / 3, 3.0, 4),
    ([(101.0, 1.0)], [(100.0, 1.0)], 10, -0.990099, 2.0, 0.0, 0.0, 2),
    ([], [(101.0, 1.0)], 10, 0.0, 1.0, -1.0, 0.0, 1),
    ([(100.0, 2.0)], None, 10, None, None, 0.0, 0.0, 1),
]


@pytest.mark.parametrize("bids,asks,depth,spread,total,imbalance,score,levels", BOOK_CASES)
def test_book_liquidity(spark, bids, asks, depth, spread, total, imbalance, score, levels):
    schema = "standard_symbol string, exchange string, bids array<struct<price:double,volume:double>>, " \
             "asks array<struct<price:double,volume:double>>, timestamp bigint"
    df = spark.createDataFrame([("BTC/USD", "binance", bids, asks, 1704067201000)], schema)
    (row,) = books.book_liquidity(df, depth).collect()
    if spread is None:
        assert row["spread_percent"] is None and row["total_depth"] is None
    else:
        assert row["spread_percent"] == pytest.approx(spread, abs=1e-6)
        assert row["total_depth"] == pytest.approx(total)
    assert row["depth_imbalance"] == pytest.approx(imbalance, abs=1e-6)
    assert row["liquidity_score"] == pytest.approx(score)
    assert row["orderbook_levels"] == levels
    assert row["window_start"] == row["window_end"] == row["timestamp"]


def test_standard_symbols(spark):
    aliases = spark.createDataFrame(ALIASES, schemas.SYMBOL_ALIAS)
    feed = spark.createDataFrame(
        [(0, "binance", "btcusdt"), (1, "kraken", "XBTUSD"), (2, "binance", "dogeusdt"), (3, "Binance", "BTCUSDT"),
         (4, "binance", ""), (5, "other", ""), (6, "binance", None)], "id int, exchange string, symbol string")
    got = {r["id"]: r["standard_symbol"] for r in with_standard_symbol(feed, aliases).collect()}
    assert got == {0: "BTC/USD", 1: "BTC/USD", 2: "dogeusdt", 3: "BTCUSDT", 4: None, 5: "", 6: None}


def test_clean_prices(spark):
    df = spark.createDataFrame([(1, -1.0), (2, None), (3, 2.5)], "id int, volume double").withColumn(
        "price", F.lit(1.0))
    got = {r["id"]: r["volume"] for r in cleaning.clean_prices(df).collect()}
    assert got == {1: 0.0, 2: None, 3: 2.5}


def test_quality_score(spark):
    rows = [
        (0, "BTCUSDT", "binance", 100.0, 1.0, 1),
        (1, "BTCUSDT", "binance", 100.0, 1.0, None),
        (2, "BTCUSDT", "binance", 100.0, 0.0, 1),
        (3, "BTCUSDT", "binance", 1_000_000.0, 1.0, 1),
        (4, None, "binance", 100.0, 1.0, 1),
        (5, "BTCUSDT", "binance", None, 1.0, 1),
    ]
    df = spark.createDataFrame(rows, "id int, symbol string, exchange string, price double, volume double, "
                                     "timestamp bigint")
    got = {r["id"]: r["data_quality_score"] for r in cleaning.with_quality_score(df).collect()}
    assert got == {0: 1.0, 1: 0.9, 2: 0.8, 3: 0.7, 4: 0.6, 5: None}


def test_currency_pair(spark):
    df = spark.createDataFrame([("BTC/USD",), ("ETH-EUR",), ("DOGEUSDT",), ("A-B/C",), ("BTC/",), ("",), (None,)],
                               "s string")
    got = [(r[0], r[1]) for r in df.select(base_currency(F.col("s")), quote_currency(F.col("s"))).collect()]
    assert got == [("BTC", "USD"), ("ETH", "EUR"), ("DOGEUSDT", "USD"), ("A-B", "C"), ("BTC", ""), (None, None),
                   (None, None)]


def test_price_outliers(spark):
    df = spark.createDataFrame([(100.0,)] * 20 + [(1000.0,)], "price double")
    flagged = [r["price"] for r in outliers.price_outliers(df).collect() if r["is_outlier"]]
    assert flagged == [1000.0]
    flat = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "id int, price double")
    got = {r["id"]: r["is_outlier"] for r in outliers.price_outliers(flat).collect()}
    assert got == {1: False, 2: False, 3: True}


def test_upsert(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    both = upkeep.upsert(target, source, ["k"], {"v": "src.v"}).collect()
    assert sorted((r["k"], r["v"], r["origin"]) for r in both) == [(1, "a", "kept"), (2, "B", "updated"),
                                                                     (3, "C", "inserted")]
    update_only = upkeep.upsert(target, source, ["k"], {"v": "src.v"}, inserts={}).collect()
    assert sorted((r["k"], r["v"]) for r in update_only) == [(1, "a"), (2, "B")]
    insert_only = upkeep.upsert(target, source, ["k"], {}).collect()
    assert sorted((r["k"], r["v"]) for r in insert_only) == [(1, "a"), (2, "b"), (3, "C")]
    twice = spark.createDataFrame([(2, "B"), (2, "X")], "k int, v string")
    with pytest.raises(upkeep.ConflictingSourceRows):
        upkeep.upsert(target, twice, ["k"], {"v": "src.v"})


def versions(spark):
    rows = [(0, datetime(2024, 1, 1), 1, "a"), (0, datetime(2024, 1, 1), 2, "b"), (1, datetime(2024, 1, 2), 2, "B")]
    return spark.createDataFrame(rows, "load_id bigint, load_ts timestamp, k int, v string")


def test_versions(spark):
    table = versions(spark)
    at0 = {r["k"]: r["v"] for r in upkeep.table_as_of(table, ["k"], version=0).collect()}
    at1 = {r["k"]: r["v"] for r in upkeep.table_as_of(table, ["k"], version=1).collect()}
    assert at0 == {1: "a", 2: "b"} and at1 == {1: "a", 2: "B"}
    by_time = {r["k"]: r["v"] for r in upkeep.table_as_of(table, ["k"], as_of="2024-01-01T12:00:00Z").collect()}
    assert by_time == at0
    history = [(r["load_id"], r["rows"]) for r in upkeep.load_history(table).collect()]
    assert history == [(1, 1), (0, 2)]
    kept = upkeep.expire_versions(table, ["k"], now="2024-01-10T00:00:00Z", retention_hours=24)
    assert sorted((r["k"], r["v"]) for r in kept.collect()) == [(1, "a"), (2, "B")]


def test_latest_per_key_conflict(spark):
    rows = [("x", "S", 1.0, datetime(2024, 1, 1)), ("x", "S", 2.0, datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "exchange string, symbol string, last_price double, kafka_timestamp timestamp")
    with pytest.raises(upkeep.ConflictingSourceRows):
        upkeep.latest_per_key(df, ["exchange", "symbol"], "kafka_timestamp", ["last_price"])
    repeat = spark.createDataFrame([rows[0], rows[0], ("x", "S", 3.0, datetime(2023, 1, 1))],
                                   "exchange string, symbol string, last_price double, kafka_timestamp timestamp")
    (row,) = upkeep.latest_per_key(repeat, ["exchange", "symbol"], "kafka_timestamp", ["last_price"]).collect()
    assert row["last_price"] == 1.0


def test_empty_window_list_is_an_error(spark):
    with pytest.raises(ValueError):
        bars.vwap_multi_window(silver(spark), [])
    with pytest.raises(ValueError):
        bars.volume_multi_window(silver(spark), [])


def test_silver_trades_row(spark):
    bronze = spark.createDataFrame([Row(type="trade", symbol="btcusdt", price=100.0, volume=-2.0,
                                        timestamp=1704067201123, side="buy", trade_id=7, exchange="binance",
                                        ingestion_timestamp="x", raw_message="{}", kafka_timestamp=None,
                                        processing_timestamp=None)], schemas.BRONZE_TRADES)
    aliases = spark.createDataFrame(ALIASES, schemas.SYMBOL_ALIAS)
    (row,) = cleaning.silver_trades(bronze, aliases).collect()
    assert (row["standard_symbol"], row["original_symbol"], row["volume"]) == ("BTC/USD", "btcusdt", 0.0)
    assert row["event_time"] == datetime(2024, 1, 1, 0, 0, 1, 123000)
    assert row["data_quality_score"] == 0.8
    assert (row["base_currency"], row["quote_currency"]) == ("BTC", "USD")


def test_liquidity_gate_and_actions(spark):
    opps = arb.opportunities(arb.with_fees(arb.cross_exchange_legs(arb.best_price_windows(silver(spark))),
                                           fees(spark)))
    metrics_schema = "standard_symbol string, exchange string, timestamp timestamp, liquidity_score double"
    at = datetime(2024, 1, 1, 0, 0, 4)
    later = datetime(2024, 1, 1, 0, 0, 8)
    books_ok = spark.createDataFrame([
        ("BTC/USD", "binance", at, 0.2), ("BTC/USD", "binance", later, 0.9),   # the latest book counts
        ("BTC/USD", "coinbase", at, 3.0), ("BTC/USD", "coinbase", at, 0.1),   # a tie on time takes the larger
    ], metrics_schema)
    scores = arb.leg_scores(books_ok)
    (kept,) = arb.liquidity_gate(opps, scores).collect()
    assert (kept["buy_liquidity_score"], kept["sell_liquidity_score"]) == (0.9, 3.0)
    assert kept["liquidity_check_passed"] is True
    (full,) = arb.gated_opportunities(opps, scores).collect()
    assert full["recommended_action"] == "execute" and full["estimated_profit_percent"] == full["spread_percent"]

    books_thin = spark.createDataFrame([("BTC/USD", "binance", at, 0.9)], metrics_schema)
    thin = arb.leg_scores(books_thin)
    assert arb.liquidity_gate(opps, thin).count() == 0
    (row,) = arb.gated_opportunities(opps, thin).collect()
    assert row["liquidity_check_passed"] is False and row["recommended_action"] == "monitor"
    assert row["sell_liquidity_score"] is None


def test_recommended_actions(spark):
    legs = arb.cross_exchange_legs(arb.best_price_windows(silver(spark)))
    rows = arb.recommended_actions(arb.with_fees(legs, fees(spark))).collect()
    assert [r["recommended_action"] for r in rows] == ["execute"]
    small = [t if t[0] != 1 else (1, "binance", 100.0, 0.5, "buy") for t in TRADES]
    legs = arb.cross_exchange_legs(arb.best_price_windows(silver(spark, small)))
    (row,) = arb.recommended_actions(arb.with_fees(legs, fees(spark))).collect()
    assert row["recommended_action"] == "ignore"
