"""Decoding captured frames: one hand-built frame per shape and every label of the classifier."""

from datetime import datetime

import pytest

from marketlake.sources import frames as fr
from marketlake.sources import messages as msg
from marketlake.sources import schemas

RECEIVED = datetime(2024, 1, 1, 0, 0, 9)
RECEIVED_MS = 1704067209000

# Frames below are made up for the test in each exchange's shape; some are deliberately truncated or garbled.
FRAMES = {
    "bin_trade": ("binance", '{"stream":"btcusdt@trade","data":{"s":"btcusdt","p":"100","q":"2","T":1704067201000,'
                             '"t":7,"m":true}}'),
    "bin_trade_noprice": ("binance", '{"stream":"btcusdt@trade","data":{"s":"BTCUSDT","q":"2","T":1704067201000}}'),
    "bin_depth": ("binance", '{"stream":"ethusdt@depth20@100ms","data":{"lastUpdateId":9,"bids":[["100","2"]],'
                             '"asks":[["101","1"]]}}'),
    "bin_ticker": ("binance", '{"stream":"btcusdt@ticker","data":{"s":"BTCUSDT","c":"204","o":"200","h":"205",'
                              '"l":"199","v":"10","q":"2020","p":"4","P":"2","E":1704067201000,"n":5}}'),
    "cb_match": ("coinbase", '{"type":"match","product_id":"BTC-USD","price":"102","size":"3",'
                             '"time":"2024-01-01T00:00:05.250000Z","side":"buy","trade_id":8}'),
    "cb_snapshot": ("coinbase", '{"type":"snapshot","product_id":"BTC-USD","bids":[["100","2"]],"asks":[["101","1"]]}'),
    "cb_update": ("coinbase", '{"type":"l2update","product_id":"BTC-USD","time":"2024-01-01T00:00:06Z",'
                              '"changes":[["buy","100","0"],["sell","102","4"]]}'),
    "cb_ticker": ("coinbase", '{"type":"ticker","product_id":"BTC-USD","price":"102","open_24h":"100",'
                              '"high_24h":"103","low_24h":"99","volume_24h":"10","best_bid":"101","best_ask":"102",'
                              '"time":"2024-01-01T00:00:06Z","sequence":4}'),
    "kr_trade": ("kraken", '[1,[["101","2","1704067207.5","s","l",""],["102","1","1704067208.0","b","m",""]],'
                           '"trade","XBT/USD"]'),
    "kr_snapshot": ("kraken", '[2,{"bs":[["100","2","1704067201.0"]],"as":[["101","1","1704067201.0"]]},'
                              '"book-10","XBT/USD"]'),
    "kr_update": ("kraken", '[2,{"a":[["101","0","1704067202.0"]]},"book-10","XBT/USD"]'),
    "kr_ticker": ("kraken", '[3,{"c":["102"],"o":["100"],"h":["103"],"l":["99"],"v":["10"],"p":["101"],"t":[5],'
                            '"b":["101"],"a":["102"]},"ticker","XBT/USD"]'),
    "kr_spread": ("kraken", '[4,["100","101","1704067201.5","2","1"],"spread","XBT/USD"]'),
    "cb_heartbeat": ("coinbase", '{"type":"heartbeat"}'),
    "kr_status": ("kraken", '{"event":"systemStatus"}'),
    "kr_short": ("kraken", '[1,[],"trade"]'),
    "truncated": ("binance", '{"stream":"btcusdt@trade","data":{"s":"BTC'),
    "garbled": ("kraken", "\x00\x01[1,é"),
    "bin_ping": ("binance", '  {"ping":13}  '),
    "bin_kline": ("binance", '{"stream":"bnbusdt@kline_1m","data":{"e":"kline"}}'),
    "other": ("bitstamp", '{"event":"trade"}'),
}

EXPECTED_TYPES = {
    "bin_trade": "trade", "bin_trade_noprice": "trade", "bin_depth": "orderbook", "bin_ticker": "ticker",
    "cb_match": "trade", "cb_snapshot": "orderbook", "cb_update": "orderbook", "cb_ticker": "ticker",
    "kr_trade": "trade", "kr_snapshot": "orderbook", "kr_update": "orderbook", "kr_ticker": "ticker",
    "kr_spread": "spread", "cb_heartbeat": "control", "kr_status": "control", "kr_short": "unknown",
    "truncated": "malformed", "garbled": "malformed", "bin_ping": "control", "bin_kline": "unknown",
    "other": "unknown",
}


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame([(ex, text, RECEIVED) for ex, text in FRAMES.values()], schemas.RAW_FRAME)


def test_classify(frames):
    got = {r["frame"]: r["type"] for r in fr.classify_frames(frames).collect()}
    assert {name: got[text] for name, (_, text) in FRAMES.items()} == EXPECTED_TYPES


def test_quarantine_keeps_text(frames):
    rows = fr.quarantine_frames(frames).collect()
    assert sorted(r["reason"] for r in rows) == ["malformed", "malformed", "unknown", "unknown", "unknown"]
    assert FRAMES["garbled"][1] in {r["frame"] for r in rows}


def test_trades(frames):
    rows = fr.decode_trade_frames(frames).collect()
    by = {(r["exchange"], r["position"], r["trade_id"], r["side"]): r for r in rows}
    assert len(rows) == 5
    b = [r for r in rows if r["exchange"] == "binance" and r["trade_id"] == 7][0]
    assert (b["symbol"], b["price"], b["volume"], b["side"], b["timestamp"]) == ("BTCUSDT", 100.0, 2.0, "sell",
                                                                                 1704067201000)
    nop = [r for r in rows if r["exchange"] == "binance" and r["trade_id"] is None][0]
    assert nop["price"] is None and nop["side"] == "buy"
    cb = [r for r in rows if r["exchange"] == "coinbase"][0]
    assert (cb["timestamp"], cb["price"], cb["volume"], cb["trade_id"]) == (1704067205250, 102.0, 3.0, 8)
    kr = sorted((r for r in rows if r["exchange"] == "kraken"), key=lambda r: r["position"])
    assert [(r["position"], r["side"], r["timestamp"], r["symbol"]) for r in kr] == [
        (0, "sell", 1704067207500, "XBT/USD"), (1, "buy", 1704067208000, "XBT/USD")]
    assert by


def test_books(frames):
    rows = {(r["exchange"], r["snapshot"]): r for r in fr.decode_book_frames(frames).collect()}
    depth = rows[("binance", True)]
    assert (depth["symbol"], depth["last_update_id"], depth["timestamp"]) == ("ETHUSDT", 9, RECEIVED_MS)
    assert [tuple(x) for x in depth["bids"]] == [(100.0, 2.0)]
    update = rows[("coinbase", False)]
    assert [tuple(x) for x in update["bids"]] == [(100.0, 0.0)]
    assert [tuple(x) for x in update["asks"]] == [(102.0, 4.0)]
    assert update["timestamp"] == 1704067206000
    kr_update = rows[("kraken", False)]
    assert kr_update["bids"] == [] and [tuple(x) for x in kr_update["asks"]] == [(101.0, 0.0)]
    assert rows[("kraken", True)]["last_update_id"] is None


def test_book_level_cap(spark):
    levels = ",".join(f'["{100 - i}","1"]' for i in range(25))
    text = '{"type":"snapshot","product_id":"BTC-USD","bids":[' + levels + '],"asks":[]}'
    df = spark.createDataFrame([("coinbase", text, RECEIVED)], schemas.RAW_FRAME)
    (row,) = fr.decode_book_frames(df).collect()
    assert len(row["bids"]) == 20 and row["bids"][0]["price"] == 100.0


def test_tickers(frames):
    rows = {r["exchange"]: r for r in fr.decode_ticker_frames(frames).collect()}
    b = rows["binance"]
    assert (b["last_price"], b["price_change"], b["price_change_percent"], b["num_trades"]) == (204.0, 4.0, 2.0, 5)
    c = rows["coinbase"]
    assert (c["last_price"], c["quote_volume"], c["best_bid"]) == (102.0, None, 101.0)
    k = rows["kraken"]
    assert (k["last_price"], k["vwap"], k["num_trades"], k["timestamp"]) == (102.0, 101.0, 5, RECEIVED_MS)


def test_spreads(frames):
    (row,) = fr.decode_spread_frames(frames).collect()
    assert (row["bid"], row["bid_volume"], row["ask"], row["ask_volume"], row["timestamp"]) == (
        100.0, 2.0, 101.0, 1.0, 1704067201500)


def test_publish_round_trip(spark, frames):
    records = msg.publish_messages(frames)
    topics = sorted(r["topic"] for r in records.collect())
    assert topics.count("raw-trades") == 5 and topics.count("raw-ticker") == 4 and topics.count("raw-orderbook") == 5
    log = records.selectExpr("topic", "0 AS partition", "CAST(0 AS BIGINT) AS offset", "key", "value",
                             "TIMESTAMP '2024-01-01 00:00:10' AS timestamp", "0 AS timestampType")
    trades = msg.parse_trade_messages(log).collect()
    assert len(trades) == 5 and not any(r["corrupt"] for r in trades)
    books = msg.parse_book_messages(log).collect()
    assert {r["symbol"] for r in books} == {"ETHUSDT", "BTC-USD", "XBT/USD"}


def test_parse_rejects_wrong_kinds(spark):
    # Made-up log values: a text price, a fractional time, truncated JSON and a bare array.
    values = ['{"type":"trade","price":"1.5","volume":2,"timestamp":1709510644.5,"trade_id":7}',
              '{"type":"trade","price":1.5,"volume":2,"timestamp":1709510644000}',
              '{"type":"trade","price":1.5,"vol', '[1,2]']
    log = spark.createDataFrame([("raw-trades", 0, i, None, v, RECEIVED, 0) for i, v in enumerate(values)],
                                schemas.LOG_RECORD)
    rows = sorted(msg.parse_trade_messages(log).collect(), key=lambda r: (r["corrupt"], r["price"] is None))
    good = [r for r in rows if not r["corrupt"]]
    assert sorted((r["price"], r["timestamp"]) for r in good if r["price"] is not None) == [(1.5, 1709510644000)]
    assert [(r["price"], r["timestamp"], r["trade_id"]) for r in good if r["price"] is None] == [(None, None, 7)]
    assert sum(r["corrupt"] for r in rows) == 2
    book = spark.createDataFrame(
        [("raw-orderbook", 0, 0, "X", '{"bids":[{"price":1,"volume":2},[3,4]],"asks":[[5]]}', RECEIVED, 0)],
        schemas.LOG_RECORD)
    (b,) = msg.parse_book_messages(book).collect()
    assert [tuple(x) for x in b["bids"]] == [(1.0, 2.0), (3.0, 4.0)] and [tuple(x) for x in b["asks"]] == [(5.0, None)]
