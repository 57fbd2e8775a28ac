"""JSON text that is not one whole value, fields of the wrong kind, ties and extreme values; all rows are made up."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marketlake.operators import upkeep
from marketlake.session import new_work_dir
from marketlake.sources import frames, messages
from marketlake.sources.drift import schema_drift


def test_text_around_a_json_value_is_malformed(spark):
    whole = '{"type":"match","price":"1"}'
    texts = [whole, f" {whole}\n", whole + " junk", whole + whole, f"{whole},{whole}", whole[:-1], "", None, "[1]", "1],[2"]
    table = spark.createDataFrame([("coinbase", t, None) for t in texts], "exchange string, frame string, received_at timestamp")
    types = [r.type for r in frames.classify_frames(table).collect()]
    assert types == ["trade", "trade", *["malformed"] * 6, "unknown", "malformed"]


def test_message_fields_of_another_kind_are_null(spark):
    good = {"exchange": "kraken", "symbol": "BTC", "price": 1.5, "volume": 2, "side": "buy"}
    texts = [json.dumps(good | change) for change in ({}, {"symbol": 123}, {"side": {"a": 1}}, {"price": "NaN"}, {"price": None})]
    texts += [texts[0] + " junk", texts[0] * 2]
    log = spark.createDataFrame([("raw-trades", t, datetime(2024, 1, 1)) for t in texts],
                                "topic string, value string, timestamp timestamp")
    rows = messages.parse_trade_messages(log).select("symbol", "side", "price", "corrupt").collect()
    assert [tuple(r) for r in rows] == [
        ("BTC", "buy", 1.5, False), (None, "buy", 1.5, False), ("BTC", None, 1.5, False), ("BTC", "buy", None, False),
        ("BTC", "buy", None, False), (None, None, None, True), (None, None, None, True)]


def test_tied_rows_that_differ_outside_the_payload_conflict(spark):
    rows = spark.createDataFrame([("a", 1, 5.0, "x"), ("a", 1, 5.0, "y")], "k string, t long, price double, other string")
    with pytest.raises(upkeep.ConflictingSourceRows):
        upkeep.latest_per_key(rows, ["k"], "t", ["price"])
    assert upkeep.latest_per_key(rows.where("other = 'x'").union(rows.where("other = 'x'")), ["k"], "t", ["price"]).count() == 1


def test_one_extreme_value_leaves_clustered_files_narrow(spark):
    rows = [(f"S{i % 16:02d}", 1704067200000 + (i * 7919) % 100000) for i in range(8000)] + [("S00", 0)]
    path = new_work_dir(spark, "test_extreme")
    upkeep.zorder_cluster(spark.createDataFrame(rows, "symbol string, t long"), path, ["symbol", "t"], files=16)
    files = spark.read.parquet(path).where("t > 0").groupBy(F.input_file_name()).agg(
        F.count_distinct("symbol").alias("symbols"), (F.max("t") - F.min("t")).alias("span")).collect()
    assert sum(r.symbols <= 8 and r.span <= 50001 for r in files) >= 0.75 * len(files)


def test_repeated_keys_are_valid_json(spark):
    frame = "exchange string, frame string, received_at timestamp"
    texts = ['{"type":"error","type":"match","price":1,"price":"2.5","size":"1"}', '{"type":"match","x":{"a":1,"a":2},"price":3}',
             "{'type':'match'}", '{"type":"match","price":NaN}', '{"type":"match",}', '{"x":1,"x":1} x']
    rows = frames.classify_frames(spark.createDataFrame([("coinbase", t, None) for t in texts], frame)).collect()
    assert [r.type for r in rows] == ["trade", "unknown", *["malformed"] * 4]
    trade = frames.decode_trade_frames(spark.createDataFrame([("coinbase", texts[0], None)], frame)).first()
    assert (trade.price, trade.volume) == (2.5, 1.0)
    log = spark.createDataFrame([("raw-trades", '{"price":1,"price":2,"symbol":"a"}', None), ("raw-trades", '{"a":{"b":1,"b":1}}', None)],
                                "topic string, value string, timestamp timestamp")
    assert [(r.price, r.symbol, r.corrupt) for r in messages.parse_trade_messages(log).collect()] == [
        (2.0, "a", False), (None, None, False)]


WRONG = [True, "1d", "2f", "NaN", " 1", "0x1", {"a": 1}, [1], None]


@pytest.mark.parametrize("wrong", WRONG, ids=str)
def test_values_of_the_wrong_kind_are_unreadable(spark, wrong):
    received = datetime(2024, 1, 1)
    text = wrong if not isinstance(wrong, str) else 5
    sent = [
        ("binance", {"stream": "btc@trade", "data": {"s": text, "p": wrong, "q": wrong, "T": wrong, "m": "true", "t": wrong}}),
        ("coinbase", {"type": "match", "product_id": text, "price": wrong, "size": wrong, "time": text, "side": text, "trade_id": wrong}),
        ("kraken", [1, [[wrong, wrong, wrong, text]], "trade", text]),
        ("binance", {"stream": "btc@depth", "data": {"bids": [[wrong, wrong]], "asks": [], "E": wrong, "lastUpdateId": wrong}}),
        ("binance", {"stream": "btc@ticker", "data": {"s": text, "c": wrong, "n": wrong, "E": wrong}}),
        ("kraken", [1, {"c": [wrong], "t": [wrong]}, "ticker", text]),
        ("kraken", [1, [wrong] * 5, "spread", text])]
    table = spark.createDataFrame([(ex, json.dumps(f), received) for ex, f in sent], "exchange string, frame string, received_at timestamp")
    millis = 1704067200000
    for r in frames.decode_trade_frames(table).collect():
        assert (r.symbol, r.price, r.volume, r.timestamp, r.trade_id) == (None, None, None, millis, None)
        assert r.side == ("buy" if r.exchange == "binance" else None)
    book = frames.decode_book_frames(table).first()
    assert (book.symbol, [tuple(x) for x in book.bids], book.timestamp, book.last_update_id) == ("BTC", [(None, None)], millis, None)
    assert {(r.symbol, r.last_price, r.num_trades, r.timestamp) for r in frames.decode_ticker_frames(table).collect()} == {
        (None, None, None, millis)}
    quote = frames.decode_spread_frames(table).first()
    assert (quote.symbol, quote.bid, quote.ask, quote.timestamp, quote.bid_volume) == (None, None, None, millis, None)


def test_drift_names_fields_that_parsing_would_lose(spark):
    values = ['{"exchange":"a","price":1,"side":null,"extra":1.0}', '{"exchange":"a","price":"1","extra":{"x":1},"extra":2}',
              '{"exchange":5,"price":1e3,"trade_id":12345678901234567890}', "[1]", '{"price":1} x']
    rows = schema_drift(spark.createDataFrame([("raw-trades", v) for v in values] + [("other", values[0])], "topic string, value string"))
    found = {(r.exchange, r.field, r.kind): (r.messages, r.outcome) for r in rows.collect()}
    assert {k: v for k, v in found.items() if k[1] in ("price", "side", "extra", "trade_id", "exchange")} == {
        ("a", "price", "integer"): (1, "read"), ("a", "price", "text"): (1, "unreadable"), (None, "price", "fraction"): (1, "read"),
        ("a", "side", "null"): (1, "empty"), ("a", "side", "absent"): (1, "empty"), (None, "side", "absent"): (1, "empty"),
        ("a", "extra", "fraction"): (1, "undeclared"), ("a", "extra", "integer"): (1, "undeclared"),
        ("a", "trade_id", "absent"): (2, "empty"), (None, "trade_id", "integer"): (1, "read"),
        ("a", "exchange", "text"): (2, "read"), (None, "exchange", "integer"): (1, "unreadable")}
