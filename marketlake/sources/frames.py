"""Decoding captured websocket frames of three exchanges into typed market rows.

Each frame is parsed once into a VARIANT (``try_parse_json``); fields are then
read by case-sensitive paths.  Numbers may be sent as text; anything missing or of another
kind than expected is NULL.  Decoding is column
expressions only, so it runs on whole tables or on streams of frames.

Frame shapes:
  binance   ``{"stream": "<sym>@<channel>", "data": {...}}``
  coinbase  objects with a ``type`` field (match, snapshot, l2update, ticker, ...)
  kraken    arrays ``[channel_id, data, channel, pair]``; objects are control events
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import FEED_BOOK_LEVELS
from marketlake.functions.json_text import is_json, is_true_at, number_at, parse_whole, text_at
from marketlake.functions.times import decimal_seconds_to_millis, iso_to_millis, timestamp_to_millis

FRAME_TYPES = ("trade", "orderbook", "ticker", "spread", "control", "unknown", "malformed")

# Channel names of kraken arrays (element 2) and the message type each carries.
KRAKEN_CHANNELS = {"trade": "trade", "book": "orderbook", "book-10": "orderbook", "book-25": "orderbook",
                   "book-100": "orderbook", "ticker": "ticker", "spread": "spread"}
# Values of coinbase's ``type`` field and the message type each carries.
COINBASE_TYPES = {"match": "trade", "last_match": "trade", "snapshot": "orderbook", "l2update": "orderbook",
                  "ticker": "ticker", "heartbeat": "control", "subscriptions": "control", "error": "control"}


def _get(v: Column | str, path: str, typ: str = "string") -> Column:
    value = F.col(v) if isinstance(v, str) else v
    if typ == "string":
        return text_at(value, path)
    if typ in ("double", "bigint", "int"):
        return number_at(value, path, typ)
    return F.try_variant_get(value, path, typ)


def _seconds_to_millis(v: Column | str, path: str) -> Column:
    """Epoch seconds, a number or its text, in milliseconds."""
    value = F.col(v) if isinstance(v, str) else v
    return F.when(number_at(value, path).isNotNull(), decimal_seconds_to_millis(F.try_variant_get(value, path, "string")))


def _lookup(value: Column, mapping: dict[str, str], default: str) -> Column:
    out = None
    for k, t in mapping.items():
        out = (F.when(value == k, F.lit(t)) if out is None else out.when(value == k, F.lit(t)))
    return out.otherwise(F.lit(default))


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed frame) and the frame's ``type``.

    binance: an object with ``stream`` and ``data`` is typed by the stream
    name (``@trade``, then ``@depth``, then ``@ticker``), other objects are
    control.  coinbase: typed by its ``type`` field.  kraken: an object is
    control; an array of four or more is typed by its channel.  Text that is
    not JSON is ``malformed``; every other JSON value is ``unknown``.
    """
    v = parse_whole(F.col("frame"))
    first = F.regexp_extract(F.col("frame"), r"^[ \t\n\r]*(.)", 1)
    is_obj, is_arr = first == "{", first == "["
    stream = _get("_v", "$.stream")
    has_stream_data = _get("_v", "$.stream", "variant").isNotNull() & _get("_v", "$.data", "variant").isNotNull()
    binance = (F.when(is_obj & has_stream_data,
                      F.when(stream.contains("@trade"), "trade").when(stream.contains("@depth"), "orderbook")
                      .when(stream.contains("@ticker"), "ticker").otherwise("unknown"))
               .when(is_obj, "control").otherwise("unknown"))
    coinbase = F.when(is_obj, _lookup(_get("_v", "$.type"), COINBASE_TYPES, "unknown")).otherwise("unknown")
    kraken_len = F.json_array_length(F.col("frame"))
    kraken = (F.when(is_obj, "control")
              .when(is_arr & (kraken_len >= 4), _lookup(_get("_v", "$[2]"), KRAKEN_CHANNELS, "unknown"))
              .otherwise("unknown"))
    ex = F.col("exchange")
    typed = (F.when(~is_json(F.col("frame"), F.col("_v")), F.lit("malformed"))
             .when(ex == "binance", binance).when(ex == "coinbase", coinbase).when(ex == "kraken", kraken)
             .otherwise(F.lit("unknown")))
    return frames.withColumn("_v", v).withColumn("type", typed)


def classify_frames(frames: DataFrame) -> DataFrame:
    """Every frame with its message type, or control, unknown or malformed."""
    return parse_frames(frames).select("exchange", "frame", "received_at", "type")


def quarantine_frames(frames: DataFrame) -> DataFrame:
    """Frames with no decodable market data (unknown or malformed), with the reason; text kept as is."""
    typed = parse_frames(frames)
    return (typed.where(F.col("type").isin("unknown", "malformed"))
            .select("exchange", "frame", "received_at", F.col("type").alias("reason")))


def _received_ms() -> Column:
    return timestamp_to_millis("received_at")


def data_entries() -> Column:
    """What one decoded row is made of: each trade of a kraken trade frame, else the whole frame."""
    kraken_trades = (F.col("exchange") == "kraken") & (F.col("type") == "trade")
    return F.when(kraken_trades, _get("_v", "$[1]", "array<variant>")).otherwise(F.array(F.col("_v")))


def trade_fields(e: Column) -> dict[str, Column]:
    """Trade columns decoded from entry ``e`` of a trade frame."""
    ex = F.col("exchange")
    kraken = ex == "kraken"
    price = (F.when(kraken, _get(e, "$[0]", "double")).when(ex == "binance", _get(e, "$.data.p", "double"))
             .otherwise(_get(e, "$.price", "double")))
    volume = (F.when(kraken, _get(e, "$[1]", "double")).when(ex == "binance", _get(e, "$.data.q", "double"))
              .otherwise(_get(e, "$.size", "double")))
    event_ms = (F.when(kraken, _seconds_to_millis(e, "$[2]"))
                .when(ex == "binance", _get(e, "$.data.T", "bigint"))
                .otherwise(iso_to_millis(_get(e, "$.time"))))
    kraken_side = _get(e, "$[3]")
    side = (F.when(kraken, F.when(kraken_side == "b", "buy").when(kraken_side == "s", "sell").otherwise(kraken_side))
            .when(ex == "binance", F.when(is_true_at(e, "$.data.m"), "sell").otherwise("buy"))
            .otherwise(_get(e, "$.side")))
    trade_id = (F.when(kraken, F.lit(None).cast("bigint")).when(ex == "binance", _get(e, "$.data.t", "bigint"))
                .otherwise(_get(e, "$.trade_id", "bigint")))
    symbol = (F.when(kraken, _get("_v", "$[3]")).when(ex == "binance", F.upper(_get(e, "$.data.s")))
              .otherwise(_get(e, "$.product_id")))
    return {"symbol": symbol, "price": price, "volume": volume,
            "timestamp": F.coalesce(event_ms, _received_ms()), "side": side, "trade_id": trade_id,
            "position": F.col("position").cast("int")}


TRADE_FRAME_COLUMNS = ["exchange", "symbol", "price", "volume", "timestamp", "side", "trade_id", "position",
                       "received_at"]


def _exploded(parsed: DataFrame) -> DataFrame:
    return parsed.select("exchange", "received_at", "frame", "type", "_v",
                         F.posexplode(data_entries()).alias("position", "_e"))


def _trade_rows(parsed: DataFrame) -> DataFrame:
    rows = _exploded(parsed.where(F.col("type") == "trade"))
    fields = trade_fields(F.col("_e"))
    return rows.select("exchange", *[c.alias(n) for n, c in fields.items()], "received_at", "frame")


def decode_trade_frames(frames: DataFrame) -> DataFrame:
    """One trade per row from trade frames of all three exchanges (kraken frames carry several)."""
    return _trade_rows(parse_frames(frames)).select(*TRADE_FRAME_COLUMNS)


def _levels(arr: Column, first: int | None = FEED_BOOK_LEVELS) -> Column:
    """Variant level lists ``[price, volume, ...]`` to ``array<struct<price, volume>>``."""
    kept = F.slice(arr, 1, first) if first else arr
    return F.transform(kept, lambda lvl: F.struct(_get(lvl, "$[0]", "double").alias("price"),
                                                  _get(lvl, "$[1]", "double").alias("volume")))


def _kraken_side(data: Column, key: str) -> Column:
    arr = F.coalesce(_get(data, f"$.{key}", "array<variant>"), F.array().cast("array<variant>"))
    triples = F.filter(arr, lambda lvl: F.coalesce(F.size(_get(lvl, "$", "array<variant>")), F.lit(0)) >= 3)
    return _levels(triples)


def _changes(changes: Column, side: str) -> Column:
    picked = F.filter(changes, lambda c: _get(c, "$[0]") == side)
    return F.transform(picked, lambda c: F.struct(_get(c, "$[1]", "double").alias("price"),
                                                  _get(c, "$[2]", "double").alias("volume")))


def book_fields() -> dict[str, Column]:
    """Book columns decoded from a depth, snapshot or update frame."""
    ex = F.col("exchange")
    cb_type = _get("_v", "$.type")
    kd = _get("_v", "$[1]", "variant")
    k_update = _get(kd, "$.b", "variant").isNotNull() | _get(kd, "$.a", "variant").isNotNull()
    changes = _get("_v", "$.changes", "array<variant>")
    bids = (F.when(ex == "binance", _levels(_get("_v", "$.data.bids", "array<variant>")))
            .when((ex == "coinbase") & (cb_type == "l2update"), _changes(changes, "buy"))
            .when(ex == "coinbase", _levels(_get("_v", "$.bids", "array<variant>")))
            .otherwise(F.when(k_update, _kraken_side(kd, "b")).otherwise(_kraken_side(kd, "bs"))))
    asks = (F.when(ex == "binance", _levels(_get("_v", "$.data.asks", "array<variant>")))
            .when((ex == "coinbase") & (cb_type == "l2update"), _changes(changes, "sell"))
            .when(ex == "coinbase", _levels(_get("_v", "$.asks", "array<variant>")))
            .otherwise(F.when(k_update, _kraken_side(kd, "a")).otherwise(_kraken_side(kd, "as"))))
    symbol = (F.when(ex == "binance", F.upper(F.substring_index(_get("_v", "$.stream"), "@", 1)))
              .when(ex == "coinbase", _get("_v", "$.product_id"))
              .otherwise(_get("_v", "$[3]")))
    snapshot = (F.when(ex == "binance", F.lit(True)).when(ex == "coinbase", cb_type == "snapshot")
                .otherwise(~k_update))
    event_ms = (F.when(ex == "binance", _get("_v", "$.data.E", "bigint"))
                .when(ex == "coinbase", iso_to_millis(_get("_v", "$.time"))))
    last_update = F.when(ex == "binance", _get("_v", "$.data.lastUpdateId", "bigint")).cast("bigint")
    return {"symbol": symbol, "bids": bids, "asks": asks, "timestamp": F.coalesce(event_ms, _received_ms()),
            "snapshot": snapshot, "last_update_id": last_update}


def book_kept(bids: Column, asks: Column) -> Column:
    """A kraken book frame with both sides empty carries nothing and gives no row."""
    return ~((F.col("exchange") == "kraken") & (F.size(bids) == 0) & (F.size(asks) == 0))


BOOK_FRAME_COLUMNS = ["exchange", "symbol", "bids", "asks", "timestamp", "snapshot", "last_update_id", "received_at"]


def _book_rows(parsed: DataFrame) -> DataFrame:
    fields = book_fields()
    rows = parsed.where(F.col("type") == "orderbook").select(
        "exchange", *[c.alias(n) for n, c in fields.items()], "received_at", "frame")
    return rows.where(book_kept(F.col("bids"), F.col("asks")))


def decode_book_frames(frames: DataFrame) -> DataFrame:
    """Book rows from depth, snapshot and incremental book frames, with a snapshot flag."""
    return _book_rows(parse_frames(frames)).select(*BOOK_FRAME_COLUMNS)


TICKER_FRAME_COLUMNS = ["exchange", "symbol", "last_price", "open_price", "high_price", "low_price", "volume",
                        "quote_volume", "price_change", "price_change_percent", "timestamp", "num_trades",
                        "best_bid", "best_ask", "vwap", "received_at"]

# Ticker columns and the field each exchange sends them in (kraken: element 0 of the field).
_BINANCE_TICKER = {"last_price": "c", "open_price": "o", "high_price": "h", "low_price": "l", "volume": "v",
                   "quote_volume": "q", "price_change": "p", "price_change_percent": "P", "num_trades": "n"}
_COINBASE_TICKER = {"last_price": "price", "open_price": "open_24h", "high_price": "high_24h",
                    "low_price": "low_24h", "volume": "volume_24h", "best_bid": "best_bid", "best_ask": "best_ask"}
_KRAKEN_TICKER = {"last_price": "c", "open_price": "o", "high_price": "h", "low_price": "l", "volume": "v",
                  "vwap": "p", "num_trades": "t", "best_bid": "b", "best_ask": "a"}


def ticker_fields() -> dict[str, Column]:
    """Ticker columns decoded from a ticker frame; fields an exchange does not send are NULL."""
    ex = F.col("exchange")
    fields: dict[str, Column] = {}
    fields["symbol"] = (F.when(ex == "binance", F.upper(_get("_v", "$.data.s")))
                        .when(ex == "coinbase", _get("_v", "$.product_id")).otherwise(_get("_v", "$[3]")))
    event_ms = (F.when(ex == "binance", _get("_v", "$.data.E", "bigint"))
                .when(ex == "coinbase", iso_to_millis(_get("_v", "$.time"))))
    for name in TICKER_FRAME_COLUMNS[2:-1]:
        if name == "timestamp":
            fields[name] = F.coalesce(event_ms, _received_ms())
            continue
        typ = "int" if name == "num_trades" else "double"
        value = F.lit(None).cast(typ)
        if name in _KRAKEN_TICKER:
            value = F.when(ex == "kraken", _get("_v", f"$[1].{_KRAKEN_TICKER[name]}[0]", typ)).otherwise(value)
        if name in _COINBASE_TICKER:
            value = F.when(ex == "coinbase", _get("_v", f"$.{_COINBASE_TICKER[name]}", typ)).otherwise(value)
        if name in _BINANCE_TICKER:
            value = F.when(ex == "binance", _get("_v", f"$.data.{_BINANCE_TICKER[name]}", typ)).otherwise(value)
        fields[name] = value
    return fields


def _ticker_rows(parsed: DataFrame) -> DataFrame:
    fields = ticker_fields()
    return parsed.where(F.col("type") == "ticker").select(
        "exchange", *[c.alias(n) for n, c in fields.items()], "received_at", "frame")


def decode_ticker_frames(frames: DataFrame) -> DataFrame:
    """One sparse ticker row per ticker frame; fields an exchange does not send are NULL."""
    return _ticker_rows(parse_frames(frames)).select(*TICKER_FRAME_COLUMNS)


SPREAD_FRAME_COLUMNS = ["exchange", "symbol", "bid", "ask", "timestamp", "bid_volume", "ask_volume", "received_at"]


def spread_fields() -> dict[str, Column]:
    """Quote columns decoded from a kraken spread frame ``[id, [bid, ask, seconds, bid_vol, ask_vol], ...]``."""
    event_ms = _seconds_to_millis("_v", "$[1][2]")
    return {"symbol": _get("_v", "$[3]"), "bid": _get("_v", "$[1][0]", "double"),
            "ask": _get("_v", "$[1][1]", "double"), "timestamp": F.coalesce(event_ms, _received_ms()),
            "bid_volume": _get("_v", "$[1][3]", "double"), "ask_volume": _get("_v", "$[1][4]", "double")}


def _spread_rows(parsed: DataFrame) -> DataFrame:
    fields = spread_fields()
    return parsed.where(F.col("type") == "spread").select(
        "exchange", *[c.alias(n) for n, c in fields.items()], "received_at", "frame")


def decode_spread_frames(frames: DataFrame) -> DataFrame:
    """Best bid and ask quotes with sizes from kraken spread frames (crossed quotes kept)."""
    return _spread_rows(parse_frames(frames)).select(*SPREAD_FRAME_COLUMNS)


def decoded_fields() -> dict[str, dict[str, Column]]:
    """Decoded columns of each data message type, over an exploded entry ``_e`` (see ``data_entries``)."""
    return {"trade": trade_fields(F.col("_e")), "orderbook": book_fields(), "ticker": ticker_fields(),
            "spread": spread_fields()}


def exploded_data_frames(frames: DataFrame) -> DataFrame:
    """Data frames parsed once and exploded into one row per decoded message (``type``, ``_v``, ``_e``)."""
    parsed = parse_frames(frames)
    return _exploded(parsed.where(F.col("type").isin("trade", "orderbook", "ticker", "spread")))
