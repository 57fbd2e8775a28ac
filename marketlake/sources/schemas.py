"""Declared schemas of messages, Bronze tables and lookups."""

from pyspark.sql import types as T

LEVEL = T.StructType([T.StructField("price", T.DoubleType()), T.StructField("volume", T.DoubleType())])
LEVELS = T.ArrayType(LEVEL)

# Fields of a trade message on the raw-trades topic.
TRADE_MESSAGE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("raw_message", T.StringType()),
])

# Scalar fields of a book message; the level lists are parsed separately
# because producers send levels as objects or as pairs.
BOOK_MESSAGE_SCALARS = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("snapshot", T.BooleanType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("raw_message", T.StringType()),
])

BOOK_MESSAGE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bids", LEVELS),
    T.StructField("asks", LEVELS),
    T.StructField("timestamp", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("snapshot", T.BooleanType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("raw_message", T.StringType()),
])

TICKER_MESSAGE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_volume", T.DoubleType()),
    T.StructField("price_change", T.DoubleType()),
    T.StructField("price_change_percent", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("num_trades", T.IntegerType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("best_bid", T.DoubleType()),
    T.StructField("best_ask", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("raw_message", T.StringType()),
])

_LOG_TIMES = [
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("processing_timestamp", T.TimestampType()),
]

BRONZE_TRADES = T.StructType(TRADE_MESSAGE.fields + _LOG_TIMES)
BRONZE_BOOKS = T.StructType(BOOK_MESSAGE.fields + _LOG_TIMES)
BRONZE_TICKERS = T.StructType(TICKER_MESSAGE.fields + _LOG_TIMES)

# One record of the message log, with the envelope columns of a Kafka source.
LOG_RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RAW_FRAME = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("frame", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

QUOTE = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("bid_volume", T.DoubleType()),
    T.StructField("ask_volume", T.DoubleType()),
])

TICKER_SNAPSHOT = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("load_ts", T.TimestampType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("best_bid", T.DoubleType()),
    T.StructField("best_ask", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("event_time", T.LongType()),
])

SYMBOL_ALIAS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("standard_symbol", T.StringType()),
])

EXCHANGE_FEE = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("maker", T.DoubleType()),
    T.StructField("taker", T.DoubleType()),
    T.StructField("withdrawal", T.DoubleType()),
])

USD_RATE = T.StructType([
    T.StructField("quote_currency", T.StringType()),
    T.StructField("usd_rate", T.DoubleType()),
])

# Columns of the Silver price table (normalized prices).
SILVER_TRADES = T.StructType([
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("original_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("base_currency", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
])

SILVER_BOOKS = T.StructType([
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("original_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("bids", LEVELS),
    T.StructField("asks", LEVELS),
    T.StructField("snapshot", T.BooleanType()),
    T.StructField("last_update_id", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
])

# Columns of the Silver ticker table.
SILVER_TICKERS = T.StructType([
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("original_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    *[T.StructField(name, T.DoubleType()) for name in ("last_price", "open_price", "high_price", "low_price",
                                                       "volume", "quote_volume", "price_change",
                                                       "price_change_percent")],
    T.StructField("num_trades", T.IntegerType()),
    *[T.StructField(name, T.DoubleType()) for name in ("best_bid", "best_ask", "vwap")],
    T.StructField("event_time", T.TimestampType()),
])

_BAR_KEY = [
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("window_duration", T.StringType()),
]

# Gold tables.
GOLD_VWAP = T.StructType([
    *_BAR_KEY,
    *[T.StructField(name, T.DoubleType()) for name in ("vwap", "total_volume", "total_value")],
    T.StructField("num_trades", T.LongType()),
    *[T.StructField(name, T.DoubleType()) for name in ("min_price", "max_price", "avg_price", "std_dev_price")],
])

GOLD_VOLUME = T.StructType([
    *_BAR_KEY,
    *[T.StructField(name, T.DoubleType()) for name in ("total_volume", "buy_volume", "sell_volume")],
    T.StructField("num_trades", T.LongType()),
    T.StructField("exchange_market_share", T.DoubleType()),
    T.StructField("volume_rank", T.IntegerType()),
])

GOLD_LIQUIDITY = T.StructType([
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    *[T.StructField(name, T.DoubleType()) for name in ("bid_price", "ask_price", "spread_absolute",
                                                       "spread_percent", "bid_depth", "ask_depth", "total_depth",
                                                       "depth_imbalance", "liquidity_score")],
    T.StructField("orderbook_levels", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
])

GOLD_ARBITRAGE = T.StructType([
    T.StructField("trading_pair", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("buy_exchange", T.StringType()),
    T.StructField("buy_price", T.DoubleType()),
    T.StructField("sell_exchange", T.StringType()),
    *[T.StructField(name, T.DoubleType()) for name in ("sell_price", "spread_absolute", "spread_percent",
                                                       "buy_fee_percent", "sell_fee_percent", "withdrawal_fee",
                                                       "total_fees_percent", "net_profit_percent", "min_volume")],
    T.StructField("detection_timestamp", T.TimestampType()),
    T.StructField("recommended_action", T.StringType()),
])

PRICE_ALERTS = T.StructType([
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("change_percent", T.DoubleType()),
    T.StructField("direction", T.StringType()),
])

# Tables that live streams keep.
LIVE_LIQUIDITY = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    *[T.StructField(name, T.DoubleType()) for name in ("bid_price", "ask_price", "spread_absolute",
                                                       "spread_percent", "bid_depth", "ask_depth", "total_depth",
                                                       "depth_imbalance", "liquidity_score")],
    T.StructField("orderbook_levels", T.IntegerType()),
])

SILENT_FEEDS = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("alert", T.StringType()),
    T.StructField("alert_time", T.TimestampType()),
    T.StructField("last_arrival", T.TimestampType()),
])

TRADE_THROUGHS = T.StructType([
    T.StructField("standard_symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_exchange", T.StringType()),
    T.StructField("quote_time", T.TimestampType()),
    T.StructField("better_price", T.DoubleType()),
    T.StructField("saving_percent", T.DoubleType()),
])
