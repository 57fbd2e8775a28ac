"""Streaming jobs run as bounded backfills over a tables folder.

Each job creates a fresh folder under ``spark.checkpoint.dir``, runs its
streams with ``availableNow`` (every stream with its own checkpoint, so a
rerun on the same folder resumes instead of repeating rows), and returns the
written table read back in batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.config import ARBITRAGE_WINDOW, BAR_WINDOW
from marketlake.functions.symbols import with_standard_symbol
from marketlake.operators.dedupe import TRADE_IDENTITY
from marketlake.plans.inputs import cleaned_on_arrival
from marketlake.session import new_work_dir
from marketlake.sources import schemas
from marketlake.sources.tables import file_pattern, read_declared, read_stream, table_path
from marketlake.streaming import candles, layers, order_books, silence
from marketlake.streaming import trade_throughs as throughs

#: Files that a Silver stream takes in at once while it works off a backlog.
FILES_PER_BATCH = 1000

SILVER_TRADE_COLUMNS = ["standard_symbol", "original_symbol", "exchange", "price", "volume", "side", "trade_id",
                        "event_time", "data_quality_score", "base_currency", "quote_currency"]
SILVER_BOOK_COLUMNS = ["standard_symbol", "original_symbol", "exchange", "bids", "asks", "snapshot",
                       "last_update_id", "event_time"]
SILVER_TICKER_COLUMNS = ["standard_symbol", "original_symbol", "exchange", "last_price", "open_price", "high_price",
                         "low_price", "volume", "quote_volume", "price_change", "price_change_percent", "num_trades",
                         "best_bid", "best_ask", "vwap", "event_time"]


def _aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "symbol_aliases"))


def _input(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """An input table, a folder or a single file, as a stream."""
    return read_stream(spark, file_pattern(table_path(tables_dir, name)), schema)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the message log into Bronze trades, orderbook and ticker tables; rows per table."""
    root = new_work_dir(spark, "bronze_ingest")
    log = layers.log_stream(spark, table_path(tables_dir, "log_records"))
    layers.await_all(layers.start_bronze(log, root, layers.backfill()))
    counts = [layers.read_table_of(spark, root, "bronze", t).select(F.lit(t).alias("table"),
                                                                    F.count(F.lit(1)).alias("rows"))
              for t in layers.BRONZE_TABLES]
    return reduce(DataFrame.unionByName, counts)


def _silver_trades(spark: SparkSession, tables_dir: str, root: str) -> None:
    trades = _input(spark, tables_dir, "trades", schemas.BRONZE_TRADES)
    layers.await_all([layers.start_silver_trades(trades, _aliases(spark, tables_dir), root, layers.backfill())])


def _silver_books(spark: SparkSession, tables_dir: str, root: str) -> None:
    books = _input(spark, tables_dir, "books", schemas.BRONZE_BOOKS)
    layers.await_all([layers.start_silver_books(books, _aliases(spark, tables_dir), root, layers.backfill())])


def silver_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream Bronze trades into the Silver price table; read it back."""
    root = new_work_dir(spark, "silver_trades")
    _silver_trades(spark, tables_dir, root)
    return layers.read_table_of(spark, root, "silver", "normalized_prices").select(*SILVER_TRADE_COLUMNS)


def silver_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream Bronze books into the Silver book table; read it back."""
    root = new_work_dir(spark, "silver_books")
    _silver_books(spark, tables_dir, root)
    return layers.read_table_of(spark, root, "silver", "orderbook").select(*SILVER_BOOK_COLUMNS)


def _silver_tickers(spark: SparkSession, tables_dir: str, root: str) -> None:
    tickers = _input(spark, tables_dir, "tickers", schemas.BRONZE_TICKERS)
    layers.await_all([layers.start_silver_tickers(tickers, _aliases(spark, tables_dir), root, layers.backfill())])


def silver_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream Bronze tickers into the Silver ticker table; read it back."""
    root = new_work_dir(spark, "silver_tickers")
    _silver_tickers(spark, tables_dir, root)
    return layers.read_table_of(spark, root, "silver", "ticker").select(*SILVER_TICKER_COLUMNS)


def _gold(spark: SparkSession, tables_dir: str, label: str, start, durations: list[str]) -> str:
    root = new_work_dir(spark, label)
    _silver_trades(spark, tables_dir, root)
    layers.write_end_marker(spark, root, layers.marker_margin(*durations))
    layers.await_all([start(layers.silver_trades_stream(spark, root, with_markers=True), root)])
    return root


def gold_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream one-minute VWAP bars sliding every 30 seconds into Gold; read them back."""
    root = _gold(spark, tables_dir, "gold_vwap",
                 lambda silver, r: layers.start_gold_vwap(silver, r, layers.backfill()), [BAR_WINDOW])
    return layers.read_gold(spark, root, "vwap")


def gold_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream sliding volume bars with market share and rank into Gold; read them back."""
    root = _gold(spark, tables_dir, "gold_volume",
                 lambda silver, r: layers.start_gold_volume(silver, r, layers.backfill()), [BAR_WINDOW])
    return layers.read_gold(spark, root, "volume")


def gold_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream fee-adjusted arbitrage opportunities into Gold; read them back."""
    fees = spark.read.parquet(table_path(tables_dir, "exchange_fees"))
    root = _gold(spark, tables_dir, "gold_arbitrage",
                 lambda silver, r: layers.start_gold_arbitrage(silver, fees, r, layers.backfill()),
                 [ARBITRAGE_WINDOW])
    return layers.read_gold(spark, root, "arbitrage")


def gold_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream liquidity metrics of full books into Gold; read them back."""
    root = new_work_dir(spark, "gold_liquidity")
    _silver_books(spark, tables_dir, root)
    books = layers.read_layer(spark, root, "silver", "orderbook")
    layers.await_all([layers.start_gold_liquidity(books, root, layers.backfill())])
    return layers.read_gold(spark, root, "liquidity")


def price_move_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the Silver tickers into alerts on prices 5 percent or more away from the opening price."""
    root = new_work_dir(spark, "price_alerts")
    _silver_tickers(spark, tables_dir, root)
    layers.await_all([layers.start_price_alerts(layers.read_layer(spark, root, "silver", "ticker"), root,
                                                layers.backfill())])
    return read_declared(spark, f"{root}/gold/alerts", schemas.PRICE_ALERTS)


def stream_dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream Bronze trades through watermark-bounded de-duplication; read the result back."""
    root = new_work_dir(spark, "dedupe_trades")
    trades = _input(spark, tables_dir, "trades", schemas.BRONZE_TRADES)
    layers.await_all([layers.start_dedupe_trades(trades, root, layers.backfill())])
    return read_declared(spark, f"{root}/bronze/trades_deduplicated", schemas.BRONZE_TRADES).select(*TRADE_IDENTITY)


def layered_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the message log through Bronze, Silver and Gold; rows per written table."""
    root = new_work_dir(spark, "layered_backfill")
    log = layers.log_stream(spark, table_path(tables_dir, "log_records"))
    layers.backfill_layers(spark, root, log, _aliases(spark, tables_dir),
                           spark.read.parquet(table_path(tables_dir, "exchange_fees")))
    tables = {key: layers.read_table_of(spark, root, *key) for key in layers.LAYER_TABLES}
    tables |= {("gold", table): layers.read_gold(spark, root, table) for table in layers.GOLD_TABLES}
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(layer).alias("layer"), F.lit(table).alias("table"), F.count(F.lit(1)).alias("rows"))
        for (layer, table), rows in tables.items()])


def gold_handover(spark: SparkSession, tables_dir: str, handover: str = "2024-03-05T00:00:00Z") -> DataFrame:
    """Fill Gold from the trades and books received before ``handover``, then let the live streams take over.

    Later arrivals reach the running Gold streams as one live input.  A window that the history has closed
    keeps its rows; all others hold trades from both sides of the handover.  As the tables end, an end marker
    closes the last windows, and the streams are stopped.  Returns the VWAP table.
    """
    root = new_work_dir(spark, "gold_handover")
    fill_and_follow(spark, tables_dir, root, handover)
    return layers.read_gold(spark, root, "vwap")


def fill_and_follow(spark: SparkSession, tables_dir: str, root: str, handover: str) -> None:
    """Write all layers of ``gold_handover`` under ``root``."""
    fees = spark.read.parquet(table_path(tables_dir, "exchange_fees"))
    aliases = _aliases(spark, tables_dir)
    early = F.coalesce(F.col("kafka_timestamp") < F.lit(handover).cast("timestamp"), F.lit(False))
    inputs = {"trades": "trades", "orderbook": "books", "ticker": "tickers"}

    def receive(rows: Column, files_per_batch: int | None = None) -> None:
        for table, name in inputs.items():
            arrived = spark.read.parquet(table_path(tables_dir, name)).where(rows)
            arrived.write.mode("append").parquet(f"{root}/bronze/{table}")
        layers.await_all(layers.start_silver(spark, root, aliases, layers.backfill(), files_per_batch))

    receive(early, FILES_PER_BATCH)
    layers.fill_gold(spark, root, fees)
    layers.prepare_end_markers(spark, root)
    has_history = layers.history_cutoff(spark, root) is not None
    if not has_history:  # There is no Silver table to follow yet.
        receive(~early)
    running = layers.start_gold(spark, root, fees, layers.live("0 seconds"), with_markers=True)
    try:
        for query in running:
            query.processAllAvailable()
        if has_history:
            receive(~early)
        for query in running:
            query.processAllAvailable()
        layers.write_end_marker(spark, root, layers.marker_margin(BAR_WINDOW, ARBITRAGE_WINDOW))
    finally:
        layers.finish(running)


def live_order_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow every market's order book through the book stream; its liquidity at every change."""
    root = new_work_dir(spark, "live_order_books")
    books = _input(spark, tables_dir, "books", schemas.BRONZE_BOOKS)
    layers.await_all([order_books.start_live_books(books, root, layers.backfill())])
    return read_declared(spark, f"{root}/gold/live_liquidity", schemas.LIVE_LIQUIDITY)


def silent_feed_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarms for feeds without a trade for over 60 seconds, and all-clears when they return."""
    root = new_work_dir(spark, "silent_feeds")
    trades = _input(spark, tables_dir, "trades", schemas.BRONZE_TRADES)
    layers.await_all([silence.start_silence_alarms(trades, root, layers.backfill())])
    return read_declared(spark, f"{root}/gold/silent_feeds", schemas.SILENT_FEEDS)


def live_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candlestick bars of all configured lengths as the live table shows them, open windows included."""
    root = new_work_dir(spark, "live_candles")
    trades = cleaned_on_arrival(_input(spark, tables_dir, "trades", schemas.BRONZE_TRADES), _aliases(spark, tables_dir))
    layers.await_all(candles.start_live_candles(trades, root, layers.backfill()))
    return candles.read_candles(spark, root)


def trade_throughs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades made while another exchange was quoting a better price.

    As the tables end, a marker past their latest time closes the last windows.
    """
    root = new_work_dir(spark, "trade_throughs")
    aliases = _aliases(spark, tables_dir)
    trades = cleaned_on_arrival(_input(spark, tables_dir, "trades", schemas.BRONZE_TRADES), aliases)
    spreads = _input(spark, tables_dir, "quotes", schemas.QUOTE).select("exchange", "symbol", "timestamp", "bid", "ask")
    tickers = _input(spark, tables_dir, "tickers", schemas.BRONZE_TICKERS).select(
        "exchange", "symbol", "timestamp", F.col("best_bid").alias("bid"), F.col("best_ask").alias("ask"))
    quotes = with_standard_symbol(spreads.unionByName(tickers), aliases)
    times = reduce(DataFrame.unionByName, [spark.read.parquet(table_path(tables_dir, name)).select("timestamp")
                                           for name in ("trades", "quotes", "tickers")])
    times.agg(F.timestamp_millis(F.max("timestamp") + 120_000).alias("event_time")).write.parquet(f"{root}/end_marker")
    markers = read_stream(spark, f"{root}/end_marker", T.StructType([T.StructField("event_time", T.TimestampType())]))
    found = throughs.trade_throughs(trades, quotes, markers=markers)
    layers.await_all([throughs.start_trade_throughs(found, root, layers.backfill())])
    return read_declared(spark, f"{root}/gold/trade_throughs", schemas.TRADE_THROUGHS)
