"""Cleaning and normalisation jobs over the Bronze feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import TRACKED_PAIRS
from marketlake.functions.symbols import quote_currency, with_standard_symbol
from marketlake.operators import cleaning
from marketlake.operators.dedupe import dedupe_trades as dedupe
from marketlake.plans.inputs import load


def standard_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard ``BASE/QUOTE`` symbol of every trade's exchange spelling."""
    trades = load(spark, tables_dir, "trades")
    named = with_standard_symbol(trades, load(spark, tables_dir, "symbol_aliases"))
    return named.select("exchange", F.col("symbol").alias("original_symbol"), "trade_id", "standard_symbol")


def valid_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that carry a price, a volume and a symbol."""
    return cleaning.valid_trades(load(spark, tables_dir, "trades"))


def valid_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book messages with a symbol and at least one side."""
    return cleaning.valid_books(load(spark, tables_dir, "books"))


def valid_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker messages with a symbol and a last price."""
    return cleaning.valid_tickers(load(spark, tables_dir, "tickers")).select(
        "symbol", "exchange", "last_price", "open_price", "high_price", "low_price", "volume", "best_bid",
        "best_ask", "vwap", "timestamp", "num_trades", "kafka_timestamp")


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices as doubles and negative volumes as zero."""
    return cleaning.clean_prices(load(spark, tables_dir, "trades")).select(
        "exchange", "symbol", "trade_id", "price", "volume")


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality score of every trade."""
    return cleaning.with_quality_score(load(spark, tables_dir, "trades")).select(
        "exchange", "symbol", "trade_id", "price", "volume", "timestamp", "data_quality_score")


def currency_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and quote currency of every exchange spelling seen in the trades."""
    return cleaning.currency_pairs(load(spark, tables_dir, "trades"), load(spark, tables_dir, "symbol_aliases"))


def price_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trades' prices in US dollars via the quote currency's rate."""
    trades = cleaning.valid_trades(load(spark, tables_dir, "trades"))
    named = with_standard_symbol(trades, load(spark, tables_dir, "symbol_aliases"))
    quoted = named.withColumn("quote_currency", quote_currency(F.col("standard_symbol")))
    priced = cleaning.with_price_usd(quoted, load(spark, tables_dir, "usd_rates"))
    return priced.select("exchange", "standard_symbol", "trade_id", "timestamp", "price", "quote_currency",
                         "price_usd")


def tracked_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades of the tracked standard pairs only."""
    named = with_standard_symbol(load(spark, tables_dir, "trades"), load(spark, tables_dir, "symbol_aliases"))
    return cleaning.tracked_pairs(named, TRACKED_PAIRS).select(
        "exchange", "symbol", "standard_symbol", "trade_id", "timestamp", "price", "volume")


def symbol_alias_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed spellings with no alias, with their row counts per feed."""
    return cleaning.symbol_alias_misses(load(spark, tables_dir, "trades"), load(spark, tables_dir, "books"),
                                        load(spark, tables_dir, "tickers"), load(spark, tables_dir, "symbol_aliases"))


def event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze trades' epoch-millisecond time as a timestamp."""
    return cleaning.with_event_time(load(spark, tables_dir, "trades")).select(
        "exchange", "symbol", "trade_id", "timestamp", "event_time")


def dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with repeated deliveries removed, keeping the earliest broker time."""
    return dedupe(load(spark, tables_dir, "trades"))
