"""Loading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.symbols import with_standard_symbol
from marketlake.functions.times import millis_to_timestamp
from marketlake.operators.cleaning import clamped_volume, silver_books, silver_trades, valid_trades
from marketlake.sources.tables import table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table."""
    return spark.read.parquet(table_path(tables_dir, name))


def silver_trade_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trades computed from the Bronze trades and the alias table."""
    return silver_trades(load(spark, tables_dir, "trades"), load(spark, tables_dir, "symbol_aliases"))


def silver_trades_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades cleaned like the Silver ones that keep ``kafka_timestamp``, their time of arrival."""
    return cleaned_on_arrival(load(spark, tables_dir, "trades"), load(spark, tables_dir, "symbol_aliases"))


def cleaned_on_arrival(trades: DataFrame, aliases: DataFrame) -> DataFrame:
    """``silver_trades_on_arrival`` for given Bronze trades, a table or a stream."""
    named = with_standard_symbol(valid_trades(trades), aliases)
    return named.withColumns({"price": F.col("price").try_cast("double"), "volume": clamped_volume(),
                              "event_time": millis_to_timestamp("timestamp")}).select(
        "standard_symbol", "exchange", "price", "volume", "side", "trade_id", "timestamp", "event_time", "kafka_timestamp")


def silver_book_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver books computed from the Bronze books and the alias table."""
    return silver_books(load(spark, tables_dir, "books"), load(spark, tables_dir, "symbol_aliases"))
