"""Order-book and quote jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import books as ob
from marketlake.operators import quotes
from marketlake.plans.inputs import load, silver_book_rows


def book_liquidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Liquidity metrics of every valid book message."""
    return ob.book_liquidity(silver_book_rows(spark, tables_dir))


def hourly_liquidity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly liquidity profile per symbol and exchange from full books."""
    return ob.hourly_liquidity_summary(ob.book_liquidity(ob.full_books(silver_book_rows(spark, tables_dir))))


def spread_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median and 95th-percentile book spread per symbol and exchange."""
    return ob.spread_quantiles(ob.book_liquidity(ob.full_books(silver_book_rows(spark, tables_dir))))


def rebuild_order_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every market's book after all snapshots and updates."""
    return ob.rebuild_order_books(load(spark, tables_dir, "books"))


def quote_spread_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute, how wide and how often crossed the best quotes were."""
    return ob.quote_spread_summary(load(spark, tables_dir, "quotes"))


def effective_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of each trade against the best bid and ask that stood at that moment."""
    return quotes.effective_spread(load(spark, tables_dir, "trades"), load(spark, tables_dir, "quotes"))
