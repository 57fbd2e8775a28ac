"""Data-quality jobs over the Bronze trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import checks
from marketlake.operators.dedupe import duplicate_trade_report as duplicates
from marketlake.plans.inputs import load
from marketlake.streaming import late_data


def null_rate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of NULLs per trade column and exchange, passing at five percent or less."""
    return checks.null_rate_check(load(spark, tables_dir, "trades"))


def batch_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per exchange and arrival minute, gaps included, passing at ten or more."""
    return checks.batch_size_check(load(spark, tables_dir, "trades"))


def freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of each feed's latest trade behind the latest broker time, passing at 60 s or less."""
    return checks.freshness_check(load(spark, tables_dir, "trades"))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily quality summary per exchange."""
    return checks.data_quality_report(load(spark, tables_dir, "trades"))


def arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly arrival-lag profile per exchange."""
    return checks.arrival_lag_stats(load(spark, tables_dir, "trades"))


def duplicate_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries per exchange."""
    return duplicates(load(spark, tables_dir, "trades"))


def stream_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades a 30-second watermark drops when replayed one arrival minute per micro-batch."""
    return late_data.late_trades(load(spark, tables_dir, "trades"))


def late_data_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and watermark-dropped rows of every arrival micro-batch."""
    return late_data.late_counts_per_batch(load(spark, tables_dir, "trades"))
