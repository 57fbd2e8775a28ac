"""Price-outlier jobs over Silver trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.times import utc_floor
from marketlake.operators import outliers, price_history
from marketlake.plans.inputs import silver_trade_rows

_COLUMNS = ["exchange", "standard_symbol", "trade_id", "timestamp", "price", "is_outlier"]


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades more than three standard deviations from the whole table's mean price."""
    return outliers.price_outliers(silver_trade_rows(spark, tables_dir)).select(*_COLUMNS)


def price_outliers_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades more than three standard deviations from their own symbol and exchange's mean."""
    return outliers.price_outliers_by(silver_trade_rows(spark, tables_dir), ["standard_symbol", "exchange"]).select(
        *_COLUMNS)


def robust_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price spikes per symbol, exchange and hour by repeated three-sigma clipping."""
    timed = silver_trade_rows(spark, tables_dir).where(F.col("event_time").isNotNull()).withColumn(
        "hour", utc_floor("event_time", 3600))
    flagged = outliers.robust_price_outliers(timed, ["standard_symbol", "exchange", "hour"])
    return flagged.select(*_COLUMNS, F.col("rounds").cast("int").alias("rounds"))


def rolling_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades priced far outside what their market paid in the 24 hours before."""
    return price_history.rolling_price_outliers(silver_trade_rows(spark, tables_dir))
