"""Bar jobs over Silver trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import BAR_SLIDE, BAR_WINDOW
from marketlake.functions.times import millis_to_timestamp, utc_floor
from marketlake.operators import bars, corrections, lead_lag
from marketlake.operators.cleaning import valid_tickers, with_standard_symbol
from marketlake.operators.outliers import robust_price_outliers
from marketlake.plans.inputs import load, silver_trade_rows, silver_trades_on_arrival
from marketlake.session import new_work_dir
from marketlake.streaming.late_data import with_watermark


def vwap_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute tumbling VWAP bars per symbol and exchange."""
    return bars.vwap_bars(silver_trade_rows(spark, tables_dir), BAR_WINDOW)


def ohlc_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute open, high, low and close prices per symbol and exchange."""
    return bars.ohlc_bars(silver_trades_on_arrival(spark, tables_dir))


def vwap_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute VWAP bars starting every 30 seconds."""
    return bars.vwap_bars(silver_trade_rows(spark, tables_dir), BAR_WINDOW, BAR_SLIDE)


def volume_by_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute volume bars by side."""
    return bars.volume_by_side(silver_trade_rows(spark, tables_dir))


def market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exchange's share of a symbol's one-minute volume."""
    return bars.market_share(silver_trade_rows(spark, tables_dir))


def volume_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchanges ranked by one-minute volume within each symbol."""
    return bars.volume_rank(silver_trade_rows(spark, tables_dir))


def vwap_multi_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VWAP bars for the four configured window settings."""
    return bars.vwap_multi_window(silver_trade_rows(spark, tables_dir))


def volume_multi_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, share and rank bars for the four configured window settings."""
    return bars.volume_multi_window(silver_trade_rows(spark, tables_dir))


def volume_all_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute volume bars per exchange plus a cross-exchange total row."""
    return bars.volume_all_exchanges(silver_trade_rows(spark, tables_dir))


def price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second cross-exchange price range per symbol."""
    return bars.price_spread(silver_trade_rows(spark, tables_dir))


def trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile trade size per symbol and exchange."""
    return bars.trade_size_quantiles(silver_trade_rows(spark, tables_dir))


def ticker_trade_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between each ticker's last price and its exchange's own one-minute VWAP."""
    tickers = with_standard_symbol(valid_tickers(load(spark, tables_dir, "tickers")),
                                   load(spark, tables_dir, "symbol_aliases"))
    timed = tickers.withColumn("event_time", F.coalesce(millis_to_timestamp("timestamp"), "kafka_timestamp"))
    return bars.ticker_drift(timed, vwap_tumbling(spark, tables_dir))


def gold_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the Gold VWAP bars for trades that came after their window had closed; the corrected bars.

    The Gold table is first written as the stream leaves it: without those trades.
    """
    trades = with_watermark(silver_trades_on_arrival(spark, tables_dir))
    path = f"{new_work_dir(spark, 'gold_corrections')}/vwap"
    corrections.write_bars_in_time(trades, path)
    return corrections.correct_bars(trades, path)


def price_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of one-minute returns between exchanges at delays of 0 to 5 minutes, price spikes left out."""
    timed = silver_trades_on_arrival(spark, tables_dir).where(F.col("event_time").isNotNull())
    flagged = robust_price_outliers(timed.withColumn("hour", utc_floor("event_time", 3600)),
                                    ["standard_symbol", "exchange", "hour"])
    usable = flagged.where(~F.col("is_outlier") & (F.col("price") > 0) & F.col("standard_symbol").isNotNull())
    # Both sides of the correlation read the returns, so they are computed once.
    path = new_work_dir(spark, "minute_returns")
    lead_lag.minute_returns(bars.ohlc_bars(usable)).write.parquet(path)
    return lead_lag.price_lead_lag(spark.read.parquet(path))
