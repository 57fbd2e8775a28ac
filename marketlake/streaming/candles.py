"""Candlestick bars that can be read while their window is still open."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.config import MULTI_WINDOWS, WATERMARK_DELAY
from marketlake.functions.times import interval_micros
from marketlake.operators.bars import ohlc_bars
from marketlake.streaming.layers import Trigger, start_metrics

CANDLE_LENGTHS = tuple(label for _, _, label in MULTI_WINDOWS)
CANDLE_COLUMNS = ["standard_symbol", "exchange", "window_duration", "window_start", "window_end", "open", "high", "low",
                  "close", "total_volume", "num_trades", "is_final"]
_KEY = ["standard_symbol", "exchange", "window_duration", "window_start", "window_end"]


def _folder(root: str, length: str) -> str:
    return f"{root}/gold/candles/{length.replace(' ', '_')}"


def start_live_candles(trades: DataFrame, root: str, trigger: Trigger, lengths: Sequence[str] = CANDLE_LENGTHS,
                       delay: str = WATERMARK_DELAY) -> list[StreamingQuery]:
    """Write the new and changed bars of every micro-batch, one query for each window length.

    ``trades`` are cleaned trades with ``kafka_timestamp``.  Each batch writes a partition of its own, which a replay
    overwrites; ``read_candles`` takes a bar from the latest batch that revised it.
    """
    timed = trades.withWatermark("event_time", delay)
    return [start_metrics(ohlc_bars(timed, length, with_last_time=True), _folder(root, length),
                          f"{root}/_checkpoints/candles_{length.replace(' ', '_')}", trigger, "update") for length in lengths]


def read_candles(spark: SparkSession, root: str, lengths: Sequence[str] = CANDLE_LENGTHS,
                 delay: str = WATERMARK_DELAY) -> DataFrame:
    """All bars as they stand, open ones included; ``is_final`` marks those that no trade can change any more."""
    written = reduce(DataFrame.unionByName, [
        spark.read.parquet(_folder(root, length)).withColumn("window_duration", F.lit(length)) for length in lengths])
    values = [c for c in CANDLE_COLUMNS if c not in _KEY and c != "is_final"]
    latest = written.groupBy(*_KEY).agg(F.max_by(F.struct(*values), "load_id").alias("bar"))
    closed = written.agg(F.max(F.unix_micros("last_time"))).scalar() - interval_micros(delay)
    return latest.select(*_KEY, "bar.*", (F.unix_micros("window_end") <= closed).alias("is_final")).select(*CANDLE_COLUMNS)
