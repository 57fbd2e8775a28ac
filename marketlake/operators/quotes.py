"""Trades against the best bid and ask that stood at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.times import millis_to_timestamp

_MARKET = ["exchange", "symbol"]
_MINUTE_MS = 60_000


def with_standing_quote(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade of a quoted market with the latest quote at or before it, as ``quote`` (NULL: none yet).

    At equal times the higher bid counts, then the lower ask.  Trades meet the quotes of their own minute, so
    that a busy market is spread over many tasks; the last quote of the minutes before comes from a table of
    one row per market and minute.
    """
    complete = F.col("bid").isNotNull() & F.col("ask").isNotNull() & F.col("timestamp").isNotNull()
    quote = F.when(complete, F.struct(F.col("timestamp").alias("time"), "bid", (-F.col("ask")).alias("minus_ask")))
    minute = F.floor(F.col("timestamp") / _MINUTE_MS).alias("_minute")
    dealt = trades.select(*_MARKET, minute, "timestamp", F.struct("price", "volume", "side").alias("_trade"),
                          F.lit(None).cast("struct<time:bigint,bid:double,minus_ask:double>").alias("_quote"))
    quoted = quotes.select(*_MARKET, minute, "timestamp", F.lit(None).cast(dealt.schema["_trade"].dataType).alias("_trade"),
                           quote.alias("_quote"))
    events = dealt.unionByName(quoted)

    in_order = Window.partitionBy(*_MARKET).orderBy("_minute")
    minutes = (events.groupBy(*_MARKET, "_minute")
             .agg(F.max("_quote").alias("_last"), F.bool_or(F.col("_trade").isNull()).alias("_any"))
             .select(*_MARKET, "_minute",
                     F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
                     F.max("_any").over(Window.partitionBy(*_MARKET)).alias("_is_quoted"))
             .where("_is_quoted"))
    so_far = (Window.partitionBy(*_MARKET, "_minute").orderBy("timestamp")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("_quote", F.max("_quote").over(so_far)).where(F.col("_trade").isNotNull())
            .join(minutes, [*_MARKET, "_minute"])
            .select(*_MARKET, "timestamp", "_trade.*", F.coalesce("_quote", "_before").alias("quote")))


def effective_spread(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """What each trade cost against the middle of the standing quote, in basis points for both ways."""
    bid, ask = F.col("quote.bid"), -F.col("quote.minus_ask")
    mid = (bid + ask) / 2
    usable = trades.where(F.col("price").isNotNull() & F.col("volume").isNotNull() & F.col("symbol").isNotNull()
                          & F.col("timestamp").isNotNull())
    return with_standing_quote(usable, quotes).select(
        *_MARKET, millis_to_timestamp("timestamp").alias("event_time"), "price", "volume", "side",
        bid.alias("bid"), ask.alias("ask"),
        ((F.col("timestamp") - F.col("quote.time")) / 1000).alias("quote_age_seconds"),
        F.when(mid > 0, 2 * F.abs(F.col("price") - mid) / mid * 10_000).alias("effective_spread_bps"))
