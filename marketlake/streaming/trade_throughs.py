"""Trades made while another exchange was quoting a better price, from live trades and quotes.

A time-range join would hold and emit every pair of a trade and a recent quote.  Here both streams meet
in event-time windows twice as long as a quote is valid: a window judges the trades of its second half, and holds
all quotes that can count for them.  It is dropped from state once the watermark has passed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.config import WATERMARK_DELAY
from marketlake.functions.times import millis_to_timestamp
from marketlake.streaming.layers import Trigger, start_append

QUOTE_SECONDS = 10
_TRADE = "struct<exchange:string,timestamp:bigint,side:string,price:double,volume:double>"
_QUOTE = "struct<timestamp:bigint,bid:double,minus_ask:double,exchange:string>"
#: Halvings that find a place in any list that fits into memory.
_HALVINGS = 31


def _latest(quotes: Column, time: Column) -> Column:
    """The last of the sorted ``quotes`` that is not later than ``time``, by binary search."""
    def halve(found: Column, power: Column) -> Column:
        further = found + power
        return F.when(F.get(quotes, (further - 1).cast("int"))["timestamp"] <= time, further).otherwise(found)

    powers = F.array(*[F.lit(1 << k).cast("bigint") for k in reversed(range(_HALVINGS))])
    return F.get(quotes, (F.aggregate(powers, F.lit(0).cast("bigint"), halve) - 1).cast("int"))


def trade_throughs(trades: DataFrame, quotes: DataFrame, quote_seconds: int = QUOTE_SECONDS,
                   delay: str = WATERMARK_DELAY, markers: DataFrame | None = None) -> DataFrame:
    """One row per trade and other exchange whose latest quote, at most ``quote_seconds`` old, beats the trade's price.

    ``trades`` (``standard_symbol, exchange, timestamp, side, price, volume``) and ``quotes`` (``standard_symbol, exchange,
    timestamp, bid, ask``) are streams with epoch-millisecond times.  A buy is beaten by a lower ask, a sell by a
    higher bid.  At equal times the higher bid counts, then the lower ask.  Repeated trades repeat.
    ``markers`` (``event_time``) are rows that only move the watermark on.
    """
    dealt = trades.where((F.col("price") > 0) & F.col("side").isin("buy", "sell")).select(
        "standard_symbol", "timestamp", F.struct("exchange", "timestamp", "side", "price", "volume").cast(_TRADE).alias("trade"),
        F.lit(None).cast(_QUOTE).alias("quote"))
    quoted = quotes.where(F.col("bid").isNotNull() & F.col("ask").isNotNull()).select(
        "standard_symbol", "timestamp", F.lit(None).cast(_TRADE).alias("trade"),
        F.struct("timestamp", "bid", (-F.col("ask")).alias("minus_ask"), "exchange").cast(_QUOTE).alias("quote"))
    events = dealt.unionByName(quoted).where(F.col("timestamp").isNotNull() & F.col("standard_symbol").isNotNull())
    events = events.withColumn("event_time", millis_to_timestamp("timestamp")).drop("timestamp")
    if markers is not None:
        events = events.unionByName(markers.select("event_time"), allowMissingColumns=True)
    span = F.window("event_time", f"{2 * quote_seconds} seconds", f"{quote_seconds} seconds")
    placed = events.withWatermark("event_time", delay).withColumn("window", span)
    judged = F.col("trade.timestamp") >= F.unix_millis("window.start") + 1000 * quote_seconds
    met = placed.groupBy("window", "standard_symbol").agg(
        F.collect_list(F.when(judged, F.col("trade"))).alias("trades"), F.collect_list("quote").alias("quotes"))

    books = F.transform(F.array_distinct("quotes.exchange"), lambda ex: F.array_sort(
        F.filter("quotes", lambda q: q["exchange"] == ex)))
    sorted_quotes = met.where((F.size("trades") > 0) & (F.size("quotes") > 0)).select(
        "standard_symbol", "trades", F.explode(books).alias("quotes"))
    pairs = sorted_quotes.select("standard_symbol", F.inline(F.transform("trades", lambda t: F.struct(
        t.alias("trade"), _latest(F.col("quotes"), t["timestamp"]).alias("quote")))))
    better = F.when(F.col("trade.side") == "buy", -F.col("quote.minus_ask")).otherwise(F.col("quote.bid"))
    saving = F.when(F.col("trade.side") == "buy", F.col("trade.price") - better).otherwise(better - F.col("trade.price"))
    return (pairs.where((F.col("quote.exchange") != F.col("trade.exchange")) & (saving > 0)
                        & (F.col("quote.timestamp") >= F.col("trade.timestamp") - 1000 * quote_seconds))
            .select("standard_symbol", "trade.exchange", millis_to_timestamp("trade.timestamp").alias("event_time"),
                    "trade.side", "trade.price", "trade.volume", F.col("quote.exchange").alias("quote_exchange"),
                    millis_to_timestamp("quote.timestamp").alias("quote_time"), better.alias("better_price"),
                    (saving / F.col("trade.price") * 100).alias("saving_percent")))


def start_trade_throughs(throughs: DataFrame, root: str, trigger: Trigger) -> StreamingQuery:
    """Append ``trade_throughs`` to the Gold table of that name."""
    return start_append(throughs, f"{root}/gold/trade_throughs", f"{root}/_checkpoints/trade_throughs", trigger)
