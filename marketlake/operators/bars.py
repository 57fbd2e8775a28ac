"""Time-bucketed trade bars: VWAP, volume by side, market share and rank.

Each function takes Silver trades (``standard_symbol, exchange, price, volume,
side, event_time``) and works on a batch DataFrame or on a watermarked stream.
Windows are Spark's event-time windows: half-open, aligned to the epoch, UTC.
Rows without an event time belong to no window.

``num_trades`` is counted on ``volume``, which Silver guarantees non-null, so
it counts every trade; an all-NULL end-of-input marker row (see
``marketlake.streaming.layers``) therefore closes windows without producing
a bar of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import ARBITRAGE_WINDOW, BAR_LABEL, BAR_WINDOW, DRIFT_PERCENT, MULTI_WINDOWS
from marketlake.functions.times import flatten_window, utc_day, utc_floor, window_spans


def _window(duration: str, slide: str | None) -> Column:
    if slide and slide != duration:
        return F.window("event_time", duration, slide)
    return F.window("event_time", duration)


def _timed(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("event_time").isNotNull())


VWAP_COLUMNS = ["standard_symbol", "exchange", "window_start", "window_end", "window_duration", "vwap",
                "total_volume", "total_value", "num_trades", "min_price", "max_price", "avg_price", "std_dev_price"]


def _vwap_aggregates() -> list[Column]:
    return [F.sum("volume").alias("total_volume"),
            F.sum(F.col("price") * F.col("volume")).alias("total_value"),
            F.count("volume").alias("num_trades"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("avg_price"),
            F.stddev_samp("price").alias("std_dev_price")]


def _vwap_columns(bars: DataFrame, label: Column) -> DataFrame:
    return bars.where(F.col("num_trades") > 0).select(
        "standard_symbol", "exchange", *flatten_window(), label.alias("window_duration"),
        F.try_divide(F.col("total_value"), F.col("total_volume")).alias("vwap"),
        "total_volume", "total_value", "num_trades", "min_price", "max_price", "avg_price", "std_dev_price")


def vwap_bars(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None,
              label: str | None = None) -> DataFrame:
    """Per window, symbol and exchange: VWAP, volume, value, count and price statistics.

    ``vwap`` is NULL when the window's volume is 0; ``std_dev_price`` is the
    sample standard deviation, NULL for a single trade.
    """
    bars = (_timed(trades)
            .groupBy(_window(duration, slide).alias("window"), "standard_symbol", "exchange")
            .agg(*_vwap_aggregates()))
    return _vwap_columns(bars, F.lit(label or duration))


def ohlc_bars(trades: DataFrame, duration: str = BAR_WINDOW, with_last_time: bool = False) -> DataFrame:
    """Open, high, low and close price with volume per window, symbol and exchange.

    Trades are ordered by event time, trade id (NULL first), broker time and price.  First and last trade
    are the least and greatest of an ordered struct, so windows are combined before the shuffle.
    ``with_last_time`` adds the latest event time, ``last_time``.
    """
    order = F.struct("event_time", "trade_id", "kafka_timestamp", "price")
    bars = (_timed(trades).groupBy(_window(duration, None).alias("window"), "standard_symbol", "exchange")
            .agg(F.min(order)["price"].alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max(order)["price"].alias("close"), F.sum("volume").alias("total_volume"),
                 F.count("*").alias("num_trades"), F.max("event_time").alias("last_time")))
    return bars.select("standard_symbol", "exchange", *flatten_window(), "open", "high", "low", "close",
                       "total_volume", "num_trades", *(["last_time"] if with_last_time else []))


def multi_windowed(trades: DataFrame, windows: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Each timed trade once per window of every (length, slide, label) setting.

    Adds ``window_duration`` (the label) and a ``window`` struct, so that one
    aggregate serves all settings in a single pass and a single shuffle.
    Batch only: a stream needs Spark's event-time ``window`` for its watermark.
    """
    spans = F.concat(*[window_spans(F.col("event_time"), d, s, label) for d, s, label in windows])
    return (_timed(trades).select("*", F.explode(spans).alias("_w"))
            .withColumns({"window_duration": F.col("_w.label"),
                          "window": F.struct(F.timestamp_micros(F.col("_w.start")).alias("start"),
                                             F.timestamp_micros(F.col("_w.end")).alias("end"))})
            .drop("_w"))


def vwap_of_windows(windowed: DataFrame) -> DataFrame:
    """VWAP bars of trades that already carry their ``window`` and ``window_duration`` (``multi_windowed``)."""
    bars = windowed.groupBy("window", "window_duration", "standard_symbol", "exchange").agg(*_vwap_aggregates())
    return _vwap_columns(bars, F.col("window_duration"))


def _check_settings(windows: Sequence[tuple[str, str, str]]) -> None:
    if not windows:
        raise ValueError("the window list is empty")


def vwap_multi_window(trades: DataFrame, windows: Sequence[tuple[str, str, str]] = MULTI_WINDOWS) -> DataFrame:
    """VWAP bars for several (length, slide, label) settings, as one result.

    A batch input is aggregated once over all settings' windows; a stream
    gets one event-time aggregate per setting, combined with a union.
    """
    _check_settings(windows)
    if trades.isStreaming:
        parts = [vwap_bars(trades, d, s, label) for d, s, label in windows]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return vwap_of_windows(multi_windowed(trades, windows))


def _side_volume(side: str) -> Column:
    return F.sum(F.when(F.col("side") == side, F.col("volume")).otherwise(F.lit(0.0)))


def _volume_aggregates() -> list[Column]:
    return [F.sum("volume").alias("total_volume"), _side_volume("buy").alias("buy_volume"),
            _side_volume("sell").alias("sell_volume"), F.count("volume").alias("num_trades")]


def volume_windows(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None) -> DataFrame:
    """Per window, symbol and exchange: total, buy and sell volume and trade count.

    Keeps the ``window`` struct so that a later stateful step can group on it.
    Sides other than exactly ``buy``/``sell`` count toward the total only.
    """
    return (_timed(trades)
            .groupBy(_window(duration, slide).alias("window"), "standard_symbol", "exchange")
            .agg(*_volume_aggregates())
            .where(F.col("num_trades") > 0))


def volume_by_side(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None,
                   label: str = BAR_LABEL) -> DataFrame:
    """Volume bars by side, with flat window bounds and a duration label."""
    return volume_windows(trades, duration, slide).select(
        "standard_symbol", "exchange", *flatten_window(), F.lit(label).alias("window_duration"),
        "total_volume", "buy_volume", "sell_volume", "num_trades")


def with_share_and_rank(volume: DataFrame, keys: Sequence[str] = ("window",)) -> DataFrame:
    """Market share and dense volume rank of each exchange within its window and symbol.

    Built from aggregates only (no analytic window), so it also runs on an
    append-mode stream: exchanges of one window and symbol are gathered into
    a list whose length is the number of exchanges, then expanded again.
    ``exchange_market_share`` is 0 unless the symbol's volume is positive.
    """
    legs = F.struct("exchange", "total_volume", "buy_volume", "sell_volume", "num_trades")
    keys = list(keys)
    grouped = (volume.groupBy(*keys, "standard_symbol")
               .agg(F.sum("total_volume").alias("symbol_volume"), F.collect_list(legs).alias("legs")))
    ranks = F.sort_array(F.array_distinct(F.col("legs.total_volume")), asc=False)
    exploded = grouped.select(*keys, "standard_symbol", "symbol_volume", ranks.alias("_ranks"),
                              F.explode("legs").alias("leg")).select(
        *keys, "standard_symbol", "symbol_volume", "_ranks", "leg.*")
    return exploded.select(
        *keys, "standard_symbol", "exchange", "total_volume", "buy_volume", "sell_volume", "num_trades",
        "symbol_volume",
        F.when(F.col("symbol_volume") > 0, F.lit(100.0) * F.col("total_volume") / F.col("symbol_volume"))
        .otherwise(F.lit(0.0)).alias("exchange_market_share"),
        F.array_position(F.col("_ranks"), F.col("total_volume")).cast("int").alias("volume_rank"))


def market_share(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None) -> DataFrame:
    """Each exchange's percent of the window's and symbol's volume."""
    return with_share_and_rank(volume_windows(trades, duration, slide)).select(
        "standard_symbol", "exchange", *flatten_window(), "total_volume", "symbol_volume", "exchange_market_share")


def volume_rank(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None) -> DataFrame:
    """Dense rank of exchanges by volume within each window and symbol, largest first."""
    return with_share_and_rank(volume_windows(trades, duration, slide)).select(
        "standard_symbol", "exchange", *flatten_window(), "total_volume", "volume_rank")


VOLUME_COLUMNS = ["standard_symbol", "exchange", "window_start", "window_end", "window_duration", "total_volume",
                  "buy_volume", "sell_volume", "num_trades", "exchange_market_share", "volume_rank"]


def volume_bars(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None,
                label: str = BAR_LABEL) -> DataFrame:
    """Volume by side with market share and rank: the Gold volume record."""
    return with_share_and_rank(volume_windows(trades, duration, slide)).select(
        "standard_symbol", "exchange", *flatten_window(), F.lit(label).alias("window_duration"),
        "total_volume", "buy_volume", "sell_volume", "num_trades", "exchange_market_share", "volume_rank")


def volume_multi_window(trades: DataFrame, windows: Sequence[tuple[str, str, str]] = MULTI_WINDOWS) -> DataFrame:
    """Gold volume records for several (length, slide, label) settings, as one result.

    Batch input: one aggregate over all settings' windows; a stream: one
    chain per setting, combined with a union.
    """
    _check_settings(windows)
    if trades.isStreaming:
        parts = [volume_bars(trades, d, s, label) for d, s, label in windows]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    volume = (multi_windowed(trades, windows).groupBy("window", "window_duration", "standard_symbol", "exchange")
              .agg(*_volume_aggregates()))
    return with_share_and_rank(volume, ["window", "window_duration"]).select(
        "standard_symbol", "exchange", *flatten_window(), "window_duration", "total_volume", "buy_volume",
        "sell_volume", "num_trades", "exchange_market_share", "volume_rank")


def volume_all_exchanges(trades: DataFrame, duration: str = BAR_WINDOW, slide: str | None = None) -> DataFrame:
    """Per-exchange volume bars plus one cross-exchange total per window and symbol.

    A total row has a NULL exchange and sums the exchange rows.  Batch input
    uses grouping sets in one aggregate (partial aggregation keeps hot symbols
    cheap); a stream gathers each window's exchange rows, appends their total
    as one more entry and expands the list again, which append mode allows.
    """
    if trades.isStreaming:
        legs = F.struct("exchange", "total_volume", "buy_volume", "sell_volume", "num_trades")
        total = F.struct(F.lit(None).cast("string").alias("exchange"),
                         *[F.col(f"_t_{c}").alias(c) for c in ("total_volume", "buy_volume", "sell_volume",
                                                                  "num_trades")])
        grouped = (volume_windows(trades, duration, slide).groupBy("window", "standard_symbol")
                   .agg(F.collect_list(legs).alias("_legs"),
                        *[F.sum(c).alias(f"_t_{c}") for c in ("total_volume", "buy_volume", "sell_volume",
                                                              "num_trades")]))
        rows = grouped.select("window", "standard_symbol",
                              F.explode(F.concat("_legs", F.array(total))).alias("_row"))
        return rows.select("standard_symbol", F.col("_row.exchange").alias("exchange"), *flatten_window(),
                           "_row.total_volume", "_row.buy_volume", "_row.sell_volume",
                           F.col("_row.num_trades").cast("bigint").alias("num_trades"))
    timed = _timed(trades).withColumn("window", _window(duration, slide))
    bars = timed.groupingSets([["window", "standard_symbol", "exchange"], ["window", "standard_symbol"]],
                              "window", "standard_symbol", "exchange").agg(*_volume_aggregates())
    return bars.select("standard_symbol", "exchange", *flatten_window(), "total_volume", "buy_volume",
                       "sell_volume", "num_trades")


def price_spread(trades: DataFrame, duration: str = ARBITRAGE_WINDOW) -> DataFrame:
    """Cross-exchange price range per window and symbol: min, max, mean, count, spread.

    ``spread_percent`` is the spread over the lowest price, NULL when that is 0.
    """
    bars = (_timed(trades).groupBy(F.window("event_time", duration).alias("window"), "standard_symbol")
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg("price").alias("avg_price"), F.count("price").alias("num_quotes")))
    spread = F.col("max_price") - F.col("min_price")
    return bars.select("standard_symbol", *flatten_window(), "min_price", "max_price", "avg_price", "num_quotes",
                       spread.alias("spread"),
                       (F.try_divide(spread, F.col("min_price")) * F.lit(100.0)).alias("spread_percent"))


def trade_size_quantiles(trades: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate daily quantiles of trade size per symbol and exchange (UTC days).

    ``percentile_approx`` returns sizes that occur in the group, with rank
    error ``1 / accuracy``, from mergeable per-partition sketches.
    """
    q = F.percentile_approx("volume", list(quantiles), accuracy)
    names = [f"p{round(x * 100):d}_volume" for x in quantiles]
    return (_timed(trades).groupBy(utc_day("event_time").alias("day"), "standard_symbol", "exchange")
            .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
            .select("day", "standard_symbol", "exchange", "trades",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def ticker_drift(tickers: DataFrame, minute_bars: DataFrame, threshold_percent: float = DRIFT_PERCENT) -> DataFrame:
    """Gap between each ticker price and the same exchange's VWAP of that minute, in percent.

    ``minute_bars`` are tumbling one-minute VWAP bars, one per key, so tickers are never multiplied.  A ticker
    without a bar has a NULL drift and does not count as diverging.
    """
    known = minute_bars.select(F.col("exchange").alias("_exchange"), F.col("standard_symbol").alias("_symbol"),
                               F.col("window_start").alias("_minute"), "vwap")
    prices = tickers.select("exchange", "standard_symbol", "event_time", "last_price")
    joined = prices.join(known, F.col("exchange").eqNullSafe(F.col("_exchange"))
                         & F.col("standard_symbol").eqNullSafe(F.col("_symbol"))
                         & (utc_floor("event_time", 60) == F.col("_minute")), "left")
    drift = F.try_divide(F.col("last_price") - F.col("vwap"), F.col("vwap")) * F.lit(100.0)
    return joined.select("exchange", "standard_symbol", "event_time", "last_price", "vwap",
                         drift.alias("drift_percent"),
                         F.coalesce(F.abs(drift) > threshold_percent, F.lit(False)).alias("diverging"))
