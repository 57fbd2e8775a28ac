"""Arbitrage through order books: how much can be bought on one exchange and sold on another at a profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.config import ARBITRAGE_MIN_VOLUME, ARBITRAGE_THRESHOLD_PERCENT
from marketlake.functions.times import utc_floor
from marketlake.operators.arbitrage import with_fees

WINDOW_SECONDS = 10


def _usable(levels: Column) -> Column:
    """Levels whose price and volume are positive numbers; a NULL side has none."""
    def positive(x: Column) -> Column:
        return (x > 0) & ~F.isnan(x)

    kept = F.filter(levels, lambda level: positive(level["price"]) & positive(level["volume"]))
    return F.coalesce(F.transform(kept, lambda level: F.struct(level["price"].alias("price"),
                                                               level["volume"].alias("volume"))), F.array())


def latest_books(books: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The last full book of each window, symbol and exchange: ``asks`` cheapest first, ``bids`` dearest first."""
    last = F.max_by(F.struct("bids", "asks"), F.struct("timestamp", "last_update_id"))
    timed = books.where(F.col("timestamp").isNotNull() & F.col("standard_symbol").isNotNull())
    start = utc_floor(F.timestamp_millis("timestamp"), seconds)
    return (timed.groupBy(start.alias("window_start"), "standard_symbol", "exchange").agg(last.alias("book"))
            .select("window_start", "standard_symbol", "exchange",
                    F.array_sort(_usable(F.col("book.asks"))).alias("asks"),
                    F.sort_array(_usable(F.col("book.bids")), asc=False).alias("bids")))


def _profit(ask: Column, bid: Column) -> Column:
    return (bid - ask) / ask * 100.0 - F.col("total_fees_percent")


def matched_depth(asks: Column, bids: Column, threshold_percent: float) -> Column:
    """Volume, cost and proceeds of buying ``asks`` and selling into ``bids`` while a unit's profit beats the threshold.

    Both sides are walked together: each step uses up what is left of one level, so there are at
    most as many steps as levels.
    """
    def step(state: Column, _: Column) -> Column:
        ask, bid = F.get(asks, state["ask"]), F.get(bids, state["bid"])
        offered, wanted = ask["volume"] - state["bought"], bid["volume"] - state["sold"]
        amount = F.least(offered, wanted)
        moved = F.struct(
            (state["ask"] + (offered <= wanted).cast("int")).alias("ask"),
            (state["bid"] + (wanted <= offered).cast("int")).alias("bid"),
            F.when(offered <= wanted, 0.0).otherwise(state["bought"] + amount).alias("bought"),
            F.when(wanted <= offered, 0.0).otherwise(state["sold"] + amount).alias("sold"),
            (state["volume"] + amount).alias("volume"),
            (state["buy_value"] + amount * ask["price"]).alias("buy_value"),
            (state["sell_value"] + amount * bid["price"]).alias("sell_value"))
        return F.when(_profit(ask["price"], bid["price"]) > threshold_percent, moved).otherwise(state)

    start = F.struct(F.lit(0).alias("ask"), F.lit(0).alias("bid"),
                     *[F.lit(0.0).alias(c) for c in ("bought", "sold", "volume", "buy_value", "sell_value")])
    return F.aggregate(F.array_repeat(F.lit(0), F.size(asks) + F.size(bids)), start, step)


def executable_arbitrage(books: DataFrame, fees: DataFrame, threshold_percent: float = ARBITRAGE_THRESHOLD_PERCENT,
                         min_volume: float = ARBITRAGE_MIN_VOLUME, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window, symbol and direction, the amount that both exchanges' books let pass at a profit after fees.

    ``books`` are full books with ``standard_symbol`` and epoch-millisecond ``timestamp``.  The books of a window
    and symbol, one per exchange, meet in one row.  Levels that the other side's best price cannot pay for are
    dropped before the walk, so windows without an opportunity cost nothing more.
    """
    met = (latest_books(books, seconds).groupBy("window_start", "standard_symbol")
           .agg(F.collect_list(F.struct("exchange", "asks", "bids")).alias("books")).where(F.size("books") > 1))
    pairs = (met.select("*", F.explode("books").alias("buy")).select("*", F.explode("books").alias("sell"))
             .where("buy.exchange != sell.exchange and size(buy.asks) > 0 and size(sell.bids) > 0")
             .select("window_start", "standard_symbol", F.col("buy.exchange").alias("buy_exchange"),
                     F.col("sell.exchange").alias("sell_exchange"), "buy.asks", "sell.bids"))
    best_ask, best_bid = F.get("asks", F.lit(0))["price"], F.get("bids", F.lit(0))["price"]
    open_pairs = (with_fees(pairs, fees).where(_profit(best_ask, best_bid) > threshold_percent)
                  .select("*", F.filter("asks", lambda a: _profit(a["price"], best_bid) > threshold_percent).alias("buyable"),
                          F.filter("bids", lambda b: _profit(best_ask, b["price"]) > threshold_percent).alias("sellable")))
    # As a generator, the walk runs once per pair and not once for each column read from it.
    walk = F.array(matched_depth(F.col("buyable"), F.col("sellable"), threshold_percent))
    found = open_pairs.select("standard_symbol", "window_start", "buy_exchange", "sell_exchange", "total_fees_percent",
                              F.inline(walk)).where(F.col("volume") >= min_volume)
    end = F.timestamp_micros(F.unix_micros("window_start") + seconds * 1_000_000)
    net = (F.col("sell_value") - F.col("buy_value")) / F.col("buy_value") * 100.0 - F.col("total_fees_percent")
    return found.select("standard_symbol", "window_start", end.alias("window_end"), "buy_exchange", "sell_exchange",
                        "volume", "buy_value", "sell_value", "total_fees_percent", net.alias("net_profit_percent"))
